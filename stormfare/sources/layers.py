"""Writing and reading the layer tables (bronze, silver, gold).

Tables are folders of files in a format Spark writes (Parquet by default),
optionally partitioned by a date column. Appends never rewrite existing files;
a date replacement rewrites exactly one partition folder.

Without a transactional table format, replacing a partition is not atomic: a
reader running during the rewrite can see the date half written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _count_rows(observation: Observation) -> int:
    value = observation.get.get("rows")
    return int(value or 0)


def append_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    fmt: str = "parquet",
) -> int:
    """Append ``df`` to the table at ``path`` and return the number of rows written.

    The rows are counted while they are written (``observe``), so the input is
    evaluated once. An empty input adds no rows and returns 0. New
    columns may be added by a later append; earlier files keep their schema
    and read the new columns as NULL (see ``read_table``).
    """
    observation = Observation("append")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.save(path)
    return _count_rows(observation)


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None, fmt: str = "parquet") -> None:
    """Rebuild the table at ``path`` in full from ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


def read_layer(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Scan a layer table; ``merge_schema`` unions the schemas of all its files."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` by its declared schema; no rows if nothing was written there yet."""
    try:
        return read_layer(spark, path, fmt, schema)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _date_text(value: str | dt.date) -> str:
    return value.isoformat() if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)).isoformat()


def replace_dates(
    df: DataFrame,
    path: str,
    column: str,
    dates: Iterable[str | dt.date],
    fmt: str = "parquet",
) -> int:
    """Replace exactly the given date partitions of the table at ``path``.

    The table is created if absent. Rows of ``df`` whose ``column`` lies
    outside ``dates`` are refused: the write fails rather than touch another
    date. Partitions with rows are swapped in by one dynamic-overwrite job;
    a listed date with no rows left is cleared by writing it empty. Every
    other date is left as it is, so rerunning with the same input changes
    nothing. Returns the number of rows written.
    """
    wanted = sorted({_date_text(d) for d in dates})
    if not wanted:
        return 0
    allowed = F.col(column).isin([F.to_date(F.lit(d)) for d in wanted])
    guarded = df.withColumn(
        column,
        F.when(allowed, F.col(column)).otherwise(
            F.raise_error(F.concat(F.lit(f"row outside the replaced {column} values: "), F.col(column).cast("string")))
        ),
    )
    observation = Observation("replace")
    observed = guarded.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.col(column).cast("string")).alias("written"),
    )
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .format(fmt)
        .save(path)
    )
    metrics = observation.get
    written = set(metrics.get("written") or [])
    empty_schema = T.StructType([f for f in df.schema.fields if f.name != column])
    spark = df.sparkSession
    for day in wanted:
        if day not in written:
            spark.createDataFrame([], empty_schema).write.mode("overwrite").format(fmt).save(f"{path}/{column}={day}")
    return int(metrics.get("rows") or 0)


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once to ``path`` and return the stored table.

    Used where one intermediate result feeds several aggregations: each of
    them then scans the stored files instead of recomputing the lineage, and
    a lost executor costs a re-read rather than a recomputation.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path).select(*df.columns)
