"""Message topics and input tables.

A topic is read in batch from its earliest to its latest offset. Offline, a
topic is a table with the Kafka envelope columns (``key``, ``value``,
``partition``, ``offset``, ``timestamp``), stored in any format Spark reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormfare.schemas import ENVELOPE


def read_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Bounded read of one topic.

    With ``fmt="kafka"``, ``source`` is the topic name and ``options`` carry
    the broker settings; offsets default to earliest..latest, so each drain
    re-reads every retained message and silver removes the copies. Otherwise
    ``source`` is the path of a stored envelope table.

    ``min_partitions`` spreads a topic that arrives in few splits over more tasks,
    which costs a shuffle of all its messages unless Kafka splits the read itself.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        if min_partitions:
            opts.setdefault("minPartitions", str(min_partitions))
        df = spark.read.format("kafka").options(**opts).load()
    else:
        df = spark.read.format(fmt).options(**opts).load(source)
        if min_partitions:
            df = df.repartition(min_partitions)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored input table (Parquet) from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Unbounded read of one topic as a stream of envelopes.

    With ``fmt="kafka"`` the offsets are tracked by the streaming checkpoint.
    Otherwise ``source`` is a folder of envelope files or a pattern for them.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        df = spark.readStream.format("kafka").options(**opts).load()
    else:
        df = spark.readStream.format(fmt).schema(ENVELOPE).options(**opts).load(source)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])
