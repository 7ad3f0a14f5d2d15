"""Latest-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns).

    Written as ``row_number() = 1`` so Catalyst plans a ``WindowGroupLimit``
    on both sides of the shuffle: each map task keeps only its own best row
    per key before anything is exchanged. A key that holds a large share of
    all rows (a producer stuck in a retry loop) therefore ships one row per
    map task, not all of its copies, and cannot overload a single reducer.
    NULL keys form one group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
