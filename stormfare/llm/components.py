"""Connected components of links, by alternating star contraction in Spark.

Every round links all neighbours of a node to the smallest of them, first the
larger neighbours, then the smaller ones, until each component is a star around
its smallest node. Rounds grow with the logarithm of the longest path. Links are
written after each round, so that plans stay short and lost executors cost one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormfare.llm.rows import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``node, near, smallest``: each pair with the smallest node near its first one, itself included."""
    smallest = pairs.groupBy(F.col("node").alias("of")).agg(F.min("near").alias("least"))
    return pairs.join(smallest, F.col("node") == F.col("of")).select(
        "node", "near", F.least("node", "least").alias("smallest")
    )


def _larger_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("near", "node"))
    return _to_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("smallest").alias("near"))


def _smaller_star(links: DataFrame) -> DataFrame:
    near = _to_smallest(links)
    moved = near.where("near != smallest").select(F.col("near").alias("node"), F.col("smallest").alias("near"))
    return moved.union(near.select("node", F.col("smallest").alias("near"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (its first two columns) that isn't the smallest of its component.

    Repeated links, both directions of one and links of a node to itself do no harm.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    pairs = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    pairs = stored(pairs, "links")
    state = None
    while True:
        new = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if new == state:
            return pairs.select("node", F.col("near").alias("component"))
        state = new
        pairs = stored(_smaller_star(_larger_star(pairs)), "links")
