"""Mix sources to target weights by distributed prefix sums.

Each document gets a random key from a hash of its id and text. Within each
source, documents are sorted by that key and their sizes added up; those before
the source's budget are taken, and the one at the cut in part. A budget above
the size of its source takes everything once for each whole repetition first.

Rows are sorted by range, so a source that holds most of the documents is spread
over many tasks. Every task adds up its own rows; only one total per task and
source is added up further. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormfare.llm.rows import stored

WORD = r"[^\x20\x09-\x0D]+"


def running_sums(df: DataFrame, order: Sequence[Column], sums: dict[str, str], within: Sequence[str] = ()) -> DataFrame:
    """The rows with new columns: for each ``name: value`` of ``sums``, the sum of ``value`` over all earlier rows.

    Rows are earlier in the order of ``order``, and of the same ``within`` if
    given; ``order`` must begin with those columns then. Equal rows come in any order.
    """
    sort = [*order]
    ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    # The stretch and place of a row are written, since sorting again may draw other borders.
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "ranges")
    placed = placed.withColumn("stretch", F.shiftright("place", 33))
    keys = [*within, "stretch"]
    totals = placed.groupBy(*keys).agg(*[F.sum(value).alias(f"{name}_all") for name, value in sums.items()])
    stretches = Window.partitionBy(*within).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(
        *[F.col(k).alias(f"{k}_of") for k in keys],
        *[F.coalesce(F.sum(f"{name}_all").over(stretches), F.lit(0)).alias(f"{name}_before") for name in sums],
    )
    same = [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys]
    rows = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    joined = placed.join(earlier, same)
    return joined.select(
        *df.columns,
        *[(F.col(f"{name}_before") + F.coalesce(F.sum(value).over(rows), F.lit(0))).alias(name) for name, value in sums.items()],
    )


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2) -> DataFrame:
    """``source, source_size, target`` from the documents' ``source`` and ``size``.

    Sources in code point order, null last, weigh as ``weights`` say, over and
    over. They share ``share`` times the size of all documents by weight. No
    target exceeds ``most_epochs`` times its source; what is over goes to the
    others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    ranked = running_sums(totals, [F.col("source").asc_nulls_last()], {"rank": "one"})
    choices = F.array(*map(F.lit, weights))
    weighed = ranked.select(
        "source",
        "source_size",
        F.get(choices, F.pmod("rank", F.lit(len(weights))).cast("int")).cast("long").alias("weight"),
        (most_epochs * F.col("source_size")).alias("most"),
    )
    # Sources reach their limit in the order of most / weight. The level is what the others get
    # for each unit of weight once all before them are at their limits: it rises up to the first
    # source that stays below its limit and falls from there.
    by_limit = [(F.col("most") / F.col("weight")).asc(), F.col("source").asc_nulls_last()]
    filled = stored(running_sums(weighed, by_limit, {"full": "most", "light": "weight"}), "sources")
    sums = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (share * (sums[0] or 0) - F.col("full")) / ((sums[1] or 0) - F.col("light"))
    reached = filled.where(level <= F.col("most") / F.col("weight")).agg(F.max(level)).first()[0]
    target = F.col("most").cast("double")
    if reached is not None:
        target = F.least(target, F.col("weight") * F.lit(reached))
    return filled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most_epochs: int = 2, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per document: its ``size`` in words and how many of them the mix takes.

    ``taken`` counts repetitions: a document of 10 words taken once and a half has
    15. Each source's documents add up to its ``target``, rounded to a word. The
    same table gives the same mix; another ``seed`` gives another one.

    A null text has no words, and a null source is a source of its own. Repeated
    rows each get a row. An empty table gives an empty result.
    """
    text = F.col(text_col)
    sizes = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col), text).alias("key"),
        ),
        "sizes",
    )
    order = [F.col("source").asc_nulls_last(), F.col("key"), F.col("id")]
    placed = running_sums(sizes, order, {"before": "size"}, within=["source"])
    targets = source_targets(sizes, weights, share, most_epochs).withColumnRenamed("source", "target_source")
    mixed = placed.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return mixed.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", taken.cast("long").alias("taken")
    )
