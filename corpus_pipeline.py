"""From raw documents to packed training sequences, in four stages.

Documents that fail the quality rules go, then toxic ones, then all but one of
each group of near-duplicates. What is left is cut and packed into sequences of
fixed length. Each stage reads what the one before it wrote.

Stages know a document by a digest of its whole row, so that ids may be null or
repeat. Equal rows share a fate; of equal documents, one stays. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormfare.llm import packing, quality, shingle_join, toxicity
from stormfare.llm.rows import member_test, stored


def with_row_digest(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a digest of their row, and the name of its column."""
    name = "row_digest"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64(*docs.columns)), name


def has(judged: DataFrame, condition: str) -> Callable[[str], Column]:
    """Whether a row digest, the first column of ``judged``, meets the condition there in any row.

    Found without a join, so that texts needn't be shuffled however many digests there are.
    """
    digest = F.col(judged.columns[0])
    meets = stored(judged.where(condition).select(digest).distinct(), "meeting")
    others = stored(judged.select(digest).join(meets, judged.columns[0], "left_anti"), "not-meeting")
    return member_test(meets, others)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    marked, row = with_row_digest(docs)
    judged = stored(quality.score_documents(marked, id_col=row).select(row, "kept"), "quality-verdicts")
    return marked.where(~has(judged, "not kept")(row)).drop(row)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5, learned from the labelled ones among them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    index = toxicity.fit(toxicity.labelled_examples(docs, labels))
    marked, row = with_row_digest(docs)
    judged = stored(toxicity.score_documents(marked, index, id_col=row).select(row, "score"), "toxicity-scores")
    return marked.where(~has(judged, "score >= 0.5")(row)).drop(row)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles."""
    marked, row = with_row_digest(docs)
    linked = shingle_join.link_documents(marked, width=5, percent=80, id_col=row).distinct()
    rows = marked.groupBy(row).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    groups = stored(linked.join(rows, row), "groups")
    first = groups.groupBy("component_id").agg(F.min_by(row, F.struct(F.col("id").isNull(), "id", row)).alias("first"))
    judged = stored(groups.join(first, "component_id").select(row, "copies", (F.col(row) == F.col("first")).alias("stays")), "judged")
    single = marked.where(has(judged, "stays and copies = 1")(row))
    repeated = marked.where(has(judged, "stays and copies > 1")(row)).dropDuplicates([row])
    return single.union(repeated).drop(row)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(packing.cut_documents(docs))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the result is the last stage's."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
