"""The operators applied to the tables of a data folder.

Each function takes the session and the folder and returns one DataFrame over
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormfare.llm import archives, byte_bpe, licenses, mixing, near_vectors, packing, page_text, quality, shingle_join, source_terms, toxicity
from stormfare.session import new_run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of each document: how many, where the first and last stand, which labels."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"))
    base = F.filter("findings", lambda f: f["kind"] == "base")
    labels = lambda findings: F.array_join(F.array_sort(F.array_distinct(findings["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("findings")).alias("labels"),
        F.col("restriction").alias("score"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = byte_bpe.encode_texts(table(spark, data_dir, "documents"))
    return byte_bpe.decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages packaged as web archives and read back: each record's payload, digest and kind.

    A response's size and digest are those of the payload just read. A revisit has those it
    states of the payload it refers to.
    """
    folder = new_run_folder(spark, "archives")
    packages = archives.write_packages(archives.mark_revisits(table(spark, data_dir, "pages")), folder)
    return archives.read_records(spark, packages).select(
        archives.page_of(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"),
        "record_type",
        archives.page_of(F.col("refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and verdict of the quality rules for each document."""
    scored = quality.score_documents(table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "log_perplexity", "lower", "upper",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; ``held_out`` marks those whose labels were never learned."""
    docs = table(spark, data_dir, "documents")
    index = toxicity.fit(toxicity.labelled_examples(docs, table(spark, data_dir, "labels")))
    return toxicity.score_documents(docs, index).select(
        "doc_id",
        (~toxicity.may_learn()).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    return packing.pack(packing.cut_documents(table(spark, data_dir, "documents")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page, without menus, adverts, comments and markup."""
    found = page_text.extract_text(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings, with one of each kept."""
    return near_vectors.link_vectors(table(spark, data_dir, "embeddings"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return shingle_join.link_documents(table(spark, data_dir, "documents"), width=3, percent=90)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix in which sources weigh 5, 2, 1, 5, 2, 1 and so on."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language diverge, and the terms that stand out in each."""
    return source_terms.audit_sources(table(spark, data_dir, "documents"))
