"""The corpus pipeline on documents made for it."""

import random

import corpus_pipeline


def test_each_stage_drops_what_it_is_for(spark, folder):
    rnd = random.Random(1)
    words = [a + b for a in ("ra", "ri", "so", "te", "mo", "lu") for b in ("in", "ver", "ft", "nd", "on", "sk", "al")]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    rows = [(i, prose(120), "en", "s", 0) for i in range(200)]
    # Made-up insults.
    rows += [(1000 + i, prose(100) + " blorkhead snivelgit blorkhead", "en", "s", 0) for i in range(60)]
    rows += [(2000, rows[0][1] + " end", "en", "s", 0), (2001, "too short", "en", "s", 0), (2002, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], 1, int(1000 <= r[0] < 1060)) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == list(range(200))


def test_odd_rows(spark, folder):
    """Null and repeated ids, repeated rows, and columns named like those the stages add."""
    rnd = random.Random(2)
    words = [a + b for a in ("ra", "ri", "so", "te", "mo", "lu") for b in ("in", "ver", "ft", "nd", "on", "sk", "al")]
    prose = lambda: " ".join(rnd.choice(words) for _ in range(120))
    texts = [prose() for _ in range(60)]
    rows = [(i, t, "en", "s", 0, i, "x") for i, t in enumerate(texts)]
    rows += [rows[3]] * 4 + [(None, texts[5], "en", "s", 0, 0, "x"), (None, prose(), "en", "s", 0, 0, "x"), (7, prose(), None, None, 0, 0, None)]
    rows += [(None, "too short", "en", "s", 0, 0, "x"), (None, None, None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, rejected_id long, row_digest string"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [f.split()[0] for f in schema.split(", ")]
    kept = [r.doc_id for r in docs.collect()]
    assert sorted(kept, key=lambda i: (i is None, i)) == sorted([*range(60), 7]) + [None]


def test_dropping_documents_shuffles_no_texts(spark, folder):
    """Also where those to drop are too many to broadcast."""
    rnd = random.Random(3)
    rows = [(i, " ".join(rnd.choice("river soft tend moon rusk lull".split()) for _ in range(120 if i % 2 else 9)), "en", "s", 0) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for stage in (corpus_pipeline.keep_good, corpus_pipeline.drop_toxic):
            assert "Exchange" not in stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_no_documents(spark, folder):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
