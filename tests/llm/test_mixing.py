"""Mixing sources, against targets and cuts computed one by one."""

import random
import re

import pytest
from pyspark.sql import functions as F

from stormfare.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights, share, most):
    """Share by weight, stop sources at their limits and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        left = [s for s in names if s not in full]
        rest = budget - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in left) for s in names}
        over = {s for s in left if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("weights, share, most", [((5, 2, 1), 1.5, 2), ((1,), 0.4, 1), ((3, 1), 2.5, 3), ((5, 2, 1), 9.0, 2)])
def test_takes_each_target_to_the_word(spark, weights, share, most):
    rnd = random.Random(3)
    sources = ["a", "b", "Z", "é", "\U0001f600", "￿", "", None]
    rows = [(i, " ".join(["w"] * rnd.randrange(0, 40)), rnd.choice(sources + ["a"] * 6), None) for i in range(400)]
    rows += [(400, None, "a", "x"), (401, " \t\n", "only blank", None), (None, "no id", "b", None), *[(7, "twice the same", "b", None)] * 3]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs, weights, share, most).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r.doc_id or -1, r.size) for r in got) == sorted((i or -1, size(t)) for i, t, *_ in rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + size(text)
    target = plain_targets(sizes, weights, min(share, most), most)
    for source in sizes:
        mine = [r for r in got if r.source == source]
        assert {r.source_size for r in mine} == {sizes[source]}
        assert mine[0].target == pytest.approx(target[source])
        assert abs(sum(r.taken for r in mine) - target[source]) <= 0.5
        epochs = int(target[source] / sizes[source]) if sizes[source] else 0
        assert all(min(epochs, most) * r.size <= r.taken <= most * r.size for r in mine)
        assert sum(0 < r.taken - epochs * r.size < r.size for r in mine) <= 1


def test_gives_the_same_mix_again(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 9), "s", None) for i in range(300)], SCHEMA)
    mix = lambda df, seed=0: sorted(map(tuple, mixing.mix_sources(df, share=0.5, seed=seed).collect()))
    assert mix(docs) == mix(docs.repartition(7, F.rand(1)))
    assert mix(docs) != mix(docs, seed=1)


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
