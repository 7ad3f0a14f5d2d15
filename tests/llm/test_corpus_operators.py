"""Operators that look at all rows together: quality, toxicity and near-duplicates."""

import gc
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stormfare.llm import near_vectors, packing, quality, rows, shingle_join, toxicity
from stormfare.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rnd, words, n):
    return " ".join(rnd.choice(words) for _ in range(n))


def groups_of(nodes, links):
    """Smallest reachable node of each, by brute force."""
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(smallest[a], smallest[b])
            changed |= smallest[a] != least or smallest[b] != least
            smallest[a] = smallest[b] = least
    return smallest


def test_components_of_paths_stars_and_loops(spark):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 7), (301, 300), (300, 301)]
    links += [(rnd.randrange(400, 450), rnd.randrange(400, 450)) for _ in range(30)]
    want = groups_of({n for link in links for n in link}, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert {n: got.get(n, n) for n in want} == want
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_counts_of_a_text():
    assert quality.count_text("a b c a b c x\n\n a # é\n a # é\n") == (13, 13, 2, 1, 12)
    assert quality.count_text("") == (0, 0, 0, 0, 0)
    assert quality.count_text("a a a a") == (4, 4, 0, 0, 4)


def test_counts_equal_those_of_a_plain_version():
    rnd = random.Random(6)
    for _ in range(300):
        text = "".join(rnd.choice(["a", "B", "b", "é", "#", " ", " ", "\n", "\t", "a b c"]) for _ in range(rnd.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t")]
        again = sum(line in lines[:i] for i, line in enumerate(lines))
        assert quality.count_text(text) == (len(words), sum(map(len, words)), text.count("#"), again, len(repeated))


def plain_subwords(text):
    """Words with one space behind them, three folded characters at a time, filled up with 0."""
    fold = lambda b: (
        b - 96 if 97 <= b <= 122 else 27 if 65 <= b <= 90 else 28 if 48 <= b <= 57 else 29 if b == 10
        else 30 if b <= 32 else 31 + b % 17 if b < 128 else 48 + b % 16
    )
    pieces = []
    for word in re.findall(rb"[^ \n]*[ \n]*", text.encode()):
        codes = [fold(b) for b in word]
        pieces += [tuple((codes[i : i + 3] + [0, 0])[:3]) for i in range(0, len(codes), 3)]
    return pieces


def plain_kneser_ney(texts):
    """A function for the probability of a subword after another, by the book."""
    pairs = Counter(p for t in texts for p in zip([(0, 0, 0), *plain_subwords(t)], plain_subwords(t)))
    after = Counter(second for _, second in pairs)

    def discount(counts, n):
        having = [max(1, sum(c == i for c in counts.values())) for i in range(1, 5)]
        i, y = min(n, 3), having[0] / (having[0] + 2 * having[1])
        return min(0.95 * i, max(0.05, i - (i + 1) * y * having[i] / having[i - 1])) if n else 0

    total = sum(after.values())
    left = sum(discount(after, n) for n in after.values()) / total
    single = lambda piece: (after[piece] - discount(after, after[piece])) / total + left / 64**3

    def probability(first, second):
        same = [n for (a, _), n in pairs.items() if a == first]
        if not same:
            return single(second)
        n = pairs[first, second]
        return (n - discount(pairs, n) + sum(discount(pairs, m) for m in same) * single(second)) / sum(same)

    return probability


@pytest.mark.parametrize("frequent", [4_000_000, 20])
def test_perplexity_is_that_of_a_plain_kneser_ney_model(spark, frequent):
    """With 20 frequent pairs, most are looked up by a join."""
    rnd = random.Random(2)
    said = [sentence(rnd, ["The", "rain", "rose", "é!", "evenings", "12", "\n"], 90) for _ in range(12)] + ["x", "zz zz 9 unheard"]
    df = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(said)], DOCS)
    probability = plain_kneser_ney(said)
    for row in quality.score_documents(df, frequent_pairs=frequent).collect():
        pieces = plain_subwords(said[row.doc_id])
        log_p = sum(math.log(probability(*p)) for p in zip([(0, 0, 0), *pieces], pieces))
        letters = sum(len(c.encode()) for c in said[row.doc_id] if c.isalnum())
        assert row.log_perplexity == pytest.approx(-log_p / letters, rel=1e-9)


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = ("some words\n" * 9 + "x" * 70 + " end").encode()
    whole = quality.subword_pairs(text)
    monkeypatch.setattr(quality, "TEXT_BYTES", 33)
    parts = list(quality.blocks(text))
    assert b"".join(parts) == text and max(map(len, parts)) <= 33
    assert sum(len(quality.subword_pairs(p)) for p in parts) == pytest.approx(len(whole), abs=3)


def test_quality_keeps_prose_and_rejects_noise(spark):
    rnd = random.Random(3)
    words = ["the", "rain", "came", "back", "over", "hills", "and", "rivers", "rose", "slowly", "then", "fields", "dried"]
    rows = [(i, sentence(rnd, words, 80), "en", "s", 0) for i in range(120)]
    rows += [(200 + i, "".join(chr(rnd.randrange(33, 126)) + " " * (i % 2) for i in range(600)), "en", "s", 0) for i in range(3)]
    rows += [(300, None, "en", "s", 0), (301, "", None, "s", 0), (302, "short text", "xx", "s", 0), (303, "same words " * 60, "en", "s", 0)]
    rows += [(0, rows[0][1], "en", "s", 0), (304, sentence(rnd, words, 80), None, "s", 0)]
    df = spark.createDataFrame(rows, DOCS)
    kept = [r.doc_id for r in quality.score_documents(df).where("kept").collect()]
    assert sorted(kept) == sorted([*range(120), 0, 304])
    assert quality.score_documents(df.limit(0)).count() == 0
    assert quality.score_documents(df.where("text is null")).first().kept is False


@pytest.mark.parametrize("frequent", [4_000_000, 20])
def test_quality_rejects_words_without_order(spark, frequent):
    """With 20 frequent pairs, most are looked up by a join."""
    rnd = random.Random(8)
    # Made-up words that begin and end alike, so that only their order tells prose from a shuffled list.
    words = [f"sta{a}{b}{c}ring" for a in "bcdfglmnpr" for b in "aeiou" for c in "lmnrt"]
    follow = {w: rnd.sample(words, 5) for w in words}

    def prose(n):
        said = [rnd.choice(words)]
        while len(said) < n:
            said.append(rnd.choice(follow[said[-1]]))
        return " ".join(said)

    rows = [(i, prose(150), "en", "s", 0) for i in range(200)]
    rows += [(1000 + i, sentence(rnd, words, 150), "en", "s", 0) for i in range(5)]
    kept = [r.doc_id for r in quality.score_documents(spark.createDataFrame(rows, DOCS), frequent_pairs=frequent).where("kept").collect()]
    assert sorted(kept) == list(range(200))


def test_nearest_examples_are_exact():
    rnd = random.Random(4)
    counts = lambda: tuple((t, rnd.randrange(1, 4)) for t in sorted(rnd.sample(range(30), rnd.randrange(5))))
    found = [counts() for _ in range(700)]
    index = toxicity.NearestExamples(tuple(map(str, range(30))), list(range(700)), found, [i % 3 == 0 for i in range(700)])
    vectors = [dict(index.vector(c)) for c in found]
    for _ in range(50):
        query = counts()
        own = dict(index.vector(query))
        want = sorted((sum(w * v.get(t, 0) for t, w in own.items()) for v in vectors), reverse=True)[: index.neighbours]
        got = [cosine for cosine, _ in index.nearest(query)]
        assert got == pytest.approx([c for c in want if c > 1e-9][: len(got)], abs=1e-8)
        assert len(got) == sum(c > 1e-9 for c in want)


def test_toxicity_of_held_out_texts(spark):
    rnd = random.Random(5)
    plain = ["the", "rain", "came", "back", "over", "hills", "and", "rivers", "rose", "slowly"]
    # Made-up insults, some of them inflected.
    rude = ["blorkhead", "blorkheads", "snivelgit", "snivelgits"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        rows.append((i, sentence(rnd, plain, 40) + (" " + sentence(rnd, rude, 3) if toxic else ""), "en", "s", 0))
        labels.append((i, 1, int(toxic)))
    rows += [(1000, None, "en", "s", 0), (1001, "", "en", "s", 0), (0, rows[0][1], "en", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([*labels, (1000, None, None)], "doc_id long, quality int, toxic int")
    index = toxicity.fit(toxicity.labelled_examples(docs, known))
    got = {r.doc_id: r for r in toxicity.score_documents(docs, index).collect()}
    held_out = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i in held_out)
    assert not {e.example for r in got.values() for e in r.evidence} & set(held_out)
    assert got[1000].score == got[1001].score < 0.5
    unlabelled = toxicity.fit(toxicity.labelled_examples(docs, known.limit(0)))
    assert toxicity.score_documents(docs, unlabelled).where("score > 0").count() == 0


def shingles(text, width):
    words = [w for w in (text or "").replace("\n", " ").lower().split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_shingle_join_finds_every_link(spark, width, percent, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 20)  # so that groups are split into blocks
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(200)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    shared = sentence(rnd, words, 30)
    for _ in range(25):
        base = sentence(rnd, words, rnd.randrange(20, 120)).split() + shared.split()
        for _ in range(rnd.choice([1, 2, 4, 30 if len(texts) < 60 else 1])):
            copy = list(base)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    ids = rnd.sample(range(1000), len(texts))
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in zip(ids, texts)] + [(ids[9], texts[9], "en", "s", 0)], DOCS)
    sets = {i: shingles(t, width) for i, t in zip(ids, texts)}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = groups_of(sets, links)
    rows = shingle_join.link_documents(docs, width, percent).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in sets}
    assert shingle_join.link_documents(docs.limit(0)).count() == 0


def test_texts_first_meet_without_a_join(spark, monkeypatch):
    plans = []

    def noted(df, *rest):
        if "text" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return map_groups(df, *rest)

    map_groups = shingle_join.map_groups
    monkeypatch.setattr(shingle_join, "map_groups", noted)
    rnd = random.Random(8)
    base = [sentence(rnd, [f"w{i}" for i in range(300)], 80) for _ in range(20)]
    docs = spark.createDataFrame([(i, t + end, "en", "s", 0) for i, (t, end) in enumerate((t, e) for t in base for e in ("", " more"))], DOCS)
    assert {r.component_id for r in shingle_join.link_documents(docs).collect()} == set(range(0, 40, 2))
    assert "Join" not in plans[0]


def test_member_test_is_exact(spark, monkeypatch):
    monkeypatch.setattr(rows, "LEAST_FILTER_BITS", 64)
    monkeypatch.setattr(rows, "MOST_FILTER_BITS", 1 << 12)  # so that many pass by mistake
    ids = spark.range(-3000, 3000)
    test = rows.member_test(ids.where("id % 3 = 0"), ids.where("id % 3 != 0"))
    assert sorted(r.id for r in ids.where(test("id")).collect()) == list(range(-3000, 3000, 3))
    nobody = rows.member_test(ids.limit(0), ids)
    assert ids.where(nobody("id")).isEmpty()


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 40)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(150, 16))
    near = [base[i % 20] + rng.normal(size=16) * 0.12 for i in range(100)]
    vectors = [v.tolist() for v in [*base, *near]] + [base[3].tolist()] * 5 + [(base[4] * 1e-30).tolist()]
    odd = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] + [1.0] * 15, [1.0], []]
    rows = [(i, v, 0, 0) for i, v in enumerate(vectors + odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rep int")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    want = groups_of(range(len(rows)), [(int(a), int(b)) for a, b in np.argwhere(linked)])
    count = [int(n) - 1 for n in linked.sum(axis=1)] + [0] * len(odd)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.link_vectors(df).collect()}
    assert got == {i: (count[i], want[i], want[i] == i) for i in range(len(rows))}
    assert near_vectors.link_vectors(df.limit(0)).count() == 0
    assert near_vectors.link_vectors(df.where("embedding is null")).first().kept


@pytest.mark.parametrize("directions", [2, 3, 5])
def test_vectors_of_few_directions_lose_no_link(spark, monkeypatch, directions):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 50)
    rng = np.random.default_rng(directions)
    vectors = rng.normal(size=(600, directions)) @ rng.normal(size=(directions, 24))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = dict(enumerate((units @ units.T >= 0.9).sum(axis=1) - 1))
    assert {r.vec_id: r.n_links for r in near_vectors.link_vectors(df).collect()} == want


def test_workers_drop_what_finished_operators_remember(spark):
    """Python workers stay for later stages, which need the memory."""
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(32)], "doc_id long, text string").repartition(16)
    index = toxicity.NearestExamples(("bad",), [1, 2], [((0, 1),), ()], [1, 0])
    assert packing.cut_documents(docs).count() == toxicity.score_documents(docs, index).count() == 32

    def remembered(batches):
        for _ in batches:
            names = [type(o).__name__ for o in gc.get_objects()]
            yield pa.RecordBatch.from_pydict({"n": [sum(names.count(n) for n in ("WordEncoder", "NearestExamples"))]})

    look = lambda: spark.range(0, 64, 1, 64).mapInArrow(remembered, "n long").agg({"n": "sum"}).first()[0]
    look()  # workers drop things when their next task begins
    assert look() == 0


def test_batches_of_long_texts_stay_small(spark):
    """However many rows of them a task reads."""
    docs = spark.range(0, 300, 1, 1).selectExpr("id", "repeat('long text ', 10000) AS text")
    size = lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches)
    sizes = [r.size for r in rows.map_arrow(docs, size, "size long").collect()]
    assert sum(sizes) > 300 * 100_000 and max(sizes) < 5_000_000
