"""Toxicity of texts by the votes of their nearest labelled examples.

Terms are whole words and beginnings of words (so that inflected and compounded
insults count as one); those that go with the toxic label are chosen from
labelled texts. Examples and texts are TF-IDF vectors over these terms. An
inverted index keeps, for each term, the greatest weight in every block of
examples: blocks whose bound can't reach the nearest found so far are skipped,
which leaves the exact nearest examples by cosine.

The index is made from at most ``max_examples`` labelled texts, chosen by a hash
of their ids, and is small enough to broadcast. All texts are scored, whole, in
the task that reads them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormfare.llm.rows import map_arrow, map_batches, slices, stored, texts

MAX_EXAMPLES = 10_000
WORD = re.compile(r"\w+")
PREFIXES = range(3, 9)
BLOCK = 64


def terms_of(text: str) -> set[str]:
    """The text's words, ending in a blank, and their beginnings."""
    found = set()
    for word in set(WORD.findall(text.lower())):
        found.add(f"{word} ")
        found.update(word[:n] for n in PREFIXES if n < len(word))
    return found


def count_terms(examples: DataFrame, among: set[str] | None = None) -> dict[str, int]:
    """In how many example texts each term occurs: of ``among``, or of terms in five texts or more."""
    wanted = examples.sparkSession.sparkContext.broadcast(among)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found: Counter[str] = Counter()
            for text in texts(part.column(0)):
                terms = terms_of(text)
                found.update(terms if wanted.value is None else terms & wanted.value)
            yield pa.RecordBatch.from_pydict({"term": list(found), "n": list(found.values())}, pa.schema([("term", pa.string()), ("n", pa.int64())]))

    counted = map_arrow(examples.select("text"), count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rows = counted.where("n >= 5" if among is None else "true").toArrow().to_pydict()
    return dict(zip(rows["term"], rows["n"]))


def association(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a term's counts against independence of the label."""
    total, having = all_toxic + all_clean, toxic + clean
    cells = (
        (toxic, having * all_toxic),
        (clean, having * all_clean),
        (all_toxic - toxic, (total - having) * all_toxic),
        (all_clean - clean, (total - having) * all_clean),
    )
    return 2 * sum(n * math.log(n * total / expected) for n, expected in cells if n > 0)


def choose_terms(toxic: dict[str, int], clean: dict[str, int], all_toxic: int, all_clean: int, least: float = 20.0) -> list[str]:
    """Terms that go with the toxic label, the strongest first."""
    ranked = []
    for term, n in toxic.items():
        other = clean.get(term, 0)
        if n * all_clean > 4 * other * all_toxic:
            strength = association(n, other, all_toxic, all_clean)
            if strength >= least:
                ranked.append((-strength, term))
    return [term for _, term in sorted(ranked)]


@lru_cache(maxsize=8)
def _automaton(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term}", number)
    automaton.make_automaton()
    return automaton


# How often a text holds each term, by the term's number.
Counts = tuple[tuple[int, int], ...]


def find_terms(terms: tuple[str, ...], text: str) -> Counts:
    if not terms:
        return ()
    line = f" {' '.join(WORD.findall(text.lower()))} "
    return tuple(sorted(Counter(number for _, number in _automaton(terms).iter(line)).items()))


class NearestExamples:
    """Exact nearest labelled examples by TF-IDF cosine, from a block-max inverted index."""

    def __init__(self, terms: tuple[str, ...], ids: list, found: list[Counts], labels: list[int], neighbours: int = 15):
        self.terms, self.neighbours = terms, neighbours
        df = Counter(term for counts in found for term, _ in counts)
        self.idf = [math.log((1 + len(found)) / (1 + df[t])) + 1 for t in range(len(terms))]
        self.prior = sum(labels) / len(labels) if labels else 0.0
        empty = [label for counts, label in zip(found, labels) if not counts]
        self.without_terms = (sum(empty) + self.prior) / (len(empty) + 1)
        # Examples with the same leading terms stand together, so that blocks have tight bounds.
        order = sorted((i for i, counts in enumerate(found) if counts), key=lambda i: (found[i], i))
        self.ids = [ids[i] for i in order]
        self.labels = np.array([labels[i] for i in order], float)
        postings: dict[int, list[tuple[int, float]]] = {}
        for place, i in enumerate(order):
            for term, weight in self.vector(found[i]):
                postings.setdefault(term, []).append((place, weight))
        self.blocks = -(-len(order) // BLOCK)
        self.postings, self.bounds = {}, {}
        for term, listed in postings.items():
            places = np.array([p for p, _ in listed])
            weights = np.array([w for _, w in listed])
            bound = np.zeros(self.blocks)
            np.maximum.at(bound, places // BLOCK, weights)
            starts = np.searchsorted(places, np.arange(self.blocks + 1) * BLOCK)
            self.postings[term], self.bounds[term] = (places, weights, starts), bound

    def vector(self, counts: Counts) -> list[tuple[int, float]]:
        weights = [(term, (1 + math.log(n)) * self.idf[term]) for term, n in counts]
        norm = math.sqrt(sum(w * w for _, w in weights))
        return [(term, w / norm) for term, w in weights]

    def nearest(self, counts: Counts) -> list[tuple[float, int]]:
        """Cosine and place of the nearest examples; equal ones in the order of the index."""
        query = [(t, w) for t, w in self.vector(counts) if t in self.postings]
        if not query:
            return []
        bounds = sum(w * self.bounds[t] for t, w in query)
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == self.neighbours and bounds[block] < -best[-1][0] - 1e-9:
                break
            cosines = np.zeros(BLOCK)
            for term, weight in query:
                places, weights, starts = self.postings[term]
                own = slice(starts[block], starts[block + 1])
                cosines[places[own] - block * BLOCK] += weight * weights[own]
            near = [(-round(float(cosines[i]), 9), int(block) * BLOCK + int(i)) for i in np.flatnonzero(cosines)]
            best = sorted(best + near)[: self.neighbours]
        return [(-cosine, place) for cosine, place in best]

    @cached_property
    def judge(self) -> Callable[[Counts], tuple[float, list[dict]]]:
        """``judge_anew`` that remembers recent answers, for as long as this index is in use."""
        return lru_cache(maxsize=50_000)(self.judge_anew)

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "judge"}

    def judge_anew(self, counts: Counts) -> tuple[float, list[dict]]:
        """Score from 0 to 1 and the examples it rests on. Votes count by cosine, the base rate as half a vote."""
        near = self.nearest(counts)
        if not near:
            return self.without_terms, []
        cosines = np.array([c for c, _ in near])
        votes = self.labels[[p for _, p in near]]
        score = float((cosines @ votes + self.prior / 2) / (cosines.sum() + 0.5))
        return score, [{"example": self.ids[p], "cosine": c, "toxic": int(self.labels[p])} for c, p in near]


def may_learn(id_col: str = "doc_id") -> Column:
    """Four fifths of all ids; the labels of the rest are held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0


def labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> DataFrame:
    """``id, text, label`` of at most ``max_examples`` labelled documents that aren't held out."""
    known = labels.where(may_learn(id_col) & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("example_id"), F.col(label_col).cast("int").alias("label")
    )
    chosen = known.orderBy(F.xxhash64("example_id"), "example_id").limit(max_examples)
    # Its size is bounded by max_examples.
    joined = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("example_id"))
    return joined.select(F.col("example_id").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), "label")


def fit(examples: DataFrame) -> NearestExamples:
    """The index of labelled examples; without both labels among them it has no terms."""
    kept = stored(examples, "toxicity-examples")
    toxic, clean = kept.where("label = 1"), kept.where("label = 0")
    totals = {r["label"]: r["count"] for r in kept.groupBy("label").count().collect()}
    terms: tuple[str, ...] = ()
    if totals.get(0) and totals.get(1):
        in_toxic = count_terms(toxic)
        terms = tuple(choose_terms(in_toxic, count_terms(clean, set(in_toxic)), totals[1], totals[0]))

    def find(batch: pa.RecordBatch) -> list:
        found = [find_terms(terms, t) for t in texts(batch.column(1))]
        return [batch.column(0), [[number for term in counts for number in term] for counts in found], batch.column(2)]

    kind = kept.schema["id"].dataType.simpleString()
    rows = map_batches(kept.select("id", "text", "label"), find, f"id {kind}, found array<int>, label int").toArrow()
    ordered = sorted(zip(*(rows.column(i).to_pylist() for i in range(3))))
    found = [tuple(zip(f[::2], f[1::2])) for _, f, _ in ordered]
    return NearestExamples(terms, [i for i, _, _ in ordered], found, [label for _, _, label in ordered])


def score_documents(docs: DataFrame, index: NearestExamples, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``score`` from 0 to 1 and its ``evidence``, the nearest examples.

    A text without any chosen term, a null or empty one too, has the score of
    such examples and no evidence. Equal texts have equal scores.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batch: pa.RecordBatch) -> list:
        judged = [shared.value.judge(find_terms(shared.value.terms, t)) for t in texts(batch.column(1))]
        return [batch.column(0), [s for s, _ in judged], [e for _, e in judged]]

    ddl = f"{id_col} {kind}, score double, evidence array<struct<example: {kind}, cosine: double, toxic: int>>"
    return map_batches(docs.select(id_col, text_col), score, ddl)
