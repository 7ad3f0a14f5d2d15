"""How far the sources of each language diverge in their words, and by which words.

Terms are counted under digests of 8 bytes, and only those are shuffled. A term's
text is looked up again once it is known which terms are common enough: the texts
are read a second time, and of each digest's texts the smallest and largest are
compared. Where they differ, several terms share a digest; those are counted once
more under a digest of their own. Of the terms in the report, text is joined back.

Shares are whole numbers, parts of a billion, so that results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormfare.llm.rows import filter_bits, map_groups, may_be_among, slices, stored
from stormfare.llm.shingles import mix

BLOCK_BYTES = 8 << 20
COUNTED_ROWS = 2_000_000
WHOLE = 1_000_000_000
# Terms whose shares are held as a matrix at a time.
CHUNK_TERMS = 2_048

# The bytes that terms are made of, in lower case, and 0 for all others: A-Z, a-z and all beyond ASCII.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0 for b in range(256)], np.uint8)
_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a column of texts, in lower case, and the row of each."""
    rows = column.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset : rows.offset + len(rows) + 1]
    text = _LETTERS[np.frombuffer(rows.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    inside = text != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(text)]
    begins[borders] = inside[borders]  # a term ends with its text
    starts = np.flatnonzero(begins)
    places = np.concatenate([np.cumsum(inside, dtype=np.int32)[starts] - 1, [np.count_nonzero(inside)]]).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(text[inside])])
    return found, np.searchsorted(offsets, starts, side="right") - 1


def digests(words: pa.Array, bits: int = 64) -> np.ndarray:
    """A hash of each word."""
    if not len(words):
        return np.zeros(0, np.int64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP), dtype=np.uint64)
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts, lengths)
    return (mix(np.add.reduceat(_VALUES[data] * powers[place], starts)) >> np.uint64(64 - bits)).view(np.int64)


def add_up(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each combination of keys once, with the sums of its values."""
    order = np.lexsort(keys)
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    return [k[starts] for k in keys], [np.add.reduceat(v[order], starts) for v in values]


def batch_of(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=[*columns])


def count_terms(docs: DataFrame, bits: int = 64) -> DataFrame:
    """``lang, source, digest, n, docs``: occurrences of terms and the documents that have them, added up by task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        held: list[list[np.ndarray]] = []

        def rows() -> pa.RecordBatch:
            group, digest, n, in_docs = map(np.concatenate, zip(*held))
            held.clear()
            (digest, group), (n, in_docs) = add_up([digest, group], [n, in_docs])
            lang, source = (pa.array(names).take(pa.array(group)) for names in zip(*groups))
            return batch_of({"lang": lang, "source": source, "digest": digest, "n": n, "docs": in_docs})

        for part in slices(batches, BLOCK_BYTES):
            keys = zip(part.column(1).to_pylist(), part.column(2).to_pylist())
            group = np.array([groups.setdefault(key, len(groups)) for key in keys])
            words, row = terms(part.column(0))
            if not len(words):
                continue
            coded = words.dictionary_encode()
            (word, row), (n,) = add_up([coded.indices.to_numpy(), row], [np.ones(len(row), np.int64)])
            (word, of), sums = add_up([word, group[row]], [n, np.ones(len(row), np.int64)])
            held.append([of, digests(coded.dictionary, bits)[word], *sums])
            if sum(len(part[0]) for part in held) > COUNTED_ROWS:
                yield rows()
        if held:
            yield rows()

    return docs.mapInArrow(run, "lang string, source string, digest long, n long, docs long")


def find_texts(docs: DataFrame, wanted: DataFrame, bits: int = 64) -> DataFrame:
    """``digest, text``: each different term that has a digest of ``wanted``."""
    among = docs.sparkSession.sparkContext.broadcast(filter_bits(wanted))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, BLOCK_BYTES):
            different = terms(part.column(0))[0].unique()
            digest = digests(different, bits)
            here = may_be_among(digest, among.value)
            yield batch_of({"digest": digest[here], "text": different.filter(pa.array(here)).cast(pa.string())})

    found = docs.select("text").mapInArrow(run, "digest long, text string").distinct()
    return found.join(wanted, "digest", "left_semi")


def count_texts(docs: DataFrame, texts: DataFrame, bits: int = 64) -> DataFrame:
    """``lang, source, digest, text, n, docs`` of few given terms, one row for each document that has them."""
    among = docs.sparkSession.sparkContext.broadcast(filter_bits(texts.select("digest")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, BLOCK_BYTES):
            words, row = terms(part.column(0))
            if not len(words):
                continue
            coded = words.dictionary_encode()
            word, digest = coded.indices.to_numpy(), digests(coded.dictionary, bits)
            here = may_be_among(digest, among.value)[word]
            if here.any():
                (word, row), (n,) = add_up([word[here], row[here]], [np.ones(np.count_nonzero(here), np.int64)])
                text = coded.dictionary.take(pa.array(word)).cast(pa.string())
                lang, source = (part.column(c).take(pa.array(row)) for c in (1, 2))
                yield batch_of({"lang": lang, "source": source, "digest": digest[word], "text": text, "n": n, "docs": np.ones(len(n), np.int64)})

    return docs.mapInArrow(run, "lang string, source string, digest long, text string, n long, docs long")


def common_terms(counted: DataFrame, min_docs: int, term: list[str]) -> DataFrame:
    """``lang, source``, the columns of ``term`` and ``n`` for terms in at least ``min_docs`` documents of their language."""
    in_docs = F.sum("docs").over(Window.partitionBy("lang", *term))
    kept = counted.withColumn("in_docs", in_docs).where(F.col("in_docs") >= min_docs)
    return kept.groupBy("lang", *term, "source").agg(F.sum("n").alias("n")).select("lang", "source", *term, "n")


def share(n: Column, total: Column, kinds: Column) -> Column:
    """A term's smoothed share of all occurrences in parts of a billion; 1 if there are no terms at all."""
    return F.when(kinds == 0, 1).otherwise(1 + whole_part(WHOLE * (n + 2), total + 2 * kinds))


def whole_part(a: Column, b: Column) -> Column:
    """``a / b`` for whole numbers from 0, rounded down without passing through floating point."""
    return F.call_function("div", a, b)


def compare_sources(group: pa.Table, source_block: int) -> list:
    """The divergence of all pairs of sources over the terms of one chunk.

    Rows without a digest name the sources and their shares of terms that they lack.
    """
    from_block, to_block, chunk = (group.column(c)[0].as_py() for c in ("a", "b", "chunk"))
    is_source = group.column("digest").is_null().to_numpy(zero_copy_only=False)
    sources = group.filter(pa.array(is_source))
    rows = group.filter(pa.array(~is_source))
    number = sources.column("number").to_numpy()
    order = np.argsort(number)
    number, absent = number[order], sources.column("p").to_numpy()[order]
    blocks = number // source_block
    left, right = np.flatnonzero(blocks == from_block), np.flatnonzero(blocks == to_block)

    def diverge(p: np.ndarray) -> np.ndarray:
        """Sums over terms (rows of ``p``), by left and right source."""
        return np.array([((p[:, right] - p[:, [i]]) ** 2 // (p[:, right] + p[:, [i]])).sum(axis=0) for i in left])

    without = diverge(absent[None, :])
    kinds = sources.column("kinds")[0].as_py()
    total = without * (kinds if chunk == 0 else 0)
    if len(rows):
        digest, part = rows.column("digest").to_numpy(), rows.column("part").to_numpy()
        by_term = np.lexsort([part, digest])
        digest, part = digest[by_term], part[by_term]
        term = np.concatenate([[0], np.cumsum((digest[1:] != digest[:-1]) | (part[1:] != part[:-1]))])
        member = np.searchsorted(number, rows.column("number").to_numpy()[by_term])
        p = rows.column("p").to_numpy()[by_term]
        for start in range(0, int(term[-1]) + 1, CHUNK_TERMS):
            here = slice(*np.searchsorted(term, [start, start + CHUNK_TERMS]))
            shares = np.tile(absent, (int(term[here][-1]) - start + 1, 1))
            shares[term[here] - start, member[here]] = p[here]
            total += diverge(shares) - len(shares) * without
    names = np.array(sources.column("source").to_pylist(), object)[order]
    i, j = (m.ravel() for m in np.meshgrid(left, right, indexing="ij"))
    found = [names[i], names[j], total.ravel()]
    if from_block != to_block:
        found = [np.concatenate(pair) for pair in ([found[0], found[1]], [found[1], found[0]], [found[2], found[2]])]
    apart = found[0] != found[1]
    lang = np.full(len(apart), group.column("lang")[0].as_py(), object)
    return [c[apart] for c in (lang, *found)]


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10, digest_bits: int = 64,
    source_block: int = 128, chunk_rows: int = 200_000, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """How far sources of a language diverge from each other, and the terms that stand out in each.

    Terms are runs of letters and characters beyond ASCII, with A-Z in lower case.
    A language keeps those in at least ``min_docs`` of its documents. A term's share
    ``p`` in a source or language is ``1 + (count + 2) / (all + 2 * terms)`` in parts of
    a billion, rounded down, and two shares diverge by ``(p - q)^2 / (p + q)``.

    Rows of part ``pair`` give the divergence from each other source (``item``), summed
    over all terms; a source without terms has them too. Rows of part ``term`` give
    the ``top_terms`` terms that exceed their share in the whole language most.
    Equal values are ranked by ``item``.

    Null texts, languages and sources are taken for empty ones. Repeated rows count
    each. An empty table gives an empty result.

    Tasks compare two blocks of ``source_block`` sources each over about ``chunk_rows``
    counts.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    counted = count_terms(filled, digest_bits).repartition("lang", "digest")
    common = stored(common_terms(counted, min_docs, ["digest"]), "common-terms")
    wanted = stored(common.select("digest").distinct(), "digests")
    texts = find_texts(filled, wanted, digest_bits).groupBy("digest").agg(F.min("text").alias("text"), F.max("text").alias("last"))
    texts = stored(texts, "term-texts")
    shared = texts.where("text != last").select("digest")
    common, texts = common.withColumn("part", F.lit(0)), texts.where("text = last").select("digest", F.lit(0).alias("part"), "text")
    if not shared.isEmpty():
        # Terms that share a digest are told apart by their place among its texts.
        again = count_texts(filled, shared, digest_bits).join(shared, "digest", "left_semi")
        split = common_terms(again, min_docs, ["digest", "text"])
        split = stored(split.withColumn("part", F.dense_rank().over(Window.partitionBy("digest").orderBy("text"))), "split-terms")
        columns = ["lang", "source", "digest", "n", "part"]
        common = common.join(shared, "digest", "left_anti").select(*columns).union(split.select(*columns))
        texts = texts.union(split.select("digest", "part", "text").distinct())

    term = ["lang", "digest", "part"]
    by_lang = stored(common.groupBy(*term).agg(F.sum("n").alias("lang_n")), "language-terms")
    langs = by_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("kinds"), F.sum("lang_n").alias("lang_all"))
    totals = common.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    in_lang = Window.partitionBy("lang")
    sources = stored(
        filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
            "lang", "source",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("all", "kinds", "lang_all")],
            (F.row_number().over(in_lang.orderBy("source")) - 1).cast("long").alias("number"),
            F.ceil(F.count(F.lit(1)).over(in_lang) / source_block).alias("blocks"),
        ),
        "sources",
    )
    shares = common.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("all"), F.col("kinds")))

    chunks = 1 + common.count() // chunk_rows
    absent = sources.select(
        "lang", "source", "number", "blocks", "kinds", share(F.lit(0), F.col("all"), F.col("kinds")).alias("p"),
        F.lit(None).cast("long").alias("digest"), F.lit(0).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
    )
    present = shares.select(
        "lang", F.lit("").alias("source"), "number", "blocks", "kinds", "p", "digest", "part",
        F.pmod(F.xxhash64("digest", "part"), F.lit(chunks)).cast("int").alias("chunk"),
    )
    own = F.floor(F.col("number") / source_block)
    tiles = absent.union(present).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tiles = tiles.select("*", F.least(own, "other").alias("a"), F.greatest(own, "other").alias("b")).drop("other", "blocks")
    compared = map_groups(tiles, ["lang", "a", "b", "chunk"], lambda g: compare_sources(g, source_block), "lang string, source string, item string, value long")
    pairs = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    p, q = F.col("p"), share(F.col("lang_n"), F.col("lang_all"), F.col("kinds"))
    exceeds = shares.join(by_lang, term).withColumn("q", q).where("p > q")
    valued = exceeds.withColumn("value", whole_part((p - F.col("q")) * (p - F.col("q")), p + F.col("q")))
    in_source = Window.partitionBy("lang", "source")
    # Terms as far as the last of the ranks asked for, ties included, get their texts.
    leading = valued.withColumn("place", F.rank().over(in_source.orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    named = leading.join(texts, ["digest", "part"]).select("lang", "source", F.col("text").alias("item"), "value")

    columns = ["lang", "source", "part", "item", "value", "rank"]
    rank = F.row_number().over(in_source.orderBy(F.desc("value"), "item"))
    pairs = pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank"))
    named = named.select("*", F.lit("term").alias("part"), rank.alias("rank")).where(F.col("rank") <= top_terms)
    return pairs.select(*columns).union(named.select(*columns))
