"""Quality rules: simple counts of a text, and the perplexity of its subwords.

A modified Kneser-Ney model of all texts gives each text its perplexity. It reads
subwords: words and the space behind them, three characters at a time, each after
the one before it. Texts far below what is usual in their language repeat or shout;
far above are tables, codes and noise. Both are rejected, and so are texts whose words
follow each other in no usual order.

The pairs of subwords grow with the texts. They are counted as sorted arrays of
hashes, split by range, which tasks merge range by range. The most frequent ones
are broadcast; texts look up the others by a join. What single subwords need is
bounded by their number, 64^3. The order of words is judged by classes, 4,096 by the
words' hashes, so that a table of all their pairs has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormfare.llm.rows import filter_bits, map_arrow, map_batches, map_groups, may_be_among, slices, stored, texts
from stormfare.llm.shingles import CASED_VALUES, mix, word_hashes

BITS = 6
PIECE = 3
PIECES = 1 << BITS * PIECE
PAIR_BITS = 2 * BITS * PIECE
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

# Pairs that are broadcast, at 12 bytes each.
FREQUENT_PAIRS = 4_000_000
COUNTED_PAIRS = 4_000_000
TEXT_BYTES = 1 << 20
CLASS_BITS = 12
CLASSES = 1 << CLASS_BITS
_MASK = np.uint64((1 << PAIR_BITS) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# 1-26 letters, 27 capitals, 28 digits, 29 line ends, 30 other spaces, 31-47 ASCII marks,
# 48-63 bytes of other characters. 0 fills up the last subword of a word.
_FOLD = np.array(
    [
        b - 96 if 97 <= b <= 122
        else 27 if 65 <= b <= 90
        else 28 if 48 <= b <= 57
        else 29 if b == 10
        else 30 if b <= 32
        else 31 + b % 17 if b < 128
        else 48 + b % 16
        for b in range(256)
    ],
    np.uint8,
)
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_IS_LETTER = (_FOLD <= 28) | (_FOLD >= 48)


def blocks(data: bytes) -> Iterator[bytes]:
    """The bytes in parts that end before a word, so that arrays over very long texts stay small."""
    at = 0
    while len(data) - at > TEXT_BYTES:
        space = max(data.rfind(s, at, at + TEXT_BYTES) for s in (b" ", b"\n"))
        end = space + 1 if space >= at else at + TEXT_BYTES
        yield data[at:end]
        at = end
    yield data[at:]


def subword_pairs(data: bytes) -> np.ndarray:
    """Each subword with the one before it, which takes the upper bits; 0 stands before the first."""
    codes = np.frombuffer(data, np.uint8)
    if not len(codes):
        return np.zeros(0, np.uint64)
    space = _IS_SPACE[codes]
    begins = np.concatenate([[True], space[:-1] & ~space[1:]])
    at = np.arange(len(codes), dtype=np.int32)
    place = at - np.maximum.accumulate(np.where(begins, at, 0))
    padded = np.concatenate([_FOLD[codes], np.zeros(PIECE - 1, np.uint8)])
    ends = np.concatenate([begins, np.ones(PIECE - 1, bool)])
    starts = np.flatnonzero(place % PIECE == 0)
    pieces, inside = padded[starts].astype(np.uint64), np.ones(len(starts), bool)
    for i in range(1, PIECE):
        inside &= ~ends[starts + i]
        pieces = pieces << np.uint64(BITS) | np.where(inside, padded[starts + i], 0).astype(np.uint64)
    before = np.concatenate([np.zeros(1, np.uint64), pieces[:-1]])
    return before << np.uint64(BITS * PIECE) | pieces


def add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, sorted, with the sum of its counts."""
    order = np.argsort(keys)
    keys, starts = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(n[order], starts) if len(n) else n


def pack_counts(keys: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted keys as steps, and their counts, byte by byte of equal rank, which compresses well."""
    planes = [np.ascontiguousarray(c.view(np.uint8).reshape(-1, 8).T).tobytes() for c in (np.diff(keys, prepend=np.uint64(0)), n)]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack_counts(packed: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(packed, 16 * size, codec="zstd", asbytes=True), np.uint8).reshape(16, size)
    steps, n = (np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in (planes[:8], planes[8:]))
    return np.cumsum(steps, dtype=np.uint64), n


def count_pairs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``pair, n``: how often each pair of subwords occurs in all texts."""
    # Ranges of hashes, more on a larger cluster, so that one fits in memory.
    parts = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = np.uint64(-(-(1 << PAIR_BITS) // parts))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]

        def merge() -> tuple[np.ndarray, np.ndarray]:
            return add_up(*map(np.concatenate, zip(*held)))

        def ranges() -> pa.RecordBatch:
            keys, n = merge()
            part, starts = np.unique(keys // width, return_index=True)
            ends = [*starts[1:], len(keys)]
            packed = [pack_counts(keys[a:b], n[a:b]) for a, b in zip(starts, ends)]
            return pa.RecordBatch.from_pydict({"part": part.astype(np.int64), "size": np.array(ends) - starts, "packed": packed})

        for part in slices(batches):
            found = [subword_pairs(block) for t in texts(part.column(0)) for block in blocks(t.encode("utf-8", "replace"))]
            pairs, n = np.unique(np.concatenate(found), return_counts=True)
            held.append((pairs * _MIX & _MASK, n.astype(np.uint64)))
            if sum(len(keys) for keys, _ in held) > COUNTED_PAIRS:
                held = [merge()]
                if len(held[0][0]) > COUNTED_PAIRS // 2:
                    yield ranges()
                    held = held[:0]
        if held:
            yield ranges()

    def merge_range(group: pa.Table) -> list:
        counts = [unpack_counts(*row) for row in zip(*(group.column(c).to_pylist() for c in ("packed", "size")))]
        keys, n = add_up(*map(np.concatenate, zip(*counts)))
        return [(keys * _UNMIX & _MASK).astype(np.int64), n.astype(np.int64)]

    packed = map_arrow(docs.select(text_col), count, "part long, size long, packed binary")
    return map_groups(packed, ["part"], merge_range, "pair long, n long")


def discounts(having: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more give away, from how many counts there are of 1, 2, 3 and 4."""
    having = [max(1, n) for n in having]
    base = having[0] / (having[0] + 2 * having[1])
    return np.array([0.0] + [min(0.95 * i, max(0.05, i - (i + 1) * base * having[i] / having[i - 1])) for i in (1, 2, 3)])


@dataclass
class KneserNey:
    """An interpolated model of subwords with modified Kneser-Ney discounts.

    ``totals`` and ``rest`` have, for each subword, how often it stands before another
    and the share that it leaves to ``log_single``, the probability of a subword after
    anything. ``pairs`` are the most frequent ones, sorted, with their counts ``n``;
    ``others`` is a filter of those that aren't among them.
    """

    totals: np.ndarray
    rest: np.ndarray
    single: np.ndarray
    off: np.ndarray
    pairs: np.ndarray
    n: np.ndarray
    others: np.ndarray | None = None

    def without_pair(self, pairs: np.ndarray) -> np.ndarray:
        """Log probabilities of second subwords as far as the pair itself isn't known."""
        return np.log(self.rest[pairs >> BITS * PIECE] * self.single[pairs & PIECES - 1])

    def gain(self, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What knowing that a pair occurs ``n`` times adds to its log probability."""
        own = (n - self.off[np.minimum(n, 3)]) / self.totals[pairs >> BITS * PIECE]
        return np.log1p(own / np.exp(self.without_pair(pairs)))

    def read(self, text: str) -> tuple[float, int, np.ndarray, np.ndarray]:
        """A text's log probability, its letters and digits, and the pairs still to be looked up with their counts."""
        log_p, letters, asked = 0.0, 0, []
        for block in blocks(text.encode("utf-8", "replace")):
            pairs, times = np.unique(subword_pairs(block).astype(np.int64), return_counts=True)
            letters += int(_IS_LETTER[np.frombuffer(block, np.uint8)].sum())
            log_p += float((self.without_pair(pairs) * times).sum())
            place = np.minimum(np.searchsorted(self.pairs, pairs), max(0, len(self.pairs) - 1))
            known = self.pairs[place] == pairs if len(self.pairs) else np.zeros(len(pairs), bool)
            log_p += float((self.gain(pairs[known], self.n[place[known]]) * times[known]).sum())
            if self.others is not None:
                open_ = ~known & may_be_among(pairs, self.others)
                asked.append((pairs[open_], times[open_]))
        pairs, times = map(np.concatenate, zip(*asked)) if asked else (np.zeros(0, np.int64),) * 2
        return log_p, letters, pairs, times


def fit(counted: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> tuple[KneserNey, DataFrame | None]:
    """The model of counted pairs, and ``pair, gain`` of those too many to broadcast, if any."""
    first, second = F.shiftright("pair", BITS * PIECE), F.col("pair").bitwiseAND(PIECES - 1)
    some = lambda low, high: F.count_if(F.col("n").between(low, high))
    # At most 64^3 rows each.
    before = counted.groupBy(first.alias("piece")).agg(F.sum("n"), some(1, 1), some(2, 2), some(3, 1 << 62)).toArrow()
    after = counted.groupBy(second.alias("piece")).agg(F.count(F.lit(1)).alias("n")).toArrow()
    sizes = {r.n: r["count"] for r in counted.groupBy(F.least("n", F.lit(1 << 20)).alias("n")).count().collect()}

    off = discounts([sizes.get(i, 0) for i in (1, 2, 3, 4)])
    piece, total, *having = (c.to_numpy() for c in before.columns)
    totals, rest = np.ones(PIECES), np.ones(PIECES)
    totals[piece] = total
    rest[piece] = np.array(having).T @ off[1:] / total if len(piece) else 1
    # Single subwords count the different ones seen before them.
    piece, n = (c.to_numpy() for c in after.columns)
    single_off = discounts([int((n == i).sum()) for i in (1, 2, 3, 4)])[np.minimum(n, 3)]
    single = np.full(PIECES, single_off.sum() / max(1, n.sum()) / PIECES if len(n) else 1 / PIECES)
    single[piece] += (n - single_off) / max(1, n.sum())

    room, least = frequent_pairs, 1
    for n in sorted(sizes, reverse=True):
        room -= sizes[n]
        if room < 0:
            least = n + 1
            break
    rows = counted.where(F.col("n") >= least).toArrow()
    pairs, n = (rows.column(c).to_numpy() for c in ("pair", "n"))
    order = np.argsort(pairs)
    model = KneserNey(totals, rest, single, off, pairs[order], n[order].astype(np.uint32))
    if least == 1:
        return model, None
    rare = counted.where(F.col("n") < least)
    alone = replace(model, pairs=model.pairs[:0], n=model.n[:0])
    gains = map_batches(rare, lambda b: [b.column(0), alone.gain(b.column(0).to_numpy(), b.column(1).to_numpy())], "pair long, gain double")
    return replace(model, others=filter_bits(rare.select("pair"))), gains


def add_rare_pairs(scored: DataFrame, gains: DataFrame) -> DataFrame:
    """The rows with what their rare pairs add to ``log_p``."""
    asked = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("a")).select("row", "a.*").withColumnRenamed("pairs", "pair")
    added = asked.join(gains, "pair").groupBy("row").agg(F.sum(F.col("gain") * F.col("times")).alias("added"))
    return scored.join(added, "row", "left").withColumn("log_p", F.col("log_p") + F.coalesce("added", F.lit(0.0))).drop("added")


def hash_words(text: str) -> np.ndarray:
    return word_hashes(text, CASED_VALUES)


def class_pairs(words: np.ndarray) -> np.ndarray:
    """The classes of each two words in a row as one number."""
    classes = (words >> np.uint64(64 - CLASS_BITS)).astype(np.int32)
    return classes[:-1] << CLASS_BITS | classes[1:]


def count_classes(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often words of each class (rows) stand before words of each class (columns)."""

    def pack(first: int, n: np.ndarray) -> tuple[int, bytes]:
        return first, pa.compress(np.ascontiguousarray(n.astype(np.int64).view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)

    def unpack(packed: bytes) -> np.ndarray:
        planes = np.frombuffer(pa.decompress(packed, 8 * CLASSES, codec="zstd", asbytes=True), np.uint8).reshape(8, -1)
        return np.ascontiguousarray(planes.T).view(np.int64).ravel()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(CLASSES * CLASSES, np.int32)
        for part in slices(batches):
            pairs, times = np.unique(np.concatenate([class_pairs(hash_words(t)) for t in texts(part.column(0))]), return_counts=True)
            n[pairs] += times.astype(np.int32)
        rows = n.reshape(CLASSES, CLASSES)
        packed = [pack(first, rows[first]) for first in np.flatnonzero(rows.any(axis=1))]
        if packed:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed), (pa.int64(), pa.binary()))], names=["first", "packed"])

    def merge(group: pa.Table) -> list:
        first, packed = pack(group.column("first")[0].as_py(), sum(map(unpack, group.column("packed").to_pylist())))
        return [np.array([first]), np.array([packed], object)]

    counted = map_arrow(docs.select(text_col), count, "first long, packed binary")
    total = np.zeros((CLASSES, CLASSES), np.uint32)
    for row in map_groups(counted, ["first"], merge, "first long, packed binary").toArrow().to_pylist():  # at most 4,096
        total[row["first"]] = np.minimum(unpack(row["packed"]), (1 << 32) - 1)
    return total


def order_gains(n: np.ndarray) -> np.ndarray:
    """How much likelier each class is after each other one than at any place, as logarithms.

    A Kneser-Ney model over classes. The occurrence that is looked up doesn't count.
    """
    single = (n > 0).sum(axis=0) + 1.0
    single /= single.sum()
    off = discounts([int((n == i + 1).sum()) for i in (1, 2, 3, 4)])
    gains = np.empty(n.shape, np.float16)
    for first, row in enumerate(n):  # one at a time, as wide numbers take room
        row = np.maximum(row.astype(np.int64) - 1, 0)
        total, given = max(1, row.sum()), off[np.minimum(row, 3)]
        rest = given.sum() / total if row.any() else 1
        gains[first] = np.log((row - given) / total / single + rest)
    return gains


def count_text(text: str, words: np.ndarray | None = None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and words in repeated three-word windows."""
    data = text.encode("utf-8", "replace")
    words = hash_words(text) if words is None else words
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    repeated = np.zeros(len(words), bool)
    if len(words) > 3:
        windows = mix((words[:-2] * _MIX + words[1:-1]) * _MIX + words[2:])
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        often = np.concatenate([order[1:][same], order[:-1][same]])
        for i in range(3):
            repeated[often + i] = True
    return (
        len(words),
        len(text) - len(data) + len(data.translate(None, SPACES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        int(repeated.sum()),
    )


def score_documents(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    band_spreads: float = 4.0,
    least_spread: float = 0.03,
    least_order_spread: float = 0.25,
    frequent_pairs: int = FREQUENT_PAIRS,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per document: its counts, log perplexity, the band of its language and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or more
    than ``max_repeat_percent`` percent of them in repeated windows. Its log
    perplexity is counted for each letter or digit, so that marks between them add to
    it. The band of a language is the median of its texts that pass, give or take
    ``band_spreads`` times the distance between their quartiles, taken as
    ``least_spread`` at least. Copies count once there. ``order_gain``, how much likelier its
    words are for the ones before them, has a lower limit of the same kind, below the
    lower quartile.

    A null text is empty and fails, and a text without letters or digits isn't kept. A
    null language is a language of its own. Repeated rows each get a row. An empty
    table gives an empty result. Very long texts are read in blocks.
    """
    model, gains = fit(stored(count_pairs(docs, text_col), "subword-pairs"), frequent_pairs)
    shared = docs.sparkSession.sparkContext.broadcast((model, order_gains(count_classes(docs, text_col)).ravel()))
    kinds = [f.dataType.simpleString() for f in docs.select(id_col, lang_col).schema]

    def score(batch: pa.RecordBatch) -> list:
        model, gains = shared.value
        rows = texts(batch.column(2))
        words = [*map(hash_words, rows)]
        order = [float(gains[pairs].mean(dtype=np.float64)) if len(pairs) else 0.0 for pairs in map(class_pairs, words)]
        return [batch.column(0), batch.column(1), *map(list, zip(*map(count_text, rows, words))), order, *map(list, zip(*map(model.read, rows)))]

    ddl = (
        f"`{id_col}` {kinds[0]}, `{lang_col}` {kinds[1]}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, order_gain double, log_p double, letters long, pairs array<long>, times array<long>"
    )
    read = map_batches(docs.select(id_col, lang_col, text_col), score, ddl)
    scored = stored(read.withColumn("row", F.monotonically_increasing_id()), "quality")
    if gains is not None:
        scored = stored(add_rare_pairs(scored, gains), "quality-pairs")
    scored = scored.withColumn("log_perplexity", F.when(F.col("letters") > 0, -F.col("log_p") / F.col("letters")))
    scored = scored.drop("log_p", "letters", "pairs", "times", "row").withColumn(
        "base_failed",
        (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
    )
    measures = ["log_perplexity", "order_gain"]
    passing = scored.where(~F.col("base_failed")).select(F.col(lang_col).alias("band_lang"), *measures).distinct()
    quartiles = passing.groupBy("band_lang").agg(*[F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(m) for m in measures])
    reach, order_reach = (
        band_spreads * F.greatest(F.col(m)[2] - F.col(m)[0], F.lit(least)) for m, least in zip(measures, (least_spread, least_order_spread))
    )
    middle = F.col("log_perplexity")[1]
    bands = quartiles.select(
        "band_lang", (middle - reach).alias("lower"), (middle + reach).alias("upper"), (F.col("order_gain")[0] - order_reach).alias("order_lower")
    )
    inside = F.col("log_perplexity").between(F.col("lower"), F.col("upper")) & (F.col("order_gain") >= F.col("order_lower"))
    return (
        scored.join(bands, F.col(lang_col).eqNullSafe(F.col("band_lang")), "left")
        .drop("band_lang")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
    )
