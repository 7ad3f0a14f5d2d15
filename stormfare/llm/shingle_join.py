"""Join documents whose sets of word shingles are alike, and group them.

Two sets link when their intersection is at least ``percent`` of their union.
The join is exact and never compares all pairs:

1. Equal sets are joined first; one document stands for them from then on.
2. All shingles have one global order, rare ones first. Sets that link share one
   of the first few shingles of both, so only sets that share such a shingle meet.
   How rare a shingle is comes from a table of counts of fixed size; the order is
   the same everywhere, so its precision matters for speed alone.
3. A set that meets none of like size is left out. Parities of hashed parts then bound
   from below how many shingles two sets don't share, and what is too far from all it
   meets is left out too.
4. The rest meets in prefix trees. Sets that begin alike share the counting of
   their overlap, and a branch is left as soon as what remains of it is too short.

Texts are large and parities small. So each document first meets others once, at a
shingle that it finds in its own text, as looking it up would shuffle the texts. Those
still apart that finer parities leave meet once more, and only what is left then meets
at all the shingles it shares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormfare.llm.components import connected_components
from stormfare.llm.rows import filter_bits, map_arrow, map_batches, map_groups, may_be_among, scatter, scattered_bits, slices, stored, texts
from stormfare.llm.shingles import mix, shingle_hashes, shingle_set

SLOTS = 1 << 16
BLOCK_SETS = 1_000
STEP = 64
FINENESS = 4
MEETINGS = 3


def least_overlap(percent: int, sizes: np.ndarray | int) -> np.ndarray | int:
    """Shingles that two linked sets share at least, if they have ``sizes`` together."""
    return -(-percent * sizes // (100 + percent))


def count_slots(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """How many shingles of all documents fall into each of ``SLOTS`` hash slots."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS, np.int64)
        for part in slices(batches):
            for text in texts(part.column(0)):
                np.add.at(found, (shingle_hashes(text, width) & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        slot = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"slot": slot.astype(np.int32), "n": found[slot]})

    counted = map_arrow(docs.select(text_col), count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(SLOTS, np.int64)
    totals[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    return totals


def first_shingles(found: np.ndarray, slots: np.ndarray, percent: int) -> np.ndarray:
    """The set's shingles of which a linked set shares one among its own first ones."""
    rarity = np.minimum(slots[(found & np.uint64(SLOTS - 1)).astype(np.int64)], (1 << 24) - 1).astype(np.uint64)
    order = np.argsort(rarity << np.uint64(40) | found >> np.uint64(24), kind="stable")
    return found[order[: len(found) - -(-percent * len(found) // 100) + 1]]


def parities(found: np.ndarray, fineness: int = 1) -> bytes:
    """For each hashed part of the set, whether it has an odd number of shingles.

    There are ``fineness`` parts or more for each shingle, always a power of two, so that
    the parities of a larger set can be folded to compare with those of a smaller one.
    """
    parts = max(64, fineness << (len(found) - 1).bit_length()) if len(found) else 64
    part = (mix(found + np.uint64(1)) & np.uint64(parts - 1)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=parts) & 1).tobytes()


def fold(bits: np.ndarray, words: int) -> np.ndarray:
    """Parities of fewer parts, ``words`` times 64."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def may_link(group: pa.Table, percent: int) -> list:
    """Members that can link to one of another component by their sizes and parities."""
    columns = [group.column(c).to_numpy() for c in ("shingle", "a", "b", "rep", "component")]
    component = columns[-1]
    size = group.column("size").to_numpy()
    bits = [np.frombuffer(b, np.uint64) for b in group.column("parities").to_pylist()]
    if len(bits) == 2:  # most groups are pairs
        words, both = min(map(len, bits)), int(size.sum())
        apart = int(np.bitwise_count(fold(bits[0], words) ^ fold(bits[1], words)).sum())
        if component[0] == component[1] or apart > both - 2 * least_overlap(percent, both):
            return []
        return columns
    length = np.array([len(b) for b in bits])
    # Linked sets differ too little in size to be more than one doubling apart.
    levels = {}
    for words in np.unique(length):
        members = np.flatnonzero(length >= words)
        members = members[length[members] <= 4 * words]
        levels[int(words)] = members, np.array([fold(bits[i], words) for i in members])
    near = np.zeros(len(size), bool)
    for i in range(len(size)):
        if near[i]:
            continue
        for words in (int(length[i]), int(length[i]) // 2):
            if words not in levels:
                continue
            members, folded = levels[words]
            both = size[members] + size[i]
            apart = np.bitwise_count(folded ^ fold(bits[i], words)).sum(axis=1)
            partners = members[(apart <= both - 2 * least_overlap(percent, both)) & (component[members] != component[i])]
            if len(partners):
                near[partners] = near[i] = True
    return [c[near] for c in columns]


class Node:
    """A stretch of shingles that some sets go through, and where they go on."""

    __slots__ = ("stretch", "next", "members", "low", "high")

    def __init__(self, stretch: np.ndarray, size: int):
        self.stretch, self.low, self.high = stretch, size, size
        self.next: dict[int, Node] = {}
        self.members: list[int] = []


class PrefixTree:
    """Sets in the order of their hashes, and which of them already hang together."""

    def __init__(self, sets: list[np.ndarray], groups: list[int], percent: int):
        self.sets, self.percent = sets, percent
        self.root = Node(np.zeros(0, np.uint64), len(sets[0]))
        first: dict[int, int] = {}
        self.parent = [first.setdefault(g, i) for i, g in enumerate(groups)]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def insert(self, i: int) -> None:
        rest, size, node = self.sets[i], len(self.sets[i]), self.root
        while True:
            node.low, node.high = min(node.low, size), max(node.high, size)
            if not len(rest):
                node.members.append(i)
                return
            child = node.next.get(int(rest[0]))
            if child is None:
                child = node.next[int(rest[0])] = Node(rest, size)
                child.members.append(i)
                return
            shared = min(len(rest), len(child.stretch))
            differs = np.flatnonzero(rest[:shared] != child.stretch[:shared])
            if len(differs):
                shared = int(differs[0])
            if shared < len(child.stretch):
                upper = Node(child.stretch[:shared], size)
                upper.low, upper.high = child.low, child.high
                child.stretch = child.stretch[shared:]
                upper.next[int(child.stretch[0])] = child
                node.next[int(rest[0])] = child = upper
            rest, node = rest[shared:], child

    def link(self, i: int) -> list[int]:
        """Join set ``i`` with the sets in the tree that it links to and isn't yet joined with."""
        own, found = self.sets[i], []
        waiting = [(self.root, 0, 0, 0)]
        while waiting:
            node, passed, depth, overlap = waiting.pop()
            if not node.next and all(self.find(m) == self.find(i) for m in node.members):
                continue
            need = least_overlap(self.percent, len(own) + node.low)
            for start in range(0, len(node.stretch), STEP):
                part = node.stretch[start : start + STEP]
                at = np.searchsorted(own, part)
                overlap += int((own[np.minimum(at, len(own) - 1)] == part).sum())
                passed, depth = int(at[-1]), depth + len(part)
                if overlap + min(len(own) - passed, node.high - depth) < need:
                    break
            else:
                for m in node.members:
                    if overlap >= least_overlap(self.percent, len(own) + len(self.sets[m])) and self.find(m) != self.find(i):
                        self.parent[self.find(m)] = self.find(i)
                        found.append(m)
                waiting += [(child, passed, depth, overlap) for child in node.next.values()]
        return found


def link_group(group: pa.Table, width: int, percent: int) -> list:
    """Links that join the members of one group, as few as hold them together."""
    ids = group.column("rep").to_numpy()
    sets = [shingle_set(t, width) for t in texts(group.column("text"))]
    tree = PrefixTree(sets, group.column("component").to_pylist(), percent)
    links = []
    for i in sorted(range(len(sets)), key=lambda i: len(sets[i])):
        links += [(ids[i], ids[m]) for m in tree.link(i)]
        tree.insert(i)
    return [np.array(c) for c in zip(*links)]


def link_documents(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id it hangs together with.

    Words are parted by ASCII white space and compared with A-Z in lower case. A
    text with fewer than ``width`` words is one shingle. A null text or one without
    words has none and links with nothing. Rows that repeat an id each get a row.
    """
    slots = count_slots(docs, text_col, width)
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def describe(batch: pa.RecordBatch) -> list:
        sets = [shingle_set(t, width) for t in texts(batch.column(1))]
        sums = [[int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).astype(np.int64)) for s in sets] for k in (0, 0x5BF03635)]
        first = [first_shingles(s, shared.value, percent).astype(np.int64) for s in sets]
        return [batch.column(0), [len(s) for s in sets], *sums, first, [parities(s) for s in sets]]

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = stored(
        map_batches(rows, describe, "id long, size long, key_a long, key_b long, first array<long>, parities binary"),
        "shingle-sets",
    )
    keys = ["size", "key_a", "key_b"]
    equal = stored(sets.where("size > 0").groupBy(*keys).agg(F.min("id").alias("rep")), "equal-sets")

    # Shingles among the first ones of different sets. Most have only one, and two filters of
    # fixed size keep nearly all of those from being shuffled again.
    entries = sets.select("key_a", F.explode("first").alias("shingle"))
    common = stored(
        entries.groupBy("shingle").agg(F.min("key_a").alias("x"), F.max("key_a").alias("y")).where("x < y").select("shingle"),
        "common-shingles",
    )
    filters = docs.sparkSession.sparkContext.broadcast((filter_bits(common), scattered_bits(common, 1), filter_bits(equal.select("rep"))))

    def pick(batch: pa.RecordBatch) -> list:
        """First shingles that others may have too, of documents that may stand for their equals.

        The few that pass by mistake meet nobody, or their own equals.
        """
        is_common, is_common_too, is_rep = filters.value
        batch = batch.filter(pa.array(may_be_among(batch.column(0).to_numpy(), is_rep)))
        first = batch.column(1)
        shingle = first.flatten().to_numpy()
        row = np.repeat(np.arange(len(first)), first.value_lengths().to_numpy())
        here = np.flatnonzero(may_be_among(shingle, is_common))
        here = here[may_be_among(scatter(shingle[here], 1), is_common_too)]
        return [batch.column(0).take(pa.array(row[here])), pa.array(shingle[here]), batch.column(2).take(pa.array(row[here]))]

    members = stored(
        map_batches(sets.select("id", "first", "size").where("size > 0"), pick, "rep long, shingle long, size long"), "common-members"
    )
    # Shingles that the same documents share would show the same again: one of them is enough.
    who = F.pmod(F.xxhash64("rep"), F.lit(1 << 31))
    same = ["n", "who", "least", "most"]
    lists = (
        members.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(who).alias("who"), F.min("rep").alias("least"), F.max("rep").alias("most"))
        .where("n > 1")
        .groupBy(*same)
        .agg(F.min("shingle").alias("shingle"))
        .select("shingle", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    place = ["shingle", "a", "b"]
    in_order = Window.partitionBy(*place).orderBy("size")
    smaller, larger = F.lag("size").over(in_order), F.lead("size").over(in_order)
    meetings = (
        members.join(lists, "shingle")
        .select("rep", "shingle", "size", block.alias("own"), other.alias("other"))
        .select("rep", "shingle", "size", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .withColumn("alike", (100 * smaller >= percent * F.col("size")) | (100 * F.col("size") >= percent * larger))
        .where("alike")
        .withColumn("component", F.col("rep"))
    )

    def near_ones(members: DataFrame, described: DataFrame) -> DataFrame:
        found = members.select("rep", *place, "component").join(described, "rep")
        ddl = "shingle long, a int, b int, rep long, component long"
        return stored(map_groups(found, place, lambda g: may_link(g, percent), ddl), "near-sets")

    near = near_ones(meetings, sets.select(F.col("id").alias("rep"), "size", "parities"))
    wanted = stored(near.select("rep").distinct(), "near-documents")
    places = stored(near.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "near-shingles")
    slot = F.col("shingle").bitwiseAND(SLOTS - 1).cast("int").alias("slot")
    crowds = places.groupBy(slot).agg(F.sum("n").alias("n")).toArrow()
    blocks = np.ones(SLOTS, np.int64)
    blocks[crowds.column("slot").to_numpy()] = -(-crowds.column("n").to_numpy() // BLOCK_SETS)
    meeting_places = docs.sparkSession.sparkContext.broadcast(
        (filter_bits(wanted), scattered_bits(wanted, 1), filter_bits(places), scattered_bits(places.select("shingle"), 1), blocks)
    )

    def read(batch: pa.RecordBatch) -> list:
        """Texts that may link, with finer parities and the smallest shingle where others are met."""
        is_wanted, is_wanted_too, is_place, is_place_too, blocks = meeting_places.value
        ids = batch.column(0).to_numpy()
        batch = batch.filter(pa.array(may_be_among(ids, is_wanted) & may_be_among(scatter(ids, 1), is_wanted_too)))
        found = []
        for i, (rep, text) in enumerate(zip(batch.column(0).to_pylist(), texts(batch.column(1)))):
            own = shingle_set(text, width)
            first = first_shingles(own, shared.value, percent).astype(np.int64)
            first = first[may_be_among(first, is_place)]
            first = first[may_be_among(scatter(first, 1), is_place_too)]
            if len(first):
                shingle = int(first.min())
                block = int(mix(np.array([rep]).astype(np.uint64))[0] % np.uint64(blocks[shingle & (SLOTS - 1)]))
                found.append((i, shingle, block, len(own), parities(own, FINENESS)))
        row, *described = zip(*found) if found else [()] * 5
        row = pa.array(row, pa.int64())
        return [batch.column(0).take(row), batch.column(1).take(row), *map(list, described)]

    ddl = "rep long, text string, shingle long, block int, size long, parities binary"
    written = stored(map_batches(rows, read, ddl), "near-texts")
    fine = written.select("rep", "size", "parities")
    links = None
    for meeting in range(MEETINGS):
        # Where each document goes with its text: to one place, and in the end to all that are left.
        if meeting == 0:
            going, at = written.select("rep", "text", "shingle", "block", F.col("rep").alias("component")), ["shingle", "block"]
        else:
            going, at = near, place
            if meeting < MEETINGS - 1:
                going = near.groupBy("rep", "component").agg(F.min(F.struct(*place)).alias("place")).select("rep", "place.*", "component")
            # Stored, so that Spark knows how small it is and needn't shuffle the texts to join them.
            going = stored(going, "meetings").join(written.select("rep", "text"), "rep")
        found = stored(map_groups(going, at, lambda g: link_group(g, width, percent), "node long, near long"), "set-links")
        links = found if links is None else links.union(found)
        if meeting < MEETINGS - 1:
            joined = near.drop("component").join(connected_components(links), F.col("rep") == F.col("node"), "left").select(
                "rep", *place, F.coalesce("component", "rep").alias("component")
            )
            apart = joined.groupBy(*place).agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").drop("x", "y")
            near = near_ones(stored(joined.join(apart, place), "apart"), fine)
            if near.isEmpty():
                break

    component = equal.join(connected_components(links), F.col("rep") == F.col("node"), "left").select(
        *keys, F.coalesce("component", "rep").alias("component")
    )
    return sets.join(component, keys, "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
