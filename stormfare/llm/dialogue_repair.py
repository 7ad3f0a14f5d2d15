"""Repair the structure of conversations by their lightest derivation.

A conversation should be empty, or begin with at most one system turn and then
alternate between user and assistant, the assistant last. Each turn is kept, told
to another role or deleted, and empty turns are inserted; every edit has a price.

The cheapest repair is found as Knuth finds a lightest derivation. An item says
what it costs to repair everything from some turn on, given the role before it.
A deduction joins an edit with such an item and gives an item that begins earlier
or with another role. Items wait in an agenda ordered by cost, then by the turns
they cover, then by their audit, the initials of their edits. Each deduction
gives an item that comes later in that order, and a lighter part never makes a
heavier whole. So the first time an item is popped, it is final.

Long conversations are cut into blocks that are repaired in different tasks, for
each pair of roles before and after. Whole blocks then take the place of edits in
the same deduction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stormfare.llm.rows import map_groups, slices, stored

SPACES = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What has been said last: nothing, the system, the user or the assistant. Which roles may
# follow, and what has been said last then.
FOLLOWERS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
MAY_END = (0, 3)
EVERY = range(len(FOLLOWERS))

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
RETELL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
BLOCK_TURNS = 2_000

# (what was said last before, cost, letters), by what was said last after.
Edits = tuple[list[tuple[int, int, str]], ...]


def edits_of_turn(initial: str, fault: int) -> Edits:
    """The edits that a turn allows."""
    edits: Edits = tuple([(state, DELETE, "D")] for state in EVERY)
    if fault in (BLANK, DUPLICATE):
        return edits
    extra = UNFINISHED if fault == TRUNCATED else 0
    for state in EVERY:
        for role, after in FOLLOWERS[state].items():
            if role == initial:
                edits[after].append((state, extra, "K"))
            elif role != "s":
                edits[after].append((state, extra + RETELL, "R"))
    return edits


EDITS = {(initial, fault): edits_of_turn(initial, fault) for initial in "sua?" for fault in range(4)}
INSERTS: Edits = tuple(
    [(before, INSERT, "I") for before in EVERY for role, after in FOLLOWERS[before].items() if after == state and role != "s"]
    for state in EVERY
)
NO_INSERTS: Edits = tuple([] for _ in EVERY)


def lightest(steps: list[Edits], inserts: Edits, ends: Iterable[int], goals: Iterable[int]) -> dict[int, tuple[int, str]]:
    """Cost and audit of the cheapest way through all steps from each goal to any of the ends."""
    agenda = [(0, 0, "", end) for end in ends]
    final: set[tuple[int, int]] = set()
    found: dict[int, tuple[int, str]] = {}
    open_goals = set(goals)
    while agenda and open_goals:
        cost, covered, audit, state = heappop(agenda)
        if (covered, state) in final:
            continue
        final.add((covered, state))
        if covered == len(steps):
            found[state] = cost, audit
            open_goals.discard(state)
        else:
            for before, price, letters in steps[-1 - covered][state]:
                if (covered + 1, before) not in final:
                    heappush(agenda, (cost + price, covered + 1, letters + audit, before))
        for before, price, letters in inserts[state]:
            if (covered, before) not in final:
                heappush(agenda, (cost + price, covered, letters + audit, before))
    return found


def legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def one_row(*values: object) -> list[np.ndarray]:
    """A row as columns for ``map_groups``; lists stay whole."""
    columns = [np.empty(1, object) for _ in values]
    for column, value in zip(columns, values):
        column[0] = value
    return columns


BLOCK_DDL = (
    "conversation long, block long, turns long, low long, high long, faults array<long>, illegal long, "
    "first string, last string, costs array<long>, audits array<string>"
)


def repair_block(turns: pa.Table) -> list[np.ndarray]:
    """Faults of a block of turns and its cheapest repairs: one for a whole conversation, else one for each pair of states."""
    turns = turns.take(np.argsort(turns.column("place").to_numpy()))
    positions = np.unique(turns.column("position").drop_null().to_numpy())
    initials, faults = turns.column("initial").to_pylist(), turns.column("fault").to_pylist()
    steps = [EDITS[key] for key in zip(initials, faults)]
    if turns.column("whole")[0].as_py():
        found = [lightest(steps, INSERTS, MAY_END, [0])[0]]
    else:
        by_end = [lightest(steps, INSERTS, [end], EVERY) for end in EVERY]
        found = [by_end[end].get(start, (-1, "")) for start in EVERY for end in EVERY]
    return one_row(
        turns.column("conversation")[0].as_py(),
        turns.column("block")[0].as_py(),
        len(positions),
        int(positions[0]) if len(positions) else None,
        int(positions[-1]) if len(positions) else None,
        np.bincount(faults, minlength=4).tolist(),
        sum(not legal(*pair) for pair in zip(initials, initials[1:])),
        initials[0],
        initials[-1],
        *map(list, zip(*found)),
    )


def join_blocks(blocks: pa.Table) -> list[np.ndarray]:
    """One row like those of ``repair_block`` for all blocks of a conversation."""
    rows = sorted(blocks.to_pylist(), key=lambda r: r["block"])
    steps = []
    for row in rows:
        edits: Edits = tuple([] for _ in EVERY)
        for place, (cost, audit) in enumerate(zip(row["costs"], row["audits"])):
            if cost >= 0:
                edits[place % len(EVERY)].append((place // len(EVERY), cost, audit))
        steps.append(edits)
    cost, audit = lightest(steps, NO_INSERTS, MAY_END, [0])[0]
    placed = [r for r in rows if r["turns"]]
    pairs = list(zip(rows, rows[1:]))
    return one_row(
        rows[0]["conversation"],
        0,
        sum(r["turns"] for r in rows) - sum(a["high"] == b["low"] for a, b in zip(placed, placed[1:])),
        placed[0]["low"] if placed else None,
        placed[-1]["high"] if placed else None,
        np.sum([r["faults"] for r in rows], axis=0).tolist(),
        sum(r["illegal"] for r in rows) + sum(not legal(a["last"], b["first"]) for a, b in pairs),
        rows[0]["first"],
        rows[-1]["last"],
        [cost],
        [audit],
    )


def apply_audits(batches: Iterable[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Repaired turns from rows that hold a conversation's audit first and then its turns in order."""
    edits, state, step, made = iter(""), 0, 0, []

    def next_role() -> str:
        return next(role for role in FOLLOWERS[state] if role != "s")

    for batch in slices(batches):
        for conversation, _, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place < 0:
                edits, state, step = iter(text), 0, 0
                edit = next(edits, "")
            elif edit == "D":
                step, edit = step + 1, next(edits, "")
            else:
                initial = role[0] if edit == "K" else next_role()
                made.append((conversation, step, edit, role if edit == "K" else ROLES[initial], text))
                state = FOLLOWERS[state][initial]
                step, edit = step + 1, next(edits, "")
            while edit == "I":
                initial = next_role()
                made.append((conversation, step, edit, ROLES[initial], ""))
                state = FOLLOWERS[state][initial]
                step, edit = step + 1, next(edits, "")
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), schema)], schema=schema)
            made = []


@dataclass
class Repairs:
    """Per conversation its faults and edits, and the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, block_turns: int = BLOCK_TURNS,
    id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> Repairs:
    """Find faults in conversations and the cheapest edits that give them a proper structure.

    Turns are taken by ``order_col``, null first, and equal ones by role and text.
    A turn's first fault counts: ``blank`` has nothing but white space, ``duplicate``
    repeats the role and text of an earlier turn, ``truncated`` doesn't end with
    ``.``, ``!`` or ``?``. ``gaps`` counts missing positions, ``illegal`` neighbours whose
    roles may not follow each other.

    Keeping a turn is free, telling it to user or assistant costs 3, deletion 4 and
    an inserted empty turn 3. Blank and duplicate turns must go; a truncated one
    that stays adds 3. ``audit`` holds the initials of the edits in order, the least
    in ASCII order of the cheapest. An audit has a letter for each turn and must fit
    in memory; texts needn't.

    ``turns`` has the repaired turns with their ``edit``, one conversation after the
    other, in order. Null roles and texts count as empty, a null id is an id of its
    own, and without rows there are no conversations.
    """
    text, role = F.coalesce(text_col, F.lit("")), F.coalesce(role_col, F.lit(""))
    plain = turns.select(
        F.col(id_col).alias("id"), F.col(order_col).cast("long").alias("position"), role.alias("role"), text.alias("text")
    )
    order = [F.col("id"), F.col("position").asc_nulls_first(), F.col("role"), F.col("text")]
    ranged = plain.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "turns")
    starts = stored(placed.groupBy("id").agg(F.min("place").alias("conversation"), F.count(F.lit(1)).alias("n")), "conversations")

    ending = F.rtrim("text", F.lit(SPACES))
    facts = placed.select(
        "id", "position", "place", "role",
        F.xxhash64("text").alias("digest"), F.xxhash64(F.lit(1), "text").alias("second"), F.length("text").alias("length"),
        (ending == "").alias("blank"), F.right(ending, F.lit(1)).isin(".", "!", "?").alias("ended"),
    )
    said = ["id", "role", "digest", "second", "length"]
    repeated = facts.groupBy(*said).agg(F.min("place").alias("said_first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    repeated = repeated.select(*[F.col(c).alias(f"{c}_said") for c in said], "said_first")
    is_said = [F.col(c).eqNullSafe(F.col(f"{c}_said")) for c in said]
    fault = (
        F.when(F.col("blank"), BLANK).when(F.col("place") > F.col("said_first"), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(0)
    )
    initial = F.left("role", F.lit(1))
    whole = F.col("n") <= block_turns
    judged = (
        facts.join(repeated, is_said, "left")
        .join(starts.withColumnRenamed("id", "start_id"), F.col("id").eqNullSafe(F.col("start_id")))
        .select(
            "conversation",
            F.when(whole, 0).otherwise(F.floor(F.col("place") / block_turns)).cast("long").alias("block"),
            "place",
            "position",
            F.when(initial.isin(*ROLES), initial).otherwise("?").alias("initial"),
            fault.alias("fault"),
            whole.alias("whole"),
        )
    )
    blocks = stored(map_groups(judged, ["conversation", "block"], repair_block, BLOCK_DDL), "repaired-blocks")
    is_whole = F.size("costs") == 1
    joined = map_groups(blocks.where(~is_whole), ["conversation"], join_blocks, BLOCK_DDL)
    repaired = stored(blocks.where(is_whole).union(joined), "repairs")
    summary = repaired.join(starts, "conversation").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps"),
        *[F.col("faults")[code].alias(name) for name, code in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        "illegal",
        F.col("costs")[0].alias("cost"),
        F.col("audits")[0].alias("audit"),
    )

    named = starts.select("id", "conversation")
    audits = repaired.select("conversation", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audits")[0].alias("text"))
    columns = ["id", "conversation", "place", "role", "text"]
    said_turns = placed.join(named.withColumnRenamed("id", "start_id"), F.col("id").eqNullSafe(F.col("start_id")))
    rows = audits.join(named, "conversation").select(*columns).union(said_turns.select(*columns))
    in_order = rows.repartition("conversation").sortWithinPartitions("conversation", "place")
    ddl = f"`{id_col}` {placed.schema['id'].dataType.simpleString()}, step long, edit string, role string, text string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return Repairs(summary, in_order.mapInArrow(lambda batches: apply_audits(batches, schema), ddl))


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for turns that come in order as in ``Repairs``.

    A conversation is hashed turn by turn, so that its size doesn't matter.
    """
    id_field = turns.schema[0]
    ddl = f"`{id_field.name}` {id_field.dataType.simpleString()}, sha256 string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in slices(batches):
            done = []
            for conversation, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conversation != last:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    last, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((last, digest.hexdigest()), schema)], schema=schema)

    return turns.select(id_field.name, "edit", "role", "text").mapInArrow(run, ddl)


def describe_repairs(repairs: Repairs, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the result for each id of ``conversations``.

    A conversation without turns has no faults and needs no edits.
    """
    id_col = conversations.columns[0]
    zero = {name: F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    same = lambda other: F.col(id_col).eqNullSafe(F.col(other))
    summary = repairs.conversations.withColumnRenamed(id_col, "repaired_id")
    digests = digest_turns(repairs.turns).withColumnRenamed(id_col, "digest_id")
    return (
        conversations.select(id_col).distinct().join(summary, same("repaired_id"), "left").join(digests, same("digest_id"), "left")
        .select(
            id_col,
            *zero.values(),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
