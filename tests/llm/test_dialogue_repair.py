"""Conversation repair, against all possible edits of short conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from stormfare.llm import dialogue_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        ending = text.rstrip(SPACE)
        found.append("blank" if not ending else "duplicate" if (role, text) in seen else "" if ending[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def plain_repair(turns):
    """The best of all edits, grown turn by turn; only the best of equal role sequences is kept."""
    best = {"": (0, "", ())}

    def insert(states):
        for _ in range(2):
            for roles, (cost, audit, result) in list(states.items()):
                for role in ("user", "assistant"):
                    offer(states, roles + role[0], (cost + 3, audit + "I", (*result, (role, ""))))

    def offer(states, roles, new):
        if re.fullmatch("s?(ua)*u?", roles) and (roles not in states or new < states[roles]):
            states[roles] = new

    insert(best)
    for (role, text), fault in zip(turns, faults(turns)):
        after = {}
        for roles, (cost, audit, result) in best.items():
            offer(after, roles, (cost + 4, audit + "D", result))
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 if fault == "truncated" else 0
            offer(after, roles + (role[:1] or "?"), (cost, audit + "K", (*result, (role, text))))
            for other in ("user", "assistant"):
                offer(after, roles + other[0], (cost + 3, audit + "R", (*result, (other, text))))
        insert(after)
        best = after
    return min(v for roles, v in best.items() if re.fullmatch("(s?(ua)+)?", roles))


def made_turns():
    """Made-up turns with every kind of fault."""
    rnd = random.Random(11)
    roles = ["user", "assistant"] * 4 + ["system", "", "tool", None]
    texts = ["Yes.", "No!", "Why?", "cut", "", " \t", None, "é ", "Well.\n", "a. b"] + [f"Said {i}." for i in range(9)]
    return [(c, rnd.choice([None, *range(9)]), rnd.choice(roles), rnd.choice(texts), "x") for c in range(90) for _ in range(rnd.randrange(1, 8))]


@pytest.mark.parametrize("block_turns", [1000, 3])
def test_finds_the_cheapest_edits(spark, block_turns):
    rows = made_turns()
    df = spark.createDataFrame(rows, SCHEMA)
    asked = spark.createDataFrame([(c,) for c in (*range(90), 500)], "conv_id long")
    got = dialogue_repair.describe_repairs(dialogue_repair.repair_conversations(df, block_turns), asked).collect()
    by_id = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_id[conv].append((turn is not None, turn or 0, role or "", text or ""))
    assert sorted(r.conv_id for r in got) == [*range(90), 500]
    for r in got:
        said = sorted(by_id[r.conv_id], key=lambda t: (*t[:2], t[2].encode(), t[3].encode()))
        turns = [t[2:] for t in said]
        cost, audit, result = plain_repair(turns)
        found, places = faults(turns), {t[1] for t in said if t[0]}
        initials = [role[:1] for role, _ in turns]
        assert (r.cost, r.audit) == (cost, audit)
        assert (r.blank, r.duplicate, r.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == (max(places) - min(places) + 1 - len(places) if places else 0)
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in result).encode()).hexdigest()


def test_returns_repaired_turns_in_order(spark):
    # A made-up conversation: the answer comes twice, and the last question has none.
    rows = [(1, 0, "user", "Is it open?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 2, "user", "Until when?")]
    df = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    turns = dialogue_repair.repair_conversations(df).turns.collect()
    assert [(r.edit, r.role, r.text) for r in turns] == [
        ("K", "user", "Is it open?"), ("K", "assistant", "Yes."), ("K", "user", "Until when?"), ("I", "assistant", "")
    ]


def test_a_long_conversation_is_repaired_in_blocks(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(5_000)]
    df = spark.createDataFrame([r for r in rows if r[1] != 2_500], SCHEMA)
    row = dialogue_repair.repair_conversations(df).conversations.first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 3, 5_000)
    assert row.audit.replace("K", "") == "I"


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    repairs = dialogue_repair.repair_conversations(empty)
    assert repairs.conversations.collect() == repairs.turns.collect() == []
