"""Format conversations as training text that reads back to the same turns.

The template marks turns with control strings such as ``[INST]`` and ``</s>``.
A text may hold the same strings, so formatting is a round trip: each turn is
rendered as it is, read back by the parser, and escaped where the result
differs. The whole conversation is then parsed again and compared with its
source; a difference ends the job instead of reaching a training set.

An escaped control string carries a backslash after its first character, and
one that carries some already gets one more. Reading takes one off, so a single
round of escaping always restores the text.

Everything is a Spark SQL expression. A conversation becomes one text, so its
turns meet in one row; they are gathered partly before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands before and after the text of a turn, by role.
MARKS = {
    "system": ("<<SYS>>\n", "\n<</SYS>>"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
# A turn of any other role names it: [ROLE]name[SAYS]text[/ROLE]
OTHER = ("[ROLE]", "[SAYS]", "[/ROLE]")

_CONTROL = r"(?:/?s>|<SYS>>|</SYS>>|/?INST\]|/?ROLE\]|SAYS\])"
_TURN_END = r"(?<=</s>|\[/INST\]|<</SYS>>|\[/ROLE\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{_CONTROL})", "$1$2")


def _render(role: Column, text: Column) -> Column:
    rendered = F.concat(F.lit(OTHER[0]), role, F.lit(OTHER[1]), text, F.lit(OTHER[2]))
    for name, (before, after) in MARKS.items():
        rendered = F.when(role == name, F.concat(F.lit(before), text, F.lit(after))).otherwise(rendered)
    return rendered


def _inside(turn: Column, before: str, after: str) -> Column:
    return F.substring(turn, F.lit(len(before) + 1), F.length(turn) - len(before) - len(after))


def split_turns(formatted: Column) -> Column:
    """The rendered turns of a formatted conversation, marks included."""
    return F.filter(F.split(formatted, _TURN_END), lambda turn: turn != "")


def parse_turn(turn: Column) -> Column:
    """``struct<role, text>`` of one rendered turn."""
    named = _inside(turn, OTHER[0], OTHER[2])
    says = F.instr(named, OTHER[1])
    role = F.when(turn.startswith(OTHER[0]), F.substring(named, F.lit(1), says - 1)).otherwise("assistant")
    text = F.when(
        turn.startswith(OTHER[0]), F.substring(named, says + len(OTHER[1]), F.length(named))
    ).otherwise(_inside(turn, *MARKS["assistant"]))
    for name in ("system", "user"):
        marked = turn.startswith(MARKS[name][0])
        role = F.when(marked, name).otherwise(role)
        text = F.when(marked, _inside(turn, *MARKS[name])).otherwise(text)
    return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))


def parse(formatted: Column) -> Column:
    """``array<struct<role, text>>``: the turns of a formatted conversation."""
    return F.transform(split_turns(formatted), parse_turn)


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_runs``.

    ``loss_runs`` has, for each turn, how many code points of the formatted text
    lie before, under and after the loss mask; only assistants' texts lie under it.

    Turns are ordered by ``order_col``, null first; equal positions by role and
    text. Repeated rows stay. A null text or role counts as empty, and an empty
    turn is still a turn. Without rows there are no conversations.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    plain = turns.select(F.col(id_col), F.col(order_col).alias("position"), role.alias("role"), text.alias("text"))
    same = parse(_render(F.col("role"), F.col("text"))) == F.array(F.struct("role", "text"))
    safe = plain.withColumn("same", same).select(
        id_col,
        "position",
        "role",
        "text",
        F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))).alias("safe_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("safe_text"),
    )
    rendered = safe.select(
        id_col,
        F.struct(
            "position",
            "role",
            "text",
            _render(F.col("safe_role"), F.col("safe_text")).alias("rendered"),
            F.length("safe_text").alias("length"),
        ).alias("turn"),
    )
    whole = rendered.groupBy(id_col).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    before, after = map(len, MARKS["assistant"])

    def run(turn: Column) -> Column:
        said = turn["role"] == "assistant"
        return F.struct(
            F.when(said, before).otherwise(F.length(turn["rendered"])).alias("before"),
            F.when(said, turn["length"]).otherwise(0).alias("under"),
            F.when(said, after).otherwise(0).alias("after"),
        )

    formatted = whole.select(
        id_col,
        F.array_join(F.col("turns")["rendered"], "").alias("formatted"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
        F.transform("turns", run).alias("loss_runs"),
    )
    differs = F.raise_error(F.lit("a formatted conversation doesn't read back to its turns"))
    return formatted.select(
        id_col,
        F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted")).otherwise(differs).alias("formatted"),
        "loss_runs",
    )


def text_under_loss(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    under = lambda turn, run: unescape(F.substring(turn, run["before"] + 1, run["under"]))
    return F.array_join(F.zip_with(split_turns(formatted), loss_runs, under), "")


def describe(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their text."""
    read = formatted.select(
        id_col, "formatted", parse(F.col("formatted")).alias("turns"),
        text_under_loss(F.col("formatted"), F.col("loss_runs")).alias("loss"),
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
