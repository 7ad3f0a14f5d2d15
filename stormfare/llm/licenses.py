"""Find licence notices and identifier tags in texts and evaluate licence expressions.

One Aho-Corasick automaton runs over the words of a text and finds notice
phrases (``under the mit license``) and the tag that announces a licence
expression (``SPDX-License-Identifier:``). The expression behind a tag is read
by a shunting-yard parser with the precedence WITH, AND, OR, and evaluated to
the labels it names and to how restrictive its terms are: AND binds to the
stricter side, OR leaves the choice of the milder one, WITH softens copyleft.

Every text is scanned whole, in the task that read it; nothing is shuffled.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from stormfare.llm.rows import map_batches, texts

# Notice phrases, in words, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICE_PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl-2",
    "eclipse public license": "epl-2",
    "redistribution and use in source and binary forms": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# Identifiers in licence expressions, in lower case and without what says which versions hold, with their labels.
IDENTIFIERS = {
    "0bsd": "bsd",
    "apache-2.0": "apache-2",
    "bsl-1.0": "boost",
    "epl-2.0": "epl-2",
    "mpl-2.0": "mpl-2",
    "unlicense": "public-domain",
}
# Families by the beginning of their identifiers; the first that fits counts. All others are labels themselves.
FAMILIES = {
    "agpl-": "agpl",
    "bsd-": "bsd",
    "cc-by-nc-": "cc-by-nc",
    "cc-by-nd-": "cc-by-nd",
    "cc-by-sa-": "cc-by-sa",
    "cc-by-": "cc-by",
    "cc0-": "cc0",
    "gpl-": "gpl",
    "lgpl-": "lgpl",
}
# Identifiers without a digit that are licences wherever they stand.
PLAIN_IDENTIFIERS = frozenset(["isc", "mit", "unlicense", "zlib"])
# What a tag says when it names no licence.
NO_LICENCE = frozenset(["none", "noassertion"])

# How far a licence restricts reuse: 0 not at all, 1 no reuse. Labels not named here: 0.1.
RESTRICTION = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "mpl-2": 0.4,
    "epl-2": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "all-rights-reserved": 1.0,
}
# The same for labels that are identifiers, by their beginning.
RESTRICTION_BEGINNINGS = {
    "cddl-": 0.4,
    "epl-": 0.4,
    "mpl-": 0.4,
    "gfdl-": 0.6,
    "eupl-": 0.7,
    "osl-": 0.7,
    "sspl-": 0.9,
    "busl-": 0.9,
}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
EXPRESSION_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*(?::LicenseRef-[A-Za-z0-9.-]+)?)")
VERSIONED = re.compile(r"(?=.*[a-z])(?:[a-z].*\d|\d.*-.*\d|0bsd)")
VERSION_RANGE = re.compile(r"(?:\+|-only|-or-later)$")
# What follows an expression's last or inner identifier: an operator, a bracket, or the end of the line or comment.
AFTER_IDENTIFIER = re.compile(r"[ \t]*(?:\)|(?:and|or|with)\b|\*/|-->|[\"'#]|[\r\n]|\Z)", re.IGNORECASE)
TAG_IN_TEXT = re.compile(r"SPDX-License-Identifier[ \t]*:", re.IGNORECASE)

# Word bytes stay, capitals become small, all else separates words.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def restriction(label: str) -> float:
    if label in RESTRICTION:
        return RESTRICTION[label]
    return next((r for beginning, r in RESTRICTION_BEGINNINGS.items() if label.startswith(beginning)), 0.1)


def label_of(identifier: str) -> str:
    """The label of an identifier in lower case, whatever versions it allows."""
    name = VERSION_RANGE.sub("", identifier)
    return IDENTIFIERS.get(name) or next((label for beginning, label in FAMILIES.items() if name.startswith(beginning)), name)


def is_identifier(text: str, token: re.Match, operator: str) -> bool:
    """Whether a token names a licence, known or not, rather than being a word of prose.

    A name with a version does. A plain word (``Ruby``) does if the expression
    goes on or the line ends after it, and no small ``and`` or ``or`` precedes it.
    """
    word = token[1].lower().rstrip(".")
    if word in NO_LICENCE:
        return False
    if VERSION_RANGE.sub("", word) in PLAIN_IDENTIFIERS or VERSIONED.match(word) or word.startswith(("licenseref-", "documentref-")):
        return True
    return word not in PRECEDENCE and not operator.islower() and token[1][-1] != "." and bool(AFTER_IDENTIFIER.match(text, token.end()))


def read_expression(text: str, start: int = 0) -> list[str]:
    """The licence expression that begins at ``start``, in reverse Polish order.

    Reading stops at the first token that can't continue the expression, so
    prose may follow it. An operator without a right side and brackets left
    open are dropped.
    """
    output: list[str] = []
    operators: list[str] = []
    wants_licence, at, written = True, start, ""
    while token := EXPRESSION_TOKEN.match(text, at):
        word = token[1].lower().rstrip(".")
        previous = operators[-1] if operators else ""
        if wants_licence and word == "(":
            operators.append(word)
        elif wants_licence and (previous == "with" or is_identifier(text, token, written)):
            output.append(word)
            wants_licence = False
        elif not wants_licence and word in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[word]:
                output.append(operators.pop())
            operators.append(word)
            wants_licence, written = True, token[1]
        elif not wants_licence and word == ")" and "(" in operators:
            while (top := operators.pop()) != "(":
                output.append(top)
        else:
            break
        at = token.end()
    if wants_licence:
        while operators and operators[-1] == "(":
            operators.pop()
        operators = operators[:-1]
    return output + [o for o in reversed(operators) if o != "("]


def evaluate(postfix: list[str]) -> tuple[frozenset[str], float]:
    """The labels an expression names and the restriction of the terms it grants."""
    stack: list[tuple[frozenset[str], float]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            label = label_of(token)
            stack.append((frozenset([label]), restriction(label)))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left[0], left[1] / 2))
        else:
            stack.append((left[0] | right[0], (min if token == "or" else max)(left[1], right[1])))
    return stack[0] if stack else (frozenset(), 0.0)


@cache
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICE_PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str) -> tuple[int, list[tuple[str, str, int]], float]:
    """Words in the text, findings (kind, label, first word) and the restriction of its terms.

    Kinds are ``base`` and ``notice`` for phrases and ``expression`` for tags.
    """
    words = text.encode("utf-8", "replace").translate(_WORDS).split()
    # One character a byte keeps the automaton on plain one-byte strings.
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    findings: list[tuple[str, str, int]] = []
    strictest, counted, word = 0.0, 0, 0
    tags: list[int] = []
    for end, phrase in automaton().iter(line):
        start = end - len(phrase) - 1
        word += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
        counted = start
        if phrase == TAG:
            tags.append(word)
            continue
        label = BASE_PHRASES.get(phrase) or NOTICE_PHRASES[phrase]
        findings.append(("base" if phrase in BASE_PHRASES else "notice", label, word))
        strictest = max(strictest, restriction(label))
    if tags:
        at, read, inside = 0, 0, False
        for tag in TAG_IN_TEXT.finditer(text):
            # Words are counted from tag to tag; one that runs on across the cut counts once.
            between = text[read : tag.start()].encode("utf-8", "replace").translate(_WORDS)
            at += len(between.split()) - (inside and between[:1] not in (b"", b" "))
            inside = between[-1:] not in (b"", b" ")
            read = tag.start()
            labels, terms = evaluate(read_expression(text, tag.end()))
            findings += [("expression", label, at) for label in sorted(labels)]
            strictest = max(strictest, terms)
    return len(words), findings, strictest


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``findings`` and ``restriction`` (0 free to 1 closed).

    A null or empty text has no words, no findings and restriction 0. Repeated
    rows are scanned each for itself, and findings come in order of the text.
    """
    ids = docs.select(id_col).schema[0].dataType.simpleString()

    def scan(batch: pa.RecordBatch) -> list:
        rows = [scan_text(t) for t in texts(batch.column(1))]
        return [
            batch.column(0),
            [r[0] for r in rows],
            [[dict(zip(("kind", "label", "word"), f)) for f in r[1]] for r in rows],
            [r[2] for r in rows],
        ]

    return map_batches(
        docs.select(id_col, text_col),
        scan,
        f"{id_col} {ids}, n_words long, findings array<struct<kind: string, label: string, word: long>>, restriction double",
    )
