"""The divergence of sources, against a plain count."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stormfare.llm import source_terms

SCHEMA = "doc_id long, text string, lang string, source string, n long"
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def plain_audit(rows, min_docs, top):
    counts, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]
        counts[lang, source].update(found)
        in_docs[lang].update(set(found))
        sources[lang].add(source)
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        p = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in names if o != s]
            terms = [(t, f(p[s][t], whole[t])) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                result |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return result


def made_rows():
    rnd = random.Random(4)
    words = ["The", "the", "État", "état", "ÉTAT", "naïve", "x", "日本", "a" * 3000, "\U0001f600", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = []
    for i in range(400):
        lang = rnd.choice(["en", "en", "fr", None])
        source = rnd.choice(["hot", "hot", "hot", "b", "Z", "é", None, ""])
        text = rnd.choice([" ", "-", "1", "\n", "_"]).join(rnd.choices(words, k=rnd.randrange(0, 30)))
        rows.append((i, text, lang, source, None))
    rows += [(None, None, "en", "no terms", 1), (1, "rare", "xx", "one", 1), (1, "rare", "xx", "two", 1)]
    return rows + rows[:3]


@pytest.mark.parametrize("digest_bits, source_block, chunk_rows", [(64, 128, 200_000), (4, 128, 30), (64, 2, 30)])
def test_equals_a_plain_count(spark, digest_bits, source_block, chunk_rows):
    """With digests of 4 bits, all terms share one; small blocks spread the pairs over tasks."""
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = source_terms.audit_sources(docs, digest_bits=digest_bits, source_block=source_block, chunk_rows=chunk_rows).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_audit(rows, 10, 10)


def test_empty_table(spark):
    assert source_terms.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
