"""Operators that read each text by itself: chat, tokens, licences, pages, archives, packing."""

import hashlib
import itertools
import os
import random
import struct
import time
import zipfile
import zlib

import pytest
import tiktoken
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormfare.llm import archives, byte_bpe, chat, licenses, packing, page_text

TOKENIZERS = os.environ["TOKENIZER_DIR"]

# Made up for the tests: bits of text that tokenizers, parsers and escapes find hard.
BITS = [
    "The", "é", "É", "İ", "ß", "a", "ing", "'s", "'", "'LL", "12", "3", "!", "...", "###", " ", "\n", "  ", "日本", "😀",
    "\x1c", "-", "<|endoftext|>", "$", " ", "ǅ", "Ⅷ",
]


def random_text(rnd, bits, most=40):
    return "".join(rnd.choice(bits) for _ in range(rnd.randrange(most)))


def test_chat_reads_back_whatever_is_said(spark):
    # Made-up turns that say control strings and their escapes.
    said = ["</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST] x", "<<SYS>>\n", "\n<</SYS>>", "[ROLE]a[SAYS]b[/ROLE]", "<", "\\", "", None, "$1"]
    rnd = random.Random(1)
    roles = ["user", "assistant", "system", "tool", "[SAYS]", "", None]
    rows = [(c, t, rnd.choice(roles), rnd.choice(said), "extra") for c in range(60) for t in range(rnd.randrange(1, 6))]
    rows += [rows[0], (7, None, "user", "no position", "extra"), (-1, 0, "assistant", "only", "extra")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat.describe(chat.format_conversations(turns)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        whole = "".join(f"{role}\n{text}\n" for _, _, role, text in own)
        loss = "".join(text for _, _, role, text in own if role == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(loss))
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.describe(chat.format_conversations(turns.limit(0))).count() == 0


def test_joined_encodings_equal_whole_ones():
    ranks = byte_bpe.read_ranks(os.path.join(TOKENIZERS, byte_bpe.RANKS_FILE))
    whole = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rnd = random.Random(2)
    for leaf in (2, 5, 16):
        small = byte_bpe.ByteBpe(ranks, leaf_chars=leaf)
        for bits in (BITS, "abceinortu", "a ", "日本é"):
            for _ in range(150):
                text = random_text(rnd, bits, 80)
                ids = small.encode(text)
                assert ids == whole.encode_ordinary(text), text
                assert small.decode(ids) == text.encode()
    long = "x" * 20_000 + " the quick" * 3_000
    assert byte_bpe.ByteBpe(ranks).encode(long) == whole.encode_ordinary(long)


def test_encoding_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (2, None, 1), (3, "", 1), (1, "a b", 1)], "doc_id long, text string, ids int")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in rows) == [(1, b"a b"), (1, b"a b"), (2, b""), (3, b"")]


@pytest.mark.parametrize(
    "expression, labels, restriction",
    [
        ("MIT", {"mit"}, 0.1),
        ("MIT OR GPL-3.0-only", {"mit", "gpl"}, 0.1),
        ("MIT AND GPL-3.0-only", {"mit", "gpl"}, 0.7),
        ("MIT AND (Apache-2.0 OR GPL-2.0) and some prose", {"mit", "apache-2", "gpl"}, 0.1),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, 0.35),
        ("MIT OR", {"mit"}, 0.1),
        ("(MIT OR GPL-2.0", {"mit", "gpl"}, 0.1),
        ("((", set(), 0.0),
        ("nothing known", set(), 0.0),
        ("LGPL-2.1+", {"lgpl"}, 0.5),
        ("Artistic-2.0 OR MIT", {"artistic-2.0", "mit"}, 0.1),
        ("MIT AND LGPL-2.1", {"mit", "lgpl"}, 0.5),
        ("(GPL-2.0+ AND CC-BY-SA-3.0) OR MPL-1.1", {"gpl", "cc-by-sa", "mpl-1.1"}, 0.4),
        ("Ruby OR BSD-2-Clause */", {"ruby", "bsd"}, 0.1),
        ("curl\nint main", {"curl"}, 0.1),
        ("DocumentRef-a:LicenseRef-b AND MIT", {"documentref-a:licenseref-b", "mit"}, 0.1),
        ("MIT and more", {"mit"}, 0.1),
        ("NOASSERTION", set(), 0.0),
    ],
)
def test_licence_expressions(expression, labels, restriction):
    got = licenses.evaluate(licenses.read_expression(expression))
    assert (set(got[0]), got[1]) == (labels, pytest.approx(restriction))


def test_licence_places(spark):
    text = "é Under the-MIT license; CC BY-NC, under the mit licenses.\nSPDX-License-Identifier: ISC"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "cc by nc cc by nc", "x")], "doc_id long, text string, findings string")
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(f.kind, f.label, f.word) for f in rows[1].findings] == [("base", "mit", 1), ("base", "cc-by-nc", 5), ("expression", "isc", 12)]
    assert (rows[1].n_words, rows[2].n_words, rows[2].findings) == (16, 0, [])
    assert [f.word for f in rows[3].findings] == [0, 3]


def test_cut_is_the_cheapest_labelling():
    rnd = random.Random(3)
    for _ in range(300):
        n = rnd.randrange(1, 8)
        surplus = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rnd.uniform(0, 2)) for a in range(n) for b in range(a) if rnd.random() < 0.5]

        def cost(kept):
            own = sum(max(0, -s) if k else max(0, s) for s, k in zip(surplus, kept))
            return own + sum(c for a, b, c in edges if kept[a] != kept[b])

        cut = page_text.Cut(list(surplus))
        for edge in edges:
            cut.join(*edge)
        assert cost(cut.solve()) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


# A made-up page with misnested markup and everything that isn't its article.
PAGE = """<!doctype html><head><title>Rain</title><style>p{}</style></head><body class="has-sidebar">
<header><a href=/>Home</a></header><nav><ul><li><a href=/x>News</a><li><a href=/y>Sport</a></ul></nav>
<div id=wrap><div class="side-bar menu">Buy <a href=x>umbrellas</a></div><div><h2>Rain   returns</h2>
<p>The rain came back on Monday after three dry weeks,<br>and the river rose by a metre.
<p><b>Nobody was hurt.<p>Roads reopened on Tuesday &amp; trains ran again, though slowly, said the operator.</div>
<script>var t = "</p>";</script><!-- <p>Old text that was long enough to look like an article once.</p> -->
<div class=comments><p>First! What a long and thoughtful comment this is, dear readers of the page.</div>
<form>Name <input></form></div><footer>&copy; 2024 All the rain there is.</footer></body>"""


def test_main_text(spark):
    want = (
        "Rain returns\nThe rain came back on Monday after three dry weeks, and the river rose by a metre.\nNobody was hurt.\n"
        "Roads reopened on Tuesday & trains ran again, though slowly, said the operator."
    )
    rows = [(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p" + "<" * 2000, 0)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()}
    assert got[1] == want
    assert got[2] == got[3] == ""


# Made-up parts of pages.
STORY = (
    "<h1>Rain returns</h1><p>The rain came back on Monday after three dry weeks, and the river rose by a metre.</p>"
    "<p>Nobody was hurt.</p><p>Roads reopened on Tuesday and trains ran again, though slowly, said the operator.</p>"
)
STORY_TEXT = (
    "Rain returns\nThe rain came back on Monday after three dry weeks, and the river rose by a metre.\n"
    "Nobody was hurt.\nRoads reopened on Tuesday and trains ran again, though slowly, said the operator."
)
COMMENTS = "<div class=comments><article class=comment><p>First! What a long and thoughtful comment this is, dear readers.</p></article></div>"
FOOTER = "<footer>All the rain there is.</footer>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form action=/>{STORY}</form>{FOOTER}",
        f"<body><form action=/><nav><a href=/>Home</a></nav><article>{STORY}</article>{COMMENTS}{FOOTER}</form>",
        f'<div class="content has-sidebar">{STORY}</div>{FOOTER}',
        f'<div class="page with-comments">{STORY}{COMMENTS}</div>{FOOTER}',
        f"<div class=sidebar-right>{STORY}</div>{FOOTER}",
        f"<div class=search-page><article>{STORY}</article></div>{COMMENTS * 3}",
        f"<article>{STORY}</article><aside><article><p>Snow may follow the rain next week, say those who know.</p></article></aside>",
        "<article>" + STORY.replace("<p>Nobody", "<p>Read more: <a href=/x>Snow closes the northern roads</a></p><p>Nobody") + "</article>",
        "<article>" + STORY.replace("<p>Nobody", "<div>Buy <a href=/x>umbrellas in all colours</a></div><p>Nobody") + "</article>",
    ],
)
def test_marks_on_containers_do_not_decide_alone(page):
    assert page_text.main_text(page) == STORY_TEXT


def test_archives_round_trip(spark, folder):
    same, short = "<p>" + "same " * 40, "short"
    rows = [(5, "http://a/ü x", same), (3, None, same), (9, "u", same), (1, "u", short), (2, "u", short), (4, "u", None), (6, "u", "é\r\n\r\n" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1))
    packages = archives.write_packages(archives.mark_revisits(pages), f"file://{folder}/packages", package_bytes=300)
    got = {r.record_id: r for r in archives.read_records(spark, packages).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        record, payload = got[f"urn:page:{page}"], (html or "").encode()
        revisit = page in (5, 9)
        assert record.record_type == ("revisit" if revisit else "response")
        assert record.refers_to == ("urn:page:3" if revisit else None)
        assert (record.payload_bytes, record.stated_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert revisit or bytes(record.payload) == payload
    first = packages.first().package
    assert zipfile.ZipFile(first.removeprefix("file://")).testzip() is None
    empty = archives.write_packages(archives.mark_revisits(pages.limit(0)), f"file://{folder}/none")
    assert archives.read_records(spark, empty).count() == 0


def test_zip64_fields_replace_full_ones(folder):
    path = os.path.join(folder, "wide.zip")
    with zipfile.ZipFile(path, "w") as package, package.open("a", "w", force_zip64=True) as member:
        member.write(b"stored data")
    members = archives.list_members(fs.LocalFileSystem().open_input_file(path))
    assert open(path, "rb").read()[members["a"][0] :][: members["a"][1]] == b"stored data"
    extra = struct.pack("<HHHHQQ", 9, 0, 1, 16, 5 << 32, 6 << 32)
    assert archives._sized(extra, [0xFFFFFFFF, 7, 0xFFFFFFFF]) == [5 << 32, 7, 6 << 32]


def test_remembered_words_encode_as_the_tokenizer_does():
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    encoder, rnd = packing.WordEncoder(path, known_words=50), random.Random(4)
    for _ in range(300):
        texts = [random_text(rnd, BITS, 12) for _ in range(5)]
        want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
        assert encoder.encode(texts) == [struct.pack(f"<{len(ids)}I", *ids) for ids in want]


def fewest_sequences(lengths, size):
    """A bound that no packing can beat: pieces of more than half a sequence can't share one, and small ones fill what is left."""
    bounds = []
    for least in range(size // 2 + 1):
        alone = [n for n in lengths if n > size - least]
        large = [n for n in lengths if size / 2 < n <= size - least]
        small = [n for n in lengths if least <= n <= size / 2]
        left = len(large) * size - sum(large)
        bounds.append(len(alone) + len(large) + max(0, -(-(sum(small) - left) // size)))
    return max(bounds)


def test_packing_fills_sequences_without_gaps(spark):
    rnd = random.Random(5)
    docs = [(i, " ".join(["word"] * rnd.randrange(0, 60)), 0) for i in range(300)] + [(300, None, 0), (301, "", 0), (5, "again", 0)]
    df = spark.createDataFrame(docs, "doc_id long, text string, length int")
    pieces = packing.cut_documents(df, sequence_tokens=32, keep_ids=True)
    rows = packing.pack(pieces, sequence_tokens=32).collect()
    tokens = sum(len((text or "").split()) + 1 for _, text, _ in docs)
    assert sum(r.length for r in rows) == tokens
    assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) and len(r.ids) == r.length for r in rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 32
    assert len(sequences) == fewest_sequences([r.length for r in rows], 32)
    assert packing.pack(packing.cut_documents(df.limit(0))).count() == 0


def test_tags_find_their_word_wherever_the_text_is_cut():
    rnd = random.Random(11)
    bits = ["SPDX-License-Identifier: MIT", "spdx-license-identifier:", "x", "é", " ", "-", "\n", "word "]
    for _ in range(300):
        text = "SPDX-License-Identifier: MIT\n" + random_text(rnd, bits)
        words, findings, _ = licenses.scan_text(text)
        count = lambda part: len("".join(c if c.isalnum() else " " for c in part).split())
        # The last character before a tag can belong to the tag's first word.
        starts = [count(text[: m.start()]) for m in licenses.TAG_IN_TEXT.finditer(text) if licenses.read_expression(text, m.end())]
        assert words == count(text)
        assert [at for kind, _, at in findings if kind == "expression"] == starts


def test_time_grows_with_the_length_of_odd_texts():
    def seconds(function, text):
        start = time.process_time()
        function(text)
        return time.process_time() - start

    assert seconds(licenses.scan_text, "SPDX-License-Identifier: MIT\n" * 30_000) < 20
    for page in ("<a " * 300_000, "<a" * 400_000, "<div>" * 100_000 + "</p></div>" * 50_000, "<script " * 100_000):
        assert seconds(page_text.split_blocks, page) < 20


def test_a_tag_that_never_ends_is_text():
    assert page_text.split_blocks("<p>one</p>two <b three")[0][1].text == "two <b three"
