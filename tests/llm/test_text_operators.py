"""Operators on texts against plain Python versions on small tables."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from farebox.llm import bpe, chat, fingerprints, line_dedup, similarity_join, suffix_dedup, toxicity
from tests.llm.helpers import documents, text, words

SHARED = text(99, 30)
#: Null, empty, blank, one word, copies, near copies, shared passages, a long text and letters beyond ASCII.
TEXTS = [None, "", " \n", "one", "one", text(1), text(1), text(1) + " end", text(2, 20) + " " + SHARED, SHARED + " " + text(3, 20),
         text(4, 6000), "ÀÉ ß \U0001F600 " * 9, "ab" * 80, "ab" * 81, text(5).upper(), text(5)]


def _split(value):
    return [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or "")) if w]


def _grams(value, n):
    w = _split(value)
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def test_fingerprints_estimate_likeness_and_merge(spark):
    df = spark.createDataFrame([(a, b) for a in TEXTS for b in TEXTS], "a string, b string")
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    for r in df.select("a", "b", fingerprints.resemblance(a, b).alias("r"), fingerprints.containment(a, b).alias("c"),
                       fingerprints.distinct_shingles(a).alias("n")).collect():
        x, y = _grams((r.a or "").lower(), 5), _grams((r.b or "").lower(), 5)
        assert abs(r.r - (len(x & y) / len(x | y) if x | y else 1)) < 0.15
        assert abs(r.c - (len(x & y) / len(x) if x else 1)) < 0.3
        assert abs(r.n - len(x)) <= 0.3 * len(x)
    halves = fingerprints.merge(fingerprints.sketch(F.lit(text(4, 500))), fingerprints.sketch(F.lit(text(6, 500))))
    assert len(spark.range(1).select(halves).first()[0]) == fingerprints.SKETCH_SIZE


def test_near_documents_match_all_pairs(spark):
    many = TEXTS + [" ".join(words(7, 100)[:i] + ["new"] + words(7, 100)[i + 1:]) for i in range(0, 100, 9)]
    for n, percent in ((3, 90), (5, 80)):
        sets, root = [_grams(t, n) for t in many], [*range(len(many))]
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    old, new = max(root[i], root[j]), min(root[i], root[j])
                    root = [new if r == old else r for r in root]
        got = similarity_join.near_documents(documents(spark, many, "component_id"), n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repeats_are_cut_at_the_right_bytes(spark):
    seen, want = {}, {}
    for i, t in enumerate(TEXTS):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for j in range(len(raw) - 49):
            if seen.setdefault(raw[j:j + 50], i) < i:
                gone[j:j + 50] = b"x" * 50
        want[i] = (len(raw), bytes(c for c, g in zip(raw, gone) if not g), [m.span() for m in re.finditer(b"x+", bytes(gone))])
    got = suffix_dedup.remove_repeats(documents(spark, TEXTS, "chunk")).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept), [tuple(s) for s in r.spans]) for r in got} == want


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*TEXTS, "It's 12 o'clock<|endoftext|> ΣΑΣ x" + "y" * 3000]
    docs = documents(spark, texts, "ids")
    for r in bpe.decode(bpe.encode(docs)).collect() + bpe.encode(docs, decoded="decoded").collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == known.decode(ids, skip_special_tokens=False)


def test_chat_round_trip_and_turn_order(spark):
    # Conversations made up for the test; their texts hold control marks and escapes.
    said = [(1, 0, "user", "a <|end|>\n \\<|turn|>"), (1, 1, "assistant", "b<\\|\\\\"), (2, 0, "assistant", "first"), (2, 1, "user", None),
            (3, 0, None, "x"), (4, 1, "user", "same"), (4, 1, "user", "same"), (5, 0, "system", ""), (5, 1, "user", "q"), (5, 2, "assistant", "<")]
    df = spark.createDataFrame(said, "conv_id long, turn long, role string, text string").withColumn("valid", F.lit("x"))
    got = {r.conv_id: r for r in chat.format_conversations(df).select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("segments")).alias("loss")).collect()}
    for c in range(1, 6):
        own = [(r or "", t or "") for i, _, r, t in said if i == c]
        assert [tuple(t) for t in got[c].turns] == own
        assert got[c].loss == "".join(t for r, t in own if r == "assistant")
    assert {c: r.valid for c, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: True}


def test_lines_go_by_distinct_sites(spark):
    pages = [(i, f"site{i % 12}", f"{text(i, 20)}\n All rights reserved. \n\nSeen on nine sites {i % 12 < 9}\n{text(i + 500, 20)}") for i in range(36)]
    copies = [(100 + i, f"site{i}", "A page that everyone copies\nin full") for i in range(12)]
    odd = [(200, None, "All rights reserved."), (201, "site1", None), (202, "site1", "")]
    df = spark.createDataFrame(pages + copies + odd, "doc_id long, source string, text string").withColumn("cut", F.lit(1))
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_boilerplate(df).collect()}
    for i, _, t in pages:
        assert got[i] == (t.replace("\n All rights reserved. ", ""), 1)
    assert got[200] == ("", 1) and all(got[i] == (t, 0) for i, _, t in copies + odd[1:])


def test_copies_of_a_page_are_treated_alike(spark):
    page = "\n".join(text(900 + i, 12) for i in range(10))
    edited = page.replace("\n", "\n" + text(950, 16) + "\n", 1)
    added = page + "\n" + "\n".join("x" * 40 + str(i) + "y" * 300 for i in range(5))
    copies = [(i, f"site{i}", page) for i in range(12)] + [(20, "site3", edited), (21, "site4", added)]
    df = spark.createDataFrame(copies, "doc_id long, source string, text string")
    assert {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_boilerplate(df).collect()} == {i: (t, 0) for i, _, t in copies}


def test_short_pages_lose_long_boilerplate(spark):
    shared = f"{text(980, 20)}\n\n{text(981, 20)}"
    pages = [(i, f"site{i}", f"{text(i + 960, 20)}\n{shared}") for i in range(12)] + [(20, "site1", shared)]
    df = spark.createDataFrame(pages, "doc_id long, source string, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_boilerplate(df).collect()}
    assert got == {i: (t.replace(shared, ""), 2) for i, _, t in pages[:12]} | {20: ("", 2)}


def test_toxic_documents_are_found_among_unseen_ones(spark):
    # Insults made up for the test.
    bad = lambda i: " ".join([*words(i, 30), f"zargh{words(i, 1)[0]}", *words(i + 1, 30), "zarghol"])
    texts = [bad(i) if i % 3 == 0 else text(i) for i in range(600)] + [None, ""]
    docs = documents(spark, texts, "score")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(9999, 1), (401, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = toxicity.score(docs, model).withColumn("toxic", toxicity.is_toxic(model)).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 602
    unseen = [r for r in got if 400 <= r.doc_id < 600]
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in unseen) >= 0.95 * len(unseen)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    model = toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))
    for df in (similarity_join.near_documents(none), suffix_dedup.remove_repeats(none), bpe.encode(none), line_dedup.remove_boilerplate(none),
               toxicity.score(none, model), chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert df.collect() == []
