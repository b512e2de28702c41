"""Token files, spelling variants and the dataset manifest against plain Python versions."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import hash_tree, manifest, range_coder, spelling, token_files
from farebox.session import scratch_path
from tests.llm.helpers import documents, text


@pytest.mark.parametrize("n", [0, 1, 2, 255, 256, 3000, 70000])
def test_blocks_give_their_ids_back(n):
    rng = np.random.default_rng(n)
    for ids in (np.full(n, 7), rng.integers(0, 2**32, n), rng.zipf(1.3, n) % 49000, np.arange(n) % 300):
        block = range_coder.encode_block(ids.astype(np.uint32))
        assert (range_coder.decode_block(block) == ids).all()
    assert n < 3000 or len(block) < n / 2  # what repeats is predicted


def test_damaged_blocks_are_noticed():
    block = bytearray(range_coder.encode_block(np.arange(5000, dtype=np.uint32) % 77))
    block[4] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode_block(bytes(block))


def test_token_files_hold_what_the_tokenizers_library_gives(spark):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", " \n", "It's 12 o'clock<|endoftext|>\tΣΑΣ é x" + "y" * 3000, text(1), text(1), text(4, 9000), "a b c"]
    docs = documents(spark, texts, "ids").union(documents(spark, ["twice", "null"], "ids").withColumn("doc_id", F.when(F.col("doc_id") == 0, 4)))
    path = scratch_path(spark, "tokens-test")
    token_files.write_tokens(docs, path)
    token_files.write_tokens(documents(spark, ["later"]), path)
    rows = sorted(((r.doc_id is not None, r.doc_id or 0, r.text or "") for r in docs.collect()))
    want, start = [], 0
    for there, doc, value in [*rows, (True, 0, "later")]:
        ids = [*known.encode(value, add_special_tokens=False).ids, 2]
        want.append((doc if there else None, start, len(ids), ids))
        start += len(ids)
    got = token_files.read_tokens(spark, path).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    token_files.write_tokens(documents(spark, []), path + "-none")
    assert token_files.read_tokens(spark, path + "-none").collect() == []


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 40)  # many cells
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))): rng.choice([2, 5, 30, 400, 5000]) for _ in range(700)}
    words |= {"z" * 300: 9, "z" * 299 + "y": 90, "z" * 301: 900}
    form = {}
    for w, n in words.items():
        near = [x for x in words if abs(len(x) - len(w)) < 2 and _near(w, x)]
        best = min(near, key=lambda x: (-words[x], x), default=None)
        form[w] = (best if best and words[best] >= 10 * n else None, len(near))
    df = spark.createDataFrame([*words.items(), ("", 50), (None, 3)], "word string, n long").withColumn("root", F.lit("x"))
    got = {r.word: r for r in spelling.group_variants(df).collect()}
    assert len(got) == len(words) + 2 and got[""].n_near == 0 and got[None].form is None
    for w, (best, n_near) in form.items():
        root = w
        while form[root][0]:
            root = form[root][0]
        assert (got[w].form, got[w].n_near, got[w].root, got[w].form_n) == (best, n_near, root, words.get(best)), w
    assert spelling.group_variants(df.limit(0)).collect() == []


def test_words_are_whole_runs_of_letters(spark):
    docs = documents(spark, [None, "", "Élan-Straßen x1ABCDEFGHIJKL2 short Hôtels", "straßen"])
    found = spelling.frequent(spelling.words_of(docs, 6), 6, 1)
    assert {tuple(r) for r in found.collect()} == {("straßen", 2), ("abcdefghijkl", 1), ("hôtels", 1)}


def _hash(value: str) -> str:
    return hashlib.sha256(value.encode()).hexdigest()


def _levels(row: list[str]) -> list[list[str]]:
    out = [row]
    while len(out[-1]) > 1:
        out.append([_hash("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def test_every_node_has_its_own_place():
    for n in (1, 2, 16, 17, 257, 4097):
        for levels in (hash_tree.height(n), hash_tree.height(n) + 1):
            places = np.concatenate(hash_tree.addresses(levels, n))
            assert sorted(places) == [*range(len(places))]


def test_manifest_proves_each_document(spark):
    # One source needs more than one block; one row has lost its text and one its id.
    rows = [(i, f"t{i}", "en", "big" if i % 50 else f"é{i % 7}", i) for i in range(4500)] + [(9000, None, None, None, None), (None, "x", "en", "big", 1), (7, "t7", "en", "big", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("tree", F.lit(1))
    claims = docs.withColumn("claim", F.when(F.col("doc_id") % 9 == 0, manifest.leaf(*[F.lit("false") for _ in range(5)])))
    got = collections.defaultdict(list)
    for r in manifest.checked(manifest.leaves(claims, "claim")).collect():
        got[r.doc_id].append(tuple(r)[1:])
    by = {}
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for doc, value, lang, source, n in rows:
        by.setdefault(source, []).append((doc is not None, doc or 0, _hash("".join(map(part, (doc, source, lang, n, value))))))
    names = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([leaf for _, _, leaf in sorted(by[s])]) for s in names]
    top = _levels([t[-1][0] for t in trees])
    for k, (name, tree) in enumerate(zip(names, trees)):
        for i, (there, doc, leaf) in enumerate(sorted(by[name])):
            proof, folded = "", _hash("5:false" * 5) if there and doc % 9 == 0 else leaf
            for levels, at in (tree, i), (top, k):
                for row in levels[:-1]:
                    run, own = at - at % 16, at
                    before, after = "".join(row[run:own]), "".join(row[own + 1:run + 16])
                    proof, folded, at = proof + before + after, _hash(before + folded + after), at // 16
            assert (leaf, tree[-1][0], top[-1][0], _hash(proof), folded, folded == top[-1][0]) in got[doc if there else None]
    assert sum(map(len, got.values())) == len(rows)
    assert manifest.checked(manifest.leaves(claims.limit(0), "claim")).collect() == []
