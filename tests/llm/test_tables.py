"""Neighbours, mixing, archives and the pipeline on small tables."""

from __future__ import annotations

import base64
import hashlib
import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import mixing, neighbours, warc
from farebox.session import scratch_path
from tests.llm.helpers import documents


def test_neighbours_reach_the_exact_ones(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(1500)] + [(2000 + i, [9.0] * 8) for i in range(60)]
    odd = [(3000, None), (3001, [0.0] * 8), (3002, [float("nan")] * 8), (3003, [None] * 8), (3004, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    df = df.withColumn("embedding", F.col("embedding").cast("array<float>"))
    vectors = {r.vec_id: r.embedding for r in df.collect() if r.vec_id < 3000}
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0"), 10).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    found = 0
    for q in (i for i in vectors if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:10]
        assert {*got[q]} == {*range(1, 11)}
        found += len({i for _, i in best} & {*got[q].values()})
    assert found >= 0.9 * 10 * len(got) and 3000 not in got
    assert neighbours.nearest(df.limit(0), df).collect() == []


def test_mixing_keeps_every_source_within_a_block_of_its_share(spark):
    rows = [(i, "abcc"[i % 4]) for i in range(4000)] + [(5000, None), (5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("x"))
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.2), ("c", 0.3), ("gone", 0.0)], "source string, weight double")
    got = mixing.mix(docs, weights, frame=1000, block=4).orderBy("slot", "place").collect()
    assert sorted((r.doc_id, r.source or "") for r in got) == sorted((i, s or "") for i, s in rows)
    assert all(r.release <= r.slot < r.deadline for r in got)
    slots = {r.slot: r.source for r in got}
    share = {"a": 500, "b": 200, "c": 300}
    placed = dict.fromkeys(share, 0)
    for t in range(400):  # until the first source runs out
        if slots.get(t) in placed:
            placed[slots[t]] += 1
        assert all(abs(placed[s] - (t + 1) * w / 1001) < 1 for s, w in share.items())
    assert mixing.mix(docs.limit(0)).collect() == []


def test_mixing_follows_the_given_weights_however_long_the_sequence(spark):
    docs = spark.range(12000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 19 + 1).cast("string").alias("source"))
    share = {str(i): 3.0 ** 0.5 if i == 0 else 0.61 for i in range(20)}
    weights = spark.createDataFrame([*share.items()], "source string, weight double")
    got = mixing.mix(docs, weights, block=1).orderBy("slot").collect()
    assert len({r.doc_id for r in got}) == len({r.slot for r in got}) == 12000
    placed = dict.fromkeys(share, 0)
    for t, r in enumerate(got[:8000]):  # until the first source runs out
        placed[r.source] += 1
        assert r.slot == t and all(abs(placed[s] - (t + 1) * w / sum(share.values())) < 1 for s, w in share.items())


def test_archives_round_trip_with_pushed_filters(spark):
    pages = [(1, "http://a/1", "<p>one</p>"), (2, "http://a/2\r\nX: y", "<p>one</p>"), (3, None, None), (4, "http://b/4", ""), (5, "http://b/5", "é" * 70000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("first", F.lit(1))
    path = scratch_path(spark, "warc-test")
    warc.write_archives(df, path)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    for i, _, html in pages:
        r, raw = got[f"urn:page:{i}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert r.refers_to == {2: "urn:page:1", 4: "urn:page:3"}.get(i)
        assert r.payload == (None if r.refers_to else raw)
    revisits = warc.read_archives(spark, path, payload=False).where("record_type = 'revisit' AND target_uri LIKE 'http://a/%'")
    assert [r.record_id for r in revisits.collect()] == ["urn:page:2"]
    warc.write_archives(df.where("page_id = 1").withColumn("page_id", F.lit(None).cast("long")), path + "-unnamed")
    assert [(r.record_id, r.record_type, r.payload) for r in warc.read_archives(spark, path + "-unnamed").collect()] == [("urn:page:", "response", b"<p>one</p>")]
    warc.write_archives(df.limit(0), path + "-none")
    assert warc.read_archives(spark, path + "-none").collect() == []


def test_pipeline_keeps_clean_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        out = stage(spark, docs, base)
        assert out.columns == docs.columns + (["slot", "place"] if name == "mixing" else []), name
        assert 0.8 * docs.count() <= out.count() <= docs.count(), name
        assert stage(spark, documents(spark, []), base).collect() == []
    tokens = corpus_pipeline.run(spark, base)
    assert 0.7 * docs.count() < tokens.count() < docs.count()
    # What was stored last still has the order that mixing the same documents gives.
    kept = docs.join(tokens.select("doc_id"), "doc_id", "left_semi")
    order = lambda df: [r.doc_id for r in df.orderBy("slot", "place").select("doc_id").collect()]
    assert order(tokens) == order(mixing.mix(kept))
