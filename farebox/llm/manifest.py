"""A hash-tree manifest of a dataset: proof that documents are what they were.

Every document is a leaf: the hash of its columns.  The leaves of a source, in
the order of doc_id, form a tree whose root stands for the source; the sources'
roots form the tree of the dataset.  With the siblings on its way up, a single
document can be checked against the dataset's root.

Spark numbers the leaves and deals them into aligned blocks of 4,096.  A task
builds one block's part of the tree at a time (:mod:`farebox.llm.hash_tree`).
The blocks' roots are leaves in turn, until one is left, so no task holds more
of a large source than a block.  Siblings then travel down the same way.

The order is by doc_id (null first), then by hash, so repeated rows all stay
and always get the same places.  Rows without a source form the first tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm import hash_tree
from farebox.llm.storage import stored

#: Levels of a block, and its leaves as a power of two.
BLOCK_LEVELS = 3
BLOCK_BITS = BLOCK_LEVELS * hash_tree.WAY_BITS
#: A document's columns, in the order in which they are hashed.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before:string,after:string>>"
_BLOCKS = "tree string, block long, count long, levels int, nodes array<string>, root string"


def leaf(*columns: Column) -> Column:
    """The hash of some columns: each as its length in bytes, a colon and its text, or a dash where it is null."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]).cast("binary"), 256)


def leaves(docs: DataFrame, *kept: str) -> DataFrame:
    """``docs`` as doc_id, source and ``leaf``, with the columns ``kept``."""
    return docs.select("doc_id", "source", leaf(*[F.col(c) for c in COLUMNS]).alias("leaf"), *kept)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` (tree, ...) with their ``place`` in their tree, from 0, and the tree's number of ``leaves``.

    Rows are sorted across all tasks; a tree that spans several of them goes on counting in the next.
    """
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    parts = parts.select("tree", "part", "first", F.sum("n").over(whole).alias("leaves"), (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"))
    return (rows.join(parts, ["tree", "part"]).withColumn("place", F.col("before") + F.col("at") - F.col("first"))
            .drop("at", "part", "first", "before"))


def _levels(leaves: Column) -> Column:
    """:func:`farebox.llm.hash_tree.height` of a column."""
    return F.when(leaves > 1, F.ceil(F.length(F.bin(leaves - 1)) / hash_tree.WAY_BITS)).otherwise(0).cast("int")


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            tree, block, levels, rows = (batch.column(c)[row].as_py() for c in range(4))
            nodes = hash_tree.build([x["leaf"] for x in rows], levels)
            yield pa.RecordBatch.from_pydict({"tree": [tree], "block": pa.array([block], pa.int64()), "count": pa.array([len(rows)], pa.int64()),
                                              "levels": pa.array([levels], pa.int32()), "nodes": [nodes], "root": [nodes[0]]})


def _blocks(rows: DataFrame) -> list[DataFrame]:
    """The blocks over ``rows`` (tree, place, leaves, leaf), those over their roots, and so on up to one a tree."""
    found = []
    while True:
        blocks = (rows.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block"))
                  .agg(F.least(_levels(F.max("leaves")), F.lit(BLOCK_LEVELS)).alias("levels"),
                       F.sort_array(F.collect_list(F.struct("place", "leaf"))).alias("rows")))
        found.append(stored(blocks.mapInArrow(_build, _BLOCKS), "blocks"))
        above = found[-1].where(f"levels = {BLOCK_LEVELS}").select("tree", F.col("block").alias("place"), F.col("root").alias("leaf"))
        above = above.withColumn("leaves", F.max("place").over(Window.partitionBy("tree")) + 1).where("leaves > 1")
        if above.isEmpty():
            return found
        rows = above


def _down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings above each leaf of a block, from the leaf's own level up."""
    for batch in batches:
        for row in range(len(batch)):
            tree, block, count, levels, nodes, path = (batch.column(c)[row].as_py() for c in ("tree", "block", "count", "levels", "nodes", "path"))
            for start in range(0, count, 256):
                places = range(start, min(start + 256, count))
                own = [[dict(zip(("before", "after"), hash_tree.siblings(nodes, count, levels, up, i >> up * hash_tree.WAY_BITS)))
                        for up in range(levels)] + (path or []) for i in places]
                yield pa.RecordBatch.from_arrays([
                    pa.array([tree] * len(own)), pa.array([(block << BLOCK_BITS) + i for i in places], pa.int64()),
                    pa.array(own, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))], ["tree", "block", "path"])


def _with_paths(blocks: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest ``blocks`` with the siblings above them; ``top`` (tree, path) has those above each tree's root."""
    known = blocks[-1].limit(0).select("tree", "block", F.lit(None).cast(_PATH).alias("path"))
    for level in reversed(blocks):
        # A block without one above it is its tree's root.
        level = level.join(known, ["tree", "block"], "left").join(top.withColumnRenamed("path", "over"), "tree", "left")
        level = level.withColumn("path", F.coalesce("path", "over")).drop("over")
        known = level.mapInArrow(_down, f"tree string, block long, path {_PATH}")
    return level


def checked(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` (doc_id, source, leaf, claim) and check each document's ``claim`` against it.

    ``claim`` is the hash that a document has now, or null if it was not looked
    at again.  Returns doc_id, ``leaf``, ``subroot`` (of its source), ``root`` (of
    all), ``proof_sha256`` (the hash of all siblings on its way up),
    ``folded_root`` (the root that follows from the claim) and ``verified``.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = _numbered(stored(rows.select(key.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", "claim"), "leaves"), "doc_id", "leaf", "claim")
    rows = stored(rows, "leaves")
    blocks = _blocks(rows)
    subroots = blocks[0].where("false").select("tree", F.col("root").alias("subroot"))
    for level, above in zip(blocks, [*blocks[1:], None]):
        tops = level.select("tree", F.col("root").alias("subroot"))
        subroots = subroots.union(tops.join(above.select("tree").distinct(), "tree", "left_anti") if above is not None else tops)
    subroots = stored(subroots, "subroots")
    sources = stored(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("subroot").alias("leaf")), "source"), "sources")
    over = _blocks(sources)
    root = over[-1].select("root").first()
    none = F.array().cast(_PATH)
    ways = _with_paths(over, over[-1].select("tree").distinct().withColumn("path", none)).mapInArrow(_down, f"tree string, block long, path {_PATH}")
    top = sources.join(ways.select(F.col("block").alias("place"), "path"), "place").select(F.col("source").alias("tree"), "path")
    claims = (rows.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "doc_id", "claim"))).alias("claims")))
    return (_with_paths(blocks, top).join(claims, ["tree", "block"]).join(subroots, "tree")
            .select("count", "levels", "nodes", "path", "subroot", "claims").mapInArrow(_check, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
            .select("doc_id", "leaf", "subroot", F.lit(root and root[0]).alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.lit(root and root[0])).alias("verified")))


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            count, levels, nodes, path, subroot, claims = (batch.column(c)[row].as_py() for c in range(6))
            yield _checked_block(count, levels, nodes, [(x["before"], x["after"]) for x in path], subroot, claims)


def _checked_block(count: int, levels: int, nodes: list[str], path: list[tuple[str, str]], subroot: str, claims: list[dict]) -> pa.RecordBatch:
    beside = cache(lambda up, i: hash_tree.siblings(nodes, count, levels, up, i))
    # What many documents of a block have in common is worked out once: the way up from a node, and the root that a node's hash leads to.
    proof = cache(lambda up, i: "".join(map("".join, path)) if up == levels else "".join(beside(up, i)) + proof(up + 1, i >> hash_tree.WAY_BITS))
    folded = cache(lambda up, i, digest: hash_tree.fold(digest, path) if up == levels
                   else folded(up + 1, i >> hash_tree.WAY_BITS, hash_tree.fold(digest, [beside(up, i)])))
    own = [nodes[i] for i in hash_tree.addresses(levels, count)[0]]
    proofs, roots = [], []
    for i, (digest, claim) in enumerate(zip(own, claims)):
        before, after = hash_tree.siblings(nodes, count, levels, 0, i) if levels else ("", "")
        digest = claim["claim"] or digest
        up = (1, i >> hash_tree.WAY_BITS) if levels else (0, i)
        proofs.append(sha256((before + after + proof(*up)).encode()).hexdigest())
        roots.append(folded(*up, hash_tree.fold(digest, [(before, after)]) if levels else digest))
    return pa.RecordBatch.from_pydict({"doc_id": pa.array([x["doc_id"] for x in claims], pa.int64()), "leaf": own, "subroot": [subroot] * count,
                                       "proof_sha256": proofs, "folded_root": roots})
