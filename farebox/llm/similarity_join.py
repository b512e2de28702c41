"""Joining documents whose sets of word n-grams are nearly equal.

Two sets whose Jaccard similarity reaches a threshold must share one of their
rarest n-grams.  So the n-grams of each document are ordered by how rare they
are in the whole corpus, and documents are joined only on the first few of
them, the prefix.  How long two sets are, where the shared n-gram stands in
each, and how the rest of the sets spreads over hash ranges then rule out most
candidates; the others are verified once on their whole sets.

Documents with equal sets are one class, and take part once.  In a large group
of near copies, comparing all pairs would grow with the square of its size.
There, every member is first compared with the document in which their shared
n-gram has the fewest rarer ones before it, which is mostly the text that the
others were copied from.  Members that link to it are connected already, so
only the remaining ones are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.arrays import SHINGLE_BITS, shingles, word_hashes
from farebox.llm.components import components
from farebox.llm.corpus import chunked, levels_of, opened, with_levels
from farebox.llm.storage import stored, table

#: Hash ranges into which the suffix filter counts a set's n-grams.
RANGES = 32

_SETS = ("doc_id long, n_shingles long, set_key binary, grams array<long>, ranges array<int>, "
         "prefix array<long>, before int")


def _grams(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return shingles(*word_hashes(data, ends), width)


def document_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """A row per document: its number of n-grams, a key that equal sets share, and, where some other
    document may be near it, its n-grams, their spread over hash ranges, its prefix, and how many
    rarer n-grams come before that."""
    def distinct(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_grams(data, ends, width)[0], return_counts=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                grams, ends = _grams(*opened(batch, row), width)
                levels = levels_of(batch, row)[np.searchsorted(np.unique(grams), grams)] if len(grams) else np.zeros(0, np.uint8)
                yield _rows(batch.column("ids")[row].as_py(), grams, ends, levels, percent)

    return with_levels(chunked(docs), distinct, SHINGLE_BITS).mapInArrow(run, _SETS)


def _rows(ids: list[int], grams: np.ndarray, ends: np.ndarray, levels: np.ndarray, percent: int) -> pa.RecordBatch:
    sizes = np.diff(ends)
    keys, sets, ranges, prefixes, before = [], [], [], [], []
    for a, b, n in zip(ends[:-1], ends[1:], sizes):
        own, rare = grams[a:b], levels[a:b]
        keys.append(_set_key(own))
        # A partner shares at least percent of this set; n-grams that occur nowhere else can't be shared.
        spare = int(n) - -(-percent * int(n) // 100)
        unique = int((rare == 0).sum())
        if n == 0 or unique > spare:
            own = rare = own[:0]
        order = np.lexsort((own, rare))[unique:spare + 1]
        sets.append(own.astype(np.int64))
        ranges.append(np.bincount((own >> np.uint64(SHINGLE_BITS - 5)).astype(np.int64), minlength=RANGES).astype(np.int32))
        prefixes.append(own[order].astype(np.int64))
        before.append(unique)
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
        "grams": _lists(sets, pa.int64()), "ranges": _lists(ranges, pa.int32()), "prefix": _lists(prefixes, pa.int64()),
        "before": pa.array(before, pa.int32())})


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(arrays) if arrays else [], kind))


def _set_key(grams: np.ndarray) -> bytes:
    """128 bits that depend on the whole set."""
    spread = grams * np.uint64(0xD6E8FEB86659FD93) ^ grams >> np.uint64(17)
    return int(spread.sum(dtype=np.uint64)).to_bytes(8, "little") + int((spread * spread).sum(dtype=np.uint64) ^ np.uint64(len(grams))).to_bytes(8, "little")


def linked(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether ``common`` n-grams of two sets of sizes ``a`` and ``b`` reach the threshold, in whole numbers."""
    return 100 * common >= percent * (a + b - common)


def near_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) by chains of near copies.

    Returns doc_id, ``n_shingles`` (distinct runs of ``width`` words), and
    ``component_id``, the smallest doc_id reachable by links.  Two documents
    link when their sets have a Jaccard similarity of ``percent`` or more.
    Words are parted by ASCII white space, and A-Z count as a-z.  A document of
    fewer words has its whole sequence as its one n-gram.  Null, empty and blank
    texts have none and link with nothing.  Rows that share a doc_id each get a
    row; a null doc_id is kept and gets its class's component.
    """
    sets = stored(document_sets(docs, width, percent), "sets")
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    # One document stands for each class; doc_id may repeat, so the class's own rows are reduced to one.
    some = (sets.where("size(prefix) > 0").join(classes, "set_key").where("doc_id = first")
            .dropDuplicates(["set_key"]).select(F.col("first").alias("doc"), F.col("n_shingles").alias("n"), "grams", "ranges", "prefix", "before"))
    links = _links(stored(some, "candidates"), percent)
    found = components(links)
    ids = sets.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left").join(found, F.col("first") == F.col("node"), "left")
    return ids.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "first")).otherwise(F.col("doc_id")).alias("component_id"))


def _links(some: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of ``some`` that belong together."""
    entries = some.select("doc", "n", "before", F.posexplode("prefix").alias("place", "gram")).withColumn("place", F.col("before") + F.col("place")).drop("before")
    # An n-gram that only one candidate has in its prefix joins nothing.
    heads = (entries.groupBy("gram").agg(F.min(F.struct("place", "doc", "n")).alias("head"), F.count("*").alias("members")).where("members > 1")
             .select("gram", "members", F.col("head.doc").alias("head"), F.col("head.n").alias("head_n"), F.col("head.place").alias("head_place")))
    entries = stored(entries.join(heads, "gram"), "entries")
    first = _verified(entries.where("doc <> head").select(F.col("doc").alias("a"), F.col("head").alias("b")).distinct(), some, percent)
    first = stored(first, "first-links")
    near = first.where("linked").select(F.col("a").alias("doc"), F.col("b").alias("head"), F.lit(True).alias("near"))
    # What doesn't link to its head is compared with every member that it can still reach.
    rest = entries.where("members > 2").join(near, ["doc", "head"], "left").withColumn("near", F.coalesce("near", F.col("doc") == F.col("head")))
    spare = lambda n, place: n - place  # n-grams from the shared one on
    a, b = rest.where("not near").alias("a"), rest.where("doc <> head").alias("b")
    most = F.least(spare(F.col("a.n"), F.col("a.place")), spare(F.col("b.n"), F.col("b.place")))
    pairs = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.doc") != F.col("b.doc"))
                    & linked(most, F.col("a.n"), F.col("b.n"), percent))
             .select(F.greatest("a.doc", "b.doc").alias("a"), F.least("a.doc", "b.doc").alias("b")).distinct())
    # Most of these pairs share a passage and no more, so they are sifted before any set is sent.
    pairs = pairs.join(first.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti")
    second = _verified(_possible(pairs, some, percent), some, percent)
    return first.where("linked").select("a", "b").union(second.where("linked").select("a", "b"))


def _within(a: Column, b: Column) -> Column:
    """At most so many n-grams two sets can share, going by their numbers in each hash range."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)


def _possible(pairs: DataFrame, some: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that the suffix filter lets pass.  It needs no sets, only their numbers by hash range."""
    sides = [some.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col("ranges").alias(f"ranges_{x}")) for x in "ab"]
    return (pairs.join(sides[0], "a").join(sides[1], "b")
            .where(linked(_within(F.col("ranges_a"), F.col("ranges_b")), F.col("n_a"), F.col("n_b"), percent)).select("a", "b"))


def _verified(pairs: DataFrame, some: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``linked``, by their whole sets where the suffix filter lets them pass."""
    sides = [some.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col("grams").alias(f"grams_{x}"), F.col("ranges").alias(f"ranges_{x}")) for x in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    size = F.col("n_a"), F.col("n_b")
    near = F.when(linked(_within(F.col("ranges_a"), F.col("ranges_b")), *size, percent), linked(common, *size, percent))
    return both.select("a", "b", near.otherwise(False).alias("linked"))


def near_copy_classes(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the group it belongs to: at least nine tenths of all three-word runs in common."""
    return near_documents(table(spark, base, "documents"), 3, 90)
