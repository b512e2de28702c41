"""Removing boilerplate lines that many sites share.

How far a line has spread is the number of distinct sites that show it, not the
number of its copies.  HyperLogLog sketches per line merge in Spark's
aggregation and settle all lines that lie clearly above or below the threshold.
Only lines near the threshold get an exact distinct count.

A page that many sites copy is no boilerplate, though its lines are as widespread.
So of each group of near copies only one document counts, and all copies of the
page keep its lines, for the removal of whole duplicates.  Near copies are told by
small sketches of the texts, not by the texts themselves: each text is compared
with the first of those that it shares a part of its sketch with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.arrays import SHINGLE_BITS, shingles, slices, text_bytes, word_hashes
from farebox.llm.storage import stored, table

#: Distinct sites from which on a line counts as boilerplate.
MIN_SITES = 10
#: Sketches have 2 to this power registers, for a standard error of about 2.6 %.
LOG_REGISTERS = 10
#: Estimates this close to the threshold, as a part of it, are counted exactly: over four standard errors.
MARGIN = 0.12
#: A sketch has the least hash in each of this many classes of a text's five-word runs, and parts of four.
SKETCH = 64
PART = 4
#: Share of equal places from which on two sketches are those of near copies: 0.8, less two standard errors.
NEAR = 0.7


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of the non-blank lines that at least ``min_sites`` distinct sources show.

    Lines are compared without white space around them.  Of documents that are
    near copies of each other, one counts.  Rows without a source or text don't.
    """
    shown = docs.where("source is not null and text is not null").select("source", "text", F.xxhash64("text").alias("key"))
    lines = shown.select("source", "key", F.explode(F.array_distinct(_hashes(F.col("text")))).alias("line")).where("line is not null")
    # Counting fewer documents can only take lines away, so only these lines and their documents are looked at again.
    lines = stored(lines.join(_spread(lines, min_sites), "line", "left_semi"), "widespread-lines")
    copies = _copies(shown.select("key", "text"))
    # Equal texts share a key, so one source stands for the text that stands for its group.
    one = lines.join(copies, "key", "left_anti").groupBy("key").agg(F.min("source").alias("source"))
    return _spread(lines.join(one, ["key", "source"], "left_semi"), min_sites)


def _sketches(texts: DataFrame) -> DataFrame:
    """``texts`` (key, text) as key, ``sketch`` and ``parts``, hashes of its parts.  Texts without words have no parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, column in slices(batch.column(1), 1 << 21):
                grams, ends = shingles(*word_hashes(*text_bytes(column)), 5)
                place = np.repeat(np.arange(len(column)), np.diff(ends)) * SKETCH + (grams % np.uint64(SKETCH)).astype(np.int64)
                # A text's hashes ascend, so the first in a class is its least.
                classes, first = np.unique(place, return_index=True)
                sketch = np.zeros(len(column) * SKETCH, np.int32)
                sketch[classes] = (grams[first] >> np.uint64(SHINGLE_BITS - 42)).astype(np.int64) & 0x7FFFFFFF | 1
                parts = sketch.reshape(-1, PART).astype(np.uint64) @ np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
                parts = parts + np.tile(np.arange(SKETCH // PART, dtype=np.uint64), len(column)) * np.uint64(0x9FB21C651E98DF25)
                full = np.diff(ends) > 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(column)).filter(pa.array(full)),
                    pa.FixedSizeListArray.from_arrays(pa.array(sketch.reshape(-1, SKETCH)[full].reshape(-1)), SKETCH).cast(pa.list_(pa.int32())),
                    pa.FixedSizeListArray.from_arrays(pa.array(parts.view(np.int64).reshape(-1, SKETCH // PART)[full].reshape(-1)), SKETCH // PART).cast(pa.list_(pa.int64()))],
                    ["key", "sketch", "parts"])

    return texts.mapInArrow(run, "key long, sketch array<int>, parts array<long>")


def _copies(texts: DataFrame) -> DataFrame:
    """The keys of those ``texts`` (key, text) that are near copies of another one with a smaller key."""
    sketches = stored(_sketches(texts).dropDuplicates(["key"]), "sketches")
    parts = sketches.select("key", F.explode("parts").alias("part"))
    heads = parts.groupBy("part").agg(F.min("key").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = parts.join(heads, "part").where("head < key").select("key", "head").distinct()
    both = pairs.join(sketches.select("key", "sketch"), "key").join(sketches.select(F.col("key").alias("head"), F.col("sketch").alias("other")), "head")
    count = lambda test: F.size(F.filter(F.zip_with("sketch", "other", test), lambda x: x))
    alike, some = count(lambda a, b: (a == b) & (a != 0)), count(lambda a, b: (a != 0) | (b != 0))
    return both.where(alike >= NEAR * some).select("key").distinct()


def _spread(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines of ``lines`` (source, line) that at least ``min_sites`` distinct sources show."""
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(LOG_REGISTERS))).alias("sites"))
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line")
    near = spread.where(F.col("sites").between(min_sites * (1 - MARGIN), min_sites * (1 + MARGIN))).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.count_distinct("source").alias("sites"))
    return sure.union(exact.where(F.col("sites") >= min_sites).select("line"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash(line: Column) -> Column:
    """The hash of a line; null for a blank one."""
    bare = F.trim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _hashes(text: Column) -> Column:
    return F.transform(_lines(text), _hash)


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` (text, source, ...) with widespread lines cut out of ``text``; all rows and other columns stay.

    Adds ``removed_lines`` (replacing a column of that name).  Null and empty
    texts stay as they are.
    """
    found = widespread_lines(docs, min_sites)
    # Equal texts lose equal lines, so lines are looked up once per distinct text.
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("key"), F.explode(F.array_distinct(_hashes(F.col("text")))).alias("line"))
    cut = texts.join(found, "line", "left_semi").groupBy("key").agg(F.collect_set("line").alias("cut"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "removed_lines"]).alias("row"), F.xxhash64("text").alias("key"))
    text = F.col("row.text")
    kept = F.filter(_lines(text), lambda x: ~F.coalesce(F.array_contains("cut", _hash(x)), F.lit(False)))
    rows = rows.join(cut, "key", "left").withColumn("lines", F.when(F.col("cut").isNotNull(), kept))
    removed = F.when(F.col("lines").isNull(), 0).otherwise(F.size(_lines(text)) - F.size("lines"))
    return rows.select(*[(F.coalesce(F.array_join("lines", "\n"), text) if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != "removed_lines"],
                       removed.alias("removed_lines"))


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that many sources share, and how many lines it lost."""
    return remove_boilerplate(table(spark, base, "documents").select("doc_id", "source", "text"))
