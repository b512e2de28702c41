"""Removing passages that repeat an earlier document, byte by byte.

Every byte goes that is covered by a string of ``length`` bytes which also
starts in a document with a smaller id.  The strings are found by sorting
suffixes, one bucket at a time.

1. Each window of ``length`` bytes is named after the least hash of its short
   runs of bytes.  Equal windows have equal names, and neighbouring windows
   mostly share theirs, so a document is a row of short segments.
2. Names that occur once in the corpus can't belong to a repeated window.  Only
   segments of other names are sent on, to the bucket of their name.  A segment
   that repeats within a chunk of documents is settled there and sent once.
3. In each bucket, the segments' suffixes are sorted with a difference cover,
   and each set of equal windows is kept in its smallest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.arrays import gram_hashes, mixed, sliding_minimum
from farebox.llm.corpus import chunked, levels_of, opened, packed, unpacked, with_levels
from farebox.llm.storage import table
from farebox.llm.suffixes import equal_windows

#: Bytes of a repeated string.
LENGTH = 50
#: Bytes of the runs whose hashes name a window.
GRAM = 20
#: Bits of a name.
NAME_BITS = 48
#: Text, in bytes of the whole corpus, that shares a bucket.
BUCKET_BYTES = 1 << 22

_SEGMENTS = "bucket int, chunk long, docs binary, starts binary, stops binary, text binary"
_SPANS = "chunk long, starts binary, stops binary"
_LAST = np.iinfo(np.int64).max


def _segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same name: the names, and the first and last byte (exclusive) of each run's text."""
    if len(data) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Least hashes are small numbers; scrambling them again spreads the names evenly over buckets.
    names = mixed(sliding_minimum(gram_hashes(data, GRAM), length - GRAM + 1)) >> np.uint64(64 - NAME_BITS)
    inside = np.ones(len(names), bool)
    for back in range(1, length):
        crossing = ends[1:-1] - back
        inside[crossing[(crossing >= 0) & (crossing < len(names))]] = False
    change = np.ones(len(names) + 1, bool)
    change[1:-1] = (names[1:] != names[:-1]) | (inside[1:] != inside[:-1])
    borders = np.flatnonzero(change)
    real = inside[borders[:-1]]
    return names[borders[:-1]][real], borders[:-1][real], borders[1:][real] + length - 1


def _repeats(documents: np.ndarray, texts: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """The smallest document of each text, and which texts stand in a larger one."""
    first: dict[bytes, int] = {}
    for i in np.argsort(documents, kind="stable").tolist():
        first.setdefault(texts[i], int(documents[i]))
    return first, np.fromiter((first[t] for t in texts), np.int64, len(texts)) < documents


def repeated_spans(chunks: DataFrame, length: int = LENGTH) -> DataFrame:
    """For chunks of documents, the spans of bytes that a smaller document has too.  Spans of a chunk may overlap."""
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x))).first()[0] or 0
    bits = min(max(size // BUCKET_BYTES, 1).bit_length() + 1, 30)

    def names(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_segments(data, ends, length)[0], return_counts=True)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data, ends = opened(batch, row)
                found, starts, stops = _segments(data, ends, length)
                if not len(found):
                    continue
                shared = levels_of(batch, row)[np.searchsorted(np.unique(found), found)] > 0
                found, starts, stops = found[shared], starts[shared], stops[shared]
                ids = np.array([_LAST if x is None else x for x in batch.column("ids")[row].as_py()], np.int64)
                documents = ids[np.searchsorted(ends, starts, "right") - 1]
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
                _, again = _repeats(documents, texts)
                buckets = (found >> np.uint64(NAME_BITS - bits)).astype(np.int64)
                chunk = batch.column("chunk")[row].as_py()
                buckets[again] = -1 - chunk % (1 << bits)  # settled: it needs no text, and passes through
                order = np.argsort(buckets, kind="stable")
                borders = np.flatnonzero(np.diff(buckets[order], prepend=-_LAST, append=_LAST))
                parts = [order[a:b] for a, b in zip(borders[:-1], borders[1:])]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([int(buckets[p[0]]) for p in parts], pa.int32()),
                    "chunk": pa.array([chunk] * len(parts), pa.int64()),
                    "docs": pa.array([packed(documents[p]) if buckets[p[0]] >= 0 else None for p in parts], pa.binary()),
                    "starts": pa.array([packed(starts[p]) for p in parts], pa.binary()),
                    "stops": pa.array([packed(stops[p]) for p in parts], pa.binary()),
                    "text": pa.array([packed(b"".join([texts[i] for i in p])) if buckets[p[0]] >= 0 else None for p in parts], pa.binary())})

    def settle(bucket: pa.Table) -> pa.Table:
        if bucket.column("bucket")[0].as_py() < 0:
            return bucket.select(["chunk", "starts", "stops"])
        return _settled(bucket, length)

    return (with_levels(chunks, names, NAME_BITS).mapInArrow(send, _SEGMENTS)
            .groupBy("bucket").applyInArrow(settle, _SPANS))


def _settled(bucket: pa.Table, length: int) -> pa.Table:
    """The repeated spans of a bucket's segments, by chunk."""
    rows = range(len(bucket))
    column = lambda name, kind=np.int64: [unpacked(x.as_py(), kind) for x in bucket.column(name)]
    starts, stops = column("starts"), column("stops")
    chunk = np.repeat(np.arange(len(rows)), [*map(len, starts)])
    documents, starts, stops = np.concatenate(column("docs")), np.concatenate(starts), np.concatenate(stops)
    raw, borders = b"".join(x.tobytes() for x in column("text", np.uint8)), np.concatenate([[0], np.cumsum(stops - starts)]).tolist()
    texts = [raw[a:b] for a, b in zip(borders[:-1], borders[1:])]
    first, again = _repeats(documents, texts)
    spans = [(chunk[again], starts[again], stops[again])]

    # Each distinct segment once; its windows are all but the last length - 1 starts.
    sizes = np.fromiter(map(len, first), np.int64, len(first))
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(first)), counts)
    windows = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + offsets[owner]
    order, begins = equal_windows(b"".join(first), windows, length)
    holder = np.fromiter(first.values(), np.int64, len(first))[owner]
    least = np.minimum.reduceat(holder[order], begins)
    gone = np.zeros(len(owner) + 1, bool)
    gone[order] = holder[order] > np.repeat(least, np.diff(np.append(begins, len(order))))

    # Runs of such windows within a segment, for every place where its smallest document has it.
    edge = np.ones(len(owner), bool)
    edge[1:] = (owner[1:] != owner[:-1]) | (gone[1:-1] != gone[:-2])
    runs = np.flatnonzero(edge)
    ends = np.append(runs[1:], len(owner))[gone[runs]]
    runs = runs[gone[runs]]
    which = dict(zip(first, range(len(first))))
    places = np.flatnonzero(~again)
    segment = np.fromiter((which[texts[i]] for i in places.tolist()), np.int64, len(places))
    places, segment = places[np.argsort(segment, kind="stable")], np.sort(segment)
    low, high = np.searchsorted(segment, owner[runs]), np.searchsorted(segment, owner[runs], "right")
    run = np.repeat(np.arange(len(runs)), high - low)
    place = places[np.arange(len(run)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[run]]
    from_start = windows[runs] - offsets[owner[runs]]
    spans.append((chunk[place], starts[place] + from_start[run], starts[place] + (from_start + ends - runs + length - 1)[run]))
    chunk, starts, stops = map(np.concatenate, zip(*spans))
    parts = [(r, np.flatnonzero(chunk == r)) for r in np.unique(chunk).tolist()]
    return pa.table({"chunk": pa.array([bucket.column("chunk")[r].as_py() for r, _ in parts], pa.int64()),
                     "starts": pa.array([packed(starts[p]) for _, p in parts], pa.binary()),
                     "stops": pa.array([packed(stops[p]) for _, p in parts], pa.binary())})


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut passages out of ``docs`` (doc_id, text) that repeat a document with a smaller id.

    Returns doc_id, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes, which may
    begin or end within a character) and ``spans``, the removed runs of bytes as
    (start, stop).  Strings never reach across documents, and are judged on the
    texts as given.  Null texts count as empty.  Rows of equal doc_id don't
    repeat each other; a null doc_id counts as the largest.
    """
    if length < GRAM:
        raise ValueError(f"length must be {GRAM} at least")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data, ends = opened(batch, row)
                depth = np.zeros(len(data) + 1, np.int64)
                for span in batch.column("found")[row].as_py() or []:
                    np.add.at(depth, unpacked(span["starts"], np.int64), 1)
                    np.add.at(depth, unpacked(span["stops"], np.int64), -1)
                yield _cut(batch.column("ids")[row].as_py(), data, ends, np.cumsum(depth[:-1]) > 0)

    chunks = chunked(docs)
    found = repeated_spans(chunks, length).groupBy("chunk").agg(F.collect_list(F.struct("starts", "stops")).alias("found"))
    return chunks.join(found, "chunk", "left").mapInArrow(cut, "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, stop: long>>")


def _cut(ids: list, data: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
    before = np.zeros(len(data), bool)
    before[1:] = gone[:-1]
    before[ends[:-1][ends[:-1] < len(data)]] = False
    starts = np.flatnonzero(gone & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = gone[1:]
    after[ends[1:][ends[1:] > 0] - 1] = False
    stops = np.flatnonzero(gone & ~after) + 1
    owner = np.searchsorted(ends, starts, "right") - 1
    borders = pa.array(np.searchsorted(owner, np.arange(len(ids) + 1)), pa.int32())
    spans = pa.StructArray.from_arrays([pa.array(starts - ends[owner]), pa.array(stops - ends[owner])], ["start", "stop"])
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(np.diff(ends), pa.int64()),
                                       "kept": pa.array(kept, pa.binary()), "spans": pa.ListArray.from_arrays(borders, spans)})


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of the rest."""
    done = remove_repeats(table(spark, base, "documents"))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
