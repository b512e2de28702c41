"""Chunks of whole documents, and how often a chunk's features occur in the whole corpus.

Operators that look for repeats need a corpus-wide count for very many hashed
features, yet only a few features turn out to be shared.  Shuffling a row per
feature would cost many times the text.  Instead, documents are packed into
chunks of about two megabytes, written once.  Each chunk sends its distinct
features as sorted 32-bit values, grouped by the remaining bits; the answer
comes back as one byte per feature, in the same order.  A feature that a third
of all documents share thus costs one value per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.arrays import text_bytes
from farebox.llm.storage import stored

CHUNK_BYTES = 1 << 21
CHUNK_DOCS = 20_000
#: Features that are counted together in one group.  Small groups would cut a chunk into very many rows.
GROUP_FEATURES = 32_000_000
#: Features of a group that are sorted at a time.
SORTED_FEATURES = 1_000_000
CHUNK_SCHEMA = "chunk long, ids array<long>, sizes array<long>, text binary"

_CODEC = pa.Codec("zstd", 1)


def packed(data: bytes | np.ndarray) -> bytes:
    """Compressed bytes, with their size in front."""
    raw = data if isinstance(data, bytes) else np.ascontiguousarray(data).tobytes()
    return len(raw).to_bytes(8, "little") + _CODEC.compress(raw, asbytes=True)


def unpacked(data: bytes, kind: type = np.uint8) -> np.ndarray:
    """The array whose bytes went into :func:`packed`."""
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(_CODEC.decompress(data[8:], size, asbytes=True) if size else b"", kind)


def chunked(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as chunks, written to the shared folder.  Null texts count as empty.

    A longer document has a chunk to itself.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, sizes, texts, held = [], [], [], 0
        for batch in batches:
            data, ends = text_bytes(batch.column(1))
            start = 0
            while start < len(batch):
                room = max(CHUNK_BYTES - held, 0)
                stop = min(int(np.searchsorted(ends, ends[start] + room, "right")) - 1, start + CHUNK_DOCS - len(ids), len(batch))
                stop = stop if held else max(stop, start + 1)
                ids += batch.column(0).slice(start, stop - start).to_pylist()
                sizes += np.diff(ends[start:stop + 1]).tolist()
                texts.append(data[ends[start]:ends[stop]].tobytes())
                held += int(ends[stop] - ends[start])
                start = stop
                if start < len(batch):
                    yield _chunk(number, ids, sizes, texts)
                    number += 1
                    ids, sizes, texts, held = [], [], [], 0
        if ids:
            yield _chunk(number, ids, sizes, texts)

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, CHUNK_SCHEMA), "chunks")


def _chunk(number: int, ids: list, sizes: list, texts: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"chunk": [number], "ids": [ids], "sizes": [sizes], "text": [packed(b"".join(texts))]})


def opened(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a chunk's texts, and their borders."""
    sizes = batch.column("sizes")[row].values.to_numpy()
    return unpacked(batch.column("text")[row].as_py()), np.concatenate([[0], np.cumsum(sizes)])


Features = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def with_levels(chunks: DataFrame, features: Features, bits: int) -> DataFrame:
    """``chunks`` with ``levels``: one packed byte per distinct feature of the chunk, ascending.

    ``features`` maps a chunk's bytes and borders to its distinct features,
    ascending unsigned numbers of ``bits`` bits (at most 48), and how often each
    occurs.  A level is 0 for a feature that occurs once in the corpus, and grows
    by 4 each time the count doubles.
    """
    groups = _group_bits(chunks, bits)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found, counts = features(*opened(batch, row))
                group = (found >> np.uint64(bits - groups)).astype(np.int64)
                values = (found >> np.uint64(max(bits - groups - 32, 0))).astype(np.uint32)
                borders = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]) if len(found) else np.zeros(1, int)
                spans = [*zip(borders[:-1], borders[1:])]
                yield pa.RecordBatch.from_pydict({
                    "group": pa.array([int(group[a]) for a, _ in spans], pa.int32()),
                    "chunk": pa.array([batch.column("chunk")[row].as_py()] * len(spans), pa.int64()),
                    "values": pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()),
                    "counts": pa.array([packed(counts[a:b].astype(np.uint32)) for a, b in spans], pa.binary())})

    def answer(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in group.column("values")]
        counts = np.concatenate([unpacked(x.as_py(), np.uint32) for x in group.column("counts")])
        values = np.concatenate(parts)
        levels = np.zeros(len(values), np.uint8)
        # Equal features fall into the same turn, so sorting takes memory for one turn only.
        turns = len(values) // SORTED_FEATURES + 1
        turn = values % np.uint32(turns)
        for i in range(turns):
            own = np.flatnonzero(turn == i)
            distinct, which = np.unique(values[own], return_inverse=True)
            totals = np.bincount(which, counts[own], len(distinct))
            levels[own] = np.minimum(4 * np.log2(np.maximum(totals, 1)), 255).astype(np.uint8)[which]
        ends = np.cumsum([0, *map(len, parts)])
        return pa.table({"chunk": group.column("chunk"), "group": group.column("group"),
                         "part": pa.array([packed(levels[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    levels = (chunks.mapInArrow(send, "group int, chunk long, values binary, counts binary")
              .groupBy("group").applyInArrow(answer, "chunk long, group int, part binary")
              .groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("group", "part"))).alias("levels")))
    return chunks.join(levels.select("chunk", F.col("levels.part").alias("levels")), "chunk", "left")


def _group_bits(chunks: DataFrame, bits: int) -> int:
    """So many leading bits of a feature name its group that a group stays below GROUP_FEATURES, at one feature per six bytes."""
    size = chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x))).first()[0] or 0
    return min(max(int(size / 6 / GROUP_FEATURES), 16).bit_length() + 2, bits)


def levels_of(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """The levels of a chunk's features, in their order."""
    parts = batch.column("levels")[row].as_py() or []
    return np.concatenate([unpacked(x) for x in parts]) if parts else np.zeros(0, np.uint8)
