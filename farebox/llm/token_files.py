"""Token ids of documents in compressed binary files, as a Spark data source.

Documents are encoded, ordered by doc_id and written as one long sequence of
ids, each document closed by an end id.  A file holds blocks that the range
coder (:mod:`farebox.llm.range_coder`) has packed independently, then the ids
and lengths of its documents.  The list of files, ``files.json``, tells how many
ids come before each file, so files are read in parallel and any document's
place in the whole sequence is known.

Only listed files count: what a failed or repeated task leaves behind is never
read.  Paths may lie in any store that pyarrow opens from a URI.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from farebox.llm.arrays import slices
from farebox.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from farebox.llm.storage import open_store, scratch_path, table

SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
#: Closes each document.
END_ID = 2
#: Bytes of text whose words are encoded together.
SLICE_BYTES = 4 << 20
#: Words that a Python worker remembers before it starts afresh.
REMEMBERED = 700_000
#: Words that are one run of letters and stay so when lower-cased.
PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
#: Plain words in one call of the library.
TOGETHER = 100
_LIST = "files.json"
_TAIL = struct.Struct("<QQQ")


class WordEncoder:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library, and remembers words and their ids.

    Fits vocabularies that drop white space, as then no token spans two words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        import tokenizers

        self.known = tokenizers.Tokenizer.from_file(path)
        self.known.no_truncation()
        self.known.no_padding()
        suffix = json.loads(self.known.to_str())["model"].get("end_of_word_suffix")
        #: Whether a token closes a run of letters or marks, if the vocabulary tells.
        self.closes = suffix and np.array([self.known.id_to_token(i).endswith(suffix) for i in range(self.known.get_vocab_size())])
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids, self.starts, self.ends = pa.array([], pa.large_string()), np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each distinct word lies among the remembered ones; new ones are encoded."""
        if len(self.words) > REMEMBERED:
            self._forget()
        places = pc.index_in(words, self.words)
        new = words.filter(pc.is_null(places))
        ids, starts, ends = self._distinct(new)
        places = places.fill_null(-1).to_numpy(zero_copy_only=False).copy()
        places[places < 0] = len(self.words) + np.arange(len(new))
        self.words = pa.concat_arrays([self.words, new])
        self.starts, self.ends = np.r_[self.starts, starts + len(self.ids)], np.r_[self.ends, ends + len(self.ids)]
        self.ids = np.r_[self.ids, ids]
        return places

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of distinct words, and where each word's ids start and end in them."""
        plain = pc.match_substring_regex(words, PLAIN) if self.closes is not None else pa.array([False] * len(words))
        some, rest = words.filter(plain).to_pylist(), words.filter(pc.invert(plain)).to_pylist()
        # Plain words are encoded many at a time, which is faster, and parted again where a run of letters closes.
        ids = self._ids([" ".join(some[i:i + TOGETHER]) for i in range(0, len(some), TOGETHER)])[0]
        more, sizes = self._ids(rest)
        ends = np.r_[np.flatnonzero(self.closes[ids]) + 1 if len(ids) else ids.astype(np.int64), len(ids) + np.cumsum(sizes)]
        order = np.argsort(np.r_[np.flatnonzero(plain), np.flatnonzero(~np.asarray(plain))])
        return np.r_[ids, more], np.r_[0, ends[:-1]][order] if len(ends) else ends, ends[order]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        done = [np.array(x.ids, np.uint32) for x in self.known.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *done]), np.fromiter(map(len, done), np.int64, len(done))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another and each closed by ``end_id``, and how many each has; null counts as empty."""
        # A mark after a letter starts a token anyway; set apart, it leaves fewer distinct words.
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), "([A-Za-z])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        which = self._places(words.dictionary)[words.indices.to_numpy()]
        starts, last = self.starts[which], self.ends[which]
        each = last - starts
        last = np.cumsum(each)
        ids = self.ids[np.arange(last[-1] if len(last) else 0) + np.repeat(starts - last + each, each)]
        borders = np.r_[0, last][np.asarray(split.offsets) - split.offsets[0].as_py()]
        return np.insert(ids, borders[1:], end_id), np.diff(borders) + 1


@lru_cache(2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, read once per Python worker."""
    return WordEncoder(path)


def binary_ids(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column of little-endian unsigned 32-bit ids, ``sizes`` ids a row."""
    ends = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])


@dataclass
class Written(WriterCommitMessage):
    """A file that a task has written, and its place among the others; no name if there was nothing to write."""

    part: int
    name: str | None
    docs: int
    ids: int


class TokenWriter(DataSourceArrowWriter):
    """Each task encodes its rows (doc_id, text) and writes them as one file, in their order."""

    def __init__(self, path: str, vocabulary: str, end_id: int):
        self.path, self.vocabulary, self.end_id = path.rstrip("/"), vocabulary, end_id
        self.run = f"run-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, path = open_store(self.path)
        part, file, name = TaskContext.get().partitionId(), None, f"{self.run}/{uuid.uuid4().hex}.ids"
        docs, sizes, blocks, held, room = [], [], [], [], BLOCK_IDS
        for batch in iterator:
            for start, texts in slices(batch.column("text"), SLICE_BYTES):
                if file is None:
                    store.create_dir(f"{path}/{self.run}")
                    file = store.open_output_stream(f"{path}/{name}", compression=None)
                ids, own = word_encoder(self.vocabulary).encode(texts, self.end_id)
                docs.append(batch.column("doc_id").slice(start, len(texts)))
                sizes.append(own)
                while len(ids) >= room:
                    blocks.append(file.write(encode_block(np.concatenate([*held, ids[:room]]))))
                    held, ids, room = [], ids[room:], BLOCK_IDS
                held.append(ids)
                room -= len(ids)
        if file is None:
            return Written(part, None, 0, 0)
        if room < BLOCK_IDS:
            blocks.append(file.write(encode_block(np.concatenate(held))))
        names, sizes = pa.chunked_array(docs).combine_chunks(), np.concatenate(sizes)
        index = zlib.compress(b"".join([np.array(blocks, "<i8").tobytes(), np.asarray(names.is_valid()).astype(np.uint8).tobytes(),
                                        np.asarray(names.fill_null(0)).astype("<i8").tobytes(), sizes.astype("<i8").tobytes()]))
        file.write(index + _TAIL.pack(len(index), len(blocks), len(names)))
        file.close()
        return Written(part, name, len(names), int(sizes.sum()))

    def commit(self, messages: list[Written | None]) -> None:
        """List the new files after those that the folder lists already."""
        store, path = open_store(self.path)
        store.create_dir(path)
        files = _listed(store, path)
        for message in sorted((m for m in messages if m and m.name), key=lambda m: m.part):
            start = files[-1]["start"] + files[-1]["ids"] if files else 0
            files.append(asdict(message) | {"start": start})
        with store.open_output_stream(f"{path}/{self.run}.json", compression=None) as file:
            file.write(json.dumps(files).encode())
        store.move(f"{path}/{self.run}.json", f"{path}/{_LIST}")

    def abort(self, messages: list[Written | None]) -> None:
        store, path = open_store(self.path)
        if store.get_file_info(f"{path}/{self.run}").type == fs.FileType.Directory:
            store.delete_dir(f"{path}/{self.run}")


def _listed(store: fs.FileSystem, path: str) -> list[dict]:
    if store.get_file_info(f"{path}/{_LIST}").type == fs.FileType.NotFound:
        return []
    with store.open_input_stream(f"{path}/{_LIST}", compression=None) as file:
        return json.loads(file.read())


class TokenReader(DataSourceReader):
    """Reads a file per task, block by block."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def partitions(self) -> Sequence[InputPartition]:
        return [InputPartition(x) for x in _listed(*open_store(self.path))] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        store, path = open_store(self.path)
        with store.open_input_file(f"{path}/{partition.value['name']}") as file:
            end = file.size() - _TAIL.size
            length, n_blocks, n = _TAIL.unpack(file.read_at(_TAIL.size, end))
            index = zlib.decompress(file.read_at(length, end - length))
            blocks = np.frombuffer(index, "<i8", n_blocks)
            valid, rest = np.frombuffer(index, np.uint8, n, 8 * n_blocks), 8 * n_blocks + n
            docs, sizes = np.frombuffer(index, "<i8", n, rest), np.frombuffer(index, "<i8", n, rest + 8 * n)
            ends = np.cumsum(sizes)
            held, first, seen = [], 0, 0
            file.seek(0)
            for block in blocks.tolist():
                held.append(decode_block(file.read(block)))
                seen += len(held[-1])
                stop = int(np.searchsorted(ends, seen, "right"))
                if stop > first:
                    ids, own = np.concatenate(held), sizes[first:stop]
                    size = int(own.sum())
                    yield pa.RecordBatch.from_arrays([
                        pa.array(docs[first:stop], mask=valid[first:stop] == 0), pa.array(partition.value["start"] + ends[first:stop] - own),
                        pa.array(own), binary_ids(ids[:size], own).cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                    held, first = [ids[size:]], stop


class TokenDataSource(DataSource):
    """Options: ``path``, a folder; to write, also ``vocabulary``, a file that every executor can read, and ``end_id``."""

    @classmethod
    def name(cls) -> str:
        return "token_ids"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> TokenReader:
        return TokenReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> TokenWriter:
        if overwrite:
            raise ValueError("token files are only appended to")
        return TokenWriter(self.options["path"], self.options["vocabulary"], int(self.options["end_id"]))


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the folder ``path``, by ascending doc_id.

    Null and empty texts have the end id alone.  Rows that share a doc_id all
    stay, ordered by text; a null doc_id comes first.  Other columns are ignored.
    A folder that holds tokens already gets the new ones after them.
    """
    docs.sparkSession.dataSource.register(TokenDataSource)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .write.format("token_ids").option("vocabulary", vocabulary).option("end_id", end_id).mode("append").save(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the folder ``path``: doc_id, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers, as ``numpy.frombuffer`` reads them.
    """
    spark.dataSource.register(TokenDataSource)
    return spark.read.format("token_ids").load(path)


def stored_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's tokens to files, and describe what is read back from them."""
    path = scratch_path(spark, "tokens")
    write_tokens(table(spark, base, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
