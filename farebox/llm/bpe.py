"""Byte-pair encoding with a public tokenizer's vocabulary file, and decoding.

Texts are normalised and split into words as the file's own settings ask (NFC,
lower case; runs of letters, single digits, runs of other marks).  A word starts
as a doubly linked list of its bytes' symbols.  A priority queue holds the rank
of each neighbouring pair that may merge; entries whose symbols have merged
meanwhile are skipped.  Decoding joins the vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.storage import table

#: Words whose encodings a Python worker remembers.
REMEMBERED = 1 << 17
#: Characters that are encoded together.
SLICE_CHARS = 1 << 21


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Tokenizer:
    """A vocabulary and its merges, read from a JSON file of the ``tokenizers`` library.

    Reads files whose model is BPE with a suffix at word ends, whose text is
    lower-cased after NFC, and whose split pattern names the words to keep.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        model = data["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.suffix: str = model["end_of_word_suffix"]
        split = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: Rank and merged symbol's id, by the ids of the two symbols.
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in reversed([*enumerate(merges)])}
        self.added = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.ids.update(self.added)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.strings = np.array([s for s, _ in sorted(self.ids.items(), key=lambda x: x[1])], object)
        self.bytes = _byte_symbols()
        self.word_ids = lru_cache(REMEMBERED)(self.merged)

    def merged(self, word: str) -> tuple[int, ...]:
        """The ids of one word, by merging the pair of least rank again and again, the leftmost first."""
        symbols = [self.bytes[b] for b in word.encode()]
        symbols[-1] += self.suffix
        ids = [self.ids[s] for s in symbols]
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges, queue = self.merges, []
        for i in range(n - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                queue.append((found[0], i, ids[i], ids[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, whole = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue  # one of the two has merged since
            ids[i], ids[j] = whole, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((whole, ids[k])):
                    heapq.heappush(queue, (found[0], i, whole, ids[k], found[1]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], whole))):
                heapq.heappush(queue, (found[0], h, ids[h], whole, found[1]))
        return tuple(x for x in ids if x >= 0)

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; strings of special tokens in it become those tokens."""
        out: list[int] = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.added:
                out.append(self.added[part])
            elif part:
                # Characters are lowered one by one, so a final capital sigma is no special case.
                part = unicodedata.normalize("NFC", part).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}").lower()
                for ids in map(self.word_ids, self.words.findall(part)):
                    out += ids
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings of ``ids``, parted by blanks."""
        return " ".join(self.strings[ids])


@lru_cache(4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, read once per Python worker."""
    return Tokenizer(path)


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _slices(column: pa.Array) -> Iterator[pa.Array]:
    """Parts of a text column of about SLICE_CHARS each, so that ids of few texts are held as Python objects at once."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0)).cumsum()
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_CHARS)))
        yield column.slice(start, stop - start)
        start = stop


def encode(texts: DataFrame, path: str | None = None, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``texts`` with a column ``ids`` (array of int) of its column ``text``; null and empty texts have no ids.

    With ``decoded``, a column of that name holds what the ids stand for, as
    :func:`decode` gives it; one Python worker then does both.  Columns named
    like the new ones are replaced.  The file at ``path`` must be readable on
    every executor.
    """
    path = path or default_path()
    new = [ids, decoded] if decoded else [ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer(path)
        for batch in batches:
            start = 0
            for part in _slices(batch.column(batch.schema.get_field_index(text))):
                found = [np.array(known.encode(t or ""), np.int32) for t in part.to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                columns = [pa.ListArray.from_arrays(ends, np.concatenate(found))]
                if decoded:
                    columns.append(pa.array(map(known.decode, found), pa.string()))
                rows = batch.slice(start, len(part))
                start += len(part)
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in keep), *columns], [*(batch.schema.names[i] for i in keep), *new])

    keep = [i for i, c in enumerate(texts.columns) if c not in new]
    schema = texts.select([texts[texts.columns[i]] for i in keep]).withColumn(ids, F.array().cast("array<int>")).schema
    return texts.mapInArrow(run, schema.add(decoded, "string") if decoded else schema)


def decode(rows: DataFrame, path: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``rows`` with a column ``text`` of what its column ``ids`` stands for; null and empty arrays give an empty text."""
    path = path or default_path()

    @F.arrow_udf("string")
    def strings(column: pa.Array) -> pa.Array:
        known = tokenizer(path)
        values, ends = np.asarray(column.values), np.asarray(column.offsets)
        return pa.array([known.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return rows.withColumn(text, strings(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document; the digests let two runs be compared without storing the ids."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    done = encode(docs, decoded="decoded")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
