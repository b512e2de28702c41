"""Grouping spelling variants: words that one inserted, deleted or replaced letter parts.

One edit changes how often each letter occurs by two at most, one up and one
down.  So words are points, by their letter counts, and near words lie in near
boxes of a k-d tree.  A bounded sample of words cuts each length's words into
cells; every word goes to its own cell and to those that an edit can reach.  Each
cell's task searches a tree of its own, one length against the same or the next,
and last the letters' order is compared.

Each pair is found in one cell: that of the longer word, or the later of the two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored

#: Words that share a cell, roughly; words that are looked at to place the cuts; and words in a leaf of a cell's own tree.
CELL_WORDS = 40_000
SAMPLE_WORDS = 50_000
LEAF_WORDS = 24
#: Letters are counted in this many classes.  That can only bring words closer, so no near word is missed.
CLASSES = 32
#: Pairs whose counts are compared at once.
PAIRS = 1 << 18

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(docs: DataFrame, min_length: int) -> DataFrame:
    """Every run of at least ``min_length`` letters (A-Z, a-z and U+00C0 to U+00FF) in ``docs`` (doc_id, text), A-Z as a-z."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", _CAPITALS, _CAPITALS.lower()))


def frequent(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """The distinct words of ``words`` (word) of enough letters that occur often enough, with their number ``n``."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def letters(words: list[str], length: int) -> np.ndarray:
    """A row of code points for each word, all of which have ``length``."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def counts(rows: np.ndarray) -> np.ndarray:
    """How often each class of letters occurs in each row, up to 100."""
    places = np.arange(len(rows))[:, None] * CLASSES + rows % CLASSES
    return np.minimum(np.bincount(places.reshape(-1), minlength=len(rows) * CLASSES), 100).astype(np.int8).reshape(-1, CLASSES)


def _apart(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """By how much ``high`` exceeds ``low``, over all classes."""
    return np.maximum(high - low, 0).sum(-1, dtype=np.int16)


@dataclass
class Box:
    """A node of a k-d tree: the least and largest counts of what it holds or may hold, and two halves or a number."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Box, Box] | None = None
    number: int = 0

    def reached(self, points: np.ndarray, fewer: np.ndarray) -> np.ndarray:
        """Which points one edit can bring into the box: one letter more, and one less where ``fewer`` is 1."""
        return (_apart(points, self.low) <= 1) & (_apart(self.high, points) <= fewer)


def _cut(points: np.ndarray) -> tuple[int, int] | None:
    """The class and count at which points fall into the most even halves; None if all are equal."""
    best, cut = 0, None
    for k in range(1, int(points.max(initial=0)) + 1):
        below = (points < k).sum(0)
        even = np.minimum(below, len(points) - below)
        if even.max() > best:
            best, cut = even.max(), (int(even.argmax()), k)
    return cut


def cells(samples: dict[int, list[str]], sizes: dict[int, int]) -> dict[int, Box]:
    """For every length of ``sizes`` (length: words) a tree of cells, cut by the ``samples`` of that length."""
    numbers = iter(range(sum(sizes.values()) + 1))

    def grow(points: np.ndarray, size: float, low: np.ndarray, high: np.ndarray) -> Box:
        cut = _cut(points) if size > CELL_WORDS and len(points) > 1 else None
        if cut is None:
            return Box(low, high, None, next(numbers))
        at, k = cut
        below = points[:, at] < k
        share, left, right = below.mean(), high.copy(), low.copy()
        left[at], right[at] = k - 1, k
        return Box(low, high, (grow(points[below], size * share, low, left), grow(points[~below], size * (1 - share), right, high)))

    ends = np.zeros(CLASSES, np.int8), np.full(CLASSES, 100, np.int8)
    return {length: grow(counts(letters(samples.get(length, []), length)), size, *ends) for length, size in sorted(sizes.items())}


def _visits(box: Box, points: np.ndarray, fewer: int, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The cells below ``box`` that each of ``rows`` can reach."""
    rows = rows[box.reached(points[rows], fewer)]
    if not len(rows):
        return
    if box.halves is None:
        yield box.number, rows
    else:
        for half in box.halves:
            yield from _visits(half, points, fewer, rows)


def _home(box: Box, points: np.ndarray) -> np.ndarray:
    """The cell that each point lies in."""
    if box.halves is None:
        return np.full(len(points), box.number)
    found, inside = np.zeros(len(points), np.int64), (points <= box.halves[0].high).all(1)
    for half, rows in zip(box.halves, (inside, ~inside)):
        found[rows] = _home(half, points[rows])
    return found


def _tree(points: np.ndarray, rows: np.ndarray) -> tuple[Box, tuple | np.ndarray]:
    """A k-d tree over some rows: the box around them, and two halves or the rows of a leaf."""
    own = points[rows]
    low, high = own.min(0), own.max(0)
    cut = _cut(own) if len(rows) > LEAF_WORDS else None
    if cut is None:
        return Box(low, high), rows
    below = own[:, cut[0]] < cut[1]
    return Box(low, high), (_tree(points, rows[below]), _tree(points, rows[~below]))


def _search(node: tuple, points: np.ndarray, queries: np.ndarray, fewer: np.ndarray, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, word) whose letter counts one edit may part."""
    box, below = node
    rows = rows[box.reached(queries[rows], fewer[rows])]
    if not len(rows):
        return
    if isinstance(below, tuple):
        for half in below:
            yield from _search(half, points, queries, fewer, rows)
        return
    step = max(PAIRS // len(below), 1)
    for start in range(0, len(rows), step):
        some = rows[start:start + step]
        a, b = np.nonzero(_apart(queries[some][:, None], points[below][None]) <= 1)
        yield some[a], below[b]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters ``a`` and ``b`` one edit parts; those of ``b`` are as long or one longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same = a == b[:, :-1]
    first = np.where(same.all(1), a.shape[1], same.argmin(1))
    return ((a == b[:, 1:]) | (np.arange(a.shape[1]) < first[:, None])).all(1)


def _cell_pairs(home: list[str], guests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places in ``home + guests`` that one edit parts, each once.  Guests pair with home words only."""
    length, n = len(home[0]), len(home)
    own = letters(home, length)
    points = counts(own)
    shorter = np.array([len(w) < length for w in guests], bool)
    found = []
    for short in (False, True):
        at = n + np.flatnonzero(shorter == short)
        there = letters([guests[i - n] for i in at], length - short)
        if not short:
            at, there = np.concatenate([np.arange(n), at]), np.concatenate([own, there])
        if not len(at):
            continue
        near = _search(_tree(points, np.arange(n)), points, counts(there), np.full(len(at), 1 - short), np.arange(len(at)))
        for a, b in near:
            keep = (at[a] >= n) | (at[a] < b)  # home words meet each other twice
            a, b = a[keep], b[keep]
            keep = one_edit(there[a], own[b])
            found.append((at[a[keep]], b[keep]))
    pairs = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, int)] * 2
    return pairs[0], pairs[1]


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; distinct) that has near words: ``n_near``, their number, and ``best`` (word, n), the most frequent.

    Of equally frequent ones, the first in code-point order is the best.
    """
    words = words.where("word <> ''")
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    samples: dict[int, list[str]] = {}
    for r in words.select("word").orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).collect():
        samples.setdefault(len(r["word"]), []).append(r["word"])
    trees = cells(samples, sizes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = np.array(batch.column(0).to_pylist(), object)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            for length in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == length)
                points = counts(letters(list(texts[rows]), length))
                home = _home(trees[length], points)
                sent = [(home, rows, True)]
                for target, fewer in (length, 1), (length + 1, 0):
                    for cell, some in _visits(trees[target], points, fewer, np.arange(len(rows))) if target in trees else ():
                        some = some[home[some] < cell]
                        sent.append((np.full(len(some), cell), rows[some], False))
                at = pa.array(np.concatenate([r for _, r, _ in sent]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([c for c, _, _ in sent])), pa.array(np.concatenate([np.full(len(r), h) for _, r, h in sent])),
                    batch.column(0).take(at), batch.column(1).take(at)], ["cell", "home", "word", "n"])

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by([("home", "descending")])
        texts, n = group.column("word").to_pylist(), np.asarray(group.column("n"))
        homes = int(np.asarray(group.column("home")).sum())
        a, b = _cell_pairs(texts[:homes], texts[homes:]) if homes else (np.zeros(0, int),) * 2
        one, other = np.concatenate([a, b]), np.concatenate([b, a])
        # Each word's near ones, the most frequent first, and the first of equals by code points.
        rank = np.empty(len(texts), np.int64)
        rank[sorted(range(len(texts)), key=texts.__getitem__)] = np.arange(len(texts))
        order = np.lexsort((rank[other], -n[other], one))
        one, other = one[order], other[order]
        first = np.flatnonzero(np.r_[True, one[1:] != one[:-1]]) if len(one) else np.zeros(0, int)
        column = group.column("word").combine_chunks()
        return pa.table({"word": column.take(pa.array(one[first])), "n_near": pa.array(np.diff(np.r_[first, len(one)])),
                         "near": column.take(pa.array(other[first])), "near_n": pa.array(n[other[first]])})

    found = (words.select("word", "n").mapInArrow(deal, "cell long, home boolean, word string, n long")
             .groupBy("cell").applyInArrow(search, "word string, n_near long, near string, near_n long"))
    best = F.min(F.struct(-F.col("near_n"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.struct(F.col("best.near").alias("word"), (-F.col("best.col1")).alias("n")).alias("best")))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead each of ``words`` (word, n; distinct) to the form that it is probably a misspelling of.

    A word's ``form`` is its most frequent near word, if that occurs at least
    ``ratio`` times as often; else it is null, as is ``form_n``.  ``root`` is the
    last word that forms lead to, which all variants share.  ``n_near`` counts
    the near words.  Other columns are dropped; null and empty words have no near ones.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("best.n") >= ratio * F.col("n")
    rows = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
                              F.when(is_form, F.col("best.n")).alias("form_n")), "forms")
    roots = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Every step multiplies the count, so a chain has few steps; each round doubles the steps taken.
    steps = math.log(max(words.agg(F.max("n")).first()[0] or 1, ratio), ratio)
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
