"""A convolutional text classifier for toxicity, trained and run with numpy.

A word is hashed to rows of an embedding table, one for the whole word and one
for each of two beginnings of it, so that inflected forms share what is learned.
Filters of several widths slide over the words, each filter keeps its largest
response in the whole text, and a logistic layer turns these into a score.  The
largest response over a text is that over its parts, so texts of any length are
scored whole.

Thresholds are calibrated on labelled documents that training left out: one for
all, to which scores are shifted, and one for each language with enough labels.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.arrays import text_bytes, word_beginnings, word_hashes
from farebox.llm.storage import table

#: The embedding table has 2 to this power rows, of this many numbers each.
HASH_BITS = 18
DIMENSIONS = 8
#: Bytes of the word beginnings that have rows of their own.
BEGINNINGS = (4, 5)
#: Filters by their width in words.
FILTERS = {1: 8, 2: 4, 3: 4}
#: The most labelled documents that training looks at, and the part of them that calibration keeps.
SAMPLE = 6000
CALIBRATION = 0.25
#: Passes over the sample, and more of them where it is small, to make this many steps at least.
EPOCHS = 8
STEPS = 300
BATCH = 64
RATE = 0.05
#: The score from which on a text counts as toxic.
THRESHOLD = 0.7
#: Labelled documents of either class that a language needs for a threshold of its own.
MIN_LABELLED = 20
#: Bytes of text that are scored together.
SLICE_BYTES = 1 << 20


def word_rows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts in ``data``, the rows of the embedding table for each word, and the borders of the texts in them."""
    words, borders = word_hashes(data, ends)
    hashes = [words, *(word_beginnings(data, ends, size) + np.uint64(size) for size in BEGINNINGS)]
    return np.stack([(h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int32) for h in hashes]), borders


@dataclass
class Model:
    """Weights of the classifier, and score thresholds by language."""

    words: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    weights: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def random(cls, seed: int = 7) -> Model:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(0.01, 1 << HASH_BITS, DIMENSIONS), {w: draw(0.4, w, DIMENSIONS, n) for w, n in FILTERS.items()},
                   {w: np.zeros(n, np.float32) for w, n in FILTERS.items()}, np.abs(draw(0.5, sum(FILTERS.values()))), np.full(1, -2, np.float32))

    def responses(self, rows: np.ndarray, borders: np.ndarray) -> dict[int, list[np.ndarray]]:
        """By filter width, each text's responses at all words where a filter fits; a text may have none."""
        vectors = sum(self.words[r] for r in rows)
        out = {}
        for width, filters in self.filters.items():
            n = max(len(vectors) - width + 1, 0)
            found = sum(vectors[k:k + n] @ filters[k] for k in range(width)) + self.biases[width]
            out[width] = [found[a:max(b - width + 1, a)] for a, b in zip(borders[:-1], borders[1:])]
        return out

    def margins(self, rows: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """The logistic layer's input for each text."""
        top = [[r.max(0, initial=0) for r in found] for found in self.responses(rows, borders).values()]
        return np.concatenate([np.reshape(t, (len(borders) - 1, -1)) for t in top], 1) @ self.weights + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text, from 0 to 1; null counts as empty."""
        data, ends = text_bytes(texts)
        out, start = np.zeros(len(texts)), 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
            out[start:stop] = logistic(self.margins(*word_rows(data[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start])))
            start = stop
        return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -30, 30)))


def _learn(model: Model, rows: np.ndarray, borders: np.ndarray, labels: np.ndarray, squares: dict) -> None:
    """One step down the gradient for a batch of texts.  Only the word where a filter responds most has a part in it."""
    found = model.responses(rows, borders)
    tops = [np.stack([r.max(0, initial=0) for r in x]) for x in found.values()]
    top = np.concatenate(tops, 1)
    error = (logistic(top @ model.weights + model.bias) - labels).astype(np.float32) / len(labels)
    back = error[:, None] * model.weights
    steps = [("weights", model.weights, error @ top), ("bias", model.bias, error.sum(keepdims=True))]
    at_rows, at_changes, first = [], [], 0
    for width, responses in found.items():
        filters = model.filters[width]
        part = back[:, first:first + filters.shape[2]]
        first += filters.shape[2]
        text, which = np.nonzero(np.stack([r.max(0, initial=0) > 0 for r in responses]))
        if not len(text):
            continue
        best = np.stack([r.argmax(0) if len(r) else np.zeros(filters.shape[2], int) for r in responses])
        word, change = borders[text] + best[text, which], part[text, which]
        gradient = np.zeros_like(filters)
        for k in range(width):
            vectors = sum(model.words[r[word + k]] for r in rows)
            np.add.at(gradient[k].T, which, change[:, None] * vectors)
            for r in rows:
                at_rows.append(r[word + k])
                at_changes.append(change[:, None] * filters[k].T[which])
        steps += [(f"filters{width}", filters, gradient), (f"biases{width}", model.biases[width], np.bincount(which, change, filters.shape[2]).astype(np.float32))]
    for name, values, gradient in steps:
        squares[name] = squares.get(name, 1e-6) + gradient ** 2
        values -= RATE * gradient / np.sqrt(squares[name])
    if at_rows:
        distinct, which = np.unique(np.concatenate(at_rows), return_inverse=True)
        gradient = np.zeros((len(distinct), DIMENSIONS), np.float32)
        np.add.at(gradient, which, np.concatenate(at_changes))
        total = squares.setdefault("words", np.full_like(model.words, 1e-6))
        total[distinct] += gradient ** 2
        model.words[distinct] -= RATE * gradient / np.sqrt(total[distinct])


def _cut(margins: np.ndarray, labels: np.ndarray) -> float:
    """The margin that parts the classes best by F1, in the middle of the gap where it lies."""
    order = np.argsort(-margins, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(labels.sum(), 1))
    best = int(f1.argmax())
    return float((margins[order[best]] + margins[order[min(best + 1, len(order) - 1)]]) / 2)


def train(labelled: pa.Table) -> Model:
    """Learn from ``labelled`` (text, lang, toxic), in random order.  Without both classes, all texts score alike."""
    model, squares = Model.random(), {}
    labels = labelled.column("toxic").to_numpy().astype(np.float32)
    texts = [word_rows(*text_bytes(pa.array([t.as_py()], pa.string())))[0] for t in labelled.column("text")]
    if not 0 < labels.sum() < len(labels):
        model.weights[:] = 0
        return model
    join = lambda some: (np.concatenate([texts[i] for i in some], 1), np.cumsum([0, *(texts[i].shape[1] for i in some)]))
    n = max(int(len(texts) * (1 - CALIBRATION)), 1)
    rng = np.random.default_rng(11)
    for _ in range(max(EPOCHS, STEPS * BATCH // n)):
        order = rng.permutation(n)
        for start in range(0, n, BATCH):
            some = order[start:start + BATCH]
            _learn(model, *join(some), labels[some], squares)
    kept = [*range(n, len(texts))] if 0 < labels[n:].sum() < len(texts) - n else [*range(len(texts))]
    margins = np.concatenate([model.margins(*join([i])) for i in kept])
    goal = float(np.log(THRESHOLD / (1 - THRESHOLD)))
    shift = goal - _cut(margins, labels[kept])
    model.bias += shift
    langs = np.array([x.as_py() or "" for x in labelled.column("lang")])[kept]
    for lang in np.unique(langs):
        own = langs == lang
        if min(labels[kept][own].sum(), (1 - labels[kept][own]).sum()) >= MIN_LABELLED:
            model.thresholds[str(lang)] = float(logistic(np.array(_cut(margins[own], labels[kept][own]) + shift)))
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Train on the documents of ``docs`` (doc_id, text, lang) that ``labels`` (doc_id, toxic) marks.

    At most ``sample`` of them are used, drawn by a hash of doc_id.  Labels
    other than 0 and 1, and those of unknown documents, are left out.
    """
    # Bounded by sample, so that it may be sent everywhere and trained on in one task, which spares the driver's memory.
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("text", "lang", "toxic", F.xxhash64("doc_id", F.lit(2)).alias("luck"))

    def learn(labelled: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps(train(labelled.sort_by("luck")))]})

    done = rows.groupBy().applyInArrow(learn, "model binary").first()
    return pickle.loads(done[0]) if done else train(pa.table({"text": pa.array([], pa.string()), "lang": pa.array([], pa.string()), "toxic": pa.array([], pa.int32())}))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) of their text, replacing a column of that name.

    Only the text has a part in it; null and empty texts have a score too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return docs.withColumn("score", scores(F.col(text)))


def is_toxic(model: Model) -> Column:
    """Whether ``score`` reaches the threshold of the row's ``lang``."""
    known = [F.lit(x) for pair in model.thresholds.items() for x in pair]
    own = F.element_at(F.create_map(*known), F.coalesce("lang", F.lit(""))) if known else F.lit(None)
    return F.col("score") >= F.coalesce(own, F.lit(THRESHOLD))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document.  A third of all ids, by checksum, is held out from learning, to test on."""
    docs = table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit(docs, table(spark, base, "labels").where(~held_out))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
