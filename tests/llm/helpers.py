"""Small made-up document tables for the tests of training-data operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmno") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def text(seed: int, n: int = 60) -> str:
    return " ".join(words(seed, n))


def documents(spark, texts, extra: str = ""):
    """A table of documents; ``extra`` adds a column of that name."""
    rows = [(i, t, "en", f"site{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    return df.selectExpr("*", f"'x' AS {extra}") if extra else df
