"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the ``k`` smallest distinct hashes of a text's five-word shingles.
Sketches of parts merge into the sketch of the whole, and two sketches estimate
how alike two texts are without reading them again.  Everything here is a
column expression, so it runs inside Spark's own tasks.

Null and empty texts have an empty sketch.  A text of fewer words than a
shingle has its whole word sequence as its one shingle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct shingle hashes of ``text``, ascending.  Case and white space don't count."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # The hashed words are named once through a one-element array, so they are computed once per text.
    return F.transform(F.array(hashes), lambda h: F.slice(F.array_sort(F.array_distinct(_shingles(h, width))), 1, k))[0]


def _shingles(hashes: Column, width: int) -> Column:
    runs = F.transform(hashes, lambda h, i: F.when(
        i <= F.size(hashes) - width, F.xxhash64(h, *[F.get(hashes, i + n) for n in range(1, width)])))
    return F.when(F.size(hashes) >= width, F.slice(runs, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0)))) \
        .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))) \
        .otherwise(F.array().cast("array<bigint>"))


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 when both have none."""
    both = merge(a, b, k)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else read from how dense the smallest hashes lie."""
    share = (F.element_at(a, k).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(k - 1.0) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 when the first has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def encoded(a: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
