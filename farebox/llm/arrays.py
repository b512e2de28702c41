"""Numpy views of Arrow text columns and rolling hashes over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: One random 64-bit value per byte, so that hashes of short strings are well spread.
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each value starts and ends in them (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(column: pa.Array, size: int) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a text column of about ``size`` bytes each, and where they start; a longer text is a part of its own."""
    ends, start = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0))), 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size)))
        yield start, column.slice(start, stop - start)
        start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 2**64))


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each position on, for every position where they fit."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    block, size = _BYTE_VALUES[data], 1
    whole, done = None, 0
    while True:
        if width & size:
            if whole is None:
                whole = block
            else:
                n = len(data) - done - size + 1
                whole = whole[:n] * _power(size) + block[done:done + n]
            done += size
        if size * 2 > width:
            return mixed(whole)
        n = len(data) - 2 * size + 1
        block, size = block[:n] * _power(size) + block[size:size + n], size * 2


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on, for every position where they fit."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _word_values() -> np.ndarray:
    """The byte values for words: A-Z count as a-z, and ASCII white space as nothing."""
    values = _BYTE_VALUES.copy()
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_WORD_VALUES = _word_values()
_INVERSE = pow(_BASE, -1, 2**64)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text; words are parted by ASCII white space, and A-Z count as a-z.

    ``data`` holds the texts one after another and ``ends`` their borders.
    Returns the hashes and, for each text, where its words start and end in them.

    Each byte's value is multiplied by a power of its place in ``data``; dividing a word's sum
    by the power of the word's own place makes equal words equal wherever they stand.
    """
    values = _WORD_VALUES[data]
    starts = _word_starts(values, ends)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    values *= _powers(_BASE, len(data))
    return mixed(np.add.reduceat(values, starts) * _powers(_INVERSE, len(data))[starts]), np.searchsorted(starts, ends)


def _word_starts(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    solid = values != 0
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    borders = ends[:-1][ends[:-1] < len(values)]
    first[borders] = solid[borders]
    return np.flatnonzero(first)


def word_beginnings(data: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A hash of the first ``size`` bytes of each word, or of the whole word if it is shorter."""
    values = _WORD_VALUES[data]
    starts = _word_starts(values, ends)
    stops = ends[np.searchsorted(ends, starts, "right")] if len(starts) else starts
    total, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(size):
        inside &= starts + k < stops
        value = values[np.minimum(starts + k, len(data) - 1)]
        inside &= value != 0
        total += np.where(inside, value, np.uint64(0)) * _power(k)
    return mixed(total)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n - 1 of ``base``, modulo 2 to the 64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:n]


#: Shingle hashes keep this many bits, so that one 64-bit sort can order them by text.
SHINGLE_BITS = 48


def shingles(words: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed runs of ``width`` words of each text, ascending, and their borders.

    A text of fewer words has its whole sequence as its one shingle; a text without words has none.
    Takes up to 65,536 texts at a time.
    """
    counts = np.diff(ends)
    if len(counts) > 1 << 64 - SHINGLE_BITS:
        raise ValueError(f"{len(counts)} texts in one call")
    n = max(len(words) - width + 1, 0)
    joined = np.zeros(n, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_BASE) + words[k:k + n]
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), np.maximum(counts - width + 1, 0))
    inside = np.ones(n, bool)
    for k in range(1, width):
        crossing = ends[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    hashes = [mixed(joined[inside])]
    owners = [owner]
    for length in range(1, width):
        short = np.flatnonzero(counts == length)
        joined = np.full(len(short), length, np.uint64)
        for k in range(length):
            joined = joined * np.uint64(_BASE) + words[ends[short] + k]
        hashes.append(mixed(joined))
        owners.append(short.astype(np.uint64))
    keys = np.concatenate(owners) << np.uint64(SHINGLE_BITS) | np.concatenate(hashes) >> np.uint64(64 - SHINGLE_BITS)
    keys.sort()
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    borders = np.searchsorted(keys, np.arange(len(counts), dtype=np.uint64) << np.uint64(SHINGLE_BITS))
    return keys & np.uint64(2**SHINGLE_BITS - 1), np.r_[borders, len(keys)]
