"""An adaptive range coder for token ids.

A block of ids is cut into many equally long streams, which are coded in step:
each step takes the next id of every stream, so numpy handles thousands of ids
at once.  All streams share one model, which mixes three predictions of an id:
what last followed the two ids before it, what last followed the one before it,
and how often each id has occurred.  Each prediction gets a share of the range
by how often it was right when the first two were as sure as they are now.

Nothing is carried over from one block to another, and each block holds a
checksum of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a block, at most, and ids in each of its streams, if there are enough.
BLOCK_IDS = 1 << 20
STREAM_IDS = 256
#: Bits of a share of the range among the three predictions.
SHARE_BITS = 10
_PAIRS = 1 << 18
_DIGIT, _LEAST, _WHOLE = np.uint64(16), np.uint64(1 << 32), 1 << 48
_HEAD = struct.Struct("<IIIII")


def _sizes(counts: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers above zero in proportion to ``counts``, which add up to 2 to the ``bits`` at most."""
    return 1 + counts * ((1 << bits) - counts.shape[-1]) // np.maximum(counts.sum(-1, keepdims=True), 1)


class _Model:
    """What encoder and decoder know alike.  Ids are places in the block's own alphabet.

    A context's memory holds the id that followed it, times four, plus how sure
    it is: 0 to 3, up by one when right and down by one when wrong.
    """

    def __init__(self, letters: int, streams: int):
        self.bits = min(letters.bit_length() + 5, 21)
        self.one, self.two = np.zeros(letters + 1, np.int32), np.zeros(_PAIRS, np.int32)
        self.counts, self.right = np.zeros(letters, np.int64), np.ones(48, np.int64)
        self.last = self.before = np.full(streams, letters, np.int32)
        self.new, self.step, self.due = [], 0, 0

    def predict(self) -> None:
        if self.step == self.due:
            self._count()
        self.pair = (self.last * np.int32(40503) ^ self.before * np.int32(97)) & np.int32(_PAIRS - 1)
        self.of_two, self.of_one = self.two[self.pair], self.one[self.last]
        self.guess_two, self.guess_one = self.of_two >> 2, self.of_one >> 2
        self.state = ((self.of_two & 3) << 2 | self.of_one & 3) * 3

    def _count(self) -> None:
        """Bring shares and frequencies up to date.  This happens ever less often, as they change ever less."""
        self.due += 1 + self.due // 8
        if self.new:
            ways, ids = (np.concatenate(x) for x in zip(*self.new))
            self.right += np.bincount(ways, minlength=48)
            self.counts += np.bincount(ids, minlength=len(self.counts))
            self.new = []
        share = _sizes(self.right.reshape(16, 3), SHARE_BITS)
        self.share, self.share_start = share.reshape(-1), (np.cumsum(share, 1) - share).reshape(-1)
        self.size = _sizes(16 * self.counts + 1, self.bits)
        self.start = np.cumsum(self.size) - self.size

    def interval(self, way: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's part of the range, for the predictions ``way`` (0, 1 or 2)."""
        at = self.state + way
        share, rare = self.share[at], way == 2
        size = np.where(rare, self.size[ids], 1 << self.bits)
        return (self.share_start[at] << self.bits) + share * np.where(rare, self.start[ids], 0), share * size

    def learn(self, way: np.ndarray, ids: np.ndarray) -> None:
        self.new.append((self.state + way, ids))
        for memory, at, old, guess in (self.two, self.pair, self.of_two, self.guess_two), (self.one, self.last, self.of_one, self.guess_one):
            sure = old & 3
            memory[at] = np.where(guess == ids, old + (sure < 3), np.where(sure > 0, old - 1, ids << 2))
        self.before, self.last = self.last, ids
        self.step += 1


def encode_block(ids: np.ndarray) -> bytes:
    """Code up to BLOCK_IDS unsigned 32-bit ids."""
    letters, coded = _alphabet(ids)
    streams = max(len(ids) // STREAM_IDS, 1)
    steps = -(-len(ids) // streams)
    rows = np.zeros(streams * steps, np.int32)
    rows[:len(ids)] = coded
    model = _Model(max(len(letters), 1), streams)
    unit = np.uint64(SHARE_BITS + model.bits)
    low, span = np.zeros(streams, np.uint64), np.full(streams, _WHOLE, np.uint64)
    owners, digits = [], []
    for now in np.ascontiguousarray(rows.reshape(streams, steps).T):
        model.predict()
        way = np.where(model.guess_two == now, 0, 2 - (model.guess_one == now))
        start, size = model.interval(way, now)
        span >>= unit
        low += span * start.view(np.uint64)
        span *= size.view(np.uint64)
        while len(few := np.flatnonzero(span < _LEAST)):
            some = low[few]
            owners.append(few)
            digits.append(some >> np.uint64(32))
            low[few] = (some & _LEAST - np.uint64(1)) << _DIGIT
            span[few] <<= _DIGIT
        model.learn(way, now)
    owners.append(np.arange(streams))
    digits.append(low + (_LEAST - np.uint64(1)) >> np.uint64(32))  # one more digit names a number within the span
    owner, digit = np.concatenate(owners).astype(np.uint16), np.concatenate(digits)
    digit = digit[np.argsort(owner, kind="stable")]
    while (over := digit >> _DIGIT).any():
        digit &= np.uint64(0xFFFF)
        digit[:-1] += over[1:]
    tables = np.diff(letters, prepend=0).astype("<u4").tobytes() + np.bincount(owner, minlength=streams).astype("<u4").tobytes()
    tables = zlib.compress(tables)
    return _HEAD.pack(len(ids), zlib.crc32(ids.astype("<u4")), len(letters), streams, len(tables)) + tables + digit.astype("<u2").tobytes()


def _alphabet(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, ascending, and the place of each id among them."""
    if not len(ids) or ids.max() >= BLOCK_IDS:
        return np.unique(ids, return_inverse=True)
    letters = np.flatnonzero(np.bincount(ids))
    places = np.zeros(letters[-1] + 1, np.int32)
    places[letters] = np.arange(len(letters))
    return letters, places[ids]


def decode_block(block: bytes) -> np.ndarray:
    """The ids that went into :func:`encode_block`; raises ValueError if they don't match their checksum."""
    n, check, count, streams, length = _HEAD.unpack_from(block)
    tables = np.frombuffer(zlib.decompress(block[_HEAD.size:_HEAD.size + length]), "<u4")
    letters, sizes = np.cumsum(tables[:count], dtype=np.int64).astype(np.uint32), tables[count:].astype(np.int64)
    digits = np.append(np.frombuffer(block, "<u2", offset=_HEAD.size + length), np.uint16(0)).astype(np.uint64)
    stop = np.cumsum(sizes)
    at = stop - sizes
    model = _Model(max(count, 1), streams)
    unit, bits = np.uint64(SHARE_BITS + model.bits), model.bits
    value, span = np.zeros(streams, np.uint64), np.full(streams, _WHOLE, np.uint64)
    for _ in range(3):
        value = value << _DIGIT | digits[np.where(at < stop, at, -1)]
        at += 1
    rows = np.zeros((-(-n // streams), streams), np.int32)
    for now in rows:
        fresh = model.step == model.due
        model.predict()
        if fresh:
            by_slot = np.repeat(np.arange(len(model.size), dtype=np.int32), model.size)
        span >>= unit
        slot = (value // span).view(np.int64)
        part = slot >> bits
        way = (part >= model.share_start[model.state + 1]).astype(np.int64) + (part >= model.share_start[model.state + 2])
        place = model.state + way
        inner = (slot - (model.share_start[place] << bits)) // model.share[place]
        found = by_slot[np.minimum(inner, len(by_slot) - 1)]
        now[:] = np.where(way == 2, found, np.where(way == 0, model.guess_two, model.guess_one))
        start, size = model.interval(way, now)
        value -= span * start.view(np.uint64)
        span *= size.view(np.uint64)
        while len(few := np.flatnonzero(span < _LEAST)):
            here = at[few]
            value[few] = value[few] << _DIGIT | digits[np.where(here < stop[few], here, -1)]
            at[few] = here + 1
            span[few] <<= _DIGIT
        model.learn(way, now)
    ids = letters[rows.T.reshape(-1)[:n]] if n else np.zeros(0, np.uint32)
    if zlib.crc32(ids.astype("<u4")) != check:
        raise ValueError("a block's ids don't match its checksum")
    return ids
