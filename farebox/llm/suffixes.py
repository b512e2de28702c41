"""Sorting suffixes of one bucket of text with a difference cover.

The set {0, 1, 3} is a difference cover of 7: for any two positions there is a
shift below 7 that moves both onto positions whose remainder is in the set.  So
it is enough to rank three sevenths of all positions beforehand.  Two suffixes
that agree in their first seven bytes are then told apart by the ranks at their
common shift, however long they agree.
"""

from __future__ import annotations

import numpy as np

PERIOD = 7
COVER = (0, 1, 3)
#: By the remainders of two positions, the shift that moves both into the cover.
SHIFT = [[next(s for s in range(PERIOD) if (a + s) % PERIOD in COVER and (b + s) % PERIOD in COVER)
          for b in range(PERIOD)] for a in range(PERIOD)]


def _words(text: bytes, order: str) -> np.ndarray:
    """The eight bytes from each position on, as one number; ``text`` has eight spare bytes at its end."""
    return np.ndarray((len(text) - 7,), f"{order}u8", text, 0, (1,))


def _dense(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1] + 1


def cover_ranks(text: bytes, depth: int) -> np.ndarray:
    """Ranks, by ``depth`` bytes at least, of the positions in the cover; other positions have rank 0."""
    words = _words(text + bytes(8), ">")
    at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[np.arange(len(text)) % PERIOD])
    ranks, known = np.zeros(len(text) + 2 * depth + 2 * PERIOD, np.int64), PERIOD
    ranks[at] = _dense(words[at] >> np.uint64(8))
    while known < depth:
        ranks[at] = _dense(ranks[at] << 32 | ranks[at + known])
        known *= 2
    return ranks


def equal_windows(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` and tell which agree in their first ``length`` bytes.

    Returns the order, as indices into ``starts``, and where in it each set of
    agreeing suffixes begins.  ``length`` is 8 at least, and every suffix is that long.
    """
    ranks = cover_ranks(text, length)
    head = _dense(_words(text + bytes(8), ">")[starts] >> np.uint64(8)) << 32
    classes = [np.flatnonzero(starts % PERIOD == r) for r in range(PERIOD)]
    keys = {(r, s): head[classes[r]] | ranks[starts[classes[r]] + s] for r in range(PERIOD) for s in {*SHIFT[r]}}
    in_order = {k: np.sort(x) for k, x in keys.items()}
    place = np.zeros(len(starts), np.int64)
    for a in range(PERIOD):
        for b in range(PERIOD):
            place[classes[a]] += np.searchsorted(in_order[b, SHIFT[a][b]], keys[a, SHIFT[a][b]])
    order = np.argsort(place, kind="stable")
    words, at = _words(text + bytes(8), "<"), starts[order]
    new = np.ones(len(order), bool)
    new[1:] = False
    for k in [*range(0, length - 8, 8), length - 8]:
        word = words[at + k]
        new[1:] |= word[1:] != word[:-1]
    return order, np.flatnonzero(new)
