"""A 16-way hash tree whose nodes lie in van Emde Boas order.

The tree is cut at half its height; the top part comes first, then each bottom
part, and every part is laid out in the same way.  Nodes that are close in the
tree are thus close in memory at every scale, whatever the size of a cache line
or disk block.  Addresses are computed, so no pointers are kept.

A level with more than one node gets a level above it: the hash of every 16
consecutive nodes, the last run having fewer where the count asks for it.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np

#: Children of a node, as a power of two.
WAY_BITS = 4
WAYS = 1 << WAY_BITS


def height(leaves: int) -> int:
    """Levels above ``leaves`` nodes until one node is left."""
    return -(-(max(leaves, 1) - 1).bit_length() // WAY_BITS)


def _above(leaves: np.ndarray, levels: int) -> np.ndarray:
    return -(-leaves >> np.int64(WAY_BITS * levels))


def tree_size(levels: int, leaves: np.ndarray) -> np.ndarray:
    """Nodes of a tree with ``leaves`` leaves and ``levels`` levels above them."""
    return sum(_above(leaves, k) for k in range(levels + 1))


def address(levels: int, leaves: np.ndarray, up: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of the level ``up`` levels above the leaves lie."""
    if levels == 0:
        return np.zeros_like(index)
    bottom = (levels - 1) // 2
    tops = _above(leaves, bottom + 1)
    if up > bottom:
        return address(levels - bottom - 1, tops, up - bottom - 1, index)
    part = index >> WAY_BITS * (bottom - up)
    whole = np.int64(1 << WAY_BITS * bottom)
    own = np.minimum(whole, leaves - part * whole)
    return (tree_size(levels - bottom - 1, tops) + part * tree_size(bottom, whole)
            + address(bottom, own, up, index - (part << WAY_BITS * (bottom - up))))


@lru_cache(64)
def addresses(levels: int, leaves: int) -> list[np.ndarray]:
    """The address of every node, by level from the leaves up."""
    return [address(levels, np.int64(leaves), up, np.arange(_above(np.int64(leaves), up))) for up in range(levels + 1)]


def build(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the tree over ``leaves`` (hexadecimal digests), in their order."""
    where = addresses(levels, len(leaves))
    nodes = [""] * sum(map(len, where))
    row = leaves
    for up, places in enumerate(where):
        if up:
            row = [sha256("".join(row[i:i + WAYS]).encode()).hexdigest() for i in range(0, len(row), WAYS)]
        for place, digest in zip(places.tolist(), row):
            nodes[place] = digest
    return nodes


def siblings(nodes: list[str], leaves: int, levels: int, up: int, index: int) -> tuple[str, str]:
    """The digests before and after a node among the children of its parent, each joined."""
    places = addresses(levels, leaves)[up]
    run = index - index % WAYS
    return "".join(nodes[i] for i in places[run:index]), "".join(nodes[i] for i in places[index + 1:run + WAYS])


def fold(digest: str, path: list[tuple[str, str]]) -> str:
    """The root that follows from a node's digest and the siblings on its way up."""
    for before, after in path:
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest
