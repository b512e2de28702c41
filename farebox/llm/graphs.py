"""A robust-pruned directed graph over vectors, and beam search on it.

Nearness is the inner product.  One more coordinate gives all vectors the same
length, after which the largest inner product is also the least Euclidean
distance, so the pruning rule for distances holds.  Searches run for many
queries at a time, as operations on whole arrays.
"""

from __future__ import annotations

import numpy as np

#: Edges of a node, at most.
DEGREE = 32
#: Candidates that a search keeps, while building and for queries.
BUILD_BEAM = 64
BEAM = 96
#: An edge is dropped if a kept neighbour is this many times nearer to its end, by squared distance.
RELAXED = 1.2 ** 2
#: Nodes that each search looks into at a time, and searches that run together.
STEP = 4
TOGETHER = 256


class Graph:
    """A graph over the rows of ``vectors``; all of them are inserted."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        self.longest = float(squares.max())
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(self.longest - squares, 0))]).astype(np.float32)
        self.edges = np.full((len(vectors), DEGREE), -1, np.int32)
        order = np.random.default_rng(seed).permutation(len(vectors)).astype(np.int32)
        self.start = int((self.points @ self.points.mean(0)).argmax())
        order = order[order != self.start]
        done = 0
        while done < len(order):
            some = order[done:done + min(max(done, 1), TOGETHER)]
            self._insert(some)
            done += len(some)

    def _distances(self, a: np.ndarray, to: np.ndarray) -> np.ndarray:
        """Half the squared distance from each row of ``a`` to the nodes in the same row of ``to``; infinite for -1."""
        near = np.matmul(self.points[to], a[:, :, None])[:, :, 0]
        return np.where(to < 0, np.inf, np.maximum(self.longest - near, 0))

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The ``beam`` nearest nodes found for each query (with the added coordinate), nearest first; -1 fills up."""
        rows = np.arange(len(queries))
        nodes = np.full((len(queries), beam), -1, np.int32)
        nodes[:, 0] = self.start
        far = self._distances(queries, nodes)
        open_ = nodes >= 0
        seen = np.zeros((len(queries), len(self.points)), bool)
        seen[:, self.start] = True
        while len(rows):
            # The nearest nodes not looked into yet; candidates are in order of distance.
            rank = np.cumsum(open_[rows], 1)
            pick = open_[rows] & (rank <= STEP)
            which, column = np.nonzero(pick)
            if not len(which):
                break
            found = np.full((len(rows), STEP, DEGREE), -1, np.int32)
            found[which, rank[which, column] - 1] = self.edges[nodes[rows[which], column]]
            open_[rows[which], column] = False
            found = np.sort(found.reshape(len(rows), -1), 1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows[:, None], found] & (found >= 0)] = -1
            hit = np.nonzero(found >= 0)
            seen[rows[hit[0]], found[hit]] = True
            every = np.concatenate([nodes[rows], found], 1)
            distance = np.concatenate([far[rows], self._distances(queries[rows], found)], 1)
            best = np.argsort(distance, 1, kind="stable")[:, :beam]
            nodes[rows] = np.take_along_axis(every, best, 1)
            far[rows] = np.take_along_axis(distance, best, 1)
            open_[rows] = np.take_along_axis(np.concatenate([open_[rows], found >= 0], 1), best, 1)
            rows = rows[open_[rows].any(1)]
        return nodes

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to DEGREE diverse neighbours for each node, out of its row of ``candidates``."""
        candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), 1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        distance = self._distances(self.points[nodes], candidates)
        order = np.argsort(distance, 1, kind="stable")
        candidates, distance = np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)
        points = self.points[candidates]
        between = np.maximum(self.longest - np.matmul(points, points.transpose(0, 2, 1)), 0)
        left, rows = candidates >= 0, np.arange(len(nodes))
        out = np.full((len(nodes), DEGREE), -1, np.int32)
        for k in range(DEGREE):
            best = left.argmax(1)
            some = left[rows, best]
            if not some.any():
                break
            out[some, k] = candidates[some, best[some]]
            left[rows, best] = False
            left &= ~(some[:, None] & (RELAXED * between[rows, best] <= distance))
        return out

    def _insert(self, nodes: np.ndarray) -> None:
        self.edges[nodes] = self._prune(nodes, self.search(self.points[nodes], BUILD_BEAM))
        ends, k = np.nonzero(self.edges[nodes] >= 0)
        back, to = nodes[ends], self.edges[nodes][ends, k]
        order = np.argsort(to, kind="stable")
        back, to = back[order], to[order]
        place = np.arange(len(to)) - np.searchsorted(to, to)
        # Edges back from the neighbours, DEGREE for each at a time; a full neighbour is pruned anew.
        for first in range(0, int(place.max(initial=-1)) + 1, DEGREE):
            now = (place >= first) & (place < first + DEGREE)
            targets, row = np.unique(to[now], return_inverse=True)
            more = np.full((len(targets), DEGREE), -1, np.int32)
            more[row, place[now] - first] = back[now]
            for a in range(0, len(targets), TOGETHER):
                part = targets[a:a + TOGETHER]
                self.edges[part] = self._prune(part, np.concatenate([self.edges[part], more[a:a + TOGETHER]], 1))

    def nearest(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """The nodes of largest inner product found for each query; -1 fills up."""
        length = np.sqrt(np.maximum(np.einsum("ij,ij->i", queries, queries, dtype=np.float64), 1e-300))
        # A query's length changes no order, so it takes the points' own.
        queries = np.column_stack([queries * (np.sqrt(self.longest) / length)[:, None], np.zeros(len(queries))]).astype(np.float32)
        return np.concatenate([self.search(queries[a:a + TOGETHER], beam) for a in range(0, len(queries), TOGETHER)])
