"""Parts of a corpus of about equal size that keep related documents together.

A document is a point: the sum of a random direction for each of its terms,
longer for rarer ones, scaled to length 1. Documents that share many rare terms
are close to each other. A tree learnt from a sample halves the points again and
again across the direction in which they differ most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIMENSIONS = 64
#: Points that lie closer together than this along a direction are never parted by it, so that copies count as one place.
GRID = 1e-4
#: A part may be so many times as large as asked for before it is split.
SLACK = 1.25


def directions(rarity: np.ndarray) -> np.ndarray:
    """The direction of each term, as long as the term is rare."""
    return np.random.default_rng(1).standard_normal((len(rarity), DIMENSIONS), np.float32) * rarity[:, None].astype(np.float32)


def places(docs: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    """The point of each document, a list of term ids."""
    points = np.array([terms[np.unique(d)].sum(0) for d in docs], np.float32).reshape(len(docs), terms.shape[1])
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class Tree:
    """By node: the direction and the bound that part its points, and its two children. A leaf has no children (-1) but a first shard and a number of shards."""

    direction: np.ndarray
    bound: np.ndarray
    children: np.ndarray
    first: np.ndarray
    pieces: np.ndarray

    def shards(self, points: np.ndarray, salt: np.ndarray) -> np.ndarray:
        """The shard of each point. ``salt`` chooses one where a single place fills several."""
        node = np.zeros(len(points), np.int64)
        while len(inner := np.flatnonzero(self.children[node, 0] >= 0)):
            at = node[inner]
            beyond = np.einsum("ij,ij->i", points[inner], self.direction[at]) > self.bound[at]
            node[inner] = self.children[at, beyond.astype(int)]
        return self.first[node] + salt % self.pieces[node]


def split(points: np.ndarray, sizes: np.ndarray, parts: float) -> Tree:
    """A tree whose leaves hold about 1 / ``parts`` of the total of ``sizes`` each.

    Only copies of one document that are more than a part fill several shards;
    all other documents of a leaf share one.
    """
    unit = max(1, sizes.sum()) / parts
    nodes: list[list] = [[np.zeros(points.shape[1], np.float32), 0.0, (-1, -1), 0, 1]]
    shards, todo = 0, [(0, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        weight = sizes[own].sum() / unit
        cut = _cut(points[own], sizes[own], int(np.ceil(weight))) if weight > SLACK else None
        if cut is None:
            nodes[node][3:] = shards, max(1, round(weight))
            shards += nodes[node][4]
            continue
        direction, bound, beyond = cut
        nodes[node][:3] = direction, bound, (len(nodes), len(nodes) + 1)
        todo += [(len(nodes) + 1, own[beyond]), (len(nodes), own[~beyond])]
        nodes += [[np.zeros_like(direction), 0.0, (-1, -1), 0, 1] for _ in range(2)]
    return Tree(*(np.array(column) for column in zip(*nodes)))


def _cut(points: np.ndarray, sizes: np.ndarray, parts: int) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Direction, bound and which points lie beyond it, so that whole parts come to lie on both sides; None if all points are in one place."""
    apart = points - points.mean(0)
    direction = np.linalg.eigh(apart.T @ apart)[1][:, -1].astype(np.float32)
    cell = np.round(points @ direction / GRID).astype(np.int64)
    values, inverse = np.unique(cell, return_inverse=True)
    if len(values) == 1:
        return None
    before = np.cumsum(np.bincount(inverse, sizes))[:-1]
    at = int(np.abs(before - sizes.sum() * (parts // 2) / parts).argmin())
    bound = (values[at] + values[at + 1]) / 2 * GRID
    return direction, bound, cell > values[at]
