"""A vantage-point tree over 64-bit fingerprints (Yianilos, 1993), with batched range queries.

Each node partitions its fingerprints by Hamming distance to a vantage point. By the triangle
inequality, a query's distance to the boundary is a lower bound for every point on the other side.

Over all 64 bits, distances concentrate around 32 and that bound would rarely prune. Each node
therefore measures distance on its own bit mask (``field``), disjoint from those of its ancestors.
Distances on disjoint masks are additive, and so are the bounds along a path: a query with radius 4
crosses at most four boundaries, so the number of leaves visited is polynomial in the tree's depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ALL_BITS = (1 << 64) - 1

# Maximum number of fingerprints sampled to choose a node's bit mask.
_PROBES = 256


@dataclass(frozen=True)
class LeafNode:
    """A bucket of fingerprints, with a mask of the bits left ``unused`` by its ancestors."""

    number: int
    points: np.ndarray
    unused: int


@dataclass(frozen=True)
class Split:
    """An internal node that partitions points by distance to ``vantage`` on the ``field`` bits.

    ``near`` holds the points within ``radius``, and ``far`` holds the rest. ``anew`` is set when
    the unused bits cannot distinguish the fingerprints, so the masks and lower bounds are reset.
    """

    vantage: np.uint64
    field: np.uint64
    radius: int
    anew: bool
    near: "Split | Leaf"
    far: "Split | Leaf"


class VantageTree:
    """A VP-tree over distinct fingerprints. Splits use up to ``field_bits`` of ``unused_mask``."""

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int,
        field_bits: int,
        unused_mask: int = ALL_BITS,
    ):
        self._leaf_size = leaf_size
        self._field_bits = field_bits
        self.leaves: list[LeafNode] = []
        self._root = self._grow(points, unused_mask)

    def reach(
        self, queries: np.ndarray, radius: int, lower_bounds: np.ndarray | None = None
    ) -> Iterator[tuple[LeafNode, np.ndarray, np.ndarray]]:
        """Yield each leaf with the indices of queries that may be within ``radius`` of its region.

        Also yields their distance lower bounds, accumulated on top of ``lower_bounds`` if given.
        """
        lower_bounds = (
            np.zeros(len(queries), np.int8) if lower_bounds is None else lower_bounds
        )
        stack = [(self._root, np.arange(len(queries)), lower_bounds)]
        while stack:
            node, query_idx, lower_bounds = stack.pop()
            if isinstance(node, LeafNode):
                yield node, query_idx, lower_bounds
                continue
            distances = hamming_distance(
                queries[query_idx] & node.field, node.vantage & node.field
            )
            margin = distances.astype(np.int8) - node.radius
            for child, gap in (node.near, margin), (node.far, 1 - margin):
                child_bounds = np.maximum(gap, 0) + (0 if node.anew else lower_bounds)
                if (in_range := child_bounds <= radius).any():
                    stack.append((child, query_idx[in_range], child_bounds[in_range]))

    def pairs(
        self, queries: np.ndarray, radius: int, lower_bounds: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield all (query, indexed fingerprint) pairs within ``radius``, as two-row arrays."""
        for leaf, query_idx, _ in self.reach(queries, radius, lower_bounds):
            rows, cols = np.nonzero(
                hamming_distance(queries[query_idx, None], leaf.points) <= radius
            )
            if len(rows):
                yield np.stack([queries[query_idx[rows]], leaf.points[cols]])

    def _grow(self, points: np.ndarray, unused_mask: int) -> Split | LeafNode:
        if len(points) <= self._leaf_size:
            self.leaves.append(LeafNode(len(self.leaves), points, unused_mask))
            return self.leaves[-1]
        varying_mask = int(np.bitwise_or.reduce(points ^ points[0]))
        needs_reset = not varying_mask & unused_mask
        unused_mask = ALL_BITS if needs_reset else unused_mask
        split_mask = self._most_even_bits(points, varying_mask & unused_mask)
        vantage = points[len(points) // 2]
        distances = hamming_distance(points & split_mask, vantage & split_mask)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
        unused_mask &= ~int(split_mask)
        near = self._grow(points[distances <= radius], unused_mask)
        far = self._grow(points[distances > radius], unused_mask)
        return Split(vantage, split_mask, radius, needs_reset, near, far)

    def _most_even_bits(self, points: np.ndarray, allowed_mask: int) -> np.uint64:
        bits = np.array(
            [1 << bit for bit in range(64) if allowed_mask >> bit & 1], np.uint64
        )
        sample = points[:: len(points) // _PROBES + 1]
        imbalance = np.abs(
            np.count_nonzero(sample[:, None] & bits, axis=0) - len(sample) / 2
        )
        return np.bitwise_or.reduce(
            bits[np.argsort(imbalance, kind="stable")[: self._field_bits]]
        )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between fingerprints, element-wise."""
    return np.bitwise_count(left ^ right)
