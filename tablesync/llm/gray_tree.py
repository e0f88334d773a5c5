"""A Gray-order hierarchical index over one cell of fingerprints (Tang et al., EDBT 2015).

Neighbours in Gray order share most of their leading bits. Each node stores the bits common to all
fingerprints in its subtree, excluding those already stored by an ancestor. Hamming distance
therefore accumulates from root to leaf, and a subtree is pruned once it exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np

# Number of node visits processed per batch. Bounds memory use without affecting the result.
_NODE_VISITS_PER_BLOCK = 1 << 15


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected binary (Gray) code."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayTree:
    """A binary tree over unsigned fingerprints. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, fingerprints: np.ndarray):
        self.leaves = fingerprints[np.argsort(gray_rank(fingerprints))]
        # Per level, bottom-up: each node's bit mask and a fingerprint giving those bits' values.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        masks = ~np.zeros_like(self.leaves)
        patterns = self.leaves
        while len(patterns) > 1:
            left = np.arange(0, len(patterns), 2)
            right = np.minimum(left + 1, len(patterns) - 1)
            parent_masks = (
                masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
            )
            self._levels.append(
                (masks & ~parent_masks.repeat(2)[: len(masks)], patterns)
            )
            masks, patterns = parent_masks, patterns[left]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf index pairs whose Hamming distance is at most ``max_distance``."""
        zeros = np.zeros(len(self.leaves), np.int32)
        stack = [
            (len(self._levels), np.arange(len(zeros), dtype=np.int32), zeros, zeros)
        ]
        while stack:
            height, query, node, distances = stack.pop()
            if height == 0:
                yield query[query != node], node[query != node]
                continue
            masks, patterns = self._levels[height - 1]
            query = np.tile(query, 2)
            distances = np.tile(distances, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
            diff_bits = self.leaves[query] ^ patterns.take(node, mode="clip")
            distances += np.bitwise_count(diff_bits & masks.take(node, mode="clip"))
            # Each leaf searches only later leaves, so every pair is emitted once.
            in_range = (query >> (height - 1) <= node) & (node < len(masks))
            active = np.flatnonzero(in_range & (distances <= max_distance))
            for start in range(0, len(active), _NODE_VISITS_PER_BLOCK):
                block = active[start : start + _NODE_VISITS_PER_BLOCK]
                stack.append((height - 1, query[block], node[block], distances[block]))

    def first_reachable(self, max_distance: int) -> np.ndarray:
        """Return each leaf's connected component over ``close_pairs``, as its lowest leaf index."""
        roots = np.arange(len(self.leaves))
        for left, right in self.close_pairs(max_distance):
            while (roots[left] != roots[right]).any():
                low, high = np.sort([roots[left], roots[right]], axis=0)
                np.minimum.at(roots, high, low)
                while (roots != roots[roots]).any():
                    roots = roots[roots]
        return roots
