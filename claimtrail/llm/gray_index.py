"""A hierarchical index for Hamming distance search over 64-bit patterns in Gray code order.

Adjacent patterns in Gray code order share most of their leading bits. The bits common to a group
are factored out into a parent node, recursively up to the root. A search accumulates the distance
along each path and prunes a subtree once that distance exceeds the radius. See Tang et
al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015).
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned

_FANOUT = 4
_PATHS_PER_BATCH = 1 << 13


def gray_rank(bits: Column) -> Column:
    """Return a pattern's rank in the reflected Gray code, offset into the signed bigint range."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits.bitwiseXOR(lit(-(2**63)))


class GrayIndex:
    """A tree index over full fingerprints or masked patterns, supplied in Gray code order.

    ``pattern`` and ``mask`` describe the root node: the bits common to all leaves.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        self.size = len(patterns)
        patterns = patterns.view(np.uint64)
        masks = ~np.zeros_like(patterns) if masks is None else masks.view(np.uint64)
        # Each level has one row per parent: its child patterns and masks of the bits they add.
        self._levels = []
        while len(patterns) > 1:
            children, child_masks = (
                np.pad(values, (0, -len(values) % _FANOUT), "edge").reshape(-1, _FANOUT)
                for values in (patterns, masks)
            )
            patterns = children[:, 0]
            masks = np.bitwise_and.reduce(
                child_masks & ~(children ^ patterns[:, None]), axis=1
            )
            self._levels.append((children, child_masks & ~masks[:, None]))
        self.pattern, self.mask = patterns[0], masks[0]

    def search(
        self, queries: np.ndarray, radius: int, leaf_limits: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, leaf) indices within Hamming distance ``radius``.

        Only bits set in a leaf's mask are compared. ``leaf_limits`` gives each query an exclusive
        upper bound on the leaf index, as needed for a self-join.
        """
        queries = queries.view(np.uint64)
        query_idx = np.arange(len(queries))
        leaf_limits = (
            np.full_like(query_idx, self.size) if leaf_limits is None else leaf_limits
        )
        distance = np.bitwise_count((queries ^ self.pattern) & self.mask)
        hits = (distance <= radius) & (leaf_limits > 0)
        stack = [
            (
                len(self._levels),
                query_idx[hits],
                np.zeros_like(query_idx)[hits],
                distance[hits],
            )
        ]
        while stack:
            height, *paths = stack.pop()
            if len(paths[0]) > _PATHS_PER_BATCH:
                stack.append((height, *(values[_PATHS_PER_BATCH:] for values in paths)))
            query_idx, node_idx, distance = (
                values[:_PATHS_PER_BATCH] for values in paths
            )
            if height == 0:
                yield query_idx, node_idx
                continue
            patterns, masks = self._levels[height - 1]
            diff_bits = (
                patterns.take(node_idx, 0) ^ queries[query_idx, None]
            ) & masks.take(node_idx, 0)
            distance = (np.bitwise_count(diff_bits) + distance[:, None]).ravel()
            hits = np.flatnonzero(distance <= radius)
            path_idx = hits // _FANOUT
            query_idx = query_idx[path_idx]
            node_idx = (node_idx[path_idx] - path_idx) * _FANOUT + hits
            in_range = node_idx * _FANOUT ** (height - 1) < leaf_limits[query_idx]
            stack.append(
                (
                    height - 1,
                    query_idx[in_range],
                    node_idx[in_range],
                    distance[hits[in_range]],
                )
            )
