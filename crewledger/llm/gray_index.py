"""A hierarchical index for finding 64-bit fingerprints within a small Hamming distance.

Fingerprints that are adjacent in Gray code order share most of their leading bits. The index groups them into a tree
and stores the bits common to a whole group in its parent node. A search accumulates the Hamming distance at each node
as it descends, and prunes a subtree as soon as the distance exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FAN_OUT = 4
# Maximum number of (query, node) pairs expanded per batch.
_MAX_FRONTIER_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index of unsigned bit ``patterns``. If ``masks`` is given, only bits set in an entry's mask are compared."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = ~np.zeros_like(patterns) if masks is None else masks
        self._order = np.argsort(gray_rank(patterns & masks))
        patterns = patterns[self._order]
        masks = masks[self._order]
        self._levels = []
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FAN_OUT)
            common_ones = np.bitwise_and.reduceat(patterns & masks, group_starts)
            common_mask = common_ones | np.bitwise_and.reduceat(
                ~patterns & masks, group_starts
            )
            self._levels.append(
                (patterns, masks & ~np.repeat(common_mask, _FAN_OUT)[: len(masks)])
            )
            patterns, masks = common_ones, common_mask
        self._levels.append((patterns, masks))

    def search(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all (query, entry) pairs within ``max_distance`` bits, in batches of bounded size."""
        num_queries = len(queries) if len(self._order) else 0
        stack = [
            (
                len(self._levels) - 1,
                np.arange(num_queries),
                np.zeros(num_queries, np.int64),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            level, *frontier = stack.pop()
            if len(frontier[0]) > _MAX_FRONTIER_SIZE:
                stack.append(
                    (level, *(column[_MAX_FRONTIER_SIZE:] for column in frontier))
                )
            query_idx, parents, parent_distances = (
                column[:_MAX_FRONTIER_SIZE] for column in frontier
            )
            patterns, masks = self._levels[level]
            nodes = parents * _FAN_OUT + np.arange(_FAN_OUT)[:, None]
            diff_bits = (
                queries[query_idx] ^ patterns.take(nodes, mode="clip")
            ) & masks.take(nodes, mode="clip")
            distances = parent_distances + np.bitwise_count(diff_bits)
            match_idx = np.flatnonzero(
                (distances <= max_distance) & (nodes < len(patterns))
            )
            if not len(match_idx):
                continue
            query_idx = np.tile(query_idx, _FAN_OUT)[match_idx]
            nodes = nodes.take(match_idx)
            if level:
                stack.append((level - 1, query_idx, nodes, distances.take(match_idx)))
            else:
                yield query_idx, self._order[nodes]
