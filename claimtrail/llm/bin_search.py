"""Bin packing for one pool of item lengths: best-fit decreasing, followed by local search.

Each swap shifts tokens from an underfull bin to another that ends up fuller than the first was.
This increases the sum of squared bin loads, which guarantees termination and gradually empties
lightly loaded bins.
"""

import heapq
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

Items = tuple[int, ...]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign items, longest first, to the fullest bin they fit. Returns item indices per bin."""
    bins = []
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        fit_idx = bisect_left(free_spaces, lengths[item])
        if fit_idx == len(free_spaces):
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        else:
            free_space = free_spaces[fit_idx]
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[fit_idx]
        best_bin.append(item)
        free_space -= lengths[item]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(best_bin)
    return bins


class SwapSearch:
    """Local search that improves a packing by moving or swapping up to two items per bin.

    Each subset of zero to two items in a bin is indexed by its *gap*: the bin's free space after
    removing that subset. Items from a source bin go to the smallest gap that fits them and whose
    subset has a smaller total length.
    """

    def __init__(
        self, lengths: Sequence[int], capacity: int, bins: Sequence[Sequence[int]]
    ):
        self._lengths, self._capacity = lengths, capacity
        self._bins = [list(items) for items in bins]
        self._fills = [self._size(items) for items in bins]
        # Bin versions for lazy deletion: a heap entry is stale once its bin's version changes.
        self._editions = [0] * len(bins)
        self._holes = [[] for _ in range(capacity + 1)]
        self._least_return = np.full(capacity + 1, capacity)
        for bin_idx in range(len(bins)):
            self._advertise(bin_idx)

    def run(self) -> list[list[int]]:
        """Apply swaps, least-loaded bins first, until convergence. Returns the non-empty bins."""
        improved = True
        while improved:
            improved = False
            for source_idx in sorted(
                range(len(self._bins)), key=self._fills.__getitem__
            ):
                while 0 < self._fills[source_idx] < self._capacity and self._drain(
                    source_idx
                ):
                    improved = True
        return [items for items in self._bins if items]

    def _size(self, items: Sequence[int]) -> int:
        return sum(self._lengths[item] for item in items)

    def _offers(self, bin_idx: int) -> Iterator[tuple[int, Items]]:
        """Return a bin's one- and two-item swap candidates, one per total size, largest first."""
        by_length = defaultdict(list)
        for item in self._bins[bin_idx]:
            by_length[self._lengths[item]].append(item)
        items = [item for group in by_length.values() for item in group[:2]]
        combos = (*combinations(items, 2), *combinations(items, 1))
        return iter(
            sorted({self._size(combo): combo for combo in combos}.items(), reverse=True)
        )

    def _advertise(self, bin_idx: int) -> None:
        self._editions[bin_idx] += 1
        free_space = self._capacity - self._fills[bin_idx]
        if 0 < free_space < self._capacity:
            for size, items in ((0, ()), *self._offers(bin_idx)):
                gap = free_space + size
                heapq.heappush(
                    self._holes[gap], (size, bin_idx, self._editions[bin_idx], items)
                )
                self._least_return[gap] = self._holes[gap][0][0]

    def _taker(self, gap: int, source_idx: int) -> tuple | None:
        """Return the smallest valid swap candidate for ``gap``, excluding the source bin."""
        heap, source_entry = self._holes[gap], None
        while heap:
            _, bin_idx, version, _ = heap[0]
            if version != self._editions[bin_idx]:
                heapq.heappop(heap)
            elif bin_idx == source_idx:
                source_entry = heapq.heappop(heap)
            else:
                break
        candidate = heap[0] if heap else None
        if source_entry:
            heapq.heappush(heap, source_entry)
        self._least_return[gap] = heap[0][0] if heap else self._capacity
        return candidate

    def _drain(self, source_idx: int) -> bool:
        """Try one swap that reduces the source bin's load and raises the sum of squared loads."""
        free_space = self._capacity - self._fills[source_idx]
        for size, source_items in self._offers(source_idx):
            # The target ends up fuller than the source was if its gap is below size + free_space.
            for slack in (
                (self._least_return[size : size + free_space] < size)
                .nonzero()[0]
                .tolist()
            ):
                candidate = self._taker(size + slack, source_idx)
                if candidate and candidate[0] < size:
                    _, target_idx, _, target_items = candidate
                    self._replace(source_idx, source_items, target_items)
                    self._replace(target_idx, target_items, source_items)
                    return True
        return False

    def _replace(self, bin_idx: int, to_remove: Items, to_add: Items) -> None:
        self._bins[bin_idx] = [
            item for item in self._bins[bin_idx] if item not in to_remove
        ]
        self._bins[bin_idx] += to_add
        self._fills[bin_idx] += self._size(to_add) - self._size(to_remove)
        self._advertise(bin_idx)
