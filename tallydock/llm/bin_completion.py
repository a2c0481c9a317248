"""Bin packing on a histogram of item sizes, using best fit decreasing refined by bin completion.

Bin completion is the branch-and-bound algorithm from Korf, "An Improved Algorithm for Optimal Bin Packing" (2003).
Items of the same size are interchangeable, so both methods fill many identical bins in one step. Their time and memory
usage depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

# The contents of a bin as (size, count) pairs, in descending order of size.
BinPattern = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class PackingPlan:
    """Bin counts per pattern, with the best-fit baseline and a lower bound on the number of bins."""

    fillings: Mapping[BinPattern, int]
    best_fit_bins: int
    lower_bound: int

    @property
    def bins(self) -> int:
        return sum(self.fillings.values())


def plan_bins(
    histogram: Mapping[int, int], capacity: int, max_steps: int
) -> PackingPlan:
    """Pack ``histogram[size]`` items of each size from 1 to ``capacity``, minimizing the number of bins.

    The search stops once the best packing is proven optimal, or after ``max_steps``. In both cases every item is
    placed, and the result never uses more bins than best fit decreasing.
    """
    if not all(1 <= size <= capacity for size in histogram):
        raise ValueError(f"Sizes must be from 1 to {capacity}")
    incumbent = best_fit_decreasing(histogram, capacity)
    search = _BinCompletionSearch(histogram, capacity, incumbent, max_steps)
    lower_bound = search.bins_needed()
    search.run()
    return PackingPlan(
        search.best,
        incumbent.total(),
        search.best_bins if search.steps_left > 0 else lower_bound,
    )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[BinPattern]:
    """Assign each item, largest first, to the fullest bin that has room for it."""
    bin_groups: list[tuple[int, BinPattern, int]] = [
        (capacity, (), sum(histogram.values()))
    ]
    for size, num_items in sorted(histogram.items(), reverse=True):
        while num_items:
            free_space, pattern, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (size,))
            )
            items_per_bin = min(free_space // size, num_items)
            bins_used = min(num_bins, num_items // items_per_bin)
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * size,
                    (*pattern, (size, items_per_bin)),
                    bins_used,
                ),
            )
            if bins_used < num_bins:
                insort(bin_groups, (free_space, pattern, num_bins - bins_used))
            num_items -= bins_used * items_per_bin
    pattern_counts: Counter[BinPattern] = Counter()
    for _, pattern, num_bins in bin_groups:
        if pattern:
            pattern_counts[pattern] += num_bins
    return pattern_counts


def _extend_subset_sums(sums: int, size: int, copies: int) -> int:
    """Extend a bitset of subset sums with up to ``copies`` items of ``size``."""
    step = 1
    while copies:
        step = min(step, copies)
        sums |= sums << (step * size)
        copies -= step
        step *= 2
    return sums


class _BinCompletionSearch:
    """Depth-first search in which each level completes the bin containing the largest remaining item."""

    def __init__(
        self,
        histogram: Mapping[int, int],
        capacity: int,
        incumbent: Counter[BinPattern],
        steps: int,
    ) -> None:
        self.capacity = capacity
        self.best = incumbent
        self.best_bins = incumbent.total()
        self.steps_left = steps
        self._left = np.array(
            [histogram.get(size, 0) for size in range(capacity + 1)], np.int64
        )
        self._sizes = np.arange(capacity + 1)
        self._path: list[tuple[BinPattern, int]] = []
        self._bins = 0

    def run(self) -> None:
        lower_bound = self.bins_needed()
        stack = [self._branches()]
        while stack and self.best_bins > lower_bound and self.steps_left > 0:
            if not next(stack[-1], False):
                stack.pop()
            elif self._left.any():
                stack.append(self._branches())
            else:
                self.best, self.best_bins = Counter(), self._bins
                for pattern, num_bins in self._path:
                    self.best[pattern] += num_bins

    def bins_needed(self) -> int:
        """Return a lower bound on bins needed, from the remaining volume and unavoidable waste beside large items."""
        small_sizes = self._sizes[: (self.capacity + 1) // 2]
        waste = np.cumsum(
            small_sizes
            * (self._left[self.capacity - small_sizes] - self._left[small_sizes])
        )
        return -(-int(self._sizes @ self._left + waste.max()) // self.capacity)

    def _affordable_waste(self) -> int:
        """Return the maximum additional waste that still allows a packing to beat the incumbent."""
        return (self.best_bins - 1 - self._bins) * self.capacity - int(
            self._sizes @ self._left
        )

    def _branches(self) -> Iterator[bool]:
        """Apply each candidate pattern to as many bins as possible, then to one bin, backtracking when resumed."""
        for pattern in self._fillings():
            max_bins = min(int(self._left[size]) // count for size, count in pattern)
            for num_bins in dict.fromkeys((max_bins, 1)):
                self.steps_left -= 1
                self._take(pattern, num_bins)
                self._path.append((pattern, num_bins))
                if self._bins + self.bins_needed() < self.best_bins:
                    yield True
                self._path.pop()
                self._take(pattern, -num_bins)

    def _take(self, pattern: BinPattern, num_bins: int) -> None:
        self._bins += num_bins
        for size, count in pattern:
            self._left[size] -= count * num_bins

    def _fillings(self) -> Iterator[BinPattern]:
        """Yield undominated patterns containing the largest item, least waste first, within the waste budget."""
        largest = int(np.flatnonzero(self._left)[-1])
        free_space = self.capacity - largest
        other_counts = (self._left - (self._sizes == largest))[: free_space + 1]
        available = {
            size: int(other_counts[size])
            for size in np.flatnonzero(other_counts).tolist()
        }
        reachable = [1]
        capacity_mask = (2 << free_space) - 1
        for size, count in available.items():
            reachable.append(
                _extend_subset_sums(reachable[-1], size, min(count, free_space // size))
                & capacity_mask
            )
        totals = reachable[-1]
        while (
            totals
            and free_space - (total := totals.bit_length() - 1)
            <= self._affordable_waste()
        ):
            totals ^= 1 << total
            for subset in self._subsets(
                available, list(available), reachable, len(available), total
            ):
                if not _is_dominated(dict(subset), available, free_space - total):
                    yield tuple((Counter({largest: 1}) + Counter(dict(subset))).items())

    def _subsets(
        self,
        available: Mapping[int, int],
        sizes: list[int],
        reachable: list[int],
        end: int,
        target: int,
    ) -> Iterator[BinPattern]:
        """Yield multisets of ``sizes[:end]`` summing to ``target``. ``reachable[n]`` has the sums of ``sizes[:n]``."""
        if not target:
            yield ()
        for index in reversed(range(bisect_right(sizes, target, 0, end))):
            if self.steps_left <= 0 or not reachable[index + 1] >> target & 1:
                return
            size = sizes[index]
            for count in range(min(available[size], target // size), 0, -1):
                if reachable[index] >> (remainder := target - count * size) & 1:
                    self.steps_left -= 1
                    for subset in self._subsets(
                        available, sizes, reachable, index, remainder
                    ):
                        yield ((size, count), *subset)


def _is_dominated(
    subset: Mapping[int, int], available: Mapping[int, int], waste: int
) -> bool:
    """Return whether an unused item could be added to ``subset``, or replace several of its items or a smaller one."""
    single_item_sums = multi_item_sums = 0
    for size, count in subset.items():
        for _ in range(count):
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
    dominating_sizes = _extend_subset_sums(multi_item_sums | 1, 1, waste) | (
        _extend_subset_sums(single_item_sums << 1, 1, waste - 1) if waste else 0
    )
    while dominating_sizes:
        size = dominating_sizes.bit_length() - 1
        if available.get(size, 0) > subset.get(size, 0):
            return True
        dominating_sizes ^= 1 << size
    return False
