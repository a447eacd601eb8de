"""Bin packing by bin completion (Korf, 2002 and 2003), for the item lengths within a single task.

Subset sums are stored as integer bitsets: bit s is set if the sum s is reachable.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np

Bin = tuple[int, ...]


def pack(lengths: Sequence[int], capacity: int, effort: int) -> list[Bin]:
    """Pack ``lengths``, each between 1 and ``capacity``, minimising the number of bins.

    Best-fit decreasing gives the initial solution, and each search must improve on the incumbent by
    at least one bin. The result is optimal unless ``effort``, the search step budget, is exhausted.
    In that case best fit completes the current branch, and the better solution is returned.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    min_bins = lower_bound(lengths, capacity)
    while len(incumbent) > min_bins:
        search = BinCompletionSearch(lengths, capacity, effort)
        improved = search.into(len(incumbent) - 1)
        if improved is None:
            break
        incumbent, effort = improved, search.effort
    return incumbent


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin with enough free space."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return [tuple(items) for items in bins]


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return Martello and Toth's L2 bound, which counts unfillable space beside long items as waste."""
    sizes = np.asarray(lengths, np.int64)
    gaps = capacity - sizes[2 * sizes > capacity]
    unfilled = np.bincount(gaps, gaps, capacity + 1) - np.bincount(
        sizes, sizes, capacity + 1
    )
    return -(-int(sizes.sum() + np.cumsum(unfilled).max()) // capacity)


class BinCompletionSearch:
    """A depth-first search that completes one bin at a time, starting with the longest unpacked item."""

    def __init__(self, lengths: Sequence[int], capacity: int, effort: int):
        self.effort = effort
        self._capacity = capacity
        self._total = sum(lengths)
        self._stock = Counter(lengths)
        self._lengths = sorted(self._stock)
        self._present = sum(1 << length for length in self._lengths)

    def into(self, max_bins: int) -> list[Bin] | None:
        """Return a packing into at most ``max_bins`` bins, if found. The limit bounds total waste."""
        slack = max_bins * self._capacity - self._total
        path: list[tuple[Bin, int]] = []
        branch = 0
        while self._lengths and self.effort > 0:
            longest = self._lengths[-1]
            self._take([longest])
            candidates = self._completions(self._capacity - longest, slack)
            completion = next(islice(candidates, branch, None), None)
            if completion is not None:
                self._take(completion)
                path.append(((longest, *completion), branch))
                slack = slack - self._capacity + longest + sum(completion)
                branch = 0
            elif path:
                last_bin, branch = path.pop()
                self._put_back([longest, *last_bin])
                slack = slack + self._capacity - sum(last_bin)
                branch = branch + 1
            else:
                return None
        packing = [items for items, _ in path] + best_fit_decreasing(
            self._stock.elements(), self._capacity
        )
        return packing if len(packing) <= max_bins else None

    def _completions(self, free_space: int, slack: int) -> Iterator[Bin]:
        """Yield undominated completions of ``free_space`` wasting at most ``slack``, fullest first."""
        if self._stock[free_space]:
            yield (free_space,)
            return
        subset_sums = self._sums(free_space)
        totals = subset_sums[-1]
        while totals and (waste := free_space - totals.bit_length() + 1) <= slack:
            totals ^= 1 << (free_space - waste)
            for completion in self._fillings(
                free_space - waste, len(self._lengths), subset_sums
            ):
                self.effort -= len(completion) + 1
                if self.effort <= 0:
                    return
                if not self._is_dominated(completion, waste):
                    yield completion

    def _sums(self, free_space: int) -> list[int]:
        """Return subset-sum bitsets: entry i covers the i shortest lengths, and the last covers all."""
        subset_sums, mask = [1], (2 << free_space) - 1
        for length in self._lengths:
            reachable = subset_sums[-1]
            if reachable >> length == mask >> length:
                break
            copies = min(self._stock[length], free_space // length)
            step = 1
            while copies > 0:
                reachable |= (reachable << length * min(step, copies)) & mask
                copies, step = copies - step, 2 * step
            subset_sums.append(reachable)
        self.effort -= len(subset_sums)
        return subset_sums

    def _fillings(
        self, total: int, num_lengths: int, subset_sums: list[int]
    ) -> Iterator[Bin]:
        """Yield combinations of the ``num_lengths`` shortest lengths summing to ``total``, longest first."""
        if not total:
            yield ()
            return
        last_index = len(subset_sums) - 1
        for index in reversed(
            range(bisect_right(self._lengths, total, hi=num_lengths))
        ):
            self.effort -= 1
            if not subset_sums[min(index + 1, last_index)] >> total & 1:
                return
            length = self._lengths[index]
            for copies in range(min(self._stock[length], total // length), 0, -1):
                remainder = total - copies * length
                if subset_sums[min(index, last_index)] >> remainder & 1:
                    for shorter_items in self._fillings(remainder, index, subset_sums):
                        yield (length,) * copies + shorter_items

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unused item could be added, or replace a subset without adding waste."""
        single_sums = multi_sums = 0
        for length in completion:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        replacements, max_shift = multi_sums, 0
        if waste:
            shifted_sums = (1 | single_sums | multi_sums) << 1
            max_shift = 1
            while max_shift < waste:
                step = min(max_shift, waste - max_shift)
                shifted_sums = shifted_sums | shifted_sums << step
                max_shift = max_shift + step
            replacements |= shifted_sums
        exhausted = (
            length
            for length, n in Counter(completion).items()
            if n == self._stock[length]
        )
        return bool(
            replacements & (self._present - sum(1 << length for length in exhausted))
        )

    def _take(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            self._stock[length] -= 1
            if not self._stock[length]:
                del self._lengths[bisect_left(self._lengths, length)]
                self._present ^= 1 << length

    def _put_back(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            if not self._stock[length]:
                insort(self._lengths, length)
                self._present ^= 1 << length
            self._stock[length] += 1
