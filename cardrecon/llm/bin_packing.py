"""Best-fit-decreasing bin packing over a histogram of item sizes.

Items are processed largest first, each going to the bin with the least free space that fits it.
That bin remains the best fit for items of the same size until it runs out of space, so they can
be assigned in batches. The result matches item-by-item packing for any number of items.
"""

import random
from dataclasses import dataclass
from typing import NamedTuple, Optional


class BinAssignment(NamedTuple):
    """Assignment of `count` items of one size, starting at rank `first`, to bin `bin_no`."""

    size: int
    first: int
    count: int
    bin_no: int


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: Optional["_Node"] = None
    right: Optional["_Node"] = None


class _OpenBins:
    """Open bins in a treap (randomised binary search tree), keyed by (free space, bin number)."""

    def __init__(self):
        self._root: _Node | None = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, bin_no: int) -> None:
        node = _Node((free_space, bin_no), self._priorities.random())
        left, right = _split(self._root, node.key)
        self._root = _merge(_merge(left, node), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        too_full, candidates = _split(self._root, (size, 0))
        best_fit = candidates
        while best_fit and best_fit.left:
            best_fit = best_fit.left
        if best_fit:
            free_space, bin_no = best_fit.key
            _, candidates = _split(candidates, (free_space, bin_no + 1))
        self._root = _merge(too_full, candidates)
        return best_fit.key if best_fit else None


def best_fit_decreasing(
    size_counts: dict[int, int], capacity: int
) -> list[BinAssignment]:
    """Pack `size_counts[size]` items of each size. An item over `capacity` gets its own bin.

    Each assignment either exhausts a size or at least halves a bin's free space, so there are at
    most num_sizes + num_bins * log2(capacity) assignments. Ties go to the lowest bin number.
    """
    open_bins = _OpenBins()
    num_bins = 0
    assignments = []
    for size in sorted(size_counts, reverse=True):
        num_assigned = 0
        while num_assigned < size_counts[size]:
            free_space, bin_no = open_bins.take_tightest(size) or (capacity, num_bins)
            num_bins = max(num_bins, bin_no + 1)
            num_remaining = size_counts[size] - num_assigned
            count = (
                min(num_remaining, max(free_space // size, 1))
                if size
                else num_remaining
            )
            assignments.append(BinAssignment(size, num_assigned, count, bin_no))
            open_bins.add(max(free_space - count * size, 0), bin_no)
            num_assigned += count
    return assignments


def pack_evenly(size_counts: dict[int, int], max_bins: int) -> list[BinAssignment]:
    """Pack items into at most `max_bins` bins, searching for the smallest feasible capacity."""

    def try_pack(capacity: int) -> list[BinAssignment] | None:
        assignments = best_fit_decreasing(size_counts, capacity)
        return assignments if all(a.bin_no < max_bins for a in assignments) else None

    lower_bound = _balanced_load(size_counts, max_bins) - 1
    step = tolerance = max(lower_bound // 100_000, 1)
    while (best := try_pack(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (candidate := try_pack(lower_bound + step)) is None:
            lower_bound += step
        else:
            best = candidate
    return best


def _balanced_load(size_counts: dict[int, int], num_bins: int) -> int:
    """Return the mean load of the remaining bins after each above-mean item gets its own bin."""
    total = sum(size * count for size, count in size_counts.items())
    for size in sorted(size_counts, reverse=True):
        if size * num_bins <= total or size_counts[size] * size == total:
            break
        total = total - size_counts[size] * size
        num_bins = num_bins - size_counts[size]
    return max(-(-total // num_bins), 1)


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys < `key` and one with keys >= `key`."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right
