"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so a plan only records the number of bins per combination
of sizes. Plan size and planning cost depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of identically packed bins: `bins` is the bin count and `contents` holds (size, item count) pairs."""

    bins: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Fix provably optimal bins by dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_patterns, remaining = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Apply the Martello and Toth (1990) reduction and return the fixed bin patterns and remaining item counts.

    Item set A dominates B if B can be partitioned into subsets that are each no larger than a distinct
    item of A. A set that dominates every other feasible bin containing one of its items is a bin of some
    optimal packing, even after other items are removed, so the reduction preserves optimality.
    """
    remaining, fixed_patterns = +Counter(counts), []
    sizes = sorted(remaining)
    while True:
        n_fixed_before = len(fixed_patterns)
        for size in sizes[::-1]:
            while (
                remaining[size]
                and (partners := _dominant_partners(size, sizes, remaining, capacity))
                is not None
            ):
                contents = Counter([size, *partners])
                n_bins = min(
                    remaining[item_size] // count
                    for item_size, count in contents.items()
                )
                fixed_patterns.append(BinPattern(n_bins, tuple(contents.items())))
                for item_size, count in contents.items():
                    remaining[item_size] -= n_bins * count
                    if not remaining[item_size]:
                        del sizes[bisect_left(sizes, item_size)]
        if len(fixed_patterns) == n_fixed_before:
            return fixed_patterns, +remaining


def _dominant_partners(
    size: int, sizes: list[int], counts: Counter, capacity: int
) -> list[int] | None:
    """Return the sizes of up to two items that form a dominant bin with an item of `size`, or None if not found."""
    free_space = capacity - size

    def find_largest_fit(limit: int, *reserved: int) -> int:
        candidates = (
            sizes[index] for index in reversed(range(bisect_right(sizes, limit)))
        )
        return next(
            (
                item_size
                for item_size in candidates
                if counts[item_size] > (size, *reserved).count(item_size)
            ),
            0,
        )

    largest = find_largest_fit(free_space)
    if largest in (0, free_space):
        return [largest] if largest else []
    smallest = list(
        islice(
            chain.from_iterable(
                repeat(item_size, counts[item_size] - (item_size == size))
                for item_size in sizes
            ),
            3,
        )
    )
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None

    # At most two more items fit. Every feasible pair must be dominated by `largest` or element-wise by the chosen pair.
    largest_partner = find_largest_fit(free_space - largest, largest)
    for candidate in sizes[: bisect_left(sizes, largest)]:
        partner = find_largest_fit(min(candidate, free_space - candidate), candidate)
        if (
            counts[candidate] > (candidate == size)
            and candidate + partner > largest
            and partner > largest_partner
        ):
            return None
    return [largest, largest_partner] if largest_partner else [largest]


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack each item, largest first, into the fullest bin it fits. Identical bins are filled in one step."""
    open_patterns: list[tuple[int, BinPattern]] = []
    for size, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            index = bisect_left(open_patterns, (size,))
            free_space, (n_bins, contents) = (
                open_patterns.pop(index)
                if index < len(open_patterns)
                else (capacity, BinPattern(n_remaining, ()))
            )
            items_per_bin = min(free_space // size, n_remaining)
            n_filled = min(n_bins, n_remaining // items_per_bin)
            insort(
                open_patterns,
                (
                    free_space - items_per_bin * size,
                    BinPattern(n_filled, (*contents, (size, items_per_bin))),
                ),
            )
            if contents and n_filled < n_bins:
                insort(
                    open_patterns, (free_space, BinPattern(n_bins - n_filled, contents))
                )
            n_remaining -= n_filled * items_per_bin
    return [pattern for _, pattern in open_patterns]
