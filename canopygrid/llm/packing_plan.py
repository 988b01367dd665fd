"""Bin packing by linear grouping, on a histogram of chunk lengths.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear time"
(1981), with the column generation of Gilmore and Gomory (1961). Sequences with the same layout are
planned together, so time and memory scale with the capacity rather than the number of chunks.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Candidate cutoffs, as fractions of the capacity. Chunks at or below the cutoff count as small.
_SMALL_CHUNK_FRACTIONS = (1 / 4, 1 / 6, 1 / 12)

_TOLERANCE = 1e-9

# Every simplex basis is a feasible plan, so it is safe to cap the pivots in case the solver stalls.
_PIVOTS_PER_SIZE = 40


class SequenceLayout(NamedTuple):
    """A layout shared by ``copies`` sequences, with ``runs`` of (chunk length, repeat count)."""

    runs: tuple[tuple[int, int], ...]
    copies: int

    @property
    def used(self) -> int:
        """The number of tokens in one sequence with this layout."""
        return sum(length * repeats for length, repeats in self.runs)


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, n_groups: int
) -> list[SequenceLayout]:
    """Return layouts that exactly cover a histogram of chunk lengths from 1 to ``capacity``.

    The best cutoff between large and small chunks depends on the length distribution. Planning is
    cheap, so this tries several cutoffs and returns the plan with the fewest sequences.
    """
    plans = (
        _plan_for_cutoff(histogram, capacity, n_groups, cutoff)
        for cutoff in _SMALL_CHUNK_FRACTIONS
    )
    return min(plans, key=lambda layouts: sum(layout.copies for layout in layouts))


def _plan_for_cutoff(
    histogram: Mapping[int, int], capacity: int, n_groups: int, cutoff: float
) -> list[SequenceLayout]:
    large_counts = Counter(
        {n: count for n, count in histogram.items() if cutoff < n / capacity < 1}
    )
    other_counts = Counter(histogram) - large_counts
    layouts = []
    for slots, copies in solve_configuration_lp(
        round_up_lengths(large_counts, n_groups), capacity
    ):
        layouts += _fill_slots(slots, copies, large_counts, capacity)
    return _best_fit(layouts, other_counts + large_counts, capacity)


def round_up_lengths(histogram: Mapping[int, int], n_groups: int) -> Counter[int]:
    """Split the sorted chunks into equal-sized groups and round lengths up to the group maximum."""
    lengths = sorted(histogram, reverse=True)
    cumulative_counts = np.cumsum([histogram[length] for length in lengths])
    total = sum(histogram.values())
    group_size = max(1, math.ceil(total / n_groups))
    demand = Counter()
    for start in range(0, total, group_size):
        demand[lengths[cumulative_counts.searchsorted(start, "right")]] += min(
            group_size, total - start
        )
    return demand


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the LP relaxation of the packing problem by column generation.

    Returns each configuration's slot sizes, largest first, and its sequence count, rounded down.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    copies = [demand[size] for size in sizes] / basis.diagonal()
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = (inverse * entering).sum(axis=1)
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(copies[candidates] / direction[candidates])]
        step = copies[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        copies -= step * direction
        inverse -= np.outer(direction, pivot_row)
        basis[:, leaving], copies[leaving], inverse[leaving] = entering, step, pivot_row
    int_copies = np.floor(copies + 1e-6).astype(int).tolist()
    configs = [
        (np.repeat(sizes, counts).tolist(), n)
        for counts, n in zip(basis.T, int_copies)
        if n > 0
    ]
    return sorted(configs, reverse=True)


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack, returning the count per size that maximises the total price."""
    best_value = np.zeros(capacity + 1)
    best_item = np.zeros(capacity + 1, int)
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        values = np.where(residuals >= 0, best_value[residuals] + prices, 0)
        best_value[capacities], best_item[capacities] = values.max(
            axis=1, initial=0
        ), values.argmax(axis=1)
    counts = np.zeros(len(sizes), int)
    free_space = capacity
    while best_value[free_space] > 0:
        counts[best_item[free_space]] += 1
        free_space -= sizes[best_item[free_space]]
    return counts


def _fill_slots(
    slots: list[int], copies: int, remaining: Counter[int], capacity: int
) -> list[SequenceLayout]:
    """Assign chunks to a configuration's slots, subtracting them from ``remaining`` in place.

    Each slot gets the longest chunk that leaves enough space for the later slots, so slack from
    rounding up one slot carries over to the next.
    """
    layouts = []
    while copies:
        lengths, assigned, slack = sorted(+remaining), Counter(), capacity - sum(slots)
        for slot in slots:
            slack += slot
            candidates = reversed(lengths[: bisect.bisect(lengths, slack)])
            if length := next((n for n in candidates if remaining[n] > assigned[n]), 0):
                assigned[length] += 1
                slack -= length
        if not assigned:
            break
        n_filled = min(
            copies,
            *(remaining[length] // repeats for length, repeats in assigned.items()),
        )
        remaining.subtract(
            {length: repeats * n_filled for length, repeats in assigned.items()}
        )
        layouts.append(SequenceLayout(tuple(assigned.items()), n_filled))
        copies -= n_filled
    return layouts


def _best_fit(
    layouts: list[SequenceLayout], histogram: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Pack by best-fit decreasing: each chunk goes in the fullest sequence it fits or a new one."""
    by_free_space = sorted((capacity - layout.used, layout) for layout in layouts)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            idx = bisect.bisect_left(by_free_space, (length,))
            free_space, target = (
                by_free_space.pop(idx)
                if idx < len(by_free_space)
                else (capacity, SequenceLayout((), count))
            )
            repeats = min(free_space // length, count)
            copies = min(target.copies, count // repeats)
            extended = SequenceLayout((*target.runs, (length, repeats)), copies)
            bisect.insort(by_free_space, (free_space - length * repeats, extended))
            if target.runs and copies < target.copies:
                bisect.insort(
                    by_free_space,
                    (free_space, SequenceLayout(target.runs, target.copies - copies)),
                )
            count -= repeats * copies
    return [layout for _, layout in by_free_space]
