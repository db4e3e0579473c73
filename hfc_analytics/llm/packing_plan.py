"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), computed from a length histogram.

Identical bins are run-length encoded, so time and memory depend on the capacity, not on the corpus size.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Column generation stops once no configuration can reduce the bin count by more than this fraction.
_OPTIMALITY_GAP = 1e-5
_PIVOTS_PER_SIZE = 30


class Run(NamedTuple):
    """A run of ``bins`` identical bins. ``contents`` lists each bin's items in order as ``(length, copies)`` pairs."""

    free: int
    bins: int
    contents: tuple[tuple[int, int], ...] = ()

    def add(self, n_bins: int, length: int, copies: int = 1) -> "Run":
        """Return a run of ``n_bins`` of these bins, each with ``copies`` items of ``length`` appended."""
        return Run(
            self.free - length * copies, n_bins, (*self.contents, (length, copies))
        )


def plan_bins(
    histogram: Mapping[int, int], capacity: int, large_share: float, n_groups: int
) -> list[Run]:
    """Pack ``histogram[length]`` items of each length into bins of ``capacity``.

    Items longer than ``large_share * capacity`` are sorted into ``n_groups`` groups of equal cardinality and rounded
    up to their group's maximum length. A linear program chooses how many bins use each configuration of these few
    sizes, and the actual items then fill the slots. The remaining items are packed by best-fit decreasing. Items that
    fill a whole bin need no rounding.
    """
    remaining = dict(histogram)
    large_items = {
        length: count
        for length, count in histogram.items()
        if large_share * capacity < length < capacity
    }
    groups_by_size = _build_linear_groups(large_items, n_groups)
    sizes = list(groups_by_size)
    demands = [sum(group.values()) for group in groups_by_size.values()]

    runs = []
    for configuration, n_bins in choose_configurations(sizes, demands, capacity):
        filled_runs = [Run(capacity, n_bins)]
        for size in np.repeat(sizes, configuration).tolist():
            filled_runs = [
                sub_run
                for run in filled_runs
                for sub_run in _fill_run_from_group(run, groups_by_size[size])
            ]
        runs += [run for run in filled_runs if run.contents]
    for run in runs:
        for length, copies in run.contents:
            remaining[length] -= run.bins * copies
    return _pack_best_fit(runs, remaining, capacity)


def choose_configurations(
    sizes: Sequence[int], demands: Sequence[int], capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the LP relaxation and return each configuration (item counts per size) with its bin count, rounded down.

    Uses the revised simplex method with knapsack-based column generation (Gilmore and Gomory, 1961). Every
    intermediate basis is a feasible packing.
    """
    if not sizes:
        return []
    basis = np.diag(capacity // np.array(sizes))
    basis_inverse = np.diag(1 / basis.diagonal())
    # Equal-sized groups cause many ties, which can make the simplex method cycle. Perturb the demands to break them.
    bin_counts = basis_inverse @ (
        np.array(demands) + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_knapsack(np.array(sizes), dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = basis_inverse @ entering
        leaving_candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = leaving_candidates[
            np.argmin(bin_counts[leaving_candidates] / direction[leaving_candidates])
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        bin_counts -= step * direction
        basis_inverse -= np.outer(direction, pivot_row)
        basis[leaving], bin_counts[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    return [
        (row, int(count))
        for row, count in zip(basis, np.floor(bin_counts + 0.01), strict=True)
        if count >= 1
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem: return the item counts per size that maximise one bin's total price."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item in np.argsort(sizes):
        size = sizes[item]
        if prices[item] <= best_values[size] + _TOLERANCE:
            continue
        for start in range(size, capacity + 1, size):
            capacities = slice(start, min(start + size, capacity + 1))
            candidate_values = (
                best_values[start - size : capacities.stop - size] + prices[item]
            )
            last_added[capacities][candidate_values > best_values[capacities]] = item
            np.maximum(
                best_values[capacities], candidate_values, out=best_values[capacities]
            )
    counts = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while (item := last_added[remaining_capacity]) >= 0:
        counts[item] += 1
        remaining_capacity -= sizes[item]
    return counts


def _build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, dict[int, int]]:
    """Map each rounded size to the length histogram of its items, merging groups that round to the same size."""
    cardinality = -(-sum(histogram.values()) // n_groups)
    groups_by_size: dict[int, dict[int, int]] = {}
    size, free_slots = 0, 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            group = groups_by_size.setdefault(size, {})
            group[length] = group.get(length, 0) + n_assigned
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return groups_by_size


def _fill_run_from_group(run: Run, group: dict[int, int]) -> list[Run]:
    """Move one item from ``group`` into each bin of ``run``, stopping early if the group is exhausted."""
    sub_runs, remaining_bins = [], run.bins
    while remaining_bins and group:
        length, count = group.popitem()
        n_assigned = min(count, remaining_bins)
        sub_runs.append(run.add(n_assigned, length))
        remaining_bins -= n_assigned
        if count > n_assigned:
            group[length] = count - n_assigned
    return sub_runs + [run._replace(bins=remaining_bins)] * bool(remaining_bins)


def _pack_best_fit(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Pack items by best-fit decreasing, placing each in the fullest bin that can hold it.

    That bin remains the best fit for items of the same length as long as they fit, so they are added in bulk.
    """
    runs = sorted(runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            run_index = bisect_left(runs, (length,))
            run = runs.pop(run_index) if run_index < len(runs) else Run(capacity, count)
            copies = min(run.free // length, count)
            n_bins = min(run.bins, count // copies)
            insort(runs, run.add(n_bins, length, copies))
            if run.contents and run.bins > n_bins:
                insort(runs, run._replace(bins=run.bins - n_bins))
            count -= n_bins * copies
    return runs
