"""A cutting-stock solver that bin-packs a histogram of lengths using column generation.

Follows Gilmore and Gomory (1961). The linear program (LP) has one constraint per distinct length,
so its size depends on the bin capacity rather than the number of items.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

OPTIMALITY_GAP = 1e-4

_PIVOTS_PER_PROGRESS_CHECK = 300
_MIN_GAP_REDUCTION = 0.1
_COLUMNS_PER_PRICING = 64
_EPSILON = 1e-7


class Pattern(NamedTuple):
    """The item count per length in one bin, and the number of bins that use this pattern."""

    items: dict[int, int]
    n_bins: int


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, gap: float = OPTIMALITY_GAP
) -> list[Pattern]:
    """Return packing patterns with exactly one slot for every item in the histogram.

    The LP relaxation is solved until it is provably within one bin or the relative ``gap`` of its
    optimum, or until progress stalls. Items that remain after rounding are packed greedily,
    longest first.
    """
    if not histogram:
        return []
    lengths, remaining = np.array(sorted(histogram.items()), np.int64).T.copy()
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    columns, bin_counts = solve_relaxation(lengths, remaining, capacity, gap)

    patterns = []

    def add_pattern(column: np.ndarray, max_bins: float) -> None:
        nonzero = np.flatnonzero(column)
        if n_bins := int(min(max_bins, (remaining[nonzero] // column[nonzero]).min())):
            remaining[nonzero] -= n_bins * column[nonzero]
            patterns.append(
                Pattern(
                    dict(zip(lengths[nonzero].tolist(), column[nonzero].tolist())),
                    n_bins,
                )
            )

    floored_counts = np.floor(bin_counts + _EPSILON)
    for column, max_bins in zip(columns, floored_counts):
        add_pattern(column, max_bins)
    for idx in np.argsort(floored_counts - bin_counts, kind="stable"):
        add_pattern(columns[idx], bin_counts[idx] - floored_counts[idx] > _EPSILON)
    while remaining.any():
        add_pattern(_fill_bin_longest_first(lengths, remaining, capacity), np.inf)
    return patterns


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = OPTIMALITY_GAP
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning one pattern per length and their fractional bin counts.

    Uses the revised simplex method, finding entering columns by a knapsack over the dual prices.
    Stops early when 300 pivots close less than 10% of the gap to the lower bound.
    """
    basis, inverse, bin_counts = _build_greedy_basis(lengths, demand, capacity)
    duals = inverse.sum(axis=0)
    lower_bound = lengths @ demand / capacity
    n_pivots, prev_objective = 0, bin_counts.sum()
    while True:
        columns = _price_columns(lengths, duals, capacity)
        values = np.einsum("ij,j", columns, duals)
        lower_bound = max(lower_bound, bin_counts.sum() / values.max())
        if (
            bin_counts.sum() - lower_bound <= max(1, gap * lower_bound)
            or values.max() <= 1 + _EPSILON
        ):
            break
        if n_pivots == _PIVOTS_PER_PROGRESS_CHECK:
            if prev_objective - bin_counts.sum() < _MIN_GAP_REDUCTION * (
                prev_objective - lower_bound
            ):
                break
            n_pivots, prev_objective = 0, bin_counts.sum()
        while values.max() > 1 + _EPSILON and n_pivots < _PIVOTS_PER_PROGRESS_CHECK:
            column = columns[values.argmax()]
            leaving = _pivot(inverse, bin_counts, column)
            basis[leaving] = column
            duals -= (values.max() - 1) * inverse[leaving]
            values = np.einsum("ij,j", columns, duals)
            n_pivots = n_pivots + 1
    return basis.astype(np.int64), bin_counts


def _pivot(inverse: np.ndarray, bin_counts: np.ndarray, column: np.ndarray) -> int:
    """Pivot a column into the basis, updating in place, and return the leaving column's index."""
    nonzero = np.flatnonzero(column)
    direction = inverse[:, nonzero] @ column[nonzero]
    candidates = np.flatnonzero(direction > _EPSILON)
    leaving = candidates[
        ((bin_counts[candidates] + _EPSILON**2) / direction[candidates]).argmin()
    ]
    step = bin_counts[leaving] / direction[leaving]
    pivot_row = inverse[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    np.maximum(bin_counts - step * direction, 0, out=bin_counts)
    bin_counts[leaving], inverse[leaving] = step, pivot_row
    return leaving


def _price_columns(lengths: np.ndarray, duals: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value patterns, each a distinct first item plus its best knapsack fill."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    n_fitting = lengths.searchsorted(np.arange(capacity + 1), "right")
    for space in range(lengths[0], capacity - lengths[0] + 1):
        values = (
            duals[: n_fitting[space]] + best_value[space - lengths[: n_fitting[space]]]
        )
        best = values.argmax()
        if values[best] > 0:
            best_value[space], best_item[space] = values[best], best

    first_items = np.argsort(-duals - best_value[capacity - lengths], kind="stable")[
        :_COLUMNS_PER_PRICING
    ]
    columns = np.zeros((len(first_items), len(lengths)))
    for column, item in zip(columns, first_items):
        space = capacity
        while item >= 0:
            column[item] += 1
            space -= lengths[item]
            item = best_item[space]
    return columns


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start with one item per bin, then pivot in greedy patterns that each exhaust one length."""
    basis = np.eye(len(lengths))
    inverse = np.eye(len(lengths))
    bin_counts = demand.astype(float)
    supply = np.full(len(lengths), capacity)
    while supply.any():
        column = _fill_bin_longest_first(lengths, supply, capacity)
        leaving = _pivot(inverse, bin_counts, column)
        basis[leaving], supply[leaving] = column, 0
    return basis, inverse, bin_counts


def _fill_bin_longest_first(
    lengths: np.ndarray, supply: np.ndarray, space: int
) -> np.ndarray:
    """Greedily fill one bin with the longest available items that fit."""
    column = np.zeros(len(lengths), np.int64)
    while len(candidates := np.flatnonzero((lengths <= space) & (column < supply))):
        item = candidates[-1]
        column[item] = min(supply[item], space // lengths[item])
        space -= column[item] * lengths[item]
    return column
