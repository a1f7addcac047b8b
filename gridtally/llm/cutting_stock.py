"""Cutting-stock solver that packs items into fixed-capacity bins from a histogram of lengths.

Uses Gilmore-Gomory column generation (1961). A pattern specifies how many items of each length
share a bin, and a linear program (LP) decides how often to use each pattern. A knapsack subproblem
uses the LP's dual prices to find patterns with negative reduced cost. The problem size depends
only on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Stop early when this many consecutive pricing iterations together save less than one bin, or
# less than this fraction of all bins.
_PATIENCE = 10
_NEGLIGIBLE_SHARE = 1e-5

_EPSILON = 1e-9


class Pattern(NamedTuple):
    """Packing pattern for ``bins`` bins, each holding ``items[length]`` items of each length."""

    bins: int
    items: dict[int, int]


class LPRelaxation(NamedTuple):
    """LP solution: one pattern per row, their fractional bin counts, and a lower bound on bins."""

    patterns: np.ndarray
    amounts: np.ndarray
    lower_bound: float


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly the histogram's items. No length may exceed ``capacity``.

    The LP solution is rounded down, leaving less than one bin per pattern unassigned. The
    remaining items are packed greedily.
    """
    if not histogram:
        return []
    lengths, demand = np.array(sorted(histogram.items())).T
    patterns, amounts, _ = solve_relaxation(lengths, demand, capacity)
    remaining, plan = demand.copy(), []
    for row in np.argsort(-amounts, kind="stable"):
        used = patterns[row] > 0
        bins = min(
            int(amounts[row] + 1e-4), (remaining[used] // patterns[row, used]).min()
        )
        remaining -= bins * patterns[row]
        plan.append((patterns[row], bins))
    plan.extend(_fill_greedily(lengths, remaining, capacity))
    return [
        Pattern(
            int(bins),
            dict(zip(lengths[pattern > 0].tolist(), pattern[pattern > 0].tolist())),
        )
        for pattern, bins in plan
        if bins
    ]


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> LPRelaxation:
    """Solve the LP relaxation by revised simplex, with one basis pattern per length.

    ``lengths`` must be in ascending order. Stops at the optimum or when progress stalls. Every
    intermediate basis satisfies the full demand.
    """
    # Perturb the demand to avoid degenerate pivots, so the simplex method cannot cycle.
    perturbed_demand = demand + np.random.default_rng(0).uniform(
        1e-6, 2e-6, len(demand)
    )
    patterns, amounts = map(
        np.array, zip(*_fill_greedily(lengths, perturbed_demand, capacity))
    )
    basis_inv = np.linalg.inv(patterns)
    lower_bound = lengths @ demand / capacity
    objective_history = [np.inf] * _PATIENCE
    while objective_history[-_PATIENCE] - amounts.sum() >= max(
        1, _NEGLIGIBLE_SHARE * lower_bound
    ):
        objective_history.append(amounts.sum())
        prices = basis_inv.sum(axis=1)
        columns, values = _find_best_patterns(lengths, prices, capacity)
        # Scaling the prices so that no pattern's value exceeds 1 makes them dual feasible.
        lower_bound = max(lower_bound, prices @ demand / values.max())
        if values.max() <= 1 + _EPSILON:
            break
        for column in columns[np.argsort(-values, kind="stable")]:
            used = np.flatnonzero(column)
            if (gain := column[used] @ prices[used] - 1) > _EPSILON:
                leaving = _pivot(basis_inv, amounts, column[used] @ basis_inv[used])
                patterns[leaving] = column
                prices -= gain * basis_inv[:, leaving]
    return LPRelaxation(patterns, amounts, lower_bound)


def _pivot(basis_inv: np.ndarray, amounts: np.ndarray, direction: np.ndarray) -> int:
    """Perform a simplex pivot in place and return the index of the leaving pattern.

    ``direction`` is the entering pattern expressed in the current basis.
    """
    candidates = np.flatnonzero(direction > 1e-7)
    leaving = candidates[np.argmin(amounts[candidates] / direction[candidates])]
    step = amounts[leaving] / direction[leaving]
    entering = basis_inv[:, leaving] / direction[leaving]
    np.maximum(amounts - step * direction, 0, out=amounts)
    nonzero_rows = np.flatnonzero(np.abs(entering) > 1e-13)
    basis_inv[nonzero_rows] -= np.outer(entering[nonzero_rows], direction)
    amounts[leaving], basis_inv[:, leaving] = step, entering
    return leaving


def _find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the highest-value pattern containing each length by solving one unbounded knapsack."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space in range(lengths[0], capacity + 1):
        n_fitting = np.searchsorted(lengths, free_space, "right")
        values = prices[:n_fitting] + best_values[free_space - lengths[:n_fitting]]
        if values[item := values.argmax()] > 0:
            best_values[free_space], last_item[free_space] = values[item], item

    patterns = np.eye(len(lengths), dtype=np.int64)
    rows = np.arange(len(lengths))
    free_space = capacity - lengths
    while len(rows := rows[last_item[free_space[rows]] >= 0]):
        items = last_item[free_space[rows]]
        patterns[rows, items] += 1
        free_space[rows] -= lengths[items]
    return patterns, prices + best_values[capacity - lengths]


def _fill_greedily(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield first-fit decreasing patterns, each with as many repeats as the demand allows.

    Fractional demand yields fractional amounts, each exhausting the demand for exactly one length.
    """
    remaining = demand.copy()
    divide = (
        np.floor_divide if np.issubdtype(remaining.dtype, np.integer) else np.divide
    )
    while len(candidates := np.flatnonzero(remaining > 0)):
        pattern = np.zeros(len(lengths), np.int64)
        free_space = capacity
        while len(candidates := candidates[lengths[candidates] <= free_space]):
            item, candidates = candidates[-1], candidates[:-1]
            pattern[item] = min(
                free_space // lengths[item], max(int(remaining[item]), 1)
            )
            free_space -= pattern[item] * lengths[item]
        used = np.flatnonzero(pattern)
        repeats = divide(remaining[used], pattern[used])
        remaining[used] -= repeats.min() * pattern[used]
        if divide is np.divide:
            remaining[used] = np.maximum(remaining[used], _EPSILON)
            remaining[used[repeats.argmin()]] = 0
        yield pattern, repeats.min()
