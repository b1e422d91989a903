"""Solve the cutting-stock problem for a histogram of sizes by column generation (Gilmore and Gomory 1961).

A pattern specifies how many pieces of each size go into one bin. The linear program minimises the
number of bins while meeting the demand for every size. It has one constraint per size, so its
runtime and memory use are independent of the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np

TOLERANCE = 1e-9

Pattern = tuple[int, ...]


@dataclass(frozen=True)
class Relaxation:
    """A solution to the LP relaxation: ``patterns[i]``, a count per size, is used ``uses[i]`` times."""

    patterns: np.ndarray
    uses: np.ndarray
    lower_bound: float


def plan_cuts(
    histogram: Mapping[int, int], capacity: int, max_waste: float
) -> tuple[dict[int, Pattern], dict[Pattern, int]]:
    """Return the sizes to split, mapped to their parts, and the :func:`plan_patterns` plan for the resulting pieces.

    Some sizes pack poorly: pieces of just over half the capacity leave nearly half of every bin
    empty. While unused space exceeds the fraction ``max_waste`` plus one bin, the largest piece of each
    underfilled pattern is split at a power of two, and the problem is solved again.
    """
    splits = {size: (size,) for size in histogram}
    min_bins = sum(size * count for size, count in histogram.items()) / capacity
    while True:
        demand: Counter[int] = Counter()
        for size, parts in splits.items():
            for part in parts:
                demand[part] += histogram[size]
        plan = plan_patterns(demand, capacity)
        to_split = {
            pattern[0] for pattern in plan if sum(pattern) < capacity * (1 - max_waste)
        } - {1}
        if not to_split or (sum(plan.values()) - 1) * (1 - max_waste) <= min_bins:
            return {
                size: parts for size, parts in splits.items() if len(parts) > 1
            }, plan
        for size, parts in splits.items():
            splits[size] = tuple(
                chain.from_iterable(
                    _split_in_two(part) if part in to_split else (part,)
                    for part in parts
                )
            )


def _split_in_two(size: int) -> Pattern:
    head = 1 << ((size - 1).bit_length() - 1)
    return head, size - head


def plan_patterns(
    histogram: Mapping[int, int], capacity: int, gap: float = 1e-4
) -> dict[Pattern, int]:
    """Return the number of bins per pattern (a tuple of sizes), such that every piece is assigned exactly once.

    The linear program is solved to within ``gap`` of its optimum and rounded down. The remainder,
    less than one bin per size, is packed with first-fit decreasing.
    """
    if not histogram:
        return {}
    sizes = np.array(sorted(histogram))
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(
            f"sizes from {sizes[0]} to {sizes[-1]} do not all fit bins of {capacity}"
        )
    remaining = np.array([histogram[size] for size in sizes], np.int64)
    relaxation = solve_relaxation(sizes, remaining, capacity, gap, slack=0.5)
    plan: Counter[Pattern] = Counter()
    for pattern, usage in zip(relaxation.patterns, relaxation.uses):
        in_pattern = pattern > 0
        n_bins = min(
            int(usage + 1e-6), int((remaining[in_pattern] // pattern[in_pattern]).min())
        )
        remaining = remaining - n_bins * pattern
        plan[_pattern_to_sizes(pattern, sizes)] += n_bins
    while remaining.any():
        pattern = _build_greedy_pattern(sizes, remaining, capacity)
        remaining = remaining - pattern
        plan[_pattern_to_sizes(pattern, sizes)] += 1
    return dict(sorted((+plan).items(), reverse=True))


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float, slack: float
) -> Relaxation:
    """Solve the LP relaxation with the revised simplex method, generating columns by knapsack pricing.

    Stops once the solution is provably within the relative ``gap``, or ``slack`` bins, of the optimum.
    """
    # Perturb the demand slightly to prevent cycling on degenerate pivots.
    perturbed_demand = demand * (1 + 1e-9 * np.random.default_rng(0).random(len(sizes)))
    patterns, basis_inverse = _build_greedy_basis(sizes, perturbed_demand, capacity)
    uses = np.maximum(basis_inverse @ perturbed_demand, 0)
    lower_bound = float(sizes @ demand.astype(float)) / capacity
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        columns = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        column_values = columns @ dual_prices
        lower_bound = max(
            lower_bound, float(dual_prices @ demand) / max(column_values.max(), 1)
        )
        if column_values.max() <= 1 + 1e-7 or uses.sum() <= lower_bound + max(
            lower_bound * gap, slack
        ):
            return Relaxation(
                patterns, np.maximum(basis_inverse @ demand, 0), lower_bound
            )
        pattern_indices, size_indices = np.nonzero(columns)
        piece_counts = columns[pattern_indices, size_indices]
        entering_threshold = 1 + (column_values.max() - 1) / 10
        while column_values.max() > entering_threshold:
            entering = columns[column_values.argmax()]
            support = np.flatnonzero(entering)
            direction = basis_inverse[:, support] @ entering[support]
            candidate_rows = np.flatnonzero(direction > 1e-7)
            leaving = candidate_rows[
                (uses[candidate_rows] / direction[candidate_rows]).argmin()
            ]
            step = uses[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > TOLERANCE)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            uses = np.maximum(uses - step * direction, 0)
            patterns[leaving], uses[leaving], basis_inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )
            dual_prices = dual_prices - (column_values.max() - 1) * pivot_row
            column_values = np.bincount(
                pattern_indices, piece_counts * dual_prices[size_indices], len(columns)
            )


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, by dynamic programming over the free space in a bin."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for space, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if n_fitting:
            candidates = dual_prices[:n_fitting] + value[space - sizes[:n_fitting]]
            # Break ties in favour of the largest piece to keep patterns short.
            best = (
                n_fitting - 1 - (candidates[::-1] >= candidates.max() - 1e-12).argmax()
            )
            if candidates[best] > 0:
                value[space], choice[space] = candidates[best], best
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(choice[free_space] >= 0)):
        size_indices = choice[free_space[active_rows]]
        patterns[active_rows, size_indices] += 1
        free_space[active_rows] -= sizes[size_indices]
    return patterns


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Fill one bin greedily with the largest available pieces that fit."""
    pattern = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while len(
        candidates := np.flatnonzero((available > pattern) & (sizes <= free_space))
    ):
        largest = candidates[-1]
        pattern[largest] = min(available[largest], free_space // sizes[largest])
        free_space -= pattern[largest] * sizes[largest]
    return pattern


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an initial basis of patterns and its inverse, which maps a demand vector to pattern usage.

    Each pattern is used until the demand for one size is exhausted. No later pattern contains that
    size, so the inverse can be computed by forward substitution.
    """
    remaining = demand.astype(float)
    is_active = np.ones(len(sizes), bool)
    patterns = np.zeros((len(sizes), len(sizes)), np.int64)
    basis_inverse = np.zeros((len(sizes), len(sizes)))
    for row in range(len(sizes)):
        pattern = _build_greedy_pattern(sizes, is_active * capacity, capacity)
        support = np.flatnonzero(pattern)
        pivot = support[(remaining[support] / pattern[support]).argmin()]
        remaining -= remaining[pivot] / pattern[pivot] * pattern
        prior_rows = np.flatnonzero(patterns[:row, pivot])
        basis_inverse[row, pivot] = 1
        basis_inverse[row] = (
            basis_inverse[row] - patterns[prior_rows, pivot] @ basis_inverse[prior_rows]
        ) / pattern[pivot]
        patterns[row], is_active[pivot] = pattern, False
    return patterns, basis_inverse


def _pattern_to_sizes(pattern: np.ndarray, sizes: np.ndarray) -> Pattern:
    return tuple(np.repeat(sizes, pattern)[::-1].tolist())
