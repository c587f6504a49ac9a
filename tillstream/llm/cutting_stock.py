"""Plan sequence packing from a histogram of piece lengths.

This is the cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961). A linear
program chooses how often to use each *pattern*, a combination of lengths that fits in one sequence.
Its dual values price the lengths, and a knapsack over those prices finds improving patterns.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

MAX_PRICINGS = 150

# The LP has converged once it is within this relative gap, or half a sequence, of a proven lower bound.
_RELATIVE_GAP = 1e-7
_COLUMNS_PER_PRICING = 24
_EPSILON = 1e-7


@dataclass(frozen=True)
class Pattern:
    """A packing pattern with ``pieces[length]`` pieces of each length, used ``sequences`` times."""

    pieces: dict[int, int]
    sequences: int

    @property
    def fill(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


def plan(
    histogram: Mapping[int, int], capacity: int, max_pricings: int = MAX_PRICINGS
) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[length]`` pieces of each length.

    The LP solution is rounded down, and the few remaining pieces are packed longest first.
    Stopping after ``max_pricings`` pricing rounds may add padding, but never drops a piece.
    """
    lengths = np.array(sorted(histogram), np.int64)
    remaining = np.array([histogram[length] for length in lengths], np.int64)
    solver = _SimplexSolver(lengths, remaining, capacity)
    for _ in range(max_pricings):
        if not solver.improve():
            break
    selected = []
    for column, usage in zip(solver.columns, solver.usage):
        in_pattern = column > 0
        repeats = min(
            int(usage + _EPSILON), (remaining[in_pattern] // column[in_pattern]).min()
        )
        remaining = remaining - repeats * column
        selected.append((column, repeats))
    while remaining.any():
        column = _fill_longest_first(lengths, remaining, capacity)
        repeats = (remaining[column > 0] // column[column > 0]).min()
        remaining = remaining - repeats * column
        selected.append((column, repeats))
    return [
        Pattern(
            dict(zip(lengths[column > 0].tolist(), column[column > 0].tolist())),
            int(repeats),
        )
        for column, repeats in selected
        if repeats
    ]


class _SimplexSolver:
    """Revised simplex solver: minimize ``usage.sum()`` subject to ``usage @ columns == demand``."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        self._lengths, self._capacity = lengths, capacity
        self._lower_bound = demand @ (lengths / capacity)
        # Each greedy pattern exhausts the demand for one of its lengths, so the patterns form a basis.
        self.columns = np.eye(len(lengths), dtype=np.int64)
        self.usage = np.zeros(len(lengths))
        # Update the inverse one pivot at a time: np.linalg.inv can hang waiting for OpenBLAS
        # threads in a process that has forked, which happens when starting Spark.
        self._inverse = np.eye(len(lengths))
        remaining = demand.astype(float)
        while remaining.any():
            column = _fill_longest_first(
                lengths, np.ceil(remaining).astype(np.int64), capacity
            )
            row, step = _min_ratio_test(remaining, column)
            self._exchange(row, column, column, step)
            remaining -= step * column
            remaining[row] = remaining[remaining < _EPSILON] = 0

    def improve(self) -> bool:
        """Run one pricing round and pivot in improving patterns. Return False if already converged."""
        objective = self.usage.sum()
        prices = self._inverse.sum(axis=0)
        if objective - self._lower_bound <= max(0.5, _RELATIVE_GAP * objective):
            return False
        candidates = list(_price_patterns(self._lengths, prices, self._capacity))
        # Scaling the prices so that no pattern's value exceeds 1 makes them dual feasible.
        self._lower_bound = max(self._lower_bound, objective / (prices @ candidates[0]))
        for column in candidates:
            gain = prices @ column - 1
            if gain > _EPSILON:
                prices -= gain * self._inverse[self._pivot(column)]
        return True

    def _pivot(self, column: np.ndarray) -> int:
        direction = self._inverse[:, column > 0] @ column[column > 0]
        row, step = _min_ratio_test(self.usage, direction)
        self.usage = np.maximum(self.usage - step * direction, 0)
        self._exchange(row, column, direction, step)
        return row

    def _exchange(
        self, row: int, column: np.ndarray, direction: np.ndarray, step: float
    ) -> None:
        """Swap ``column`` into the basis; ``direction`` is that column in terms of the old basis."""
        pivot_row = self._inverse[row] / direction[row]
        is_nonzero = np.abs(direction) > _EPSILON**2
        self._inverse[is_nonzero] -= np.outer(direction[is_nonzero], pivot_row)
        self._inverse[row], self.columns[row], self.usage[row] = pivot_row, column, step


def _price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield the top patterns by unbounded knapsack, best first, each forced to include a different length."""
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, np.int64)
    for space in range(1, capacity + 1):
        candidate_values = price_by_length[1 : space + 1] + best_value[space - 1 :: -1]
        last_length[space] = candidate_values.argmax() + 1
        best_value[space] = candidate_values[last_length[space] - 1]
    pattern_values = prices + best_value[capacity - lengths]
    for length in lengths[
        np.argsort(-pattern_values, kind="stable")[:_COLUMNS_PER_PRICING]
    ]:
        pieces, space = [length], capacity - length
        while space:
            if price_by_length[last_length[space]]:
                pieces.append(last_length[space])
            space -= last_length[space]
        yield np.bincount(pieces, minlength=capacity + 1)[lengths]


def _fill_longest_first(
    lengths: np.ndarray, available: np.ndarray, space: int
) -> np.ndarray:
    column = np.zeros_like(available)
    while len(candidates := np.flatnonzero((lengths <= space) & (available > column))):
        row = candidates[-1]
        column[row] = min(space // lengths[row], available[row])
        space -= column[row] * lengths[row]
    return column


def _min_ratio_test(values: np.ndarray, direction: np.ndarray) -> tuple[int, float]:
    """Return the leaving row and step size: the minimum ``values / direction`` where direction > 0."""
    positive_rows = np.flatnonzero(direction > _EPSILON)
    ratios = values[positive_rows] / direction[positive_rows]
    return positive_rows[ratios.argmin()], ratios.min()
