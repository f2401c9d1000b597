"""Fit sequence packing patterns to a length histogram using non-negative least squares (NNLS).

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021. The cost depends only on the
sequence length, not on the number of documents.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

from quizcrate.llm.bins import BinGroup, best_fit_decreasing

# Repeat counts are rounded afterwards, so a pattern that improves the fit by less than this is not worth adding.
_MIN_GAIN = 0.25
_EPSILON = 1e-7
_STEPS_PER_LENGTH = 8


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Plan sequences of at most ``capacity`` tokens that hold exactly the pieces in the length ``histogram``.

    Each fitted pattern is used up to its rounded repeat count, limited by the remaining pieces. Best-fit decreasing
    packs the remainder, including anything that patterns of up to three pieces cannot cover.
    """
    length_counts = np.zeros(capacity + 1)
    length_counts[list(histogram)] = list(histogram.values())
    patterns = enumerate_packing_patterns(np.flatnonzero(length_counts), capacity)
    repeats = fit_repeats(patterns, length_counts)
    plan, remaining = [], Counter(histogram)
    for index in sorted(
        np.flatnonzero(repeats > 0.5), key=lambda index: -repeats[index]
    ):
        contents = Counter(length for length in patterns[index].tolist() if length)
        if count := min(
            round(repeats[index]),
            *(remaining[length] // copies for length, copies in contents.items()),
        ):
            plan.append(BinGroup(count, 0, list(contents.items())))
            remaining.subtract(
                {length: copies * count for length, copies in contents.items()}
            )
    return plan + best_fit_decreasing(remaining, capacity)


def enumerate_packing_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return all ways to sum up to three of the sorted ``lengths`` to ``capacity``, as ascending zero-padded rows."""
    short_lengths = np.concatenate([[0], lengths[2 * lengths <= capacity]])
    first, second = (
        short_lengths[indexes] for indexes in np.triu_indices(len(short_lengths))
    )
    third = capacity - first - second
    return np.column_stack([first, second, third])[
        (third >= second) & np.isin(third, lengths)
    ]


def fit_repeats(
    patterns: np.ndarray, length_counts: np.ndarray, least_gain: float = _MIN_GAIN
) -> np.ndarray:
    """Return the non-negative repeat counts of ``patterns`` that best fit ``length_counts`` by least squares.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are lengths, which keeps the
    rounding error small.
    """
    columns = np.ascontiguousarray(patterns.T)
    active = _ActiveSet(patterns, length_counts)
    repeats = np.zeros(0)
    for _ in range(
        _STEPS_PER_LENGTH * np.count_nonzero(length_counts) if len(patterns) else 0
    ):
        residual = length_counts - np.bincount(
            patterns[active.members].ravel(), np.repeat(repeats, 3), len(length_counts)
        )
        residual[0] = 0
        gains = residual[columns[0]] + residual[columns[1]] + residual[columns[2]]
        best = int(gains.argmax())
        if gains[best] < least_gain or not active.add(best):
            break
        repeats = np.append(repeats, 0.0)
        unconstrained = active.solve()
        while (negative := np.flatnonzero(unconstrained < -_EPSILON)).size:
            step_sizes = repeats[negative] / (
                repeats[negative] - unconstrained[negative]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            drop_position = negative[step_sizes.argmin()]
            active.remove(drop_position)
            repeats[drop_position] = repeats[-1]
            repeats = repeats[:-1]
            unconstrained = active.solve()
        repeats = np.maximum(unconstrained, 0)
    return np.bincount(np.array(active.members, int), repeats, len(patterns))


class _ActiveSet:
    """The active patterns and their inverse Gram matrix, which is updated incrementally on each add and remove."""

    def __init__(self, patterns: np.ndarray, length_counts: np.ndarray) -> None:
        self.members: list[int] = []
        self._patterns = patterns
        self._supply = length_counts
        self._inverse = np.zeros((np.count_nonzero(length_counts) + 1,) * 2)

    def add(self, index: int) -> bool:
        """Add a pattern unless it is a linear combination of the members. Return whether it was added."""
        size = len(self.members)
        counts = np.bincount(self._patterns[index], minlength=len(self._supply))
        counts[0] = 0
        dot_products = counts[self._patterns[self.members]].sum(axis=1)
        nonzero = np.flatnonzero(dot_products)
        projection = dot_products[nonzero] @ self._inverse[nonzero, :size]
        schur_complement = counts @ counts - dot_products @ projection
        if schur_complement < _EPSILON:
            return False
        self._inverse[size, :] = self._inverse[:, size] = 0
        self._update(np.append(projection, -1), 1 / schur_complement)
        self.members.append(index)
        return True

    def remove(self, position: int) -> None:
        """Remove the member at ``position``, replacing it with the last member."""
        last = len(self.members) - 1
        self._update(
            self._inverse[position, : last + 1].copy(),
            -1 / self._inverse[position, position],
        )
        self._inverse[position, :] = self._inverse[last, :]
        self._inverse[:, position] = self._inverse[:, last]
        self.members[position] = self.members[last]
        self.members.pop()

    def solve(self) -> np.ndarray:
        """Return the members' unconstrained least-squares repeat counts, which may be negative."""
        size = len(self.members)
        return self._inverse[:size, :size] @ self._supply[
            self._patterns[self.members]
        ].sum(axis=1)

    def _update(self, vector: np.ndarray, factor: float) -> None:
        rows = np.flatnonzero(vector)
        self._inverse[rows, : len(vector)] += np.outer(factor * vector[rows], vector)
