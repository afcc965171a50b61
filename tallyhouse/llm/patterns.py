"""Build a packing plan from a size histogram. The cost depends on the capacity, not on the number of pieces."""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# Stop fitting once no pattern's summed residual exceeds this many pieces; any finer precision is lost to rounding.
_TOLERANCE = 0.25


class PackingRun(NamedTuple):
    """A run of ``sequences`` consecutive sequences, with ``each`` pieces of the given ``size`` per sequence."""

    size: int
    pieces_before: int
    each: int
    first_sequence: int
    sequences: int


def plan_runs(histogram: np.ndarray) -> list[PackingRun]:
    """Assign ``histogram[size]`` pieces of each size to sequences of capacity ``len(histogram) - 1``.

    Repeat counts for exact-fit patterns are found by non-negative least squares, then rounded down and capped by the
    available pieces. The remaining pieces are packed using best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    runs = []
    next_sequence = 0

    def add_run(
        size: int, per_sequence: int, first_sequence: int, n_sequences: int
    ) -> None:
        runs.append(
            PackingRun(
                size,
                histogram[size] - remaining[size],
                per_sequence,
                first_sequence,
                n_sequences,
            )
        )
        remaining[size] -= per_sequence * n_sequences

    patterns = enumerate_exact_fit_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    for pattern_idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = [size for size in patterns[pattern_idx].tolist() if size]
        if n_sequences := min(
            int(repeats[pattern_idx] + 1e-6),
            *(remaining[size] // sizes.count(size) for size in sizes),
        ):
            for size in set(sizes):
                add_run(size, sizes.count(size), next_sequence, n_sequences)
            next_sequence += n_sequences

    # Sorted (free space, first sequence, sequence count) tuples, one per range of identically packed sequences.
    free_ranges = [(capacity, next_sequence, sum(remaining))]
    for size in range(capacity, 0, -1):
        while remaining[size]:
            free_space, first_sequence, n_available = free_ranges.pop(
                bisect_left(free_ranges, (size,))
            )
            per_sequence = min(free_space // size, remaining[size])
            n_sequences = min(n_available, remaining[size] // per_sequence)
            add_run(size, per_sequence, first_sequence, n_sequences)
            insort(
                free_ranges,
                (free_space - per_sequence * size, first_sequence, n_sequences),
            )
            if n_sequences < n_available:
                insort(
                    free_ranges,
                    (
                        free_space,
                        first_sequence + n_sequences,
                        n_available - n_sequences,
                    ),
                )
    return runs


def enumerate_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all patterns of up to three observed sizes that exactly fill a sequence, ascending and zero-padded."""
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    smallest, middle = (
        grid.ravel()
        for grid in np.meshgrid(*[np.flatnonzero(is_present)] * 2, indexing="ij")
    )
    patterns = np.stack([smallest, middle, capacity - smallest - middle], axis=1)
    patterns = patterns[(smallest <= middle) & (middle <= patterns[:, 2])]
    return patterns[is_present[patterns[:, 2]]]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Return the non-negative pattern repeat counts that minimize the squared error against ``histogram``.

    The active-set method (Lawson and Hanson 1974) selects no more patterns than there are sizes, so rounding error is
    small. It is initialized with the one- and two-piece patterns, which share no sizes and can be fitted independently.
    """
    solver = _ActiveSet(patterns, histogram)
    for pattern_idx in np.flatnonzero(patterns[:, 0] == 0):
        solver.add(pattern_idx)
    columns = [np.ascontiguousarray(column) for column in patterns.T]
    repeats, squared_error = solver.solve(), np.inf
    while len(patterns):
        residual = solver.missing(repeats)
        gains = sum(residual[column] for column in columns)
        if (
            gains.max() <= max(_TOLERANCE, 1e-7 * histogram[:-1].max())
            or residual @ residual >= squared_error
        ):
            break
        squared_error = residual @ residual
        solver.add(gains.argmax())
        repeats = np.append(repeats, 0.0)
        while ((unconstrained := solver.solve()) < 0).any():
            negative = np.flatnonzero(unconstrained < 0)
            steps = repeats[negative] / (repeats[negative] - unconstrained[negative])
            repeats = np.maximum(repeats + steps.min() * (unconstrained - repeats), 0)
            repeats = repeats[solver.remove(negative[steps.argmin()])]
        repeats = unconstrained
    return np.bincount(np.array(solver.active, np.int64), repeats, len(patterns))


class _ActiveSet:
    """Least-squares solver over the active patterns. Maintains the inverse Gram matrix with rank-one updates."""

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray):
        self.active: list[int] = []
        self._patterns = patterns
        self._wanted = np.concatenate([[0.0], histogram[1:]])
        self._inverse = np.zeros((len(histogram), len(histogram)))

    def missing(self, repeats: np.ndarray) -> np.ndarray:
        return self._wanted - self._pieces(self.active, repeats)

    def solve(self) -> np.ndarray:
        n_active = len(self.active)
        return self._inverse[:n_active, :n_active] @ self._wanted[
            self._patterns[self.active]
        ].sum(axis=1)

    def add(self, pattern_idx: int) -> None:
        n_active = len(self.active)
        piece_counts = self._pieces([pattern_idx], np.ones(1))
        overlaps = piece_counts[self._patterns[self.active]].sum(axis=1)
        nonzero = np.flatnonzero(overlaps)
        direction = np.append(
            overlaps[nonzero] @ self._inverse[nonzero, :n_active], -1.0
        )
        self._inverse[n_active, :] = self._inverse[:, n_active] = 0
        self._update(
            direction, 1 / (piece_counts @ piece_counts - overlaps @ direction[:-1])
        )
        self.active.append(pattern_idx)

    def remove(self, index: int) -> np.ndarray:
        """Remove the active pattern at ``index`` and return the previous indices of the remaining patterns."""
        n_active = len(self.active)
        self._update(
            self._inverse[index, :n_active].copy(), -1 / self._inverse[index, index]
        )
        self._inverse[index, :] = self._inverse[n_active - 1, :]
        self._inverse[:, index] = self._inverse[:, n_active - 1]
        old_indices = np.where(
            np.arange(n_active - 1) == index, n_active - 1, np.arange(n_active - 1)
        )
        self.active = [self.active[i] for i in old_indices]
        return old_indices

    def _update(
        self, direction: np.ndarray, scale: float, block_size: int = 32
    ) -> None:
        for start in range(0, len(direction), block_size):
            block = scale * direction[start : start + block_size]
            self._inverse[start : start + len(block), : len(direction)] += np.outer(
                block, direction
            )

    def _pieces(self, pattern_indices: list[int], repeats: np.ndarray) -> np.ndarray:
        piece_counts = np.bincount(
            self._patterns[pattern_indices].ravel(),
            np.repeat(repeats, 3),
            len(self._wanted),
        )
        piece_counts[0] = 0
        return piece_counts
