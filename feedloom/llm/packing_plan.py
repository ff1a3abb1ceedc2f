"""Plan bin packing from a histogram of lengths, using linear grouping.

The plan operates on runs of sequences with the same layout. Its size and cost depend on the capacity
and the number of groups, never on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import deque
from typing import NamedTuple

import numpy as np

NUM_LENGTH_GROUPS = 512
# Pieces up to this fraction of the capacity count as small.
SMALL_SHARE = 1 / 3
# Column generation stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4


class Placement(NamedTuple):
    """An assignment of `count` equal-length pieces, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: dict[int, int],
    capacity: int,
    groups: int = NUM_LENGTH_GROUPS,
    small_share: float = SMALL_SHARE,
) -> list[Placement]:
    """Compute placements from a histogram of piece lengths.

    Large lengths are rounded up within groups of equal cardinality. The optimal mix of cutting patterns is
    found for these few sizes, and the pattern slots are filled with actual pieces. Large pieces left over after
    rounding the pattern counts down, followed by the small pieces, are placed using best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    large_histogram = {
        length: n
        for length, n in histogram.items()
        if small_share * capacity < length < capacity
    }
    groups_by_size = build_linear_groups(large_histogram, groups)
    sizes = list(groups_by_size)
    demands = [sum(n for _, n in groups_by_size[size]) for size in sizes]

    packer = _Packer(capacity)
    for pattern, n_sequences in solve_cutting_stock(
        np.array(sizes), np.array(demands, float), capacity
    ):
        packer.substitute(
            [groups_by_size[size] for size in np.repeat(sizes, pattern)],
            int(n_sequences + 1e-6),
        )
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length, histogram[length] - packer.placed.get(length, 0))
    return packer.placements


def build_linear_groups(
    histogram: dict[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split pieces into groups of equal cardinality and return their (length, count) entries, keyed by maximum length."""
    cardinality = math.ceil(sum(histogram.values()) / groups)
    groups_by_size = {}
    rounded_length = 0
    free_slots = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not free_slots:
                rounded_length, free_slots = length, cardinality
            n_assigned = min(remaining, free_slots)
            groups_by_size.setdefault(rounded_length, deque()).append(
                (length, n_assigned)
            )
            remaining = remaining - n_assigned
            free_slots = free_slots - n_assigned
    return groups_by_size


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Return the (slots per size, fractional sequence count) pairs that meet the demands with the fewest sequences.

    This is the cutting-stock linear programme, solved by column generation: a knapsack subproblem generates
    patterns whose value at the current dual prices exceeds the cost of one sequence, and these are pivoted into the basis.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly to keep the simplex method from cycling on ties.
    solution = basis_inverse @ (
        demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    )
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_problem(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
            return list(zip(basis, np.maximum(basis_inverse @ demands, 0)))
        while (values := candidates @ dual_prices).max() > 1 + _OPTIMALITY_GAP:
            pattern = candidates[values.argmax()]
            size_indices = np.flatnonzero(pattern)
            direction = basis_inverse[:, size_indices] @ pattern[size_indices]
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                np.argmin(solution[eligible_rows] / direction[eligible_rows])
            ]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[affected_rows] -= np.outer(
                direction[affected_rows], pivot_row
            )
            solution -= step * direction
            basis[leaving], basis_inverse[leaving], solution[leaving] = (
                pattern,
                pivot_row,
                step,
            )
            dual_prices -= (values.max() - 1) * pivot_row


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern that contains it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(
            remaining >= 0, best_value[np.maximum(remaining, 0)] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )
    patterns = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[capacities] >= 0)):
        next_items = best_item[capacities[active_rows]]
        patterns[active_rows, next_items] += 1
        capacities[active_rows] -= sizes[next_items]
    return patterns


class _Packer:
    """Tracks the sequences opened so far and the placements assigned to them."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: dict[int, int] = {}
        self._capacity, self._sequences = capacity, 0
        self._by_room: list[_SequenceRun] = []

    def substitute(
        self, slot_groups: list[deque[tuple[int, int]]], n_sequences: int
    ) -> None:
        """Open up to `n_sequences` sequences and fill each slot with pieces from its group until the group is exhausted."""
        n_sequences = min(n_sequences, sum(n for _, n in slot_groups[0]))
        runs = deque([self._open(n_sequences)] if n_sequences else [])
        for group in slot_groups:
            filled_runs = deque()
            while runs and group:
                run, (length, remaining) = runs.popleft(), group.popleft()
                updated_run, unchanged_run = self._place(
                    run, length, min(run.count, remaining), 1
                )
                filled_runs.append(updated_run)
                if unchanged_run.count:
                    runs.appendleft(unchanged_run)
                if remaining > updated_run.count:
                    group.appendleft((length, remaining - updated_run.count))
            runs = filled_runs + runs
        self._keep(*runs)

    def best_fit(self, length: int, remaining: int) -> None:
        """Place each piece in the fullest sequence that can hold it, opening a new sequence if none can."""
        while remaining:
            index = bisect_left(self._by_room, (length,))
            if index < len(self._by_room):
                run = self._by_room.pop(index)
            else:
                run = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.room // length, remaining)
            updated_run, unchanged_run = self._place(
                run, length, min(run.count, remaining // per_sequence), per_sequence
            )
            self._keep(updated_run, unchanged_run)
            remaining -= updated_run.count * per_sequence

    def _open(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def _place(
        self, run: _SequenceRun, length: int, n_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to the first `n_sequences` sequences of a run and return its updated and unchanged parts."""
        rank = self.placed.get(length, 0)
        count = n_sequences * per_sequence
        self.placements.append(
            Placement(
                length, rank, count, run.first, per_sequence, self._capacity - run.room
            )
        )
        self.placed[length] = rank + count
        updated_run = _SequenceRun(
            run.room - per_sequence * length, run.first, n_sequences
        )
        return updated_run, _SequenceRun(
            run.room, run.first + n_sequences, run.count - n_sequences
        )

    def _keep(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.room and run.count:
                insort(self._by_room, run)
