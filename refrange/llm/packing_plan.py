"""Plan sequence bin packing with the linear grouping scheme of Fernandez de la Vega and Lueker (1981).

1. Sort the large pieces by length, split them into groups of equal cardinality, and round each piece up to the
   longest length in its group. This leaves few distinct sizes.
2. Solve a linear program (LP) to choose how many sequences use each configuration of those sizes.
3. Replace the rounded sizes with the actual lengths.
4. Place the small pieces, and any large ones left over from rounding the LP solution, by best-fit decreasing.

The planner needs only the length histogram and handles sequences with identical contents as a group. Plan size and
planning cost are therefore bounded by the capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9


class PlacementRun(NamedTuple):
    """A run of equal-length pieces starting at ``first_rank``, placed ``copies`` per sequence from ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    copies: int
    offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences that contain the same piece lengths."""

    free: int
    first_sequence: int
    sequences: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, large_threshold: float, num_groups: int
) -> list[PlacementRun]:
    """Plan placements for ``counts[length]`` pieces per length. Pieces over ``large_threshold * capacity`` are large."""
    plan = _PackingPlan(counts, capacity)
    large_counts = {
        length: count
        for length, count in counts.items()
        if large_threshold * capacity < length < capacity
    }
    size_groups = build_linear_groups(large_counts, num_groups)
    if size_groups:
        sizes = np.array(list(size_groups))
        demands = np.array(
            [sum(count for _, count in group) for group in size_groups.values()], float
        )
        for configuration, num_sequences in solve_configuration_lp(
            sizes, demands, capacity
        ):
            plan.substitute(
                [size_groups[size] for size in np.repeat(sizes, configuration)],
                num_sequences,
            )
    for length in sorted(counts, reverse=True):
        plan.best_fit(length)
    return plan.runs


def build_linear_groups(
    counts: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to the (length, count) pairs it covers. Groups with the same rounded size are merged."""
    cardinality = -(-sum(counts.values()) // num_groups)
    size_groups: dict[int, deque[tuple[int, int]]] = {}
    size = free_slots = 0
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            if not free_slots:
                size, free_slots = length, cardinality
            assigned = min(remaining, free_slots)
            size_groups.setdefault(size, deque()).append((length, assigned))
            remaining = remaining - assigned
            free_slots = free_slots - assigned
    return size_groups


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each configuration (a count per size) with its number of sequences, without exceeding ``demands``.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961) and rounds the solution down. Stops when
    no configuration improves the solution, or when Farley's bound shows the remaining gain is less than one sequence.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demands, since equal values would make most pivots degenerate.
    perturbed_demands = demands * (
        1 + 1e-6 * np.random.default_rng(0).random(len(sizes))
    )
    while True:
        dual_prices = basis_inv.sum(axis=0)
        candidates = _solve_knapsack(sizes, dual_prices, capacity)
        best_value = (candidates @ dual_prices).max()
        if (
            best_value <= 1 + _TOLERANCE
            or (dual_prices @ perturbed_demands) * (1 - 1 / best_value) < 1
        ):
            break
        for _ in sizes:
            values = candidates @ basis_inv.sum(axis=0)
            if values.max() <= 1 + _TOLERANCE:
                break
            entering = candidates[values.argmax()]
            direction = basis_inv @ entering
            eligible_rows = np.flatnonzero(direction > 1e-7)
            leaving = eligible_rows[
                (
                    (basis_inv @ perturbed_demands)[eligible_rows]
                    / direction[eligible_rows]
                ).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            basis_inv[leaving], basis[leaving] = pivot_row, entering
    remaining = demands.astype(np.int64)
    for configuration, lp_count in zip(basis, basis_inv @ perturbed_demands):
        used = configuration > 0
        if (
            num_sequences := int(
                min(lp_count + 1e-3, (remaining[used] // configuration[used]).min())
            )
        ) > 0:
            remaining -= num_sequences * configuration
            yield configuration, num_sequences


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the knapsack pricing problem: for each size, return the highest-priced configuration containing it."""
    # Break price ties in favour of the fuller configuration.
    prices = prices + _TOLERANCE * sizes / capacity
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size_index, (size, price) in enumerate(zip(sizes, prices)):
        for _ in range(capacity // size):
            candidate_value = best_value[:-size] + price
            improved = np.flatnonzero(candidate_value > best_value[size:])
            best_value[improved + size], last_item[improved + size] = (
                candidate_value[improved],
                size_index,
            )
    configurations = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_capacity] >= 0)):
        added_items = last_item[free_capacity[unfilled]]
        configurations[unfilled, added_items] += 1
        free_capacity[unfilled] -= sizes[added_items]
    return configurations


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.runs: list[PlacementRun] = []
        self._counts, self._capacity = counts, capacity
        self._left = dict(counts)
        self._shelves: list[_SequenceGroup] = []
        self._sequences = 0

    def substitute(
        self, slots: list[deque[tuple[int, int]]], num_sequences: int
    ) -> None:
        """Open new sequences and fill each of their ``slots`` with actual lengths from that slot's size group."""
        seq_groups = [self._new_shelf(num_sequences)]
        for size_group in slots:
            pending, seq_groups = seq_groups, []
            while pending:
                length, count = size_group.popleft()
                filled, remainder = self._put(pending.pop(), length, count, copies=1)
                seq_groups.append(filled)
                if remainder.sequences:
                    pending.append(remainder)
                if count > filled.sequences:
                    size_group.appendleft((length, count - filled.sequences))
        self._keep_open(*seq_groups)

    def best_fit(self, length: int) -> None:
        """Assign each unplaced piece of this length to the fullest sequence with enough free capacity."""
        while count := self._left[length]:
            best_index = bisect_left(self._shelves, (length,))
            if best_index < len(self._shelves):
                seq_group = self._shelves.pop(best_index)
            else:
                seq_group = self._new_shelf(max(count // (self._capacity // length), 1))
            self._keep_open(
                *self._put(
                    seq_group,
                    length,
                    count,
                    copies=min(seq_group.free // length, count),
                )
            )

    def _put(
        self, seq_group: _SequenceGroup, length: int, count: int, copies: int
    ) -> tuple[_SequenceGroup, _SequenceGroup]:
        """Place up to ``count`` pieces in a sequence group. Return the subgroup that received them and the remainder."""
        num_sequences = min(seq_group.sequences, count // copies)
        rank = self._counts[length] - self._left[length]
        offset = self._capacity - seq_group.free
        self.runs.append(
            PlacementRun(
                length,
                rank,
                num_sequences * copies,
                seq_group.first_sequence,
                copies,
                offset,
            )
        )
        self._left[length] -= num_sequences * copies
        return (
            _SequenceGroup(
                seq_group.free - copies * length,
                seq_group.first_sequence,
                num_sequences,
            ),
            _SequenceGroup(
                seq_group.free,
                seq_group.first_sequence + num_sequences,
                seq_group.sequences - num_sequences,
            ),
        )

    def _new_shelf(self, num_sequences: int) -> _SequenceGroup:
        self._sequences += num_sequences
        return _SequenceGroup(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _keep_open(self, *seq_groups: _SequenceGroup) -> None:
        for seq_group in seq_groups:
            if seq_group.free and seq_group.sequences:
                insort(self._shelves, seq_group)
