"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

Sequences with the same layout are handled as one span, so the running time and plan size depend on the
sequence capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Stop column generation once the sequence count is within this relative gap of the lower bound.
_OPTIMALITY_GAP = 1e-4
# Nearly all of the improvement comes from the first few pricing rounds.
_MAX_PRICING_ROUNDS = 30


class PlacementRun(NamedTuple):
    """Placement of the pieces of one `length` with ranks in [`first_rank`, `end_rank`).

    Starting at `first_sequence`, each sequence holds `per_sequence` pieces, stored contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceSpan(NamedTuple):
    """`size` consecutive sequences with the same remaining capacity, `room`."""

    room: int
    first: int
    size: int

    def split(self, size: int) -> tuple[_SequenceSpan, _SequenceSpan]:
        return self._replace(size=size), _SequenceSpan(
            self.room, self.first + size, self.size - size
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[PlacementRun]:
    """Assign `histogram[length]` pieces of each length to sequences of size `capacity`, numbered from 0.

    Pieces longer than `small_fraction` of the capacity are sorted into `num_groups` groups of equal cardinality
    and rounded up to their group's maximum length. A linear programme chooses how to combine the rounded sizes,
    and the actual pieces are substituted into the resulting slots. Small pieces, and large ones left over from
    rounding down the fractional solution, are then placed using best-fit decreasing.
    """
    plan = _PackingPlan(capacity)
    large_histogram = {
        length: count
        for length, count in histogram.items()
        if length > small_fraction * capacity
    }
    members = _round_up_lengths(large_histogram, num_groups)
    sizes = np.array(list(members), np.int64)
    demands = np.array(
        [sum(count for _, count in queue) for queue in members.values()], float
    )
    for configuration, num_sequences in _solve_cutting_stock(sizes, demands, capacity):
        spans = [plan.open(num_sequences)]
        for size in np.repeat(sizes, configuration).tolist():
            spans = [
                subspan
                for span in spans
                for subspan in plan.substitute(span, members[size])
            ]
        plan.keep_open(*spans)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.runs


class _PackingPlan:
    """The placement runs so far, and the open spans in ascending order of remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.runs: list[PlacementRun] = []
        self.placed: Counter[int] = Counter()
        self._capacity = capacity
        self._sequences = 0
        self._spans: list[_SequenceSpan] = []

    def open(self, size: int) -> _SequenceSpan:
        self._sequences += size
        return _SequenceSpan(self._capacity, self._sequences - size, size)

    def keep_open(self, *spans: _SequenceSpan) -> None:
        for span in spans:
            if span.size and span.room:
                insort(self._spans, span)

    def substitute(
        self, span: _SequenceSpan, members: deque[tuple[int, int]]
    ) -> list[_SequenceSpan]:
        """Assign one piece from a group to each sequence, splitting the span where the piece length changes."""
        subspans = []
        while span.size and members:
            length, count = members.popleft()
            if count > span.size:
                members.appendleft((length, count - span.size))
            target_span, span = span.split(min(count, span.size))
            subspans.append(self._put(target_span, length, 1))
        return [*subspans, span] if span.size else subspans

    def best_fit(self, length: int, count: int) -> None:
        """Place pieces by best fit. Batching is safe: the best sequence stays best until no further piece fits."""
        while count:
            index = bisect_left(self._spans, (length,))
            free_space = (
                self._spans[index].room if index < len(self._spans) else self._capacity
            )
            per_sequence = min(free_space // length, count)
            span = (
                self._spans.pop(index)
                if index < len(self._spans)
                else self.open(count // per_sequence)
            )
            target_span, remaining_span = span.split(
                min(span.size, count // per_sequence)
            )
            self.keep_open(self._put(target_span, length, per_sequence), remaining_span)
            count -= target_span.size * per_sequence

    def _put(
        self, span: _SequenceSpan, length: int, per_sequence: int
    ) -> _SequenceSpan:
        first_rank = self.placed[length]
        self.placed[length] += span.size * per_sequence
        self.runs.append(
            PlacementRun(
                length,
                first_rank,
                self.placed[length],
                span.first,
                per_sequence,
                self._capacity - span.room,
            )
        )
        return span._replace(room=span.room - per_sequence * length)


def _round_up_lengths(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size, in descending order, to the (length, count) pairs it represents."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    members: dict[int, deque[tuple[int, int]]] = {}
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        if num_assigned := min(count, free_slots):
            members[size].append((length, num_assigned))
        if count > num_assigned:
            size, members[length] = length, deque([(length, count - num_assigned)])
        free_slots = (free_slots - count) % cardinality
    return members


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (configuration, sequence count) pairs, where a configuration holds a count for each of `sizes`.

    Minimises the number of sequences by column generation (Gilmore and Gomory, 1961). Every iterate is feasible.
    """
    if not len(sizes):
        return []
    # Greedy initial basis: fill a sequence largest size first, and repeat it until one of its sizes is exhausted.
    basis = _SimplexBasis(demands)
    available = list(range(len(sizes)))
    while available:
        configuration, free_space = np.zeros(len(sizes)), capacity
        for index in available:
            configuration[index], free_space = divmod(free_space, sizes[index])
        available.remove(basis.take_in(configuration))

    lower_bound = sizes @ demands / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, basis.prices, capacity)
        lower_bound = max(
            lower_bound, basis.amounts.sum() / max(1, (candidates @ basis.prices).max())
        )
        if basis.amounts.sum() - lower_bound <= max(0.5, _OPTIMALITY_GAP * lower_bound):
            break
        for _ in range(len(sizes)):
            values = np.einsum("ij,j->i", candidates, basis.prices)
            if values.max() <= 1 + _TOLERANCE:
                break
            basis.take_in(candidates[values.argmax()])
    counts = np.floor(basis.amounts + _TOLERANCE).astype(np.int64).tolist()
    return [
        (configuration, count)
        for configuration, count in zip(basis.configurations, counts, strict=True)
        if count
    ]


class _SimplexBasis:
    """The basic `configurations` (one per size), the `amounts` that meet the demands, and each size's dual price."""

    def __init__(self, demands: np.ndarray) -> None:
        self.configurations = np.eye(len(demands), dtype=np.int64)
        self.amounts = demands
        self.prices = np.ones(len(demands))
        self._inverse = np.eye(len(demands))

    def take_in(self, configuration: np.ndarray) -> int:
        """Pivot `configuration` into the basis and return the index of the leaving configuration."""
        nonzero = np.flatnonzero(configuration)
        direction = self._inverse[:, nonzero] @ configuration[nonzero]
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            (self.amounts[candidates] / direction[candidates]).argmin()
        ]
        pivot_row = self._inverse[leaving] / direction[leaving]
        step = self.amounts[leaving] / direction[leaving]
        changed = np.flatnonzero(np.abs(direction) > _TOLERANCE**2)
        self._inverse[changed] -= np.outer(direction[changed], pivot_row)
        self.amounts = (self.amounts - step * direction).clip(min=0)
        self.prices -= (direction.sum() - 1) * pivot_row
        self.configurations[leaving], self._inverse[leaving], self.amounts[leaving] = (
            configuration,
            pivot_row,
            step,
        )
        return leaving


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-priced configuration containing each size, solving an unbounded knapsack per capacity."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for free_space in range(sizes.min(), capacity - sizes.min() + 1):
        feasible = np.flatnonzero(sizes <= free_space)
        values = prices[feasible] + best_value[free_space - sizes[feasible]]
        if values.max() > 0:
            best_value[free_space], last_added[free_space] = (
                values.max(),
                feasible[values.argmax()],
            )
    configurations = np.eye(len(sizes))
    remaining_capacity = capacity - sizes
    while len(unfinished := np.flatnonzero(last_added[remaining_capacity] >= 0)):
        added = last_added[remaining_capacity[unfinished]]
        configurations[unfinished, added] += 1
        remaining_capacity[unfinished] -= sizes[added]
    return configurations
