"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), from a histogram.

Sequences with the same content are represented as one *run*, so the running time and the size of
the plan depend on the capacity and not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# Column generation stops once the solution is provably this close to the optimum.
_OPTIMALITY_GAP = 1e-4
# Guards against cycling. Stopping early still gives a valid packing, only a less dense one.
_PIVOTS_PER_SIZE = 100

LengthQueue = deque[tuple[int, int]]


class Run(NamedTuple):
    """``count`` sequences, each of which holds the ``(length, copies)`` of ``content`` in order."""

    count: int
    content: tuple[tuple[int, int], ...]

    def adding(self, count: int, length: int, copies: int = 1) -> "Run":
        return Run(count, (*self.content, (length, copies)))


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    n_groups: int = 256,
    small_share: float = 0.3,
) -> list[Run]:
    """Pack ``histogram[length]`` pieces of each length into a near-minimal number of sequences.

    Pieces above ``small_share`` of the capacity are sorted and split into ``n_groups`` groups of
    equal count, each rounded up to its longest piece. A linear program chooses configurations of the
    rounded sizes, and each group's slots are then filled with its actual lengths. Small pieces, and
    large ones left over from fractional configurations, are packed by best-fit decreasing.
    """
    large_pieces = {
        n: count
        for n, count in histogram.items()
        if small_share * capacity < n < capacity
    }
    groups = build_linear_groups(large_pieces, n_groups)
    queues, runs = list(groups.values()), []
    if groups:
        demand = np.array([sum(count for _, count in queue) for queue in queues])
        configurations, amounts = solve_configurations(
            np.array(list(groups)), demand, capacity
        )
        for copies, amount in zip(configurations, amounts):
            is_used = copies > 0
            n_sequences = int(
                (demand[is_used] // copies[is_used]).min(
                    initial=int(amount + _TOLERANCE)
                )
            )
            if n_sequences > 0:
                demand -= n_sequences * copies
                runs += _assign_actual_lengths(n_sequences, copies, queues)

    remaining = Counter(
        {n: count for n, count in histogram.items() if n not in large_pieces}
    )
    for length, count in (entry for queue in queues for entry in queue):
        remaining[length] += count
    return best_fit_decreasing(runs, remaining, capacity)


def build_linear_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, LengthQueue]:
    """Map each rounded size to the ``(length, count)`` entries that are rounded up to it."""
    remaining = deque(sorted(histogram.items(), reverse=True))
    group_size = -(-sum(histogram.values()) // n_groups)
    groups = defaultdict(deque)
    while remaining:
        groups[remaining[0][0]].extend(_take_pieces(remaining, group_size))
    return groups


def _take_pieces(queue: LengthQueue, n_needed: int) -> Iterator[tuple[int, int]]:
    while n_needed and queue:
        length, count = queue.popleft()
        n_taken = min(count, n_needed)
        if n_taken < count:
            queue.appendleft((length, count - n_taken))
        n_needed -= n_taken
        yield length, n_taken


def _assign_actual_lengths(
    count: int, copies: np.ndarray, queues: list[LengthQueue]
) -> list[Run]:
    runs = [Run(count, ())]
    for group in np.repeat(np.arange(len(copies)), copies):
        runs = [
            run.adding(n, length)
            for run in runs
            for length, n in _take_pieces(queues[group], run.count)
        ]
    return runs


def solve_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (copies of each size) and minimal fractional amounts that meet ``demand``.

    Uses the simplex method with knapsack-based column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / basis.diagonal())
    amounts = demand / basis.diagonal()
    candidates = np.zeros((1, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        values = candidates @ dual_prices
        if values.max() <= 1 + _OPTIMALITY_GAP:
            candidates = _solve_knapsack(sizes, dual_prices, capacity)
            values = candidates @ dual_prices
            if values.max() <= 1 + _OPTIMALITY_GAP:
                break
        entering = candidates[values.argmax()]
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(amounts[eligible_rows] / direction[eligible_rows])
        ]
        amount = amounts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        amounts = np.maximum(amounts - amount * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        basis[leaving], amounts[leaving], basis_inverse[leaving] = (
            entering,
            amount,
            pivot_row,
        )
    return basis, amounts


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return, for each size, the highest-value configuration that contains it."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > 0):
        weight, gain = sizes[item], prices[item]
        while weight <= capacity:
            new_value = best_value[:-weight] + gain
            improved = np.flatnonzero(new_value > best_value[weight:] + _TOLERANCE)
            best_value[improved + weight], last_item[improved + weight] = (
                new_value[improved],
                item,
            )
            weight, gain = 2 * weight, 2 * gain
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfinished := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfinished]]
        configurations[unfinished, items] += 1
        free_space[unfinished] -= sizes[items]
    return configurations


def best_fit_decreasing(
    runs: list[Run], histogram: Mapping[int, int], capacity: int
) -> list[Run]:
    """Put each piece, longest first, into the fullest sequence that has room, or into a new one."""

    def get_free_space(run: Run) -> int:
        return capacity - sum(length * copies for length, copies in run.content)

    by_free_space = sorted((get_free_space(run), run) for run in runs)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(by_free_space, (length,))
            free_space, run = (
                by_free_space.pop(index)
                if index < len(by_free_space)
                else (capacity, Run(count, ()))
            )
            copies = min(free_space // length, count)
            n_filled = min(run.count, count // copies)
            insort(
                by_free_space,
                (free_space - copies * length, run.adding(n_filled, length, copies)),
            )
            if run.content and n_filled < run.count:
                insort(
                    by_free_space, (free_space, Run(run.count - n_filled, run.content))
                )
            count -= n_filled * copies
    return [run for _, run in by_free_space]
