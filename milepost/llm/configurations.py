"""Solve the bin-packing configuration LP over a histogram of piece lengths.

A configuration is a multiset of lengths that fits in one sequence. The LP minimizes the number of
sequences, as fractional amounts of configurations, needed to cover the count of every length
(Gilmore and Gomory, 1961). It is solved with multiplicative weights (Garg and Koenemann, 2007):
each length has a price, a knapsack solver finds the highest-priced configuration, a small amount
of it is added to the solution, and the prices of its lengths are reduced. Runtime depends on the
capacity, not on the number of pieces.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Configuration = tuple[int, ...]

# Each sweep covers another 1 / NUM_SWEEPS share of the count of every length.
NUM_SWEEPS = 12
# Fractional decay of a length's price per share covered. The LP is solved once per rate,
# warm-started from the prices of the previous run.
LEARNING_RATES = (0.04, 0.02, 0.01, 0.005, 0.0025)
# Exclude a length once its coverage exceeds this multiple of its count, to bound the iterations.
MAX_COVERAGE = 4
# Initial prices are length ** convexity. An exponent just above 1 reserves short pieces for filling
# gaps, which matters more for the few pieces left over after rounding.
CONVEXITY = 1.002
LEFTOVER_CONVEXITY = 1.05
# Relative optimality gap allowed when searching for the highest-priced configuration.
TOLERANCE = 0.0004


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return the number of sequences per configuration that exactly covers ``histogram``."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must be from 1 to {capacity}")
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = []
    for amounts in solve_relaxation(histogram, capacity):
        plans.append(round_solution(amounts, histogram, capacity))
        if plans[-1].total() == lower_bound:
            break
    return min(plans, key=Counter.total)


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Counter[Configuration]]:
    """Yield one fractional solution per learning rate, each covering every length."""
    prices = _initial_prices(histogram, capacity, CONVEXITY)
    return (
        _run_multiplicative_weights(histogram, capacity, prices, rate)
        for rate in LEARNING_RATES
    )


def _run_multiplicative_weights(
    histogram: Mapping[int, int], capacity: int, prices: np.ndarray, rate: float
) -> Counter[Configuration]:
    """Run multiplicative weights at one learning rate, updating ``prices`` in place."""
    knapsack = Knapsack(prices.copy())
    coverage = dict.fromkeys(histogram, 0.0)
    amounts: Counter[Configuration] = Counter()
    for sweep in range(1, NUM_SWEEPS + 1):
        for length in sorted(histogram, reverse=True):
            while (deficit := sweep - coverage[length]) > 1e-9:
                pieces = Counter([length, *knapsack.fill(capacity - length)])
                shares = {
                    piece: n * NUM_SWEEPS / histogram[piece]
                    for piece, n in pieces.items()
                }
                amount = min(deficit / shares[length], 1 / max(shares.values()))
                amounts[_to_configuration(pieces)] += amount
                for piece, share in shares.items():
                    coverage[piece] += amount * share
                    knapsack.discount(piece, math.exp(-rate * amount * share))
                    if coverage[piece] > MAX_COVERAGE * NUM_SWEEPS:
                        knapsack.withdraw(piece)
    prices[list(coverage)] *= np.exp(-rate * np.array(list(coverage.values())))
    return amounts


def round_solution(
    amounts: Mapping[Configuration, float], histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Round the amounts down, then pack leftover pieces, longest first, with the knapsack solver."""
    remaining = dict(histogram)
    plan: Counter[Configuration] = Counter()

    def add_sequences(pieces: Counter[int], max_count: float) -> None:
        count = int(
            min(max_count, *(remaining[piece] // n for piece, n in pieces.items()))
        )
        plan[_to_configuration(pieces)] += count
        for piece, n in pieces.items():
            remaining[piece] -= count * n

    for configuration in sorted(amounts, reverse=True):
        add_sequences(Counter(configuration), amounts[configuration] + 1e-6)

    knapsack = Knapsack(_initial_prices(remaining, capacity, LEFTOVER_CONVEXITY))
    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            pieces, free_capacity, candidates = Counter(), capacity, [length]
            while candidates:
                piece = max(candidates)
                pieces[piece] += 1
                free_capacity -= piece
                remaining[piece] -= 1
                if not remaining[piece]:
                    knapsack.withdraw(piece)
                candidates = knapsack.fill(free_capacity)
            plan[_to_configuration(pieces)] += 1
            add_sequences(pieces, math.inf)
            for piece in pieces:
                if not remaining[piece]:
                    knapsack.withdraw(piece)
    return +plan


class Knapsack:
    """Dynamic-programming solver for the unbounded knapsack problem with non-increasing prices.

    ``_best[capacity]`` is the maximum total price that fits in ``capacity``. After a price drops,
    the entries remain valid upper bounds, so only those along a solution path are recomputed,
    until the solution's value is within ``TOLERANCE`` of the bound.
    """

    def __init__(self, prices: np.ndarray):
        self._prices = prices
        self._best = np.zeros(len(prices))
        self._tabulate(len(prices) - 1)

    def discount(self, length: int, factor: float) -> None:
        self._prices[length] *= factor

    def withdraw(self, length: int) -> None:
        self._prices[length] = -np.inf

    def fill(self, capacity: int) -> list[int]:
        """Return the lengths with the highest total price that fit in ``capacity``."""
        while True:
            for _ in range(1 + capacity // 32):
                pieces, remaining = [], capacity
                while piece := self._step(remaining):
                    pieces.append(piece)
                    remaining -= piece
                if sum(self._prices[p] for p in pieces) >= self._best[capacity] * (
                    1 - TOLERANCE
                ):
                    return pieces
            self._tabulate(capacity)

    def _tabulate(self, max_capacity: int) -> None:
        for capacity in range(1, max_capacity + 1):
            self._step(capacity)

    def _step(self, capacity: int) -> int:
        """Recompute one table entry from the smaller ones. Return the chosen length, or 0."""
        if not capacity:
            return 0
        values = self._prices[capacity:0:-1] + self._best[:capacity]
        remaining = int(values.argmax())
        self._best[capacity] = max(values[remaining], 0.0)
        return capacity - remaining if values[remaining] > 0 else 0


def _initial_prices(
    histogram: Mapping[int, int], capacity: int, convexity: float
) -> np.ndarray:
    prices = np.full(capacity + 1, -np.inf)
    lengths = [length for length, count in histogram.items() if count]
    prices[lengths] = np.power(lengths, convexity)
    return prices


def _to_configuration(pieces: Counter[int]) -> Configuration:
    return tuple(sorted(pieces.elements(), reverse=True))
