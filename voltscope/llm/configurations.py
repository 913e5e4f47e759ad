"""Plan sequence packing from a length histogram, as a cutting stock problem.

A configuration is a combination of lengths that fits in one sequence. The linear program (LP)
minimizes the number of sequences needed to cover the histogram, allowing fractional counts. It
needs only the histogram, which has at most ``capacity`` entries regardless of corpus size.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# (length, piece count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
Histogram = Mapping[int, int]

PRICING_ROUNDS = 90
# Burn-in rounds only update the dual prices; their configurations are excluded from the solution.
BURN_IN_ROUNDS = 20
# Relative price decrease per update, in the first and last rounds.
INITIAL_STEP_SIZE = 0.05
FINAL_STEP_SIZE = 0.01
# Each rounding pass assigns about this fraction of each length's pieces; the rest is re-solved.
ROUNDING_FRACTION = 0.6
MAX_ROUNDINGS = 10
# Stop once the relative gap to the lower bound is within this tolerance.
OPTIMALITY_TOLERANCE = 3e-4


class Relaxation(NamedTuple):
    """Fractional sequence counts per configuration, dual prices and a lower bound on the total."""

    amounts: dict[Configuration, float]
    prices: list[float]
    lower_bound: int


def plan_sequences(histogram: Histogram, capacity: int) -> Counter[Configuration]:
    """Return the sequence count per configuration, with exactly one slot for every piece.

    Uses iterative rounding: part of the LP solution is rounded to integer counts, and the LP is
    re-solved for the remaining pieces to correct its errors. After each pass, best-fit decreasing
    completes a candidate plan. The candidate with the fewest sequences is returned.
    """
    fixed_plan: Counter[Configuration] = Counter()
    remaining = +Counter(histogram)
    prices = None
    best_plan = Counter()
    for _ in range(MAX_ROUNDINGS):
        if not remaining:
            break
        amounts, prices, lower_bound = solve_relaxation(remaining, capacity, prices)
        total_bound = fixed_plan.total() + lower_bound
        rounded = _round_solution(amounts, remaining)
        fixed_plan += rounded
        remaining -= plan_to_histogram(rounded)
        candidate_plan = best_fit_decreasing(remaining, capacity, fixed_plan)
        if not best_plan or candidate_plan.total() <= best_plan.total():
            best_plan = candidate_plan
        if (
            not rounded
            or best_plan.total() - total_bound <= OPTIMALITY_TOLERANCE * total_bound
        ):
            break
    return best_plan


def solve_relaxation(
    histogram: Histogram, capacity: int, initial_prices: Sequence[float] | None = None
) -> Relaxation:
    """Solve the LP relaxation approximately using multiplicative weights.

    Each length has a dual price, initialized from ``initial_prices`` or to the length itself. Each
    round finds the highest-priced configuration containing each length and adds a small amount of
    those that are near-optimal. A length's price decays exponentially with the fraction covered,
    which prioritizes under-covered lengths.
    """
    initial_prices = initial_prices or range(capacity + 1)
    prices = [
        float(price) * (length in histogram)
        for length, price in enumerate(initial_prices)
    ]
    amounts: dict[Configuration, float] = defaultdict(float)
    lower_bound = sum(length * n for length, n in histogram.items()) / capacity
    for iteration, step_size in enumerate(
        np.geomspace(INITIAL_STEP_SIZE, FINAL_STEP_SIZE, PRICING_ROUNDS).tolist()
    ):
        values, best_configs = solve_knapsack(np.array(prices))
        lower_bound = max(
            lower_bound, _cost(histogram.items(), prices) / values[capacity]
        )
        price_threshold = (1 - step_size) * values[capacity]
        for required_length in sorted(histogram, reverse=True):
            residual_config = best_configs[capacity - required_length]
            if (
                prices[required_length] + _cost(residual_config, prices)
                < price_threshold
            ):
                continue
            config = _add_pieces(residual_config, required_length, 1)
            amount = step_size * min(histogram[length] / n for length, n in config)
            for length, n in config:
                prices[length] *= math.exp(-amount * n / histogram[length])
            if iteration >= BURN_IN_ROUNDS:
                amounts[config] += amount
    scale = _cost(histogram.items(), prices) / _cost(
        plan_to_histogram(amounts).items(), prices
    )
    max_price = max(prices)
    return Relaxation(
        {config: amount * scale for config, amount in amounts.items()},
        [price / max_price for price in prices],
        math.ceil(lower_bound * (1 - 1e-12)),
    )


def solve_knapsack(prices: np.ndarray) -> tuple[list[float], list[Configuration]]:
    """Solve the unbounded knapsack problem by dynamic programming.

    Returns the maximum total price and its configuration for each capacity.
    """
    values, best_configs = np.zeros(len(prices)), [()]
    for capacity in range(1, len(prices)):
        candidates = prices[capacity:0:-1] + values[:capacity]
        residual = int(candidates.argmax())
        values[capacity] = candidates[residual]
        is_piece = prices[capacity - residual] > 0
        best_configs.append(
            _add_pieces(best_configs[residual], capacity - residual, 1)
            if is_piece
            else best_configs[residual]
        )
    return values.tolist(), best_configs


def best_fit_decreasing(
    histogram: Histogram, capacity: int, initial_plan: Mapping[Configuration, int]
) -> Counter[Configuration]:
    """Add pieces to ``initial_plan``, longest first, each where it leaves the least free space."""
    groups = sorted(
        (capacity - _tokens(config), config, n) for config, n in initial_plan.items()
    )
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(groups, (length,))
            is_new = best_index == len(groups)
            free_space, config, n_available = (
                (capacity, (), remaining) if is_new else groups.pop(best_index)
            )
            n_pieces = min(free_space // length, remaining)
            n_used = min(n_available, remaining // n_pieces)
            insort(
                groups,
                (
                    free_space - n_pieces * length,
                    _add_pieces(config, length, n_pieces),
                    n_used,
                ),
            )
            if n_used < n_available and not is_new:
                insort(groups, (free_space, config, n_available - n_used))
            remaining -= n_used * n_pieces
    plan: Counter[Configuration] = Counter()
    for _, config, n in groups:
        plan[config] += n
    return plan


def plan_to_histogram(plan: Mapping[Configuration, float]) -> Counter[int]:
    """Return the length histogram of the pieces that a plan covers."""
    histogram: Counter[int] = Counter()
    for config, n_sequences in plan.items():
        for length, n in config:
            histogram[length] += n * n_sequences
    return histogram


def _round_solution(
    amounts: Mapping[Configuration, float], histogram: Histogram
) -> Counter[Configuration]:
    """Round part of the LP solution to integer sequence counts.

    Remainders carry over between configurations with the same longest piece.
    """
    plan: Counter[Configuration] = Counter()
    quotas = {
        length: math.ceil(ROUNDING_FRACTION * n) for length, n in histogram.items()
    }
    carry: dict[int, float] = defaultdict(float)
    for config in sorted(amounts, key=lambda c: (len(c), -_tokens(c), -amounts[c])):
        max_length = config[0][0]
        carry[max_length] += ROUNDING_FRACTION * amounts[config]
        n_sequences = min(
            round(carry[max_length]), *(quotas[length] // n for length, n in config)
        )
        if n_sequences > 0:
            plan[config] = n_sequences
            carry[max_length] -= n_sequences
            for length, n in config:
                quotas[length] -= n * n_sequences
    return plan


def _add_pieces(config: Configuration, length: int, n: int) -> Configuration:
    counts = dict(config)
    counts[length] = counts.get(length, 0) + n
    return tuple(sorted(counts.items(), reverse=True))


def _cost(length_counts: Iterable[tuple[int, float]], prices: Sequence[float]) -> float:
    return sum(prices[length] * n for length, n in length_counts)


def _tokens(config: Configuration) -> int:
    return sum(length * n for length, n in config)
