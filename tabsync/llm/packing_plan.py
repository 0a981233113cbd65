"""Plan the bin packing of pieces into sequences. Only the length histogram is needed, regardless of corpus size.

The configuration linear program (Gilmore and Gomory, 1961) chooses how often to use each way of filling a sequence
so that the demand for every length is met with as few sequences as possible. It is solved over size classes of
similar lengths by multiplicative weights (Plotkin, Shmoys and Tardos, 1995), and the fractional solution is rounded
to whole sequences of actual lengths.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np

SIZE_CLASSES = 128
# Per-step limits: the fraction of a size class's demand that is covered, and the fraction by which its price drops.
_COVERAGE_PER_STEP = 0.04
_DISCOUNT_PER_STEP = 0.1
# How much shorter than the best fit a piece may be, as a fraction of capacity, if it lets rounding fill a sequence exactly.
_TOLERANCE = 0.02

type Pattern = tuple[int, ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, size_classes: int = SIZE_CLASSES
) -> Counter[Pattern]:
    """Return the number of sequences for each pattern of lengths, covering exactly the pieces in ``histogram``."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every length must be between 1 and {capacity}")
    class_width = math.ceil(capacity / size_classes)
    demand = np.zeros(capacity // class_width + 1)
    for length, count in histogram.items():
        demand[min(math.ceil(length / class_width), len(demand) - 1)] += count
    usage = solve_configuration_lp(demand)
    usage_in_tokens = {
        tuple(size * class_width for size in sizes): num_bins
        for sizes, num_bins in usage.items()
    }
    return _round_lp_solution(usage_in_tokens, histogram, capacity)


def solve_configuration_lp(demand: np.ndarray) -> dict[Pattern, float]:
    """Return fractional bin counts per configuration that cover ``demand[size]`` for every size.

    The bin capacity is the largest size, and initial prices are proportional to size. Each step adds a small amount
    of the highest-priced configuration and discounts its sizes, so later steps favor under-covered sizes.
    """
    prices = np.where(demand > 0, np.arange(len(demand), dtype=float), 0)
    coverage = np.zeros(len(demand))
    usage = defaultdict(float)
    while prices.any():
        configuration = find_max_price_configuration(prices)
        sizes, counts = np.unique(configuration, return_counts=True)
        demand_fractions = counts / demand[sizes]
        step_size = _COVERAGE_PER_STEP / demand_fractions.max()
        usage[configuration] += step_size
        coverage[sizes] += step_size * demand_fractions
        prices[sizes] *= (
            1 - _DISCOUNT_PER_STEP * demand_fractions / demand_fractions.max()
        ) * (coverage[sizes] < 1)
    return usage


def find_max_price_configuration(prices: np.ndarray) -> Pattern:
    """Solve the unbounded knapsack problem: return the sizes, largest first, that maximize one bin's total price."""
    best_price = np.zeros(len(prices))
    last_size = [0] * len(prices)
    for capacity in range(1, len(prices)):
        totals = prices[capacity:0:-1] + best_price[:capacity]
        remainder = totals.argmax()
        best_price[capacity], last_size[capacity] = totals[remainder], capacity - int(
            remainder
        )
    sizes, capacity = [], len(prices) - 1
    while capacity:
        sizes.append(last_size[capacity])
        capacity -= sizes[-1]
    return tuple(sorted((size for size in sizes if prices[size]), reverse=True))


def _round_lp_solution(
    usage: Mapping[Pattern, float], histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Round the bin counts, carrying each remainder to the next configuration, and fill the slots with actual lengths.

    Configurations with the longest pieces go first, since those pieces are the hardest to combine. Pieces left
    over after rounding are packed into sequences with no predefined slots.
    """
    pool = _PiecePool(histogram, _TOLERANCE * capacity)
    plan = Counter()
    pending_bins = 0.5
    for slots, num_bins in [
        *sorted(usage.items(), reverse=True),
        ((), sum(histogram.values())),
    ]:
        pending_bins += num_bins
        while pending_bins >= 1 and pool.lengths:
            pattern, num_filled = pool.fill(slots, capacity, int(pending_bins))
            plan[pattern] += num_filled
            pending_bins -= num_filled
    return plan


class _PiecePool:
    """Tracks the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int], tolerance: float) -> None:
        self._leeway = tolerance
        self._counts = +Counter(histogram)
        self.lengths = sorted(self._counts)

    def fill(
        self, slots: Pattern, capacity: int, max_sequences: int
    ) -> tuple[Pattern, int]:
        """Take the pieces for up to ``max_sequences`` identical sequences and return their pattern and count.

        Each slot takes the best fit for its size plus any space left by earlier slots; trailing space is also filled
        by best fit. Near the end, a slightly shorter piece is preferred if one more piece then fills the sequence exactly.
        """
        pattern, used, slot_end = [], 0, 0
        for next_slot_number, slot in enumerate(slots[:-1], start=2):
            slot_end += slot
            if length := self._take_best_fit(
                slot_end - used,
                capacity - used if next_slot_number == len(slots) else 0,
            ):
                pattern.append(length)
                used += length
        while length := self._take_best_fit(capacity - used, capacity - used):
            pattern.append(length)
            used += length
        pattern_counts = Counter(pattern)
        repeats = min(
            max_sequences - 1,
            *(
                self._counts[length] // count
                for length, count in pattern_counts.items()
            ),
        )
        for length, count in pattern_counts.items():
            self._remove(length, repeats * count)
        return tuple(sorted(pattern, reverse=True)), repeats + 1

    def _take_best_fit(self, max_length: int, space_to_fill: int) -> int:
        num_fitting = bisect_right(self.lengths, max_length)
        if not num_fitting:
            return 0
        best_fit = self.lengths[num_fitting - 1]
        candidates = reversed(
            self.lengths[
                bisect_left(self.lengths, best_fit - self._leeway) : num_fitting
            ]
        )
        length = next(
            (
                candidate
                for candidate in candidates
                if self._closes(candidate, space_to_fill - candidate)
            ),
            best_fit,
        )
        self._remove(length, 1)
        return length

    def _closes(self, length: int, remainder: int) -> bool:
        return remainder == 0 or self._counts[remainder] > (remainder == length)

    def _remove(self, length: int, count: int) -> None:
        self._counts[length] -= count
        if count and not self._counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
