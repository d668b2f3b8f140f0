"""Good-Turing discounting and the probability mass it reserves for unseen words."""

from __future__ import annotations

from collections import Counter

import numpy as np

# Exclusive bound: counts at or above this value are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 6


def good_turing_discounts(frequencies: Counter[int]) -> list[float]:
    """Return the discount factor for each count from 0 to :data:`MAX_DISCOUNTED_COUNT`.

    ``frequencies[r]`` is the number of n-grams seen r times. If the corpus is too small to give a
    factor between 0 and 1, the count is not discounted.
    """
    discounts = [1.0] * (MAX_DISCOUNTED_COUNT + 1)
    correction = (
        MAX_DISCOUNTED_COUNT * frequencies[MAX_DISCOUNTED_COUNT] / frequencies[1]
        if frequencies[1]
        else 1
    )
    for count in range(1, MAX_DISCOUNTED_COUNT):
        if frequencies[count] and correction < 1:
            factor = (
                (count + 1) * frequencies[count + 1] / (count * frequencies[count])
                - correction
            ) / (1 - correction)
            discounts[count] = factor if 0 < factor < 1 else 1.0
    return discounts


def apply_discounts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    """Multiply each count by its discount factor."""
    return counts * np.array(discounts)[np.minimum(counts, MAX_DISCOUNTED_COUNT)]


def normalise(
    totals: np.ndarray, discounted_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and unseen-word probability, given the count mass removed by discounting."""
    pseudocount = discounted_mass == 0
    return totals + pseudocount, (discounted_mass + pseudocount) / (
        totals + pseudocount
    )
