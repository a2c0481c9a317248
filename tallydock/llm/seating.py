"""Sample the number of tables serving each dish in a Pitman-Yor Chinese restaurant process.

With discount d and strength s, a restaurant that seats the c customers of each dish at t tables, T in total, has
weight ``d^T * Gamma(s/d + T) * product(S(c, t) * parent(dish)^t)``. S denotes the generalised Stirling numbers, which
sum over partitions of the customers (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).

The Gamma function is an integral over ``x^T``. Conditioned on a sample of this auxiliary variable x (see
``Prior.appetites``), the dishes are independent, so a Gibbs sweep can resample them all in parallel across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

MAX_EXACT_CUSTOMERS = 512

_WEIGHTS_PER_STEP = 1 << 20
_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must be between 0 and 1, and the strength positive"
            )

    def appetites(
        self, tables: np.ndarray | float, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable, the weight factor per extra table, given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def new_table(self, tables: np.ndarray | float) -> np.ndarray | float:
        """Return the unnormalised probability of opening a new table, which backs off to the parent distribution."""
        return self.strength + self.discount * tables

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a table count t for each dish with probability proportional to ``S(customers, t) * rate^t``.

        Sampling is exact up to ``MAX_EXACT_CUSTOMERS``. Larger counts use a saddle-point approximation of the moments.
        """
        tables = np.minimum(customers, 1).astype(np.int64)
        rates = np.maximum(rates.astype(np.float64), 1e-300)
        order = np.argsort(
            np.minimum(customers, MAX_EXACT_CUSTOMERS + 1).astype(np.int16),
            kind="stable",
        )
        ends = np.cumsum(
            np.bincount(
                np.minimum(customers, MAX_EXACT_CUSTOMERS + 1),
                minlength=MAX_EXACT_CUSTOMERS + 1,
            )
        )
        stirling = log_stirling(self.discount, MAX_EXACT_CUSTOMERS)
        for count in range(2, MAX_EXACT_CUSTOMERS + 1):
            bucket = order[ends[count - 1] : ends[count]]
            for start in range(0, len(bucket), _WEIGHTS_PER_STEP // count):
                dish_idx = bucket[start : start + _WEIGHTS_PER_STEP // count]
                log_weights = stirling[count, 1 : count + 1, None] + np.outer(
                    np.arange(count), np.log(rates[dish_idx])
                )
                cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(
                    axis=0
                )
                tables[dish_idx] += (
                    cum_weights < cum_weights[-1] * rng.random(len(dish_idx))
                ).sum(axis=0)
        approx_idx = order[ends[MAX_EXACT_CUSTOMERS] :]
        tables[approx_idx] = self._draw_crowded(
            customers[approx_idx], rates[approx_idx], rng
        )
        return tables

    def _draw_crowded(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Approximate the table count as 1 plus a binomial sample, with mean and variance from the generating function.

        The generating function is ``exp(rate * (1 - (1 - z)^d) / d)``. Its saddle point, where
        ``rate * z * (1 - z)^(d - 1)`` equals the customer count, is found by bisection on the log odds of z.
        """
        one_minus_d = 1 - self.discount
        low = np.full(len(rates), -60.0)
        high = np.full(len(rates), 60.0)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            is_below = (
                np.log(rates / customers)
                - np.logaddexp(0, -mid)
                + one_minus_d * np.logaddexp(0, mid)
                < 0
            )
            low = np.where(is_below, mid, low)
            high = np.where(is_below, high, mid)
        mean = -rates * np.expm1(-self.discount * np.logaddexp(0, low)) / self.discount
        success_prob = np.clip(
            customers / (1 + one_minus_d * np.exp(low)) / np.maximum(mean, 1e-30),
            1e-6,
            1,
        )
        mean *= 1 - 1 / customers
        trials = np.maximum(np.round(mean / success_prob), np.floor(mean) + 1).astype(
            np.int64
        )
        return np.minimum(1 + rng.binomial(trials, mean / trials), customers)


@lru_cache(maxsize=4)
def log_stirling(discount: float, most: int) -> np.ndarray:
    """Compute ``log S(c, t)`` for ``c <= most`` by recurrence: the last customer opens a table or joins one of t."""
    log_s = np.full((most + 1, most + 1), -np.inf)
    log_s[1, 1] = 0
    for count in range(1, most):
        join_terms = log_s[count, 1 : count + 1] + np.log(
            count - discount * np.arange(1, count + 1)
        )
        log_s[count + 1, 1 : count + 2] = np.logaddexp(
            log_s[count, : count + 1], np.append(join_terms, -np.inf)
        )
    return log_s
