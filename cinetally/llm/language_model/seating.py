"""Table-count sampling and prediction for a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables t occupied by the c
customers of each dish. With discount d and strength s, marginalizing over the table assignments
gives (Buntine and Hutter, "A Bayesian view of the Poisson-Dirichlet process", 2010)

    P(t) ~ Gamma(s / d + T) * product over the dishes of S(c, t) * (d * parent(dish)) ** t,

where T is the restaurant's total table count and S a generalized Stirling number. Only the first
factor couples the dishes. Given an auxiliary variable drawn from Gamma(s / d + T), each t is
independent, with P(t) ~ S(c, t) * weight ** t. A Gibbs sweep can therefore resample all dishes in
parallel, and a restaurant can be partitioned across any number of tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_EXACT_CUSTOMERS = 256

_DRAWS_PER_STEP = 2**20


class PitmanYorParams(NamedTuple):
    """Hyperparameters of one level of the hierarchy: ``0 < discount < 1`` and ``strength > 0``."""

    discount: float
    strength: float

    def draw_openness(
        self, rng: np.random.Generator, tables: np.ndarray | int
    ) -> np.ndarray:
        """Sample the auxiliary variable, scaled by the discount.

        Multiplying the result by a dish's parent probability gives that dish's weight.
        """
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def predict(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_customers: np.ndarray | int,
        total_tables: np.ndarray | int,
        parent_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Return the predictive probability of a dish given its customer and table counts."""
        new_table_mass = (self.strength + self.discount * total_tables) * parent_prob
        return (customers - self.discount * tables + new_table_mass) / (
            self.strength + total_customers
        )

    def draw_tables(
        self, rng: np.random.Generator, customers: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sample the table count of each dish. Every dish must have at least one customer.

        Sampling is exact up to ``MAX_EXACT_CUSTOMERS`` customers. Larger counts use a binomial
        approximation with matching mean and variance, as Stirling numbers have quadratic cost.
        """
        tables = np.ones(len(customers), np.int64)
        is_large = customers > MAX_EXACT_CUSTOMERS
        tables[is_large] = self._draw_crowded(
            rng, customers[is_large], weights[is_large]
        )

        exact_indices = np.flatnonzero((customers > 1) & ~is_large)
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices].astype(np.uint16), kind="stable")
        ]
        counts, starts = np.unique(customers[exact_indices], return_index=True)
        stirling = self.log_stirling(counts.max(initial=0))
        for count, group in zip(counts, np.split(exact_indices, starts[1:])):
            choices = np.arange(1, count + 1)[:, None]
            for chunk in np.array_split(
                group, len(group) * count // _DRAWS_PER_STEP + 1
            ):
                log_odds = stirling[count, choices] + choices * np.log(weights[chunk])
                cumulative = np.exp(log_odds - log_odds.max(axis=0)).cumsum(axis=0)
                tables[chunk] += (
                    cumulative < rng.random(len(chunk)) * cumulative[-1]
                ).sum(axis=0)
        return tables

    def log_stirling(self, max_count: int) -> np.ndarray:
        """Return the matrix of log S(c, t) for c and t up to ``max_count``."""
        log_s = np.full((max_count + 1, max_count + 1), -np.inf)
        log_s[0, 0] = 0
        for count in range(max_count):
            log_join_weights = np.log(count - self.discount * np.arange(1, count + 1))
            log_s[count + 1, 1 : count + 1] = (
                log_s[count, 1 : count + 1] + log_join_weights
            )
            log_s[count + 1, 1:] = np.logaddexp(log_s[count + 1, 1:], log_s[count, :-1])
        return log_s

    def _draw_crowded(
        self, rng: np.random.Generator, customers: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sample approximate table counts from a moment-matched binomial.

        The moments come from the saddle point z of exp(weight / d * (1 - (1 - z) ** d)).
        """
        discount = self.discount
        low = np.full(len(customers), -60.0)
        high = np.full(len(customers), 600.0)
        for _ in range(50):
            logit = (low + high) / 2
            z = 1 / (1 + np.exp(-logit))
            one_minus_z = 1 / (1 + np.exp(logit))
            is_high = weights * z * one_minus_z ** (discount - 1) > customers
            low = np.where(is_high, low, logit)
            high = np.where(is_high, logit, high)
        mean = weights / discount * -np.expm1(-discount * np.logaddexp(0, logit))
        variance = np.maximum(mean - customers * one_minus_z / (1 - discount * z), 0)

        # The first customer always opens a table. For the rest, sample the rarer of open and join.
        mean_new_tables = mean * (1 - 1 / customers)
        binomial_mean = np.clip(
            np.minimum(mean_new_tables, customers - 1 - mean_new_tables), 1e-12, None
        )
        trials = np.ceil(binomial_mean / np.maximum(1 - variance / binomial_mean, 1e-6))
        draws = np.minimum(
            rng.binomial(trials.astype(np.int64), binomial_mean / trials), customers - 1
        )
        return np.where(
            2 * mean_new_tables <= customers - 1, 1 + draws, customers - draws
        )


class ModelSummary(NamedTuple):
    """Model metadata whose size is independent of the corpus.

    ``parent_totals`` holds the parent restaurant's customer and table totals for each sample.
    """

    tokens: int
    types: int
    word_buckets: int
    pair_buckets: int
    context: PitmanYorParams
    parent: PitmanYorParams
    parent_totals: list[tuple[int, int]]
