"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Prediction depends on the seating arrangement only through the number of tables t serving each dish. Conditioned on
one auxiliary Gamma variable g per restaurant, dishes are independent. With c customers and parent probability p,

    P(t) is proportional to S(c, t) * (discount * g * p)^t,

where S is the generalised Stirling number, the total weight of all arrangements of c customers at t tables (Teh,
"A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). Each sweep samples every g and then resamples all
table counts at once, so its cost scales with the number of distinct dishes rather than the number of customers.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loopwatch.llm.words import run_starts

_LOOKUP_TABLE_SIZE = 64


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor prior for one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return the predictive probability of a dish given its counts, the restaurant totals and `parent_prob`."""
        new_table_weight = self.strength + self.discount * total_tables
        return (customers - self.discount * tables + new_table_weight * parent_prob) / (
            self.strength + total_customers
        )

    def reseat(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        restaurant_ids: np.ndarray,
        parent_prob: np.ndarray,
        total_tables: np.ndarray,
        num_sweeps: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Run `num_sweeps` Gibbs sweeps starting from `tables` and return the new table count of each dish.

        `total_tables` holds per-restaurant totals and may include other dishes, whose table counts stay fixed.
        """
        active = np.flatnonzero(customers > 1)
        active = active[np.argsort(customers[active], kind="stable")]
        active_restaurants, inverse = np.unique(
            restaurant_ids[active], return_inverse=True
        )
        tables, fixed_tables = tables.copy(), total_tables[
            active_restaurants
        ] - np.bincount(inverse, tables[active])
        for _ in range(num_sweeps):
            scale = rng.gamma(
                self.strength / self.discount
                + fixed_tables
                + np.bincount(inverse, tables[active])
            )
            tables[active] = self.draw_tables(
                customers[active],
                self.discount * scale[inverse] * parent_prob[active],
                rng,
            )
        return tables

    def draw_tables(
        self, customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count t in proportion to S(c, t) * weight^t. `customers` must be sorted ascending."""
        tables = np.empty(len(customers), np.int64)
        num_exact = np.searchsorted(customers, _LOOKUP_TABLE_SIZE, "right")
        starts = run_starts(customers[:num_exact])
        for start, stop in zip(starts, [*starts[1:], num_exact]):
            count = customers[start]
            log_weight = np.log(weight[start:stop])
            logits = self._log_stirling[count, 1 : count + 1, None] + np.outer(
                np.arange(count), log_weight
            )
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[start:stop] = 1 + (
                cumulative < rng.random(stop - start) * cumulative[-1]
            ).sum(axis=0)
        tables[num_exact:] = 1 + self._further_tables(
            customers[num_exact:] - 1, weight[num_exact:], rng
        )
        return tables

    @cached_property
    def _log_stirling(self) -> np.ndarray:
        stirling = np.zeros((_LOOKUP_TABLE_SIZE + 1, _LOOKUP_TABLE_SIZE + 1))
        stirling[1, 1] = 1
        for count in range(1, _LOOKUP_TABLE_SIZE):
            existing_table_weight = count - self.discount * np.arange(
                1, _LOOKUP_TABLE_SIZE + 1
            )
            stirling[count + 1, 1:] = (
                stirling[count, :-1] + existing_table_weight * stirling[count, 1:]
            )
        return np.log(stirling, out=np.full_like(stirling, -np.inf), where=stirling > 0)

    def _further_tables(
        self, customers: np.ndarray, weight: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the number of additional tables for counts too large for the Stirling number lookup table.

        Uses a binomial approximation matching the mean and variance at the saddle point: the u in (0, 1) where
        ``weight * (1 - u) * u^(discount - 1)`` equals `customers`.
        """
        low = np.full(len(customers), -600.0)
        high = np.zeros(len(customers))
        for _ in range(50):
            log_u = (low + high) / 2
            below_root = (
                np.log(-np.expm1(log_u) * weight / customers)
                > (1 - self.discount) * log_u
            )
            low = np.where(below_root, log_u, low)
            high = np.where(below_root, high, log_u)
        u = np.exp(log_u)
        mean = np.minimum(
            -np.expm1(self.discount * log_u) * weight / self.discount, customers
        )
        mean_minus_variance = customers * u / (u + (1 - self.discount) * (1 - u))
        trials = np.clip(
            np.round(mean**2 / mean_minus_variance), np.ceil(mean), 1e15
        ).astype(np.int64)
        return np.minimum(rng.binomial(trials, mean / trials), customers)
