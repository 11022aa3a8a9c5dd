"""Conditional sampling steps of a blocked Gibbs sampler for the Pitman-Yor Chinese restaurant process.

With discount ``d`` and strength ``s``, the likelihood of a restaurant with ``T`` tables includes the factor
``s (s + d) ... (s + (T-1) d)``, which couples all its dishes. That product is the ``T``-th moment of
``d * Gamma(s / d)``. Given an auxiliary *new-table rate* sampled from ``d * Gamma(s / d + T)``, the dishes are
therefore independent, and the ``c`` customers of a dish occupy ``t`` tables with probability proportional to
``S(c, t) * (new-table rate * parent probability) ** t``. The generalised Stirling number ``S`` sums over all seating
arrangements with ``t`` tables. All dishes of all restaurants can thus be resampled in parallel, regardless of
restaurant size.

Each sample is a deterministic function of a 64-bit seed, so results do not depend on partitioning or task retries.
"""

from itertools import count

import numpy as np

from cupel.llm.words import combine_hashes, run_starts

# Above this many customers, a dish's table count is sampled from a normal approximation.
MAX_EXACT_CUSTOMERS = 256


def sample_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample gamma variates with scale 1 using Marsaglia-Tsang rejection sampling."""
    samples = np.empty(len(shapes))
    pending = np.arange(len(shapes))
    for attempt in count(1):
        if not len(pending):
            return samples * _sample_uniform(seeds, 0) ** (1 / shapes)
        attempt_seeds = combine_hashes(seeds[pending], attempt)
        shifted_shapes = shapes[pending] + 2 / 3
        normal = _sample_normal(attempt_seeds)
        cube = np.maximum(1 + normal / np.sqrt(9 * shifted_shapes), 1e-100) ** 3
        accepted = np.log(
            _sample_uniform(attempt_seeds, 0)
        ) < normal**2 / 2 + shifted_shapes * (1 - cube + np.log(cube))
        samples[pending] = shifted_shapes * cube
        pending = pending[~accepted]


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute the logarithms of the generalised Stirling numbers ``S(c, t)`` for ``c`` up to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0
    for n_customers in range(1, max_customers):
        table_counts = np.arange(1, n_customers + 1)
        log_stirling[n_customers + 1, 1:] = log_stirling[n_customers, :-1]
        existing_table_term = log_stirling[n_customers, table_counts] + np.log(
            n_customers - discount * table_counts
        )
        log_stirling[n_customers + 1, table_counts] = np.logaddexp(
            log_stirling[n_customers + 1, table_counts], existing_table_term
        )
    return log_stirling


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count given its customer count and rate (new-table rate times parent probability)."""
    table_counts = np.ones(len(customers), np.int64)
    log_rates = np.log(np.maximum(rates, 1e-300, dtype=float))
    log_stirling = log_stirling_numbers(MAX_EXACT_CUSTOMERS, discount)
    exact_indices = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_indices = exact_indices[
        np.argsort(customers[exact_indices].astype(np.uint16), kind="stable")
    ]
    for group in np.split(exact_indices, run_starts(customers[exact_indices]))[1:]:
        support = np.arange(1, int(customers[group[0]]) + 1)
        log_weights = (
            log_stirling[support[-1], support, None]
            + support[:, None] * log_rates[group]
        )
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        table_counts[group] += (
            cumulative < cumulative[-1] * _sample_uniform(seeds[group], 0)
        ).sum(axis=0)
    is_large = customers > MAX_EXACT_CUSTOMERS
    mean, variance = _saddle_point_moments(
        customers[is_large].astype(float), log_rates[is_large], discount
    )
    table_counts[is_large] = np.clip(
        np.rint(mean + np.sqrt(variance) * _sample_normal(seeds[is_large])),
        1,
        customers[is_large],
    )
    return table_counts


def _saddle_point_moments(
    customers: np.ndarray, log_rates: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the table count's mean and variance at the saddle point ``rate * p * (1 - p) ** (d - 1) = customers``."""
    low = np.full(len(customers), -700.0)
    high = np.full(len(customers), 700.0)
    for _ in range(50):
        logit = (low + high) / 2
        log_p = -np.logaddexp(0, -logit)
        log_complement = -np.logaddexp(0, logit)
        above_root = log_rates + log_p + (discount - 1) * log_complement > np.log(
            customers
        )
        low = np.where(above_root, low, logit)
        high = np.where(above_root, logit, high)
    p = np.exp(log_p)
    new_tables = -np.exp(log_rates) * np.expm1(discount * log_complement) / discount
    return new_tables + p, np.maximum(
        new_tables - customers * np.exp(log_complement) / (1 - discount * p), 0
    )


def _sample_uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    return ((combine_hashes(seeds, salt) >> np.uint64(12)) + 0.5) / 2.0**52


def _sample_normal(seeds: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(seeds, 1))) * np.cos(
        2 * np.pi * _sample_uniform(seeds, 2)
    )
