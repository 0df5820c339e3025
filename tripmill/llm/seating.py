"""Sampling routines for Gibbs sweeps over a Pitman-Yor Chinese restaurant process.

Each draw is a deterministic function of its own seed, with no shared RNG state. Task retries
therefore reproduce their draws, and all tasks that sample for the same word get the same value.
"""

from __future__ import annotations

import itertools
from functools import lru_cache

import numpy as np

from tripmill.llm.arrays import mix64

MAX_EXACT_CUSTOMERS = 256
_MAX_CELLS_PER_BATCH = 2**20


def sample_uniform(seeds: np.ndarray, stream: int = 0) -> np.ndarray:
    """Sample one uniform value per seed from the open interval (0, 1)."""
    return ((mix64(seeds + np.uint64(stream)) >> np.uint64(12)) + 0.5) / 2**52


def sample_log_gamma(shapes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sample gamma variates in log space, using the rejection method of Marsaglia and Tsang (2000)."""
    draws = np.log(sample_uniform(seeds)) / shapes
    pending = np.arange(len(shapes))
    for stream in itertools.count(1, 3):
        if not len(pending):
            return draws
        u_radius, u_angle, u_accept = (
            sample_uniform(seeds[pending], stream + step) for step in range(3)
        )
        normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
        shifted_shape = shapes[pending] + 2 / 3
        log_cube = 3 * np.log1p(
            np.maximum(normal / np.sqrt(9 * shifted_shape), -1 + 1e-12)
        )
        accepted = np.log(u_accept) < normal**2 / 2 + shifted_shape * (
            log_cube - np.expm1(log_cube)
        )
        draws[pending[accepted]] += (np.log(shifted_shape) + log_cube)[accepted]
        pending = pending[~accepted]


def draw_tables(
    customers: np.ndarray, log_weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count, given its customer count.

    Each table contributes a factor of ``exp(log_weight)``, and a generalised Stirling number sums
    over all seating arrangements with t tables (Buntine and Hutter, 2012). Sampling is exact for up
    to 256 customers. Larger counts use a saddle-point approximation of that sum, whose cost is
    independent of the customer count.
    """
    tables = np.ones(len(customers), np.int64)
    bucket_max = 2
    while bucket_max <= MAX_EXACT_CUSTOMERS:
        indices = np.flatnonzero(
            (bucket_max // 2 < customers) & (customers <= bucket_max)
        )
        for batch in np.array_split(
            indices, len(indices) * bucket_max // _MAX_CELLS_PER_BATCH + 1
        ):
            logits = log_stirling_numbers(discount)[
                customers[batch], 1 : bucket_max + 1
            ]
            logits += np.outer(log_weights[batch], np.arange(bucket_max))
            cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            thresholds = sample_uniform(seeds[batch]) * cumulative[:, -1]
            tables[batch] += (cumulative < thresholds[:, None]).sum(axis=1)
        bucket_max *= 2
    use_approx = customers > MAX_EXACT_CUSTOMERS
    tables[use_approx] += _sample_additional_tables(
        customers[use_approx] - 1, log_weights[use_approx], discount, seeds[use_approx]
    )
    return tables


@lru_cache(maxsize=4)
def log_stirling_numbers(
    discount: float, limit: int = MAX_EXACT_CUSTOMERS
) -> np.ndarray:
    """Compute log generalised Stirling numbers, indexed by customer count and table count.

    In the recurrence, each new customer either opens a table or joins an existing one.
    """
    log_stirling = np.full((limit + 1, limit + 1), -np.inf)
    log_stirling[1, 1] = 0
    for n in range(1, limit):
        tables = np.arange(1, n + 1)
        log_stirling[n + 1, tables + 1] = log_stirling[n, tables]
        log_join_weights = log_stirling[n, tables] + np.log(n - discount * tables)
        log_stirling[n + 1, tables] = np.logaddexp(
            log_stirling[n + 1, tables], log_join_weights
        )
    return log_stirling


def _sample_additional_tables(
    extra_customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    seeds: np.ndarray,
) -> np.ndarray:
    """Sample the number of tables beyond the first from a binomial with matching mean and variance.

    Table sizes have the generating function 1 - (1 - z)^discount. Bisection over the log odds of z
    finds the exponential tilt at which the expected customer count equals the observed count.
    """
    low = np.full(len(extra_customers), -200.0)
    high = np.full(len(extra_customers), 200.0)
    for _ in range(50):
        log_odds = (low + high) / 2
        log_complement = -np.logaddexp(0, log_odds)
        too_high = log_weights + log_odds + discount * log_complement > np.log(
            extra_customers
        )
        low = np.where(too_high, low, log_odds)
        high = np.where(too_high, log_odds, high)
    mean = np.maximum(
        np.exp(log_weights) / discount * -np.expm1(discount * log_complement), 1e-12
    )
    mean_minus_variance = extra_customers / (1 + (1 - discount) * np.exp(log_odds))
    trials = np.rint(
        np.clip(mean**2 / mean_minus_variance, np.ceil(mean), 1e15)
    ).astype(np.int64)
    probs = mean / trials
    draws = (
        np.random.default_rng(s).binomial(n, p) for s, n, p in zip(seeds, trials, probs)
    )
    return np.minimum(np.fromiter(draws, np.int64), extra_customers)
