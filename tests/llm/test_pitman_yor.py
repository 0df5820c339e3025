"""Test the Pitman-Yor language model: exact counts, normalization and posterior sampling."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tripmill.llm.arrays import mix64
from tripmill.llm.pitman_yor import SamplerConfig
from tripmill.llm.queries import language_model_scores
from tripmill.llm.seating import draw_tables, sample_log_gamma, log_stirling_numbers

SEEDS = mix64(np.arange(20_000))
FAST_SAMPLER = SamplerConfig(burn_in=0, samples=2)


@pytest.mark.parametrize("shape", [0.1, 1.0, 40.0, 1e9])
def test_gamma_samples_have_expected_moments(shape):
    samples = np.exp(sample_log_gamma(np.full(len(SEEDS), shape), SEEDS))
    assert samples.mean() == pytest.approx(shape, abs=4 * math.sqrt(shape / len(SEEDS)))
    assert samples.var() == pytest.approx(shape, rel=0.15)


def sample_table_counts(n_customers, weight, discount):
    sizes = np.full(len(SEEDS), n_customers)
    log_weights = np.full(len(SEEDS), math.log(weight))
    return draw_tables(sizes, log_weights, discount, SEEDS)


def test_table_count_distribution_matches_per_customer_gibbs_sampling():
    rng, weight, discount, tables, counts = random.Random(0), 1.5, 0.6, [6], Counter()
    for _ in range(100_000):
        tables[rng.choices(range(len(tables)), tables)[0]] -= 1
        tables = [*filter(None, tables), 0]
        table_weights = [size - discount if size else weight for size in tables]
        tables[rng.choices(range(len(tables)), table_weights)[0]] += 1
        counts[np.count_nonzero(tables)] += 1
    frequencies = np.bincount(
        sample_table_counts(6, weight, discount), minlength=7
    ) / len(SEEDS)
    assert frequencies == pytest.approx(
        [counts[n] / counts.total() for n in range(7)], abs=0.02
    )


@pytest.mark.parametrize("discount", [0.05, 0.5, 0.9])
@pytest.mark.parametrize("weight", [1e-9, 0.3, 20.0, 300.0, 1e5])
def test_large_count_approximation_is_close_to_exact_distribution(weight, discount):
    table_counts = np.arange(401)
    log_weights = log_stirling_numbers(discount, 400)[400] + table_counts * math.log(
        weight
    )
    probabilities = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probabilities @ table_counts
    std = math.sqrt(probabilities @ (table_counts - mean) ** 2)
    samples = sample_table_counts(400, weight, discount)
    assert samples.mean() == pytest.approx(mean, abs=0.02 + 0.3 * std)
    assert samples.std() == pytest.approx(std, abs=0.02 + 0.15 * std)
