import math

import numpy as np
import pytest

from orderlens.functions.draws import RandomColumns
from tests.support import assert_shares, day

ROWS = 100_000

# Maps each distribution to its RandomColumns sampler and its NumPy reference sampler.
DISTRIBUTIONS = {
    "uniform": (lambda d: d.uniform("u", 2, 10), lambda rng: rng.uniform(2, 10, ROWS)),
    "integer": (lambda d: d.integer("i", -3, 4), lambda rng: rng.integers(-3, 5, ROWS)),
    "normal": (lambda d: d.normal("n", 3, 2), lambda rng: rng.normal(3, 2, ROWS)),
    "log_normal": (
        lambda d: d.log_normal("l", 1, 0.6),
        lambda rng: rng.lognormal(1, 0.6, ROWS),
    ),
    "whole_gamma": (
        lambda d: d.gamma("g2", 2, 150),
        lambda rng: rng.gamma(2, 150, ROWS),
    ),
    "half_gamma": (
        lambda d: d.gamma("g25", 2.5, 40),
        lambda rng: rng.gamma(2.5, 40, ROWS),
    ),
    "small_gamma": (
        lambda d: d.gamma("g04", 0.4, 80),
        lambda rng: rng.gamma(0.4, 80, ROWS),
    ),
    "beta": (lambda d: d.beta("b", 2, 8), lambda rng: rng.beta(2, 8, ROWS)),
}


@pytest.fixture(scope="module")
def sample(spark):
    rng = RandomColumns(7, "test", "id")
    columns = {name: sampler(rng) for name, (sampler, _) in DISTRIBUTIONS.items()} | {
        "picked": rng.pick("p", {"a": 3, "b": 1}, rate=0.4),
        "always_picked": rng.pick("q", [10, 20, 30]),
        "day": rng.day("d", day("2026-02-27"), day("2026-03-01")),
        "number": rng.number("no", 8, 11, width=3),
    }
    return spark.range(ROWS).withColumns(columns).toArrow().to_pandas()


@pytest.mark.parametrize("name", DISTRIBUTIONS)
def test_distributions_pass_two_sample_kolmogorov_smirnov_test(sample, name):
    actual = np.sort(sample[name])
    expected = np.sort(DISTRIBUTIONS[name][1](np.random.default_rng(0)))
    ks_stat = (
        np.abs(
            np.searchsorted(actual, expected, "right")
            - np.searchsorted(expected, expected, "right")
        ).max()
        / ROWS
    )
    assert ks_stat < 1.95 * math.sqrt(2 / ROWS)


def gamma_cdf(shape: float, x: np.ndarray) -> np.ndarray:
    """Evaluate the regularised lower incomplete gamma function using its power series."""
    total = term = np.exp(shape * np.log(x) - x - math.lgamma(shape + 1))
    for step in range(1, 120):
        term = term * x / (shape + step)
        total = total + term
    return total


@pytest.mark.parametrize(
    ("shape", "size"), [(0.4, 1_000_000), (1.01, 300_000), (7.3, 300_000)]
)
def test_gamma_rejection_sampling_passes_kolmogorov_smirnov_test_under_any_partitioning(
    spark, shape, size
):
    def sample_gamma(num_partitions: int) -> np.ndarray:
        df = spark.range(size, numPartitions=num_partitions)
        return (
            df.select(RandomColumns(7, "test", "id").gamma("g", shape, 1))
            .toArrow()[0]
            .to_numpy()
        )

    sample = sample_gamma(8)
    assert np.array_equal(sample, sample_gamma(13))
    ks_stat = (
        np.abs(gamma_cdf(shape, np.sort(sample)) - (np.arange(size) + 0.5) / size).max()
        + 0.5 / size
    )
    assert ks_stat < 1.63 / math.sqrt(size)


def test_samples_are_uncorrelated_across_tags_and_adjacent_rows(sample):
    ranks = sample.sort_values("id")[list(DISTRIBUTIONS)].rank()
    correlations = (
        ranks.assign(next_uniform=np.roll(ranks["uniform"], 1)).corr().to_numpy()
    )
    assert np.abs(correlations - np.eye(len(correlations))).max() < 5 / math.sqrt(ROWS)


def test_pick_respects_weights_and_rate(sample):
    assert_shares(sample["picked"], {"a": 0.3, "b": 0.1, None: 0.6})
    assert_shares(sample["always_picked"], dict.fromkeys([10, 20, 30], 1 / 3))


def test_range_bounds_are_inclusive(sample):
    assert set(sample["day"]) == {
        day("2026-02-27"),
        day("2026-02-28"),
        day("2026-03-01"),
    }
    assert set(sample["number"]) == {"008", "009", "010", "011"}


def test_samples_depend_on_seed_but_not_partitioning(spark):
    def sample_normal(seed, num_partitions):
        df = spark.range(200).repartition(num_partitions)
        return dict(
            df.select(
                "id", RandomColumns(seed, "test", "id").normal("n", 0, 1)
            ).collect()
        )

    assert sample_normal(1, 1) == sample_normal(1, 7) != sample_normal(2, 7)


def test_invalid_parameters_raise_value_error():
    with pytest.raises(ValueError, match="empty range"):
        RandomColumns(1, "test", "id").integer("i", 3, 2)
    with pytest.raises(ValueError, match="positive"):
        RandomColumns(1, "test", "id").gamma("g", 0, 1)
