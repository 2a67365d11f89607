"""Check hypothesis tests, quantiles and summaries against known values and brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallywick.operators.stats import means, quantiles, ranks, summaries
from tallywick.operators.stats.normality import run_shapiro_wilk_test
from tallywick.operators.stats.samples import to_observations, label_arm_sides
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows_equal

WEIGHTED_DDL = "name string, side string, value double, weight bigint"
STAT_TESTS = [
    means.welch_test,
    means.student_test,
    means.levene_test,
    ranks.mann_whitney_test,
]


def make_samples_df(spark, a, b):
    df = make_df(
        spark, "arm int, x double", [(1, x) for x in a] + [(2, x) for x in b] + [(3, 0)]
    )
    return to_observations(label_arm_sides(df, "arm", 1, 2), "x", ["side"])


@pytest.fixture(scope="module")
def awkward():
    """Return weighted edge cases: mixed signs and magnitudes, heavy ties, near ties and a null group key."""
    rng = random.Random(3)
    pool = [0.0, -0.0, 1e-30, 1.0, 1 + 1e-13, -1e9, 1e12]
    pool += [rng.gauss(1, 0.002) for _ in range(40)]
    pool += [rng.gauss(0, 5) for _ in range(40)]
    return [
        (name, rng.choice("ab"), rng.choice(pool), rng.choice([1, 1, 2, 9]))
        for name in ("x", "y", None)
        for _ in range(120)
    ]


def expand_weighted_values(rows, name, sides="ab"):
    return [
        x for key, side, x, n in rows if key == name and side in sides for _ in range(n)
    ]


@pytest.mark.parametrize(
    ("test", "statistic", "p_value"),
    [
        (means.welch_test, -2.376354, 0.049284),
        (means.student_test, -2.215647, 0.053946),
        (means.levene_test, 4.230174, 0.069848),
        (ranks.mann_whitney_test, 5.0, 0.081440),
    ],
)
def test_statistic_and_p_value_match_known_values(spark, test, statistic, p_value):
    result = test(
        make_samples_df(spark, [1, 2, 3, 4, 5, None], [2, 4, 6, 8, 10, 12])
    ).first()
    assert (result.n_a, result.n_b) == (5, 6)
    assert (result.statistic, result.p_value) == pytest.approx(
        (statistic, p_value), abs=1e-6
    )


@pytest.mark.parametrize("test", STAT_TESTS)
def test_too_few_or_constant_values_return_null(spark, test):
    rows = [("one", "a", 1.0, 1), ("one", "b", 1.0, 4), ("one", "b", 2.0, 1)]
    rows += [("none", "a", None, 3)]
    rows += [
        ("constant", "a", 0.1, 3),
        ("constant", "a", 0.1, 7),
        ("constant", "b", 0.1, 11),
    ]
    results = test(make_df(spark, WEIGHTED_DDL, rows), ["name"])
    assert_rows_equal(
        results.select("name", "n_a", "n_b", "statistic", "p_value"),
        [
            ("one", 1, 5, None, None),
            ("none", 0, 0, None, None),
            ("constant", 10, 11, None, None),
        ],
    )


def test_levene_returns_null_for_two_values_equidistant_from_median(spark):
    assert (
        means.levene_test(make_samples_df(spark, [0.1, 0.7], [0.2, 1 / 3]))
        .first()
        .statistic
        is None
    )


@pytest.mark.parametrize("weights", [(1, 1, 1), (2, 2, 2), (7, 1, 3)])
def test_variance_is_numerically_stable_for_large_close_values(spark, weights):
    fractions = (0.25, 0.5, 0.75)
    rows = [
        ("x", "a", 1e9 + fraction, weight)
        for fraction, weight in zip(fractions, weights)
    ]
    expected = np.var(np.repeat(fractions, weights), ddof=1)
    assert means.compute_moments(
        make_df(spark, WEIGHTED_DDL, rows)
    ).first().var_a == pytest.approx(expected)


def test_weights_are_equivalent_to_repeated_rows(spark, awkward):
    for row in means.compute_moments(
        make_df(spark, WEIGHTED_DDL, awkward), ["name"]
    ).collect():
        values = expand_weighted_values(awkward, row.name, "b")
        expected = len(values), np.mean(values), np.var(values, ddof=1)
        assert (row.n_b, row.mean_b, row.var_b) == pytest.approx(expected)


def test_mann_whitney_matches_pairwise_comparison(spark, awkward):
    results = ranks.mann_whitney_test(make_df(spark, WEIGHTED_DDL, awkward), ["name"])
    expected = [
        (
            name,
            *brute_force.mann_whitney(
                *(expand_weighted_values(awkward, name, side) for side in "ab")
            ),
        )
        for name in ("x", "y", None)
    ]
    assert_rows_equal(results.select("name", "statistic", "p_value"), expected)


@pytest.mark.parametrize("test", STAT_TESTS)
def test_sample_sizes_in_the_billions_do_not_overflow(spark, test):
    rows = [("x", side, float(value), 4 * 10**9) for side in "ab" for value in range(3)]
    result = test(make_df(spark, WEIGHTED_DDL, rows), ["name"]).first()
    assert (result.n_a, result.p_value) == (12 * 10**9, 1.0)


@pytest.mark.parametrize("q", [0.0, 0.25, 0.5, 0.9, 1.0])
def test_linear_and_discrete_quantiles_match_reference(spark, awkward, q):
    ranked = quantiles.compute_cumulative_weights(
        make_df(spark, WEIGHTED_DDL, awkward), ["name"]
    ).groupBy("name")
    expected = []
    for name in ("x", "y", None):
        values = sorted(expand_weighted_values(awkward, name))
        position = min(int(q * len(values)), len(values) - 1)
        expected.append((name, float(np.quantile(values, q)), values[position]))
    assert_rows_equal(
        ranked.agg(quantiles.linear_quantile(q), quantiles.discrete_quantile(q)),
        expected,
    )


def test_histogram_series_share_bins_and_last_bin_includes_maximum(spark):
    rows = [
        ("x", "a", 0.0, 2),
        ("x", "a", 0.3, 1),
        ("x", "b", 1.0, 5),
        ("flat", "a", 7.0, 4),
    ]
    assert_rows_equal(
        summaries.compute_histogram(
            make_df(spark, WEIGHTED_DDL, rows), ["name"], ["side"], bins=10
        ),
        [
            ("x", "a", 0, 0.0, 0.1, 2),
            ("x", "a", 3, 0.3, 0.4, 1),
            ("x", "b", 9, 0.9, 1.0, 5),
            ("flat", "a", 0, 7.0, 7.0, 4),
        ],
    )


def test_value_on_tukey_fence_is_not_an_outlier(spark):
    rows = [("x", "a", float(value), 1) for value in (-4, 2, 3, 4, 5, 6, 7, 13, 14)]
    summary = summaries.box_summary(make_df(spark, WEIGHTED_DDL, rows), ["name"])
    assert_rows_equal(summary, [("x", 9, 3.0, 5.0, 7.0, 2.0, 13.0, 2)])


def test_shapiro_wilk(spark):
    rng = random.Random(5)
    samples = {
        # The eleven body weights from Shapiro and Wilk's 1965 paper.
        "weights": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
        "normal": [rng.gauss(0, 1) for _ in range(500)],
        "large": [rng.gauss(0, 1) for _ in range(5001)],
        "tied": [rng.choice([0, 0, 0, 0.5, 1]) for _ in range(12)],
        "constant": [0.1] * 20,
        "five": [1, 2, 4, 8, 16],
        "one": [1],
    }
    df = make_df(
        spark,
        "name string, x double",
        [(k, x) for k, xs in samples.items() for x in xs],
    )
    results = {
        row.name: row[2:] for row in run_shapiro_wilk_test(df, "x", ["name"]).collect()
    }
    assert results["weights"] == pytest.approx((0.788815, 0.006704), abs=1e-6)
    for name in ("normal", "large", "tied"):
        assert results[name] == pytest.approx(brute_force.shapiro_wilk(samples[name]))
    assert results["constant"] == results["five"] == results["one"] == (None, None)
