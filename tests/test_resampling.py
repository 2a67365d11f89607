"""Tests for the distribution and reproducibility of sampling, A/A replicates and the bootstrap."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tallywick.operators.experiments import bootstrap, calibration
from tallywick.operators.experiments.units import (
    PAIR,
    pair_arms,
    build_frequency_profile,
)
from tallywick.operators.experiments.user_metrics import metric_values
from tallywick.operators.stats import sampling
from tallywick.plans import (
    arms,
    arms_sql,
    experiments,
    experiments_sql,
    studies,
    studies_sql,
)
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows_equal, index_rows_by, fetch_sql_rows


def fetch_arm_counts(data_dir: str, sql: str) -> dict[int, np.ndarray]:
    """Return an array of (likes, views) rows for each arm, with one row per unit."""
    units = fetch_sql_rows(
        data_dir, f"SELECT exp_group, likes, views FROM ({sql}) ORDER BY ALL"
    )
    by_arm = itertools.groupby(units, lambda unit: unit[0])
    return {arm: np.array(list(rows))[:, 1:] for arm, rows in by_arm}


def rates(counts: np.ndarray) -> np.ndarray:
    likes, views = counts[counts[:, 1] > 0].T
    return likes / views


def compute_reference_bootstrap(
    counts: np.ndarray, seed: int, replicates: int = 20_000
) -> np.ndarray:
    totals = np.random.default_rng(seed).poisson(1, (replicates, len(counts))) @ counts
    return totals[:, 0] / totals[:, 1]


def test_sample_has_exact_size_and_is_unbiased(spark, large_dir):
    units = fetch_sql_rows(
        large_dir, f"FROM ({studies_sql.EXPERIMENT_USER_CTR}) WHERE views > 0"
    )
    sample = set(map(tuple, studies.arm_sample(spark, large_dir).collect()))
    assert sample <= set(units)
    for _, arm_units in itertools.groupby(sorted(units), lambda unit: unit[0]):
        arm_units = list(arm_units)
        is_sampled = np.array([unit in sample for unit in arm_units])
        assert is_sampled.sum() == min(1000, len(arm_units))
        for feature in (
            np.arange(len(arm_units)),
            np.array([unit[4] for unit in arm_units]),
        ):
            assert abs(
                feature[is_sampled].mean() - feature.mean()
            ) < 4 * feature.std() / math.sqrt(1000)


def test_untreated_sample_is_subset_of_reference_units(spark, sample_dir):
    sample = list(map(tuple, arms.untreated_sample(spark, sample_dir).collect()))
    assert set(sample) <= set(fetch_sql_rows(sample_dir, arms_sql.AA_USER_METRICS))
    assert Counter(unit[0] for unit in set(sample)) == {2: 500, 3: 500}


def draw_sample(units, seed):
    return sampling.sample_exact_per_group(units, ["exp_group"], "user_id", 50, seed)


def draw_replicates(units, seed):
    values = metric_values(
        pair_arms(build_frequency_profile(units), [(1, 2)]), PAIR, ["ctr"]
    )
    return calibration.replicate_tests(values, PAIR, seed, size=50, replicates=40)


def draw_bootstrap(units, seed):
    return bootstrap.bootstrap_rates(
        pair_arms(build_frequency_profile(units), [(1, 2)]), PAIR, seed, replicates=40
    )


@pytest.mark.parametrize("draw", [draw_sample, draw_replicates, draw_bootstrap])
def test_draws_depend_on_seed_but_not_on_partitioning_or_order(spark, sample_dir, draw):
    units = studies.experiment_user_ctr(spark, sample_dir)
    reordered = units.repartition(7).sortWithinPartitions(desc("views"))
    baseline = sorted(draw(units, 1).collect())
    assert baseline == sorted(draw(reordered, 1).collect())
    assert baseline != sorted(draw(units, 2).collect())


@pytest.mark.parametrize("positions_per_task", [2, 1000])
def test_every_subset_is_equally_likely(spark, monkeypatch, positions_per_task):
    monkeypatch.setattr(sampling, "_POSITIONS_PER_TASK", positions_per_task)
    population = [1.0, 10.0, 10.0, 10.0, 100.0, 1000.0, 1000.0]
    rows = [
        ("x", side, value, n)
        for value, n in Counter(population).items()
        for side in "ab"
    ]
    values = make_df(
        spark, "name string, side string, value double, weight bigint", rows
    )
    tests = calibration.replicate_tests(
        values, ["name"], 1, size=3, replicates=3500
    ).collect()

    def make_moments_key(mean, variance):
        return round(3 * mean), round(3 * variance)

    subsets = itertools.combinations(population, 3)
    subset_counts = Counter(
        make_moments_key(np.mean(subset), np.var(subset, ddof=1)) for subset in subsets
    )
    observed_counts = Counter(
        make_moments_key(test.mean_a, test.var_a) for test in tests
    )
    assert set(observed_counts) == set(subset_counts)
    assert all(
        abs(observed_counts[key] - 100 * n) < 4 * math.sqrt(100 * n)
        for key, n in subset_counts.items()
    )
    assert (
        abs(np.corrcoef([(t.mean_a, t.mean_b) for t in tests], rowvar=False)[0, 1])
        < 0.06
    )
    assert all(
        (test.p_value is None) == (test.var_a + test.var_b == 0) for test in tests
    )


def test_replicate_moments_match_sampling_without_replacement(spark, sample_dir):
    tests = studies.aa_replicate_tests(spark, sample_dir).toPandas()
    assert sorted(tests.replicate) == list(range(10_000))
    for side, counts in zip(
        "ab", fetch_arm_counts(sample_dir, arms_sql.AA_USER_METRICS).values()
    ):
        values = rates(counts)
        means = tests[f"mean_{side}"]
        variances = tests[f"var_{side}"]
        std_error = math.sqrt(values.var(ddof=1) / 500 * (1 - 500 / len(values)))
        assert set(tests[f"n_{side}"]) == {500}
        assert means.mean() == pytest.approx(values.mean(), abs=4 * std_error / 100)
        assert means.std() == pytest.approx(std_error, rel=0.03)
        assert variances.mean() == pytest.approx(
            values.var(ddof=1), abs=4 * variances.std() / 100
        )
    t = (tests.mean_a - tests.mean_b) / np.sqrt((tests.var_a + tests.var_b) / 500)
    assert np.allclose(tests.statistic, t)


def test_false_positive_rates_match_reference_simulation(spark, large_dir):
    a, b = fetch_arm_counts(large_dir, arms_sql.AA_USER_METRICS).values()

    def pooled_ctr(counts):
        return counts[:, 0].sum() / counts[:, 1].sum()

    metrics = {
        "ctr": rates,
        "smoothed_ctr": lambda arm: np.divide(*(arm + 5 * pooled_ctr(arm)).T),
        "lin_likes": lambda arm: arm @ [1, -pooled_ctr(a)],
    }
    study = studies.aa_test_job(spark, large_dir).first()
    assert study[:5] == (len(a), len(b), 500, 500, 10_000)
    results = index_rows_by(
        studies.aa_metric_calibration(spark, large_dir), "metric"
    ).items()
    assert len(results) == 3
    for metric, row in [*results, ("ctr", study)]:
        expected_fpr = brute_force.estimate_rejection_rate(
            metrics[metric](a), metrics[metric](b), 500, 10_000
        )
        assert row.fpr_pct / 100 == pytest.approx(
            expected_fpr, abs=4 * math.sqrt(2 * expected_fpr / 10_000)
        )


def test_arm_pairs_have_near_nominal_false_positive_rate_before_treatment(
    spark, large_dir
):
    fpr_pcts = [
        row.fpr_pct for row in arms.pair_calibration(spark, large_dir).collect()
    ]
    assert len(fpr_pcts) == 2 and all(2 < fpr_pct < 10 for fpr_pct in fpr_pcts)


def test_bootstrap_distribution_matches_per_unit_poisson_weighting(spark, sample_dir):
    counts = fetch_arm_counts(sample_dir, studies_sql.EXPERIMENT_USER_CTR)
    a = compute_reference_bootstrap(counts[1], 1)
    b = compute_reference_bootstrap(counts[2], 2)
    replicates = studies.poisson_bootstrap(spark, sample_dir).toPandas()
    assert sorted(replicates.replicate) == list(range(2000))
    for column, expected in {"ctr_a": a, "ctr_b": b, "diff": b - a}.items():
        assert replicates[column].mean() == pytest.approx(
            expected.mean(), abs=0.1 * expected.std()
        )
        assert replicates[column].std() == pytest.approx(expected.std(), rel=0.06)


def test_confidence_intervals_match_bootstrap_percentiles(spark, sample_dir):
    counts = fetch_arm_counts(sample_dir, studies_sql.EXPERIMENT_USER_CTR)
    week_filter = "start_date = '2022-06-13' AND end_date = '2022-06-19'"
    week_experiments = fetch_sql_rows(
        sample_dir,
        f"SELECT experiment_id, control_group, test_group FROM experiments WHERE {week_filter}",
    )
    by_id = index_rows_by(
        experiments.bootstrap_intervals(spark, sample_dir), "experiment_id"
    )
    intervals = [
        (row, *row[:2]) for row in arms.pair_intervals(spark, sample_dir).collect()
    ]
    intervals += [
        (by_id[experiment_id], control, test)
        for experiment_id, control, test in week_experiments
    ]
    for row, control, test in intervals:
        differences = compute_reference_bootstrap(
            counts[test], 1
        ) - compute_reference_bootstrap(counts[control], 2)
        assert 0.012 < np.mean(differences < row.diff_low) < 0.04
        assert 0.012 < np.mean(differences > row.diff_high) < 0.04
    observed = fetch_sql_rows(sample_dir, experiments_sql.OBSERVED_RATE_CHANGES)
    assert_rows_equal([row[:4] for row in by_id.values()], observed)
    assert all((row.diff is None) == (row.diff_low is None) for row in by_id.values())


def test_single_unit_bootstrap_returns_original_rate_or_null(spark):
    ddl = "exp_group int, likes bigint, views bigint, weight bigint"
    single_unit_df = make_df(spark, ddl, [(1, 300, 1200, 1)])
    replicates = bootstrap.bootstrap_rates(
        pair_arms(single_unit_df, [(1, 2)]), PAIR, 1
    ).collect()
    outcomes = Counter((row.ctr_a, row.ctr_b, row.diff) for row in replicates)
    assert set(outcomes) == {(0.25, None, None), (None, None, None)}
    assert outcomes[None, None, None] / 2000 == pytest.approx(math.exp(-1), abs=0.04)
