"""Tests for the output tables written by the experiment study jobs."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from tallywick.jobs import studies
from tallywick.plans import arms, arms_sql, studies_sql
from tallywick.plans.defaults import AA_WEEK, AB_WEEK
from tallywick.sources.schemas import SchemaError
from tests import brute_force
from tests.builders import make_event, make_feed_df
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.fixture
def feed(sample_dir):
    return f"{sample_dir}/feed_actions.parquet"


@pytest.fixture
def stored(spark, output):
    return lambda name: spark.read.parquet(f"{output}/{name}").drop("run")


def test_ab_study_writes_results_and_supporting_tables(
    spark, sample_dir, feed, output, stored
):
    def fetch_expected(sql: str, condition: str = "exp_group IN (1, 2)"):
        return fetch_sql_rows(sample_dir, f"FROM ({sql}) WHERE {condition}")

    assert_rows_equal(
        studies.ab_study(spark, feed, AB_WEEK, (1, 2), output), stored("tests")
    )
    assert_rows_equal(stored("arm_summary"), fetch_expected(arms_sql.ARM_SUMMARY))
    assert_rows_equal(
        stored("box_summary"), fetch_expected(studies_sql.CTR_BOX_SUMMARY)
    )
    assert_rows_equal(stored("buckets"), fetch_expected(studies_sql.CTR_HASH_BUCKETS))
    expected_histograms = fetch_expected(
        studies_sql.EXPERIMENT_HISTOGRAMS, "metric != 'lin_likes'"
    )
    assert_rows_equal(stored("histograms"), expected_histograms)
    assert stored("normality").where("p_value < 0.05").count() == 2
    assert stored("bootstrap").where("diff = ctr_b - ctr_a").count() == 2000
    totals = stored("bootstrap_histograms").groupBy("series").sum("replicates")
    assert_rows_equal(totals, [("ctr_a", 2000), ("ctr_b", 2000), ("diff", 2000)])


def test_bootstrap_histograms_match_stored_replicates(spark, feed, output, stored):
    histograms = studies.bootstrap_study(spark, feed, AB_WEEK, (1, 2), output)
    replicates = stored("bootstrap").toPandas()
    expected = []
    for series in ("ctr_a", "ctr_b", "diff"):
        counts, edges = (
            array.tolist() for array in np.histogram(replicates[series], 50)
        )
        expected += [(series, *row) for row in zip(range(50), edges, edges[1:], counts)]
    assert_rows_equal(histograms, expected)
    assert_rows_equal(stored("bootstrap_histograms"), expected)
    a, b = replicates.ctr_a, replicates.ctr_b
    overlap = a.min() <= b.max() and b.min() <= a.max()
    assert stored("bootstrap_overlap").first().overlap == overlap


def test_histogram_puts_constant_series_in_first_bin_and_omits_null_series(
    spark, output
):
    feed = make_feed_df(spark, [make_event(user, AB_WEEK.start) for user in range(50)])
    histograms = studies.bootstrap_study(spark, feed, AB_WEEK, (1, 2), output)
    assert_rows_equal(
        histograms, [("ctr_a", n, 0.0, 0.0, 0 if n else 2000) for n in range(50)]
    )


def test_aa_study_accepts_custom_sample_size_and_replicate_count(
    spark, feed, output, stored
):
    sizes = {"sample_size": 40, "replicates": 1200}
    study = studies.aa_study(
        spark, feed, AA_WEEK, (0, 1), output, **sizes, seed=3
    ).first()
    assert (study.n_a, study.n_b, study.replicates) == (40, 40, 1200)
    bin_counts = dict(stored("p_value_histogram").select("bin", "count").collect())
    assert sum(bin_counts.values()) == 1200 and max(bin_counts.values()) < 120
    assert_rows_equal(
        stored("ctr_histogram").select("exp_group").distinct(), [(0,), (1,)]
    )


def test_studies_of_different_arm_pairs_do_not_overwrite_each_other(
    spark, feed, output, stored
):
    for pairs in ([(0, 3)], [(1, 2)], [(1, 2)]):
        tests = studies.linearization_study(spark, feed, AB_WEEK, pairs, output)
    histogram_totals = (
        stored("pair_histograms").groupBy("control_group", "metric").sum("count")
    )
    assert histogram_totals.count() == 4
    sample_sizes = tests.selectExpr("control_group", "metric", "n_control + n_test")
    assert_rows_equal(histogram_totals.where("control_group = 1"), sample_sizes)


def test_normality_is_computed_from_stored_sample(spark, large_dir, output, stored):
    feed = f"{large_dir}/feed_actions.parquet"
    results = studies.normality_study(spark, feed, AB_WEEK, (1, 2), output).collect()
    sample = stored("normality_sample").toPandas().groupby("exp_group").ctr
    assert {(row.exp_group, row.n) for row in results} == {(1, 1000), (2, 1000)}
    for arm, _, *actual in results:
        expected = brute_force.shapiro_wilk(sample.get_group(arm))
        assert actual == pytest.approx(expected, rel=1e-6, abs=0)
    assert_rows_equal(
        arms.arm_normality(spark, large_dir).where("exp_group IN (1, 2)"), results
    )


def test_feed_without_exp_group_is_rejected(spark, output):
    with pytest.raises(SchemaError, match="exp_group is missing"):
        studies.ab_study(
            spark, make_feed_df(spark).drop("exp_group"), AB_WEEK, (1, 2), output
        )
    assert not Path(output).exists()
