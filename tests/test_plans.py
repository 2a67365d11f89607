"""Tests for every predefined query against its reference SQL on sample, edge-case and empty data."""

from __future__ import annotations

import pytest

from tests.ahead import run_cases_in_background
from tests.catalog import QUERIES, REFERENCE_SQL
from tests.compare import assert_matches_sql

# Random samples, model fits and approximations have no exact reference; other modules test their properties.
QUERIES_WITHOUT_SQL = {
    "aa_metric_calibration",
    "aa_replicate_tests",
    "aa_test_job",
    "approx_intraday_users",
    "approx_metric_quantiles",
    "approx_post_reach",
    "approx_rolling_active_users",
    "arm_normality",
    "arm_sample",
    "bootstrap_histograms",
    "bootstrap_intervals",
    "ctr_mixture_fit",
    "ctr_normality_test",
    "pair_calibration",
    "pair_intervals",
    "poisson_bootstrap",
    "smoothing_prior_fit",
    "treatment_response_model",
    "untreated_sample",
}


def run_and_compare(spark, query_name: str, data_dir: str) -> None:
    result_df = QUERIES[query_name](spark, data_dir)
    if query_name in REFERENCE_SQL:
        assert_matches_sql(result_df, data_dir, REFERENCE_SQL[query_name])
    else:
        assert all(
            value == value for row in result_df.collect() for value in row
        ), "NaN in the result"


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, odd_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}
    yield from run_cases_in_background(
        request,
        test_query,
        lambda name, folder: run_and_compare(spark, name, data_dirs[folder]),
    )


@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name, folder):
    outcomes(name=name, folder=folder)


def test_only_exempt_queries_lack_reference_sql():
    assert set(QUERIES) - set(REFERENCE_SQL) == QUERIES_WITHOUT_SQL
