"""A/A calibration: estimate a test's false positive rate on two identically treated arms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.columns import named
from tallywick.operators.reshape import pad_missing_groups
from tallywick.operators.stats.means import compute_moments, run_t_tests
from tallywick.operators.stats.sampling import summarize_subsamples

SAMPLE_SIZE = 500
REPLICATES = 10_000
SIGNIFICANCE_LEVEL = 0.05


def replicate_tests(
    samples: DataFrame,
    by: Sequence[str],
    seed: int,
    size: int = SAMPLE_SIZE,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Run a Welch test per group and ``replicate``, each on a new sample of ``size`` per side."""
    subsample_stats_df = summarize_subsamples(
        samples, [*by, "side"], size, replicates, seed
    )
    groups_df = samples.select(*by).distinct()
    expected_keys_df = groups_df.selectExpr(
        "*", f"explode(sequence(0, {replicates - 1})) AS replicate"
    )
    moments_df = compute_moments(
        pad_missing_groups(subsample_stats_df, expected_keys_df),
        [*by, "replicate"],
        scatter="scatter",
    )
    return run_t_tests(moments_df, ["welch"]).drop("test")


def false_positive_rate(
    test_results: DataFrame, by: Sequence[str], significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute the percentage of :func:`replicate_tests` results that are significant.

    Undefined results count as not significant. With an unbiased traffic split and a valid test,
    the rate is close to ``significance``.
    """
    counts_df = test_results.groupBy(*by).agg(
        *named(
            n_a="max(n_a)",
            n_b="max(n_b)",
            replicates="count(*)",
            significant=f"count_if(p_value <= {significance}D)",
        )
    )
    return counts_df.selectExpr("*", "100 * significant / replicates AS fpr_pct")
