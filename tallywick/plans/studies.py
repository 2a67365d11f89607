"""Query plans for one experiment week: user metrics, hypothesis tests, resampling and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywick.execution import materialize, make_scratch_path
from tallywick.functions.clock import Period
from tallywick.jobs import studies
from tallywick.jobs.studies import SEED
from tallywick.operators.events import CTR
from tallywick.operators.experiments import (
    bootstrap,
    buckets,
    calibration,
    comparisons,
    rate_models,
    user_metrics,
)
from tallywick.operators.experiments.units import (
    PAIR,
    pair_arms,
    build_frequency_profile,
    build_unit_table,
)
from tallywick.operators.reshape import to_long
from tallywick.operators.stats import means, ranks, summaries
from tallywick.operators.stats.quantiles import compute_approx_percentiles
from tallywick.operators.stats.samples import expand_arm_pairs
from tallywick.plans import folder
from tallywick.plans.defaults import AA_ARMS, AA_WEEK, AB_ARMS, AB_PAIRS, AB_WEEK
from tallywick.sources.schemas import FEED

_ARM_PAIR_KEYS = ("arm_a", "arm_b", "metric")
_MEAN_TEST_COLUMNS = ("n_a", "n_b", "mean_a", "mean_b", "statistic", "p_value")


def aa_test_job(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Run the A/A study and return the false-positive rate across 10,000 subsample tests."""
    output_path = make_scratch_path(spark, "aa-study")
    return studies.aa_study(
        spark, folder.path(data_dir, FEED), period, AA_ARMS, output_path
    )


def ab_test_job(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run the A/B study: six hypothesis tests comparing the control and test arms."""
    output_path = make_scratch_path(spark, "ab-study")
    return studies.ab_study(
        spark, folder.path(data_dir, FEED), period, AB_ARMS, output_path
    )


def linearized_test_job(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run the linearization study on both pairs of arms."""
    output_path = make_scratch_path(spark, "linearization-study")
    return studies.linearization_study(
        spark, folder.path(data_dir, FEED), period, AB_PAIRS, output_path
    )


def experiment_user_ctr(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Return likes, views and CTR per arm and user."""
    return build_unit_table(folder.read_arm_rows(spark, data_dir, period))


def arm_sample(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Return a deterministic sample of 1,000 users with views from each arm."""
    return studies.sample_units(
        build_unit_table(folder.read_arm_rows(spark, data_dir, period))
    )


def smoothed_user_ctr(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Smooth each user's CTR with their arm's pooled CTR, using both smoothing formulas."""
    events_df = folder.read_arm_rows(spark, data_dir, period)
    return user_metrics.smooth_units(
        build_unit_table(events_df).drop("ctr"), user_metrics.arm_rates(events_df)
    )


def linearized_user_likes(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute each user's linearized likes against each of the two control arms."""
    events_df = folder.read_arm_rows(spark, data_dir, period)
    control_arms = {f"lin_likes_{control}": control for control, _ in AB_PAIRS}
    units_df = build_unit_table(events_df).drop("ctr")
    return user_metrics.linearize_units(
        units_df, user_metrics.arm_rates(events_df), **control_arms
    )


def ctr_hash_buckets(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Hash users into 50 buckets per arm and return each bucket's pooled and p90 CTR."""
    units_df = build_unit_table(folder.read_arm_rows(spark, data_dir, period, AB_ARMS))
    return buckets.bucket_table(buckets.bucket_profile(units_df))


def experiment_histograms(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute histograms of the raw, smoothed and linearized metrics, with bins shared by both arms."""
    metrics_df = user_metrics.metric_values(
        _load_paired_profile(spark, data_dir, period, AB_ARMS), PAIR
    )
    histogram_df = summaries.compute_histogram(metrics_df, ["metric"], ["exp_group"])
    return histogram_df.withColumnRenamed("count", "users")


def ctr_box_summary(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute box plot statistics of user CTR for each arm."""
    ctr_df = _load_profile(spark, data_dir, period).selectExpr(
        "exp_group", f"{CTR} AS value", "weight"
    )
    return summaries.box_summary(ctr_df, ["exp_group"]).withColumnRenamed(
        "count", "users"
    )


def approx_metric_quantiles(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute approximate percentiles of CTR and linearized likes for each arm."""
    events_df = folder.read_arm_rows(spark, data_dir, period)
    arm_rates_df = user_metrics.arm_rates(events_df)
    units_df = user_metrics.linearize_units(
        build_unit_table(events_df), arm_rates_df, lin_likes=AB_ARMS[0]
    )
    metrics_df = to_long(units_df, ["exp_group"], ["ctr", "lin_likes"])
    return compute_approx_percentiles(
        metrics_df, ["exp_group", "metric"], [25, 50, 75, 90, 99]
    )


def pairwise_t_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run Welch's and Student's t-tests on likes, views and CTR for every pair of arms."""
    metrics_df = user_metrics.count_metric_values(
        _load_profile(spark, data_dir, period)
    )
    results_df = means.run_t_tests(
        means.compute_moments(
            expand_arm_pairs(metrics_df, "exp_group", ["metric"]), _ARM_PAIR_KEYS
        )
    )
    return results_df.select(
        *_ARM_PAIR_KEYS, "test", "n_a", "n_b", "statistic", "df", "p_value"
    )


def pairwise_rank_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run the Mann-Whitney U test on likes, views and CTR for every pair of arms."""
    metrics_df = user_metrics.count_metric_values(
        _load_profile(spark, data_dir, period)
    )
    return ranks.mann_whitney_test(
        expand_arm_pairs(metrics_df, "exp_group", ["metric"]), _ARM_PAIR_KEYS
    )


def pairwise_variance_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run Levene's test for equal variances on likes, views and CTR for every pair of arms."""
    metrics_df = user_metrics.count_metric_values(
        _load_profile(spark, data_dir, period)
    )
    deviations_df = materialize(
        means.compute_abs_median_deviations(metrics_df, ["metric", "exp_group"])
    )
    return means.run_levene_test(
        expand_arm_pairs(deviations_df, "exp_group", ["metric"]), _ARM_PAIR_KEYS
    )


def ctr_normality_test(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run the Shapiro-Wilk test on a persisted sample of 1,000 user CTRs from each A/B arm."""
    output_path = make_scratch_path(spark, "normality-study")
    return studies.normality_study(
        spark, folder.path(data_dir, FEED), period, AB_ARMS, output_path
    )


def smoothing_strength_sweep(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run the t-test on smoothed CTR for each combination of smoothing strength and formula."""
    paired_df = _load_paired_profile(spark, data_dir, period, AB_ARMS)
    results_df = comparisons.smoothing_sweep(paired_df, PAIR, [0, 1, 5, 10, 50, 100])
    return results_df.select("formula", "alpha", *_MEAN_TEST_COLUMNS)


def experiment_segment_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run the A/B test within each gender, age and OS segment."""
    results_df = comparisons.segment_tests(
        folder.read_arm_rows(spark, data_dir, period, AB_ARMS), *AB_ARMS
    )
    return results_df.select("dimension", "dimension_value", *_MEAN_TEST_COLUMNS)


def aa_replicate_tests(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Return the moments and test result for each of the A/A study's 10,000 subsamples."""
    ctr_df = user_metrics.metric_values(
        _load_paired_profile(spark, data_dir, period, AA_ARMS), PAIR, ["ctr"]
    )
    return calibration.replicate_tests(ctr_df, PAIR, SEED).select(
        "replicate",
        "n_a",
        "n_b",
        "mean_a",
        "mean_b",
        "var_a",
        "var_b",
        "statistic",
        "p_value",
    )


def aa_metric_calibration(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Compute the A/A false-positive rate for the raw, smoothed and linearized metrics."""
    metrics_df = materialize(
        user_metrics.metric_values(
            _load_paired_profile(spark, data_dir, period, AA_ARMS), PAIR
        )
    )
    results_df = calibration.replicate_tests(metrics_df, ["metric"], SEED)
    return calibration.false_positive_rate(results_df, ["metric"]).drop("replicates")


def poisson_bootstrap(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Generate 2,000 bootstrap replicates of both arms' pooled CTRs and their difference."""
    paired_df = _load_paired_profile(spark, data_dir, period, AB_ARMS)
    return bootstrap.bootstrap_rates(paired_df, PAIR, SEED).drop(*PAIR)


def bootstrap_histograms(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute histograms of both arms' bootstrapped pooled CTRs and their difference."""
    output_path = make_scratch_path(spark, "bootstrap-study")
    return studies.bootstrap_study(
        spark, folder.path(data_dir, FEED), period, AB_ARMS, output_path
    )


def ctr_mixture_fit(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Fit a two-component mixture model of user CTR to each A/B arm."""
    output_path = make_scratch_path(spark, "mixture-study")
    return studies.mixture_study(
        spark, folder.path(data_dir, FEED), period, AB_ARMS, output_path
    )


def smoothing_prior_fit(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Estimate each arm's smoothing strength and prior CTR from its user-level data."""
    return rate_models.fit_prior(_load_profile(spark, data_dir, period))


def treatment_response_model(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Model how user features affect CTR under treatment, and evaluate on held-out users."""
    output_path = make_scratch_path(spark, "response-study")
    return studies.response_study(
        spark, *folder.get_log_paths(data_dir), period, AB_ARMS, output_path
    )


def _load_profile(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    arms: Sequence[int] | None = None,
) -> DataFrame:
    return build_frequency_profile(
        build_unit_table(folder.read_arm_rows(spark, data_dir, period, arms))
    )


def _load_paired_profile(
    spark: SparkSession, data_dir: str, period: Period, arms: tuple[int, int]
) -> DataFrame:
    return pair_arms(_load_profile(spark, data_dir, period, arms), [arms])
