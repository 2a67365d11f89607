"""Individual experiment analysis steps: per-arm summaries and statistical tests on arm pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywick.execution import broadcast_if_small, materialize
from tallywick.functions.clock import Period
from tallywick.functions.columns import named
from tallywick.jobs.studies import SEED, sample_units
from tallywick.operators.events import with_day
from tallywick.operators.experiments import bootstrap, buckets, calibration, comparisons
from tallywick.operators.experiments.units import (
    PAIR,
    pair_arms,
    build_frequency_profile,
    build_unit_table,
)
from tallywick.operators.experiments.user_metrics import arm_rates, metric_values
from tallywick.operators.monitoring.metrics import BY_OS
from tallywick.operators.stats import means, ranks, summaries
from tallywick.operators.stats.normality import run_shapiro_wilk_test
from tallywick.operators.stats.samples import to_observations
from tallywick.plans import folder
from tallywick.plans.defaults import AA_ARMS, AA_WEEK, AB_ARMS, AB_PAIRS, AB_WEEK

_T_TEST_COLUMNS = (*PAIR, "n_a", "n_b", "statistic", "df", "p_value")


def arm_traffic(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Count distinct users and rows per arm for each day of the experiment."""
    grouped_by_day_and_arm = with_day(
        folder.read_arm_rows(spark, data_dir, period)
    ).groupBy("day", "exp_group")
    return grouped_by_day_and_arm.agg(
        *named(users="count(DISTINCT user_id)", row_count="count(*)")
    )


def tested_arms_by_os(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Count users per monitored OS in the two tested arms, to check that they are balanced."""
    events_df = folder.read_arm_rows(spark, data_dir, period, AB_ARMS).filter(
        col("os").isin(*BY_OS.levels)
    )
    return events_df.groupBy("exp_group", "os").agg(
        *named(users="count(DISTINCT user_id)")
    )


def aa_user_metrics(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Compute likes, views and CTR per user in the two arms of the A/A test."""
    return build_unit_table(folder.read_arm_rows(spark, data_dir, period, AA_ARMS))


def untreated_sample(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Return one reproducible subsample of the size used in the A/A test."""
    return sample_units(
        aa_user_metrics(spark, data_dir, period), size=calibration.SAMPLE_SIZE
    )


def arm_summary(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute each arm's user count, totals, mean user CTR and pooled CTR."""
    return comparisons.arm_summary(
        build_unit_table(folder.read_arm_rows(spark, data_dir, period))
    )


def user_ctr_lift(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute the ratio of each user's CTR to their arm's pooled CTR."""
    events_df = folder.read_arm_rows(spark, data_dir, period)
    units_df = build_unit_table(events_df).join(
        broadcast_if_small(arm_rates(events_df)), "exp_group"
    )
    lift_expr = "try_divide(ctr, global_ctr) AS lift"
    return units_df.selectExpr("exp_group", "user_id", "global_ctr", lift_expr)


def views_box_summary(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute box plot statistics of views per user in each arm.

    Used to check whether the treatment affected the CTR denominator.
    """
    views_df = _load_unit_profile(spark, data_dir, period).withColumnRenamed(
        "views", "value"
    )
    return summaries.box_summary(views_df, ["exp_group"])


def arm_normality(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run the Shapiro-Wilk test on a sample of user CTRs from each arm."""
    sample_df = sample_units(
        build_unit_table(folder.read_arm_rows(spark, data_dir, period))
    )
    return run_shapiro_wilk_test(sample_df, "ctr", ["exp_group"])


def welch_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run Welch's t-test on mean user CTR."""
    return means.welch_test(
        _load_paired_metric_values(spark, data_dir, period, "ctr"), PAIR
    ).select(*_T_TEST_COLUMNS)


def student_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run Student's t-test on mean user CTR."""
    return means.student_test(
        _load_paired_metric_values(spark, data_dir, period, "ctr"), PAIR
    ).select(*_T_TEST_COLUMNS)


def smoothed_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run Welch's t-test on mean smoothed CTR."""
    return means.welch_test(
        _load_paired_metric_values(spark, data_dir, period, "smoothed_ctr"), PAIR
    ).select(*_T_TEST_COLUMNS)


def mann_whitney_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run the Mann-Whitney U test on user CTRs."""
    return ranks.mann_whitney_test(
        _load_paired_metric_values(spark, data_dir, period, "ctr"), PAIR
    )


def levene_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run Levene's test for equal variances on user CTRs."""
    return means.levene_test(
        _load_paired_metric_values(spark, data_dir, period, "ctr"), PAIR
    )


def bucket_tests(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Run Student's t-test and the Mann-Whitney U test on the pooled CTRs of 50 hash buckets."""
    return buckets.bucket_tests(
        _load_paired_buckets(spark, data_dir, period), PAIR, ["bucket_ctr"]
    )


def bucket_histograms(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute histograms of pooled bucket CTRs, using 20 bins shared by both arms of a pair."""
    bucket_ctrs_df = to_observations(
        _load_paired_buckets(spark, data_dir, period),
        "bucket_ctr",
        [*PAIR, "exp_group"],
    )
    return summaries.compute_histogram(bucket_ctrs_df, PAIR, ["exp_group"], bins=20)


def pair_intervals(
    spark: SparkSession, data_dir: str, period: Period = AB_WEEK
) -> DataFrame:
    """Compute the change in pooled CTR with its 95% bootstrap confidence interval."""
    paired_df = pair_arms(_load_unit_profile(spark, data_dir, period), AB_PAIRS)
    return bootstrap.bootstrap_intervals(paired_df, PAIR, SEED)


def pair_calibration(
    spark: SparkSession, data_dir: str, period: Period = AA_WEEK
) -> DataFrame:
    """Estimate the false positive rate of each tested pair in the pre-treatment week."""
    test_results_df = calibration.replicate_tests(
        _load_paired_metric_values(spark, data_dir, period, "ctr"), PAIR, SEED
    )
    return calibration.false_positive_rate(test_results_df, PAIR)


def _load_unit_profile(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    return build_frequency_profile(
        build_unit_table(folder.read_arm_rows(spark, data_dir, period))
    )


def _load_paired_metric_values(
    spark: SparkSession, data_dir: str, period: Period, metric: str
) -> DataFrame:
    return metric_values(
        pair_arms(_load_unit_profile(spark, data_dir, period), AB_PAIRS), PAIR, [metric]
    )


def _load_paired_buckets(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    units_df = build_unit_table(folder.read_arm_rows(spark, data_dir, period))
    return pair_arms(
        materialize(buckets.bucket_table(buckets.bucket_profile(units_df))), AB_PAIRS
    )
