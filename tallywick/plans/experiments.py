"""Analyze all experiments in the ``experiments`` table in a single scan of the feed.

Every experiment is reported, including those whose arms have no data yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.execution import materialize
from tallywick.jobs.studies import SEED
from tallywick.operators.experiments import bootstrap, buckets, comparisons, units
from tallywick.operators.experiments.variance_reduction import cuped_tests
from tallywick.operators.reshape import pad_missing_groups
from tallywick.plans import folder
from tallywick.sources.schemas import EXPERIMENTS

_EXPERIMENT_KEYS = ("experiment_id",)
_SIDE_KEYS = ("experiment_id", "side")
_SAMPLE_SIZE_EXPRS = ("n_a AS n_control", "n_b AS n_test")


def experiment_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size, mean per-user CTR and global CTR for each experiment arm."""
    units_df, sides_df = _load_units(spark, data_dir)
    return comparisons.arm_summary(
        pad_missing_groups(units_df, sides_df), _SIDE_KEYS
    ).selectExpr(
        "experiment_id",
        "IF(side = 'a', 'control', 'test') AS arm",
        "* EXCEPT (experiment_id, side)",
    )


def experiment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch and for users assigned to both arms."""
    experiments_df = folder.table(spark, data_dir, EXPERIMENTS)
    daily_df = units.experiment_days(folder.feed(spark, data_dir), experiments_df)
    memberships_df = pad_missing_groups(
        comparisons.get_arm_memberships(daily_df, _EXPERIMENT_KEYS),
        experiments_df.select(*_EXPERIMENT_KEYS),
    )
    return comparisons.check_sample_ratio(memberships_df, _EXPERIMENT_KEYS)


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's effect and Welch's t-test on raw, smoothed and linearized CTR."""
    return comparisons.build_scorecard(
        _load_unit_profile(spark, data_dir), _EXPERIMENT_KEYS
    ).selectExpr(
        "experiment_id",
        "metric",
        *_SAMPLE_SIZE_EXPRS,
        "mean_b - mean_a AS effect",
        "statistic",
        "p_value",
    )


def experiment_variance_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment's per-user CTR using CUPED, with pre-experiment CTR as the covariate."""
    experiments_df = folder.table(spark, data_dir, EXPERIMENTS)
    return cuped_tests(folder.feed(spark, data_dir), experiments_df).selectExpr(
        "experiment_id",
        *_SAMPLE_SIZE_EXPRS,
        "theta",
        "variance_ratio",
        "mean_b - mean_a AS effect",
        "statistic",
        "p_value",
    )


def experiment_bucket_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment's pooled and 90th-percentile CTR across 50 hash buckets."""
    units_df, sides_df = _load_units(spark, data_dir)
    buckets_df = buckets.bucket_table(
        buckets.bucket_profile(units_df, _SIDE_KEYS), _SIDE_KEYS
    )
    return buckets.bucket_tests(
        materialize(pad_missing_groups(buckets_df, sides_df)), _EXPERIMENT_KEYS
    )


def experiment_running_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on each experiment's cumulative data as of each day."""
    experiments_df = folder.table(spark, data_dir, EXPERIMENTS)
    daily_df = units.experiment_days(folder.feed(spark, data_dir), experiments_df)
    return comparisons.cumulative_welch_test(daily_df).selectExpr(
        "experiment_id",
        "day",
        *_SAMPLE_SIZE_EXPRS,
        "mean_a AS mean_control",
        "mean_b AS mean_test",
        "statistic",
        "p_value",
    )


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's change in global CTR with a 95% bootstrap confidence interval."""
    intervals_df = bootstrap.bootstrap_intervals(
        _load_unit_profile(spark, data_dir), _EXPERIMENT_KEYS, SEED
    )
    return intervals_df.withColumnsRenamed(
        {"ctr_a": "ctr_control", "ctr_b": "ctr_test"}
    )


def _load_units(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the units of all experiments and every ``(experiment_id, side)`` pair."""
    experiments_df = folder.table(spark, data_dir, EXPERIMENTS)
    units_df = units.experiment_units(folder.feed(spark, data_dir), experiments_df)
    return units_df, units.experiment_sides(experiments_df).select(*_SIDE_KEYS)


def _load_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    units_df, sides_df = _load_units(spark, data_dir)
    return pad_missing_groups(
        units.build_frequency_profile(units_df, [*_SIDE_KEYS, "exp_group"]), sides_df
    )
