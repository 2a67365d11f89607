"""Hash bucketing of users for ratio metric tests; each bucket's pooled rate is one observation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.columns import named
from tallywick.functions.hashing import hash_bucket
from tallywick.operators.events import CTR
from tallywick.operators.experiments.units import build_frequency_profile
from tallywick.operators.reshape import join_group_summary, to_long, union_all
from tallywick.operators.stats.means import student_test
from tallywick.operators.stats.quantiles import (
    compute_cumulative_weights,
    discrete_quantile,
)
from tallywick.operators.stats.ranks import mann_whitney_test

NUM_BUCKETS = 50


def bucket_profile(
    units: DataFrame, by: Sequence[str] = ("exp_group",), num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Build the frequency profile of units per group and user ID hash ``bucket``."""
    return build_frequency_profile(
        units.withColumn("bucket", hash_bucket("user_id", num_buckets)), [*by, "bucket"]
    )


def bucket_table(profile: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Compute ``users``, pooled ``bucket_ctr`` and ``ctr9`` (90th-percentile rate) per bucket."""
    keys = [*by, "bucket"]
    pooled_df = profile.groupBy(*keys).agg(
        *named(
            users="sum(weight)",
            bucket_ctr="try_divide(sum(likes * weight), sum(views * weight))",
        )
    )
    rates_df = compute_cumulative_weights(
        profile.selectExpr(*keys, f"{CTR} AS value", "weight"), keys
    )
    p90_df = rates_df.groupBy(*keys).agg(discrete_quantile(0.9).alias("ctr9"))
    return join_group_summary(pooled_df, p90_df, keys, "left")


def bucket_tests(
    buckets: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = ("bucket_ctr", "ctr9"),
) -> DataFrame:
    """Run Student's t and Mann-Whitney tests on each ``metric`` of a side-labeled bucket table."""
    keys = [*by, "metric"]
    values_df = to_long(buckets, [*by, "side", "1L AS weight"], metrics)
    tests = {"student": student_test, "mann_whitney": mann_whitney_test}
    return union_all(
        test_func(values_df, keys).selectExpr(
            *keys, f"'{name}' AS test", "n_a", "n_b", "statistic", "p_value"
        )
        for name, test_func in tests.items()
    )
