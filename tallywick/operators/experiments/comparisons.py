"""Comparisons of a control and a test arm: sizes, scorecards, segments and results over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.execution import broadcast_if_small, materialize
from tallywick.functions.columns import named, sum_columns
from tallywick.functions.distributions import normal_two_sided_p_value
from tallywick.operators.events import USER_ATTRIBUTES, CTR
from tallywick.operators.experiments.units import build_unit_table
from tallywick.operators.experiments.user_metrics import (
    SMOOTHING_FORMULAS,
    USER_METRICS,
    metric_values,
    smoothed,
    with_pooled_rates,
)
from tallywick.operators.reshape import (
    explode_dimensions,
    expand_by_params,
    to_long,
    union_all,
)
from tallywick.operators.stats.means import (
    levene_test,
    compute_moments,
    run_t_tests,
    welch_test,
)
from tallywick.operators.stats.ranks import mann_whitney_test
from tallywick.operators.stats.samples import label_arm_sides


def arm_summary(units: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Compute each group's user count, total likes and views, mean user CTR and pooled CTR."""
    return units.groupBy(*by).agg(
        *named(
            users="count(user_id)",
            likes="coalesce(sum(likes), 0)",
            views="coalesce(sum(views), 0)",
            mean_ctr=f"avg({CTR})",
            global_ctr="try_divide(sum(likes), sum(views))",
        )
    )


def get_arm_memberships(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Flag, per group and user, whether they have any rows ``in_control`` and any ``in_test``."""
    grouped = df.groupBy(*by, "user_id")
    return grouped.agg(
        *named(in_control="bool_or(side = 'a')", in_test="bool_or(side = 'b')")
    )


def check_sample_ratio(memberships: DataFrame, by: Sequence[str]) -> DataFrame:
    """Test :func:`get_arm_memberships` for sample ratio mismatch against an equal split."""
    sizes_df = memberships.groupBy(*by).agg(
        *named(
            users_control="count_if(in_control)",
            users_test="count_if(in_test)",
            users_both="count_if(in_control AND in_test)",
        )
    )
    chi_square_expr = (
        "try_divide(pow(users_control - users_test, 2), users_control + users_test)"
    )
    # A chi-square variable with one degree of freedom is the square of a standard normal variable.
    stats_df = sizes_df.selectExpr("*", f"{chi_square_expr} AS statistic")
    return stats_df.withColumn("p_value", normal_two_sided_p_value("sqrt(statistic)"))


def build_scorecard(
    profile: DataFrame, by: Sequence[str], metrics: Sequence[str] = USER_METRICS
) -> DataFrame:
    """Run a Welch test on each user ``metric`` per group of a side-labeled profile."""
    return welch_test(metric_values(profile, by, metrics), [*by, "metric"])


def compare_by_all_methods(
    profile: DataFrame, buckets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Run six statistical tests on one comparison's side-labeled profile and bucket table.

    The tests detect different effects. A treatment that splits users into two subpopulations can
    leave the mean rate unchanged but still affect the variance, ranks and pooled bucket rates.
    """
    keys = [*by, "metric"]

    def select_metric(
        df: DataFrame, metric: str, value_expr: str, weight_expr: str = "weight"
    ) -> DataFrame:
        return to_long(
            df, [*by, "side", f"{weight_expr} AS weight"], {metric: value_expr}
        )

    rates_df = union_all(
        [
            select_metric(profile, "ctr", CTR),
            select_metric(buckets, "buckets", "bucket_ctr", "1L"),
        ]
    )
    smoothed_df = select_metric(
        with_pooled_rates(profile, by), "smoothed", smoothed("own_rate")
    )
    results = [
        run_t_tests(compute_moments(union_all([rates_df, smoothed_df]), keys)).filter(
            "test = IF(metric = 'buckets', 'student', 'welch')"
        ),
        levene_test(select_metric(profile, "ctr", CTR), keys).selectExpr(
            "*", "'levene' AS test"
        ),
        mann_whitney_test(rates_df, keys).selectExpr("*", "'mann_whitney' AS test"),
    ]
    return union_all(results).selectExpr(
        *by, "test || '_' || metric AS test", "n_a", "n_b", "statistic", "p_value"
    )


def smoothing_sweep(
    profile: DataFrame, by: Sequence[str], strengths: Sequence[int]
) -> DataFrame:
    """Run a Welch test on the smoothed rate for each ``formula`` and strength ``alpha``."""
    stack_args = ", ".join(
        f"'{formula}', {smoothed('own_rate', 'alpha', formula)}"
        for formula in SMOOTHING_FORMULAS
    )
    values_df = expand_by_params(
        with_pooled_rates(profile, by), alpha=strengths
    ).selectExpr(
        "*", f"stack({len(SMOOTHING_FORMULAS)}, {stack_args}) AS (formula, value)"
    )
    return welch_test(values_df, [*by, "formula", "alpha"])


def segment_tests(
    feed: DataFrame,
    control_arm: int,
    test_arm: int,
    dimensions: Sequence[str] = USER_ATTRIBUTES,
) -> DataFrame:
    """Run a Welch test on user rates for each dimension value; p-values are unadjusted.

    Each feed row is assigned to segments by its own attribute values.
    """
    segment_keys = ["dimension", "dimension_value"]
    units_df = build_unit_table(feed, ["exp_group", *dimensions]).repartition("user_id")
    rates_df = (
        explode_dimensions(
            label_arm_sides(units_df, "exp_group", control_arm, test_arm), dimensions
        )
        .filter("dimension_value IS NOT NULL")
        .groupBy(*segment_keys, "side", "user_id")
        .agg(*sum_columns("likes", "views"))
        .filter("views > 0")
        .selectExpr(*segment_keys, "side", f"{CTR} AS value", "1L AS weight")
    )
    return welch_test(rates_df, segment_keys)


def cumulative_welch_test(user_days: DataFrame) -> DataFrame:
    """Run a Welch test per experiment and day on the cumulative data from ``experiment_days``.

    A user's rate is valid from one active day until their next. Users with the same rate and
    interval are aggregated before intervals are exploded into days, so inactive users cost little.
    """
    user_window = "PARTITION BY experiment_id, side, user_id ORDER BY day"
    cumulative_window = f"OVER ({user_window} ROWS UNBOUNDED PRECEDING)"
    intervals_df = materialize(
        user_days.selectExpr(
            "*",
            f"try_divide(sum(likes) {cumulative_window}, sum(views) {cumulative_window}) AS value",
            f"lead(day) OVER ({user_window}) AS until",
        )
        .groupBy("experiment_id", "side", "value", *named(since="day"), "until")
        .agg(*named(weight="count(*)"))
    )
    calendars_df = intervals_df.groupBy("experiment_id").agg(
        *named(calendar="collect_set(since)")
    )
    valid_days_expr = (
        "filter(calendar, day -> day >= since AND (day < until OR until IS NULL))"
    )
    values_df = intervals_df.join(broadcast_if_small(calendars_df), "experiment_id")
    return welch_test(
        values_df.selectExpr("*", f"explode({valid_days_expr}) AS day"),
        ["experiment_id", "day"],
    )
