"""CUPED variance reduction, using pre-experiment CTR as the covariate (Deng et al., 2013)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallywick.execution import broadcast_if_small, materialize
from tallywick.functions.columns import named
from tallywick.operators.events import with_day
from tallywick.operators.experiments.units import experiment_sides, build_unit_table
from tallywick.operators.reshape import pad_missing_groups
from tallywick.operators.stats.means import welch_test

_IN_EXPERIMENT_SQL = (
    "d.exp_group = exp_group AND d.day >= start_date AND (d.day > end_date) IS NOT TRUE"
)


def rates_with_pre_period(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute experiment CTR ``y`` and pre-period CTR ``x`` per experiment, side and user with views.

    ``x`` covers all of the user's earlier rows, in any arm or none, and is null without views. The
    feed is scanned once into a small array of daily counts per user, reused for every experiment.
    """
    user_days = build_unit_table(with_day(feed), ["exp_group", "day"])
    user_histories = user_days.groupBy("user_id").agg(
        *named(days="collect_list(struct(exp_group, day, likes, views))")
    )
    user_arms = user_histories.selectExpr(
        "days", "explode(array_distinct(days.exp_group)) AS exp_group"
    )
    units = user_arms.join(
        broadcast_if_small(experiment_sides(experiments)), "exp_group"
    )
    rates_sql = f"struct({_rate_sql(_IN_EXPERIMENT_SQL)} AS y, {_rate_sql('d.day < start_date')} AS x)"
    return units.selectExpr(
        "experiment_id", "side", f"inline(array({rates_sql}))"
    ).dropna(subset="y")


def cuped_tests(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run Welch's t-test on ``y - theta * (x - mean x)`` for every experiment, even if empty.

    ``theta`` is the slope of y on x over both arms, or 0 if x is constant. A missing x is imputed
    with the mean. ``variance_ratio`` is the fraction of y's variance left after the adjustment.
    """
    units = materialize(rates_with_pre_period(feed, experiments))
    units = pad_missing_groups(units, experiments.select("experiment_id"))
    cuped_params = units.groupBy("experiment_id").agg(
        *named(
            theta="IF(min(x) < max(x), regr_slope(y, x), 0D)",
            mean_x="avg(x)",
            raw_scatter="IF(min(y) < max(y), var_pop(y) * count(y), NULL)",
        )
    )
    cuped_params = broadcast_if_small(cuped_params)
    adjusted_values = units.join(cuped_params, "experiment_id").selectExpr(
        "experiment_id",
        "side",
        "y - theta * coalesce(x - mean_x, 0) AS value",
        "1L AS weight",
    )
    sum_of_squares = (
        "coalesce((n_a - 1) * var_a, 0) + coalesce((n_b - 1) * var_b, 0)"
        " + coalesce(try_divide(pow(mean_b - mean_a, 2) * n_a * n_b, n_a + n_b), 0)"
    )
    tests = welch_test(adjusted_values, ["experiment_id"]).join(
        cuped_params, "experiment_id"
    )
    return tests.selectExpr("*", f"({sum_of_squares}) / raw_scatter AS variance_ratio")


def _rate_sql(condition: str) -> str:
    """Return SQL for a user's CTR over the elements ``d`` of ``days`` that match ``condition``."""
    likes, views = (
        f"aggregate(days, 0L, (total, d) -> total + IF({condition}, d.{action}, 0))"
        for action in ("likes", "views")
    )
    return f"try_divide({likes}, {views})"
