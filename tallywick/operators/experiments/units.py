"""Aggregate feed events into units and frequency profiles, by arm or by experiment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod

from tallywick.execution import materialize
from tallywick.functions.clock import Period
from tallywick.functions.columns import named, sum_columns
from tallywick.operators.events import (
    CTR,
    LIKE_COUNT_SQL,
    VIEW_COUNT_SQL,
    filter_by_periods,
    with_day,
)
from tallywick.operators.reshape import build_param_grid, pad_missing_groups

PAIR = ("control_group", "test_group")

# Broadcast threshold. Arm rows hold a few numbers and dates, so this is only a few megabytes.
_BROADCAST_EXPERIMENTS = 50_000
# Maximum number of per-arm period filters pushed down to the scan. Beyond this, arms share filters.
_ARM_FILTERS = 32


def filter_enrolled(
    feed: DataFrame, period: Period, arms: Sequence[int] | None = None
) -> DataFrame:
    """Filter the feed to rows in ``period`` that belong to ``arms`` (any arm by default)."""
    in_arms = (
        col("exp_group").isNotNull() if arms is None else col("exp_group").isin(*arms)
    )
    return filter_by_periods(feed, period).filter(in_arms)


def build_unit_table(feed: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Aggregate likes, views and CTR per group and user; a user in two arms is a unit in each."""
    counts = feed.groupBy(*by, "user_id").agg(
        *named(likes=LIKE_COUNT_SQL, views=VIEW_COUNT_SQL)
    )
    return counts.selectExpr("*", f"{CTR} AS ctr")


def build_frequency_profile(
    units: DataFrame, by: Sequence[str] = ("exp_group",)
) -> DataFrame:
    """Count the units in each group per distinct (likes, views) pair.

    The result is materialized eagerly, so downstream analyses share a single scan of the feed.
    """
    return materialize(
        units.groupBy(*by, "likes", "views").agg(*named(weight="count(*)"))
    )


def pair_arms(rows: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate per-arm rows for each (control, test) pair they belong to, as side ``a`` or ``b``.

    Every pair is padded with a row of nulls, so it is reported even if both arms are empty.
    """
    pair_structs = ", ".join(
        f"struct({control:d}, {test:d})" for control, test in dict.fromkeys(pairs)
    )
    explode_pairs_sql = f"inline(array({pair_structs})) AS (control_group, test_group)"
    sides = (
        rows.selectExpr("*", explode_pairs_sql)
        .selectExpr("*", "explode(array('a', 'b')) AS side")
        .filter("exp_group = IF(side = 'a', control_group, test_group)")
    )
    return pad_missing_groups(
        sides, build_param_grid(rows.sparkSession).selectExpr(explode_pairs_sql)
    )


def assign_experiments(rows: DataFrame, experiments: DataFrame) -> DataFrame:
    """Join each row to every experiment that uses its ``exp_group`` and is active on its ``day``."""
    arms = experiments.selectExpr(
        "experiment_id",
        "start_date",
        "end_date",
        "explode(array_distinct(array(control_group, test_group))) AS exp_group",
    )
    return _join_experiment_calendar(rows, arms, experiments.count())


def experiment_days(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Aggregate likes and views per experiment, side, user and day in one pass over the feed.

    Rows are aggregated per user-day and partitioned by user before the join to experiments, so
    downstream per-user steps need no shuffle, regardless of how many experiments overlap.
    """
    sides = experiment_sides(experiments)
    # ``least`` skips nulls, so an experiment that is still running gets a far-future end date.
    arm_ranges = sides.groupBy(pmod("exp_group", _ARM_FILTERS)).agg(
        *named(low="min(exp_group)", high="max(exp_group)", sides="count(*)"),
        *named(first="min(start_date)", last="max(least(end_date, DATE '9999-01-01'))"),
    )
    periods = {
        arm_range: Period.days(arm_range.first, arm_range.last)
        for arm_range in arm_ranges.collect()
    }
    scan_filter = " OR ".join(
        f"exp_group BETWEEN {arm_range.low} AND {arm_range.high} AND {period.covers('time')}"
        for arm_range, period in periods.items()
    )
    events = (
        filter_by_periods(feed, *periods.values()).filter(scan_filter)
        if periods
        else feed.filter("false")
    )
    user_days = build_unit_table(with_day(events), ["exp_group", "day"]).drop("ctr")
    experiment_count = sum(arm_range.sides for arm_range in periods) // 2
    return _join_experiment_calendar(
        user_days.repartition("user_id"), sides, experiment_count
    )


def experiment_units(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Aggregate likes and views per experiment, side (``a`` is the control arm) and user."""
    user_days = experiment_days(feed, experiments)
    units = user_days.groupBy("experiment_id", "side", "exp_group", "user_id")
    return units.agg(*sum_columns("likes", "views"))


def experiment_sides(experiments: DataFrame) -> DataFrame:
    """Unpivot each experiment into two rows, one per ``side`` with its ``exp_group``."""
    sides_sql = "stack(2, 'a', control_group, 'b', test_group) AS (side, exp_group)"
    return experiments.selectExpr("experiment_id", "start_date", "end_date", sides_sql)


def _join_experiment_calendar(
    rows: DataFrame, arms: DataFrame, experiments: int
) -> DataFrame:
    def join_active_arms(daily_rows: DataFrame, arms: DataFrame) -> DataFrame:
        is_active = "day >= start_date AND (day <= end_date OR end_date IS NULL)"
        return (
            daily_rows.join(arms, "exp_group")
            .filter(is_active)
            .drop("start_date", "end_date")
        )

    if experiments <= _BROADCAST_EXPERIMENTS:
        return join_active_arms(rows, broadcast(arms))
    # The arm alone has too low a cardinality for a shuffle key, so join on arm and day.
    calendar = materialize(
        join_active_arms(rows.select("exp_group", "day").distinct(), arms)
    )
    return rows.join(calendar, ["exp_group", "day"])
