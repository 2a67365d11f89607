"""Audience metrics per product: daily overlap, rolling active users and cohort retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallywick.functions.columns import named
from tallywick.operators.events import explode_message_directions, union_logs, with_day

TRAILING_DAYS = (1, 7, 30)

_PRODUCT_FILTERS = {"feed": "reads", "messenger": "writes", "app": "true"}


def audience_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily users by segment: feed only, messenger only, both products and receive only."""
    user_days_df = (
        with_day(union_logs(feed, explode_message_directions(messages)))
        .groupBy("day", "user_id")
        .agg(*named(reads="bool_or(in_feed)", writes="bool_or(outgoing IS TRUE)"))
    )
    return user_days_df.groupBy("day").agg(
        *named(
            feed_only="count_if(reads AND NOT writes)",
            messenger_only="count_if(writes AND NOT reads)",
            both_products="count_if(reads AND writes)",
            receive_only="count_if(NOT reads AND NOT writes)",
        )
    )


def rolling_active_users(
    feed: DataFrame, messages: DataFrame, periods: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count exact distinct feed, messenger and app users over trailing windows ending each day."""
    next_visit_exprs = (
        f"lead(IF({condition}, day, NULL)) IGNORE NULLS"
        f" OVER (PARTITION BY user_id ORDER BY day) AS next_{product}"
        for product, condition in _PRODUCT_FILTERS.items()
    )
    stack_args = ", ".join(
        f"'{name}', {condition}, next_{name}"
        for name, condition in _PRODUCT_FILTERS.items()
    )
    visits_df = (
        _user_active_days(feed, messages)
        .selectExpr("*", *next_visit_exprs)
        .selectExpr(
            "day",
            f"stack({len(_PRODUCT_FILTERS)}, {stack_args}) AS (product, visited, next_visit)",
        )
    )
    counts_df = count_rolling_users(visits_df, ["product"], periods, "visited")
    return counts_df.filter("has_rows").drop("has_rows")


def count_rolling_users(
    visits: DataFrame,
    by: Sequence[str],
    periods: Sequence[int],
    condition: str = "true",
) -> DataFrame:
    """Compute ``users_N``, the exact distinct users in the trailing N days, per group and day.

    ``visits`` has one row per group, user and ``day``, with the date of that user's ``next_visit``.
    Each user is counted through their latest visit, which is valid until the next one. Visits are
    aggregated by day and gap length before being exploded into dates, so a longer window adds no
    user-level work. ``has_rows`` flags the days that are present in ``visits``.
    """
    count_exprs = {
        f"users_{days}": f"sum(IF(days_ago < {days}, users, 0))" for days in periods
    }
    valid_days_expr = f"least(datediff(next_visit, day), {max(periods)})"
    return (
        visits.groupBy(*by, "day", *named(stands=valid_days_expr))
        .agg(*named(users=f"count_if({condition})"))
        .selectExpr("*", "explode(sequence(0, stands - 1)) AS days_ago")
        .groupBy(*named(day="date_add(day, days_ago)"), *by)
        .agg(*named(**count_exprs, has_rows="bool_or(days_ago = 0)"))
    )


def retention(feed: DataFrame, messages: DataFrame, last_day: date) -> DataFrame:
    """Compute daily retention per product and first-visit cohort through ``last_day``.

    Of a cohort's ``cohort_users``, ``active_users`` were active on ``day_number`` and
    ``remaining_users`` on that day or later. The logs must not extend past ``last_day``. Users are
    aggregated to counts before days without activity are filled in.
    """
    date_bound_exprs = {
        f"{agg_func}_{product}": f"{agg_func}(IF({condition}, day, NULL)) OVER (PARTITION BY user_id)"
        for product, condition in _PRODUCT_FILTERS.items()
        for agg_func in ("min", "max")
    }
    stack_args = ", ".join(
        f"'{p}', {condition}, min_{p}, max_{p}"
        for p, condition in _PRODUCT_FILTERS.items()
    )
    unpivot_expr = f"stack({len(_PRODUCT_FILTERS)}, {stack_args}) AS (product, visited, cohort_date, last_seen)"
    counts_df = (
        _user_active_days(feed, messages)
        .select("*", *named(**date_bound_exprs))
        .selectExpr("day", unpivot_expr)
        .filter("visited")
        .groupBy("product", "cohort_date", "day")
        .agg(*named(active="count(*)", leaving="count_if(day = last_seen)"))
    )
    cohort_window = "OVER (PARTITION BY product, cohort_date ORDER BY day)"
    cohort_cols = named(
        cohort_users=f"first(active) {cohort_window}",
        gone=f"sum(leaving) {cohort_window}",
        quiet_days=f"coalesce(datediff(lead(day) {cohort_window}, day) - 1, datediff('{last_day}', day))",
    )
    filled_df = counts_df.select("*", *cohort_cols).selectExpr(
        "*", "explode(sequence(0, quiet_days)) AS later"
    )
    return filled_df.selectExpr(
        "product",
        "cohort_date",
        "datediff(day, cohort_date) + later AS day_number",
        "cohort_users",
        "IF(later = 0, active, 0) AS active_users",
        "cohort_users - gone + IF(later = 0, leaving, 0) AS remaining_users",
        "active_users / cohort_users AS retention",
    )


def _user_active_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return active user-days, flagged for feed use (``reads``) and messages sent (``writes``)."""
    grouped = with_day(union_logs(feed, messages)).groupBy("user_id", "day")
    return grouped.agg(*named(reads="bool_or(in_feed)", writes="bool_or(NOT in_feed)"))
