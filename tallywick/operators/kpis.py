"""Daily KPIs for the feed report and the app report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.execution import materialize
from tallywick.functions.columns import named
from tallywick.operators.events import (
    USER_ATTRIBUTES,
    CTR,
    LIKE_COUNT_SQL,
    VIEW_COUNT_SQL,
    union_logs,
    with_day,
)
from tallywick.operators.reshape import to_long
from tallywick.operators.stats.quantiles import (
    compute_cumulative_weights,
    discrete_quantile,
    linear_quantile,
)
from tallywick.operators.usage import (
    COMBINED_CTR_SQL,
    aggregate_usage_by_dimension,
    aggregate_usage,
)

# The metrics plotted in the four panels of each report's chart.
FEED_CHART_METRICS = ("dau", "likes", "views", "ctr")
APP_CHART_METRICS = (
    "unique_users_feed",
    "unique_users_mess",
    "all_actions",
    "messages_per_user",
)

MEMBER_KEYS = ("day", "is_user", "member_id")


def feed_daily_kpis(feed: DataFrame) -> DataFrame:
    """Compute active users, likes, views and click-through rate per day."""
    daily = aggregate_usage(with_day(union_logs(feed)), ["day"])
    return daily.selectExpr(
        "day", "users_feed AS dau", "likes", "views", f"{CTR} AS ctr"
    )


def app_daily_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute feed and messenger KPIs for each day with rows in either log.

    The ``*_per_user`` means include only the users who performed that action on that day.
    """
    daily = aggregate_usage(with_day(union_logs(feed, messages)), ["day"])
    post_counts = (
        with_day(feed).groupBy("day").agg(*named(posts="count(DISTINCT post_id)"))
    )
    return daily.join(post_counts, "day", "left").selectExpr(
        "day",
        "all_actions",
        "views",
        "likes",
        f"{COMBINED_CTR_SQL} AS ctr",
        "users_feed AS unique_users_feed",
        "coalesce(posts, 0) AS viewed_posts",
        "messages",
        "users_messenger AS unique_users_mess",
        "try_divide(likes, likers) AS likes_per_user",
        "try_divide(messages, users_messenger) AS messages_per_user",
        "try_divide(views, viewers) AS views_per_user",
    )


def daily_members(feed: DataFrame) -> DataFrame:
    """Count views and likes per day and member, which is a user (``is_user``) or a post."""
    members_sql = "stack(2, true, user_id, false, post_id) AS (is_user, member_id)"
    return (
        with_day(feed)
        .selectExpr("day", "action", members_sql)
        .filter("member_id IS NOT NULL")
        .groupBy(*MEMBER_KEYS)
        .agg(*named(views=VIEW_COUNT_SQL, likes=LIKE_COUNT_SQL))
    )


def daily_kpi_increments(members: DataFrame) -> DataFrame:
    """Compute per-day KPI increments from :func:`daily_members` rows.

    Only members not yet seen on that day (``is_new``) add to the distinct counts.
    """
    return members.groupBy("day").agg(
        *named(
            dau="count_if(is_new AND is_user)",
            viewed_posts="count_if(is_new AND NOT is_user)",
            views="sum(IF(is_user, views, 0))",
            likes="sum(IF(is_user, likes, 0))",
        )
    )


def unpivot_chart_metrics(daily: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the ``metrics`` columns of a daily table into ``(day, metric, value)`` rows."""
    return to_long(daily, ["day"], metrics)


def dimension_daily_kpis(
    feed: DataFrame, messages: DataFrame, dimensions: Sequence[str] = USER_ATTRIBUTES
) -> DataFrame:
    """Compute daily KPIs per dimension value, including null, without double-counting events."""
    daily = aggregate_usage_by_dimension(
        with_day(union_logs(feed, messages)), ["day"], dimensions
    )
    return daily.selectExpr(
        "day",
        "dimension",
        "dimension_value",
        "users_feed AS dau",
        "views",
        "likes",
        f"{CTR} AS ctr",
        "users_messenger AS senders",
        "messages",
    )


def daily_changes(
    feed: DataFrame, messages: DataFrame, lags: Sequence[int] = (1, 7)
) -> DataFrame:
    """Return the main daily KPIs with their values ``lags`` calendar days earlier and the ratios."""
    metrics = {
        "users_feed": "users_feed",
        "views": "views",
        "likes": "likes",
        "ctr": CTR,
        "users_msg": "users_messenger",
        "messages": "messages",
    }
    series = to_long(
        aggregate_usage(with_day(union_logs(feed, messages)), ["day"]), ["day"], metrics
    )
    lagged_values = (
        f"max(value) OVER (PARTITION BY metric ORDER BY unix_date(day)"
        f" RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING) AS day_{lag}_value"
        for lag in lags
    )
    ratios = (f"try_divide(value, day_{lag}_value) AS day_{lag}_ratio" for lag in lags)
    return series.selectExpr("*", *lagged_values).selectExpr("*", *ratios)


def user_action_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count events per day, action and user; sent messages use the action ``message``."""
    return (
        with_day(union_logs(feed, messages))
        .selectExpr("day", "IF(in_feed, action, 'message') AS action", "user_id")
        .filter("action IS NOT NULL")
        .groupBy("day", "action", "user_id")
        .agg(*named(actions="count(*)"))
    )


def actions_per_user_distribution(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum count per user, by day and action.

    A few automated accounts can heavily skew the mean; the quantiles reflect the typical user.
    """
    frequencies = materialize(
        user_action_counts(feed, messages)
        .groupBy("day", "action", *named(value="actions"))
        .agg(*named(weight="count(*)"))
    )
    return (
        compute_cumulative_weights(frequencies, ["day", "action"])
        .groupBy("day", "action")
        .agg(
            *named(
                users="sum(weight)", mean_actions="sum(value * weight) / sum(weight)"
            ),
            linear_quantile(0.5).alias("median_actions"),
            discrete_quantile(0.9).alias("p90_actions"),
            *named(max_actions="max(value)"),
        )
    )
