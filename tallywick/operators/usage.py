"""Exact user and event counts for both products, for any grouping of the unioned event logs.

Events are pre-aggregated by user. This combines rows before the shuffle, avoids skew from a busy
day or a dominant OS, and turns the distinct user count into a plain count, which also works in
streaming queries. Spark prunes any counts that the caller does not select.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallywick.execution import repartition_by_row_count
from tallywick.functions.columns import named, sum_columns
from tallywick.operators.reshape import explode_dimensions

# The predicate for each count, used to build both an aggregate and a per-row 0/1 indicator.
_COUNT_CONDITIONS = {
    "feed_rows": "in_feed",
    "all_actions": "action IS NOT NULL",
    "views": "action = 'view'",
    "likes": "action = 'like'",
    "messages": "NOT in_feed",
}
_COUNT_AGGS = {
    name: f"count_if({condition})" for name, condition in _COUNT_CONDITIONS.items()
}
ROW_INDICATOR_EXPRS = {
    name: f"IF({condition}, 1, 0)" for name, condition in _COUNT_CONDITIONS.items()
}

# When both products are reported together, CTR is 0 for a period with only messenger activity,
# and null for a period with feed rows but no views.
COMBINED_CTR_SQL = "IF(users_feed = 0, 0D, try_divide(likes, views))"


def aggregate_user_usage(
    events_df: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Count events per group and user."""
    return events_df.groupBy(*keys, "user_id").agg(*named(**_COUNT_AGGS))


def roll_up_user_usage(user_usage_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up :func:`aggregate_user_usage` output to event and distinct user counts per group."""
    return user_usage_df.groupBy(*keys).agg(
        *sum_columns(*_COUNT_AGGS),
        *named(
            users_feed="count_if(feed_rows > 0)",
            viewers="count_if(views > 0)",
            likers="count_if(likes > 0)",
            users_messenger="count_if(messages > 0)",
        ),
    )


def aggregate_usage(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count events and distinct users per group."""
    return roll_up_user_usage(aggregate_user_usage(events_df, keys), keys)


def aggregate_usage_by_dimension(
    events_df: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute :func:`aggregate_usage` for each value of each dimension.

    Each event is attributed to the dimension values on its own row.
    """
    group_cols = [*keys, "dimension", "dimension_value"]
    # Co-locate each user's few dimension combinations first to avoid shuffling them per dimension.
    combinations_df = aggregate_user_usage(events_df, [*keys, *dimensions])
    combinations_df = repartition_by_row_count(
        combinations_df, events_df.count(), *keys, "user_id"
    )
    grouped_by_user = explode_dimensions(combinations_df, dimensions).groupBy(
        *group_cols, "user_id"
    )
    return roll_up_user_usage(
        grouped_by_user.agg(*sum_columns(*_COUNT_AGGS)), group_cols
    )
