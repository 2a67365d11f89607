"""Helpers for filtering and combining the feed and message event logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallywick.functions.clock import Period, bucket_start

USER_ATTRIBUTES = ("gender", "age", "os")

# Actions must match exactly: 'LIKE' or ' like' is a data quality issue for the intake job to report.
VIEW_COUNT_SQL = "count_if(action = 'view')"
LIKE_COUNT_SQL = "count_if(action = 'like')"
CTR = "try_divide(likes, views)"


def filter_by_periods(events: DataFrame, *periods: Period) -> DataFrame:
    """Filter to events in any of ``periods``, pruning partitions if the log is date-partitioned."""
    events = events.filter(" OR ".join(period.covers("time") for period in periods))
    if "event_date" in events.columns:
        events = events.filter(
            " OR ".join(period.touches("event_date") for period in periods)
        )
    return events


def with_day(events: DataFrame, col_name: str = "day") -> DataFrame:
    """Add the date of each event."""
    return events.drop(col_name).selectExpr("*", f"date(time) AS {col_name}")


def with_bucket(events: DataFrame) -> DataFrame:
    """Add ``ts``, the start of each event's 15-minute bucket."""
    return events.withColumn("ts", bucket_start("time"))


def union_logs(feed: DataFrame, messages: DataFrame | None = None) -> DataFrame:
    """Union both logs with an ``in_feed`` source flag, filling missing columns with null.

    Aggregating the union yields metrics for both products without a join.
    """
    events_df = feed.selectExpr("*", "true AS in_feed")
    if messages is not None:
        messages_df = messages.selectExpr("*", "false AS in_feed")
        events_df = events_df.unionByName(messages_df, allowMissingColumns=True)
    # The date partition column might be present in only one of the logs.
    return events_df.drop("event_date")


def explode_message_directions(messages: DataFrame) -> DataFrame:
    """Explode each message into a sender row (``outgoing``) and a receiver row, if it has one.

    ``user_id`` is the user the row belongs to and ``partner_id`` is the other participant.
    """
    stack_expr = "stack(2, true, sender_id, receiver_id, false, receiver_id, sender_id)"
    return (
        messages.withColumnRenamed("user_id", "sender_id")
        .selectExpr("*", f"{stack_expr} AS (outgoing, user_id, partner_id)")
        .filter("user_id IS NOT NULL")
        .drop("sender_id", "receiver_id")
    )


def get_latest_event_time(events: DataFrame) -> datetime | None:
    """Return the latest event timestamp, or ``None`` if there are no events."""
    return events.selectExpr("max(time)").first()[0]
