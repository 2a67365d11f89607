"""Freshness checks for issues the monitors miss: outages, stale data and late-arriving rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallywick.functions.clock import (
    BUCKET,
    BUCKET_INTERVAL,
    steps_between,
    time_literal,
)
from tallywick.functions.columns import named
from tallywick.operators.events import union_logs, with_bucket
from tallywick.operators.monitoring.bands import HISTORY_DAYS
from tallywick.operators.monitoring.messages import format_heartbeat
from tallywick.operators.reshape import pad_missing_groups


def compute_bucket_presence(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``has_feed`` and ``has_messages`` flags for each non-empty bucket."""
    grouped = with_bucket(union_logs(feed, messages)).groupBy("ts")
    return grouped.agg(
        *named(has_feed="bool_or(in_feed)", has_messages="bool_or(NOT in_feed)")
    )


def find_data_gaps(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Find ranges of consecutive empty buckets in the feed log, the message log, or both.

    Empty buckets produce no rows and therefore no alerts. Only the time range between the first
    and last event across both logs is checked.
    """
    sources_expr = "stack(3, 'feed', has_feed, 'messages', has_messages, 'both', true)"
    window_spec = "PARTITION BY source ORDER BY ts"
    prev_data_end = (
        f"max(IF(heard, ts + {BUCKET_INTERVAL}, NULL))"
        f" OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # A gap ends at the source's next non-empty bucket, or at the end of the logs.
    return (
        compute_bucket_presence(feed, messages)
        .selectExpr("ts", f"{sources_expr} AS (source, heard)")
        .selectExpr(
            "source",
            f"coalesce({prev_data_end}, min(ts) OVER ({window_spec})) AS starts_at",
            f"IF(heard, ts, ts + {BUCKET_INTERVAL}) AS ends_at",
            f"heard OR lead(ts) OVER ({window_spec}) IS NULL AS is_end",
        )
        .filter("is_end AND starts_at < ends_at")
        .drop("is_end")
        .withColumn("buckets", steps_between("starts_at", "ends_at", BUCKET))
    )


def compute_run_heartbeats(
    feed: DataFrame, messages: DataFrame, first_run: datetime, last_run: datetime
) -> DataFrame:
    """For each 15-minute run, return the bucket each monitor evaluated and the data lag.

    The band monitor reads both logs with a 15-day lookback; the day/week monitor reads the feed
    from the start of the previous day. ``first_run`` and ``last_run`` must be aligned to
    15-minute boundaries.
    """
    first_run_sql = time_literal(first_run)
    last_run_sql = time_literal(last_run)
    monitors_expr = f"stack(2, 'band', true, {HISTORY_DAYS}, 'day_week', has_feed, 1)"
    last_visible_run = (
        f"CAST(date(ts) + (days + 1) AS TIMESTAMP_NTZ) - {BUCKET_INTERVAL}"
    )
    next_bucket = "lead(ts) OVER (PARTITION BY monitor ORDER BY ts)"
    # A bucket is a monitor's latest from when it closes until the next visible bucket starts.
    valid_from = f"greatest(ts + {BUCKET_INTERVAL}, {first_run_sql})"
    valid_to = f"least({next_bucket}, {last_visible_run}, {last_run_sql})"
    latest_buckets = (
        compute_bucket_presence(feed, messages)
        .selectExpr("ts", f"{monitors_expr} AS (monitor, sees, days)")
        .filter("sees")
        .select(
            "*",
            steps_between(first_run_sql, valid_from, BUCKET).alias("since"),
            steps_between(first_run_sql, valid_to, BUCKET).alias("until"),
        )
        .filter("since <= until")
        .selectExpr("monitor", "ts", "explode(sequence(since, until)) AS run")
    )
    runs = feed.sparkSession.range((last_run - first_run) // BUCKET + 1).toDF("run")
    bucket_end = f"checked_through + {BUCKET_INTERVAL}"
    return (
        pad_missing_groups(latest_buckets, runs)
        .groupBy(*named(run_at=f"{first_run_sql} + run * {BUCKET_INTERVAL}"))
        .agg(
            *named(
                checked_through="max(IF(monitor = 'band', ts, NULL))",
                day_week_bucket=f"max(IF(monitor = 'day_week', ts, NULL)) - {BUCKET_INTERVAL}",
            )
        )
        .select(
            "run_at",
            "checked_through",
            steps_between(bucket_end, "run_at", timedelta(minutes=1)).alias(
                "lag_minutes"
            ),
            format_heartbeat("checked_through").alias("text"),
            "day_week_bucket",
        )
    )


def find_late_data_revisions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return metrics changed by late data, with their value at bucket close and final value."""
    conditions = {
        "feed_rows": "in_feed",
        "views": "action = 'view'",
        "likes": "action = 'like'",
        "messages": "NOT in_feed",
    }
    is_on_time = f"ingested_at <= ts + {BUCKET_INTERVAL}"
    user_aggs = {}
    for name, condition in conditions.items():
        user_aggs[f"judged_{name}"] = f"count_if(timely AND {condition})"
        user_aggs[f"final_{name}"] = f"count_if({condition})"
    metric_templates = {
        "users_feed": "count_if({0}_feed_rows > 0)",
        "views": "sum({0}_views)",
        "likes": "sum({0}_likes)",
        "users_messenger": "count_if({0}_messages > 0)",
        "messages": "sum({0}_messages)",
    }
    metric_structs = ", ".join(
        f"struct('{name}' AS metric, {template.format('judged')} AS judged_value,"
        f" {template.format('final')} AS final_value)"
        for name, template in metric_templates.items()
    )
    return (
        with_bucket(union_logs(feed, messages))
        .selectExpr("*", f"{is_on_time} AS timely")
        .groupBy("ts", "user_id")
        .agg(*named(**user_aggs))
        .groupBy("ts")
        .agg(*named(versions=f"array({metric_structs})"))
        .selectExpr("ts", "inline(versions)")
        .filter("judged_value != final_value")
    )
