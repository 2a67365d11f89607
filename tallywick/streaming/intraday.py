"""Compute 15-minute metrics and band alerts from the feed and message streams."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from tallywick.execution import run_concurrently, materialize
from tallywick.functions.clock import BUCKET_LENGTH, Period, from_instant, time_literal
from tallywick.functions.columns import named
from tallywick.operators.events import union_logs
from tallywick.operators.monitoring.bands import check_against_bands, with_deviation
from tallywick.operators.monitoring.intraday import (
    derive_intraday_metrics,
    to_metric_series,
)
from tallywick.operators.monitoring.messages import build_band_messages
from tallywick.operators.quality import LATE_ARRIVAL_THRESHOLD
from tallywick.operators.usage import (
    ROW_INDICATOR_EXPRS,
    roll_up_user_usage,
    aggregate_user_usage,
)
from tallywick.sources import outbox, tables
from tallywick.streaming.buckets import foreach_closed_bucket
from tallywick.streaming.common import start, read_on_time_streams, add_watermark

INTRADAY_DDL = (
    "ts timestamp_ntz, event_date date, hm string, users_feed bigint, views bigint, likes bigint,"
    " ctr double, users_messenger bigint, messages bigint"
)
BAND_CHECKS_DDL = (
    "metric string, ts timestamp_ntz, value double, low double, median double, up double,"
    " is_alert int"
)
_BAND_LIMITS_DDL = "metric string, hm string, low double, median double, up double"


def aggregate_user_buckets(
    feed: DataFrame, messages: DataFrame, lateness: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count events per user and bucket, emitting each bucket once the watermark passes its end.

    The watermark delay is ``lateness``. State is one small row per user and open bucket,
    distributed across all tasks, rather than a set of all users under a single key.
    """
    events_df = add_watermark(union_logs(feed, messages), lateness)
    return aggregate_user_usage(events_df, [window("instant", BUCKET_LENGTH)])


def compute_bucket_metrics(user_usage_df: DataFrame) -> DataFrame:
    """Compute the six bucket metrics from an :func:`aggregate_user_buckets` stream or micro-batch."""
    buckets_df = roll_up_user_usage(user_usage_df, ["window"])
    return derive_intraday_metrics(
        buckets_df.withColumn("ts", from_instant("window.start"))
    )


def start_intraday_metrics(
    spark: SparkSession,
    feed: str,
    messages: str,
    target: str,
    checkpoint: str,
    lateness: timedelta = LATE_ARRIVAL_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Append the six metrics of each bucket to ``target`` when the bucket closes."""

    def append_metrics(user_usage_df: DataFrame, _closed_period: Period) -> None:
        tables.append_missing(
            derive_intraday_metrics(roll_up_user_usage(user_usage_df, ["ts"])),
            target,
            ["ts"],
            "ts",
        )

    events_df = union_logs(*read_on_time_streams(spark, feed, messages, lateness))
    indicators_df = events_df.select("*", *named(**ROW_INDICATOR_EXPRS))
    state_path = f"{target}/_state/open_visits"
    writer = foreach_closed_bucket(
        indicators_df,
        ["user_id"],
        list(ROW_INDICATOR_EXPRS),
        lateness,
        state_path,
        append_metrics,
    )
    return start(spark, writer, checkpoint, every)


def start_band_alerts(
    spark: SparkSession,
    feed: str,
    messages: str,
    bands: str,
    since: datetime,
    output: str,
    checkpoint: str,
    channel: str = "alerts",
    lateness: timedelta = LATE_ARRIVAL_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Check each bucket from ``since`` onward against the stored bands when it closes.

    Under ``output``, all checks go to ``band_checks`` and alerts to ``outbox``. The bands are
    reloaded for every batch, so the daily job can overwrite them while the stream runs.
    """
    since_filter = f"time >= {time_literal(since)}"
    streams = [
        stream_df.filter(since_filter)
        for stream_df in read_on_time_streams(spark, feed, messages, lateness)
    ]

    def evaluate_batch(user_usage_df: DataFrame, _batch_id: int) -> None:
        series_df = to_metric_series(compute_bucket_metrics(user_usage_df))
        bands_df = tables.read_table_or_empty(spark, bands, _BAND_LIMITS_DDL)
        checks_df = materialize(
            with_deviation(check_against_bands(series_df, bands_df))
        )
        alerts_df = build_band_messages(checks_df.filter("is_alert = 1"), channel)
        run_concurrently(
            spark,
            lambda: tables.append_missing(
                checks_df, f"{output}/band_checks", ["ts", "metric"], "ts"
            ),
            lambda: outbox.send(alerts_df, f"{output}/outbox"),
        )

    writer = aggregate_user_buckets(*streams, lateness).writeStream.foreachBatch(
        evaluate_batch
    )
    return start(spark, writer, checkpoint, every)
