"""The six metrics that the band monitor checks for each 15-minute bucket."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallywick.functions.clock import slot_label
from tallywick.functions.columns import named
from tallywick.operators.events import union_logs, with_bucket
from tallywick.operators.reshape import to_long
from tallywick.operators.usage import COMBINED_CTR_SQL, aggregate_usage

INTRADAY_METRICS = (
    "users_feed",
    "views",
    "likes",
    "ctr",
    "users_messenger",
    "messages",
)


def intraday_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute metrics per non-empty bucket; a log with no rows in a bucket yields zeros."""
    return derive_intraday_metrics(
        aggregate_usage(with_bucket(union_logs(feed, messages)), ["ts"])
    )


def derive_intraday_metrics(bucket_usage: DataFrame) -> DataFrame:
    """Derive the metrics from batch or streaming ``aggregate_usage`` output keyed by ``ts``."""
    return bucket_usage.select(
        "ts",
        *named(event_date="date(ts)"),
        slot_label("ts").alias("hm"),
        "users_feed",
        "views",
        "likes",
        *named(ctr=COMBINED_CTR_SQL),
        "users_messenger",
        "messages",
    )


def to_metric_series(
    bucket_metrics: DataFrame, metrics: Iterable[str] = INTRADAY_METRICS
) -> DataFrame:
    """Unpivot to long format: ``ts``, ``event_date``, ``hm``, ``metric`` and ``value``."""
    return to_long(bucket_metrics, ["ts", "event_date", "hm"], list(metrics))
