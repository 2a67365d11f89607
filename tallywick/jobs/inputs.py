"""Shared reader for the feed and message logs used by most jobs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.clock import Period
from tallywick.operators.events import filter_by_periods
from tallywick.sources.readers import Source, read_table
from tallywick.sources.schemas import FEED, MESSAGES


def read_logs(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    period: Period | None = None,
    columns: Collection[str] = (*FEED.columns, *MESSAGES.columns),
) -> tuple[DataFrame, DataFrame]:
    """Read both logs, validate their schemas and filter them to ``period`` if given.

    Each log requires only ``user_id``, ``time`` and those of its schema's columns in ``columns``.
    """
    feed = read_table(spark, feed, FEED.only("user_id", "time", *columns))
    messages = read_table(spark, messages, MESSAGES.only("user_id", "time", *columns))
    if period is None:
        return feed, messages
    return filter_by_periods(feed, period), filter_by_periods(messages, period)
