"""Event-time handling and query startup helpers shared by all streams."""

from __future__ import annotations

import threading
from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywick.functions.clock import interval_literal, to_instant
from tallywick.operators.quality import LATE_ARRIVAL_THRESHOLD
from tallywick.sources.readers import read_stream
from tallywick.sources.schemas import ACTIONS, FEED_ARRIVALS, MESSAGE_ARRIVALS

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_QUERY_START_LOCK = threading.Lock()


def read_on_time_streams(
    spark: SparkSession,
    feed: str,
    messages: str,
    lateness: timedelta = LATE_ARRIVAL_THRESHOLD,
    columns: Collection[str] = ACTIONS.columns,
) -> tuple[DataFrame, DataFrame]:
    """Stream the feed and message logs, keeping rows ingested within ``lateness`` of event time.

    A watermark alone drops late rows inconsistently, depending on batch boundaries, and a
    future-dated row would close buckets early. Filtering on ingestion time is deterministic.
    Besides ``user_id`` and the two timestamps, each log only needs its columns listed in ``columns``.
    """
    required_columns = "user_id", "time", "ingested_at", *columns
    on_time_filter = f"ingested_at BETWEEN time AND time + {interval_literal(lateness)}"
    return (
        read_stream(spark, feed, FEED_ARRIVALS.only(*required_columns)).filter(
            on_time_filter
        ),
        read_stream(spark, messages, MESSAGE_ARRIVALS.only(*required_columns)).filter(
            on_time_filter
        ),
    )


def add_watermark(
    events_df: DataFrame, lateness: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Add the event-time column ``instant``, with a watermark delay of ``lateness``."""
    delay = f"{lateness.total_seconds():.0f} seconds"
    return events_df.withColumn("instant", to_instant("time")).withWatermark(
        "instant", delay
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if it is ``None``."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with _state_store_defaults(spark):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults, unless the session already configures them.

    On a cluster, use RocksDB because the users in a backlog may not fit in memory. In local mode,
    use one shuffle partition per core because each of the default 200 would commit files in every
    batch. A query copies the configuration when it starts, so the session is restored on exit.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        conf_key = "spark.sql.shuffle.partitions"
        conf_value = sc.defaultParallelism
    else:
        conf_key = "spark.sql.streaming.stateStore.providerClass"
        conf_value = ROCKSDB_PROVIDER
    with _QUERY_START_LOCK, ExitStack() as stack:
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, conf_value)
            stack.callback(spark.conf.unset, conf_key)
        yield
