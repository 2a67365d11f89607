"""Outbox table of messages queued for delivery to chat or email by a downstream consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallywick.sources import tables
from tallywick.sources.schemas import Schema

# ``subject`` is the message topic and part of the deduplication key. It distinguishes messages with
# the same time, channel and kind, and stays stable when late data changes the text between retries.
OUTBOX = Schema(
    "outbox",
    {
        "time": "timestamp_ntz",
        "channel": "string",
        "kind": "string",
        "text": "string",
        "subject": "string",
    },
)


def send(messages: DataFrame, path: str) -> None:
    """Append the messages that are not in the outbox yet."""
    tables.append_missing(
        OUTBOX.conform(messages), path, ["time", "channel", "kind", "subject"]
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages in the outbox."""
    return tables.read_log(spark, path, OUTBOX.ddl)
