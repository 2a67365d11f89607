"""Data quality checks for the event logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tallywick.functions.clock import interval_literal
from tallywick.functions.columns import named
from tallywick.operators.events import with_day

LATE_ARRIVAL_THRESHOLD = timedelta(minutes=30)


def feed_defects(feed: DataFrame) -> DataFrame:
    """Count daily feed rows, duplicates, null post IDs, invalid action/OS values and late rows."""
    return _count_quality_issues(
        feed, "post_id IS NULL", "(action IN ('view', 'like')) IS NOT TRUE"
    )


def message_defects(messages: DataFrame) -> DataFrame:
    """Count daily messages, duplicates, null receiver IDs, invalid OS values and late rows."""
    return _count_quality_issues(messages, "receiver_id IS NULL", "false")


def compute_daily_checksums(events: DataFrame) -> DataFrame:
    """Compute an order-independent ``checksum`` of each day's rows."""
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in events.columns)
    checksum_expr = f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28, 0)))"
    return events.groupBy(*named(event_date="date(time)")).agg(
        *named(checksum=checksum_expr)
    )


def _count_quality_issues(
    log: DataFrame, missing_target_sql: str, invalid_action_sql: str
) -> DataFrame:
    log = with_day(log, "event_date")
    # Events have no ID, so rows that match on every column except ``ingested_at`` are duplicates.
    dedup_keys = [column for column in log.columns if column != "ingested_at"]
    distinct_events = log.groupBy(*dedup_keys).agg(
        *named(
            copies="count(*)",
            late=f"count_if(ingested_at > time + {interval_literal(LATE_ARRIVAL_THRESHOLD)})",
        )
    )
    return distinct_events.groupBy("event_date").agg(
        *named(
            row_count="sum(copies)",
            repeated_rows="sum(copies - 1)",
            no_target=f"sum(IF({missing_target_sql}, copies, 0))",
            odd_action=f"sum(IF({invalid_action_sql}, copies, 0))",
            odd_os="sum(IF(os IN ('iOS', 'Android'), 0, copies))",
            late_rows="sum(late)",
        )
    )
