"""Apply cooldown suppression to a stream of candidate alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywick.execution import materialize
from tallywick.operators.monitoring.cooldown import (
    CHECK_KEYS,
    COOLDOWN,
    last_firings,
    replay_alerts,
)
from tallywick.sources import tables
from tallywick.sources.readers import read_stream
from tallywick.sources.running import IncrementalAggregateTable
from tallywick.sources.schemas import ALERT_CANDIDATES
from tallywick.streaming.common import start

DECISIONS_DDL = f"{ALERT_CANDIDATES.ddl}, is_alert int, last_alert_time timestamp_ntz"


def start_alert_cooldown(
    spark: SparkSession,
    candidates: str,
    target: str,
    checkpoint: str,
    cooldown: timedelta = COOLDOWN,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each candidate alert to ``target`` with whether it fired and the previous firing time.

    Batches should arrive in event-time order. Duplicate candidates yield a single decision, and a
    late candidate that predates its check's last firing is recorded as suppressed.

    Each batch looks up the last firings of its checks in a state table under ``target`` and adds
    only new firings. This runs in the JVM; a stateful Python UDF would cost milliseconds per check.
    """
    state_path = f"{target}/_state/last_firings"
    firings_table = IncrementalAggregateTable(
        spark, state_path, ALERT_CANDIDATES.ddl, CHECK_KEYS, {"time": "max"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Firings are committed last, so a replay that sees its own has already appended its decisions.
        prior_firings_df = firings_table.lookup(batch_df.select(*CHECK_KEYS).distinct())
        decisions_df = materialize(replay_alerts(batch_df, cooldown, prior_firings_df))
        tables.append_missing(decisions_df, target, ["time", *CHECK_KEYS])
        firings_table.add(
            last_firings(decisions_df.filter("is_alert = 1")), batch_id + 1
        )

    stream_df = read_stream(spark, candidates, ALERT_CANDIDATES, files_per_batch)
    return start(
        spark, stream_df.writeStream.foreachBatch(process_batch), checkpoint, every
    )
