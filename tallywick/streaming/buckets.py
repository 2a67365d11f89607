"""Close 15-minute buckets within the micro-batch that completes them.

Spark's built-in watermark advances only between batches, so an initial backfill would load every
user and bucket in the history into state at once. Here each batch is a regular aggregation,
regardless of backlog size, and only the buckets that are still open carry over to the next batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tallywick.execution import run_concurrently, materialize
from tallywick.functions.clock import Period, floor_to_bucket, time_literal
from tallywick.functions.columns import named, sum_columns
from tallywick.operators.events import get_latest_event_time, with_bucket
from tallywick.sources import tables


def foreach_closed_bucket(
    events_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    lateness: timedelta,
    state_path: str,
    handler: Callable[[DataFrame, Period], None],
) -> DataStreamWriter:
    """Sum ``measures`` by ``keys`` and bucket ``ts``, and pass closed buckets to ``handler``.

    A bucket closes once the stream sees an event ``lateness`` past its end; rows that arrive for it
    afterwards are dropped. ``handler`` receives the sums and the closed period, which is contiguous
    with the previous one. A replayed batch passes it the same arguments again. Open buckets are
    stored at ``state_path``, with the next bucket to close in the ``due`` column.
    """

    def close_buckets(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        measure_cols = named(**{name: f"bigint({name})" for name in measures})
        bucketed_df = with_bucket(batch_df).select(
            "ts", *keys, *measure_cols, "time", *named(due="ts")
        )
        # State alternates between two partitions, so a replayed batch reads the same input state.
        state_df = tables.read_table_or_empty(
            spark, f"{state_path}/run={(batch_id - 1) % 2}", bucketed_df.schema
        )
        if max_event_time := get_latest_event_time(state_df):
            bucketed_df = bucketed_df.filter(
                f"time >= {time_literal(floor_to_bucket(max_event_time - lateness))}"
            )
        grouped = bucketed_df.unionByName(state_df).groupBy("ts", *keys)
        aggregated_df = materialize(
            grouped.agg(
                *sum_columns(*measures), *named(due="min(due)", time="max(time)")
            )
        )
        next_due_bucket, max_event_time = aggregated_df.selectExpr(
            "min(due)", "max(time)"
        ).first()
        if max_event_time is None:
            return
        closed_period = Period(
            next_due_bucket, floor_to_bucket(max_event_time - lateness)
        )
        open_df = aggregated_df.filter(
            f"ts >= {time_literal(closed_period.end)}"
        ).withColumn(
            "due", expr(time_literal(max(closed_period.start, closed_period.end)))
        )
        tasks = [lambda: tables.write_run(open_df, state_path, str(batch_id % 2))]
        if closed_period.start < closed_period.end:
            closed_df = aggregated_df.filter(closed_period.covers("ts")).drop(
                "due", "time"
            )
            tasks.append(lambda: handler(closed_df, closed_period))
        run_concurrently(spark, *tasks)

    return events_df.writeStream.foreachBatch(close_buckets)
