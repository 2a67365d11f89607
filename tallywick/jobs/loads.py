"""Warehouse load jobs for the date-partitioned event logs and the tables derived from them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from tallywick.execution import (
    TASK_BYTES,
    run_concurrently,
    configured,
    materialize,
    small_tasks,
    repartition_across_cores,
)
from tallywick.functions.clock import DAY, Period
from tallywick.jobs.inputs import read_logs
from tallywick.operators import activity, quality, restatement, sketches
from tallywick.operators.events import (
    USER_ATTRIBUTES,
    filter_by_periods,
    union_logs,
    with_day,
)
from tallywick.operators.reshape import union_all
from tallywick.sources import files, tables
from tallywick.sources.readers import Source, read_table
from tallywick.sources.running import IncrementalAggregateTable
from tallywick.sources.schemas import FEED_ARRIVALS, MESSAGE_ARRIVALS, Schema
from tallywick.sources.targets import TargetTable

ROLLUP = Schema(
    "rollup",
    {"event_date": "date", "dimension": "string", "dimension_value": "string"}
    | dict.fromkeys(activity.MEASURES, "bigint"),
)
SKETCHES = "day date, product string, sketch binary"

_COUNTED = ("action", "receiver_id")
_ROLLED_UP = (*_COUNTED, *USER_ATTRIBUTES)
_PARTNERS = "event_date date, user_id bigint, outgoing boolean, partner_id bigint"
# Maximum concurrent date partition writers per task. Beyond this, the task sorts its rows by date.
_OPEN_DAYS = 16


def intake(
    spark: SparkSession, feed: Source, messages: Source, output: str
) -> DataFrame:
    """Ingest a batch of both logs into date-partitioned tables and count defects in those tables.

    Rows are written unchanged to ``feed`` and ``messages`` under ``output``. Late-arriving rows go
    to their event date's partition, and replayed or overlapping batches add no duplicates.
    """

    def ingest_log(
        name: str, log_df: DataFrame, count_defects: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        path = f"{output}/{name}"
        batch_df = with_day(log_df, "event_date")
        tables.append_ingestion_batch(batch_df, path, "event_date", "ingested_at")
        stored_df = tables.read_table_or_empty(spark, path, batch_df.schema)
        return count_defects(stored_df).selectExpr(f"'{name}' AS source", "*")

    logs = [
        ("feed", read_table(spark, feed, FEED_ARRIVALS), quality.feed_defects),
        (
            "messages",
            read_table(spark, messages, MESSAGE_ARRIVALS),
            quality.message_defects,
        ),
    ]
    # Row groups are not splittable, so their size sets the minimum input size of a read task.
    parquet_conf = {"parquet.block.size": TASK_BYTES}
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_DAYS}
    with small_tasks(spark), configured(spark, parquet_conf | writer_conf):
        defect_counts = run_concurrently(
            spark, *(partial(ingest_log, *log) for log in logs)
        )
    # Duplicate detection keeps nearly one group per row in memory, on both sides of the shuffle.
    with small_tasks(
        spark, max(files.size(spark, f"{output}/{name}") for name, *_ in logs)
    ):
        return materialize(union_all(defect_counts))


def daily_load(
    spark: SparkSession, run_date: date, feed: Source, messages: Source, target: str
) -> DataFrame:
    """Roll up the day before ``run_date`` by gender, age and os into ``target``, and return it."""
    days = [run_date - DAY]
    rollup = _rollup_target(spark, target)
    _load_days(*read_logs(spark, feed, messages, columns=_ROLLED_UP), days, rollup)
    return rollup.read(days)


def backfill(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    period: Period | None = None,
    days_per_step: int = 60,
) -> DataFrame:
    """Backfill the daily rollup for every day in the logs, or in ``period``, and return the table.

    After each step, the loaded days are recorded with a checksum of their source rows. A restart
    skips a day only if it exists in the target and its checksum still matches, so days whose source
    rows changed are reloaded. Days in ``period`` with no source rows are cleared.
    """
    feed, messages = read_logs(spark, feed, messages, period, _ROLLED_UP)
    rollup = _rollup_target(spark, target)
    loaded_df = rollup.read().select("event_date")
    progress_path = rollup.state_path("checksums")
    checksums_df = materialize(
        quality.compute_daily_checksums(union_logs(feed, messages))
    )
    progress_df = tables.read_table_or_empty(spark, progress_path, checksums_df.schema)
    pending_df = checksums_df.subtract(
        progress_df.join(loaded_df, "event_date", "left_semi")
    )
    pending_df = pending_df.select("event_date")
    if period is not None:
        loaded_in_period_df = loaded_df.filter(period.touches("event_date"))
        pending_df = pending_df.union(
            loaded_in_period_df.subtract(checksums_df.select("event_date"))
        )
    days = sorted(day for (day,) in pending_df.collect())
    for start in range(0, len(days), days_per_step):
        done_df = checksums_df.filter(
            ~col("event_date").isin(days[start + days_per_step :])
        )
        progress_df = materialize(
            progress_df.join(done_df, "event_date", "left_anti").union(done_df)
        )
        _load_days(feed, messages, days[start : start + days_per_step], rollup)
        tables.write_run(progress_df.repartition(1), progress_path, "current")
    return rollup.read()


def restate_rollup(
    spark: SparkSession, feed: Source, messages: Source, target: str, output: str
) -> DataFrame:
    """Reconcile the daily rollup against the full logs and return all corrections.

    Only days that differ are overwritten, and stored days with no source rows are cleared. Each
    restatement is a numbered ``run`` of ``corrections`` under ``output``. The comparison is saved
    before the table is modified, so a restart completes the run and reports each correction once.
    """
    recomputed_df = activity.activity_rollup(
        *read_logs(spark, feed, messages, columns=_ROLLED_UP)
    )
    rollup = _rollup_target(spark, target)
    findings_path = f"{output}/_state/findings"
    corrections_path = f"{output}/corrections"

    def apply_restatement(run_id: int) -> DataFrame:
        comparison_df = spark.read.parquet(f"{findings_path}/run={run_id}")
        restated_df = restatement.extract_new_rollup(comparison_df)
        corrections_df = restatement.build_corrections(comparison_df)
        if days := restatement.find_changed_days(
            restatement.side_by_side(rollup.read(), restated_df)
        ):
            rollup.replace_days(restated_df.filter(col("event_date").isin(days)), days)
        tables.write_run(corrections_df, corrections_path, str(run_id))
        return corrections_df

    run_ids = [
        int(path.rpartition("=")[2])
        for path in files.glob_paths(spark, f"{corrections_path}/run=*")
    ]
    run_id, recovered_corrections = max(run_ids, default=0) + 1, []
    if files.has_data(spark, f"{findings_path}/run={run_id}"):
        recovered_corrections.append(apply_restatement(run_id))
        run_id += 1
    comparison_df = materialize(restatement.side_by_side(rollup.read(), recomputed_df))
    if restatement.find_changed_days(comparison_df):
        tables.write_run(comparison_df, findings_path, str(run_id))
        apply_restatement(run_id)
    return union_all(
        [*recovered_corrections, restatement.build_corrections(comparison_df)]
    )


def store_user_days(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    period: Period | None = None,
) -> DataFrame:
    """Write the six activity measures per user and day, for the full logs or for ``period``."""
    contacts_df = activity.partner_activity(
        *read_logs(spark, feed, messages, period, _COUNTED)
    )
    user_days_df = activity.user_totals(contacts_df.withColumn("is_new", lit(True)))
    _overwrite_date_partitions(
        user_days_df.hint("rebalance", "event_date"), target, "event_date", period
    )
    return tables.read_table_or_empty(spark, target, user_days_df.schema)


def merge_user_activity(
    spark: SparkSession, load_id: int, feed: Source, messages: Source, target: str
) -> None:
    """Merge an incremental load, including late-arriving rows, into the daily user activity table.

    Loads are numbered from 1. Each writes only its own counts and previously unseen partners, and
    replaying a load is a no-op. Use :func:`read_user_activity` to read the table.
    """
    partners_table = IncrementalAggregateTable(
        spark, f"{target}/_state/partners", _PARTNERS, activity.CONTACT_KEYS
    )
    contacts_df = activity.partner_activity(
        *read_logs(spark, feed, messages, columns=_COUNTED)
    )
    contacts_df = partners_table.mark_new(materialize(contacts_df))
    increments_df = activity.user_totals(contacts_df).withColumn(
        "last_load", lit(load_id)
    )
    # Write the totals first: once the partners are stored, they no longer count as new.
    _user_activity_table(spark, target).add(increments_df, load_id)
    partners_table.add(contacts_df.filter("is_new AND partner_id IS NOT NULL"), load_id)


def read_user_activity(spark: SparkSession, target: str) -> DataFrame:
    """Read the six activity measures per user and day, with the ``last_load`` that updated them."""
    return _user_activity_table(spark, target).read()


def store_user_sketches(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    period: Period | None = None,
) -> DataFrame:
    """Write daily user sketches per product, for all days or ``period``; return the full table."""
    sketches_df = sketches.build_daily_sketches(
        *read_logs(spark, feed, messages, period, columns=())
    )
    _overwrite_date_partitions(
        repartition_across_cores(sketches_df, "day"), target, "day", period
    )
    return tables.read_table_or_empty(spark, target, SKETCHES)


def _rollup_target(spark: SparkSession, target: str) -> TargetTable:
    return TargetTable(spark, target, ROLLUP, "event_date")


def _user_activity_table(spark: SparkSession, target: str) -> IncrementalAggregateTable:
    measures_ddl = ", ".join(f"{measure} bigint" for measure in activity.MEASURES)
    schema = f"event_date date, user_id bigint, {measures_ddl}, last_load int"
    aggregations = dict.fromkeys(activity.MEASURES, "sum") | {"last_load": "max"}
    return IncrementalAggregateTable(
        spark, target, schema, activity.USER_DAY_KEYS, aggregations
    )


def _overwrite_date_partitions(
    rows: DataFrame, target: str, day: str, period: Period | None
) -> None:
    tables.replace_values(rows, target, day, period.dates if period else ())


def _load_days(
    feed: DataFrame, messages: DataFrame, days: Sequence[date], rollup: TargetTable
) -> None:
    period = Period.days(min(days), max(days))
    date_filter = to_date("time").isin(*days)
    logs = (
        filter_by_periods(log_df, period).filter(date_filter)
        for log_df in (feed, messages)
    )
    rollup.replace_days(activity.activity_rollup(*logs), days)
