"""Tests for the memory usage and I/O of the load jobs, measured with Spark task metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

import pyarrow.parquet as pq
import pytest

from tallywick import execution
from tallywick.functions.clock import DAY
from tallywick.jobs import loads
from tallywick.plans import folder
from tests.builders import (
    MINUTE,
    NOON,
    list_data_files,
    make_event,
    make_feed_df,
    make_messages_df,
    write_data_dir,
)
from tests.compare import assert_rows_equal


def collect_task_metrics(spark, action: Callable[[], object]) -> list:
    """Run ``action`` and return the metrics of every Spark task it launches."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_tasks = [
        store.taskList(stage_id, 0, 10**6)
        for stage_id in {s for j in jobs for s in j.stageIds}
    ]
    return [
        tasks.apply(n).taskMetrics().get()
        for tasks in stage_tasks
        for n in range(tasks.size())
    ]


@pytest.mark.parametrize("rows", [30_000, 90_000])
def test_intake_task_size_stays_bounded_as_input_grows(
    spark, output, monkeypatch, rows
):
    for module in (execution, loads):
        monkeypatch.setattr(module, "TASK_BYTES", 32 * 1024, raising=False)
    # The task size is scaled down here, so AQE's 1 MB minimum partition size must be lowered too.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
    users = spark.range(rows, numPartitions=1).selectExpr("xxhash64(id) AS user_id")
    feed = users.crossJoin(make_feed_df(spark, [make_event()]).drop("user_id"))
    defects = []

    def run_intake() -> None:
        defects.extend(
            loads.intake(spark, feed, make_messages_df(spark), output).collect()
        )

    tasks = collect_task_metrics(spark, run_intake)
    assert_rows_equal(defects, [("feed", NOON.date(), rows, 0, 0, 0, 0, 0)])
    assert max(task.shuffleWriteMetrics().recordsWritten() for task in tasks) < 10_000
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 10_000
    write_tasks = [task for task in tasks if task.outputMetrics().recordsWritten()]
    assert [task.peakExecutionMemory() for task in write_tasks] == [0]
    (file,) = list_data_files(output)
    assert pq.read_metadata(f"{output}/{file}").num_row_groups > 1


def test_intake_counts_nulls_and_duplicates_when_days_exceed_concurrent_write_limit(
    spark, output
):
    times = [NOON - days * DAY for days in range(40)]
    null_fields = dict.fromkeys(
        ["user_id", "post_id", "action", "gender", "age", "os", "exp_group"]
    )
    rows = [
        make_event(time=t, ingested_at=t + n * MINUTE, **null_fields)
        for n in (0, 0, 31)
        for t in times
    ]
    feed = make_feed_df(spark, [*rows, *[make_event(time=None)] * 2]).coalesce(1)
    expected = [("feed", time.date(), 3, 2, 3, 3, 3, 1) for time in times]
    defects = loads.intake(spark, feed, make_messages_df(spark), output)
    assert_rows_equal(defects, [*expected, ("feed", None, 2, 1, 0, 0, 0, 0)])
    assert_rows_equal(spark.read.parquet(f"{output}/feed").drop("event_date"), feed)


def test_small_tasks_keeps_lower_limits_and_restores_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), execution.small_tasks(session):
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_merge_reads_logs_stored_partners_and_shuffle_output_once(
    spark, tmp_path, output
):
    rows = [make_event(user, receiver_id=user + 1) for user in range(100)]
    data_dir = write_data_dir(tmp_path, {"feed_actions": rows, "message_actions": rows})
    log_paths = folder.get_log_paths(data_dir)
    # Load 2 also reads each stored message's sender and receiver. Both loads read a few one-row markers.
    for load, min_records in [(1, 200), (2, 400)]:
        tasks = collect_task_metrics(
            spark, partial(loads.merge_user_activity, spark, load, *log_paths, output)
        )
        assert (
            min_records
            <= sum(task.inputMetrics().recordsRead() for task in tasks)
            < min_records + 10
        )
        shuffle_records = sum(
            task.shuffleWriteMetrics().recordsWritten() for task in tasks
        )
        assert (
            sum(task.shuffleReadMetrics().recordsRead() for task in tasks)
            <= shuffle_records
        )


def test_merge_handles_nulls_duplicates_and_empty_loads(spark, output):
    edge_cases = [
        make_event(action=None, receiver_id=None),
        *[make_event(receiver_id=1)] * 2,
    ]
    for load, rows in enumerate(
        [[], edge_cases, [], [*edge_cases, make_event(2, receiver_id=None)], []],
        start=1,
    ):
        logs = make_feed_df(spark, rows), make_messages_df(spark, rows)
        loads.merge_user_activity(spark, load, *logs, output)
    assert_rows_equal(
        loads.read_user_activity(spark, output),
        [(NOON.date(), 1, 4, 0, 4, 1, 4, 1, 4), (NOON.date(), 2, 1, 0, 0, 0, 0, 0, 4)],
    )


def test_row_estimate_reflects_partition_pruning_without_scanning_files(spark, output):
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS id", "id % 4 AS part"
    )
    df.write.parquet(output, partitionBy="part")
    log, estimates = spark.read.parquet(output), []
    logs = log, log.filter("part = 0 AND id > 0")
    assert (
        collect_task_metrics(
            spark, lambda: estimates.extend(map(execution.expected_rows, logs))
        )
        == []
    )
    assert estimates == pytest.approx([40_000, 10_000], rel=0.2)
    assert execution.expected_rows(log.selectExpr("explode(array(1, 2, 3))")) == 120_000
