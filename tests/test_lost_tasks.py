"""Tests that jobs produce the same results and files when Spark retries partially run tasks."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tallywick.jobs import loads, studies
from tallywick.plans import folder, warehouse_sql
from tallywick.plans.defaults import AB_WEEK
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def failing_logs(spark, odd_dir):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure made up for the test.")
            yield batch.slice(len(batch) // 2)

    logs = folder.read_logs_with_ingestion_time(spark, odd_dir)
    return [
        log_df.repartition(2).mapInArrow(fail_on_first_attempt, log_df.schema)
        for log_df in logs
    ]


def test_partially_written_files_are_not_committed(
    spark, odd_dir, failing_logs, output
):
    defects_df = loads.intake(spark, *failing_logs, output)
    assert_matches_sql(defects_df, odd_dir, warehouse_sql.EVENT_LOG_INTAKE)


def test_random_sampling_is_deterministic_across_task_retries(
    spark, odd_dir, failing_logs, output
):
    retried_df, baseline_df = (
        studies.aa_study(
            spark, feed, AB_WEEK, (1, 2), output, sample_size=5, replicates=500
        )
        for feed in (failing_logs[0], folder.feed(spark, odd_dir))
    )
    assert_rows_equal(retried_df, baseline_df)
