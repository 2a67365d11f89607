"""Tests for shared scratch directories, size-limited broadcasts and concurrent actions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tallywick import execution


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path, second_path = (
        execution.make_scratch_path(cluster_session, "job") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path


def test_only_local_session_falls_back_to_temp_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(make_stub_session("yarn", {}))
    local_session = make_stub_session("local[2]", {})
    assert execution.get_shared_dir(local_session) == execution.get_shared_dir(
        local_session
    )


@pytest.mark.parametrize(("max_bytes", "hinted"), [(10_000, True), (100, False)])
def test_adds_broadcast_hint_only_below_size_limit(spark, max_bytes, hinted):
    joined_df = spark.range(1000).join(
        execution.broadcast_if_small(spark.range(50), max_bytes), "id"
    )
    assert (
        "strategy=broadcast" in str(joined_df._jdf.queryExecution().optimizedPlan())
    ) == hinted
    assert joined_df.count() == 50


def test_run_concurrently_raises_after_other_actions_finish(spark):
    row_counts = []

    def count_rows():
        row_counts.append(spark.range(3).count())

    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, lambda: 1 / 0, count_rows)
    assert row_counts == [3]
