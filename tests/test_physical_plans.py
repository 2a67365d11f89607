"""Tests for the physical plan properties that keep operators efficient on large logs."""

from __future__ import annotations

import re

import pytest

from tallywick import execution
from tallywick.jobs import loads
from tallywick.jobs.inputs import read_logs
from tallywick.operators import activity, audience, kpis
from tallywick.operators.experiments import units
from tallywick.operators.monitoring import cooldown, day_week, intraday, metrics
from tallywick.plans import folder, reporting, studies
from tallywick.plans.defaults import LAST_BUCKET
from tallywick.sources.schemas import ALERT_CANDIDATES, EXPERIMENTS
from tests.compare import assert_rows_equal


def get_final_plan(df) -> str:
    """Execute ``df`` and return its final adaptive (AQE) physical plan, untruncated."""
    df.collect()
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    return re.sub(r"\+- == Initial Plan ==.*?\n\n", "\n", plan, flags=re.DOTALL)


def count_plan_nodes(df, node_pattern: str) -> int:
    plan_tree = get_final_plan(df).split("\n\n")[0]
    return len(re.findall(rf"\b{node_pattern}\b", plan_tree))


def test_period_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir):
    plan = get_final_plan(reporting.feed_daily_kpis(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(time,2022-06-28T00:00), LessThan(time,2022-07-05T00:00)"
        in plan
    )
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz>" in plan


def test_monitor_run_prunes_logs_to_three_date_partitions(spark, odd_dir, output):
    loads.intake(spark, *folder.get_log_paths(odd_dir), output)
    logs = metrics.map_logs_by_table(
        *read_logs(spark, f"{output}/feed", f"{output}/messages")
    )
    plan = get_final_plan(day_week.compare_bucket(logs, LAST_BUCKET))
    partition_filters = re.findall(r"PartitionFilters: .*", plan)
    assert len(partition_filters) == 2
    for condition in partition_filters:
        days = set(re.findall(r"\d{4}-\d\d-\d\d", condition))
        assert days == {"2022-06-28", "2022-07-04", "2022-07-05"}


def bucket_totals(feed, messages):
    return day_week.compute_monitored_totals(
        metrics.map_logs_by_table(feed, messages), day_week.ALL_RULE_SETS
    )


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [
        (intraday.intraday_metrics, 2),
        (audience.audience_overlap, 2),
        (activity.attribute_conflicts, 2),
        (kpis.dimension_daily_kpis, 3),
        (bucket_totals, 3),
        (audience.rolling_active_users, 4),
        (activity.activity_rollup, 6),
    ],
)
def test_operator_scans_each_log_once_without_joins(
    spark, sample_dir, operator, shuffles
):
    result_df = operator(*folder.logs(spark, sample_dir))
    assert (
        count_plan_nodes(result_df, "Scan parquet"),
        count_plan_nodes(result_df, r"\w+Join"),
    ) == (2, 0)
    assert count_plan_nodes(result_df, "Exchange") == shuffles


def make_skewed_logs(spark, num_users: int):
    """Return one day of logs in which every user views one post and messages user 0."""
    base_df = spark.range(num_users).selectExpr(
        "id AS user_id",
        "TIMESTAMP_NTZ '2022-07-01 12:00:00' AS time",
        "1 AS gender",
        "30 AS age",
        "'iOS' AS os",
    )
    return base_df.selectExpr("*", "'view' AS action"), base_df.selectExpr(
        "*", "0L AS receiver_id"
    )


def assert_shuffle_partitions(df, partition_key: str, target_partitions: int) -> None:
    num_partitions = max(
        target_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    shuffle_pattern = rf"hashpartitioning\(.*{partition_key}#.*, {num_partitions}\), REPARTITION_BY_NUM"
    assert re.search(shuffle_pattern, get_final_plan(df))


@pytest.mark.parametrize(("users", "tasks"), [(1000, 20), (3000, 60)])
def test_dimension_daily_kpis_shuffle_partitions_scale_with_log_size(
    spark, monkeypatch, users, tasks
):
    monkeypatch.setattr(execution, "TASK_ROWS", 100)
    result_df = kpis.dimension_daily_kpis(*make_skewed_logs(spark, users))
    assert_shuffle_partitions(result_df, "user_id", tasks)
    assert [row[3:] for row in result_df.collect()] == [
        (users, users, 0, 0.0, users, users)
    ] * 3


@pytest.mark.parametrize(("users", "tasks"), [(1000, 20), (3000, 60)])
def test_partner_count_shuffle_partitions_scale_with_message_volume(
    spark, monkeypatch, users, tasks
):
    monkeypatch.setattr(execution, "TASK_ROWS", 100)
    partners_df = activity.partner_activity(*make_skewed_logs(spark, users))
    result_df = activity.user_totals(partners_df.selectExpr("*", "true AS is_new"))
    assert_shuffle_partitions(result_df, "partner_id", tasks)
    assert sorted(row[1:] for row in result_df.collect()) == [
        (0, 1, 0, 1, 1, users, users),
        *((user_id, 1, 0, 1, 1, 0, 0) for user_id in range(1, users)),
    ]


def test_all_experiments_share_one_scan_and_two_shuffles(spark, sample_dir):
    experiments_df = folder.table(spark, sample_dir, EXPERIMENTS)
    result_df = units.experiment_units(folder.feed(spark, sample_dir), experiments_df)
    assert (
        count_plan_nodes(result_df, "Scan parquet"),
        count_plan_nodes(result_df, "BroadcastHashJoin"),
    ) == (2, 1)
    assert count_plan_nodes(result_df, "Exchange") == 2


def test_experiments_above_broadcast_limit_are_joined_on_arm_and_day(
    spark, odd_dir, monkeypatch
):
    input_dfs = folder.feed(spark, odd_dir), folder.table(spark, odd_dir, EXPERIMENTS)
    expected = units.experiment_units(*input_dfs).collect()
    monkeypatch.setattr(units, "_BROADCAST_EXPERIMENTS", 0)
    result_df = units.experiment_units(*input_dfs)
    assert re.search(
        r"Left keys \[2\]: \[exp_group#\d+, day#", get_final_plan(result_df)
    )
    assert_rows_equal(result_df, expected)


def test_cooldown_replay_scans_candidates_once(spark, sample_dir):
    decisions_df = cooldown.replay_alerts(
        folder.table(spark, sample_dir, ALERT_CANDIDATES)
    )
    assert count_plan_nodes(decisions_df, "Scan parquet") == 1


def test_arm_sample_applies_window_group_limit_before_each_shuffle(spark, sample_dir):
    assert (
        count_plan_nodes(studies.arm_sample(spark, sample_dir), "WindowGroupLimit") == 4
    )
