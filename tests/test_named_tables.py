"""Tests for jobs that write to existing catalog tables, including rollup restatement."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallywick.functions.clock import DAY
from tallywick.jobs import loads, reports
from tallywick.sources import tables
from tallywick.sources.schemas import SchemaError
from tallywick.sources.targets import TargetTable
from tests.builders import (
    NOON,
    list_data_files,
    make_event,
    make_feed_df,
    make_messages_df,
)
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("side_by_side")

RUN_DATE = date(2022, 7, 5)
THREE_DAY_EVENTS = [make_event(time=NOON - days * DAY) for days in range(3)]
# July 2 is unchanged, July 3's row is deleted, July 4's view becomes a like, and July 5 is new.
CORRECTED_EVENTS = [
    THREE_DAY_EVENTS[2],
    make_event(action="like"),
    make_event(time=NOON + DAY),
]
EXPECTED_CORRECTIONS = [
    (3, "views", 1, 0),
    (4, "views", 1, 0),
    (4, "likes", 0, 1),
    (5, "views", 0, 1),
]


def create_rollup_table(spark, base_dir, layout: str) -> str:
    table_name = f"rollup_{uuid.uuid4().hex}"
    columns = ", ".join(["note string", *reversed(loads.ROLLUP.ddl.split(", "))])
    spark.sql(
        f"CREATE TABLE {table_name} ({columns}) USING {layout} LOCATION '{base_dir}/table'"
    )
    return table_name


def collect_counts_by_day(spark, table_name: str) -> list:
    os_df = spark.table(table_name).filter("dimension = 'os'")
    return sorted(
        map(tuple, os_df.selectExpr("day(event_date)", "views", "likes").collect())
    )


def select_os_corrections(corrections_df):
    os_df = corrections_df.filter("dimension = 'os'")
    return os_df.selectExpr("day(event_date)", "measure", "old_value", "new_value")


@pytest.mark.parametrize(
    "layout",
    [
        "parquet",
        "orc PARTITIONED BY (event_date)",
        "parquet PARTITIONED BY (note, dimension)",
    ],
)
def test_daily_load_overwrites_its_day_in_any_table_layout(spark, tmp_path, layout):
    table_name = create_rollup_table(spark, tmp_path, layout)
    messages = make_messages_df(spark)
    original_ddl = spark.sql(f"SHOW CREATE TABLE {table_name}").collect()
    loads.backfill(
        spark, make_feed_df(spark, THREE_DAY_EVENTS), messages, f"table:{table_name}"
    )
    loads.daily_load(
        spark,
        RUN_DATE,
        make_feed_df(spark, THREE_DAY_EVENTS * 2),
        messages,
        f"table:{table_name}",
    )
    cleared_df = loads.daily_load(
        spark, RUN_DATE - DAY, make_feed_df(spark), messages, f"table:{table_name}"
    )
    assert cleared_df.isEmpty() and collect_counts_by_day(spark, table_name) == [
        (2, 1, 0),
        (4, 2, 0),
    ]
    assert spark.sql(f"SHOW CREATE TABLE {table_name}").collect() == original_ddl


def test_new_day_appends_to_unpartitioned_table_without_rewriting_files(
    spark, tmp_path
):
    table_name = create_rollup_table(spark, tmp_path, "parquet")
    messages = make_messages_df(spark)
    loads.daily_load(
        spark,
        RUN_DATE - DAY,
        make_feed_df(spark, THREE_DAY_EVENTS),
        messages,
        f"table:{table_name}",
    )
    files_before = set(list_data_files(tmp_path / "table"))
    loads.daily_load(
        spark,
        RUN_DATE,
        make_feed_df(spark, THREE_DAY_EVENTS),
        messages,
        f"table:{table_name}",
    )
    assert files_before and files_before < set(list_data_files(tmp_path / "table"))
    assert collect_counts_by_day(spark, table_name) == [(3, 1, 0), (4, 1, 0)]


def test_daily_load_recovers_other_days_after_interrupted_overwrite(
    spark, tmp_path, monkeypatch
):
    table_name = create_rollup_table(spark, tmp_path, "parquet")
    messages = make_messages_df(spark)
    loads.backfill(
        spark, make_feed_df(spark, THREE_DAY_EVENTS), messages, f"table:{table_name}"
    )
    empty_df = tables.empty(spark, spark.table(table_name).schema)
    original_insert = DataFrameWriter.insertInto

    def truncate_then_fail(writer, table, overwrite):
        original_insert(empty_df.write, table, overwrite)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "insertInto", truncate_then_fail)
        loads.daily_load(
            spark,
            RUN_DATE,
            make_feed_df(spark, THREE_DAY_EVENTS * 2),
            messages,
            f"table:{table_name}",
        )
    assert collect_counts_by_day(spark, table_name) == []
    for days_back in (1, 2):
        feed = make_feed_df(spark, THREE_DAY_EVENTS * (2 + days_back))
        loads.daily_load(
            spark, RUN_DATE - days_back * DAY, feed, messages, f"table:{table_name}"
        )
    assert collect_counts_by_day(spark, table_name) == [(2, 4, 0), (3, 3, 0), (4, 2, 0)]


def test_restatement_overwrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path, output
):
    table_name = create_rollup_table(
        spark, tmp_path, "parquet PARTITIONED BY (event_date)"
    )
    loads.backfill(
        spark,
        make_feed_df(spark, THREE_DAY_EVENTS),
        make_messages_df(spark),
        f"table:{table_name}",
    )
    unchanged_files = list_data_files(tmp_path / "table/event_date=2022-07-02")
    logs = make_feed_df(spark, CORRECTED_EVENTS).drop(
        "post_id", "exp_group"
    ), make_messages_df(spark)
    assert_rows_equal(
        select_os_corrections(
            loads.restate_rollup(spark, *logs, f"table:{table_name}", output)
        ),
        EXPECTED_CORRECTIONS,
    )
    assert collect_counts_by_day(spark, table_name) == [(2, 1, 0), (4, 0, 1), (5, 1, 0)]
    assert list_data_files(tmp_path / "table/event_date=2022-07-02") == unchanged_files

    files_before_rerun = list_data_files(tmp_path)
    assert loads.restate_rollup(spark, *logs, f"table:{table_name}", output).isEmpty()
    assert list_data_files(tmp_path) == files_before_rerun


@pytest.mark.parametrize("damage", ["none", "lost"])
def test_interrupted_restatement_reports_each_correction_once(
    spark, tmp_path, output, monkeypatch, damage
):
    table_name = create_rollup_table(spark, tmp_path, "parquet")
    original_replace_days = TargetTable.replace_days
    loads.backfill(
        spark,
        make_feed_df(spark, THREE_DAY_EVENTS),
        make_messages_df(spark),
        f"table:{table_name}",
    )
    job_args = (
        spark,
        make_feed_df(spark, CORRECTED_EVENTS),
        make_messages_df(spark),
        f"table:{table_name}",
        output,
    )

    def replace_then_fail(*args):
        original_replace_days(*args)
        if damage == "lost":
            tables.empty(spark, spark.table(table_name).schema).write.insertInto(
                table_name, overwrite=True
            )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TargetTable, "replace_days", replace_then_fail)
        loads.restate_rollup(*job_args)
    assert_rows_equal(
        select_os_corrections(loads.restate_rollup(*job_args)), EXPECTED_CORRECTIONS
    )
    assert_rows_equal(
        select_os_corrections(spark.read.parquet(f"{output}/corrections")),
        EXPECTED_CORRECTIONS,
    )
    assert collect_counts_by_day(spark, table_name) == [(2, 1, 0), (4, 0, 1), (5, 1, 0)]


def test_rejects_target_table_with_missing_columns(spark, tmp_path, output):
    spark.range(1).write.saveAsTable("no_rollup", path=f"{tmp_path}/table")
    logs = make_feed_df(spark, THREE_DAY_EVENTS), make_messages_df(spark)
    with pytest.raises(SchemaError, match="event_date is missing"):
        loads.restate_rollup(spark, *logs, "table:no_rollup", output)
    assert tables.read_table_or_empty(spark, output, "id bigint").isEmpty()


@pytest.mark.parametrize("named", [False, True])
def test_retention_report_matches_worked_example_and_handles_empty_rerun(
    spark, output, named
):
    visits = [(1, 3), (1, 3), (1, 1), (2, 3), (2, -1)]
    feed = make_feed_df(
        spark,
        [make_event(user_id, NOON - days_back * DAY) for user_id, days_back in visits],
    )
    logs = [
        log_df.select("user_id", "time")
        for log_df in (feed, make_messages_df(spark, [make_event(2)]))
    ]
    target = "table:cohorts" if named else output
    cohorts_df = reports.retention_report(spark, RUN_DATE, *logs, target)
    cohort_date = date(2022, 7, 1)
    feed_retention = [
        (0, 2, 2, 2, 1.0),
        (1, 2, 0, 1, 0.0),
        (2, 2, 1, 1, 0.5),
        (3, 2, 0, 0, 0.0),
    ]
    app_retention = [
        (0, 2, 2, 2, 1.0),
        (1, 2, 0, 2, 0.0),
        (2, 2, 1, 2, 0.5),
        (3, 2, 1, 1, 0.5),
    ]
    expected = [("feed", cohort_date, *row) for row in feed_retention] + [
        ("app", cohort_date, *row) for row in app_retention
    ]
    assert_rows_equal(
        cohorts_df, [*expected, ("messenger", NOON.date(), 0, 1, 1, 1, 1.0)]
    )
    assert reports.retention_report(spark, cohort_date, *logs, target).isEmpty()
