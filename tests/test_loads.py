"""Tests for user activity aggregations and their load jobs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tallywick.functions.clock import DAY, Period
from tallywick.functions.columns import sum_columns
from tallywick.jobs import loads
from tallywick.operators import activity
from tallywick.operators.events import USER_ATTRIBUTES
from tallywick.operators.reshape import explode_dimensions
from tallywick.plans import folder, warehouse_sql
from tallywick.sources import tables
from tallywick.sources.schemas import SchemaError
from tests.builders import (
    MINUTE,
    NOON,
    list_data_files,
    make_event,
    make_feed_df,
    make_messages_df,
)
from tests.compare import assert_matches_sql, assert_rows_equal

pytestmark = pytest.mark.usefixtures("side_by_side")

RUN_DATE = date(2022, 7, 5)
THREE_DAY_EVENTS = [make_event(time=NOON - days * DAY) for days in range(3)]


def collect_views_by_day(rollup_df):
    return dict(
        rollup_df.filter("dimension = 'os'")
        .selectExpr("day(event_date)", "views")
        .collect()
    )


def test_rollup_matches_worked_example(spark):
    user_1 = {"user_id": 1, "gender": 1, "age": 20, "os": "iOS"}
    user_2 = {"user_id": 2, "gender": 0, "age": 30, "os": "Android"}
    user_3 = {"user_id": 3, "gender": 1, "age": 30, "os": "Android"}
    feed = [
        make_event(**user_1),
        make_event(**user_1),
        make_event(action="like", **user_1),
        make_event(**user_2),
    ]
    messages = [make_event(receiver_id=receiver, **user_1) for receiver in (2, 2, 4)]
    messages.append(make_event(receiver_id=2, **user_3))
    rollup_df = activity.activity_rollup(
        make_feed_df(spark, feed), make_messages_df(spark, messages)
    )
    assert_rows_equal(
        rollup_df.drop("event_date"),
        [
            ("gender", "0", 1, 0, 0, 0, 4, 3),
            ("gender", "1", 2, 1, 4, 3, 0, 0),
            ("age", "0", 0, 0, 0, 0, 1, 1),
            ("age", "20", 2, 1, 3, 2, 0, 0),
            ("age", "30", 1, 0, 1, 1, 3, 2),
            ("os", "", 0, 0, 0, 0, 1, 1),
            ("os", "iOS", 2, 1, 3, 2, 0, 0),
            ("os", "Android", 1, 0, 1, 1, 3, 2),
        ],
    )


def test_rollup_equals_daily_activity_summed_by_dimension(spark, odd_dir):
    logs = folder.logs(spark, odd_dir)
    exploded_df = explode_dimensions(activity.daily_activity(*logs), USER_ATTRIBUTES)
    grouped = exploded_df.groupBy("event_date", "dimension", "dimension_value")
    assert_rows_equal(
        activity.activity_rollup(*logs), grouped.agg(*sum_columns(*activity.MEASURES))
    )


def test_daily_activity_emits_full_cross_product_for_high_cardinality_user(spark):
    feed = [make_event(age=age, os=None) for age in range(300)] + [
        make_event(2, age=n) for n in range(200)
    ]
    messages = [make_event(os=f"os {n}", receiver_id=None) for n in range(140)]
    activity_df = activity.daily_activity(
        make_feed_df(spark, feed), make_messages_df(spark, messages)
    )
    expected = [(1, age, f"os {n}") for age in range(300) for n in range(140)]
    assert_rows_equal(
        activity_df.select("user_id", "age", "os"),
        expected + [(2, n, "iOS") for n in range(200)],
    )


def test_intake_stores_rows_unchanged_and_is_idempotent(spark, output):
    late_duplicate = make_event(ingested_at=NOON + 31 * MINUTE)
    malformed = make_event(
        time=NOON + DAY, action="View", os=None, post_id=None, receiver_id=None
    )
    feed = make_feed_df(spark, [make_event(), late_duplicate, malformed])
    messages = make_messages_df(spark, [malformed])
    for _ in range(2):
        defects_df = loads.intake(spark, feed, messages, output)
    assert_rows_equal(
        defects_df,
        [
            ("feed", date(2022, 7, 4), 2, 1, 0, 0, 0, 1),
            ("feed", date(2022, 7, 5), 1, 0, 1, 1, 1, 0),
            ("messages", date(2022, 7, 5), 1, 0, 1, 0, 1, 0),
        ],
    )
    assert_rows_equal(spark.read.parquet(f"{output}/feed").drop("event_date"), feed)


def test_incremental_intake_with_late_data_stores_each_row_once(
    spark, sample_dir, output
):
    logs = folder.read_logs_with_ingestion_time(spark, sample_dir)
    cutoff = date(2022, 7, 1)
    daily_filters = [f"= '{cutoff + n * DAY}'" for n in (1, 2, 3, 3, 4)]
    for date_filter in (f"<= '{cutoff}'", *daily_filters, f">= '{cutoff + 4 * DAY}'"):
        batch_dfs = (
            log_df.filter(f"date(ingested_at) {date_filter}") for log_df in logs
        )
        defects_df = loads.intake(spark, *batch_dfs, output)
    assert_matches_sql(defects_df, sample_dir, warehouse_sql.EVENT_LOG_INTAKE)
    for name, log_df in zip(("feed", "messages"), logs):
        assert (
            spark.read.parquet(f"{output}/{name}")
            .select(log_df.columns)
            .exceptAll(log_df)
            .isEmpty()
        )


def test_daily_load_rerun_overwrites_only_its_partition(spark, output):
    feed = make_feed_df(spark, THREE_DAY_EVENTS)
    messages = make_messages_df(spark)
    loads.daily_load(spark, RUN_DATE - DAY, feed, messages, output)
    loads.daily_load(spark, RUN_DATE, feed, messages, output)
    rerun_df = loads.daily_load(spark, RUN_DATE, feed.union(feed), messages, output)
    assert collect_views_by_day(rerun_df) == {4: 2}
    assert collect_views_by_day(
        tables.read_table_or_empty(spark, output, loads.ROLLUP.ddl)
    ) == {3: 1, 4: 2}
    assert loads.daily_load(
        spark, RUN_DATE, make_feed_df(spark), messages, output
    ).isEmpty()
    assert collect_views_by_day(
        tables.read_table_or_empty(spark, output, loads.ROLLUP.ddl)
    ) == {3: 1}


@pytest.mark.parametrize(
    "job", [loads.intake, loads.backfill, loads.store_user_sketches]
)
def test_writes_nothing_when_source_schema_is_invalid(spark, output, job):
    with pytest.raises(SchemaError, match="message_actions: column user_id"):
        job(
            spark,
            make_feed_df(spark, THREE_DAY_EVENTS),
            make_messages_df(spark).drop("user_id"),
            output,
        )
    assert not Path(output).exists()


def test_backfill_resumes_after_interruption(spark, output, monkeypatch):
    feed = make_feed_df(spark, THREE_DAY_EVENTS)
    messages = make_messages_df(spark)
    original_write = tables.replace_values

    def write_then_fail(df, path, *partitions):
        original_write(df, path, *partitions)
        if len(list_data_files(path)) == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_values", write_then_fail)
        loads.backfill(spark, feed, messages, output, days_per_step=1)
    completed_files = list_data_files(f"{output}/event_date=2022-07-02")
    assert collect_views_by_day(loads.backfill(spark, feed, messages, output)) == {
        2: 1,
        3: 1,
        4: 1,
    }
    assert list_data_files(f"{output}/event_date=2022-07-02") == completed_files


def test_backfill_respects_date_range_and_reloads_days_with_late_data(spark, output):
    messages = make_messages_df(spark)
    last_two_days = Period.days_before(RUN_DATE, 2)
    loads.backfill(
        spark, make_feed_df(spark, THREE_DAY_EVENTS), messages, output, last_two_days
    )
    files_before = list_data_files(f"{output}/event_date=2022-07-03")
    updated_feed = make_feed_df(spark, [*THREE_DAY_EVENTS, make_event(2)])
    assert collect_views_by_day(
        loads.backfill(spark, updated_feed, messages, output, last_two_days)
    ) == {3: 1, 4: 2}
    assert list_data_files(f"{output}/event_date=2022-07-03") == files_before


def test_backfill_reloads_corrected_day_and_clears_deleted_day(spark, output):
    messages = make_messages_df(spark)
    last_two_days = Period.days_before(RUN_DATE, 2)
    for action, views in [("View", 0), ("view", 1), ("View", 0)]:
        feed = make_feed_df(spark, [make_event(action=action), THREE_DAY_EVENTS[1]])
        assert collect_views_by_day(loads.backfill(spark, feed, messages, output)) == {
            3: 1,
            4: views,
        }
    feed = make_feed_df(spark, [THREE_DAY_EVENTS[1]])
    assert collect_views_by_day(
        loads.backfill(spark, feed, messages, output, last_two_days)
    ) == {3: 1}


def test_merge_user_activity_deduplicates_partners_and_is_idempotent(spark, output):
    batch_1 = make_feed_df(spark, [make_event(time=NOON - DAY)]), make_messages_df(
        spark, [make_event(receiver_id=2)]
    )
    batch_2 = make_feed_df(spark, [make_event()]), make_messages_df(
        spark, [make_event(receiver_id=receiver) for receiver in (2, 3)]
    )
    loads.merge_user_activity(spark, 1, *batch_1, output)
    files_before = list_data_files(output)
    for _ in range(2):
        loads.merge_user_activity(spark, 2, *batch_2, output)
    assert files_before and files_before < list_data_files(output)
    loads.merge_user_activity(spark, 1, *batch_1, output)
    assert_rows_equal(
        loads.read_user_activity(spark, output),
        [
            (date(2022, 7, 3), 1, 1, 0, 0, 0, 0, 0, 1),
            (date(2022, 7, 4), 1, 1, 0, 3, 2, 0, 0, 2),
            (date(2022, 7, 4), 2, 0, 0, 0, 0, 2, 1, 2),
            (date(2022, 7, 4), 3, 0, 0, 0, 0, 1, 1, 2),
        ],
    )
