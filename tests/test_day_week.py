"""Tests for the day-over-day and week-over-week alert rule and its monitor."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pytest

from tallywick.functions.clock import BUCKET, DAY
from tallywick.jobs import monitors
from tallywick.operators.monitoring import day_week
from tallywick.operators.monitoring.day_week import RuleSet
from tallywick.operators.monitoring.metrics import (
    TOTAL,
    USERS,
    Measure,
    Metric,
    Slice,
    map_logs_by_table,
)
from tallywick.plans import folder
from tallywick.sources import alert_log, outbox
from tallywick.sources.routing import RoutingConfig
from tallywick.sources.schemas import METRIC_CATALOG, SchemaError
from tests.builders import (
    MINUTE,
    NOON,
    check,
    make_alert_log_df,
    make_event,
    make_feed_df,
    make_df,
    make_messages_df,
)
from tests.compare import assert_rows_equal

NOW = NOON + 22 * MINUTE
LIKES_AND_VIEWS = [RuleSet.of(TOTAL, "likes", "views")]


@pytest.fixture
def logs(spark):
    """Return logs with one user and view per bucket around noon today, yesterday and a week ago.

    Likes drop from four per bucket on the baseline days to one at noon today.
    """
    feed_events = [
        make_event(),
        make_event(action="like"),
        make_event(time=NOON + BUCKET),
        make_event(time=NOW + 2 * BUCKET),
    ]
    for days_ago in (1, 7):
        for offset in (-1, 0, 1):
            event_time = NOON - days_ago * DAY + offset * BUCKET
            feed_events += [make_event(offset, event_time)] + [
                make_event(offset, event_time, "like")
            ] * 4
    return make_feed_df(spark, feed_events), make_messages_df(spark)


def test_flag_breaches_matches_hand_computed_values(spark):
    cases = [
        (50.0, 100.0, 120.0, 0.5, 7 / 12, 1),
        (51.0, 100.0, 120.0, 0.49, 0.575, 0),
        (100.0, 40.0, 250.0, 0.6, 0.6, 0),
        (200.0, 100.0, 90.0, 0.5, 0.55, 1),
        (50.0, 100.0, None, 0.5, None, 0),
        (0.0, 3.0, 1.0, 1.0, 1.0, 1),
        (0.0, 0.0, 1.0, None, 1.0, 0),
    ]
    values_df = make_df(
        spark, "day_0_value double, day_1_value double, day_7_value double", cases
    )
    assert_rows_equal(day_week.flag_breaches(values_df), cases)


@pytest.mark.parametrize(
    ("clock", "current", "buckets_in_baseline"),
    [
        ((0, 0), None, None),
        ((0, 45), None, 1),
        ((1, 0), 1.0, 2),
        ((12, 0), 1.0, 3),
        ((23, 45), 1.0, 2),
    ],
)
def test_windows_are_clipped_to_monitored_hours_of_same_date(
    spark, clock, current, buckets_in_baseline
):
    feed_events = [
        make_event(n, datetime(2022, 7, 2) + n * BUCKET) for n in range(4 * 96)
    ]
    logs = map_logs_by_table(make_feed_df(spark, feed_events), make_messages_df(spark))
    rules = [RuleSet.of(TOTAL, "users_feed")]
    row = day_week.compare_bucket(logs, datetime(2022, 7, 4, *clock), rules).first()
    assert row[-3:] == (current, buckets_in_baseline and buckets_in_baseline / 3, None)


def test_supports_custom_metric_and_slice(spark):
    shares = Measure("shares", "IF(action = 'share', 1, 0)")
    by_age = Slice("age", "IF(age < 30, 'young', 'older')", ("young", "older"))
    rules = [
        RuleSet.of(by_age, Metric("spu", "feed_actions", shares, USERS), "messages")
    ]
    feed_events = [
        make_event(1, action="share"),
        make_event(2),
        make_event(3, NOON - DAY, "share", age=50),
    ]
    logs = map_logs_by_table(
        make_feed_df(spark, feed_events), make_messages_df(spark, [make_event()])
    )
    assert_rows_equal(
        day_week.compare_bucket(logs, NOON, rules).drop("time", "slice", "day_7_value"),
        [
            ("young", "spu", 0.5, None),
            ("older", "spu", None, 1.0),
            ("young", "messages", 1.0, None),
            ("older", "messages", None, None),
        ],
    )


def test_rejects_conflicting_measure_names(logs):
    case_insensitive_likes = Measure("likes", "IF(lower(action) = 'like', 1, 0)")
    rules = [
        RuleSet.of(
            TOTAL,
            "likes",
            Metric("loose_likes", "feed_actions", case_insensitive_likes),
        )
    ]
    with pytest.raises(ValueError, match="named likes"):
        day_week.compare_bucket(map_logs_by_table(*logs), NOON, rules)


def test_monitor_is_idempotent_on_retry(spark, logs, odd_dir, output):
    log_path = f"{output}/log"
    for _ in range(2):
        checks_df = monitors.day_week_monitor(
            spark, NOW, *logs, log_path, output, folder.routing(odd_dir)
        )
        assert checks_df.count() == 15
        assert_rows_equal(alert_log.read(spark, log_path), checks_df)
    alerts_df = checks_df.filter("is_alert = 1 AND slice = 'total'")
    common_fields = (NOON, 1.0, 4.0, 4.0, 0.75, 0.75, "total", "total")
    assert_rows_equal(
        alerts_df,
        [(*common_fields, "likes", "Likes ♥", 1), (*common_fields, "ctr", "ctr", 1)],
    )
    sent_messages = sorted(
        outbox.read(spark, f"{output}/outbox").select("channel", "text").collect()
    )
    assert [message.channel for message in sent_messages] == [
        "default",
        "default",
        "default",
        "feed",
    ]
    assert (
        "Slice: os = iOS" in sent_messages[0].text
        and "https://charts.example/1" in sent_messages[-1].text
    )
    chart_groups = spark.read.parquet(f"{output}/day_week_charts").groupBy(
        "group_level", "metric"
    )
    assert_rows_equal(
        chart_groups.count(), product(["total", "iOS"], ["likes", "ctr"], [7])
    )


@pytest.mark.parametrize(
    ("age", "is_alert"),
    [(179 * MINUTE, 0), (timedelta(hours=3), 1), (timedelta(hours=25), 1)],
)
def test_suppresses_alert_only_within_cooldown(spark, logs, output, age, is_alert):
    log_path = f"{output}/log"
    earlier_checks = [
        check(NOW - age),
        check(NOON - BUCKET, is_alert=0),
        check(NOON - BUCKET, "views"),
    ]
    monitors.import_checks(spark, make_alert_log_df(spark, earlier_checks), log_path)
    checks_df = monitors.day_week_monitor(
        spark, NOW, *logs, log_path, output, rules=LIKES_AND_VIEWS
    )
    assert_rows_equal(
        checks_df.select("metric", "is_alert"), [("likes", is_alert), ("views", 0)]
    )
    assert outbox.read(spark, f"{output}/outbox").count() == is_alert


def test_writes_nothing_for_stale_feed_or_invalid_routing(spark, logs, output):
    log_path = f"{output}/log"
    assert monitors.day_week_monitor(
        spark, NOW + 2 * DAY, *logs, log_path, output
    ).isEmpty()
    routing = RoutingConfig(owners=make_df(spark, "subject string", []))
    with pytest.raises(SchemaError, match="owner_handle is missing"):
        monitors.day_week_monitor(spark, NOW, *logs, log_path, output, routing)
    assert not Path(output).exists()


def test_alert_fires_again_after_outbox_write_failure(spark, logs, output, monkeypatch):
    def failing_send(*_):
        raise OSError("A failure made up for the test.")

    log_path, (feed_df, messages_df) = f"{output}/log", logs
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(outbox, "send", failing_send)
        monitors.day_week_monitor(spark, NOW, *logs, log_path, output)
    assert alert_log.read(spark, log_path).isEmpty()
    shifted_feed_df = feed_df.selectExpr(
        "* EXCEPT (time)", "time + INTERVAL 15 MINUTES AS time"
    )
    checks_df = monitors.day_week_monitor(
        spark, NOW + BUCKET, shifted_feed_df, messages_df, log_path, output
    )
    assert checks_df.filter("is_alert = 1").count() == 4
    assert outbox.read(spark, f"{output}/outbox").count() == 4


def make_routing_config(spark, *metrics: str) -> RoutingConfig:
    rows = [
        (metric, metric.title(), "feed_actions", "likes", "rows") for metric in metrics
    ]
    return RoutingConfig(make_df(spark, METRIC_CATALOG.ddl, rows))


def named_log(spark, table_name: str, path: str, checks: list[dict]) -> str:
    log_df = make_alert_log_df(spark, checks)
    log_df.select(log_df.columns[::-1]).write.saveAsTable(
        table_name, partitionBy="slice", path=path
    )
    return f"table:{table_name}"


def test_resolves_catalog_metric_by_name_and_logs_to_named_table(spark, logs, output):
    log_table = named_log(spark, "named_log", f"{output}/log", [])
    rules = [RuleSet.of(TOTAL, "share")]
    logs = [df.drop("post_id", "os", "gender", "age", "exp_group") for df in logs]
    with pytest.raises(SchemaError, match="metric share is missing"):
        monitors.day_week_monitor(spark, NOW, *logs, log_table, output, rules=rules)
    routing = make_routing_config(spark, "share")
    for _ in range(2):
        monitors.day_week_monitor(
            spark, NOW, *logs, log_table, output, routing, rules, threshold=0.3
        )
    expected = (
        NOON,
        0.5,
        0.8,
        0.8,
        0.375,
        0.375,
        "total",
        "total",
        "share",
        "Share",
        1,
    )
    assert_rows_equal(alert_log.read(spark, log_table), [expected])


def test_catalog_monitor_backfills_missing_checks(spark, logs, output):
    earlier_checks = [
        check(NOON - 150 * MINUTE, "share"),
        check(NOON - DAY, "other", 0),
    ]
    log_table = named_log(spark, "gappy_log", f"{output}/log", earlier_checks)

    def run_monitor(*metrics: str):
        routing = make_routing_config(spark, *metrics)
        return monitors.catalog_monitor(
            spark, NOW + BUCKET, *logs, routing, log_table, output, 0.3
        )

    # There are 46 buckets from 01:00 to 12:15. In the "total" slice, the logged alert suppresses the noon breach.
    checks_df = run_monitor("share")
    assert checks_df.count() == 3 * 46 - 1
    alerts_df = checks_df.filter("is_alert = 1").select("time", "group_level")
    assert_rows_equal(alerts_df, [(NOON, "iOS"), (NOON + BUCKET, "total")])
    assert (
        run_monitor("share").isEmpty() and run_monitor("share", "new").count() == 3 * 46
    )
    assert alert_log.read(spark, log_table).count() == 2 * 3 * 46 + 1
    assert outbox.read(spark, f"{output}/outbox").count() == 4
