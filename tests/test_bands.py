"""Tests for seasonal bands and the band monitor."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallywick.functions.clock import BUCKET, DAY
from tallywick.jobs import monitors
from tallywick.operators.monitoring import bands
from tallywick.sources import outbox
from tests.builders import (
    MINUTE,
    NOON,
    make_event,
    make_feed_df,
    make_df,
    make_messages_df,
)
from tests.compare import assert_rows_equal

SERIES_DDL = "metric string, hm string, value double"
NOW = NOON + 22 * MINUTE


@pytest.fixture
def logs(spark):
    """Return logs for one user: two views and a like at noon for three days, with five views on the last."""
    feed_events = [
        make_event(1, NOON - days_ago * DAY, action)
        for days_ago in range(3)
        for action in ("view", "view", "like")
    ]
    feed_events += [make_event()] * 3 + [
        make_event(1, NOON + BUCKET),
        make_event(1, NOON - 16 * DAY),
    ]
    return make_feed_df(spark, feed_events), make_messages_df(spark)


def test_bands_and_alerts_match_hand_computed_values(spark):
    values_by_slot = {"00:00": 10, "00:15": 20, "00:30": 30}
    history = [
        ("views", hm, base + offset)
        for hm, base in values_by_slot.items()
        for offset in (0, 2, 4, 6, 8)
    ]
    bands_df = bands.seasonal_bands(make_df(spark, SERIES_DDL, history), {"views": 2})
    assert_rows_equal(
        bands_df.drop("metric"),
        [
            ("00:00", 5, 12.0, 16.0, 9.0, 19.0, 29.0),
            ("00:15", 5, 22.0, 26.0, 14.0, 24.0, 34.0),
            ("00:30", 5, 32.0, 36.0, 19.0, 29.0, 39.0),
        ],
    )
    current_rows = [("views", "00:15", value) for value in (34, 36, 12, None)] + [
        ("views", "09:00", 1e6)
    ]
    checks_df = bands.with_deviation(
        bands.check_against_bands(make_df(spark, SERIES_DDL, current_rows), bands_df),
        signed=True,
    )
    assert_rows_equal(
        checks_df.select("value", "is_alert", "diff_pct"),
        [
            (34.0, 0, -125 / 3),
            (36.0, 1, -50.0),
            (12.0, 1, 50.0),
            (None, 0, None),
            (1e6, 0, None),
        ],
    )


def test_smoothing_skips_nulls_and_gaps_and_does_not_wrap(spark):
    values_by_slot = {"00:00": 10, "07:30": 20, "08:00": None, "23:45": 60}
    history = [("ctr", hm, value) for hm, value in values_by_slot.items()]
    medians_df = bands.seasonal_bands(make_df(spark, SERIES_DDL, history)).select(
        "hm", "median"
    )
    assert_rows_equal(
        medians_df, [("00:00", 15.0), ("07:30", 15.0), ("08:00", 40.0), ("23:45", 60.0)]
    )


def test_monitor_sends_each_alert_once_and_heartbeat_on_every_run(spark, logs, output):
    for now in (NOW, NOW + 5 * MINUTE):
        monitors.band_monitor(
            spark, now, *logs, output, "team", "duty", footer="See the board."
        )
    alert_template = "Alert for: 04 Jul 12:00\nMetric: {}\nCurrent value: {}\nDeviation from the median: {}%"
    assert_rows_equal(
        outbox.read(spark, f"{output}/outbox").drop("subject"),
        [
            (
                NOON,
                "team",
                "band_alert",
                alert_template.format("views", 5, 150) + "\nSee the board.",
            ),
            (
                NOON,
                "team",
                "band_alert",
                alert_template.format("ctr", 0.2, 60) + "\nSee the board.",
            ),
            (NOON, "duty", "alert_pointer", "There are new alerts in team."),
            (
                NOON + BUCKET,
                "duty",
                "heartbeat",
                "All metrics have been checked for: 04 Jul 12:00",
            ),
        ],
    )
    charts_df = spark.read.parquet(f"{output}/band_charts")
    assert_rows_equal(
        charts_df.select("metric", "value", "up"),
        [("views", 5.0, 2.0), ("ctr", 0.2, 0.5)],
    )


def test_sends_heartbeat_when_data_is_stale(spark, logs, output):
    for now in (NOW + DAY, NOW + 30 * DAY):
        monitors.band_monitor(spark, now, *logs, output, coefficients={"messages": 2})
    assert_rows_equal(
        outbox.read(spark, f"{output}/outbox").select("time", "text"),
        [
            (
                datetime(2022, 7, 5, 12, 15),
                "All metrics have been checked for: 04 Jul 12:15",
            ),
            (datetime(2022, 8, 3, 12, 15), "No closed bucket with data was found."),
        ],
    )


def test_preview_reports_every_metric(spark, logs, output):
    monitors.band_preview(spark, NOW, *logs, output, "trial")
    text_by_metric = dict(
        outbox.read(spark, f"{output}/outbox").select("subject", "text").collect()
    )
    assert text_by_metric.keys() == bands.PREVIEW_COEFFICIENTS.keys()
    assert text_by_metric["views"].endswith(" -150%") and text_by_metric[
        "messages"
    ].endswith(" n/a")
    assert spark.read.parquet(f"{output}/band_preview_charts").count() == 6


def test_store_bands_overwrites_previous_bands(spark, logs, output):
    monitors.store_bands(spark, date(2022, 7, 5), *logs, output)
    stored_df = monitors.store_bands(
        spark, date(2022, 7, 4), *logs, output, {"views": 1}
    )
    assert_rows_equal(stored_df, [("views", "12:00", 2, 2.0, 2.0, 2.0, 2.0, 2.0)])
    assert monitors.store_bands(spark, date(2022, 9, 5), *logs, output).isEmpty()
