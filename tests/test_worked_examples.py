"""Ready-made queries on a few rows, with results worked out by hand."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from tallywick.functions.clock import BUCKET, DAY
from tallywick.plans import experiments, monitoring, reporting, studies
from tallywick.plans.defaults import LAST_BUCKET
from tests.builders import MINUTE, NOON, make_event, write_data_dir
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("side_by_side")

MONDAY = datetime(2022, 6, 13, 12)
EXPERIMENT = [(1, MONDAY.date(), date(2022, 6, 19), 1, 2)]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def on_rows(query, feed, messages=(), **tables):
        rows = {"feed_actions": feed, "message_actions": messages, **tables}
        return query(
            spark, write_data_dir(tmp_path_factory.mktemp(query.__name__), rows)
        )

    return on_rows


def views(count: int, time: datetime, **columns) -> list[dict]:
    return [make_event(time=time, **columns)] * count


def make_user_events(
    user: int, arm: int | None, likes: int, time: datetime = MONDAY, **columns
) -> list[dict]:
    """A user's four views and their likes."""
    actions = ["view"] * 4 + ["like"] * likes
    return [
        make_event(user, time, action, exp_group=arm, **columns) for action in actions
    ]


def test_sliced_band_check(run):
    # Views of 2, 4 and 6 have the quartiles 3 and 5, so the band is 3 - 1.3 * 2 to 5 + 1.3 * 2.
    history = [row for n in (1, 2, 3) for row in views(2 * n, LAST_BUCKET - n * DAY)]
    checks = run(
        monitoring.sliced_band_check, history + views(5, LAST_BUCKET, os="Android")
    )
    expected = [("gender", "1", 5.0, 0), ("age", "20", 5.0, 0), ("os", "iOS", 0.0, 1)]
    assert_rows_equal(
        checks.filter("metric = 'views'").drop("metric"),
        [(*segment, 0.4, 4.0, 7.6, is_alert) for *segment, is_alert in expected],
    )


def test_band_coefficient_fit(run):
    # Quartiles of 3 and 6 hold 10 views once 6 + 3a reaches 10, which takes a = 1.4.
    history = [
        row
        for n, count in enumerate((2, 4, 8))
        for row in views(count, MONDAY + n * DAY)
    ]
    fits = run(
        monitoring.band_coefficient_fit,
        history + views(10, NOON) + views(4, NOON - DAY),
    )
    assert_rows_equal(fits.filter("metric = 'views'"), [("views", 1.4, 2, 0)])


def test_band_backtest(run):
    feed = [
        row for n, count in enumerate((2, 4, 3)) for row in views(count, NOON + n * DAY)
    ]
    assert_rows_equal(
        run(monitoring.band_backtest, feed).filter("metric = 'views'").drop("metric"),
        [
            (NOON, 2.0, None, None, None, None, 0),
            (NOON + DAY, 4.0, 2.0, 2.0, 2.0, 100.0, 1),
            (NOON + 2 * DAY, 3.0, 1.2, 3.0, 4.8, 0.0, 0),
        ],
    )


def test_day_week_backtest(run):
    times = [NOON + minutes * MINUTE for minutes in (0, 60, 165)]
    counts = {0: 1, 1: 6, 7: 9}
    feed = [
        row
        for time in times
        for n in counts
        for row in views(counts[n], time - n * DAY)
    ]
    checks = run(monitoring.day_week_backtest, feed).filter(
        "slice = 'total' AND breach = 1"
    )
    assert_rows_equal(
        checks.filter("metric = 'views'").drop("slice", "group_level", "metric"),
        [(time, 1.0, 2.0, 3.0, 1, fires) for time, fires in zip(times, (1, 0, 1))],
    )


def test_catalog_metrics(run):
    feed = [
        make_event(1),
        make_event(1, NOON + BUCKET),
        make_event(2, NOON + BUCKET, "like", os="other"),
    ]
    catalog = [("rpu", "Rows per user", "feed_actions", "rows", "users")]
    values = run(monitoring.catalog_metrics, feed, metric_catalog=catalog)
    midnight = datetime(2022, 7, 4)
    levels = ("total", "iOS")
    assert_rows_equal(
        values.select("grain", "period_start", "group_level", "value"),
        [("day", midnight, "total", 1.5), ("day", midnight, "iOS", 2.0)]
        + [
            ("bucket", start, level, 1.0)
            for start in (NOON, NOON + BUCKET)
            for level in levels
        ],
    )


def test_late_row_revisions(run):
    just_in_time = NOON + BUCKET
    late = NOON + 16 * MINUTE
    feed = [make_event(1, ingested_at=just_in_time), make_event(1, ingested_at=late)]
    assert_rows_equal(
        run(monitoring.late_row_revisions, feed, [make_event(ingested_at=late)]),
        [
            (NOON, "views", 1, 2),
            (NOON, "users_messenger", 0, 1),
            (NOON, "messages", 0, 1),
        ],
    )


def test_silent_periods(run):
    at = [NOON + step * BUCKET for step in range(6)]
    assert_rows_equal(
        run(
            monitoring.silent_periods,
            [make_event(time=at[0]), make_event(time=at[4])],
            [make_event(time=at[1])],
        ),
        [
            ("feed", at[1], at[4], 3),
            ("messages", at[0], at[1], 1),
            ("messages", at[2], at[5], 3),
            ("both", at[2], at[4], 2),
        ],
    )


def test_monitor_heartbeats(run):
    beats = run(
        monitoring.monitor_heartbeats, [make_event()], [make_event(time=NOON + BUCKET)]
    )
    runs = {row.run_at: row[1:] for row in beats.collect()}
    text = "All metrics have been checked for: 04 Jul 12:15"
    assert runs[NOON] == (None, None, None, None)
    assert runs[NOON + 60 * MINUTE] == (NOON + BUCKET, 30, text, NOON - BUCKET)


def test_daily_kpi_changes(run):
    feed = views(6, NOON) + views(3, NOON - DAY) + views(4, NOON - 7 * DAY)
    changes = run(reporting.daily_kpi_changes, feed).filter("metric = 'views'")
    assert_rows_equal(
        changes.drop("day", "metric"),
        [(6.0, 3.0, 4.0, 2.0, 1.5), (3.0, *[None] * 4), (4.0, *[None] * 4)],
    )


def test_top_posts_history(run):
    feed = views(2, NOON, post_id=8) + views(1, NOON, post_id=9)
    feed += views(2, NOON + DAY, post_id=9, user_id=2) + views(
        1, NOON + 7 * DAY, post_id=8
    )
    assert_rows_equal(
        run(reporting.top_posts_history, feed).drop("likes", "ctr"),
        [
            (date(2022, 7, 4), 1, 8, 2, 1, None),
            (date(2022, 7, 4), 2, 9, 1, 1, None),
            (date(2022, 7, 5), 1, 9, 3, 2, 2),
            (date(2022, 7, 5), 2, 8, 2, 1, 1),
            (date(2022, 7, 11), 1, 9, 2, 1, None),
            (date(2022, 7, 11), 2, 8, 1, 1, None),
        ],
    )


def test_experiment_split_check(run):
    feed = [
        make_event(user, MONDAY, exp_group=arm)
        for user, arm in [(1, 1), (2, 1), (3, 1), (3, 2)]
    ]
    checked = run(experiments.experiment_split_check, feed, experiments=EXPERIMENT)
    assert_rows_equal(checked, [(1, 3, 1, 1, 1.0, math.erfc(math.sqrt(0.5)))])


def test_experiment_running_test(run):
    # Two sides of two equally spread values have two degrees of freedom: p = 1 - |t| / √(2 + t²).
    feed = (
        make_user_events(1, 1, 0)
        + make_user_events(2, 1, 2)
        + make_user_events(3, 2, 4)
    )
    feed += make_user_events(3, 2, 0, MONDAY + DAY) + make_user_events(
        4, 2, 4, MONDAY + DAY
    )
    assert_rows_equal(
        run(experiments.experiment_running_test, feed, experiments=EXPERIMENT).drop(
            "day"
        ),
        [
            (1, 2, 1, 0.25, 1.0, None, None),
            (1, 2, 2, 0.25, 0.75, -(2**0.5), 1 - 0.5**0.5),
        ],
    )


def test_experiment_segment_tests(run):
    feed = (
        make_user_events(1, 1, 0)
        + make_user_events(2, 1, 2)
        + make_user_events(3, 2, 2)
        + make_user_events(4, 2, 4, gender=0, age=None)
    )
    tests = run(studies.experiment_segment_tests, feed)
    assert_rows_equal(
        tests.select("dimension", "dimension_value", "n_a", "n_b", "statistic"),
        [
            ("os", "iOS", 2, 2, -(2**0.5)),
            ("gender", "1", 2, 1, None),
            ("gender", "0", 0, 1, None),
            ("age", "20", 2, 1, None),
        ],
    )


def test_experiment_variance_reduction(run):
    # Users 1 and 2 had the rates 0 and 1 before, so theta is 0.5 and both of theirs become 0.25.
    feed = (
        make_user_events(1, 1, 0)
        + make_user_events(2, 1, 2)
        + make_user_events(3, 2, 2)
        + make_user_events(4, 2, 4)
    )
    feed += make_user_events(1, None, 0, MONDAY - 30 * DAY) + make_user_events(
        2, 3, 4, MONDAY - DAY
    )
    p_value = 1 - 2 * math.atan(2) / math.pi
    assert_rows_equal(
        run(experiments.experiment_variance_reduction, feed, experiments=EXPERIMENT),
        [(1, 2, 2, 0.5, 0.75, 0.5, -2.0, p_value)],
    )
