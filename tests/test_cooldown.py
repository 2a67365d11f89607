"""Tests for applying the alert cooldown to full candidate histories."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from tallywick.functions.clock import BUCKET, DAY
from tallywick.operators.monitoring import cooldown
from tests import brute_force
from tests.builders import MINUTE, NOON, check, make_alert_log_df
from tests.compare import assert_rows_equal


def test_suppressed_candidate_does_not_extend_cooldown(spark):
    candidates = [check(NOON + n * MINUTE) for n in (330, 0, 60, 150, 165, 165, 200)]
    alerts_df = (
        cooldown.replay_alerts(make_alert_log_df(spark, candidates))
        .filter("is_alert = 1")
        .select("time")
    )
    assert_rows_equal(alerts_df, [(NOON + n * MINUTE,) for n in (0, 165, 330)])


@pytest.mark.parametrize(
    "length", [20 * MINUTE, timedelta(hours=3), timedelta(days=10)]
)
def test_week_partitioned_replay_matches_sequential_reference(spark, length):
    rng = random.Random(11)
    histories = {
        "unbroken": [NOON + n * BUCKET for n in range(96 * 40)],
        "bursts": [
            NOON + rng.randrange(40) * DAY + n % 60 * BUCKET for n in range(600)
        ],
        "sparse": [NOON + rng.randrange(400) * DAY for _ in range(12)],
        "off the grid": [
            NOON + timedelta(seconds=rng.uniform(0, 2e6)) for _ in range(800)
        ],
    }
    candidates = [
        check(time, name) for name, times in histories.items() for time in times
    ]
    expected = [
        (name, *decision)
        for name, times in histories.items()
        for decision in brute_force.cooldown_decisions(times, length - BUCKET)
    ]
    decisions_df = cooldown.replay_alerts(make_alert_log_df(spark, candidates), length)
    assert_rows_equal(
        decisions_df.select("metric", "time", "is_alert", "last_alert_time"), expected
    )


def test_replay_resumes_from_earlier_alerts(spark):
    times = [NOON + n * BUCKET for n in range(96 * 10)]
    earlier_alerts_df = make_alert_log_df(spark, [check(times[3]), check(times[100])])
    decisions_df = cooldown.replay_alerts(
        make_alert_log_df(spark, map(check, times)), earlier_alerts=earlier_alerts_df
    )
    assert_rows_equal(
        decisions_df.filter("is_alert = 1").select("time"), zip(times[100::11])
    )


def test_replay_handles_high_frequency_candidates(spark):
    step, count = timedelta(seconds=7), 150_000
    candidates_df = make_alert_log_df(spark, [check(NOON)]).selectExpr(
        *cooldown.CHECK_KEYS, f"explode(sequence(0, {count - 1})) AS n", "time AS first"
    )
    candidates_df = candidates_df.selectExpr(
        "*", "first + n * INTERVAL 7 SECONDS AS time"
    )
    decisions_df = cooldown.replay_alerts(candidates_df)
    expected = brute_force.cooldown_decisions(
        (NOON + n * step for n in range(count)), 165 * MINUTE
    )
    alerts_df = decisions_df.filter("is_alert = 1").select(
        "time", "is_alert", "last_alert_time"
    )
    assert_rows_equal(alerts_df, [decision for decision in expected if decision[1]])


def test_finds_last_alert_across_weeks_without_alerts(spark):
    logged_checks = [
        check(NOON),
        check(NOON + 10 * DAY, is_alert=0),
        check(NOON + 50 * DAY),
    ]
    offsets = [timedelta(0), 150 * MINUTE, 165 * MINUTE, 30 * DAY]
    candidates_df = make_alert_log_df(
        spark, [check(NOON + offset) for offset in offsets]
    )
    decisions_df = cooldown.check_against_log(
        candidates_df, make_alert_log_df(spark, logged_checks)
    )
    assert_rows_equal(
        decisions_df.select("last_alert_time", "hours_since", "is_alert"),
        [(None, None, 1), (NOON, 2.75, 0), (NOON, 3.0, 1), (NOON, 720.25, 1)],
    )


def test_rejects_cooldown_not_longer_than_one_bucket(spark):
    with pytest.raises(ValueError, match="longer than one bucket"):
        cooldown.replay_alerts(make_alert_log_df(spark), BUCKET)
