"""Tests for time, hashing, rounding and tail probability column expressions."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from statistics import NormalDist

import numpy as np
import pytest
import xxhash

from tallywick.functions import clock, columns, distributions, hashing
from tallywick.functions.clock import Period
from tests.builders import make_df
from tests.compare import assert_rows_equal


def test_timestamps_in_session_dst_gap_are_not_shifted(spark):
    gap_time = datetime(2022, 3, 13, 2, 44, 59)
    times_df = make_df(
        spark,
        "t timestamp_ntz, since timestamp_ntz",
        [(gap_time, gap_time - clock.DAY)],
    )
    result_df = times_df.withColumn("instant", clock.to_instant("t")).select(
        clock.bucket_start("t"),
        clock.slot_number("t"),
        clock.bucket_label("t"),
        clock.hours_between("since", "t + INTERVAL 90 MINUTES"),
        clock.steps_between("since", "t", clock.BUCKET),
        clock.from_instant("instant"),
    )
    assert_rows_equal(
        result_df,
        [(datetime(2022, 3, 13, 2, 30), 10, "13 Mar 02:44", 25.5, 96, gap_time)],
    )


def test_periods_are_half_open():
    week = Period.days_before(date(2022, 7, 5), 7)
    assert (week.first_day, week.last_day) == (date(2022, 6, 28), date(2022, 7, 4))
    closed_buckets = Period.closed_buckets(datetime(2022, 7, 5, 18, 14, 59), 15)
    assert closed_buckets == Period(datetime(2022, 6, 20), datetime(2022, 7, 5, 18))
    cross_year_period = Period.days(date(2021, 12, 31), date(2022, 1, 31))
    assert cross_year_period.months == [date(2021, 12, 1), date(2022, 1, 1)]


def test_time_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        clock.time_literal(datetime(2022, 7, 5, tzinfo=timezone(timedelta(hours=3))))


@pytest.mark.parametrize(("kind", "width"), [("bigint", 8), ("int", 4)])
def test_hash_bucket_matches_standard_unsigned_xxh64(spark, kind, width):
    limit = 2 ** (8 * width - 1)
    rng = random.Random(1)
    ids = [
        0,
        1,
        -1,
        limit - 1,
        -limit,
        *(rng.randrange(-limit, limit) for _ in range(500)),
    ]
    buckets_df = make_df(spark, f"id {kind}", zip(ids)).select(
        "id", hashing.hash_bucket("id", 50)
    )
    hashes = (
        xxhash.xxh64_intdigest(n.to_bytes(width, "little", signed=True)) for n in ids
    )
    assert_rows_equal(buckets_df, [(n, digest % 50) for n, digest in zip(ids, hashes)])


def test_round_half_even_matches_numpy(spark):
    values = [0.0625, 0.5015, 0.0015, 2.5, -0.1235, 1 / 3]
    rounded_df = make_df(spark, "x double", zip(values)).select(
        columns.round_half_even("x", 3)
    )
    assert [x for (x,) in rounded_df.collect()] == list(np.round(values, 3))


def test_lookup_accepts_keys_with_special_characters(spark):
    keys_df = make_df(spark, "k string", zip(["it's", "back\\", "absent", None]))
    result_df = keys_df.select(columns.lookup("k", {"it's": 1, "back\\": 2.5}))
    assert [x for (x,) in result_df.collect()] == [1.0, 2.5, None, None]


def test_student_t_p_value_matches_closed_forms_and_normal_limit(spark):
    t_statistics = [0.0, 1e-4, -0.7, 1.0, 2.5, 9.0]
    closed_forms = {
        1.0: lambda t: 1 - 2 * math.atan(abs(t)) / math.pi,
        2.0: lambda t: 1 - abs(t) / math.sqrt(2 + t * t),
        4e9: lambda t: math.erfc(abs(t) / math.sqrt(2)),
    }
    cases_df = make_df(
        spark,
        "t double, df double",
        [(t, dof) for t in t_statistics for dof in closed_forms],
    )
    for t, dof, p in cases_df.withColumn(
        "p", distributions.student_t_two_sided_p_value("t", "df")
    ).collect():
        assert p == pytest.approx(closed_forms[dof](t), rel=1e-5, abs=0)


def test_distribution_functions_match_reference_and_propagate_nulls(spark):
    result_df = make_df(spark, "x double", [(0.975,), (None,)]).select(
        distributions.normal_quantile("x"),
        distributions.normal_upper_tail("-x"),
        distributions.normal_two_sided_p_value("-x"),
        distributions.log_gamma("x") - distributions.log_gamma("x + 1"),
    )
    normal = NormalDist()
    expected = (
        normal.inv_cdf(0.975),
        normal.cdf(0.975),
        2 * normal.cdf(-0.975),
        -math.log(0.975),
    )
    assert_rows_equal(result_df, [expected, (None,) * 4])
