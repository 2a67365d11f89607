"""Tests for sketch estimates and approximate quantiles against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tallywick.functions.clock import DAY, Period
from tallywick.jobs import loads
from tallywick.operators import sketches
from tallywick.plans import reporting, studies
from tallywick.plans.reporting_sql import (
    EXACT_INTRADAY_USERS,
    EXACT_POST_REACH,
    ROLLING_ACTIVE_USERS,
)
from tallywick.plans.studies_sql import SORTED_METRIC_VALUES
from tests.builders import NOON, make_event, make_feed_df, make_messages_df
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "exact_sql", "estimated"),
    [
        pytest.param(reporting.approx_post_reach, EXACT_POST_REACH, 1, id="posts"),
        pytest.param(
            reporting.approx_intraday_users, EXACT_INTRADAY_USERS, 1, id="buckets"
        ),
        pytest.param(
            reporting.approx_rolling_active_users, ROLLING_ACTIVE_USERS, 3, id="periods"
        ),
    ],
)
def test_only_user_counts_are_approximate_and_within_tolerance(
    request, spark, folder, query, exact_sql, estimated
):
    data_dir = request.getfixturevalue(folder)
    approx = {
        row[:-estimated]: row[-estimated:] for row in query(spark, data_dir).collect()
    }
    exact = {
        row[:-estimated]: row[-estimated:]
        for row in fetch_sql_rows(data_dir, exact_sql)
    }
    assert approx.keys() == exact.keys()
    estimates, exact_counts = np.array(
        [(approx[key], exact[key]) for key in exact]
    ).swapaxes(0, 1)
    assert (abs(estimates - exact_counts) <= 0.03 * exact_counts).all()


def test_estimates_rolling_users_from_incrementally_stored_sketches(spark, output):
    for day_offset, user_ids in enumerate([(1, 2), (2, 3), (4,)]):
        event_time = NOON + day_offset * DAY
        feed = make_feed_df(
            spark, [make_event(user_id, event_time) for user_id in user_ids]
        )
        period = Period.days(event_time.date(), event_time.date())
        sketches_df = loads.store_user_sketches(
            spark, feed, make_messages_df(spark), output, period
        )
    estimates_df = sketches.estimate_rolling_users(sketches_df, [2]).filter(
        "product != 'app'"
    )
    assert_rows_equal(
        estimates_df.selectExpr("day(day)", "product", "users_2"),
        [
            (4, "feed", 2),
            (5, "feed", 3),
            (6, "feed", 3),
            *((d, "messenger", 0) for d in (4, 5, 6)),
        ],
    )


def test_sketch_size_is_bounded_for_one_million_users(spark):
    feed = make_feed_df(spark, [make_event()]).selectExpr(
        "time", "explode(sequence(1, 1000000)) AS user_id"
    )
    (row,) = sketches.build_daily_sketches(feed, make_messages_df(spark)).collect()
    register_bytes, header_bytes = 2**14, 40
    assert len(row.sketch) == register_bytes + header_bytes


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    values_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, SORTED_METRIC_VALUES)
    }
    rows = studies.approx_metric_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(values_by_group)
    for arm, metric, pct, n, value in rows:
        values = values_by_group[arm, metric]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - n / 1000 - 1 <= n * pct / 100 <= max_rank + n / 1000 + 1
