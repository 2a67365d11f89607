"""Tests for the messages and files produced by the daily report jobs."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

from tallywick.functions.clock import DAY
from tallywick.jobs import reports
from tallywick.sources import outbox
from tests.builders import (
    NOON,
    list_data_files,
    make_event,
    make_feed_df,
    make_messages_df,
)
from tests.compare import assert_rows_equal

RUN_DATE = date(2022, 7, 5)
FEED_EVENTS = [
    make_event(1, post_id=7),
    make_event(1, post_id=5),
    make_event(2, post_id=5),
    make_event(2, action="like", post_id=5),
    make_event(3, action=None, post_id=None),
    make_event(1, NOON - DAY, "like", post_id=3),
    make_event(1, NOON + DAY, post_id=9),
]


def test_feed_report_sends_one_digest_across_reruns(spark, output):
    feed = make_feed_df(spark, FEED_EVENTS).select("time", "user_id", "action")
    for _ in range(2):
        reports.feed_report(spark, RUN_DATE, feed, output, "team")
    expected_text = (
        "NEWSFEED\nreport for 04-07-2022:\n\nDAU: 3\nViews: 3\nLikes: 1\nCTR: 0.3333"
    )
    outbox_df = outbox.read(spark, f"{output}/outbox").drop("subject")
    assert_rows_equal(
        outbox_df, [(datetime(2022, 7, 5), "team", "feed_digest", expected_text)]
    )
    chart_df = spark.read.parquet(f"{output}/feed_chart").filter("day = '2022-07-03'")
    assert_rows_equal(
        chart_df.select("metric", "value"),
        [("dau", 1.0), ("likes", 1.0), ("views", 0.0), ("ctr", None)],
    )


def test_small_ctr_is_formatted_without_scientific_notation(spark, output):
    feed = make_feed_df(spark, [make_event()] * 5000 + [make_event(action="like")])
    assert (
        reports.send_feed_digest(spark, RUN_DATE, feed, output)
        .first()
        .text.endswith(" 0.0002")
    )


def test_feed_report_skips_digest_when_day_has_no_data(spark, output):
    reports.feed_report(
        spark, RUN_DATE + 30 * DAY, make_feed_df(spark, FEED_EVENTS), output
    )
    assert outbox.read(spark, f"{output}/outbox").isEmpty()


def test_app_report_writes_one_digest_chart_and_csv_across_reruns(spark, output):
    logs = make_feed_df(spark, FEED_EVENTS), make_messages_df(
        spark, [make_event(time=NOON - 20 * DAY)]
    )
    for _ in range(2):
        reports.app_report(spark, RUN_DATE, *logs, output)
    (message,) = outbox.read(spark, f"{output}/outbox").collect()
    assert message.text.splitlines() == [
        "Newsfeed & Messenger",
        "report for 04-07-2022:",
        "",
        "DAU feed: 3",
        "Views & Likes: 4",
        "Views per user: 1",
        "Likes per user: 1",
        "Viewed posts: 2",
        "DAU messenger: 0",
        "Messages: 0",
        "Messages per user: n/a",
    ]
    assert spark.read.parquet(f"{output}/app_chart").count() == 3 * 4
    (csv_file,) = list_data_files(f"{output}/top_posts")
    assert Path(output, "top_posts", csv_file).read_text().splitlines() == [
        "post_rank,post_id,views,likes,ctr,unique_users",
        "1,5,2,1,0.5,2",
        "2,7,1,0,0.0,1",
        "3,3,0,1,,1",
    ]
