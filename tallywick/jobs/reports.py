"""Daily report jobs and their individual steps.

Messages are written to ``outbox`` under ``output``. Each chart dataset and file export has its own
directory there, with one ``run`` partition per run date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywick.execution import run_concurrently, materialize
from tallywick.functions.clock import DAY, Period, start_of_day, time_literal
from tallywick.functions.columns import named
from tallywick.jobs.inputs import read_logs
from tallywick.operators import audience, digests, kpis, posts
from tallywick.operators.events import (
    filter_by_periods,
    get_latest_event_time,
    union_logs,
)
from tallywick.sources import outbox, tables
from tallywick.sources.readers import Source, read_table
from tallywick.sources.schemas import ACTIONS, POST_ACTIONS, Schema
from tallywick.sources.targets import TargetTable

FEED_REPORT_DAYS = 7
APP_REPORT_DAYS = 30
TOP_POSTS_DAYS = 7
CHANNEL = "reports"

TOP_POSTS_FILE_SCHEMA = "post_rank int, post_id bigint, views bigint, likes bigint, ctr double, unique_users bigint"
COHORTS_SCHEMA = Schema(
    "cohorts",
    {"product": "string", "cohort_date": "date", "day_number": "int"}
    | dict.fromkeys(["cohort_users", "active_users", "remaining_users"], "bigint")
    | {"retention": "double"},
)


def feed_report(
    spark: SparkSession,
    run_date: date,
    feed: Source,
    output: str,
    channel: str = CHANNEL,
) -> DataFrame:
    """Write the feed chart data, send the digest and return the last seven days' KPIs."""
    events_df = filter_by_periods(
        read_table(spark, feed, ACTIONS), Period.days_before(run_date, FEED_REPORT_DAYS)
    )
    kpis_df = materialize(kpis.feed_daily_kpis(events_df))
    chart_df = kpis.unpivot_chart_metrics(kpis_df, kpis.FEED_CHART_METRICS)
    # Write the chart data first so it exists when the outbox consumer delivers the message.
    tables.write_run(chart_df, f"{output}/feed_chart", str(run_date))
    _send_digest(digests.feed_digest(kpis_df), "feed_digest", run_date, output, channel)
    return kpis_df


def app_report(
    spark: SparkSession,
    run_date: date,
    feed: Source,
    messages: Source,
    output: str,
    channel: str = CHANNEL,
) -> DataFrame:
    """Write the app chart data and top posts, send the digest and return the last 30 days' KPIs."""
    period = Period.days_before(run_date, APP_REPORT_DAYS)
    feed, messages = read_logs(spark, feed, messages, period, POST_ACTIONS.columns)

    def write_chart_data() -> DataFrame:
        kpis_df = materialize(kpis.app_daily_kpis(feed, messages))
        chart_df = kpis.unpivot_chart_metrics(kpis_df, kpis.APP_CHART_METRICS)
        tables.write_run(chart_df, f"{output}/app_chart", str(run_date))
        return kpis_df

    kpis_df, _ = run_concurrently(
        spark, write_chart_data, lambda: export_top_posts(spark, run_date, feed, output)
    )
    _send_digest(digests.app_digest(kpis_df), "app_digest", run_date, output, channel)
    return kpis_df


def retention_report(
    spark: SparkSession, run_date: date, feed: Source, messages: Source, target: str
) -> DataFrame:
    """Overwrite the daily cohort retention table and return its contents.

    Covers the feed, the messenger and the whole app, over all days before ``run_date``.
    """
    last_day = run_date - DAY
    cohorts_table = TargetTable(spark, target, COHORTS_SCHEMA)
    logs = read_logs(spark, feed, messages, Period.days(date.min, last_day), columns=())
    cohorts_table.replace_all(audience.retention(*logs, last_day))
    return cohorts_table.read()


def send_feed_digest(
    spark: SparkSession,
    run_date: date,
    feed: Source,
    output: str,
    channel: str = CHANNEL,
) -> DataFrame:
    """Send only the feed report's message, and return its KPIs and text."""
    period = Period.days_before(run_date, FEED_REPORT_DAYS)
    latest_day_logs = _filter_to_latest_day(
        filter_by_periods(read_table(spark, feed, ACTIONS), period)
    )
    digest_df = materialize(digests.feed_digest(kpis.feed_daily_kpis(*latest_day_logs)))
    _send_digest(digest_df, "feed_digest", run_date, output, channel)
    return digest_df


def send_app_digest(
    spark: SparkSession,
    run_date: date,
    feed: Source,
    messages: Source,
    output: str,
    channel: str = CHANNEL,
) -> DataFrame:
    """Send only the app report's message, and return its KPIs and text."""
    period = Period.days_before(run_date, APP_REPORT_DAYS)
    latest_day_logs = _filter_to_latest_day(
        *read_logs(spark, feed, messages, period, POST_ACTIONS.columns)
    )
    digest_df = materialize(digests.app_digest(kpis.app_daily_kpis(*latest_day_logs)))
    _send_digest(digest_df, "app_digest", run_date, output, channel)
    return digest_df


def export_top_posts(
    spark: SparkSession, run_date: date, feed: Source, output: str
) -> DataFrame:
    """Export the last seven days' most viewed posts to one CSV file and return its contents."""
    period = Period.days_before(run_date, TOP_POSTS_DAYS)
    events_df = filter_by_periods(read_table(spark, feed, POST_ACTIONS), period)
    path = f"{output}/top_posts"
    tables.export_csv(posts.top_posts(events_df), path, str(run_date), "post_rank")
    return tables.read_csv_export(spark, path, str(run_date), TOP_POSTS_FILE_SCHEMA)


def _filter_to_latest_day(*logs: DataFrame) -> list[DataFrame]:
    """Filter the logs to the latest day with data, found by a one-column scan with no shuffle."""
    latest_time = get_latest_event_time(union_logs(*logs))
    if latest_time is None:
        return list(logs)
    return [
        filter_by_periods(log, Period.days(latest_time.date(), latest_time.date()))
        for log in logs
    ]


def _send_digest(
    digest_df: DataFrame, kind: str, run_date: date, output: str, channel: str
) -> None:
    message_df = digest_df.select(
        *named(
            time=time_literal(start_of_day(run_date)),
            kind=f"'{kind}'",
            subject="'daily'",
        ),
        lit(channel).alias("channel"),
        "text",
    )
    outbox.send(message_df, f"{output}/outbox")
