"""Query plans for the daily reports and related KPI views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywick.execution import materialize, make_scratch_path
from tallywick.functions.clock import Period
from tallywick.jobs import loads, reports
from tallywick.operators import audience, kpis, posts, sketches
from tallywick.operators.events import filter_by_periods
from tallywick.operators.monitoring.day_week import flag_breaches
from tallywick.operators.reshape import union_all
from tallywick.plans import folder
from tallywick.plans.defaults import RUN_DATE
from tallywick.sources import outbox
from tallywick.sources.schemas import FEED


def feed_report_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the feed report and return its seven days of KPIs."""
    output_dir = make_scratch_path(spark, "feed-report")
    return reports.feed_report(spark, run_date, folder.path(data_dir, FEED), output_dir)


def app_report_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the app report and return its 30 days of KPIs."""
    output_dir = make_scratch_path(spark, "app-report")
    return reports.app_report(
        spark, run_date, *folder.get_log_paths(data_dir), output_dir
    )


def retention_report_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the retention report and return daily retention per cohort."""
    target_path = make_scratch_path(spark, "retention")
    return reports.retention_report(
        spark, run_date, *folder.get_log_paths(data_dir), target_path
    )


def feed_digest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Send the feed digest for the latest complete day."""
    output_dir = make_scratch_path(spark, "feed-digest")
    return reports.send_feed_digest(
        spark, run_date, folder.path(data_dir, FEED), output_dir
    )


def app_digest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Send the app digest for the latest complete day."""
    output_dir = make_scratch_path(spark, "app-digest")
    return reports.send_app_digest(
        spark, run_date, *folder.get_log_paths(data_dir), output_dir
    )


def morning_outbox(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Send both digests and return the outbox rows that the delivery service would read."""
    (feed_df, messages_df), output_dir = folder.logs(
        spark, data_dir
    ), make_scratch_path(spark, "digests")
    reports.send_feed_digest(spark, run_date, feed_df, output_dir)
    reports.send_app_digest(spark, run_date, feed_df, messages_df, output_dir)
    return outbox.read(spark, f"{output_dir}/outbox")


def feed_daily_kpis(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the feed report's seven days of KPIs without sending or writing anything."""
    week = Period.days_before(run_date, reports.FEED_REPORT_DAYS)
    return kpis.feed_daily_kpis(filter_by_periods(folder.feed(spark, data_dir), week))


def app_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app report's KPIs for every day in the logs."""
    return kpis.app_daily_kpis(*folder.logs(spark, data_dir))


def actions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean likes, messages and views, each over users who performed that action."""
    daily_df = app_daily_kpis(spark, data_dir)
    return daily_df.select(
        "day", "likes_per_user", "messages_per_user", "views_per_user"
    )


def kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all daily KPIs in long format for dashboards."""
    daily_df = app_daily_kpis(spark, data_dir)
    return kpis.unpivot_chart_metrics(daily_df, daily_df.drop("day").columns)


def all_time_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most viewed posts across the full feed history."""
    return posts.top_posts(folder.feed(spark, data_dir))


def top_posts_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export last week's 15 most viewed posts as CSV and read the file back."""
    output_dir = make_scratch_path(spark, "top-posts")
    return reports.export_top_posts(
        spark, run_date, folder.path(data_dir, FEED), output_dir
    )


def top_posts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling seven-day top posts per day, with each post's previous-day rank."""
    return posts.top_posts_history(folder.feed(spark, data_dir))


def report_chart_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the chart series for both reports, computed in a single pass over the logs."""
    month = Period.days_before(run_date, reports.APP_REPORT_DAYS)
    week = Period.days_before(run_date, reports.FEED_REPORT_DAYS)
    daily_df = kpis.app_daily_kpis(*folder.logs(spark, data_dir, month))
    daily_df = materialize(
        daily_df.drop("viewed_posts").selectExpr("*", "unique_users_feed AS dau")
    )
    feed_daily_df = daily_df.filter(f"{week.touches('day')} AND dau > 0")
    charts = {
        "feed": kpis.unpivot_chart_metrics(feed_daily_df, kpis.FEED_CHART_METRICS),
        "app": kpis.unpivot_chart_metrics(daily_df, kpis.APP_CHART_METRICS),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS report", "*") for name, df in charts.items()
    )


def actions_per_user_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean, median, 90th percentile and maximum of actions per user."""
    return kpis.actions_per_user_distribution(*folder.logs(spark, data_dir))


def dimension_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs broken down separately by gender, age and OS."""
    return kpis.dimension_daily_kpis(*folder.logs(spark, data_dir))


def daily_kpi_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day and week-over-week changes in the headline KPIs."""
    return kpis.daily_changes(*folder.logs(spark, data_dir))


def daily_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the day/week rule at daily grain to detect sustained incidents."""
    changes_df = daily_kpi_changes(spark, data_dir).drop("day_1_ratio", "day_7_ratio")
    return flag_breaches(changes_df.withColumnRenamed("value", "day_0_value"))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user counts segmented by the products used."""
    return audience.audience_overlap(*folder.logs(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active users per product."""
    return audience.rolling_active_users(*folder.logs(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    target_path = make_scratch_path(spark, "user-sketches")
    sketches_df = loads.store_user_sketches(
        spark, *folder.get_log_paths(data_dir), target_path
    )
    return sketches.estimate_rolling_users(sketches_df)


def approx_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, likes and approximate distinct users per post."""
    return sketches.estimate_post_reach(folder.feed(spark, data_dir))


def approx_intraday_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per 15-minute bucket and product, in total and by OS."""
    return sketches.estimate_intraday_users(*folder.logs(spark, data_dir))
