"""Queries for the band and day/week monitors, their backtests and data freshness checks."""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywick.execution import materialize, make_scratch_path
from tallywick.functions.clock import DAY, Period, floor_to_bucket, start_of_day
from tallywick.functions.columns import lookup, named
from tallywick.jobs import monitors
from tallywick.operators.events import VIEW_COUNT_SQL, filter_by_periods
from tallywick.operators.monitoring import (
    bands,
    cooldown,
    day_week,
    freshness,
    intraday,
    metrics,
)
from tallywick.plans import folder
from tallywick.plans.defaults import LAST_BUCKET, NOW, RUN_DATE
from tallywick.sources.routing import RoutingConfig
from tallywick.sources.schemas import ALERTS_LOG, METRIC_CATALOG


def band_monitor_job(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the band monitor on the last closed bucket."""
    output_path = make_scratch_path(spark, "band-monitor")
    return monitors.band_monitor(
        spark, now, *folder.get_log_paths(data_dir), output_path
    )


def band_monitor_preview(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the band monitor in preview mode, with tighter bands and a message for every metric."""
    output_path = make_scratch_path(spark, "band-preview")
    return monitors.band_preview(
        spark, now, *folder.get_log_paths(data_dir), output_path
    )


def day_week_monitor_job(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the day/week monitor on the last closed bucket, using a copy of the alert log."""
    log_dfs = folder.logs(spark, data_dir)
    routing = RoutingConfig(*folder.routing(data_dir).read(spark))
    output_path = make_scratch_path(spark, "day-week-monitor")
    alert_log_path = f"{output_path}/alerts_log"
    monitors.import_checks(spark, folder.path(data_dir, ALERTS_LOG), alert_log_path)
    return monitors.day_week_monitor(
        spark, now, *log_dfs, alert_log_path, output_path, routing
    )


def catalog_monitor_job(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Backfill today's checks for all catalog metrics, using a named table copy of the alert log."""
    table_name = f"alerts_log_{uuid.uuid4().hex}"
    output_path = make_scratch_path(spark, "catalog-monitor")
    folder.table(spark, data_dir, ALERTS_LOG).write.saveAsTable(
        table_name, path=f"{output_path}/alerts_log"
    )
    sources = *folder.get_log_paths(data_dir), folder.routing(data_dir)
    checks_df = monitors.catalog_monitor(
        spark, now, *sources, f"table:{table_name}", output_path
    )
    value_cols = ("day_0_value", "day_1_value", "day_7_value")
    return checks_df.select("time", *cooldown.CHECK_KEYS, *value_cols, "is_alert")


def intraday_metrics(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute the six intraday metrics per closed bucket for today and the previous 15 days."""
    period = Period.closed_buckets(now, bands.HISTORY_DAYS)
    return intraday.intraday_metrics(*folder.logs(spark, data_dir, period))


def seasonal_bands(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute and store each metric's expected range for every time slot."""
    output_path = make_scratch_path(spark, "bands")
    return monitors.store_bands(
        spark, run_date, *folder.get_log_paths(data_dir), output_path
    )


def band_day_chart(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return today's time series and bands for each metric, including future time slots."""
    series_df = _load_metric_series(
        spark, data_dir, Period.closed_buckets(now, bands.HISTORY_DAYS)
    )
    return bands.build_day_chart(series_df, now.date()).drop("ts", "event_date")


def todays_anomalies(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return today's closed buckets in which a metric was outside its band."""
    alerts_df = _compute_todays_checks(spark, data_dir, now).filter("is_alert = 1")
    return bands.with_deviation(alerts_df).select(
        "metric", "ts", "value", "low", "up", "diff_pct"
    )


def todays_deviations(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each metric's signed percentage drop from its median for each of today's buckets."""
    checks_df = bands.with_deviation(
        _compute_todays_checks(spark, data_dir, now), signed=True
    )
    return checks_df.select("metric", "ts", "value", "median", "diff_pct")


def band_widths(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each metric's coefficient and mean band width relative to the median."""
    history_df = _load_metric_series(
        spark, data_dir, Period.days_before(run_date, bands.HISTORY_DAYS)
    )
    return (
        bands.seasonal_bands(history_df)
        .groupBy("metric", lookup("metric", bands.COEFFICIENTS).alias("coefficient"))
        .agg(*named(relative_width="avg(try_divide(up - low, median))"))
    )


def band_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the band monitor on every bucket in the logs."""
    checks_df = bands.with_deviation(
        bands.backtest(_load_metric_series(spark, data_dir))
    )
    return checks_df.select(*monitors.BAND_CHECK_COLUMNS)


def band_coefficient_fit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit each metric's tightest band with an acceptable alert rate over the last week."""
    holdout_period = Period.days_before(run_date, 7)
    training_period = Period.days_before(holdout_period.first_day, bands.HISTORY_DAYS)
    series_df = _load_metric_series(
        spark, data_dir, Period(training_period.start, holdout_period.end)
    )
    return bands.fit_coefficients(
        series_df.filter(training_period.covers("ts")),
        series_df.filter(holdout_period.covers("ts")),
        intraday.INTRADAY_METRICS,
    )


def sliced_band_check(
    spark: SparkSession, data_dir: str, bucket: datetime = LAST_BUCKET
) -> DataFrame:
    """Check the last closed bucket against seasonal bands by gender, age and OS."""
    return bands.check_by_dimension(folder.feed(spark, data_dir), bucket)


def catalog_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every catalog metric per day and per bucket, in total and by OS."""
    catalog_df = folder.table(spark, data_dir, METRIC_CATALOG)
    return metrics.compute_catalog_metrics(_load_logs(spark, data_dir), catalog_df)


def post_metrics_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct posts and views per post, using custom metrics and a custom gender slice."""
    metric_exprs = {
        "posts": "count(DISTINCT post_id)",
        "views_per_post": f"try_divide({VIEW_COUNT_SQL}, count(DISTINCT post_id))",
    }
    gender_slice = metrics.Slice("gender", "gender", ("0", "1"))
    return metrics.compute_custom_metrics(
        folder.feed(spark, data_dir), metric_exprs, [gender_slice]
    )


def latest_closed_bucket(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the bucket the day/week monitor would evaluate, or null if the feed is stale."""
    return day_week.get_latest_closed_bucket(folder.feed(spark, data_dir), now)


def period_comparison(
    spark: SparkSession, data_dir: str, bucket: datetime = LAST_BUCKET
) -> DataFrame:
    """Compare all nine metrics for one bucket with their baselines, in total and by OS."""
    logs_by_table = _load_logs(spark, data_dir)
    return day_week.compare_bucket(logs_by_table, bucket, day_week.ALL_RULE_SETS).drop(
        "time"
    )


def period_breaches(
    spark: SparkSession, data_dir: str, bucket: datetime = LAST_BUCKET
) -> DataFrame:
    """Apply the day/week rule to all 27 checks for one bucket, including unscheduled checks."""
    return day_week.flag_breaches(period_comparison(spark, data_dir, bucket))


def compared_events(
    spark: SparkSession, data_dir: str, bucket: datetime = LAST_BUCKET
) -> DataFrame:
    """Return the raw feed rows for one bucket and its baselines, for investigating an alert."""
    events_df = filter_by_periods(
        folder.feed(spark, data_dir), *day_week.get_comparison_windows(bucket)
    )
    return events_df.select("time", "user_id", "post_id", "action", "os")


def compared_hours(
    spark: SparkSession, data_dir: str, bucket: datetime = LAST_BUCKET
) -> DataFrame:
    """Count feed rows per monitored hour on the compared days, to spot anomalous baselines."""
    events_df = filter_by_periods(
        folder.feed(spark, data_dir), *day_week.get_comparison_days(bucket)
    )
    by_hour = day_week.filter_monitored_hours(events_df).groupBy(
        *named(day="date(time)", hour="hour(time)")
    )
    return by_hour.agg(*named(row_count="count(*)"))


def comparison_series(
    spark: SparkSession, data_dir: str, bucket: datetime = LAST_BUCKET
) -> DataFrame:
    """Return the time series for today, yesterday and a week ago, per metric and slice level."""
    return day_week.build_comparison_series(_load_logs(spark, data_dir), bucket)


def day_week_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the day/week monitor, including its alert cooldown, on every bucket."""
    rule_sets = day_week.RULE_SETS
    totals_df = materialize(
        day_week.compute_monitored_totals(_load_logs(spark, data_dir), rule_sets)
    )
    comparisons_df = day_week.compare_to_baselines(
        totals_df, day_week.get_non_empty_buckets(totals_df), rule_sets
    )
    checks_df = materialize(
        day_week.flag_breaches(comparisons_df).drop("day_1_diff", "day_7_diff")
    )
    return cooldown.suppress_repeats(checks_df)


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data gaps: consecutive buckets in which one or both logs have no rows."""
    return freshness.find_data_gaps(*folder.logs(spark, data_dir))


def monitor_heartbeats(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the bucket each monitor evaluated on every run today and in the previous 15 days."""
    return _compute_heartbeats(
        spark, data_dir, start_of_day(now) - 15 * DAY, floor_to_bucket(now)
    )


def latest_heartbeat(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the bucket each monitor evaluated on its latest run, with the heartbeat message."""
    return _compute_heartbeats(
        spark, data_dir, floor_to_bucket(now), floor_to_bucket(now)
    )


def late_row_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving data changed each bucket's metrics after its first evaluation."""
    return freshness.find_late_data_revisions(
        *folder.read_logs_with_ingestion_time(spark, data_dir)
    )


def _load_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return metrics.map_logs_by_table(*folder.logs(spark, data_dir))


def _load_metric_series(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    bucket_metrics_df = intraday.intraday_metrics(*folder.logs(spark, data_dir, period))
    return intraday.to_metric_series(materialize(bucket_metrics_df))


def _compute_todays_checks(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    series_df = _load_metric_series(
        spark, data_dir, Period.closed_buckets(now, bands.HISTORY_DAYS)
    )
    return bands.build_day_chart(series_df, now.date()).filter("ts IS NOT NULL")


def _compute_heartbeats(
    spark: SparkSession, data_dir: str, first_run: datetime, last_run: datetime
) -> DataFrame:
    lookback_period = Period(
        start_of_day(first_run) - bands.HISTORY_DAYS * DAY, last_run
    )
    return freshness.compute_run_heartbeats(
        *folder.logs(spark, data_dir, lookback_period), first_run, last_run
    )
