"""Run each streaming query over all files in a data directory and return its output table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywick.execution import make_scratch_path
from tallywick.functions.clock import start_of_day
from tallywick.jobs import monitors
from tallywick.operators.monitoring.cooldown import CHECK_KEYS
from tallywick.plans import folder
from tallywick.plans.defaults import RUN_DATE
from tallywick.sources import alert_log, tables
from tallywick.sources.schemas import ALERT_CANDIDATES, EXPERIMENTS, FEED
from tallywick.streaming import cooldown, day_week, intraday, running_tables


def stream_intraday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six intraday metrics for each closed bucket."""
    target_path, checkpoint_dir = _create_stream_paths(spark, "intraday-stream")
    log_paths = folder.get_log_paths(data_dir)
    intraday.start_intraday_metrics(
        spark, *log_paths, target_path, checkpoint_dir
    ).awaitTermination()
    return tables.read_table_or_empty(spark, target_path, intraday.INTRADAY_DDL)


def stream_band_alerts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check closed buckets from ``run_date`` onward against bands fitted on the preceding days."""
    output_dir, checkpoint_dir = _create_stream_paths(spark, "band-stream")
    log_paths = folder.get_log_paths(data_dir)
    bands_path = f"{output_dir}/bands"
    monitors.store_bands(spark, run_date, *log_paths, bands_path)
    query = intraday.start_band_alerts(
        spark,
        *log_paths,
        bands_path,
        start_of_day(run_date),
        output_dir,
        checkpoint_dir,
    )
    query.awaitTermination()
    return tables.read_log(spark, f"{output_dir}/band_checks", intraday.BAND_CHECKS_DDL)


def stream_day_week_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts fired by the day/week monitor over the feed and message streams."""
    output_dir, checkpoint_dir = _create_stream_paths(spark, "day-week-stream")
    log_paths = folder.get_log_paths(data_dir)
    alert_log_path = f"{output_dir}/alerts_log"
    day_week.start_day_week_monitor(
        spark, *log_paths, alert_log_path, output_dir, checkpoint_dir
    ).awaitTermination()
    alerts_df = alert_log.read(spark, alert_log_path).filter("is_alert = 1")
    return alerts_df.select(
        "time", *CHECK_KEYS, "day_0_value", "day_1_value", "day_7_value"
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each candidate alert fired or was suppressed by the cooldown."""
    target_path, checkpoint_dir = _create_stream_paths(spark, "cooldown-stream")
    candidates_path = folder.path(data_dir, ALERT_CANDIDATES)
    cooldown.start_alert_cooldown(
        spark, candidates_path, target_path, checkpoint_dir
    ).awaitTermination()
    return tables.read_log(spark, target_path, cooldown.DECISIONS_DDL)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed KPIs, including late-arriving rows."""
    target_path, checkpoint_dir = _create_stream_paths(spark, "daily-kpi-stream")
    feed_path = folder.path(data_dir, FEED)
    running_tables.start_daily_kpis(
        spark, feed_path, target_path, checkpoint_dir
    ).awaitTermination()
    return tables.read_table_or_empty(spark, target_path, running_tables.DAILY_KPIS_DDL)


def stream_experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes, views and CTR per experiment, arm and user, including late-arriving rows."""
    target_path, checkpoint_dir = _create_stream_paths(spark, "experiment-unit-stream")
    source_paths = folder.path(data_dir, FEED), folder.path(data_dir, EXPERIMENTS)
    running_tables.start_experiment_units(
        spark, *source_paths, target_path, checkpoint_dir
    ).awaitTermination()
    return running_tables.read_experiment_units(spark, target_path)


def _create_stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """Return new output and checkpoint paths for a streaming query."""
    root = make_scratch_path(spark, name)
    return f"{root}/output", f"{root}/checkpoint"
