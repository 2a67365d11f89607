"""Queries for handling detected breaches: cooldown, alert logging and notifications."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, desc, floor, format_string, upper

from tallywick.execution import make_scratch_path
from tallywick.functions.clock import DAY, hours_between, time_literal
from tallywick.functions.columns import named
from tallywick.jobs import monitors
from tallywick.operators.monitoring import cooldown
from tallywick.plans import folder
from tallywick.plans.defaults import NOW, RUN_DATE
from tallywick.sources import alert_log
from tallywick.sources.schemas import ALERT_CANDIDATES, ALERTS_LOG


def last_fired_alerts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each check's alert count, last alert time and cooldown status."""
    return cooldown.get_check_states(folder.table(spark, data_dir, ALERTS_LOG), now)


def alert_cooldown_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each candidate alert is suppressed by an earlier alert in the stored log."""
    candidates_df = folder.table(spark, data_dir, ALERT_CANDIDATES)
    return cooldown.check_against_log(
        candidates_df, folder.table(spark, data_dir, ALERTS_LOG)
    )


def alert_cooldown_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the cooldown and return each fired alert with a summary of those it suppressed."""
    decisions_df = cooldown.replay_alerts(
        folder.table(spark, data_dir, ALERT_CANDIDATES)
    )
    grouped_by_alert = decisions_df.groupBy(
        *named(fired_at="IF(is_alert = 1, time, last_alert_time)"), *cooldown.CHECK_KEYS
    )
    return grouped_by_alert.agg(
        *named(
            suppressed="count_if(is_alert = 0)",
            last_suppressed_time="max(IF(is_alert = 0, time, NULL))",
        )
    ).withColumnRenamed("fired_at", "time")


def alert_log_append(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build an alert log from two batches of checks that overlap by two days."""
    checks_df = folder.table(spark, data_dir, ALERTS_LOG)
    log_path = make_scratch_path(spark, "alerts-log")
    alert_log.append(
        checks_df.filter(f"date(time) < DATE '{run_date - 2 * DAY}'"), log_path
    )
    alert_log.append(
        checks_df.filter(f"date(time) >= DATE '{run_date - 4 * DAY}'"), log_path
    )
    return alert_log.read(spark, log_path)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every fired alert in the log to its channel, with links and owners."""
    log_path = folder.path(data_dir, ALERTS_LOG)
    output_path = make_scratch_path(spark, "alert-messages")
    return monitors.send_logged_alerts(
        spark, log_path, output_path, folder.routing(data_dir)
    )


def breach_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated breaches, newest first."""
    breaches_df = folder.table(spark, data_dir, ALERT_CANDIDATES).distinct()
    return breaches_df.orderBy(desc("time"), *cooldown.CHECK_KEYS)


def breach_ages(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return each check's breach count and the hours since its first and latest breach."""
    now_sql = time_literal(now)
    candidates_df = folder.table(spark, data_dir, ALERT_CANDIDATES).filter(
        f"time < {now_sql}"
    )
    return candidates_df.groupBy(*cooldown.CHECK_KEYS).agg(
        count_distinct("time").alias("breaches"),
        hours_between("min(time)", now_sql).alias("hours_since_first"),
        hours_between("max(time)", now_sql).alias("hours_since_last"),
    )


def breached_checks(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each breached check with its last logged alert time, or null if it never alerted."""
    check_states_df = last_fired_alerts(spark, data_dir, now)
    checks_df = breach_ages(spark, data_dir, now).join(
        check_states_df, list(cooldown.CHECK_KEYS), "left"
    )
    return checks_df.select(*cooldown.CHECK_KEYS, "breaches", "last_alert_time")


def breach_status_lines(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Format one status line per breached check for the on-call handover."""
    status_line = format_string(
        "%s (%s): %d breaches, the last %d h ago",
        upper("metric"),
        "group_level",
        "breaches",
        floor("hours_since_last"),
    )
    return breach_ages(spark, data_dir, now).select(
        *cooldown.CHECK_KEYS, status_line.alias("line")
    )
