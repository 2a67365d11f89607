"""Query plans for ingestion, per-user activity and the daily load."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tallywick.execution import make_scratch_path
from tallywick.functions.clock import DAY, Period
from tallywick.jobs import loads
from tallywick.operators import activity
from tallywick.operators.reshape import union_all
from tallywick.plans import folder
from tallywick.plans.defaults import RUN_DATE
from tallywick.sources.readers import run_statement
from tallywick.sources.schemas import FEED, MESSAGES, Schema

DAILY_ROWS_BY_OS = """
    SELECT os, date(time) AS day, count(*) AS row_count, count(DISTINCT user_id) AS users
    FROM IDENTIFIER(:table)
    WHERE date(time) BETWEEN :first_day AND :last_day AND array_contains(:systems, os)
    GROUP BY os, day
"""
POSTS_WITH_ONE_ACTION = """
    SELECT post_id, count(*) AS row_count, count(DISTINCT user_id) AS users
    FROM IDENTIFIER(:table)
    WHERE action = :action
    GROUP BY post_id
"""


def event_log_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both logs by date and count duplicate, incomplete, invalid and late rows per day."""
    return loads.intake(
        spark, *folder.get_log_paths(data_dir), make_scratch_path(spark, "intake")
    )


def caller_sql_extract(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count daily rows and users per log and OS over 30 days, using a parameterized query.

    The last OS value is a SQL injection attempt, which parameter binding treats as a literal.
    """
    period = Period.days_before(run_date, 30)
    os_values = ["iOS", "Android", "iOS' OR '1'='1"]
    params = {
        "first_day": period.first_day,
        "last_day": period.last_day,
        "systems": os_values,
    }
    extract_dfs = []
    for schema in (FEED, MESSAGES):
        with _temp_view(spark, data_dir, schema) as view_name:
            extract_df = run_statement(spark, DAILY_ROWS_BY_OS, view_name, params)
            extract_dfs.append(
                extract_df.selectExpr(f"'{schema.table}' AS source_table", "*")
            )
    return union_all(extract_dfs)


def shared_posts_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shares and users per post using a parameterized query. No report covers shares."""
    with _temp_view(spark, data_dir, FEED) as view_name:
        return run_statement(
            spark, POSTS_WITH_ONE_ACTION, view_name, {"action": "share"}
        )


def user_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and likes per day, user and attribute combination."""
    return activity.feed_activity(folder.feed(spark, data_dir))


def user_message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inbound and outbound messages and contacts per day, user and attribute combination."""
    return activity.message_activity(folder.messages(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feed and message activity on user and day."""
    return activity.daily_activity(*folder.logs(spark, data_dir))


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-days with conflicting attributes and the resulting overcount in the daily load."""
    return activity.attribute_conflicts(*folder.logs(spark, data_dir))


def stored_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one activity row per user and day, partitioned by date, and read the result back."""
    target_path = make_scratch_path(spark, "user-days")
    return loads.store_user_days(spark, *folder.get_log_paths(data_dir), target_path)


def rollup_with_unknowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by gender, age and OS, keeping nulls distinct from gender 0 and age 0."""
    return activity.activity_rollup(*folder.logs(spark, data_dir), keep_nulls=True)


def daily_activity_etl(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the previous day's activity by gender, age and OS into a target table."""
    target_path = make_scratch_path(spark, "rollup")
    return loads.daily_load(
        spark, run_date, *folder.get_log_paths(data_dir), target_path
    )


def daily_activity_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill activity by gender, age and OS for every day in the logs."""
    return loads.backfill(
        spark, *folder.get_log_paths(data_dir), make_scratch_path(spark, "rollup")
    )


def user_activity_late_merge(
    spark: SparkSession, data_dir: str, split_date: date = RUN_DATE - 2 * DAY
) -> DataFrame:
    """Merge daily user activity in three batches: rows ingested before, on and after ``split_date``."""
    target_path = make_scratch_path(spark, "user-activity")
    log_dfs = folder.read_logs_with_ingestion_time(spark, data_dir)
    ingestion_date = to_date("ingested_at")
    batch_filters = [
        ingestion_date < split_date,
        ingestion_date == split_date,
        ingestion_date > split_date,
    ]
    for load_id, batch_filter in enumerate(batch_filters, start=1):
        loads.merge_user_activity(
            spark, load_id, *(df.filter(batch_filter) for df in log_dfs), target_path
        )
    return loads.read_user_activity(spark, target_path)


@contextmanager
def _temp_view(spark: SparkSession, data_dir: str, schema: Schema) -> Iterator[str]:
    """Register a table from ``data_dir`` as a temp view, yield its name and drop it on exit."""
    view_name = f"{schema.table}_{uuid.uuid4().hex}"
    folder.table(spark, data_dir, schema).createTempView(view_name)
    try:
        yield view_name
    finally:
        spark.catalog.dropTempView(view_name)
