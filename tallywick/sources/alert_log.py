"""Read and write the alert log, which has one row per check run by the day/week monitor.

``location`` is either an existing table (``table:NAME``) or a directory managed by :func:`append`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallywick.execution import materialize
from tallywick.functions.clock import Period
from tallywick.functions.columns import named
from tallywick.sources import catalog, files, tables
from tallywick.sources.schemas import ALERTS_LOG, SchemaError

KEY_COLUMNS = ("time", "slice", "group_level", "metric")

# Sort order for deduplicating attempts at a check. is_alert is first so a fired alert is never lost.
_NUMERIC_COLUMNS = (
    "is_alert",
    "day_0_value",
    "day_1_value",
    "day_7_value",
    "day_1_diff",
    "day_7_diff",
)


def append(checks_df: DataFrame, location: str) -> None:
    """Deduplicate checks by key and append those not yet logged, filling numeric nulls with 0."""
    numeric_fields_sql = ", ".join(
        f"coalesce({column}, 0) AS {column}" for column in _NUMERIC_COLUMNS
    )
    deduped_df = (
        ALERTS_LOG.conform(checks_df)
        .groupBy(*KEY_COLUMNS)
        .agg(*named(attempt=f"max(struct({numeric_fields_sql}, metric_name))"))
        .select(*KEY_COLUMNS, "attempt.*")
    )
    table_name = catalog.parse_table_name(location)
    if table_name is None:
        tables.append_missing(
            deduped_df.select(*ALERTS_LOG.columns), location, KEY_COLUMNS
        )
        return
    deduped_df = materialize(deduped_df)
    min_time, max_time = deduped_df.selectExpr("min(time)", "max(time)").first()
    if min_time is not None:
        existing_df = read(
            checks_df.sparkSession,
            location,
            Period(min_time, max_time + timedelta.resolution),
        )
        catalog.append(
            deduped_df.join(existing_df, list(KEY_COLUMNS), "left_anti"), table_name
        )


def validate_log(spark: SparkSession, location: str) -> None:
    """Raise ``SchemaError`` on a schema mismatch or a non-empty directory not partitioned by month."""
    if catalog.parse_table_name(location):
        read(spark, location)
    elif partition_paths := files.glob_paths(spark, f"{location}/month=*"):
        ALERTS_LOG.conform(spark.read.parquet(partition_paths[-1]))
    elif files.has_data(spark, location):
        raise SchemaError(
            f"{location}: column month is missing; give another layout as table:NAME"
        )


def read(spark: SparkSession, location: str, period: Period | None = None) -> DataFrame:
    """Read the logged checks, optionally filtered to time buckets that start within ``period``."""
    if table_name := catalog.parse_table_name(location):
        spark.catalog.refreshTable(table_name)
        checks_df = ALERTS_LOG.conform(spark.table(table_name))
    else:
        checks_df = tables.read_log(spark, location, ALERTS_LOG.ddl, period)
    return checks_df if period is None else checks_df.filter(period.covers("time"))
