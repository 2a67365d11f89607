"""Path helpers and readers for the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.clock import Period
from tallywick.jobs.inputs import read_logs
from tallywick.operators.experiments.units import filter_enrolled
from tallywick.sources import schemas
from tallywick.sources.readers import read_table
from tallywick.sources.routing import RoutingConfig
from tallywick.sources.schemas import Schema


def path(data_dir: str, schema: Schema) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{schema.table}.parquet"


def get_log_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the feed and message logs."""
    return path(data_dir, schemas.FEED), path(data_dir, schemas.MESSAGES)


def routing(data_dir: str) -> RoutingConfig:
    """Build a routing config from the metric catalog, alert route and alert owner paths."""
    routing_schemas = (
        schemas.METRIC_CATALOG,
        schemas.ALERT_ROUTES,
        schemas.ALERT_OWNERS,
    )
    return RoutingConfig(*(path(data_dir, schema) for schema in routing_schemas))


def table(spark: SparkSession, data_dir: str, schema: Schema) -> DataFrame:
    """Read a table and validate it against its schema."""
    return read_table(spark, path(data_dir, schema), schema)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log."""
    return table(spark, data_dir, schemas.FEED)


def read_arm_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    arms: Sequence[int] | None = None,
) -> DataFrame:
    """Read the feed rows within ``period`` for ``arms``, or for all arms by default."""
    return filter_enrolled(feed(spark, data_dir), period, arms)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log."""
    return table(spark, data_dir, schemas.MESSAGES)


def logs(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs, optionally filtered to ``period``."""
    return read_logs(spark, *get_log_paths(data_dir), period)


def read_logs_with_ingestion_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs, including each row's ingestion timestamp."""
    return (
        table(spark, data_dir, schemas.FEED_ARRIVALS),
        table(spark, data_dir, schemas.MESSAGE_ARRIVALS),
    )
