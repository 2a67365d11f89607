"""Tables updated incrementally from the feed stream. Late-arriving rows are never dropped.

Neither query uses Spark's state store: each batch writes only its own changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallywick.execution import materialize
from tallywick.operators import kpis
from tallywick.operators.events import CTR, with_day
from tallywick.operators.experiments.units import assign_experiments, build_unit_table
from tallywick.sources import tables
from tallywick.sources.readers import Source, read_stream, read_table
from tallywick.sources.running import IncrementalAggregateTable
from tallywick.sources.schemas import ARM_ACTIONS, EXPERIMENTS, POST_ACTIONS
from tallywick.streaming.common import start

_DAILY_COUNTS_DDL = (
    "day date, dau bigint, viewed_posts bigint, views bigint, likes bigint"
)
_MEMBERS_DDL = "day date, is_user boolean, member_id bigint"
_UNITS_DDL = (
    "experiment_id bigint, exp_group int, user_id bigint, likes bigint, views bigint"
)

DAILY_KPIS_DDL = f"{_DAILY_COUNTS_DDL}, ctr double"


def start_daily_kpis(
    spark: SparkSession,
    feed: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily feed KPIs in ``target``, overwriting the day partitions each batch affects.

    Exact distinct counts require retaining each day's users and posts indefinitely. The first batch
    to see one stores it in a state table under ``target`` and adds it to that day's totals.
    """
    aggregations = dict.fromkeys(["dau", "viewed_posts", "views", "likes"], "sum")
    totals_table = IncrementalAggregateTable(
        spark, f"{target}/_state/totals", _DAILY_COUNTS_DDL, ["day"], aggregations
    )
    members_table = IncrementalAggregateTable(
        spark, f"{target}/_state/members", _MEMBERS_DDL, kpis.MEMBER_KEYS
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        members_df = members_table.mark_new(materialize(kpis.daily_members(batch_df)))
        # Commit the totals first: once the members are stored, a replay would not flag them as new.
        totals_table.add(kpis.daily_kpi_increments(members_df), batch_id + 1)
        members_table.add(members_df.filter("is_new"), batch_id + 1)
        affected_days = [
            day for (day,) in members_df.select("day").distinct().collect()
        ]
        updated_df = (
            totals_table.read()
            .filter(col("day").isin(affected_days))
            .selectExpr("*", f"{CTR} AS ctr")
        )
        tables.replace_partitions(updated_df, target, "day")

    stream_df = read_stream(spark, feed, POST_ACTIONS, files_per_batch)
    return start(
        spark, stream_df.writeStream.foreachBatch(merge_batch), checkpoint, every
    )


def start_experiment_units(
    spark: SparkSession,
    feed: str,
    experiments: Source,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain like and view counts per experiment, arm and user in ``target``.

    Each batch merges in its own counts. Read the table with :func:`read_experiment_units`.
    """
    experiments_df = read_table(spark, experiments, EXPERIMENTS)
    units_table = _get_units_table(spark, target)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        assigned_df = assign_experiments(with_day(batch_df), experiments_df)
        units_table.add(
            build_unit_table(assigned_df, ["experiment_id", "exp_group"]), batch_id + 1
        )

    stream_df = read_stream(spark, feed, ARM_ACTIONS, files_per_batch)
    return start(
        spark, stream_df.writeStream.foreachBatch(merge_batch), checkpoint, every
    )


def read_experiment_units(spark: SparkSession, target: str) -> DataFrame:
    """Return each unit's likes, views and CTR as of the last committed batch."""
    return _get_units_table(spark, target).read().selectExpr("*", f"{CTR} AS ctr")


def _get_units_table(spark: SparkSession, target: str) -> IncrementalAggregateTable:
    keys = ["experiment_id", "exp_group", "user_id"]
    return IncrementalAggregateTable(
        spark, target, _UNITS_DDL, keys, {"likes": "sum", "views": "sum"}
    )
