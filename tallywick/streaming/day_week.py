"""Streaming version of the day-over-day and week-over-week monitor.

Streaming state holds only the open buckets. Closed buckets are aggregated into a small totals table
that provides baselines for later buckets, and cooldown state is read from the alert log.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywick.execution import materialize
from tallywick.functions.clock import BUCKET, DAY, Period, slot_number
from tallywick.operators.monitoring import day_week, metrics
from tallywick.operators.monitoring import messages as wording
from tallywick.operators.monitoring.cooldown import COOLDOWN, suppress_repeats
from tallywick.operators.monitoring.day_week import (
    RuleSet,
    get_rule_metrics,
    get_rule_slices,
)
from tallywick.operators.quality import LATE_ARRIVAL_THRESHOLD
from tallywick.sources import alert_log, outbox, tables
from tallywick.sources.routing import RoutingConfig
from tallywick.streaming.buckets import foreach_closed_bucket
from tallywick.streaming.common import start, read_on_time_streams

# Maximum lookback of a baseline window from its last bucket.
_BASELINE_OVERLAP = (day_week.BASELINE_BUCKETS - 1) * BUCKET


def start_day_week_monitor(
    spark: SparkSession,
    feed: str,
    messages: str,
    log: str,
    output: str,
    checkpoint: str,
    routing: RoutingConfig = RoutingConfig(),
    rules: Sequence[RuleSet] = day_week.RULE_SETS,
    threshold: float = day_week.BREACH_THRESHOLD,
    cooldown: timedelta = COOLDOWN,
    lateness: timedelta = LATE_ARRIVAL_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Evaluate each bucket as it closes, writing alerts to the outbox and then all checks to ``log``.

    Every bucket since the first event is logged, so an outage appears as checks with null values.
    ``output`` contains ``outbox`` and the internal ``bucket_totals`` and ``recent_visits`` tables.
    """
    catalog, routes, owners = routing.read(spark)
    rules = day_week.resolve_rules(rules, catalog)
    alert_log.validate_log(spark, log)

    def evaluate_buckets(visits_df: DataFrame, closed_period: Period) -> None:
        totals_df = _update_bucket_totals(
            spark,
            day_week.filter_monitored_hours(visits_df, "ts"),
            closed_period,
            rules,
            output,
        )
        buckets_df = day_week.generate_monitored_buckets(spark, closed_period)
        flagged_df = day_week.flag_breaches(
            day_week.compare_to_baselines(totals_df, buckets_df, rules), threshold
        )
        # Use only firings from before this batch, so that a replay makes the same decisions.
        lookback_period = Period(closed_period.start - cooldown, closed_period.start)
        prior_firings_df = alert_log.read(spark, log, lookback_period).filter(
            "is_alert = 1"
        )
        checks_df = materialize(
            suppress_repeats(materialize(flagged_df), prior_firings_df, cooldown)
        )
        routed_df = wording.route_alerts(checks_df, catalog, routes, owners)
        outbox.send(wording.build_day_week_messages(routed_df), f"{output}/outbox")
        alert_log.append(wording.with_metric_names(checks_df, catalog), log)

    monitored_metrics = get_rule_metrics(rules)
    slices = get_rule_slices(rules)
    columns = metrics.get_referenced_columns(monitored_metrics, slices)
    logs_by_table = metrics.map_logs_by_table(
        *read_on_time_streams(spark, feed, messages, lateness, columns)
    )
    measures_df = metrics.build_measure_rows(logs_by_table, monitored_metrics, slices)
    measures = metrics.get_additive_measures(monitored_metrics)
    state_path = f"{output}/_state/open_visits"
    writer = foreach_closed_bucket(
        measures_df,
        metrics.get_visit_keys(slices),
        list(measures),
        lateness,
        state_path,
        evaluate_buckets,
    )
    return start(spark, writer, checkpoint, every)


def _update_bucket_totals(
    spark: SparkSession,
    visits_df: DataFrame,
    closed_period: Period,
    rules: Sequence[RuleSet],
    output: str,
) -> DataFrame:
    """Store the bucket totals for ``closed_period`` and return them with their baseline totals.

    A user is counted once per baseline even if its buckets close in different batches. To allow
    this, each batch's trailing visits are stored, partitioned by time of day so that the next day's
    visits overwrite them.
    """
    totals_path = f"{output}/bucket_totals"
    recent_path = f"{output}/recent_visits"
    visits_df = visits_df.withColumn("slot", slot_number("ts"))
    prior_visits_df = tables.read_table_or_empty(
        spark, recent_path, visits_df.schema
    ).filter(
        Period(closed_period.start - _BASELINE_OVERLAP, closed_period.start).covers(
            "ts"
        )
    )
    totals_df = metrics.aggregate_visits(
        prior_visits_df.unionByName(visits_df),
        get_rule_metrics(rules),
        get_rule_slices(rules),
    )
    totals_df = totals_df.filter(closed_period.covers("ts")).drop("new_in_day")
    tables.append_missing(totals_df, totals_path, ["ts", *metrics.LEVEL_KEYS], "ts")
    trailing_visits_df = visits_df.filter(
        Period(closed_period.end - _BASELINE_OVERLAP, closed_period.end).covers("ts")
    )
    tables.replace_partitions(trailing_visits_df, recent_path, "slot")
    history_period = Period(
        closed_period.start - max(day_week.BASELINE_DAYS) * DAY - BUCKET,
        closed_period.end,
    )
    return tables.read_log(spark, totals_path, totals_df.schema, history_period).filter(
        history_period.covers("ts")
    )
