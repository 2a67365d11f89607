"""Monitoring jobs that run every 15 minutes.

Under ``output``, messages are written to ``outbox`` and alert chart data to ``band_charts`` or
``day_week_charts``, with one ``run`` partition per evaluated bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallywick.execution import run_concurrently, materialize
from tallywick.functions.clock import BUCKET, Period, floor_to_bucket, time_literal
from tallywick.functions.columns import named
from tallywick.jobs.inputs import read_logs
from tallywick.operators.monitoring import bands, day_week
from tallywick.operators.monitoring import messages as wording
from tallywick.operators.monitoring.cooldown import (
    CHECK_KEYS,
    COOLDOWN,
    suppress_backfilled_alerts,
    suppress_in_cooldown,
)
from tallywick.operators.monitoring.intraday import intraday_metrics, to_metric_series
from tallywick.operators.monitoring.metrics import (
    SLICES,
    load_metric_definitions,
    get_referenced_columns,
    map_logs_by_table,
)
from tallywick.operators.reshape import build_param_grid
from tallywick.sources import alert_log, outbox, tables
from tallywick.sources.readers import Source, read_table
from tallywick.sources.routing import RoutingConfig
from tallywick.sources.schemas import ACTIONS, ALERTS_LOG

BANDS_SCHEMA = (
    "metric string, hm string, points bigint, q25 double, q75 double,"
    " low double, median double, up double"
)
BAND_CHECK_COLUMNS = (
    "metric",
    "ts",
    "value",
    "low",
    "median",
    "up",
    "diff_pct",
    "is_alert",
)


def band_monitor(
    spark: SparkSession,
    now: datetime,
    feed: Source,
    messages: Source,
    output: str,
    channel: str = "alerts",
    heartbeat_channel: str | None = None,
    coefficients: Mapping[str, float] = bands.COEFFICIENTS,
    footer: str | None = None,
) -> DataFrame:
    """Check the latest closed bucket against seasonal bands, and send alerts and a heartbeat.

    Only metrics in ``coefficients`` are checked. The heartbeat includes the bucket time, so stale
    data is visible even when no alert fires. Retries within one 15-minute bucket count as one run.
    If the heartbeat uses a separate channel, that channel is also notified when alerts fire.
    """
    bucket, chart_df = _evaluate_latest_day(spark, now, feed, messages, coefficients)
    checks_df = _get_bucket_checks(bucket, chart_df, signed=False)
    alerts_df = checks_df.filter("is_alert = 1")
    status = lit("No closed bucket with data was found.")
    if bucket is not None:
        status = wording.format_heartbeat(time_literal(bucket))
        _write_chart(
            chart_df.join(alerts_df, "metric", "left_semi"),
            f"{output}/band_charts",
            bucket,
        )
    heartbeat_df = build_param_grid(spark).select(
        *named(
            time=time_literal(floor_to_bucket(now)),
            kind="'heartbeat'",
            subject="'bands'",
        ),
        lit(heartbeat_channel or channel).alias("channel"),
        status.alias("text"),
    )
    notifications_df = wording.build_band_messages(
        alerts_df, channel, footer=footer
    ).unionByName(heartbeat_df)
    if heartbeat_channel not in (None, channel):
        notifications_df = notifications_df.unionByName(
            wording.build_on_call_notifications(alerts_df, channel, heartbeat_channel)
        )
    outbox.send(notifications_df, f"{output}/outbox")
    return checks_df


def band_preview(
    spark: SparkSession,
    now: datetime,
    feed: Source,
    messages: Source,
    output: str,
    channel: str = "alerts-trial",
    coefficients: Mapping[str, float] = bands.PREVIEW_COEFFICIENTS,
) -> DataFrame:
    """Preview coefficients by sending each metric's signed deviation and chart, alerting or not."""
    bucket, chart_df = _evaluate_latest_day(spark, now, feed, messages, coefficients)
    checks_df = _get_bucket_checks(bucket, chart_df, signed=True)
    if bucket is not None:
        _write_chart(chart_df, f"{output}/band_preview_charts", bucket)
        outbox.send(
            wording.build_band_messages(checks_df, channel, "band_preview"),
            f"{output}/outbox",
        )
    return checks_df


def store_bands(
    spark: SparkSession,
    run_date: date,
    feed: Source,
    messages: Source,
    target: str,
    coefficients: Mapping[str, float] = bands.COEFFICIENTS,
) -> DataFrame:
    """Recompute the stored bands from the 15 days before ``run_date`` and return them."""
    period = Period.days_before(run_date, bands.HISTORY_DAYS)
    logs = read_logs(spark, feed, messages, period, ACTIONS.columns)
    history_df = to_metric_series(intraday_metrics(*logs), coefficients)
    tables.write_run(bands.seasonal_bands(history_df, coefficients), target, "current")
    return tables.read_table_or_empty(spark, target, BANDS_SCHEMA)


def day_week_monitor(
    spark: SparkSession,
    now: datetime,
    feed: Source,
    messages: Source,
    log: str,
    output: str,
    routing: RoutingConfig = RoutingConfig(),
    rules: Sequence[day_week.RuleSet] = day_week.RULE_SETS,
    threshold: float = day_week.BREACH_THRESHOLD,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Check the latest closed bucket day over day and week over week; log checks and route alerts.

    ``log`` is the alert log, which also stores the cooldown state. Rules may reference any metric
    in the routing catalog. Returns the checks, with numeric nulls filled with 0.
    """
    catalog_df, routes_df, owners_df = routing.read(spark)
    rules = day_week.resolve_rules(rules, catalog_df)
    feed, messages = _read_monitored_logs(spark, feed, messages, rules)
    alert_log.validate_log(spark, log)
    recent_checks_df = alert_log.read(spark, log, Period(now - cooldown, now))
    (bucket,) = day_week.get_latest_closed_bucket(feed, now).first()
    if bucket is None:
        return recent_checks_df.filter("false")

    logs = map_logs_by_table(feed, messages)
    flagged_df = day_week.flag_breaches(
        day_week.compare_bucket(logs, bucket, rules), threshold
    )
    throttled_df = wording.with_metric_names(
        suppress_in_cooldown(flagged_df, recent_checks_df, now, cooldown), catalog_df
    )
    checks_df = materialize(throttled_df.select(*ALERTS_LOG.columns).fillna(0))
    alerts_df = checks_df.filter("is_alert = 1")
    if fired_rules := day_week.filter_rules(
        rules, alerts_df.select("slice", "metric").collect()
    ):
        chart_df = day_week.build_comparison_series(logs, bucket, fired_rules)
        chart_df = chart_df.join(alerts_df, list(CHECK_KEYS), "left_semi")
        _, routed_df = run_concurrently(
            spark,
            lambda: _write_chart(chart_df, f"{output}/day_week_charts", bucket),
            lambda: materialize(
                wording.route_alerts(alerts_df, catalog_df, routes_df, owners_df)
            ),
        )
        outbox.send(wording.build_day_week_messages(routed_df), f"{output}/outbox")
    # Logging an alert starts its cooldown, so log it only after its message is in the outbox.
    alert_log.append(checks_df, log)
    return checks_df


def catalog_monitor(
    spark: SparkSession,
    now: datetime,
    feed: Source,
    messages: Source,
    routing: RoutingConfig,
    log: str,
    output: str,
    threshold: float = day_week.BREACH_THRESHOLD,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Run the day's checks missing from the alert log, for every metric in the routing catalog.

    Each metric is checked in total and by os for every closed bucket of the day from 01:00 onward,
    which backfills both new catalog entries and missed runs. Returns the new checks, with numeric
    nulls filled with 0.
    """
    catalog_df, routes_df, owners_df = routing.read(spark)
    metrics = tuple(load_metric_definitions(catalog_df).values())
    rules = [day_week.RuleSet(slice_def, metrics) for slice_def in SLICES]
    logs = map_logs_by_table(*_read_monitored_logs(spark, feed, messages, rules))
    alert_log.validate_log(spark, log)
    today, *_ = periods = day_week.get_comparison_days(floor_to_bucket(now) - BUCKET)
    logged_df = alert_log.read(spark, log, Period(today.start - cooldown, today.end))
    if not metrics:
        return logged_df.filter("false")

    totals_df = day_week.compute_monitored_totals(logs, rules, periods)
    expected_df = day_week.compare_to_baselines(
        totals_df, day_week.generate_monitored_buckets(spark, today), rules
    )
    missing_df = expected_df.join(logged_df, list(alert_log.KEY_COLUMNS), "left_anti")
    flagged_df = materialize(day_week.flag_breaches(missing_df, threshold))
    throttled_df = wording.with_metric_names(
        suppress_backfilled_alerts(flagged_df, logged_df, cooldown), catalog_df
    )
    checks_df = materialize(throttled_df.select(*ALERTS_LOG.columns).fillna(0))
    routed_df = wording.route_alerts(checks_df, catalog_df, routes_df, owners_df)
    outbox.send(wording.build_day_week_messages(routed_df), f"{output}/outbox")
    alert_log.append(checks_df, log)
    return checks_df


def send_logged_alerts(
    spark: SparkSession,
    checks: Source,
    output: str,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Route a log's fired alerts to the outbox, skipping duplicates, and return the messages."""
    logged_df = read_table(spark, checks, ALERTS_LOG)
    routed_df = materialize(wording.route_alerts(logged_df, *routing.read(spark)))
    outbox.send(wording.build_day_week_messages(routed_df), f"{output}/outbox")
    return routed_df


def import_checks(spark: SparkSession, checks: Source, log: str) -> DataFrame:
    """Append external checks to the alert log, skipping duplicates, and return the full log."""
    batch_df = read_table(spark, checks, ALERTS_LOG)
    alert_log.validate_log(spark, log)
    alert_log.append(batch_df, log)
    return alert_log.read(spark, log)


def _read_monitored_logs(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    rules: Sequence[day_week.RuleSet],
) -> tuple[DataFrame, DataFrame]:
    required_columns = get_referenced_columns(
        day_week.get_rule_metrics(rules), day_week.get_rule_slices(rules)
    )
    return read_logs(spark, feed, messages, columns=required_columns)


def _evaluate_latest_day(
    spark: SparkSession,
    now: datetime,
    feed: Source,
    messages: Source,
    coefficients: Mapping[str, float],
) -> tuple[datetime | None, DataFrame]:
    """Return the latest non-empty closed bucket, if any, and that day's metrics and bands."""
    period = Period.closed_buckets(now, bands.HISTORY_DAYS)
    logs = read_logs(spark, feed, messages, period, ACTIONS.columns)
    metrics_df = materialize(intraday_metrics(*logs))
    (bucket,) = metrics_df.selectExpr("max(ts)").first()
    series_df = to_metric_series(metrics_df, coefficients)
    return bucket, materialize(
        bands.build_day_chart(series_df, (bucket or now).date(), coefficients)
    )


def _get_bucket_checks(
    bucket: datetime | None, chart_df: DataFrame, signed: bool
) -> DataFrame:
    bucket_df = chart_df.filter(
        "false" if bucket is None else f"ts = {time_literal(bucket)}"
    )
    return bands.with_deviation(bucket_df, signed).select(*BAND_CHECK_COLUMNS)


def _write_chart(chart_df: DataFrame, path: str, bucket: datetime) -> None:
    tables.write_run(chart_df, path, f"{bucket:%Y-%m-%d_%H%M}")
