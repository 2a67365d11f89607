"""Alert routing and formatting of monitor messages as outbox rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    when,
)

from tallywick.functions.clock import bucket_label
from tallywick.functions.columns import named, round_half_even
from tallywick.operators.monitoring.cooldown import CHECK_KEYS

DEFAULT_CHANNEL = "default"


def build_band_messages(
    checks: DataFrame, channel: str, kind: str = "band_alert", footer: str | None = None
) -> DataFrame:
    """Build one message per band check with its bucket, value and rounded percent deviation.

    ``footer`` is appended to every message, e.g. an on-call contact and a dashboard link.
    """
    ctr_text = round_half_even("value", 3).cast("string")
    value_text = when(expr("metric = 'ctr'"), ctr_text).otherwise(
        expr("string(bigint(value))")
    )
    text = concat_ws(
        "\n",
        format_string("Alert for: %s\nMetric: %s", bucket_label("ts"), "metric"),
        format_string("Current value: %s", coalesce(value_text, lit("n/a"))),
        expr(
            "'Deviation from the median: ' || coalesce(bigint(rint(diff_pct)) || '%', 'n/a')"
        ),
        lit(footer),
    )
    return checks.select(
        *named(time="ts", subject="metric"),
        lit(channel).alias("channel"),
        lit(kind).alias("kind"),
        text.alias("text"),
    )


def build_on_call_notifications(
    alerts: DataFrame, alert_channel: str, channel: str
) -> DataFrame:
    """Build one on-call notification per bucket with band alerts, pointing to ``alert_channel``."""
    notifications = alerts.select(
        *named(time="ts", subject="'bands'", kind="'alert_pointer'"),
        lit(channel).alias("channel"),
        lit(f"There are new alerts in {alert_channel}.").alias("text"),
    )
    return notifications.distinct()


def format_heartbeat(bucket_col: str) -> Column:
    """Format the band monitor's heartbeat message; null if ``bucket_col`` is null."""
    return concat(lit("All metrics have been checked for: "), bucket_label(bucket_col))


def with_metric_names(checks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``metric_name`` from the catalog, falling back to the metric key."""
    labelled = checks.join(
        catalog.selectExpr("metric", "metric_name AS label"), "metric", "left"
    )
    return labelled.selectExpr(
        *checks.columns, "coalesce(label, metric) AS metric_name"
    )


def route_alerts(
    checks: DataFrame, catalog: DataFrame, routes: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return one row per distinct day/week alert, with its channel, links, owners and ``text``.

    Alerts with no matching route are never dropped; they go to the default channel without links.
    """
    alerts = checks.filter("is_alert = 1").select("time", *CHECK_KEYS).distinct()
    routed_alerts = with_metric_names(alerts, catalog).join(
        routes, ["slice", "metric"], "left"
    )
    for kind in ("metric", "slice"):
        owner_handles = owners.filter(f"subject_kind = '{kind}'")
        routed_alerts = routed_alerts.join(
            owner_handles.selectExpr(
                f"subject AS {kind}", f"owner_handle AS {kind}_owner"
            ),
            kind,
            "left",
        )
    text_expr = """concat_ws('\n',
        metric_name || ' deviates strongly from yesterday and a week ago.',
        IF(slice = 'total', NULL, 'Slice: ' || slice || ' = ' || group_level),
        'Chart: ' || chart_url,
        'Dashboard: ' || dashboard_url,
        'Metric owner, please take a look: ' || metric_owner,
        'Slice owner, please take a look: ' || slice_owner)"""
    return routed_alerts.selectExpr(
        "time",
        *CHECK_KEYS,
        f"coalesce(channel, '{DEFAULT_CHANNEL}') AS channel",
        "chart_url",
        "dashboard_url",
        "metric_owner",
        "slice_owner",
        f"{text_expr} AS text",
    )


def build_day_week_messages(routed_alerts: DataFrame) -> DataFrame:
    """Convert the output of :func:`route_alerts` to outbox rows."""
    subject_expr = f"to_json(struct({', '.join(CHECK_KEYS)})) AS subject"
    return routed_alerts.selectExpr(
        "time", "channel", "'day_week_alert' AS kind", "text", subject_expr
    )
