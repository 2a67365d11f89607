"""Seasonal bands: a metric's expected range for each time of day, from historical quartiles.

A *series* has columns ``ts``, ``event_date``, ``hm``, ``metric`` and ``value``, plus optional keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallywick.execution import (
    broadcast_if_small,
    materialize,
    repartition_across_cores,
)
from tallywick.functions.clock import (
    BUCKET,
    Period,
    interval_literal,
    start_of_day,
    slot_label,
)
from tallywick.functions.columns import lookup, named
from tallywick.operators.events import (
    USER_ATTRIBUTES,
    CTR,
    filter_by_periods,
    union_logs,
    with_bucket,
)
from tallywick.operators.reshape import (
    explode_dimensions,
    expand_by_params,
    build_param_grid,
    to_long,
    pad_missing_groups,
)
from tallywick.operators.usage import aggregate_usage

HISTORY_DAYS = 15

# Interquartile range (IQR) multipliers that set how far each metric's band extends beyond its
# quartiles: one set for the scheduled monitor and a tighter one for its preview run.
COEFFICIENTS = {
    "users_feed": 2,
    "views": 1.3,
    "likes": 1.4,
    "ctr": 2,
    "users_messenger": 2.5,
    "messages": 2.5,
}
PREVIEW_COEFFICIENTS = {
    "users_feed": 2,
    "views": 1,
    "likes": 1,
    "ctr": 1,
    "users_messenger": 2,
    "messages": 2,
}

CANDIDATE_COEFFICIENTS = tuple(tenths / 10 for tenths in range(5, 51))

# Band limits are inclusive, with a tolerance for floating-point rounding.
_OUTSIDE_BAND = "(value < low - 1e-9 OR value > up + 1e-9) IS TRUE"
_IS_ALERT = f"int({_OUTSIDE_BAND}) AS is_alert"


def seasonal_profile(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute quartiles per series and slot, both raw and as a centered three-slot moving average.

    Missing buckets are not filled in, so the window uses the nearest slots with history. The
    average skips nulls and does not wrap around midnight.
    """
    series_keys = [*by, "metric"]
    window_frame = "ORDER BY hm ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    smoothing_window = f"OVER (PARTITION BY {', '.join(series_keys)} {window_frame})"
    # Each group holds one value per day of history.
    slot_stats = history.groupBy(*series_keys, "hm").agg(
        *named(
            points="count(value)", quartiles="percentile(value, array(0.25, 0.5, 0.75))"
        )
    )
    return slot_stats.selectExpr(
        *series_keys,
        "hm",
        "points",
        "quartiles[0] AS q25",
        "quartiles[2] AS q75",
        f"avg(quartiles[0]) {smoothing_window} AS smooth_q25",
        f"avg(quartiles[1]) {smoothing_window} AS median",
        f"avg(quartiles[2]) {smoothing_window} AS smooth_q75",
    )


def seasonal_bands(
    history: DataFrame,
    coefficients: Mapping[str, float] = COEFFICIENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``low``, ``median`` and ``up`` per series and slot, along with the raw quartiles."""
    profile = seasonal_profile(history, by)
    bands = _with_band_limits(
        profile.withColumn("coefficient", lookup("metric", coefficients))
    )
    return bands.select(
        *by, "metric", "hm", "points", "q25", "q75", "low", "median", "up"
    )


def check_against_bands(
    series: DataFrame, bands: DataFrame, by: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join each value to its slot's band and set ``is_alert`` to 1 if it falls outside.

    Null values and slots without history never alert. ``series`` may be a streaming DataFrame.
    """
    join_keys = [*by, "metric", "hm"]
    checks = series.join(
        bands.select(*join_keys, "low", "median", "up"), join_keys, how
    )
    return checks.selectExpr("*", _IS_ALERT)


def with_deviation(checks: DataFrame, signed: bool = False) -> DataFrame:
    """Add ``diff_pct``, the percent deviation from the median; if signed, a drop is positive."""
    drop_pct = "100 * (1 - try_divide(value, median))"
    return checks.selectExpr(
        "*", f"{drop_pct if signed else f'abs({drop_pct})'} AS diff_pct"
    )


def build_day_chart(
    series: DataFrame, day: date, coefficients: Mapping[str, float] = COEFFICIENTS
) -> DataFrame:
    """Check ``day`` against bands from all prior days, keeping the bands of its upcoming slots."""
    bands = seasonal_bands(series.filter(f"event_date < DATE '{day}'"), coefficients)
    return check_against_bands(
        series.filter(f"event_date = DATE '{day}'"), bands, how="full"
    )


def backtest(
    series: DataFrame,
    coefficients: Mapping[str, float] = COEFFICIENTS,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Check every bucket against bands built from the ``days`` calendar days before its date."""
    history = series.selectExpr(
        "metric",
        "hm",
        "value",
        f"explode(transform(sequence(1, {days}), ahead -> event_date + ahead)) AS event_date",
    )
    bands = seasonal_bands(
        repartition_across_cores(history, "event_date", "metric"),
        coefficients,
        ["event_date"],
    )
    return check_against_bands(series, bands, ["event_date"])


def fit_coefficients(
    history: DataFrame,
    holdout: DataFrame,
    metrics: Sequence[str],
    alert_percent: int = 5,
    candidates: Sequence[float] = CANDIDATE_COEFFICIENTS,
) -> DataFrame:
    """Select each metric's smallest candidate alerting on at most ``alert_percent`` of ``holdout``.

    Falls back to the largest candidate if none meets that limit.
    """
    checks = holdout.join(seasonal_profile(history), ["metric", "hm"])
    checks = pad_missing_groups(
        checks, build_param_grid(history.sparkSession, metric=metrics)
    )
    alert_counts = (
        _with_band_limits(expand_by_params(checks, coefficient=map(float, candidates)))
        .groupBy("metric", "coefficient")
        .agg(
            *named(checks="count(value + median)", alerts=f"count_if({_OUTSIDE_BAND})")
        )
    )
    within_alert_limit = f"100 * alerts <= {alert_percent} * checks"
    return (
        alert_counts.filter(f"{within_alert_limit} OR coefficient = {max(candidates)}D")
        .groupBy("metric")
        .agg(*named(best="min(struct(coefficient, checks, alerts))"))
        .select("metric", "best.*")
    )


def check_by_dimension(
    feed: DataFrame,
    bucket: datetime,
    coefficients: Mapping[str, float] = COEFFICIENTS,
    dimensions: Sequence[str] = USER_ATTRIBUTES,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Check one bucket's feed metrics per dimension value, to localize an incident.

    A dimension value with history in the bucket's slot but no current rows gets counts of 0. A band
    depends on only three slots, so a first pass finds them for each value without reading user ids,
    and distinct users are then counted in those slots only.
    """
    segment_keys = ["dimension", "dimension_value"]
    history_period = Period.days_before(bucket.date(), days)
    current_period = Period(bucket, bucket + BUCKET)
    required_buckets = _get_required_buckets(
        filter_by_periods(feed, history_period), bucket, dimensions, days
    )
    required_buckets = broadcast_if_small(required_buckets)
    # Semi-join on the required buckets (at most 96 a day) to prune most rows before the explode.
    events = with_bucket(
        union_logs(filter_by_periods(feed, history_period, current_period))
    ).join(broadcast(required_buckets.select("ts").distinct()), "ts", "left_semi")
    events = explode_dimensions(events, dimensions).join(
        required_buckets, ["ts", *segment_keys], "left_semi"
    )
    bucket_usage = materialize(aggregate_usage(events, [*segment_keys, "ts"]))
    metrics = {
        "users_feed": "users_feed",
        "views": "views",
        "likes": "likes",
        "ctr": CTR,
    }
    series = to_long(bucket_usage, [*segment_keys, "ts"], metrics).withColumn(
        "hm", slot_label("ts")
    )
    bands = seasonal_bands(
        series.filter(history_period.covers("ts")), coefficients, segment_keys
    )
    return (
        bands.filter(f"hm = '{bucket:%H:%M}'")
        .join(
            series.filter(current_period.covers("ts")),
            [*segment_keys, "metric"],
            "left",
        )
        .withColumn("value", expr("coalesce(value, IF(metric = 'ctr', NULL, 0))"))
        .selectExpr(*segment_keys, "metric", "value", "low", "median", "up", _IS_ALERT)
    )


def _with_band_limits(profile: DataFrame) -> DataFrame:
    margin = "coefficient * (smooth_q75 - smooth_q25)"
    return profile.selectExpr(
        "*", f"smooth_q25 - {margin} AS low", f"smooth_q75 + {margin} AS up"
    )


def _get_required_buckets(
    history: DataFrame, bucket: datetime, dimensions: Sequence[str], days: int
) -> DataFrame:
    """Return every ``ts`` needed to check each dimension value with history in the bucket's slot.

    For each day, these are that slot and the nearest slot with history on either side.
    """
    target_slot = interval_literal(bucket - start_of_day(bucket))
    observed_buckets = with_bucket(history).select("ts", *dimensions).distinct()
    return (
        explode_dimensions(observed_buckets, dimensions)
        .selectExpr("*", "ts - CAST(date(ts) AS TIMESTAMP_NTZ) AS slot")
        .filter("dimension_value IS NOT NULL")
        .groupBy("dimension", "dimension_value")
        .agg(
            *named(
                before=f"max(IF(slot < {target_slot}, slot, NULL))",
                own=f"max(IF(slot = {target_slot}, slot, NULL))",
                after=f"min(IF(slot > {target_slot}, slot, NULL))",
            )
        )
        .filter("own IS NOT NULL")
        .selectExpr("*", "explode(array(before, own, after)) AS slot")
        .selectExpr("*", f"explode(sequence(0, {days})) AS days_back")
        .selectExpr(
            "dimension",
            "dimension_value",
            f"CAST(DATE '{bucket.date()}' - days_back AS TIMESTAMP_NTZ) + slot AS ts",
        )
    )
