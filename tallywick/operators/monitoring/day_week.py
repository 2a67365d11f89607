"""Day/week anomaly detection: flag buckets that deviate from both 1 day and 7 days earlier.

Each baseline is smoothed over a 45-minute window centered on the bucket's time of day. The
low-traffic period before 01:00 is excluded, and windows never cross a date boundary.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.clock import (
    BUCKET,
    BUCKET_INTERVAL,
    DAY,
    Period,
    start_of_day,
    slot_label,
    time_literal,
)
from tallywick.functions.columns import named, sum_columns, text_literal
from tallywick.operators.events import filter_by_periods, with_bucket
from tallywick.operators.monitoring.cooldown import CHECK_KEYS
from tallywick.operators.monitoring.metrics import (
    BY_OS,
    LEVEL_KEYS,
    METRICS,
    SLICES,
    TOTAL,
    Metric,
    Slice,
    bucket_totals,
    load_metric_definitions,
    compute_metric_values,
    get_additive_measures,
)
from tallywick.operators.reshape import build_param_grid
from tallywick.sources.schemas import SchemaError

FIRST_MONITORED_HOUR = 1
BREACH_THRESHOLD = 0.5
BASELINE_DAYS = (1, 7)
BASELINE_BUCKETS = 3


@dataclass(frozen=True)
class RuleSet:
    """Metrics to check at every level of a slice."""

    slice: Slice
    metrics: tuple[Metric | str, ...]

    @classmethod
    def of(cls, slice_: Slice, *metrics: str | Metric) -> RuleSet:
        """Create a rule set from metric names or custom ``Metric`` objects.

        Names that are not built in remain strings until :func:`resolve_rules` looks them up in a
        catalog.
        """
        return cls(slice_, tuple(METRICS.get(metric, metric) for metric in metrics))


# The 15 checks run by the scheduled monitor.
RULE_SETS = (
    RuleSet.of(TOTAL, "users_feed", "likes", "views", "ctr"),
    RuleSet.of(BY_OS, "users_feed", "likes", "views", "ctr"),
    RuleSet.of(TOTAL, "users_msg", "messages", "mpu"),
)
ALL_RULE_SETS = tuple(RuleSet.of(slice_, *METRICS) for slice_ in SLICES)


def resolve_rules(rules: Sequence[RuleSet], catalog: DataFrame) -> list[RuleSet]:
    """Replace unresolved metric names in ``rules`` with their catalog definitions."""
    names = {metric for metric in get_rule_metrics(rules) if isinstance(metric, str)}
    definitions = load_metric_definitions(catalog) if names else {}
    if missing := sorted(names - set(definitions)):
        raise SchemaError(f"metric_catalog: metric {', '.join(missing)} is missing")
    return [
        RuleSet(rule.slice, tuple(definitions.get(m, m) for m in rule.metrics))
        for rule in rules
    ]


def filter_rules(
    rules: Sequence[RuleSet], checks: Collection[tuple[str, str]]
) -> list[RuleSet]:
    """Restrict ``rules`` to the (slice name, metric name) pairs in ``checks``."""
    pairs = ((rule.slice, metric) for rule in rules for metric in rule.metrics)
    return [
        RuleSet(slice_, (metric,))
        for slice_, metric in pairs
        if (slice_.name, metric.name) in checks
    ]


def get_rule_metrics(rules: Sequence[RuleSet]) -> list[Metric]:
    """Return the distinct metrics used by ``rules``."""
    return list(dict.fromkeys(metric for rule in rules for metric in rule.metrics))


def get_rule_slices(rules: Sequence[RuleSet]) -> list[Slice]:
    """Return the distinct slices used by ``rules``."""
    return list(dict.fromkeys(rule.slice for rule in rules))


def get_latest_closed_bucket(feed: DataFrame, now: datetime) -> DataFrame:
    """Return a single row whose ``time`` is the bucket preceding the latest feed bucket.

    Using event time instead of wall-clock time keeps ingestion lag from looking like a traffic
    drop. ``time`` is null if the feed has no rows since the start of yesterday.
    """
    recent_events = with_bucket(
        filter_by_periods(feed, Period(start_of_day(now) - DAY, now))
    )
    return recent_events.selectExpr(f"max(ts) - {BUCKET_INTERVAL} AS time")


def filter_monitored_hours(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Keep rows whose time of day is 01:00 or later."""
    return df.filter(f"hour({time_col}) >= {FIRST_MONITORED_HOUR}")


def get_comparison_windows(bucket: datetime) -> list[Period]:
    """Return the periods covering a bucket and its baseline windows."""
    centered_window = Period(bucket - BUCKET, bucket + 2 * BUCKET)
    return [
        Period(bucket, bucket + BUCKET),
        *(centered_window.earlier(n * DAY) for n in BASELINE_DAYS),
    ]


def get_comparison_days(bucket: datetime) -> list[Period]:
    """Return the period from midnight to the end of the bucket, plus each full baseline day."""
    day = Period.days(bucket.date(), bucket.date())
    return [
        Period(day.start, bucket + BUCKET),
        *(day.earlier(n * DAY) for n in BASELINE_DAYS),
    ]


def compute_monitored_totals(
    logs: Mapping[str, DataFrame],
    rules: Sequence[RuleSet],
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Compute the bucket totals for ``rules`` from 01:00 on, limited to ``periods`` if given."""
    filtered_logs = {
        table: filter_monitored_hours(
            filter_by_periods(log, *periods) if periods else log
        )
        for table, log in logs.items()
    }
    return bucket_totals(filtered_logs, get_rule_metrics(rules), get_rule_slices(rules))


def compare_to_baselines(
    totals: DataFrame, buckets: DataFrame, rules: Sequence[RuleSet]
) -> DataFrame:
    """Return ``day_0_value`` and both baselines for every check and ``time`` in ``buckets``.

    ``totals`` is the output of :func:`compute_monitored_totals`. Baseline counts are scaled down
    to a single bucket; ratios need no scaling. Empty windows yield null.
    """
    metrics = get_rule_metrics(rules)
    lags = (0, *BASELINE_DAYS)
    days_back_expr = (
        f"explode(IF(is_baseline, array{BASELINE_DAYS}, array(0))) AS days_back"
    )
    lagged_values = (
        compute_metric_values(
            _compute_window_totals(totals, metrics), metrics, ["ts", "is_baseline"]
        )
        .selectExpr("*", days_back_expr)
        .groupBy(*named(time="ts + days_back * INTERVAL 24 HOURS"), *CHECK_KEYS)
        .agg(
            *named(
                **{f"day_{n}": f"max(IF(days_back = {n}, value, NULL))" for n in lags}
            )
        )
    )
    check_structs = dict.fromkeys(
        f"struct({text_literal(rule.slice.name)}, {text_literal(level)},"
        f" {text_literal(metric.name)}, {1 if metric.denominator else BASELINE_BUCKETS})"
        for rule in rules
        for level in rule.slice.levels
        for metric in rule.metrics
    )
    expected_checks = buckets.selectExpr(
        "time",
        f"inline(array({', '.join(check_structs)})) AS (slice, group_level, metric, scale)",
    )
    return expected_checks.join(
        lagged_values, ["time", *CHECK_KEYS], "left"
    ).selectExpr(
        "time",
        *CHECK_KEYS,
        "day_0 AS day_0_value",
        *(f"day_{days} / scale AS day_{days}_value" for days in BASELINE_DAYS),
    )


def compare_bucket(
    logs: Mapping[str, DataFrame],
    bucket: datetime,
    rules: Sequence[RuleSet] = RULE_SETS,
) -> DataFrame:
    """Run :func:`compare_to_baselines` for one bucket, reading only 105 minutes of each log."""
    totals = compute_monitored_totals(logs, rules, get_comparison_windows(bucket))
    buckets = build_param_grid(totals.sparkSession).selectExpr(
        f"{time_literal(bucket)} AS time"
    )
    return compare_to_baselines(totals, buckets, rules)


def generate_monitored_buckets(spark: SparkSession, period: Period) -> DataFrame:
    """Generate the ``time`` of every bucket in ``period`` from 01:00 on, including empty ones."""
    offsets = spark.range((period.end - period.start) // BUCKET)
    time_expr = f"{time_literal(period.start)} + id * {BUCKET_INTERVAL} AS time"
    return filter_monitored_hours(offsets.selectExpr(time_expr))


def get_non_empty_buckets(totals: DataFrame) -> DataFrame:
    """Return the ``time`` of each distinct bucket in ``totals``."""
    return totals.selectExpr("ts AS time").distinct()


def flag_breaches(
    comparisons: DataFrame, threshold: float = BREACH_THRESHOLD
) -> DataFrame:
    """Add the relative difference from each baseline (``1 - min / max``) and a ``breach`` flag.

    A breach requires a difference of at least ``threshold`` from both baselines, in the same
    direction.
    """
    diff_exprs = (
        f"1 - IF(day_0_value < day_{days}_value, try_divide(day_0_value, day_{days}_value),"
        f" try_divide(day_{days}_value, day_0_value)) AS day_{days}_diff"
        for days in BASELINE_DAYS
    )
    meets_threshold = " AND ".join(
        f"day_{days}_diff >= {threshold}D" for days in BASELINE_DAYS
    )
    same_direction = (
        "signum(day_0_value - day_1_value) * signum(day_0_value - day_7_value) > 0"
    )
    return comparisons.selectExpr("*", *diff_exprs).selectExpr(
        "*", f"int(({meets_threshold} AND {same_direction}) IS TRUE) AS breach"
    )


def build_comparison_series(
    logs: Mapping[str, DataFrame],
    bucket: datetime,
    rules: Sequence[RuleSet] = ALL_RULE_SETS,
) -> DataFrame:
    """Return unscaled per-bucket values for the day up to ``bucket`` and both baseline days."""
    totals = compute_monitored_totals(logs, rules, get_comparison_days(bucket))
    metric_values = compute_metric_values(totals, get_rule_metrics(rules), ["ts"])
    return metric_values.select(
        *named(event_date="date(ts)"),
        "ts",
        slot_label("ts").alias("hm"),
        *CHECK_KEYS,
        "value",
    )


def _compute_window_totals(totals: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Aggregate measures per bucket ``ts`` and per centered 3-bucket window (``is_baseline``)."""
    # Each bucket falls in three baseline windows, as the first, middle and last bucket. It only
    # contributes users not seen earlier in that window, so distinct counts can be summed.
    windows_expr = f"""stack(4,
        bucket, false, users,
        bucket + {BUCKET_INTERVAL}, true, users,
        bucket, true, new_in_2,
        bucket - {BUCKET_INTERVAL}, true, new_in_3) AS (ts, is_baseline, new_users)"""
    return (
        totals.withColumnRenamed("ts", "bucket")
        .selectExpr("*", windows_expr)
        .filter("date(ts) = date(bucket)")
        .groupBy("ts", "is_baseline", *LEVEL_KEYS)
        .agg(
            *named(users="sum(new_users)"),
            *sum_columns(*get_additive_measures(metrics)),
        )
    )
