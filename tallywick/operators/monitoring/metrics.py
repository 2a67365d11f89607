"""Declarative definitions of measures, metrics and slices, and the functions that evaluate them.

``logs`` maps each table name to its events, already filtered to the periods of interest.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywick.functions.clock import slot_number
from tallywick.functions.columns import named, sum_columns, text_literal
from tallywick.operators.events import with_bucket
from tallywick.operators.reshape import to_long, union_all
from tallywick.sources.schemas import FEED, MESSAGES


@dataclass(frozen=True)
class Measure:
    """The sum of a per-row SQL expression. Only ``USERS``, a distinct count, has no expression."""

    name: str
    per_row: str | None


@dataclass(frozen=True)
class Metric:
    """A single measure, or a ratio of two measures, computed from one log."""

    name: str
    source_table: str
    numerator: Measure
    denominator: Measure | None = None

    @property
    def formula(self) -> str:
        """SQL expression that computes the metric from its measure columns."""
        if self.denominator is None:
            return f"double({self.numerator.name})"
        return f"double(try_divide({self.numerator.name}, {self.denominator.name}))"


@dataclass(frozen=True)
class Slice:
    """A grouping dimension: a SQL expression and the values (levels) to monitor."""

    name: str
    formula: str
    levels: tuple[str, ...]


USERS = Measure("users", None)
ROWS = Measure("rows", "1")
VIEWS = Measure("views", "IF(action = 'view', 1, 0)")
LIKES = Measure("likes", "IF(action = 'like', 1, 0)")

# Built-in metrics, available to the day/week monitor without a catalog entry.
METRICS = {
    metric.name: metric
    for metric in (
        Metric("users_feed", FEED.table, USERS),
        Metric("likes", FEED.table, LIKES),
        Metric("views", FEED.table, VIEWS),
        Metric("ctr", FEED.table, LIKES, VIEWS),
        Metric("lpu", FEED.table, LIKES, USERS),
        Metric("vpu", FEED.table, VIEWS, USERS),
        Metric("users_msg", MESSAGES.table, USERS),
        Metric("messages", MESSAGES.table, ROWS),
        Metric("mpu", MESSAGES.table, ROWS, USERS),
    )
}

TOTAL = Slice("total", "'total'", ("total",))
BY_OS = Slice("os", "os", ("iOS", "Android"))
SLICES = (TOTAL, BY_OS)

LEVEL_KEYS = ("source_table", "slice", "group_level")

_GRAIN_STACK_SQL = "stack(2, 'day', CAST(date(ts) AS TIMESTAMP_NTZ), 'bucket', ts) AS (grain, period_start)"
_PERIOD_LEVEL_KEYS = ("grain", "period_start", "slice", "group_level")


def map_logs_by_table(feed: DataFrame, messages: DataFrame) -> dict[str, DataFrame]:
    """Return both logs keyed by the table names used in ``Metric.source_table``."""
    return {FEED.table: feed, MESSAGES.table: messages}


def load_metric_definitions(catalog: DataFrame) -> dict[str, Metric]:
    """Load metric definitions by name. The catalog is config, so it is collected to the driver.

    Rows with an unknown source table are skipped, and unknown measures evaluate to null.
    """
    zero_measure = Measure("nothing", "0")
    null_measure = Measure("undefined", "int(NULL)")
    measures_by_table = {
        FEED.table: {"users": USERS, "rows": ROWS, "views": VIEWS, "likes": LIKES},
        MESSAGES.table: {
            "users": USERS,
            "rows": ROWS,
            "views": zero_measure,
            "likes": zero_measure,
        },
    }
    metrics = {}
    for row in catalog.filter(col("source_table").isin(*measures_by_table)).collect():
        measures = measures_by_table[row.source_table] | {None: None}
        operands = measures.get(row.numerator) or null_measure, measures.get(
            row.denominator, null_measure
        )
        metrics[row.metric] = Metric(row.metric, row.source_table, *operands)
    return metrics


def get_referenced_columns(
    metrics: Iterable[Metric], slices: Iterable[Slice]
) -> set[str]:
    """Return all words in the metric and slice formulas, a superset of the columns they read."""
    formulas = [
        *get_additive_measures(metrics).values(),
        *(slice_.formula for slice_ in slices),
    ]
    return set(re.findall(r"\w+", " ".join(formulas).lower()))


def build_level_exprs(slices: Sequence[Slice]) -> dict[str, str]:
    """Return a column name and SQL per slice that encodes a row's level ID (0 if unmonitored).

    Integer IDs are cheaper to shuffle than strings. They are also non-nullable, so the streaming
    state schema does not depend on the nullability the optimizer infers for a given batch.
    """
    level_ids, level_exprs = itertools.count(1), {}
    for index, slice_ in enumerate(slices):
        cases = " ".join(
            f"WHEN {text_literal(level)} THEN {next(level_ids)}"
            for level in slice_.levels
        )
        level_exprs[f"level_{index}"] = (
            f"CASE string({slice_.formula}) {cases} ELSE 0 END"
        )
    return level_exprs


def explode_levels(df: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Explode the :func:`build_level_exprs` columns into one row per monitored ``level``."""
    level_exprs = build_level_exprs(slices)
    exploded = df.selectExpr("*", f"explode(array({', '.join(level_exprs)})) AS level")
    return exploded.filter("level > 0").drop(*level_exprs)


def decode_levels(df: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Replace the integer ``level`` ID with its ``slice`` and ``group_level`` names."""
    slice_names = ", ".join(
        text_literal(slice_.name) for slice_ in slices for _ in slice_.levels
    )
    level_names = ", ".join(
        text_literal(level) for slice_ in slices for level in slice_.levels
    )
    return df.selectExpr(
        "*",
        f"elt(level, {slice_names}) AS slice",
        f"elt(level, {level_names}) AS group_level",
    ).drop("level")


def get_source_tables(metrics: Iterable[Metric]) -> list[str]:
    """Return the distinct source tables of ``metrics``, sorted by name."""
    return sorted({metric.source_table for metric in metrics})


def get_additive_measures(metrics: Iterable[Metric]) -> dict[str, str]:
    """Return the per-row SQL, by name, of ``ROWS`` and each additive measure in ``metrics``."""
    measures = [
        ROWS,
        *(
            operand
            for metric in metrics
            for operand in (metric.numerator, metric.denominator)
        ),
    ]
    formulas = {USERS.name: None}
    for measure in filter(None, measures):
        if formulas.setdefault(measure.name, measure.per_row) != measure.per_row:
            raise ValueError(f"Two different measures are named {measure.name}.")
    return {name: per_row for name, per_row in formulas.items() if per_row}


def build_measure_rows(
    logs: Mapping[str, DataFrame], metrics: Sequence[Metric], slices: Sequence[Slice]
) -> DataFrame:
    """Union the source logs of ``metrics``, with each row's ``log`` ID, level IDs and measures."""
    projections = []
    for log_id, table in enumerate(get_source_tables(metrics), start=1):
        table_measures = get_additive_measures(
            metric for metric in metrics if metric.source_table == table
        )
        measure_exprs = {
            name: table_measures.get(name, "0")
            for name in get_additive_measures(metrics)
        }
        columns = named(log=str(log_id), **build_level_exprs(slices), **measure_exprs)
        projections.append(logs[table].select("time", "user_id", *columns))
    return union_all(projections)


def get_visit_keys(slices: Sequence[Slice]) -> list[str]:
    """Return the keys that group :func:`build_measure_rows` output into visits within a bucket."""
    return ["log", *build_level_exprs(slices), "user_id"]


def aggregate_visits(
    visits: DataFrame, metrics: Sequence[Metric], slices: Sequence[Slice]
) -> DataFrame:
    """Aggregate per-visit measures by log, level and bucket ``ts``.

    In addition to ``users``, count users not seen earlier that day (``new_in_day``), in the
    previous bucket (``new_in_2``) or in the previous two buckets (``new_in_3``). This makes exact
    distinct user counts additive over a day or a 45-minute window, at the cost of only one more
    shuffle by user.
    """
    dated_visits = visits.select(
        "*", *named(day="date(ts)"), slot_number("ts").alias("step")
    )
    # ``away`` is 0 for a user's second row in the same bucket, e.g. after switching OS.
    prev_step = "lag(step) OVER (PARTITION BY user_id, day, log, level ORDER BY step)"
    totals = (
        explode_levels(dated_visits.repartition("user_id", "day"), slices)
        .selectExpr("*", f"step - {prev_step} AS away")
        .groupBy("log", "level", "ts")
        .agg(
            *named(
                users="count_if(away IS NULL OR away >= 1)",
                new_in_2="count_if(away IS NULL OR away >= 2)",
                new_in_3="count_if(away IS NULL OR away >= 3)",
                new_in_day="count_if(away IS NULL)",
            ),
            *sum_columns(*get_additive_measures(metrics)),
        )
    )
    table_expr = f"elt(log, {', '.join(map(text_literal, get_source_tables(metrics)))}) AS source_table"
    return decode_levels(totals, slices).selectExpr("*", table_expr).drop("log")


def bucket_totals(
    logs: Mapping[str, DataFrame],
    metrics: Sequence[Metric],
    slices: Sequence[Slice] = SLICES,
) -> DataFrame:
    """Compute :func:`aggregate_visits` totals from raw events, scanning each log once."""
    measure_rows = with_bucket(build_measure_rows(logs, metrics, slices))
    visits = measure_rows.groupBy("ts", *get_visit_keys(slices)).agg(
        *sum_columns(*get_additive_measures(metrics))
    )
    return aggregate_visits(visits, metrics, slices)


def compute_metric_values(
    totals: DataFrame, metrics: Sequence[Metric], keys: Sequence[str]
) -> DataFrame:
    """Expand each row of totals into one ``metric``/``value`` row per metric of its source log."""
    stack_args = ", ".join(
        f"{text_literal(metric.source_table)}, {text_literal(metric.name)}, {metric.formula}"
        for metric in metrics
    )
    return (
        totals.selectExpr(
            "*", f"stack({len(metrics)}, {stack_args}) AS (metric_table, metric, value)"
        )
        .filter("metric_table = source_table")
        .select(*keys, "slice", "group_level", "metric", "value")
    )


def compute_catalog_metrics(
    logs: Mapping[str, DataFrame], catalog: DataFrame, slices: Sequence[Slice] = SLICES
) -> DataFrame:
    """Compute every catalog metric at day and bucket grain for each non-empty level.

    Each catalog row specifies a source table and its measures: ``users``, ``rows``, ``views`` or
    ``likes``. The catalog is joined after aggregation, so adding a metric needs no code change or
    extra scan. Rows with an unknown source table are skipped; an unknown measure or a zero
    denominator yields null.
    """
    metrics = list(METRICS.values())
    additive_measures = get_additive_measures(metrics)
    totals = (
        bucket_totals(logs, metrics, slices)
        .selectExpr("*", _GRAIN_STACK_SQL)
        .groupBy("source_table", *_PERIOD_LEVEL_KEYS)
        .agg(
            *named(users="sum(IF(grain = 'day', new_in_day, users))"),
            *sum_columns(*additive_measures),
        )
    )
    cases = " ".join(
        f"WHEN '{name}' THEN double({name})"
        for name in (USERS.name, *additive_measures)
    )
    divisor = f"IF(denominator IS NULL, 1, CASE denominator {cases} END)"
    return totals.join(catalog, "source_table").selectExpr(
        *_PERIOD_LEVEL_KEYS,
        "metric",
        f"try_divide(CASE numerator {cases} END, {divisor}) AS value",
    )


def compute_custom_metrics(
    log: DataFrame, formulas: Mapping[str, str], slices: Sequence[Slice] = SLICES
) -> DataFrame:
    """Like :func:`compute_catalog_metrics`, but for custom SQL aggregates over a single log."""
    exploded = explode_levels(
        with_bucket(log).select("*", *named(**build_level_exprs(slices))), slices
    )
    agg_exprs = {f"metric_{index}": sql for index, sql in enumerate(formulas.values())}
    grouped = exploded.selectExpr("*", _GRAIN_STACK_SQL).groupBy(
        "grain", "period_start", "level"
    )
    wide_df = decode_levels(grouped.agg(*named(**agg_exprs)), slices)
    return to_long(wide_df, _PERIOD_LEVEL_KEYS, dict(zip(formulas, agg_exprs)))
