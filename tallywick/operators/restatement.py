"""Reconciliation of a stored gender, age and OS rollup with one recomputed from the logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tallywick.functions.columns import named
from tallywick.operators.activity import MEASURES
from tallywick.operators.reshape import union_all

ROLLUP_KEYS = ("event_date", "dimension", "dimension_value")


def side_by_side(old_rollup: DataFrame, new_rollup: DataFrame) -> DataFrame:
    """Return old and new row counts and measures per day and dimension value, 0 if missing."""
    rollups = {"old": old_rollup, "new": new_rollup}
    combined = union_all(
        df.selectExpr("*", "1 AS rows", f"'{side}' AS side")
        for side, df in rollups.items()
    )
    agg_exprs = {
        f"{side}_{name}": f"coalesce(sum(IF(side = '{side}', {name}, 0)), 0)"
        for side in rollups
        for name in ("rows", *MEASURES)
    }
    return (
        combined.filter("event_date IS NOT NULL")
        .groupBy(*ROLLUP_KEYS)
        .agg(*named(**agg_exprs))
    )


def find_changed_days(comparison: DataFrame) -> list[date]:
    """Return the dates in :func:`side_by_side` output where a measure or row count differs."""
    is_changed = " OR ".join(
        f"old_{name} != new_{name}" for name in ("rows", *MEASURES)
    )
    changed_days = comparison.filter(is_changed).select("event_date").distinct()
    return sorted(day for (day,) in changed_days.collect())


def extract_new_rollup(comparison: DataFrame) -> DataFrame:
    """Extract the new rollup from the output of :func:`side_by_side`."""
    measure_exprs = (f"new_{name} AS {name}" for name in MEASURES)
    return comparison.filter("new_rows > 0").selectExpr(*ROLLUP_KEYS, *measure_exprs)


def build_corrections(comparison: DataFrame) -> DataFrame:
    """Return one row for each ``measure`` whose ``old_value`` and ``new_value`` differ."""
    stack_args = ", ".join(f"'{name}', old_{name}, new_{name}" for name in MEASURES)
    stack_expr = (
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, old_value, new_value)"
    )
    return comparison.selectExpr(*ROLLUP_KEYS, stack_expr).filter(
        "old_value != new_value"
    )
