"""Exact ranks and quantiles for groups too large for a single task.

Spark's ``percentile`` holds a whole group in memory, and a window sorts it in one task. This module
instead aggregates ties first, sorts each narrow value bin independently, and combines only the
per-bin totals across the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallywick.functions.columns import sum_columns
from tallywick.operators.reshape import union_all

# Order-preserving log-scale bins, 256 per power of two. The bin depends only on the value, so no
# extra pass is needed to find boundaries and binning is deterministic across task retries.
VALUE_BIN_SQL = (
    "floor(signum(value) * 256 * log2(1 + 1e9 * least(abs(double(value)), 1e290)))"
)


def over(partition_cols: Sequence[str], order_by: str | None = None) -> str:
    """Build a SQL ``OVER`` clause: the whole partition, or a cumulative frame with ``order_by``."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    frame_clause = f" ORDER BY {order_by} ROWS UNBOUNDED PRECEDING" if order_by else ""
    return f"OVER ({partition_clause}{frame_clause})"


def compute_cumulative_weights(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their cumulative weights.

    ``weight`` is the value's summed weight, ``below`` the weight of all smaller values, and
    ``total`` the weight of the whole group.
    """
    distinct_values_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(*sum_columns("weight"))
        .selectExpr("*", f"{VALUE_BIN_SQL} AS value_range")
    )
    bin_offsets_df = (
        distinct_values_df.groupBy(*by, "value_range")
        .agg(*sum_columns("weight"))
        .selectExpr(
            *by,
            "value_range",
            f"sum(weight) {over(by, 'value_range')} - weight AS weight",
            f"sum(weight) {over(by)} AS total",
        )
    )
    # An offset row has a null value, so it sorts first in its bin and seeds the running sum with
    # the weight of all lower bins.
    running_window = over([*by, "value_range"], "value")
    return (
        union_all([distinct_values_df, bin_offsets_df])
        .selectExpr(
            *by,
            "value",
            "weight",
            f"sum(weight) {running_window} - weight AS below",
            f"max(total) {running_window} AS total",
        )
        .filter("value IS NOT NULL")
    )


def linear_quantile(q: float) -> Column:
    """Return an aggregate for the value linearly interpolated at position ``q * (n - 1)``.

    Apply it to the output of :func:`compute_cumulative_weights`.
    """
    position = f"{q}D * (total - 1)"
    lower = _value_at_position_sql(f"floor({position})")
    upper = _value_at_position_sql(f"ceil({position})")
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def discrete_quantile(q: float) -> Column:
    """Return an aggregate for the value at zero-based position ``floor(q * n)``.

    Apply it to the output of :func:`compute_cumulative_weights`. For the values 1 to 10 and
    ``q=0.9`` it returns 10, whereas ``percentile_disc`` returns 9.
    """
    return expr(_value_at_position_sql(f"floor({q}D * total)"))


def compute_exact_quantiles(
    values_df: DataFrame, by: Sequence[str], **quantiles: float
) -> DataFrame:
    """Compute exact interpolated quantiles per group, one column per keyword argument."""
    quantile_cols = (linear_quantile(q).alias(name) for name, q in quantiles.items())
    return compute_cumulative_weights(values_df, by).groupBy(*by).agg(*quantile_cols)


def compute_approx_percentiles(
    df: DataFrame, by: Sequence[str], percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return a ``value`` per group and ``pct``, with a rank error of at most about ``n / accuracy``.

    Each row counts as one observation. Runs in a single pass with bounded memory for any input size.
    """
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*by)
        .agg(
            expr("count(*) AS n"),
            expr(
                f"percentile_approx(value, array({fractions_sql}), {accuracy}) AS value"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr(*by, "n", "inline(arrays_zip(pct, value))")
        .select(*by, "pct", "n", "value")
    )


def _value_at_position_sql(position: str) -> str:
    return f"max(IF(below <= {position}, value, NULL))"
