"""Summary statistics for histograms and box plots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.columns import named
from tallywick.operators.reshape import join_group_summary
from tallywick.operators.stats.quantiles import compute_exact_quantiles

# Prevents rounding error from deciding which side of a boundary a value exactly on it falls.
_EDGE_TOLERANCE = 1e-9


def compute_histogram(
    values_df: DataFrame,
    by: Sequence[str],
    series_cols: Sequence[str] = (),
    bins: int = 50,
) -> DataFrame:
    """Return the ``count`` and the edges ``lo`` and ``hi`` of each non-empty ``bin``.

    Each ``by`` group is one histogram, with equal-width bins from its minimum to its maximum. The
    series within it, identified by ``series_cols``, share those bins so they can be overlaid.
    """
    values_df = values_df.filter("value IS NOT NULL")
    extents_df = values_df.groupBy(*by).agg(
        *named(origin="min(value)", extent="max(value) - min(value)")
    )
    bin_index = f"floor({bins} * (value - origin) / extent + {_EDGE_TOLERANCE})"
    return (
        join_group_summary(values_df, extents_df, by)
        .groupBy(
            *by,
            *series_cols,
            *named(bin=f"int(IF(extent = 0, 0, least({bin_index}, {bins - 1})))"),
        )
        .agg(*named(origin="min(origin)", extent="min(extent)", count="sum(weight)"))
        .selectExpr(
            *by,
            *series_cols,
            "bin",
            f"origin + extent * bin / {bins} AS lo",
            f"origin + extent * (bin + 1) / {bins} AS hi",
            "count",
        )
    )


def box_summary(
    values_df: DataFrame, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count per group.

    The whiskers are the most extreme values within ``iqr_multiplier`` * IQR of the box.
    """
    values_df = values_df.filter("value IS NOT NULL")
    quartiles_df = compute_exact_quantiles(values_df, by, q1=0.25, median=0.5, q3=0.75)
    margin = f"({iqr_multiplier}D * (q3 - q1) + {_EDGE_TOLERANCE})"
    is_inlier = f"value BETWEEN q1 - {margin} AND q3 + {margin}"
    return (
        join_group_summary(values_df, quartiles_df, by)
        .groupBy(*by)
        .agg(
            *named(
                count="sum(weight)",
                q1="min(q1)",
                median="min(median)",
                q3="min(q3)",
                whisker_lo=f"min(IF({is_inlier}, value, NULL))",
                whisker_hi=f"max(IF({is_inlier}, value, NULL))",
                outliers=f"sum(IF({is_inlier}, 0, weight))",
            )
        )
    )
