"""Reshape tables into the weighted-value format that the statistical operators expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallywick.execution import broadcast_if_small
from tallywick.operators.reshape import join_group_summary


def to_observations(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Convert each row to an observation of ``value_col`` with a weight of 1."""
    return df.selectExpr(*by, f"{value_col} AS value", "1L AS weight")


def label_arm_sides(
    df: DataFrame, arm_col: str, arm_a: int | str, arm_b: int | str
) -> DataFrame:
    """Filter to the rows in ``arm_a`` or ``arm_b`` and label each with its ``side``."""
    side = when(col(arm_col) == arm_a, "a").otherwise("b")
    return df.filter(col(arm_col).isin(arm_a, arm_b)).withColumn("side", side)


def expand_arm_pairs(
    values_df: DataFrame, arm_col: str, by: Sequence[str]
) -> DataFrame:
    """Replicate each row once per pairwise comparison of its arm, keyed by ``arm_a < arm_b``.

    Rows are joined to the distinct arm labels, never to the other arms' rows. The labels are
    broadcast because shuffling on the low-cardinality group keys would put each group in one task.
    """
    other_arms_df = broadcast_if_small(
        values_df.selectExpr(*by, f"{arm_col} AS rival").distinct()
    )
    return (
        join_group_summary(values_df, other_arms_df, by)
        .filter(f"{arm_col} != rival")
        .selectExpr(
            f"least({arm_col}, rival) AS arm_a",
            f"greatest({arm_col}, rival) AS arm_b",
            f"IF({arm_col} < rival, 'a', 'b') AS side",
            *by,
            "value",
            "weight",
        )
    )
