"""DataFrame reshaping helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from tallywick.functions.columns import text_literal


def to_long(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, str] | Iterable[str]
) -> DataFrame:
    """Unpivot ``metrics`` (columns or named SQL expressions) to ``(*keys, metric, value)`` rows."""
    formulas = (
        metrics if isinstance(metrics, Mapping) else {name: name for name in metrics}
    )
    stack_args = ", ".join(
        f"{text_literal(name)}, double({sql})" for name, sql in formulas.items()
    )
    return df.selectExpr(
        *keys, f"stack({len(formulas)}, {stack_args}) AS (metric, value)"
    )


def explode_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot ``dimensions`` into ``dimension`` and ``dimension_value`` string columns."""
    stack_args = ", ".join(
        f"{text_literal(name)}, string(`{name}`)" for name in dimensions
    )
    stack_expr = (
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, dimension_value)"
    )
    return df.selectExpr("*", stack_expr).drop(*dimensions)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def expand_by_params(df: DataFrame, **params: Iterable[str | int | float]) -> DataFrame:
    """Repeat each row for every combination of ``params``, adding one column per parameter."""
    for name, values in params.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df


def build_param_grid(
    spark: SparkSession, **params: Iterable[str | int | float]
) -> DataFrame:
    """Build a DataFrame with one row per combination of ``params``."""
    return expand_by_params(spark.range(0, 1, numPartitions=1).drop("id"), **params)


def pad_missing_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Append a null-padded row for each of ``groups`` so aggregations include empty groups."""
    return union_all([df, groups])


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's ``summary``. The join is null-safe, matching ``groupBy``."""
    join_key_expr = f"struct({', '.join(keys)}) AS _group"
    keyed_summary = summary.selectExpr("*", join_key_expr).drop(*keys)
    return (
        df.selectExpr("*", join_key_expr)
        .join(keyed_summary, "_group", how)
        .drop("_group")
    )


def get_latest_rows(df: DataFrame, order_by: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row with the highest ``order_by`` value per group, without sorting the group."""
    latest = df.groupBy(*by).agg(expr(f"max_by(struct(*), {order_by}) AS latest"))
    return latest.filter("latest IS NOT NULL").select("latest.*")
