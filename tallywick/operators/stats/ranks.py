"""Distributed Mann-Whitney U test that avoids ranking a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.columns import named, sum_columns
from tallywick.functions.distributions import normal_two_sided_p_value
from tallywick.operators.stats.quantiles import VALUE_BIN_SQL, over


def mann_whitney_test(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the U statistic for side a and its two-sided p-value per group.

    The p-value uses the normal approximation with tie and continuity corrections. Both results are
    null if either side has fewer than two values or all values are equal.

    U counts the pairs where a > b, with ties counted as 0.5. It is summed in two parts: pairs
    within the same value bin, and pairs where b is in a lower bin, which needs only per-bin totals.
    """
    count_exprs = {
        f"n_{side}": f"sum(IF(side = '{side}' AND value IS NOT NULL, weight, 0))"
        for side in "ab"
    }
    bin_keys = [*by, "value_range"]
    bin_totals_df = (
        samples.groupBy(*by, "value")
        .agg(*named(**count_exprs))
        .selectExpr("*", f"{VALUE_BIN_SQL} AS value_range")
        .selectExpr(
            "*", f"n_a * (sum(n_b) {over(bin_keys, 'value')} - n_b / 2) AS wins"
        )
        .groupBy(*bin_keys)
        .agg(
            *sum_columns("n_a", "n_b", "wins"),
            *named(ties="sum(pow(n_a + n_b, 3) - (n_a + n_b))", levels="count(value)"),
        )
    )
    group_totals_df = (
        bin_totals_df.selectExpr(
            "*", f"double(sum(n_b) {over(by, 'value_range')} - n_b) AS lower_b"
        )
        .groupBy(*by)
        .agg(
            *named(
                n_a="coalesce(sum(n_a), 0)",
                n_b="coalesce(sum(n_b), 0)",
                n="double(sum(n_a + n_b))",
                pairs="double(sum(n_a)) * sum(n_b)",
                u="sum(wins + n_a * lower_b)",
                ties="sum(ties)",
                defined="sum(n_a) > 1 AND sum(n_b) > 1 AND sum(levels) > 1",
            )
        )
    )
    u_stddev = "sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1))))"
    z_scores_df = group_totals_df.selectExpr(
        "*",
        "IF(defined, u, NULL) AS statistic",
        f"IF(defined, greatest(abs(u - pairs / 2) - 0.5, 0) / {u_stddev}, NULL) AS z",
    )
    return z_scores_df.select(
        *by, "n_a", "n_b", "statistic", normal_two_sided_p_value("z").alias("p_value")
    )
