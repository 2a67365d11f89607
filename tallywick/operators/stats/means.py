"""Hypothesis tests for means and variances: Welch's t, Student's t and Levene's W."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.columns import named
from tallywick.functions.distributions import student_t_two_sided_p_value
from tallywick.operators.reshape import join_group_summary
from tallywick.operators.stats.quantiles import compute_cumulative_weights

# Test type -> (squared standard error of the mean difference, degrees of freedom).
_T_TEST_FORMULAS = {
    "welch": (
        "var_a / n_a + var_b / n_b",
        "pow(var_a / n_a + var_b / n_b, 2)"
        " / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1))",
    ),
    "student": (
        "((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b)",
        "double(n_a + n_b - 2)",
    ),
}


def compute_moments(
    samples: DataFrame, by: Sequence[str] = (), scatter: str = "0"
) -> DataFrame:
    """Compute each side's count, mean and sample variance (``n_a``, ``n_b``, ``mean_a``, etc.).

    Input rows may also be partial aggregates of differing observations. In that case ``value`` is
    their mean and ``scatter`` names the column holding their sum of squared deviations.
    """
    agg_exprs = {}
    for side in "ab":
        value = f"IF(side = '{side}', double(value), NULL)"
        weight, weighted_value = (
            f"IF({value} IS NULL, NULL, weight)",
            f"{value} * weight",
        )
        n = f"sum({weight})"
        weighted_sum = f"sum({weighted_value})"
        # The sum of w * (x - mean) * (x - c) is the same for any c. covar_pop uses the running mean
        # as c, which centres the values in a single pass and avoids catastrophic cancellation.
        weighted_value_cov, weight_cov = (
            f"covar_pop({factor}, {value})" for factor in (weighted_value, weight)
        )
        centred_sum_squares = f"count({value}) * ({weighted_value_cov} - {weighted_sum} / {n} * {weight_cov})"
        # Force exactly 0 for constant values, or rounding error would look like a tiny variance.
        sum_squares = (
            f"IF(min({value}) = max({value}), 0, greatest({centred_sum_squares}, 0))"
        )
        sum_squares += f" + sum(IF({value} IS NULL, NULL, {scatter}))"
        agg_exprs[f"n_{side}"] = f"coalesce({n}, 0)"
        agg_exprs[f"mean_{side}"] = f"{weighted_sum} / {n}"
        agg_exprs[f"var_{side}"] = f"try_divide({sum_squares}, {n} - 1)"
    return samples.groupBy(*by).agg(*named(**agg_exprs))


def run_t_tests(
    moments_df: DataFrame, test_types: Sequence[str] = ("welch", "student")
) -> DataFrame:
    """Run t-tests on the output of :func:`compute_moments`, one row per input row and ``test``.

    Adds ``statistic`` (for a minus b), ``df`` and a two-sided ``p_value``. All three are null if
    either side has fewer than two values or both sides have zero variance.
    """
    stack_args = []
    for test_type in test_types:
        squared_std_error, dof = _T_TEST_FORMULAS[test_type]
        t_statistic = f"(mean_a - mean_b) / sqrt({squared_std_error})"
        stack_args += [
            f"'{test_type}'",
            *(f"IF(var_a + var_b > 0, {expr}, NULL)" for expr in (t_statistic, dof)),
        ]
    stack_expr = f"stack({len(test_types)}, {', '.join(stack_args)})"
    results_df = moments_df.selectExpr("*", f"{stack_expr} AS (test, statistic, df)")
    return results_df.withColumn(
        "p_value", student_t_two_sided_p_value("statistic", "df")
    )


def welch_test(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Welch's t-test (unequal variances) per group."""
    return run_t_tests(compute_moments(samples, by), ["welch"]).drop("test")


def student_test(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run Student's t-test (pooled variance) per group."""
    return run_t_tests(compute_moments(samples, by), ["student"]).drop("test")


def compute_abs_median_deviations(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each value with its absolute deviation from the exact median of its group."""
    median_bounds_df = (
        compute_cumulative_weights(values_df, by)
        .groupBy(*by)
        .agg(
            *named(
                lower_middle="max(IF(2 * below < total, value, NULL))",
                upper_middle="max(IF(2 * below <= total, value, NULL))",
            )
        )
    )
    # Compute via the nearer middle value so that both middle values get exactly the same deviation.
    abs_deviation = "greatest(lower_middle - value, value - upper_middle) + (upper_middle - lower_middle) / 2"
    other_cols = [column for column in values_df.columns if column != "value"]
    return join_group_summary(values_df, median_bounds_df, by, "left").selectExpr(
        *other_cols, f"{abs_deviation} AS value"
    )


def run_levene_test(deviations_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute Levene's W from the output of :func:`compute_abs_median_deviations`.

    For two samples, W is the square of Student's t.
    """
    t_test_df = student_test(deviations_df, by)
    return t_test_df.selectExpr(
        *by, "n_a", "n_b", "statistic * statistic AS statistic", "p_value"
    )


def levene_test(samples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run the median-centred test for equal variances (Brown and Forsythe, 1974) per group."""
    return run_levene_test(compute_abs_median_deviations(samples, [*by, "side"]), by)
