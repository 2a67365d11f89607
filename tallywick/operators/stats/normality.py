"""Shapiro-Wilk normality test using Royston's approximation (1995, AS R94)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.columns import named
from tallywick.functions.distributions import normal_quantile, normal_upper_tail
from tallywick.operators.stats.quantiles import over

MIN_SAMPLE_SIZE = 6

# Royston's polynomial coefficients, constant term first. The first two sets correct the outermost
# weights; the rest transform W into a z-score, for n <= 11 (small) and n > 11 (large).
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_LAST_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_SHIFT_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_SD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_SD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def run_shapiro_wilk_test(
    sample_df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``statistic`` and ``p_value`` per group, given one row per observation.

    The result is null for groups with fewer than 6 values or with constant values. The p-value is
    calibrated for up to 5,000 values and extrapolated beyond that, so downsample with
    ``sample_exact_per_group`` first.
    """
    scores_df = (
        sample_df.selectExpr(*by, f"double({value_col}) AS value")
        .filter("value IS NOT NULL")
        .selectExpr(
            "*", f"row_number() {over(by, 'value')} AS i", f"count(*) {over(by)} AS n"
        )
        .withColumn("score", normal_quantile("(i - 0.375D) / (n + 0.25D)"))
    )
    # All but the two outermost weights at each end are proportional to the normal scores.
    is_inner = "i BETWEEN 3 AND n - 2"
    totals_df = scores_df.groupBy(*by).agg(
        *named(
            n="count(*)",
            scatter="var_pop(value) * count(*)",
            norm="sqrt(sum(score * score))",
            inner_norm=f"sqrt(sum(IF({is_inner}, score * score, 0)))",
            inner_sum=f"sum(IF({is_inner}, score * value, 0))",
            last_score="max(score)",
            last_span="max(value) - min(value)",
            second_score="max(IF(i < n, score, NULL))",
            second_span="max(IF(i < n, value, NULL)) - min(IF(i > 1, value, NULL))",
        )
    )
    weights_df = totals_df.selectExpr(
        "*",
        f"try_divide(last_score, norm) + {_polynomial_sql(_LAST_WEIGHT_COEFFS, '1 / sqrt(n)')} AS last",
        f"try_divide(second_score, norm) + {_polynomial_sql(_SECOND_LAST_WEIGHT_COEFFS, '1 / sqrt(n)')}"
        " AS second",
    )
    weighted_sum = (
        "last * last_span + second * second_span"
        " + sqrt(1 - 2 * last * last - 2 * second * second) * inner_sum / inner_norm"
    )
    is_defined = f"n >= {MIN_SAMPLE_SIZE} AND last_span > 0"
    results_df = weights_df.selectExpr(
        *by,
        "n",
        f"IF({is_defined}, least(pow({weighted_sum}, 2) / scatter, 1), NULL) AS statistic",
    )
    log_one_minus_w = "ln(1 - statistic + 1e-300)"
    z_score = f"""IF(n <= 11,
        (-ln({_polynomial_sql(_SMALL_N_SHIFT_COEFFS, "n")} - {log_one_minus_w}) - {_polynomial_sql(_SMALL_N_MEAN_COEFFS, "n")})
            / exp({_polynomial_sql(_SMALL_N_LOG_SD_COEFFS, "n")}),
        ({log_one_minus_w} - {_polynomial_sql(_LARGE_N_MEAN_COEFFS, "ln(n)")})
            / exp({_polynomial_sql(_LARGE_N_LOG_SD_COEFFS, "ln(n)")}))"""
    return results_df.withColumn("p_value", normal_upper_tail(z_score))


def _polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    terms = (
        f"{coeff}D * pow({x}, {power})" for power, coeff in enumerate(coefficients)
    )
    return f"({' + '.join(terms)})"
