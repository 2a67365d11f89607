"""Maximum-likelihood models of how like rates vary between the users of an arm.

Both models take a frequency profile. Units without views are excluded, and likes are capped at
views. Spark aggregates each group into log-scale bins (cells), whose number does not grow with the
user count. The optimizer first runs on these cells, and the fit is then refined on the full
profile until it converges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tallywick.execution import (
    broadcast_if_small,
    materialize,
    repartition_across_cores,
)
from tallywick.functions.columns import named, sum_columns
from tallywick.functions.distributions import log_gamma
from tallywick.operators.reshape import expand_by_params, join_group_summary

PRIOR_RATE_RANGE = (1e-6, 1 - 1e-6)
PRIOR_STRENGTH_RANGE = (0.01, 10_000.0)

_MIXTURE_PARAMS = ("rate_low", "rate_high", "share_low")
# Mixture parameters are clipped to [epsilon, 1 - epsilon] to keep their logarithms finite.
_EPSILON = 1e-12
# A fit has converged when another step would improve the mean log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-7
# Local search offsets, applied to the log odds of the prior's rate and the log of its strength.
_PRIOR_STEPS = (0.0, 1e-4, -1e-4, 3e-3, -3e-3, 0.1, -0.1)
_MAX_TERMS_PER_BATCH = 1 << 21

_LOG_LOW = "ln(share_low) + liked * ln(rate_low) + passed * log1p(-rate_low)"
_LOG_HIGH = "log1p(-share_low) + liked * ln(rate_high) + passed * log1p(-rate_high)"
_P_LOW = f"1 / (1 + exp(({_LOG_HIGH}) - ({_LOG_LOW})))"


def fit_mixture(profile: DataFrame, by: Sequence[str] = ("exp_group",)) -> DataFrame:
    """Fit a two-component binomial mixture per group: both like rates and the low-rate share.

    A multi-start search runs on the cells. Expectation-maximization (EM) passes over the full
    profile then remove the binning error; usually the first pass confirms convergence.
    """
    trials_df = _with_trial_counts(profile)
    cells = trials_df.groupBy(
        *by, *named(x=_quantize_count("liked", 32), y=_quantize_count("passed", 32))
    ).agg(
        *named(liked=_weighted_mean("liked"), passed=_weighted_mean("passed")),
        *sum_columns("weight"),
    )
    params = _fit_per_group(cells, by, _search_mixture, _MIXTURE_PARAMS)
    while True:
        scored_df = materialize(_mixture_em_step(trials_df, params, by))
        if scored_df.filter(f"gain > {_CONVERGENCE_TOLERANCE}").isEmpty():
            break
        params = scored_df.selectExpr(
            *by, *(f"next_{name} AS {name}" for name in _MIXTURE_PARAMS)
        )
    return scored_df.selectExpr(
        *by,
        "users",
        "least(rate_low, rate_high) AS rate_low",
        "greatest(rate_low, rate_high) AS rate_high",
        "IF(rate_low <= rate_high, share_low, 1 - share_low) AS share_low",
        "mean_loglik",
    )


def low_group_probability(
    units: DataFrame, params: DataFrame, by: Sequence[str] = ("exp_group",)
) -> DataFrame:
    """Return units with views, adding ``p_low``, the low-rate component's posterior probability."""
    joined_df = _with_trial_counts(units).join(broadcast_if_small(params), list(by))
    return joined_df.selectExpr(*units.columns, f"{_P_LOW} AS p_low")


def fit_prior(
    profile: DataFrame, by: Sequence[str] = ("exp_group",), resolution: int = 1024
) -> DataFrame:
    """Fit a beta prior on like rates per group, with mean ``prior_ctr`` and strength ``alpha``.

    These are the optimal rate and strength for estimating user rates with the standard smoothing
    formula. A higher cell ``resolution`` needs fewer exact passes; usually one is enough.
    """
    # The log-likelihood is a sum of three terms that each depend on a single count.
    terms_df = _with_trial_counts(profile).selectExpr(
        *by, "weight", "posexplode(array(liked, passed, views)) AS (part, count)"
    )
    counts_df = materialize(
        terms_df.groupBy(*by, "part", "count").agg(*sum_columns("weight"))
    )
    cells = counts_df.groupBy(
        *by, "part", *named(x=_quantize_count("count", resolution))
    ).agg(*named(count=_weighted_mean("count")), *sum_columns("weight"))
    params = _fit_per_group(cells, by, _search_prior, ("prior_ctr", "alpha"))
    while True:
        scored_df = materialize(_prior_search_step(counts_df, params, by))
        if scored_df.filter(
            f"best.mean_loglik - own.mean_loglik > {_CONVERGENCE_TOLERANCE}"
        ).isEmpty():
            return scored_df.select(
                *by, "own.users", "own.prior_ctr", "own.alpha", "own.mean_loglik"
            )
        params = scored_df.select(*by, "best.prior_ctr", "best.alpha")


def _with_trial_counts(df: DataFrame) -> DataFrame:
    """Split each row's views into successes (``liked``) and failures (``passed``)."""
    return df.filter("views > 0").selectExpr(
        "*", "least(likes, views) AS liked", "greatest(views - likes, 0) AS passed"
    )


def _quantize_count(count_expr: str, resolution: int) -> str:
    """Bin counts on a log scale: exact below ``resolution``, relative width 1/resolution above."""
    return f"floor({resolution} * log1p({count_expr}))"


def _weighted_mean(value_expr: str) -> str:
    return f"sum(double({value_expr}) * weight) / sum(weight)"


def _fit_per_group(
    cells: DataFrame,
    by: Sequence[str],
    optimizer: Callable[[pa.Table], Sequence[float]],
    param_names: Sequence[str],
) -> DataFrame:
    sort_keys = [(name, "ascending") for name in cells.columns]

    def fit_group(table: pa.Table) -> pa.Table:
        estimates = {
            name: [float(x)]
            for name, x in zip(param_names, optimizer(table.sort_by(sort_keys)))
        }
        return pa.table({**{name: table[name].slice(0, 1) for name in by}, **estimates})

    fields = [cells.schema[name] for name in by]
    fields += [StructField(name, DoubleType()) for name in param_names]
    return (
        repartition_across_cores(cells, *by)
        .groupBy(*by)
        .applyInArrow(fit_group, StructType(fields))
    )


def _mixture_em_step(
    trials_df: DataFrame, params: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Run one EM step, returning the current log-likelihood, next parameters and estimated gain."""
    weight_low = "weight * p_low"
    weight_high = "weight * (1 - p_low)"
    # Each parameter's update is a ratio of expected successes to trials.
    ratios = {
        "rate_low": (f"sum({weight_low} * liked)", f"sum({weight_low} * views)"),
        "rate_high": (f"sum({weight_high} * liked)", f"sum({weight_high} * views)"),
        "share_low": (f"sum({weight_low})", "sum(weight)"),
    }
    updates, gain_terms = {}, []
    for name, (successes, trials) in ratios.items():
        next_value = f"least(greatest(try_divide({successes}, {trials}), {_EPSILON}), 1 - {_EPSILON})"
        updates[f"next_{name}"] = next_value
        gain_terms.append(f"{successes} * ln({next_value} / {name})")
        gain_terms.append(
            f"({trials} - {successes}) * (log1p(-{next_value}) - log1p(-{name}))"
        )
    loglik = "greatest(log_low, log_high) + log1p(exp(-abs(log_low - log_high)))"
    return (
        join_group_summary(trials_df, params, by)
        .select("*", *named(log_low=_LOG_LOW, log_high=_LOG_HIGH, p_low=_P_LOW))
        .groupBy(*by, *_MIXTURE_PARAMS)
        .agg(
            *named(
                users="sum(weight)",
                mean_loglik=_weighted_mean(loglik),
                gain=f"({' + '.join(gain_terms)}) / sum(weight)",
                **updates,
            )
        )
    )


def _prior_search_step(
    counts_df: DataFrame, params: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Score ``params`` (``own``) and its neighbours by exact likelihood, and pick the ``best``."""
    odds = "prior_ctr * exp(rate_step)"
    candidates_df = expand_by_params(
        params, rate_step=_PRIOR_STEPS, strength_step=_PRIOR_STEPS
    ).select(
        *by,
        "rate_step",
        "strength_step",
        *named(
            prior_ctr=_clip(f"{odds} / ({odds} + 1 - prior_ctr)", *PRIOR_RATE_RANGE),
            alpha=_clip("alpha * exp(strength_step)", *PRIOR_STRENGTH_RANGE),
        ),
    )
    shape = "alpha * array(prior_ctr, 1 - prior_ctr, 1)[part]"
    user_count = "sum(IF(part = 2, weight, 0))"
    result_struct = "struct(mean_loglik, prior_ctr, alpha, users)"
    return (
        join_group_summary(counts_df, broadcast_if_small(candidates_df), by)
        .withColumn("term", log_gamma(f"count + {shape}") - log_gamma(shape))
        .groupBy(*candidates_df.columns)
        .agg(
            *named(
                users=user_count,
                mean_loglik=f"sum(IF(part = 2, -term, term) * weight) / {user_count}",
            )
        )
        .groupBy(*by)
        .agg(
            *named(
                best=f"max({result_struct})",
                own=f"max(IF(rate_step = 0 AND strength_step = 0, {result_struct}, NULL))",
            )
        )
    )


def _clip(value_expr: str, low: float, high: float) -> str:
    return f"least(greatest({value_expr}, {low}D), {high}D)"


def _search_mixture(cells: pa.Table) -> np.ndarray:
    """Run multi-start EM, iterating each candidate until it converges or duplicates a better one."""
    liked, passed, weight = (
        cells[name].to_numpy() for name in ("liked", "passed", "weight")
    )
    views = liked + passed
    weighted_counts = np.column_stack([weight * liked, weight * views, weight])

    def em_step(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rate_low, rate_high, share_low = params.clip(_EPSILON, 1 - _EPSILON).T[
            :, :, None
        ]
        log_low = (
            np.log(share_low) + liked * np.log(rate_low) + passed * np.log1p(-rate_low)
        )
        log_high = (
            np.log1p(-share_low)
            + liked * np.log(rate_high)
            + passed * np.log1p(-rate_high)
        )
        loglik = np.logaddexp(log_low, log_high)
        stats_low = np.exp(log_low - loglik) @ weighted_counts + 1e-300
        stats_high = np.exp(log_high - loglik) @ weighted_counts + 1e-300
        updated = [
            stats_low[:, 0] / stats_low[:, 1],
            stats_high[:, 0] / stats_high[:, 1],
            stats_low[:, 2] / weight.sum(),
        ]
        return np.column_stack(updated), loglik @ weight / weight.sum()

    def squarem_step(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take two EM steps, extrapolating if it scores higher (Varadhan and Roland, 2008)."""
        params_1, initial_loglik = em_step(params)
        params_2, em_loglik = em_step(params_1)
        first_diff = params_1 - params
        second_diff = params_2 - 2 * params_1 + params
        step_size = np.linalg.norm(first_diff, axis=1) / (
            np.linalg.norm(second_diff, axis=1) + _EPSILON
        )
        step_size = step_size.clip(1)[:, None]
        extrapolated, extrapolated_loglik = em_step(
            params + 2 * step_size * first_diff + step_size**2 * second_diff
        )
        scores = np.maximum(extrapolated_loglik, em_loglik)
        return (
            np.where(
                (extrapolated_loglik > em_loglik)[:, None], extrapolated, params_2
            ),
            scores,
            scores - initial_loglik,
        )

    candidates, converged = _initial_mixture_params(liked, views, weight), []
    batch_size = max(_MAX_TERMS_PER_BATCH // len(weight), 1)
    while len(candidates):
        batch_results = [
            squarem_step(candidates[i : i + batch_size])
            for i in range(0, len(candidates), batch_size)
        ]
        candidates, scores, gains = (
            np.concatenate(arrays) for arrays in zip(*batch_results)
        )
        is_improving = gains > _CONVERGENCE_TOLERANCE / 1000
        converged += zip(scores[~is_improving], candidates[~is_improving].tolist())
        candidates = candidates[is_improving][np.argsort(-scores[is_improving])]
        candidates = candidates[
            np.unique(candidates.round(3), axis=0, return_index=True)[1]
        ]
    return np.clip(max(converged)[1], _EPSILON, 1 - _EPSILON)


def _initial_mixture_params(
    liked: np.ndarray, views: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Build EM starting points: 50/50 rate pairs, and a small component against the pooled rate."""
    # Weight quantiles by users and by views, since one heavy account can form its own component.
    quantiles = [
        np.quantile(
            liked / views, np.linspace(0, 1, 9), weights=weights, method="inverted_cdf"
        )
        for weights in (weight, weight * views)
    ]
    rates = np.unique(np.concatenate([*quantiles, [0.0, 1.0]]).clip(1e-3, 1 - 1e-3))
    pooled_rate = (weight @ liked) / (weight @ views)
    balanced = [(low, high, 0.5) for low in rates for high in rates if low < high]
    imbalanced = [
        (rate, pooled_rate, 0.02) for rate in [*rates, *np.linspace(0.02, 0.98, 25)]
    ]
    return np.array(balanced + imbalanced)


def _search_prior(cells: pa.Table) -> tuple[float, float]:
    """Grid search the strength, bisecting on the rate, in which the log-likelihood is concave."""
    part, count, weight = (
        cells[name].to_numpy() for name in ("part", "count", "weight")
    )
    log_gamma = np.vectorize(math.lgamma)
    gradient_sign = np.array([1, -1, 0])[part]
    loglik_sign = np.array([1, 1, -1])[part]

    def compute_shape_params(rates: np.ndarray, strengths: np.ndarray) -> np.ndarray:
        return (np.stack([rates, 1 - rates, np.ones_like(rates)]) * strengths)[part].T

    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    for grid_size in (41, 11, 11, 11, 11):
        strengths = np.geomspace(min_strength, max_strength, grid_size)
        low, high = (np.full(grid_size, bound) for bound in PRIOR_RATE_RANGE)
        for _ in range(32):
            rates = (low + high) / 2
            shape = compute_shape_params(rates, strengths)
            is_increasing = (_digamma(count + shape) - _digamma(shape)) @ (
                weight * gradient_sign
            ) > 0
            low = np.where(is_increasing, rates, low)
            high = np.where(is_increasing, high, rates)
        best_idx = np.argmax(
            (log_gamma(count + shape) - log_gamma(shape)) @ (weight * loglik_sign)
        )
        min_strength = strengths[max(best_idx - 1, 0)]
        max_strength = strengths[min(best_idx + 1, grid_size - 1)]
    return rates[best_idx], strengths[best_idx]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using its asymptotic series at ``x + 4`` and the recurrence relation."""
    shifted = x + 4
    series = (
        np.log(shifted) - 1 / (2 * shifted) - (1 - 0.1 / shifted**2) / (12 * shifted**2)
    )
    return series - 1 / x - 1 / (x + 1) - 1 / (x + 2) - 1 / (x + 3)
