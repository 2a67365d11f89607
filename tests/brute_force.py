"""Single-machine reference implementations of the statistics, written from their definitions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from statistics import NormalDist

import numpy as np


def mann_whitney(a: Sequence[float], b: Sequence[float]) -> tuple[float, float]:
    """Return the Mann-Whitney U statistic and two-sided p-value by comparing every pair."""
    u = sum((x > y) + (x == y) / 2 for x in a for y in b)
    n, num_pairs = len(a) + len(b), len(a) * len(b)
    tie_term = sum(
        count**3 - count for count in np.unique([*a, *b], return_counts=True)[1]
    )
    z = (abs(u - num_pairs / 2) - 0.5) / math.sqrt(
        num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    )
    return float(u), min(1.0, math.erfc(z / math.sqrt(2)))


def shapiro_wilk(values: Sequence[float]) -> tuple[float, float]:
    """Return the Shapiro-Wilk W and p-value for n >= 12, using Royston's full weight vector."""
    n, normal = len(values), NormalDist()
    scores = np.array([normal.inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)])
    tail_weights = scores[-2:] / np.linalg.norm(scores) + [
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
        np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5),
    ]
    inner_weights = (
        scores[2:-2]
        / np.linalg.norm(scores[2:-2])
        * math.sqrt(1 - 2 * tail_weights @ tail_weights)
    )
    w = (
        np.corrcoef(
            [*-tail_weights[::-1], *inner_weights, *tail_weights], sorted(values)
        )[0, 1]
        ** 2
    )
    mean = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
    stddev = math.exp(np.polyval([0.0030302, -0.082676, -0.4803], math.log(n)))
    return float(w), math.erfc((math.log(1 - w) - mean) / stddev / math.sqrt(2)) / 2


def estimate_rejection_rate(
    a: np.ndarray, b: np.ndarray, sample_size: int, replicates: int
) -> float:
    """Estimate the rejection rate of Welch's t-test at the 5% level, for subsamples of about 500."""
    rng = np.random.default_rng(0)
    x, y = (
        np.array(
            [rng.choice(arm, sample_size, replace=False) for _ in range(replicates)]
        )
        for arm in (a, b)
    )
    t = (x.mean(1) - y.mean(1)) / np.sqrt(
        (x.var(1, ddof=1) + y.var(1, ddof=1)) / sample_size
    )
    return float(np.mean(np.abs(t) >= 1.9623))


def mixture_loglik(trials: np.ndarray, low_rate, high_rate, low_weight) -> np.ndarray:
    """Return the mean log-likelihood of (successes, failures, users) rows; parameters may be arrays."""
    successes, failures, users = trials.T
    low_rate, high_rate, low_weight = (
        np.clip(x, 1e-15, 1 - 1e-15)[..., None]
        for x in (low_rate, high_rate, low_weight)
    )
    low_loglik = (
        np.log(low_weight)
        + successes * np.log(low_rate)
        + failures * np.log1p(-low_rate)
    )
    high_loglik = (
        np.log1p(-low_weight)
        + successes * np.log(high_rate)
        + failures * np.log1p(-high_rate)
    )
    return np.logaddexp(low_loglik, high_loglik) @ users / users.sum()


def beta_binomial_loglik(trials: np.ndarray, rate, concentration) -> np.ndarray:
    """Return the mean beta-binomial log-likelihood of (successes, failures, users) rows."""
    successes, failures, users = trials.T
    alpha = np.asarray(concentration * rate)[..., None]
    beta = np.asarray(concentration * (1 - rate))[..., None]
    log_beta = np.vectorize(
        lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    )
    return (
        (log_beta(successes + alpha, failures + beta) - log_beta(alpha, beta))
        @ users
        / users.sum()
    )


def grid_search_max(
    objective, bounds: Sequence[tuple[float, float]], num_points: int
) -> float:
    """The greatest value on a grid that is halved around its best point again and again."""
    lower, upper = np.array(bounds).T
    center = (lower + upper) / 2
    radius = (upper - lower) / 2
    best_value = -math.inf
    for _ in range(16):
        axes = (
            np.linspace(center - radius, center + radius, num_points)
            .clip(lower, upper)
            .T
        )
        candidates = np.array(np.meshgrid(*axes)).reshape(len(bounds), -1)
        values = objective(*candidates)
        center = candidates[:, values.argmax()]
        radius = radius / 2
        best_value = max(best_value, values.max())
    return best_value


def cooldown_decisions(times: Iterable[datetime], cooldown: timedelta) -> list[tuple]:
    """Return (time, is_alert, last_alert_time) for one check's distinct candidates in time order."""
    decisions, last_alert_time = [], None
    for time in sorted(set(times)):
        is_alert = last_alert_time is None or time - last_alert_time >= cooldown
        decisions.append((time, int(is_alert), last_alert_time))
        last_alert_time = time if is_alert else last_alert_time
    return decisions
