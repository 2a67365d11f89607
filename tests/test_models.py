"""Tests that fitted models maximize the likelihood and generalize to held-out users."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tallywick.jobs import studies
from tallywick.operators.experiments import rate_models, response
from tallywick.plans import studies as plans
from tallywick.plans.defaults import AB_WEEK
from tallywick.plans.studies_sql import EXPERIMENT_USER_CTR
from tests import brute_force
from tests.builders import make_event, make_feed_df, make_df, make_messages_df
from tests.compare import index_rows_by, fetch_sql_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

PROFILE_DDL = "exp_group string, likes bigint, views bigint, weight bigint"


@pytest.fixture(scope="module")
def populations() -> dict[str, list[tuple[int, int]]]:
    """Return per-user (likes, views) for experiment arms that are hard to fit."""
    rng = np.random.default_rng(2)

    def simulate_users(rates: np.ndarray, max_views: int) -> list[tuple[int, int]]:
        views = rng.integers(0, max_views, len(rates))
        return list(zip(rng.binomial(views, rates).tolist(), views.tolist()))

    return {
        "two kinds": simulate_users(rng.choice([0.1, 0.4], 3000, p=[0.7, 0.3]), 30),
        "one kind": simulate_users(np.full(500, 0.2), 12),
        "beta": simulate_users(rng.beta(4, 16, 3000), 30),
        "heavy users": simulate_users(rng.beta(900, 2100, 150), 20_000),
        "automated account": [
            *simulate_users(rng.beta(2, 6, 200), 10),
            (3000, 5_000_000),
        ],
        "one outlier": [
            *[
                (0, 7),
                (0, 9),
                (1, 10),
                (1, 10),
                (1, 12),
                (1, 12),
                (1, 13),
                (1, 13),
                (1, 14),
            ],
            *[(2, 10), (2, 12), (2, 16), (2, 17), (3, 15), (3, 21), (5, 13)],
        ],
        "no likes": [(0, 3), (0, 8)],
        "more likes than views": [(5, 2), (1, 1), (4, 0)],
        "all or nothing": [(0, 6), (0, 9), (7, 7)],
        "one user": [(2, 9)],
    }


def make_profile_df(spark, populations):
    counts = Counter(
        (arm, *unit) for arm, units in populations.items() for unit in units
    )
    rows = [(*key, user_count) for key, user_count in counts.items()]
    return make_df(spark, PROFILE_DDL, rows)


def make_trials_array(units) -> np.ndarray:
    counts = Counter(
        (min(likes, views), max(views - likes, 0)) for likes, views in units if views
    )
    return np.array([(*pair, user_count) for pair, user_count in counts.items()])


def assert_best_mixture(fit, units):
    trials = make_trials_array(units)
    max_loglik = brute_force.grid_search_max(
        lambda *params: brute_force.mixture_loglik(trials, *params), [(0, 1)] * 3, 15
    )
    assert fit.users == trials[:, 2].sum() and 0 <= fit.rate_low <= fit.rate_high <= 1
    assert fit.mean_loglik == pytest.approx(
        brute_force.mixture_loglik(trials, *fit[2:5]), abs=1e-8
    )
    assert fit.mean_loglik > max_loglik - 1e-5, fit


def assert_best_prior(fit, units):
    trials = make_trials_array(units)
    max_loglik = brute_force.grid_search_max(
        lambda rate, log10_alpha: brute_force.beta_binomial_loglik(
            trials, rate, 10**log10_alpha
        ),
        [rate_models.PRIOR_RATE_RANGE, (-2, 4)],
        9,
    )
    assert fit.users == trials[:, 2].sum()
    assert 1e-6 <= fit.prior_ctr <= 1 - 1e-6 and 0.01 <= fit.alpha <= 10_000
    assert fit.mean_loglik == pytest.approx(
        brute_force.beta_binomial_loglik(trials, *fit[2:4]), abs=1e-7
    )
    assert fit.mean_loglik > max_loglik - 1e-5, fit


def test_fit_mixture_maximizes_likelihood_on_edge_cases(spark, populations):
    fits = index_rows_by(
        rate_models.fit_mixture(make_profile_df(spark, populations)), "exp_group"
    )
    for arm, units in populations.items():
        assert_best_mixture(fits[arm], units)
    assert fits["two kinds"][2:5] == pytest.approx((0.1, 0.4, 0.7), abs=0.03)


def test_fit_prior_maximizes_likelihood_on_edge_cases(spark, populations):
    fits = index_rows_by(
        rate_models.fit_prior(make_profile_df(spark, populations)), "exp_group"
    )
    for arm, units in populations.items():
        assert_best_prior(fits[arm], units)
    assert fits["beta"][2:4] == pytest.approx((0.2, 20), rel=0.15)


def test_prior_fitted_on_coarse_bins_is_refined_on_exact_counts(spark, populations):
    arms = {arm: populations[arm] for arm in ("beta", "heavy users")}
    for fit in rate_models.fit_prior(
        make_profile_df(spark, arms), resolution=8
    ).collect():
        assert_best_prior(fit, arms[fit.exp_group])


@pytest.mark.parametrize(
    ("query", "assert_best", "arms"),
    [
        (plans.ctr_mixture_fit, assert_best_mixture, 2),
        (plans.smoothing_prior_fit, assert_best_prior, 5),
    ],
)
def test_fits_maximize_likelihood_on_sample_data(
    spark, sample_dir, query, assert_best, arms
):
    units = fetch_sql_rows(sample_dir, EXPERIMENT_USER_CTR)
    fits = query(spark, sample_dir).collect()
    assert len(fits) == arms
    for fit in fits:
        assert_best(fit, [unit[2:4] for unit in units if unit[0] == fit.exp_group])


def test_mixture_membership_matches_posterior_probability(spark, sample_dir, output):
    feed_path = f"{sample_dir}/feed_actions.parquet"
    fits = index_rows_by(
        studies.mixture_study(spark, feed_path, AB_WEEK, (1, 2), output), "exp_group"
    )
    memberships = spark.read.parquet(f"{output}/mixture_membership").collect()
    assert len(memberships) == fits[1].users + fits[2].users
    for unit in memberships:
        fit, successes = fits[unit.exp_group], min(unit.likes, unit.views)
        lik_low, lik_high = (
            rate**successes * (1 - rate) ** (unit.views - successes)
            for rate in fit[2:4]
        )
        expected = (
            fit.share_low
            * lik_low
            / (fit.share_low * lik_low + (1 - fit.share_low) * lik_high)
        )
        assert unit.p_low == pytest.approx(expected)


def test_user_features_include_all_pre_experiment_activity(spark):
    old_event = make_event(time=datetime(2021, 5, 14))
    logs = make_feed_df(
        spark, [old_event, make_event(time=AB_WEEK.start)]
    ), make_messages_df(spark, [old_event])
    (user,) = response.build_user_features(*logs, AB_WEEK, (1, 2), seed=0).collect()
    assert (
        user.earlier_views == user.earlier_messages_sent == pytest.approx(math.log(2))
    )


def test_recovers_simulated_treatment_effect_on_held_out_users(spark, output):
    """Treatment raises CTR by 15 percentage points for users under 35 and lowers it by 15 otherwise."""
    rng, feed = np.random.default_rng(4), []
    pre_experiment_time = datetime(2022, 6, 10)
    experiment_time = datetime(2022, 6, 15)
    for user_id in range(1500):
        age = int(rng.integers(15, 55))
        attributes = {
            "age": age,
            "gender": user_id % 3 % 2,
            "exp_group": 1 + user_id % 2,
        }
        rate = 0.3 + (user_id % 2) * math.copysign(0.15, 34.5 - age)
        feed += [make_event(user_id, pre_experiment_time, **attributes)] * rng.integers(
            4
        )
        feed += [make_event(user_id, experiment_time, **attributes)] * 12
        feed += [
            make_event(user_id, experiment_time, "like", **attributes)
        ] * rng.binomial(12, rate)
    feed += [
        make_event(9000, experiment_time, age=999, gender=None, os=None),
        make_event(0, experiment_time, exp_group=2),
    ]
    logs = make_feed_df(spark, feed), make_messages_df(spark)
    terms = index_rows_by(
        studies.response_study(spark, *logs, AB_WEEK, (1, 2), output), "term"
    )

    assert terms["age"].effect < -0.1 and terms["age"].p_value < 1e-9
    assert terms["gender"].p_value > 0.001 and terms["ios_share"].effect is None
    assert terms["likes_less"].effect == pytest.approx(-0.15, abs=0.05)
    assert terms["likes_more"].effect == pytest.approx(0.15, abs=0.05)
    predictions = spark.read.parquet(f"{output}/predicted_response").toPandas()
    assert set(predictions.user_id) == {*range(1, 1500), 9000}
    holdout = predictions[predictions.held_out]
    assert ((holdout.response == "likes_more") == (holdout.age < 35)).mean() > 0.9


def test_predicted_effect_signs_hold_for_held_out_users_in_sample_data(
    spark, large_dir
):
    terms = {
        row.term: row
        for row in plans.treatment_response_model(spark, large_dir).collect()
    }
    likes_less = terms["likes_less"]
    likes_more = terms["likes_more"]
    assert likes_less.effect < 0 < likes_more.effect
    assert likes_more.effect - likes_less.effect > 2 * math.hypot(
        likes_less.std_error, likes_more.std_error
    )
