"""Heterogeneous treatment effects on per-user click-through rate (CTR).

A weighted linear regression models each user's CTR during the experiment from user features, the
treatment indicator and their interactions. The interaction terms estimate how the treatment effect
varies with each feature. A holdout set of users validates the predicted effects.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallywick.functions.clock import Period
from tallywick.functions.columns import named
from tallywick.functions.distributions import normal_two_sided_p_value
from tallywick.functions.hashing import seeded_random_key
from tallywick.operators.events import (
    filter_by_periods,
    explode_message_directions,
    union_logs,
)
from tallywick.operators.reshape import build_param_grid, pad_missing_groups

HOLDOUT_PERCENT = 30

FEATURES = {
    "age": "age",
    "gender": "gender",
    "ios_share": "ios_share",
    "earlier_views": "log1p(earlier_views)",
    "earlier_ctr": "try_divide(least(earlier_likes, earlier_views), earlier_views)",
    "earlier_messages_sent": "log1p(earlier_sent)",
    "earlier_messages_received": "log1p(earlier_received)",
}

# The sample weight is 0.5 at ten views and saturates at 1, so no single account can dominate.
_WEIGHT = "views / (views + 10)"
_Z_SCORE = "try_divide(effect, std_error)"
# Minimal regularization to keep the fit solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-7


@dataclass(frozen=True)
class EffectTerm:
    """One term of the treatment effect on CTR, where ``size`` is the coefficient of ``formula``."""

    term: str
    formula: str
    size: float
    std_error: float


@dataclass(frozen=True)
class ResponseModel:
    """The average treatment effect and its change per standard deviation of each feature.

    ``effects`` is empty if the model could not be fitted.
    """

    users: int
    effects: tuple[EffectTerm, ...] = ()


def build_user_features(
    feed: DataFrame,
    messages: DataFrame,
    period: Period,
    arms: tuple[int, int],
    seed: int,
) -> DataFrame:
    """Return side, CTR, features and ``held_out`` per user with views in exactly one of ``arms``.

    Activity features use all events before ``period``, so the treatment cannot affect them.
    """
    pre_period = Period(datetime.min, period.start)
    events = union_logs(
        filter_by_periods(feed, pre_period, period),
        explode_message_directions(filter_by_periods(messages, pre_period)),
    )
    in_pre_period = pre_period.covers("time")
    in_control, in_test = (
        f"(NOT {in_pre_period} AND exp_group <=> {arm:d})" for arm in arms
    )
    users = events.groupBy("user_id").agg(
        *named(
            in_control=f"bool_or({in_control})",
            in_test=f"bool_or({in_test})",
            views=f"count_if(action = 'view' AND ({in_control} OR {in_test}))",
            likes=f"count_if(action = 'like' AND ({in_control} OR {in_test}))",
            age="avg(IF(in_feed AND age BETWEEN 1 AND 120, age, NULL))",
            gender="avg(IF(in_feed, gender, NULL))",
            ios_share="avg(IF(in_feed AND os IN ('iOS', 'Android'), int(os = 'iOS'), NULL))",
            earlier_views=f"count_if(action = 'view' AND {in_pre_period})",
            earlier_likes=f"count_if(action = 'like' AND {in_pre_period})",
            earlier_sent="count_if(outgoing)",
            earlier_received="count_if(NOT outgoing)",
        )
    )
    return users.filter("in_control != in_test AND views > 0").select(
        "user_id",
        *named(
            side="IF(in_test, 'b', 'a')",
            views="views",
            ctr="least(likes, views) / views",
        ),
        *named(**FEATURES),
        (seeded_random_key(seed, "user_id") % 100 < HOLDOUT_PERCENT).alias("held_out"),
    )


def fit_response_model(users: DataFrame) -> ResponseModel:
    """Fit the model on the training split of :func:`build_user_features`.

    ``users`` is scanned multiple times.
    """
    training = users.filter("NOT held_out")
    stats = training.selectExpr(
        "count_if(side = 'a') AS control",
        "count_if(side = 'b') AS test",
        "min(ctr) < max(ctr) AS varies",
        *(
            f"array(avg({feature}), stddev_pop({feature})) AS {feature}"
            for feature in FEATURES
        ),
    ).first()
    user_count = stats["control"] + stats["test"]
    terms = {"average": "1D"}
    for feature in FEATURES:
        mean, stddev = stats[feature]
        if stddev:
            terms[feature] = f"coalesce(({feature} - {mean}D) / {stddev}D, 0)"
    if min(stats["control"], stats["test"]) <= len(terms) or not stats["varies"]:
        return ResponseModel(user_count)
    treatment_terms = [f"IF(side = 'b', {formula}, 0)" for formula in terms.values()]
    baseline_terms = list(terms.values())[1:]
    design_matrix = training.select(
        array_to_vector(
            expr(f"array({', '.join(treatment_terms + baseline_terms)})")
        ).alias("features"),
        *named(label="ctr", weight=_WEIGHT),
    )
    model = LinearRegression(
        weightCol="weight", solver="normal", regParam=_RIDGE_PENALTY
    ).fit(design_matrix)
    estimates = zip(
        terms.items(), model.coefficients, model.summary.coefficientStandardErrors
    )
    return ResponseModel(
        user_count,
        tuple(EffectTerm(*term, float(coef), se) for term, coef, se in estimates),
    )


def predict_response(users: DataFrame, model: ResponseModel) -> DataFrame:
    """Add each user's ``predicted_effect`` on CTR, and its direction as ``response``."""
    effect_sql = " + ".join(
        f"{effect.size}D * {effect.formula}" for effect in model.effects
    )
    return users.selectExpr(
        "*", f"double({effect_sql or 'NULL'}) AS predicted_effect"
    ).selectExpr(
        "*",
        "CASE WHEN predicted_effect < 0 THEN 'likes_less'"
        " WHEN predicted_effect >= 0 THEN 'likes_more' END AS response",
    )


def feature_effects(spark: SparkSession, model: ResponseModel) -> DataFrame:
    """Return one row per model ``term`` with ``users``, ``effect``, ``std_error`` and ``p_value``."""
    estimates = {
        effect.term: f"{effect.size}D, {effect.std_error}D" for effect in model.effects
    }
    null_estimate = "double(NULL), double(NULL)"
    rows = [
        f"'{term}', {model.users}L, {estimates.get(term, null_estimate)}"
        for term in ("average", *FEATURES)
    ]
    effects = build_param_grid(spark).selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (term, users, effect, std_error)"
    )
    return effects.withColumn("p_value", normal_two_sided_p_value(_Z_SCORE))


def holdout_effects(predictions: DataFrame) -> DataFrame:
    """Estimate the observed treatment effect among holdout users, per predicted ``response``."""
    rates = predictions.filter("held_out AND response IS NOT NULL").selectExpr(
        "response AS term", "side", "ctr", f"{_WEIGHT} AS weight"
    )
    weighted_mean = "(sum(weight * ctr) / sum(weight))"
    sum_of_squares = (
        f"sum(pow(weight * ctr, 2)) - 2 * {weighted_mean} * sum(weight * weight * ctr)"
        f" + pow({weighted_mean}, 2) * sum(weight * weight)"
    )
    side_stats = rates.groupBy("term", "side").agg(
        *named(
            users="count(*)",
            mean=weighted_mean,
            variance=f"IF(count(*) > 1, greatest({sum_of_squares}, 0) / pow(sum(weight), 2), NULL)",
        )
    )
    expected_terms = build_param_grid(
        predictions.sparkSession, term=["likes_less", "likes_more"]
    )
    effects = (
        pad_missing_groups(side_stats, expected_terms)
        .groupBy("term")
        .agg(
            *named(
                users="coalesce(sum(users), 0)",
                effect="max(IF(side = 'b', mean, NULL)) - max(IF(side = 'a', mean, NULL))",
                std_error="IF(count(variance) = 2, sqrt(sum(variance)), NULL)",
            )
        )
    )
    return effects.withColumn("p_value", normal_two_sided_p_value(_Z_SCORE))
