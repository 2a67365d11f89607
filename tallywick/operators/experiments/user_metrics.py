"""Per-user metrics for testing a ratio: raw, smoothed and linearized click-through rate (CTR)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallywick.execution import broadcast_if_small
from tallywick.functions.columns import named
from tallywick.operators.events import CTR, LIKE_COUNT_SQL, VIEW_COUNT_SQL
from tallywick.operators.reshape import join_group_summary, to_long

SMOOTHING_STRENGTH = 5
SMOOTHING_FORMULAS = ("default", "standard")
USER_METRICS = ("ctr", "smoothed_ctr", "lin_likes")


def smoothed(
    prior_rate: str,
    strength: float | str = SMOOTHING_STRENGTH,
    formula: str = "default",
) -> str:
    """Return SQL for a unit's CTR, smoothed with a pseudocount of ``strength * prior_rate`` likes.

    ``standard`` adds ``strength`` pseudo-views, shrinking low-activity users towards ``prior_rate``.
    ``default`` adds only as many views as likes, which biases them upwards; it is kept so that
    results stay comparable with analyses that use it.
    """
    pseudo_likes = f"{strength} * {prior_rate}"
    pseudo_views = {"default": pseudo_likes, "standard": strength}[formula]
    return f"try_divide(likes + {pseudo_likes}, views + {pseudo_views})"


def linearized_likes_sql(control_rate: str) -> str:
    """Return SQL for a unit's likes minus the likes expected from its views at the control CTR."""
    return f"likes - {control_rate} * views"


def arm_rates(feed: DataFrame) -> DataFrame:
    """Compute each arm's pooled CTR, ``global_ctr``, from raw events to avoid a shuffle by user."""
    return feed.groupBy("exp_group").agg(
        *named(global_ctr=f"try_divide({LIKE_COUNT_SQL}, {VIEW_COUNT_SQL})")
    )


def smooth_units(
    units: DataFrame, rates: DataFrame, strength: float = SMOOTHING_STRENGTH
) -> DataFrame:
    """Join units to their :func:`arm_rates` and add ``smoothed_ctr`` and ``standard_ctr``."""
    return units.join(broadcast_if_small(rates), "exp_group", "left").selectExpr(
        "*",
        f"{smoothed('global_ctr', strength)} AS smoothed_ctr",
        f"{smoothed('global_ctr', strength, 'standard')} AS standard_ctr",
    )


def linearize_units(units: DataFrame, rates: DataFrame, **controls: int) -> DataFrame:
    """Add a linearized likes column per keyword argument, given as ``column_name=control_arm``."""
    rate_fields = ", ".join(
        f"max(IF(exp_group = {arm:d}, global_ctr, NULL)) AS {name}"
        for name, arm in controls.items()
    )
    control_rates = rates.filter(col("exp_group").isin(*controls.values()))
    return (
        units.withColumn(
            "control_rates", control_rates.selectExpr(f"struct({rate_fields})").scalar()
        )
        .selectExpr(
            "*",
            *(
                f"{linearized_likes_sql(f'control_rates.{name}')} AS {name}"
                for name in controls
            ),
        )
        .drop("control_rates")
    )


def pooled_rate_aggregates(
    likes: str = "likes * weight", views: str = "views * weight"
) -> list[Column]:
    """Return aggregate expressions for the pooled CTR of each side, ``ctr_a`` and ``ctr_b``."""
    template = (
        "try_divide(sum(IF(side = '{0}', {1}, 0)), sum(IF(side = '{0}', {2}, 0)))"
    )
    return named(
        ctr_a=template.format("a", likes, views),
        ctr_b=template.format("b", likes, views),
    )


def with_pooled_rates(sides: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the pooled CTR of each row's own side and of the control side to an A/B profile."""
    return (
        join_group_summary(sides, sides.groupBy(*by).agg(*pooled_rate_aggregates()), by)
        .selectExpr(
            "*", "IF(side = 'a', ctr_a, ctr_b) AS own_rate", "ctr_a AS control_rate"
        )
        .drop("ctr_a", "ctr_b")
    )


def metric_values(
    sides: DataFrame, by: Sequence[str], metrics: Sequence[str] = USER_METRICS
) -> DataFrame:
    """Compute weighted user metric values in long format from an A/B profile per ``by`` group."""
    formulas = {
        "ctr": CTR,
        "smoothed_ctr": smoothed("own_rate"),
        "lin_likes": linearized_likes_sql("control_rate"),
    }
    id_columns = [
        column for column in sides.columns if column not in ("likes", "views")
    ]
    if set(metrics) != {"ctr"}:
        sides = with_pooled_rates(sides, by)
    return to_long(sides, id_columns, {metric: formulas[metric] for metric in metrics})


def count_metric_values(arm_profile: DataFrame) -> DataFrame:
    """Unpivot a per-arm frequency profile into weighted ``likes``, ``views`` and ``ctr`` values."""
    return to_long(
        arm_profile,
        ["exp_group", "weight"],
        {"likes": "likes", "views": "views", "ctr": CTR},
    )
