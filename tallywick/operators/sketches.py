"""Approximate distinct user counts, for logs where shuffling every user ID is too expensive.

HyperLogLog sketches are exact at low cardinality, bounded to a few kilobytes, and can be stored
and merged later. Only the sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywick.functions.columns import named
from tallywick.operators.audience import TRAILING_DAYS
from tallywick.operators.events import (
    CTR,
    LIKE_COUNT_SQL,
    VIEW_COUNT_SQL,
    union_logs,
    with_bucket,
    with_day,
)
from tallywick.operators.monitoring.metrics import (
    SLICES,
    Slice,
    explode_levels,
    build_level_exprs,
    decode_levels,
)

# 2^14 registers: at most 16 KB, with a standard error under 1%.
_USERS_SKETCH_SQL = "hll_sketch_agg(user_id, 14)"
_PRODUCT_SQL = "IF(in_feed, 'feed', 'messenger')"


def estimate_post_reach(feed: DataFrame) -> DataFrame:
    """Compute exact views, likes and CTR, and approximate unique users, for each post."""
    return (
        feed.filter("post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(
            *named(
                views=VIEW_COUNT_SQL,
                likes=LIKE_COUNT_SQL,
                unique_users=f"hll_sketch_estimate({_USERS_SKETCH_SQL})",
            )
        )
        .selectExpr("post_id", "views", "likes", f"{CTR} AS ctr", "unique_users")
    )


def estimate_intraday_users(
    feed: DataFrame, messages: DataFrame, slices: Sequence[Slice] = SLICES
) -> DataFrame:
    """Compute exact row counts and approximate users per bucket, product and slice level."""
    partial_sketches = (
        with_bucket(union_logs(feed, messages))
        .groupBy("ts", "in_feed", *named(**build_level_exprs(slices)))
        .agg(*named(row_count="count(*)", sketch=_USERS_SKETCH_SQL))
    )
    level_totals = (
        explode_levels(partial_sketches, slices)
        .groupBy("ts", "in_feed", "level")
        .agg(
            *named(
                row_count="sum(row_count)",
                users="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )
    return decode_levels(level_totals, slices).selectExpr(
        "ts", f"{_PRODUCT_SQL} AS product", "slice", "group_level", "row_count", "users"
    )


def build_daily_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one HLL sketch of active users per day and product."""
    grouped = with_day(union_logs(feed, messages)).groupBy("day", "in_feed")
    return grouped.agg(*named(sketch=_USERS_SKETCH_SQL)).selectExpr(
        "day", f"{_PRODUCT_SQL} AS product", "sketch"
    )


def estimate_rolling_users(
    sketches: DataFrame, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate rolling distinct users per product and app-wide by merging daily sketches."""
    product_sketches = sketches.selectExpr(
        "day",
        """stack(3,
            'feed', IF(product = 'feed', sketch, NULL),
            'messenger', IF(product = 'messenger', sketch, NULL),
            'app', sketch) AS (product, sketch)""",
    )
    estimate_exprs = (
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (PARTITION BY product"
        f" ORDER BY unix_date(day) RANGE {days - 1} PRECEDING)) AS users_{days}"
        for days in window_days
    )
    return product_sketches.selectExpr(
        "day", "product", *estimate_exprs
    ).dropDuplicates(["day", "product"])
