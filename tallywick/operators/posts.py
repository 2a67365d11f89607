"""Rankings of the most viewed posts, with their unique user counts.

Each ranking scans the feed twice: once to count views and likes, and again to count distinct users
for the top posts only. This is much cheaper than shuffling every (post, user) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from tallywick.execution import broadcast_if_small, materialize
from tallywick.functions.columns import named, round_half_even, sum_columns
from tallywick.operators.audience import count_rolling_users
from tallywick.operators.events import CTR, LIKE_COUNT_SQL, VIEW_COUNT_SQL, with_day

TOP_POSTS_LIMIT = 15

_RANK_ORDER_SQL = "ORDER BY views DESC, post_id"
_TOP_POST_COLUMNS = ("post_rank", "post_id", "views", "likes")


def top_posts(feed: DataFrame, limit: int = TOP_POSTS_LIMIT) -> DataFrame:
    """Return the ``limit`` most viewed posts (ties by ID) with 3-decimal CTR and unique users."""
    post_events = feed.filter("post_id IS NOT NULL")
    ranked_posts = (
        post_events.groupBy("post_id")
        .agg(*named(views=VIEW_COUNT_SQL, likes=LIKE_COUNT_SQL))
        .orderBy(desc("views"), "post_id")
        .limit(limit)
        .selectExpr("*", f"row_number() OVER ({_RANK_ORDER_SQL}) AS post_rank")
    )
    return (
        post_events.join(broadcast(ranked_posts), "post_id")
        .groupBy(*_TOP_POST_COLUMNS)
        .agg(*named(unique_users="count(DISTINCT user_id)"))
        .select(
            *_TOP_POST_COLUMNS, round_half_even(CTR, 3).alias("ctr"), "unique_users"
        )
    )


def top_posts_history(
    feed: DataFrame, days: int = 7, limit: int = TOP_POSTS_LIMIT
) -> DataFrame:
    """Rank posts over a trailing window of ``days`` for each day, with the previous day's rank."""
    events = with_day(feed)
    daily_counts = materialize(
        events.groupBy("day", "post_id").agg(
            *named(views=VIEW_COUNT_SQL, likes=LIKE_COUNT_SQL)
        )
    )
    ranked_posts = (
        daily_counts.filter("post_id IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_back")
        .groupBy(*named(last_day="date_add(day, days_back)"), "post_id")
        .agg(*sum_columns("views", "likes"))
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY last_day {_RANK_ORDER_SQL}) AS post_rank",
        )
        .filter(f"post_rank <= {limit}")
        .join(
            daily_counts.selectExpr("day AS last_day").distinct(),
            "last_day",
            "left_semi",
        )
        .selectExpr(
            "*",
            "max(post_rank) OVER (PARTITION BY post_id ORDER BY unix_date(last_day)"
            " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_rank",
        )
    )
    ranked_posts = materialize(ranked_posts)
    next_visit_expr = "lead(day) OVER (PARTITION BY user_id, post_id ORDER BY day)"
    visits = (
        events.join(
            broadcast_if_small(ranked_posts.select("post_id")), "post_id", "left_semi"
        )
        .select("user_id", "post_id", "day")
        .distinct()
        .selectExpr("*", f"{next_visit_expr} AS next_visit")
    )
    rolling_users = count_rolling_users(visits, ["post_id"], [days]).withColumnRenamed(
        "day", "last_day"
    )
    return ranked_posts.join(rolling_users, ["post_id", "last_day"]).selectExpr(
        "last_day",
        *_TOP_POST_COLUMNS,
        f"{CTR} AS ctr",
        f"users_{days} AS unique_users",
        "previous_rank",
    )
