"""Text digests that summarize the latest day of each report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from tallywick.functions.columns import round_half_even
from tallywick.operators.reshape import get_latest_rows

# Digest lines in display order, mapping each label to the SQL expression for its value.
_FEED_LINES = {
    "DAU": "dau",
    "Views": "views",
    "Likes": "likes",
    "CTR": "CAST(ctr AS DECIMAL(24, 4))",
}
_APP_LINES = {
    "DAU feed": "dau_feed",
    "Views & Likes": "all_actions",
    "Views per user": "views_per_user",
    "Likes per user": "likes_per_user",
    "Viewed posts": "viewed_posts",
    "DAU messenger": "dau_messenger",
    "Messages": "messages",
    "Messages per user": "messages_per_user",
}


def feed_digest(daily_kpis: DataFrame) -> DataFrame:
    """Return the latest ``feed_daily_kpis`` day with its ``text``, or no rows for empty input."""
    latest_df = get_latest_rows(daily_kpis, "day").select(
        "day", "dau", "views", "likes", round_half_even("ctr", 4).alias("ctr")
    )
    return latest_df.withColumn("text", _format_digest("NEWSFEED", _FEED_LINES))


def app_digest(daily_kpis: DataFrame) -> DataFrame:
    """Return the latest ``app_daily_kpis`` day with its ``text``, rounding averages down."""
    latest_df = get_latest_rows(daily_kpis, "day").selectExpr(
        "day",
        "unique_users_feed AS dau_feed",
        "all_actions",
        "floor(views_per_user) AS views_per_user",
        "floor(likes_per_user) AS likes_per_user",
        "viewed_posts",
        "unique_users_mess AS dau_messenger",
        "messages",
        "floor(messages_per_user) AS messages_per_user",
    )
    return latest_df.withColumn(
        "text", _format_digest("Newsfeed & Messenger", _APP_LINES)
    )


def _format_digest(title: str, lines: dict[str, str]) -> Column:
    return concat_ws(
        "\n",
        lit(title),
        expr("'report for ' || date_format(day, 'dd-MM-yyyy') || ':\n'"),
        *(
            expr(f"'{label}: ' || coalesce(string({sql}), 'n/a')")
            for label, sql in lines.items()
        ),
    )
