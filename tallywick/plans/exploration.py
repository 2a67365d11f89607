"""Exploratory queries over the event logs: data profiling, user activity and traffic patterns."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_format, datediff, desc, lit, to_date

from tallywick.execution import materialize
from tallywick.functions.clock import Period, bucket_label, interval_literal, slot_label
from tallywick.functions.columns import named, round_half_even
from tallywick.functions.hashing import hash_bucket
from tallywick.operators import kpis
from tallywick.operators.events import (
    USER_ATTRIBUTES,
    CTR,
    LIKE_COUNT_SQL,
    VIEW_COUNT_SQL,
    filter_by_periods,
    union_logs,
    with_bucket,
    with_day,
)
from tallywick.operators.monitoring.bands import HISTORY_DAYS
from tallywick.operators.monitoring.metrics import BY_OS
from tallywick.operators.quality import LATE_ARRIVAL_THRESHOLD
from tallywick.operators.reshape import get_latest_rows
from tallywick.operators.stats.quantiles import (
    compute_cumulative_weights,
    discrete_quantile,
    compute_exact_quantiles,
)
from tallywick.operators.stats.samples import to_observations
from tallywick.plans import folder
from tallywick.plans.defaults import NOW, RUN_DATE
from tallywick.sources.schemas import FEED_ARRIVALS

_SOURCE_SQL = "IF(in_feed, 'feed', 'messages')"
_DELAY_SECONDS_SQL = "bigint(ingested_at - time)"


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both logs into one event table whose ``target_id`` is the post or the receiver."""
    return union_logs(*folder.logs(spark, data_dir)).selectExpr(
        f"{_SOURCE_SQL} AS source",
        "time",
        "user_id",
        "action",
        "coalesce(post_id, receiver_id) AS target_id",
    )


def messages_as_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages as dated sender actions, with attributes cast to string for charting."""
    return folder.messages(spark, data_dir).select(
        col("time").cast("date").alias("day"),
        "user_id",
        lit("message").alias("action"),
        *(col(name).cast("string") for name in USER_ATTRIBUTES),
    )


def log_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event time and ingestion time for each log."""
    by_source = union_logs(
        *folder.read_logs_with_ingestion_time(spark, data_dir)
    ).groupBy(*named(source=_SOURCE_SQL))
    return by_source.agg(
        *named(newest_event="max(time)", newest_arrival="max(ingested_at)")
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion delay of each feed row and flag late-arriving rows."""
    return folder.table(spark, data_dir, FEED_ARRIVALS).selectExpr(
        "user_id",
        "time AS happened_at",
        f"{_DELAY_SECONDS_SQL} AS delay_seconds",
        "delay_seconds / 60 AS delay_minutes",
        f"ingested_at > time + {interval_literal(LATE_ARRIVAL_THRESHOLD)} AS is_late",
    )


def arrival_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of the feed's ingestion delay per day, in seconds."""
    feed_df = with_day(folder.table(spark, data_dir, FEED_ARRIVALS))
    delays_df = to_observations(feed_df, _DELAY_SECONDS_SQL, ["day"])
    return compute_exact_quantiles(delays_df, ["day"], q25=0.25, median=0.5, q75=0.75)


def arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by event date and ingestion date, to show when a day's data is complete."""
    feed_df = folder.table(spark, data_dir, FEED_ARRIVALS)
    by_dates = feed_df.groupBy(
        *named(event_date="date(time)", arrival_date="date(ingested_at)")
    )
    return by_dates.agg(*named(row_count="count(*)"))


def action_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and rows with a non-null ``post_id`` for each feed action value."""
    by_action = folder.feed(spark, data_dir).groupBy("action")
    return by_action.agg(*named(row_count="count(*)", with_post="count(post_id)"))


def closed_bucket_coverage(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count non-empty closed buckets and feed rows for each day the band monitor reads."""
    feed_df = filter_by_periods(
        folder.feed(spark, data_dir), Period.closed_buckets(now, HISTORY_DAYS)
    )
    by_day = with_day(with_bucket(feed_df)).groupBy("day")
    return by_day.agg(*named(buckets="count(DISTINCT ts)", row_count="count(*)"))


def trailing_feed_totals(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Sum views and likes over the trailing 1, 7 and 30 complete days."""
    daily_df = _count_daily_actions(
        filter_by_periods(
            folder.feed(spark, data_dir), Period.days_before(run_date, 30)
        )
    )
    return (
        daily_df.selectExpr("*", "explode(array(1, 7, 30)) AS days")
        .filter(datediff(lit(run_date), "day") <= col("days"))
        .groupBy("days")
        .agg(*named(views="sum(views)", likes="sum(likes)"))
    )


def daily_action_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily counts into one column per feed action, null where the action did not occur."""
    by_day = with_day(folder.feed(spark, data_dir)).groupBy("day")
    return by_day.pivot("action", ["view", "like", "share"]).count()


def daily_os_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily CTR into one column per monitored OS."""
    ctr_df = _count_daily_actions(folder.feed(spark, data_dir), "os").selectExpr(
        "*", f"{CTR} AS ctr"
    )
    return ctr_df.groupBy("day").pivot("os", list(BY_OS.levels)).max("ctr")


def smoothed_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views per OS with a centered three-row moving average."""
    window_spec = (
        "PARTITION BY os ORDER BY day ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING"
    )
    return _count_daily_actions(folder.feed(spark, data_dir), "os").selectExpr(
        "os", "day", "views", f"avg(views) OVER ({window_spec}) AS smoothed_views"
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, likes and messages by hour of day."""
    by_hour = union_logs(*folder.logs(spark, data_dir)).groupBy(
        *named(hour="hour(time)")
    )
    return by_hour.agg(
        *named(
            views=VIEW_COUNT_SQL, likes=LIKE_COUNT_SQL, messages="count_if(NOT in_feed)"
        )
    )


def weekday_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, likes and CTR by ISO weekday (Monday = 1)."""
    daily_df = _count_daily_actions(folder.feed(spark, data_dir))
    by_weekday = daily_df.groupBy(*named(weekday="weekday(day) + 1"))
    return by_weekday.agg(
        *named(
            views="sum(views)",
            likes="sum(likes)",
            ctr="try_divide(sum(likes), sum(views))",
        )
    )


def bucket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events across both logs per 15-minute bucket, for capacity planning."""
    by_bucket = with_bucket(union_logs(*folder.logs(spark, data_dir))).groupBy("ts")
    return by_bucket.agg(*named(events="count(*)"))


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak 15-minute bucket with report labels; ties go to the later bucket."""
    buckets_df = bucket_load(spark, data_dir).selectExpr("*", "date(ts) AS day")
    return get_latest_rows(buckets_df, "struct(events, ts)", ["day"]).select(
        date_format("day", "dd-MM-yyyy").alias("day"),
        date_format("day", "MMMM").alias("month"),
        bucket_label("ts").alias("peak"),
        "events",
    )


def latest_day_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest date's event count with the mean of earlier dates, per time slot."""
    buckets_df = materialize(bucket_load(spark, data_dir))
    is_latest = to_date("ts") == buckets_df.selectExpr("date(max(ts))").scalar()
    return (
        buckets_df.select(
            slot_label("ts").alias("hm"), is_latest.alias("is_latest"), "events"
        )
        .groupBy("hm")
        .agg(
            *named(
                latest_events="max(IF(is_latest, events, NULL))",
                usual_events="avg(IF(is_latest, NULL, events))",
            )
        )
    )


def user_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day, user and action across both products."""
    return kpis.user_action_counts(*folder.logs(spark, data_dir))


def mean_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean count per day and action among users who performed that action."""
    counts_df = user_action_counts(spark, data_dir)
    return counts_df.groupBy("day", "action").agg(*named(mean_actions="avg(actions)"))


def user_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's feed rows and sent messages over the full history."""
    feed_counts_df, message_counts_df = _count_rows_per_log(spark, data_dir, "user_id")
    return feed_counts_df.join(message_counts_df, "user_id", "full").fillna(0)


def cross_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed and message counts for the days on which a user was active in both products."""
    feed_counts_df, message_counts_df = _count_rows_per_log(
        spark, data_dir, "day", "user_id"
    )
    return feed_counts_df.join(message_counts_df, ["day", "user_id"])


def latest_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed user's latest active day, with that day's views and likes."""
    return get_latest_rows(
        _count_daily_actions(folder.feed(spark, data_dir), "user_id"),
        "day",
        ["user_id"],
    )


def latest_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest non-null gender, age and OS, preferring the feed over messages."""
    latest_value_exprs = {
        name: f"max(IF({name} IS NULL, NULL, struct(time, {name}))).{name}"
        for name in USER_ATTRIBUTES
    }
    feed_attrs_df, message_attrs_df = (
        log_df.groupBy("user_id").agg(*named(**latest_value_exprs))
        for log_df in folder.logs(spark, data_dir)
    )
    users_df = feed_attrs_df.alias("f").join(
        message_attrs_df.alias("m"), "user_id", "full"
    )
    return users_df.selectExpr(
        "user_id", *(f"coalesce(f.{a}, m.{a}) AS {a}" for a in USER_ATTRIBUTES)
    )


def delivered_messages_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that have a receiver, by day and sender gender (``unknown`` if null)."""
    delivered_df = with_day(folder.messages(spark, data_dir)).dropna(
        subset="receiver_id"
    )
    by_day_and_gender = delivered_df.groupBy(
        "day", *named(gender="coalesce(string(gender), 'unknown')")
    )
    return by_day_and_gender.agg(*named(messages="count(*)"))


def daily_senders_and_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct senders and distinct receivers per day."""
    by_day = with_day(folder.messages(spark, data_dir)).groupBy("day")
    return by_day.agg(
        *named(
            senders="count(DISTINCT user_id)", receivers="count(DISTINCT receiver_id)"
        )
    )


def user_recency(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count users by the number of days since their last activity before ``run_date``."""
    return (
        with_day(union_logs(*folder.logs(spark, data_dir)))
        .filter(col("day") < run_date)
        .groupBy("user_id")
        .agg(*named(last_active="max(day)"))
        .groupBy(
            "last_active", datediff(lit(run_date), "last_active").alias("days_ago")
        )
        .agg(*named(users="count(*)"))
    )


def most_active_accounts(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Rank the top accounts by feed row count, which helps identify bots."""
    return _get_top_groups(folder.feed(spark, data_dir), "user_id", top_n).selectExpr(
        "row_number() OVER (ORDER BY row_count DESC, user_id) AS account_rank", "*"
    )


def most_messaged_accounts(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return the top accounts by number of messages received."""
    delivered_df = folder.messages(spark, data_dir).dropna(subset="receiver_id")
    return _get_top_groups(delivered_df, "receiver_id", top_n)


def hash_bucket_balance(
    spark: SparkSession, data_dir: str, num_buckets: int = 50
) -> DataFrame:
    """Count feed users and rows per hash bucket; users are uniform, while rows reveal skew."""
    by_bucket = folder.feed(spark, data_dir).groupBy(
        hash_bucket("user_id", num_buckets).alias("bucket")
    )
    return by_bucket.agg(*named(users="count(DISTINCT user_id)", row_count="count(*)"))


def post_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's CTR to three decimals and its views per like, truncated to an integer."""
    by_post = folder.feed(spark, data_dir).dropna(subset="post_id").groupBy("post_id")
    return by_post.agg(*named(views=VIEW_COUNT_SQL, likes=LIKE_COUNT_SQL)).select(
        "post_id",
        round_half_even(CTR, 3).alias("ctr"),
        *named(views_per_like="bigint(try_divide(views, likes))"),
    )


def post_view_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily 50th, 90th and 99th percentiles of views per post."""
    post_counts_df = _count_daily_actions(
        folder.feed(spark, data_dir).dropna(subset="post_id"), "post_id"
    )
    by_day = compute_cumulative_weights(
        to_observations(post_counts_df, "views", ["day"]), ["day"]
    ).groupBy("day")
    return by_day.agg(
        *(discrete_quantile(pct / 100).alias(f"p{pct}") for pct in (50, 90, 99))
    )


def _count_daily_actions(feed_df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        with_day(feed_df)
        .groupBy("day", *group_cols)
        .agg(*named(views=VIEW_COUNT_SQL, likes=LIKE_COUNT_SQL))
    )


def _count_rows_per_log(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> list[DataFrame]:
    return [
        with_day(log_df).groupBy(*group_cols).agg(count("*").alias(count_col))
        for log_df, count_col in zip(
            folder.logs(spark, data_dir), ["feed_rows", "messages"]
        )
    ]


def _get_top_groups(log_df: DataFrame, group_col: str, top_n: int) -> DataFrame:
    counts_df = log_df.groupBy(group_col).agg(*named(row_count="count(*)"))
    return counts_df.orderBy(desc("row_count"), group_col).limit(top_n)
