"""DuckDB reference SQL for the exploratory queries over the event logs."""

from tallywick.plans.shared_sql import (
    ACTION_COUNTS,
    BUCKET,
    CLOSED_BUCKETS_FILTER,
    LIKE_VIEW_COUNTS,
    CTR,
    EVENTS,
    with_hash_bucket,
)

_SOURCE_SQL = "if(in_feed, 'feed', 'messages') AS source"
_DELAY_SECONDS_SQL = "trunc(epoch(ingested_at - time))::BIGINT"
_VIEW_COUNT = "count(*) FILTER (action = 'view')"
_LIKE_COUNT = "count(*) FILTER (action = 'like')"

EVENT_TIMELINE = f"""
SELECT {_SOURCE_SQL}, time, user_id, action, coalesce(post_id, receiver_id) AS target_id
FROM {EVENTS}"""

MESSAGES_AS_ACTIONS = """
SELECT time::DATE AS day, user_id, 'message' AS action, gender::VARCHAR AS gender,
    age::VARCHAR AS age, os
FROM message_actions"""

LOG_FRESHNESS = f"""
SELECT {_SOURCE_SQL}, max(time) AS newest_event, max(ingested_at) AS newest_arrival
FROM {EVENTS} GROUP BY ALL"""

ARRIVAL_DELAYS = f"""
SELECT user_id, time AS happened_at, {_DELAY_SECONDS_SQL} AS delay_seconds, delay_seconds / 60 AS delay_minutes,
    ingested_at > time + INTERVAL 30 MINUTE AS is_late
FROM feed_actions"""

ARRIVAL_DELAY_QUARTILES = f"""
SELECT time::DATE AS day, quantile_cont({_DELAY_SECONDS_SQL}, 0.25) AS q25, median({_DELAY_SECONDS_SQL}) AS median,
    quantile_cont({_DELAY_SECONDS_SQL}, 0.75) AS q75
FROM feed_actions GROUP BY ALL"""

ARRIVAL_DAYS = """
SELECT time::DATE AS event_date, ingested_at::DATE AS arrival_date, count(*) AS row_count
FROM feed_actions GROUP BY ALL"""

ACTION_VALUE_COUNTS = """
SELECT action, count(*) AS row_count, count(post_id) AS with_post FROM feed_actions GROUP BY ALL"""

CLOSED_BUCKET_COVERAGE = f"""
SELECT time::DATE AS day, count(DISTINCT {BUCKET}) AS buckets, count(*) AS row_count
FROM feed_actions WHERE {CLOSED_BUCKETS_FILTER} GROUP BY ALL"""

TRAILING_FEED_TOTALS = f"""
SELECT days, {_VIEW_COUNT} AS views, {_LIKE_COUNT} AS likes
FROM feed_actions JOIN unnest([1, 7, 30]) AS periods(days)
    ON DATE '2022-07-05' - time::DATE BETWEEN 1 AND days
GROUP BY days"""

DAILY_ACTION_TABLE = f"""
SELECT time::DATE AS day, nullif({_VIEW_COUNT}, 0) AS "view", nullif({_LIKE_COUNT}, 0) AS "like",
    nullif(count(*) FILTER (action = 'share'), 0) AS "share"
FROM feed_actions GROUP BY ALL"""

_DAILY_BY_OS = (
    f"SELECT time::DATE AS day, os, {LIKE_VIEW_COUNTS} FROM feed_actions GROUP BY ALL"
)

DAILY_OS_RATES = f"""
SELECT day, max({CTR}) FILTER (os = 'iOS') AS iOS, max({CTR}) FILTER (os = 'Android') AS Android
FROM ({_DAILY_BY_OS}) GROUP BY day"""

SMOOTHED_DAILY_VIEWS = f"""
SELECT os, day, views, list_avg([lag(views) OVER days, views, lead(views) OVER days])
    AS smoothed_views
FROM ({_DAILY_BY_OS}) WINDOW days AS (PARTITION BY os ORDER BY day)"""

HOURLY_ACTIVITY = f"""
SELECT hour(time)::INT AS hour, {_VIEW_COUNT} AS views, {_LIKE_COUNT} AS likes,
    count(*) FILTER (NOT in_feed) AS messages
FROM {EVENTS} GROUP BY ALL"""

WEEKDAY_RATES = f"""
SELECT isodow(time)::INT AS weekday, {_VIEW_COUNT} AS views, {_LIKE_COUNT} AS likes, {CTR} AS ctr
FROM feed_actions GROUP BY 1"""

BUCKET_LOAD = f"SELECT ts, count(*) AS events FROM {EVENTS} GROUP BY ts"

DAILY_PEAKS = f"""
SELECT strftime(ts, '%d-%m-%Y') AS day, strftime(ts, '%B') AS month,
    strftime(ts, '%d %b %H:%M') AS peak, events
FROM ({BUCKET_LOAD})
QUALIFY row_number() OVER (PARTITION BY ts::DATE ORDER BY events DESC, ts DESC) = 1"""

LATEST_DAY_AGAINST_HISTORY = f"""
SELECT strftime(ts, '%H:%M') AS hm, max(events) FILTER (ts::DATE = latest) AS latest_events,
    avg(events) FILTER (ts::DATE < latest) AS usual_events
FROM (SELECT *, max(ts::DATE) OVER () AS latest FROM ({BUCKET_LOAD})) GROUP BY ALL"""

USER_ACTION_COUNTS = f"SELECT * FROM {ACTION_COUNTS}"

MEAN_ACTIONS = f"SELECT day, action, avg(actions) AS mean_actions FROM {ACTION_COUNTS} GROUP BY ALL"

_ROW_COUNTS_PER_LOG = """count(*) FILTER (in_feed) AS feed_rows,
    count(*) FILTER (NOT in_feed) AS messages"""

USER_PRODUCT_TOTALS = (
    f"SELECT user_id, {_ROW_COUNTS_PER_LOG} FROM {EVENTS} GROUP BY ALL"
)

CROSS_PRODUCT_DAYS = f"""
SELECT day, user_id, {_ROW_COUNTS_PER_LOG}
FROM {EVENTS} GROUP BY ALL HAVING feed_rows > 0 AND messages > 0"""

LATEST_USER_DAYS = f"""
SELECT time::DATE AS day, user_id, {_VIEW_COUNT} AS views, {_LIKE_COUNT} AS likes
FROM feed_actions GROUP BY 1, 2 QUALIFY day = max(day) OVER (PARTITION BY user_id)"""

LATEST_USER_ATTRIBUTES = f"""
SELECT user_id, any_value(gender ORDER BY in_feed DESC, time DESC, gender DESC) AS gender,
    any_value(age ORDER BY in_feed DESC, time DESC, age DESC) AS age,
    any_value(os ORDER BY in_feed DESC, time DESC, os DESC) AS os
FROM {EVENTS} GROUP BY user_id"""

DELIVERED_MESSAGES_BY_GENDER = """
SELECT time::DATE AS day, coalesce(gender::VARCHAR, 'unknown') AS gender, count(*) AS messages
FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY 1, 2"""

DAILY_SENDERS_AND_RECEIVERS = """
SELECT time::DATE AS day, count(DISTINCT user_id) AS senders,
    count(DISTINCT receiver_id) AS receivers
FROM message_actions GROUP BY ALL"""

USER_RECENCY = f"""
SELECT last_active, (DATE '2022-07-05' - last_active)::INT AS days_ago, count(*) AS users
FROM (SELECT max(day) AS last_active FROM {EVENTS} WHERE day < '2022-07-05' GROUP BY user_id)
GROUP BY ALL"""

MOST_ACTIVE_ACCOUNTS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS account_rank, user_id,
    count(*) AS row_count
FROM feed_actions GROUP BY user_id QUALIFY account_rank <= 20"""

MOST_MESSAGED_ACCOUNTS = """
SELECT receiver_id, count(*) AS row_count FROM message_actions WHERE receiver_id IS NOT NULL
GROUP BY ALL ORDER BY row_count DESC, receiver_id LIMIT 20"""

HASH_BUCKET_BALANCE = f"""
SELECT bucket, count(DISTINCT user_id) AS users, count(*) AS row_count
FROM ({with_hash_bucket("feed_actions")}) GROUP BY bucket"""

POST_RATES = f"""
SELECT post_id, round_even({CTR} * 1000, 0) / 1000 AS ctr,
    views // nullif(likes, 0) AS views_per_like
FROM (SELECT post_id, {LIKE_VIEW_COUNTS} FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL)"""

POST_VIEW_PERCENTILES = f"""
SELECT day, sorted[len(sorted) * 50 // 100 + 1] AS p50, sorted[len(sorted) * 90 // 100 + 1] AS p90,
    sorted[len(sorted) * 99 // 100 + 1] AS p99
FROM (
    SELECT day, list(views ORDER BY views) AS sorted
    FROM (
        SELECT time::DATE AS day, post_id, {LIKE_VIEW_COUNTS}
        FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL)
    GROUP BY day)"""
