"""DuckDB reference SQL for the reporting queries."""

from tallywick.plans.shared_sql import (
    ACTION_COUNTS,
    LIKE_VIEW_COUNTS,
    CTR,
    UNNEST_DIMENSIONS,
    EVENTS,
    LAST_WEEK_FILTER,
    add_breach_flags,
)

_FEED_AND_MESSENGER_AGGS = f"""{LIKE_VIEW_COUNTS}, count(DISTINCT user_id) FILTER (in_feed) AS dau,
    count(DISTINCT user_id) FILTER (NOT in_feed) AS senders,
    count(*) FILTER (NOT in_feed) AS messages"""

FEED_DAILY_KPIS = FEED_REPORT_JOB = f"""
SELECT time::DATE AS day, count(DISTINCT user_id) AS dau, {LIKE_VIEW_COUNTS}, {CTR} AS ctr
FROM feed_actions WHERE {LAST_WEEK_FILTER} GROUP BY 1"""

ACTIONS_PER_USER = f"""
SELECT day, avg(actions) FILTER (action = 'like') AS likes_per_user,
    any_value(messages / nullif(senders, 0)) AS messages_per_user,
    avg(actions) FILTER (action = 'view') AS views_per_user
FROM (SELECT day, {_FEED_AND_MESSENGER_AGGS} FROM {EVENTS} GROUP BY day)
LEFT JOIN {ACTION_COUNTS} USING (day) GROUP BY day"""

APP_DAILY_KPIS = f"""
SELECT day, all_actions, views, likes, if(dau = 0, 0, {CTR}) AS ctr, dau AS unique_users_feed,
    viewed_posts, messages, senders AS unique_users_mess,
    likes_per_user, messages_per_user, views_per_user
FROM (
    SELECT day, count(action) AS all_actions, count(DISTINCT post_id) AS viewed_posts,
        {_FEED_AND_MESSENGER_AGGS}
    FROM {EVENTS} GROUP BY day)
JOIN ({ACTIONS_PER_USER}) USING (day)"""

APP_REPORT_JOB = f"""
SELECT * FROM ({APP_DAILY_KPIS}) WHERE day BETWEEN '2022-06-05' AND '2022-07-04'"""

KPI_SERIES = f"""
SELECT day, metric, value::DOUBLE AS value FROM ({APP_DAILY_KPIS})
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (day))))"""

FEED_DIGEST = f"""
SELECT *, concat_ws(chr(10), 'NEWSFEED', strftime(day, 'report for %d-%m-%Y:'), '',
    'DAU: ' || dau, 'Views: ' || views, 'Likes: ' || likes,
    'CTR: ' || coalesce(printf('%.4f', ctr), 'n/a')) AS text
FROM (
    SELECT day, dau, views, likes, round_even(ctr * 10000, 0) / 10000 AS ctr
    FROM ({FEED_REPORT_JOB}) ORDER BY day DESC LIMIT 1)"""

APP_DIGEST = f"""
SELECT *, concat_ws(chr(10), 'Newsfeed & Messenger', strftime(day, 'report for %d-%m-%Y:'), '',
    'DAU feed: ' || dau_feed, 'Views & Likes: ' || all_actions,
    'Views per user: ' || coalesce(views_per_user::VARCHAR, 'n/a'),
    'Likes per user: ' || coalesce(likes_per_user::VARCHAR, 'n/a'),
    'Viewed posts: ' || viewed_posts, 'DAU messenger: ' || dau_messenger, 'Messages: ' || messages,
    'Messages per user: ' || coalesce(messages_per_user::VARCHAR, 'n/a')) AS text
FROM (
    SELECT day, unique_users_feed AS dau_feed, all_actions,
        trunc(views_per_user)::BIGINT AS views_per_user,
        trunc(likes_per_user)::BIGINT AS likes_per_user,
        viewed_posts, unique_users_mess AS dau_messenger, messages,
        trunc(messages_per_user)::BIGINT AS messages_per_user
    FROM ({APP_REPORT_JOB}) ORDER BY day DESC LIMIT 1)"""

MORNING_OUTBOX = f"""
SELECT TIMESTAMP '2022-07-05' AS time, 'reports' AS channel, kind, text, 'daily' AS subject FROM (
    SELECT 'feed_digest' AS kind, text FROM ({FEED_DIGEST})
    UNION ALL SELECT 'app_digest', text FROM ({APP_DIGEST}))"""


def _top_posts_sql(condition: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY views DESC, post_id)::INT AS post_rank, post_id, views,
        likes, round_even({CTR} * 1000, 0) / 1000 AS ctr, unique_users
    FROM (
        SELECT post_id, {LIKE_VIEW_COUNTS}, count(DISTINCT user_id) AS unique_users
        FROM feed_actions WHERE {condition} AND post_id IS NOT NULL GROUP BY post_id)
    QUALIFY post_rank <= 15"""


TOP_POSTS_EXPORT = _top_posts_sql(LAST_WEEK_FILTER)

ALL_TIME_TOP_POSTS = _top_posts_sql("true")

TOP_POSTS_HISTORY = f"""
WITH lists AS (
    SELECT last_day,
        row_number() OVER (PARTITION BY last_day ORDER BY views DESC, post_id)::INT AS post_rank,
        post_id, views, likes, {CTR} AS ctr, unique_users
    FROM (
        SELECT last_day, post_id, {LIKE_VIEW_COUNTS}, count(DISTINCT user_id) AS unique_users
        FROM (SELECT DISTINCT time::DATE AS last_day FROM feed_actions)
        JOIN feed_actions ON time::DATE BETWEEN last_day - 6 AND last_day
        WHERE post_id IS NOT NULL GROUP BY ALL)
    QUALIFY post_rank <= 15)
SELECT lists.*, earlier.post_rank AS previous_rank
FROM lists LEFT JOIN lists AS earlier
    ON earlier.post_id = lists.post_id AND earlier.last_day = lists.last_day - 1"""

REPORT_CHART_SERIES = f"""
SELECT 'feed' AS report, day, unnest(['dau', 'likes', 'views', 'ctr']) AS metric,
    unnest([dau, likes, views, ctr]) AS value
FROM ({FEED_REPORT_JOB})
UNION ALL
SELECT 'app', day,
    unnest(['unique_users_feed', 'unique_users_mess', 'all_actions', 'messages_per_user']),
    unnest([unique_users_feed, unique_users_mess, all_actions, messages_per_user])
FROM ({APP_REPORT_JOB})"""

ACTIONS_PER_USER_SPREAD = f"""
SELECT day, action, count(*) AS users, avg(actions) AS mean_actions,
    median(actions) AS median_actions,
    list(actions ORDER BY actions)[count(*) * 9 // 10 + 1] AS p90_actions,
    max(actions) AS max_actions
FROM {ACTION_COUNTS} GROUP BY day, action"""

DIMENSION_DAILY_KPIS = f"""
SELECT day, dimension, dimension_value, dau, views, likes, {CTR} AS ctr, senders, messages
FROM (
    SELECT day, dimension, dimension_value, {_FEED_AND_MESSENGER_AGGS}
    FROM (SELECT *, {UNNEST_DIMENSIONS} FROM {EVENTS}) GROUP BY ALL)"""

DAILY_KPI_CHANGES = f"""
WITH series AS (
    SELECT day, unnest(['users_feed', 'views', 'likes', 'ctr', 'users_msg', 'messages']) AS metric,
        unnest([dau, views, likes, {CTR}, senders, messages]) AS value
    FROM (SELECT day, {_FEED_AND_MESSENGER_AGGS} FROM {EVENTS} GROUP BY day))
SELECT s.*, d1.value AS day_1_value, d7.value AS day_7_value,
    s.value / nullif(d1.value, 0) AS day_1_ratio, s.value / nullif(d7.value, 0) AS day_7_ratio
FROM series AS s
LEFT JOIN series AS d1 ON d1.metric = s.metric AND d1.day = s.day - 1
LEFT JOIN series AS d7 ON d7.metric = s.metric AND d7.day = s.day - 7"""

DAILY_BREACHES = add_breach_flags(
    f"SELECT day, metric, value AS day_0_value, day_1_value, day_7_value FROM ({DAILY_KPI_CHANGES})"
)

AUDIENCE_OVERLAP = f"""
SELECT day, count(*) FILTER (reads AND NOT writes) AS feed_only,
    count(*) FILTER (writes AND NOT reads) AS messenger_only,
    count(*) FILTER (reads AND writes) AS both_products,
    count(*) FILTER (reads IS NULL) AS receive_only
FROM (
    SELECT day, user_id, bool_or(in_feed) AS reads, bool_or(NOT in_feed) AS writes
    FROM {EVENTS} GROUP BY ALL)
FULL JOIN (
    SELECT DISTINCT time::DATE AS day, receiver_id AS user_id
    FROM message_actions WHERE receiver_id IS NOT NULL)
USING (day, user_id) GROUP BY day"""

ROLLING_ACTIVE_USERS = f"""
SELECT last_day AS day, product,
    count(DISTINCT user_id) FILTER (counts AND days_ago < 1) AS users_1,
    count(DISTINCT user_id) FILTER (counts AND days_ago < 7) AS users_7,
    count(DISTINCT user_id) FILTER (counts AND days_ago < 30) AS users_30
FROM (
    SELECT last_day, product, user_id, last_day - day AS days_ago,
        product IN ('app', if(in_feed, 'feed', 'messenger')) AS counts
    FROM (SELECT DISTINCT day AS last_day FROM {EVENTS})
    JOIN (SELECT DISTINCT day, user_id, in_feed FROM {EVENTS}) ON day <= last_day,
    (VALUES ('feed'), ('messenger'), ('app')) AS products(product))
GROUP BY last_day, product"""

EXACT_POST_REACH = f"""
SELECT post_id, views, likes, {CTR} AS ctr, unique_users FROM (
    SELECT post_id, {LIKE_VIEW_COUNTS}, count(DISTINCT user_id) AS unique_users
    FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL)"""

EXACT_INTRADAY_USERS = f"""
SELECT ts, if(in_feed, 'feed', 'messenger') AS product,
    if(group_level = 'total', 'total', 'os') AS slice, group_level, count(*) AS row_count,
    count(DISTINCT user_id) AS users
FROM {EVENTS}
JOIN unnest(['total', 'iOS', 'Android']) AS levels(group_level) ON group_level IN ('total', os)
GROUP BY ALL"""

RETENTION_REPORT_JOB = f"""
WITH users AS (
    SELECT product, user_id, min(day) AS cohort_date, max(day) AS last_day,
        list(DISTINCT day) AS days
    FROM (SELECT *, unnest([if(in_feed, 'feed', 'messenger'), 'app']) AS product FROM {EVENTS})
    WHERE day < '2022-07-05' GROUP BY 1, 2)
SELECT product, cohort_date, day_number, count(*) AS cohort_users,
    count(*) FILTER (list_contains(days, cohort_date + day_number)) AS active_users,
    count(*) FILTER (last_day >= cohort_date + day_number) AS remaining_users,
    active_users / cohort_users AS retention
FROM (SELECT *, unnest(range(DATE '2022-07-05' - cohort_date))::INT AS day_number FROM users)
GROUP BY 1, 2, 3"""
