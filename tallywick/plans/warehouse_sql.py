"""DuckDB reference SQL for the expected results of the warehouse query plans."""

from tallywick.plans.shared_sql import UNNEST_DIMENSIONS, LAST_MONTH_FILTER

_MEASURES = (
    "views",
    "likes",
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)


def _build_quality_check_sql(
    source: str,
    table: str,
    target_col: str,
    extra_cols: str,
    invalid_action_filter: str,
) -> str:
    return f"""
    SELECT '{source}' AS source, time::DATE AS event_date, count(*) AS row_count,
        count(*) - count(DISTINCT (user_id, {target_col}, time, gender, age, os{extra_cols}))
            AS repeated_rows,
        count(*) FILTER ({target_col} IS NULL) AS no_target,
        count(*) FILTER ({invalid_action_filter}) AS odd_action,
        count(*) FILTER (os IS NULL OR os NOT IN ('iOS', 'Android')) AS odd_os,
        count(*) FILTER (ingested_at > time + INTERVAL 30 MINUTE) AS late_rows
    FROM {table} GROUP BY ALL"""


_INVALID_ACTION_FILTER = "action IS NULL OR action NOT IN ('view', 'like')"

EVENT_LOG_INTAKE = f"""
{_build_quality_check_sql("feed", "feed_actions", "post_id", ", action, exp_group", _INVALID_ACTION_FILTER)}
UNION ALL {_build_quality_check_sql("messages", "message_actions", "receiver_id", "", "false")}"""

CALLER_SQL_EXTRACT = f"""
SELECT source_table, os, time::DATE AS day, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM (SELECT 'feed_actions' AS source_table, os, time, user_id FROM feed_actions
    UNION ALL SELECT 'message_actions', os, time, user_id FROM message_actions)
WHERE {LAST_MONTH_FILTER} AND os IN ('iOS', 'Android', 'iOS'' OR ''1''=''1') GROUP BY ALL"""

SHARED_POSTS_EXTRACT = """
SELECT post_id, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM feed_actions WHERE action = 'share' GROUP BY post_id"""

USER_FEED_ACTIVITY = """
SELECT time::DATE AS event_date, user_id, gender, age, os,
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
FROM feed_actions GROUP BY ALL"""

_MESSAGE_ACTIVITY_TEMPLATE = """
SELECT * FROM (
    SELECT time::DATE AS event_date, user_id, gender, age, os,
        count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM message_actions GROUP BY ALL)
FULL JOIN (
    SELECT time::DATE AS event_date, receiver_id AS user_id,
        count(*) AS messages_received, count(DISTINCT m.user_id) AS users_received
    FROM message_actions AS m WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
USING (event_date, user_id)"""

USER_MESSAGE_ACTIVITY = f"""
SELECT event_date, user_id,
    if(messages_sent IS NULL, 0, gender) AS gender, if(messages_sent IS NULL, 0, age) AS age,
    if(messages_sent IS NULL, '', os) AS os,
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in _MEASURES[2:])}
FROM ({_MESSAGE_ACTIVITY_TEMPLATE})"""


def _build_user_daily_sql(numeric_default: str, string_default: str) -> str:
    return f"""
    SELECT event_date, user_id,
        coalesce(f.gender, m.gender, {numeric_default}) AS gender,
        coalesce(f.age, m.age, {numeric_default}) AS age, coalesce(f.os, m.os, {string_default}) AS os,
        {", ".join(f"coalesce({name}, 0) AS {name}" for name in _MEASURES)}
    FROM ({USER_FEED_ACTIVITY}) AS f FULL JOIN ({_MESSAGE_ACTIVITY_TEMPLATE}) AS m USING (event_date, user_id)"""


def _build_rollup_sql(user_daily_sql: str) -> str:
    return f"""
    SELECT event_date, dimension, dimension_value,
        {", ".join(f"sum({name})::BIGINT AS {name}" for name in _MEASURES)}
    FROM (SELECT *, {UNNEST_DIMENSIONS} FROM ({user_daily_sql})) GROUP BY ALL"""


USER_DAILY_ACTIVITY = _build_user_daily_sql("0", "''")

DAILY_ACTIVITY_BACKFILL = _build_rollup_sql(USER_DAILY_ACTIVITY)

ROLLUP_WITH_UNKNOWNS = _build_rollup_sql(_build_user_daily_sql("NULL", "NULL"))

DAILY_ACTIVITY_ETL = (
    f"SELECT * FROM ({DAILY_ACTIVITY_BACKFILL}) WHERE event_date = '2022-07-04'"
)

USER_ATTRIBUTE_CONFLICTS = """
SELECT time::DATE AS event_date, user_id,
    count(DISTINCT (gender, age, os)) FILTER (in_feed) AS feed_combinations,
    count(DISTINCT (gender, age, os)) FILTER (NOT in_feed) AS message_combinations,
    count(DISTINCT (gender, age, os)) AS combinations,
    greatest(count(*) FILTER (action = 'view') * (message_combinations - 1), 0) AS extra_views,
    greatest(count(receiver_id) * (feed_combinations - 1), 0) AS extra_messages
FROM (SELECT *, true AS in_feed FROM feed_actions
    UNION ALL BY NAME SELECT *, false AS in_feed FROM message_actions)
GROUP BY 1, 2 HAVING combinations > 1"""

USER_ACTIVITY_LATE_MERGE = """
SELECT time::DATE AS event_date, user_id,
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
    count(sent_to) AS messages_sent, count(DISTINCT sent_to) AS users_sent,
    count(sent_by) AS messages_received, count(DISTINCT sent_by) AS users_received,
    (2 + sign(max(ingested_at)::DATE - DATE '2022-07-03'))::INT AS last_load
FROM (
    SELECT time, ingested_at, user_id, action, NULL AS sent_to, NULL AS sent_by FROM feed_actions
    UNION ALL SELECT time, ingested_at, user_id, NULL, receiver_id, NULL FROM message_actions
    UNION ALL SELECT time, ingested_at, receiver_id, NULL, NULL, user_id FROM message_actions)
WHERE user_id IS NOT NULL GROUP BY ALL"""

STORED_USER_DAYS = f"SELECT * EXCLUDE (last_load) FROM ({USER_ACTIVITY_LATE_MERGE})"
