"""DuckDB reference SQL for the monitoring queries."""

from tallywick.plans.shared_sql import (
    BUCKET,
    CLOSED_BUCKETS_FILTER,
    LIKE_VIEW_COUNTS,
    CTR,
    UNNEST_DIMENSIONS,
    EVENTS,
    NOW,
    firings,
    add_breach_flags,
)

HISTORY_FILTER = "time::DATE BETWEEN '2022-06-20' AND '2022-07-04'"
IS_ALERT = "coalesce(value < low - 1e-9 OR value > up + 1e-9, false)::INT AS is_alert"

_LEVELS = "(VALUES ('total', 'total'), ('os', 'iOS'), ('os', 'Android')) AS l(slice, group_level)"
_LEVEL_CONDITION = "(slice = 'total' OR os = group_level)"

# IQR multipliers that set the band width for the scheduled monitor and its preview run.
_SCHEDULED_COEFFICIENT = """CASE metric WHEN 'views' THEN 1.3 WHEN 'likes' THEN 1.4
    WHEN 'users_messenger' THEN 2.5 WHEN 'messages' THEN 2.5 ELSE 2 END"""
_PREVIEW_COEFFICIENT = "if(metric IN ('views', 'likes', 'ctr'), 1, 2)"


def intraday_metrics_sql(condition: str) -> str:
    """Build SQL for the six intraday metrics per bucket, over events matching ``condition``."""
    return f"""
    SELECT ts, ts::DATE AS event_date, strftime(ts, '%H:%M') AS hm, users_feed, views, likes,
        if(users_feed = 0, 0, {CTR}) AS ctr, users_messenger, messages
    FROM (
        SELECT ts, count(DISTINCT user_id) FILTER (in_feed) AS users_feed, {LIKE_VIEW_COUNTS},
            count(DISTINCT user_id) FILTER (NOT in_feed) AS users_messenger,
            count(*) FILTER (NOT in_feed) AS messages
        FROM {EVENTS} WHERE {condition} GROUP BY ts)"""


def series(condition: str) -> str:
    """Build SQL that unpivots :func:`intraday_metrics_sql` to long format."""
    return f"""
    SELECT ts, event_date, hm,
        unnest(['users_feed', 'views', 'likes', 'ctr', 'users_messenger', 'messages']) AS metric,
        unnest([users_feed, views, likes, ctr, users_messenger, messages]) AS value
    FROM ({intraday_metrics_sql(condition)})"""


def bands(
    history_sql: str, keys: str = "metric", coefficient: str = _SCHEDULED_COEFFICIENT
) -> str:
    """Build SQL for smoothed IQR bands by time of day for each series in ``history_sql``."""
    return f"""
    SELECT {keys}, hm, points, q25, q75, avg(q25 - {coefficient} * (q75 - q25)) OVER nearby AS low,
        avg(q50) OVER nearby AS median, avg(q75 + {coefficient} * (q75 - q25)) OVER nearby AS up
    FROM (
        SELECT {keys}, hm, count(value) AS points, quantile_cont(value, 0.25) AS q25,
            median(value) AS q50, quantile_cont(value, 0.75) AS q75
        FROM ({history_sql}) GROUP BY ALL)
    WINDOW nearby AS (PARTITION BY {keys} ORDER BY hm ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)"""


def _latest_checks_sql(coefficient: str, deviation_expr: str) -> str:
    history_sql = "FROM series WHERE event_date < (SELECT max(event_date) FROM series)"
    return f"""
    WITH series AS ({series(CLOSED_BUCKETS_FILTER)})
    SELECT metric, ts, value, low, median, up, {deviation_expr} AS diff_pct, {IS_ALERT}
    FROM series LEFT JOIN ({bands(history_sql, "metric", coefficient)}) USING (metric, hm)
    WHERE ts = (SELECT max(ts) FROM series)"""


def _all_metrics_sql(events_sql: str, keys: str) -> str:
    """Build SQL for all nine metrics per group and slice level of ``events_sql``.

    A metric is omitted for groups with no rows in its source log.
    """
    return f"""
    SELECT {keys}, slice, group_level,
        unnest(if(in_feed, ['users_feed', 'likes', 'views', 'ctr', 'lpu', 'vpu'],
            ['users_msg', 'messages', 'mpu'])) AS metric,
        unnest(if(in_feed, [users, likes, views, {CTR}, likes / users, views / users],
            [users, events, events / users])) AS value
    FROM (
        SELECT {keys}, slice, group_level, in_feed, count(DISTINCT user_id) AS users,
            count(*) AS events, {LIKE_VIEW_COUNTS}
        FROM ({events_sql}) JOIN {_LEVELS} ON {_LEVEL_CONDITION} GROUP BY ALL)"""


def _comparisons_sql(buckets_sql: str, condition: str) -> str:
    """Build SQL for all 27 day/week comparisons per ``judged`` timestamp in ``buckets_sql``.

    Only events matching ``condition`` are included.
    """
    window_events_sql = f"""
        SELECT * FROM (
            SELECT judged, days, judged - to_days(days) + to_minutes(minutes) AS ts
            FROM ({buckets_sql}), unnest([0, 1, 7]) AS d(days), unnest([-15, 0, 15]) AS m(minutes)
            WHERE days > 0 OR minutes = 0)
        JOIN {EVENTS} USING (ts)
        WHERE {condition} AND hour(ts) >= 1 AND ts::DATE = judged::DATE - days"""
    divisor = "if(metric IN ('ctr', 'lpu', 'vpu', 'mpu'), 1, 3)"
    return f"""
    SELECT judged AS time, slice, group_level, metric, max(value) FILTER (days = 0) AS day_0_value,
        max(value) FILTER (days = 1) / {divisor} AS day_1_value,
        max(value) FILTER (days = 7) / {divisor} AS day_7_value
    FROM (
        SELECT * FROM ({buckets_sql}), {_LEVELS}, unnest(['users_feed', 'likes', 'views', 'ctr', 'lpu',
            'vpu', 'users_msg', 'messages', 'mpu']) AS m(metric))
    LEFT JOIN ({_all_metrics_sql(window_events_sql, "judged, days")}) USING (judged, slice, group_level, metric)
    GROUP BY judged, slice, group_level, metric"""


def scheduled_checks_sql(buckets_sql: str, condition: str = "true") -> str:
    """Build SQL for the 15 scheduled checks per bucket, with relative diffs and ``breach``."""
    return f"""{add_breach_flags(_comparisons_sql(buckets_sql, condition))}
    WHERE metric IN ('users_feed', 'likes', 'views', 'ctr')
        OR slice = 'total' AND metric IN ('users_msg', 'messages', 'mpu')"""


_DEVIATION_PCT = "100 * (1 - value / nullif(median, 0))"

BAND_MONITOR_JOB = _latest_checks_sql(_SCHEDULED_COEFFICIENT, f"abs({_DEVIATION_PCT})")

BAND_MONITOR_PREVIEW = _latest_checks_sql(_PREVIEW_COEFFICIENT, _DEVIATION_PCT)

_LATEST_CLOSED_SUBQUERY = f"""
SELECT max({BUCKET}) - INTERVAL 15 MINUTE AS judged
FROM feed_actions WHERE time >= '2022-07-04' AND time < {NOW} HAVING count(*) > 0"""

DAY_WEEK_MONITOR_JOB = f"""
SELECT time, coalesce(day_0_value, 0) AS day_0_value, coalesce(day_1_value, 0) AS day_1_value,
    coalesce(day_7_value, 0) AS day_7_value, coalesce(day_1_diff, 0) AS day_1_diff,
    coalesce(day_7_diff, 0) AS day_7_diff, slice, group_level, metric,
    coalesce(metric_name, metric) AS metric_name,
    (breach = 1 AND NOT EXISTS (
        FROM alerts_log AS l
        WHERE l.slice = c.slice AND l.group_level = c.group_level AND l.metric = c.metric
            AND l.is_alert = 1 AND l.time < c.time AND l.time > {NOW} - INTERVAL 3 HOUR
    ))::INT AS is_alert
FROM ({scheduled_checks_sql(_LATEST_CLOSED_SUBQUERY)}) AS c LEFT JOIN metric_catalog USING (metric)"""

INTRADAY_METRICS = intraday_metrics_sql(CLOSED_BUCKETS_FILTER)

SEASONAL_BANDS = bands(series(HISTORY_FILTER))

BAND_DAY_CHART = f"""
SELECT metric, hm, value, low, median, up, {IS_ALERT}
FROM ({series(f"{CLOSED_BUCKETS_FILTER} AND time >= '2022-07-05'")})
FULL JOIN ({SEASONAL_BANDS}) USING (metric, hm)"""

_TRAILING_HISTORY = """
SELECT dates.event_date, metric, hm, value
FROM (SELECT DISTINCT event_date FROM series) AS dates
JOIN series ON dates.event_date - series.event_date BETWEEN 1 AND 15"""

BAND_BACKTEST = f"""
WITH series AS ({series("true")})
SELECT metric, ts, value, low, median, up, abs({_DEVIATION_PCT}) AS diff_pct, {IS_ALERT}
FROM series
LEFT JOIN ({bands(_TRAILING_HISTORY, "event_date, metric")}) USING (event_date, metric, hm)"""

_CANDIDATE_HISTORY = f"""
FROM ({series("time::DATE BETWEEN '2022-06-13' AND '2022-06-27'")}), range(5, 51) AS t(tenths)"""

BAND_COEFFICIENT_FIT = f"""
WITH outcomes AS (
    SELECT metric, tenths, count(value + low) AS checks, sum(is_alert)::BIGINT AS alerts
    FROM (
        SELECT *, {IS_ALERT} FROM ({series("time::DATE BETWEEN '2022-06-28' AND '2022-07-04'")})
        JOIN ({bands(_CANDIDATE_HISTORY, "metric, tenths", "tenths / 10")}) USING (metric, hm))
    GROUP BY metric, tenths HAVING 20 * alerts <= checks OR tenths = 50)
SELECT metric, coalesce(min(tenths), 5) / 10 AS coefficient,
    coalesce(arg_min(checks, tenths), 0) AS checks, coalesce(arg_min(alerts, tenths), 0) AS alerts
FROM unnest(['users_feed', 'views', 'likes', 'ctr', 'users_messenger', 'messages']) AS m(metric)
LEFT JOIN outcomes USING (metric) GROUP BY metric"""

_SEGMENT_KEYS = "dimension, dimension_value, metric"

SLICED_BAND_CHECK = f"""
WITH series AS (
    SELECT dimension, dimension_value, ts, strftime(ts, '%H:%M') AS hm,
        unnest(['users_feed', 'views', 'likes', 'ctr']) AS metric,
        unnest([users, views, likes, {CTR}]) AS value
    FROM (
        SELECT dimension, dimension_value, {BUCKET} AS ts, count(DISTINCT user_id) AS users,
            {LIKE_VIEW_COUNTS}
        FROM (SELECT *, {UNNEST_DIMENSIONS} FROM feed_actions WHERE time >= '2022-06-20')
        WHERE dimension_value IS NOT NULL GROUP BY ALL))
SELECT *, {IS_ALERT} FROM (
    SELECT {_SEGMENT_KEYS}, if(ts IS NULL AND metric != 'ctr', 0, value) AS value, low, median, up
    FROM ({bands("FROM series WHERE ts < '2022-07-05'", _SEGMENT_KEYS)})
    LEFT JOIN (FROM series WHERE ts = '2022-07-05 17:45:00') USING ({_SEGMENT_KEYS}, hm)
    WHERE hm = '17:45')"""

CATALOG_METRICS = f"""
SELECT grain, period_start, slice, group_level, metric,
    measures[numerator] / nullif(if(denominator IS NULL, 1, measures[denominator]), 0) AS value
FROM (
    SELECT source_table, grain, date_trunc(if(grain = 'day', 'day', 'minute'), ts) AS period_start,
        slice, group_level, {LIKE_VIEW_COUNTS},
        map(['users', 'rows', 'views', 'likes'], [count(DISTINCT user_id), count(*), views, likes])
            AS measures
    FROM {EVENTS} JOIN {_LEVELS} ON {_LEVEL_CONDITION}, unnest(['day', 'bucket']) AS g(grain)
    GROUP BY 1, 2, 3, 4, 5)
JOIN metric_catalog USING (source_table)"""

_LAST_BUCKET = "SELECT TIMESTAMP '2022-07-05 17:45:00' AS judged"

PERIOD_COMPARISON = (
    f"SELECT * EXCLUDE (time) FROM ({_comparisons_sql(_LAST_BUCKET, 'true')})"
)

_COMPARISON_DAY_EVENTS = f"""
FROM {EVENTS} WHERE time::DATE IN ('2022-07-05', '2022-07-04', '2022-06-28') AND hour(time) >= 1
    AND {CLOSED_BUCKETS_FILTER}"""

COMPARISON_SERIES = f"""
SELECT ts::DATE AS event_date, ts, strftime(ts, '%H:%M') AS hm, slice, group_level, metric, value
FROM ({_all_metrics_sql(_COMPARISON_DAY_EVENTS, "ts")})"""

MONITORED_BUCKETS = f"SELECT DISTINCT ts AS judged FROM {EVENTS} WHERE hour(ts) >= 1"

DAY_WEEK_BACKTEST = f"""
WITH checks AS MATERIALIZED ({scheduled_checks_sql(MONITORED_BUCKETS)}),
breaches AS MATERIALIZED (FROM checks WHERE breach = 1)
SELECT checks.* EXCLUDE (day_1_diff, day_7_diff), (f.time IS NOT NULL)::INT AS is_alert
FROM checks LEFT JOIN ({firings("breaches")}) AS f USING (time, slice, group_level, metric)"""

_CHECK_KEYS = "slice, group_level, metric"

CATALOG_MONITOR_JOB = f"""
WITH buckets AS (
    SELECT unnest(range(TIMESTAMP '2022-07-05 01:00:00', TIMESTAMP '2022-07-05 18:00:00',
        INTERVAL 15 MINUTE)) AS judged),
windows AS (
    SELECT judged, back,
        judged - to_days(back) + to_minutes(unnest(if(back = 0, [0], [-15, 0, 15]))) AS ts
    FROM buckets, unnest([0, 1, 7]) AS lags(back)),
measured AS (
    SELECT judged, back, source_table, slice, group_level, {LIKE_VIEW_COUNTS},
        map(['users', 'rows', 'views', 'likes'], [count(DISTINCT user_id), count(*), views, likes])
            AS measures
    FROM {EVENTS} JOIN windows USING (ts) JOIN {_LEVELS} ON {_LEVEL_CONDITION}
    WHERE hour(time) >= 1 GROUP BY 1, 2, 3, 4, 5),
valued AS (
    SELECT judged AS time, {_CHECK_KEYS}, back, measures[numerator]
        / nullif(if(denominator IS NULL, if(back = 0, 1, 3), measures[denominator]), 0) AS value
    FROM (FROM buckets, {_LEVELS}, metric_catalog)
    LEFT JOIN measured USING (judged, source_table, slice, group_level)
    WHERE source_table IN ('feed_actions', 'message_actions')),
missing AS (
    SELECT time, {_CHECK_KEYS}, max(value) FILTER (back = 0) AS day_0_value,
        max(value) FILTER (back = 1) AS day_1_value, max(value) FILTER (back = 7) AS day_7_value
    FROM valued ANTI JOIN alerts_log USING (time, {_CHECK_KEYS}) GROUP BY ALL),
checks AS MATERIALIZED ({add_breach_flags("FROM missing")}),
unsilenced AS MATERIALIZED (
    FROM checks AS c WHERE breach = 1 AND NOT EXISTS (
        FROM alerts_log AS l
        WHERE l.slice = c.slice AND l.group_level = c.group_level AND l.metric = c.metric
            AND l.is_alert = 1 AND l.time < c.time AND l.time > c.time - INTERVAL 165 MINUTE))
SELECT time, {_CHECK_KEYS}, coalesce(COLUMNS('^day_._value'), 0), (f.time IS NOT NULL)::INT AS is_alert
FROM checks LEFT JOIN ({firings("unsilenced")}) AS f USING (time, {_CHECK_KEYS})"""

SILENT_PERIODS = f"""
WITH heard AS (
    SELECT DISTINCT ts, unnest([if(in_feed, 'feed', 'messages'), 'both']) AS source FROM {EVENTS}),
silent AS (
    SELECT ts, source
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts FROM heard),
        unnest(['feed', 'messages', 'both']) AS s(source)
    EXCEPT FROM heard)
SELECT source, min(ts) AS starts_at, max(ts) + INTERVAL 15 MINUTE AS ends_at, count(*) AS buckets
FROM (
    SELECT *, ts - to_minutes(15 * row_number() OVER (PARTITION BY source ORDER BY ts)) AS run
    FROM silent)
GROUP BY source, run"""

MONITOR_HEARTBEATS = f"""
SELECT run_at, checked_through, date_diff('minute', checked_through, run_at) - 15 AS lag_minutes,
    strftime(checked_through, 'All metrics have been checked for: %d %b %H:%M') AS text,
    day_week_bucket
FROM (
    SELECT run_at, max(ts) FILTER (ts::DATE >= run_at::DATE - 15) AS checked_through,
        max(ts) FILTER (in_feed AND ts::DATE >= run_at::DATE - 1) - INTERVAL 15 MINUTE
            AS day_week_bucket
    FROM generate_series(TIMESTAMP '2022-06-20', {NOW}, INTERVAL 15 MINUTE) AS runs(run_at)
    LEFT JOIN (SELECT DISTINCT ts, in_feed FROM {EVENTS}) ON ts < run_at
    GROUP BY run_at)"""

LATE_ROW_REVISIONS = f"""
SELECT ts, metric, coalesce(judged.value, 0)::BIGINT AS judged_value,
    final.value::BIGINT AS final_value
FROM ({series("true")}) AS final
LEFT JOIN ({series("ingested_at <= ts + INTERVAL 15 MINUTE")}) AS judged USING (ts, metric)
WHERE metric != 'ctr' AND judged_value != final_value"""

_TODAYS_CHECKS = f"""
SELECT metric, ts, value, low, median, up, {_DEVIATION_PCT} AS diff_pct, {IS_ALERT}
FROM ({series(f"{CLOSED_BUCKETS_FILTER} AND time >= '2022-07-05'")})
LEFT JOIN ({SEASONAL_BANDS}) USING (metric, hm)"""

TODAYS_ANOMALIES = f"""
SELECT metric, ts, value, low, up, abs(diff_pct) AS diff_pct FROM ({_TODAYS_CHECKS}) WHERE is_alert = 1"""

TODAYS_DEVIATIONS = (
    f"SELECT metric, ts, value, median, diff_pct FROM ({_TODAYS_CHECKS})"
)

BAND_WIDTHS = f"""
SELECT metric, ({_SCHEDULED_COEFFICIENT})::DOUBLE AS coefficient,
    avg((up - low) / nullif(median, 0)) AS relative_width
FROM ({SEASONAL_BANDS}) GROUP BY metric"""

LATEST_CLOSED_BUCKET = f"SELECT (FROM ({_LATEST_CLOSED_SUBQUERY})) AS time"

LATEST_HEARTBEAT = f"""
SELECT * FROM ({MONITOR_HEARTBEATS}) WHERE run_at = '2022-07-05 18:00:00'"""

PERIOD_BREACHES = add_breach_flags(PERIOD_COMPARISON)

COMPARED_HOURS = f"""
SELECT day, hour(time)::INT AS hour, count(*) AS row_count
{_COMPARISON_DAY_EVENTS} AND in_feed GROUP BY ALL"""

COMPARED_EVENTS = """
SELECT time, user_id, post_id, action, os FROM feed_actions
WHERE time >= '2022-07-05 17:45:00' AND time < '2022-07-05 18:00:00'
    OR time >= '2022-07-04 17:30:00' AND time < '2022-07-04 18:15:00'
    OR time >= '2022-06-28 17:30:00' AND time < '2022-06-28 18:15:00'"""

POST_METRICS_BY_GENDER = f"""
SELECT grain, date_trunc(if(grain = 'day', 'day', 'minute'), {BUCKET}) AS period_start,
    'gender' AS slice, gender::VARCHAR AS group_level,
    unnest(['posts', 'views_per_post']) AS metric,
    unnest([count(DISTINCT post_id),
        count(*) FILTER (action = 'view') / nullif(count(DISTINCT post_id), 0)]) AS value
FROM feed_actions, unnest(['day', 'bucket']) AS g(grain) WHERE gender IN (0, 1)
GROUP BY 1, 2, 3, 4"""
