"""DuckDB reference SQL for the output tables of the streaming queries."""

from tallywick.plans.monitoring_sql import (
    IS_ALERT,
    SEASONAL_BANDS,
    intraday_metrics_sql,
    scheduled_checks_sql,
    series,
)
from tallywick.plans.shared_sql import LIKE_VIEW_COUNTS, CTR, EVENTS, firings

_ON_TIME_FILTER = "ingested_at BETWEEN time AND time + INTERVAL 30 MINUTE"
_CLOSED_BUCKET_FILTER = f"ts + INTERVAL 45 MINUTE <= (SELECT max(time) FROM {EVENTS} WHERE {_ON_TIME_FILTER})"

STREAM_INTRADAY_METRICS = intraday_metrics_sql(
    f"{_ON_TIME_FILTER} AND {_CLOSED_BUCKET_FILTER}"
)

STREAM_BAND_ALERTS = f"""
SELECT metric, ts, value, low, median, up, {IS_ALERT}
FROM ({series(f"{_ON_TIME_FILTER} AND {_CLOSED_BUCKET_FILTER} AND time >= '2022-07-05'")})
LEFT JOIN ({SEASONAL_BANDS}) USING (metric, hm)"""

_EVALUATED_BUCKETS = f"""
SELECT ts AS judged FROM (
    SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM {EVENTS} WHERE {_ON_TIME_FILTER})
WHERE hour(ts) >= 1 AND {_CLOSED_BUCKET_FILTER}"""

STREAMED_ALERT_LOG = f"""
WITH checks AS MATERIALIZED ({scheduled_checks_sql(_EVALUATED_BUCKETS, _ON_TIME_FILTER)}),
breaches AS MATERIALIZED (FROM checks WHERE breach = 1)
SELECT time, coalesce(COLUMNS('^day_'), 0), slice, group_level, metric, metric AS metric_name,
    (f.time IS NOT NULL)::INT AS is_alert
FROM checks LEFT JOIN ({firings("breaches")}) AS f USING (time, slice, group_level, metric)"""

STREAM_DAY_WEEK_MONITOR = f"""
SELECT time, slice, group_level, metric, day_0_value, day_1_value, day_7_value
FROM ({STREAMED_ALERT_LOG}) WHERE is_alert = 1"""

STREAM_ALERT_COOLDOWN = f"""
SELECT c.time, slice, group_level, metric, bool_or(f.time = c.time)::INT AS is_alert,
    max(f.time) FILTER (f.time < c.time) AS last_alert_time
FROM alert_candidates AS c
JOIN ({firings("alert_candidates")}) AS f USING (slice, group_level, metric)
GROUP BY c.time, slice, group_level, metric"""

STREAM_DAILY_KPIS = f"""
SELECT time::DATE AS day, count(DISTINCT user_id) AS dau, count(DISTINCT post_id) AS viewed_posts,
    count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes,
    {CTR} AS ctr
FROM feed_actions GROUP BY 1"""

STREAM_EXPERIMENT_UNITS = f"""
SELECT experiment_id, exp_group, user_id, {LIKE_VIEW_COUNTS}, {CTR} AS ctr
FROM feed_actions JOIN experiments ON exp_group IN (control_group, test_group)
    AND time::DATE BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
GROUP BY experiment_id, exp_group, user_id"""
