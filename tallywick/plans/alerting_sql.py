"""DuckDB reference SQL for the alerting queries."""

from tallywick.plans.shared_sql import NOW, firings

LAST_FIRED_ALERTS = f"""
SELECT slice, group_level, metric, count(DISTINCT time) AS checks,
    count(DISTINCT time) FILTER (is_alert = 1) AS alerts,
    max(time) FILTER (is_alert = 1) AS last_alert_time,
    epoch({NOW} - last_alert_time) / 3600 AS hours_since,
    coalesce(hours_since < 3, false)::INT AS in_cooldown
FROM alerts_log WHERE time < {NOW} GROUP BY slice, group_level, metric"""

ALERT_COOLDOWN_CHECK = """
SELECT c.time, c.slice, c.group_level, c.metric, max(l.time) AS last_alert_time,
    epoch(c.time + INTERVAL 15 MINUTE - last_alert_time) / 3600 AS hours_since,
    coalesce(hours_since >= 3, true)::INT AS is_alert
FROM alert_candidates AS c
LEFT JOIN alerts_log AS l ON l.slice = c.slice AND l.group_level = c.group_level
    AND l.metric = c.metric AND l.is_alert = 1 AND l.time < c.time
GROUP BY c.time, c.slice, c.group_level, c.metric"""

ALERT_COOLDOWN_REPLAY = f"""
SELECT f.time, slice, group_level, metric, count(DISTINCT c.time) - 1 AS suppressed,
    max(c.time) FILTER (c.time > f.time) AS last_suppressed_time
FROM ({firings("alert_candidates")}) AS f
JOIN alert_candidates AS c USING (slice, group_level, metric)
WHERE c.time >= f.time AND c.time < f.time + INTERVAL 165 MINUTE
GROUP BY f.time, slice, group_level, metric"""

ALERT_LOG_APPEND = """
SELECT time, day_0_value, day_1_value, day_7_value, day_1_diff, day_7_diff, slice, group_level,
    metric, metric_name, is_alert
FROM alerts_log
QUALIFY row_number() OVER (
    PARTITION BY time, slice, group_level, metric
    ORDER BY is_alert DESC, day_0_value DESC, day_1_value DESC, day_7_value DESC, day_1_diff DESC,
        day_7_diff DESC, metric_name DESC) = 1"""

ALERT_MESSAGES = """
SELECT time, slice, group_level, metric, coalesce(channel, 'default') AS channel, chart_url,
    dashboard_url, m.owner_handle AS metric_owner, s.owner_handle AS slice_owner,
    concat_ws(chr(10),
        coalesce(metric_name, metric) || ' deviates strongly from yesterday and a week ago.',
        CASE WHEN slice != 'total' THEN 'Slice: ' || slice || ' = ' || group_level END,
        'Chart: ' || chart_url, 'Dashboard: ' || dashboard_url,
        'Metric owner, please take a look: ' || metric_owner,
        'Slice owner, please take a look: ' || slice_owner) AS text
FROM (SELECT DISTINCT time, slice, group_level, metric FROM alerts_log WHERE is_alert = 1)
LEFT JOIN metric_catalog USING (metric)
LEFT JOIN alert_routes USING (slice, metric)
LEFT JOIN alert_owners AS m ON m.subject_kind = 'metric' AND m.subject = metric
LEFT JOIN alert_owners AS s ON s.subject_kind = 'slice' AND s.subject = slice"""

BREACH_TIMELINE = """
SELECT DISTINCT time, slice, group_level, metric FROM alert_candidates
ORDER BY time DESC, slice, group_level, metric"""

BREACH_AGES = f"""
SELECT slice, group_level, metric, count(DISTINCT time) AS breaches,
    epoch({NOW} - min(time)) / 3600 AS hours_since_first,
    epoch({NOW} - max(time)) / 3600 AS hours_since_last
FROM alert_candidates WHERE time < {NOW} GROUP BY ALL"""

BREACHED_CHECKS = f"""
SELECT slice, group_level, metric, breaches, last_alert_time
FROM ({BREACH_AGES}) LEFT JOIN ({LAST_FIRED_ALERTS}) USING (slice, group_level, metric)"""

BREACH_STATUS_LINES = f"""
SELECT slice, group_level, metric,
    printf('%s (%s): %d breaches, the last %d h ago', upper(metric), group_level, breaches,
        floor(hours_since_last)::BIGINT) AS line
FROM ({BREACH_AGES})"""
