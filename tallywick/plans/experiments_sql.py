"""DuckDB reference SQL for the queries over the ``experiments`` table."""

from tallywick.plans.shared_sql import (
    LIKE_VIEW_COUNTS,
    CTR,
    bucket_table_sql,
    mann_whitney_sql,
    t_tests_sql,
    two_sided_p_value_sql,
    user_metrics_sql,
)

_UNITS_CTE = f"""
WITH enrolled AS (
    SELECT experiment_id, side, user_id, action, time::DATE AS day
    FROM (
        SELECT *, unnest(['a', 'b']) AS side, unnest([control_group, test_group]) AS arm
        FROM experiments)
    LEFT JOIN feed_actions ON exp_group = arm
        AND time::DATE BETWEEN start_date AND coalesce(end_date, DATE 'infinity')),
units AS (
    SELECT experiment_id, side, user_id, {LIKE_VIEW_COUNTS}, {CTR} AS ctr FROM enrolled GROUP BY 1, 2, 3)
"""

EXPERIMENT_ARM_SUMMARY = f"""{_UNITS_CTE}
SELECT experiment_id, if(side = 'a', 'control', 'test') AS arm, count(user_id) AS users,
    sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views, avg(ctr) AS mean_ctr,
    sum(likes) / nullif(sum(views), 0) AS global_ctr
FROM units GROUP BY experiment_id, side"""

OBSERVED_RATE_CHANGES = f"""
SELECT experiment_id, max(global_ctr) FILTER (arm = 'control') AS ctr_control,
    max(global_ctr) FILTER (arm = 'test') AS ctr_test, ctr_test - ctr_control AS diff
FROM ({EXPERIMENT_ARM_SUMMARY}) GROUP BY experiment_id"""

EXPERIMENT_SPLIT_CHECK = f"""{_UNITS_CTE}
SELECT *, {two_sided_p_value_sql("sqrt(statistic)")} AS p_value FROM (
    SELECT experiment_id, count(user_id) FILTER (side = 'a') AS users_control,
        count(user_id) FILTER (side = 'b') AS users_test,
        count(user_id) - count(DISTINCT user_id) AS users_both,
        pow(users_control - users_test, 2) / nullif(users_control + users_test, 0) AS statistic
    FROM units GROUP BY experiment_id)"""

EXPERIMENT_SCORECARD = f"""{_UNITS_CTE},
metrics AS ({user_metrics_sql("units", "experiment_id")})
SELECT experiment_id, metric, n_a AS n_control, n_b AS n_test, mean_b - mean_a AS effect,
    statistic, p_value
FROM ({t_tests_sql("metrics", "experiment_id, metric")}) WHERE test = 'welch'"""

EXPERIMENT_BUCKET_TESTS = f"""{_UNITS_CTE},
samples AS (
    SELECT experiment_id, side, unnest(['bucket_ctr', 'ctr9']) AS metric,
        unnest([bucket_ctr, ctr9]) AS value
    FROM ({bucket_table_sql("units", "experiment_id, side")}))
SELECT experiment_id, metric, test, n_a, n_b, statistic, p_value
FROM ({t_tests_sql("samples", "experiment_id, metric")}) WHERE test = 'student'
UNION ALL
SELECT experiment_id, metric, 'mann_whitney', n_a, n_b, statistic, p_value
FROM ({mann_whitney_sql("samples", "experiment_id, metric")})"""

EXPERIMENT_RUNNING_TEST = f"""{_UNITS_CTE},
samples AS (
    SELECT experiment_id, days.day, side, {LIKE_VIEW_COUNTS}, {CTR} AS value
    FROM (SELECT DISTINCT experiment_id, day FROM enrolled) AS days
    JOIN enrolled USING (experiment_id) WHERE enrolled.day <= days.day
    GROUP BY experiment_id, days.day, side, user_id)
SELECT experiment_id, day, n_a AS n_control, n_b AS n_test, mean_a AS mean_control,
    mean_b AS mean_test, statistic, p_value
FROM ({t_tests_sql("samples", "experiment_id, day")}) WHERE test = 'welch'"""

EXPERIMENT_VARIANCE_REDUCTION = f"""{_UNITS_CTE},
earlier AS (
    SELECT experiment_id, user_id, {LIKE_VIEW_COUNTS}, {CTR} AS known
    FROM experiments JOIN feed_actions ON time::DATE < start_date GROUP BY 1, 2),
pairs AS (
    SELECT experiment_id, side, ctr AS y, avg(known) OVER own AS mean_x,
        coalesce(known, mean_x) AS x, min(known) OVER own < max(known) OVER own AS varies
    FROM (FROM units WHERE views > 0) LEFT JOIN earlier USING (experiment_id, user_id)
    WINDOW own AS (PARTITION BY experiment_id)),
adjusted AS (
    SELECT *, if(varies, covar_samp(x, y) OVER own / var_samp(x) OVER own, 0) AS theta,
        if(theta = 0, y, y - theta * (x - mean_x)) AS value
    FROM experiments LEFT JOIN pairs USING (experiment_id)
    WINDOW own AS (PARTITION BY experiment_id))
SELECT experiment_id, n_a AS n_control, n_b AS n_test, theta, variance_ratio,
    mean_b - mean_a AS effect, statistic, p_value
FROM ({t_tests_sql("adjusted", "experiment_id")})
JOIN (
    SELECT experiment_id, min(theta) AS theta,
        var_samp(value) / nullif(var_samp(y), 0) AS variance_ratio
    FROM adjusted GROUP BY 1) USING (experiment_id)
WHERE test = 'welch'"""
