"""DuckDB reference SQL for the individual experiment analysis steps."""

from tallywick.plans import shared_sql
from tallywick.plans.shared_sql import (
    LIKE_VIEW_COUNTS,
    CTR,
    EXPERIMENT_WEEK_FILTER,
    box_summary,
    histogram_sql,
)
from tallywick.plans.studies_sql import (
    EXPERIMENT_USER_CTR,
    GROUP_PAIR_KEYS,
    build_arm_pair_ctes,
)

_ARM_PAIRS_CTE = f"""{build_arm_pair_ctes("(0, 3), (1, 2)")}, rates AS (FROM metrics WHERE metric = 'ctr')"""


def _t_test_sql(test_type: str, metric: str) -> str:
    return f"""{_ARM_PAIRS_CTE}
    SELECT {GROUP_PAIR_KEYS}, n_a, n_b, statistic, df, p_value
    FROM ({shared_sql.t_tests_sql("metrics", f"{GROUP_PAIR_KEYS}, metric")})
    WHERE test = '{test_type}' AND metric = '{metric}'"""


ARM_TRAFFIC = f"""
SELECT time::DATE AS day, exp_group, count(DISTINCT user_id) AS users, count(*) AS row_count
FROM feed_actions WHERE {EXPERIMENT_WEEK_FILTER} AND exp_group IS NOT NULL GROUP BY ALL"""

TESTED_ARMS_BY_OS = f"""
SELECT exp_group, os, count(DISTINCT user_id) AS users FROM feed_actions
WHERE {EXPERIMENT_WEEK_FILTER} AND exp_group IN (1, 2) AND os IN ('iOS', 'Android') GROUP BY ALL"""

AA_USER_METRICS = f"""
SELECT exp_group, user_id, {LIKE_VIEW_COUNTS}, {CTR} AS ctr FROM feed_actions
WHERE time::DATE BETWEEN '2022-06-06' AND '2022-06-12' AND exp_group IN (2, 3) GROUP BY 1, 2"""

ARM_SUMMARY = f"""
SELECT exp_group, count(*) AS users, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
    avg(ctr) AS mean_ctr, sum(likes) / nullif(sum(views), 0) AS global_ctr
FROM ({EXPERIMENT_USER_CTR}) GROUP BY exp_group"""

USER_CTR_LIFT = f"""
SELECT exp_group, user_id, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS global_ctr,
    ctr / nullif(global_ctr, 0) AS lift
FROM ({EXPERIMENT_USER_CTR}) WINDOW arm AS (PARTITION BY exp_group)"""

VIEWS_BOX_SUMMARY = box_summary(
    f"(SELECT *, views AS value FROM ({EXPERIMENT_USER_CTR}))", "count"
)

WELCH_TESTS = _t_test_sql("welch", "ctr")

STUDENT_TESTS = _t_test_sql("student", "ctr")

SMOOTHED_TESTS = _t_test_sql("welch", "smoothed_ctr")

MANN_WHITNEY_TESTS = _ARM_PAIRS_CTE + shared_sql.mann_whitney_sql(
    "rates", GROUP_PAIR_KEYS
)

LEVENE_TESTS = _ARM_PAIRS_CTE + shared_sql.levene_sql("rates", GROUP_PAIR_KEYS)

BUCKET_TESTS = f"""{_ARM_PAIRS_CTE}
SELECT {GROUP_PAIR_KEYS}, 'bucket_ctr' AS metric, test, n_a, n_b, statistic, p_value
FROM ({shared_sql.t_tests_sql("buckets", GROUP_PAIR_KEYS)}) WHERE test = 'student'
UNION ALL
SELECT {GROUP_PAIR_KEYS}, 'bucket_ctr', 'mann_whitney', n_a, n_b, statistic, p_value
FROM ({shared_sql.mann_whitney_sql("buckets", GROUP_PAIR_KEYS)})"""

BUCKET_HISTOGRAMS = _ARM_PAIRS_CTE + histogram_sql(
    "buckets", GROUP_PAIR_KEYS, 20, "count"
)
