"""DuckDB reference SQL for the expected results of the experiment query plans."""

from tallywick.plans.shared_sql import (
    LIKE_VIEW_COUNTS,
    CTR,
    UNNEST_DIMENSIONS,
    EXPERIMENT_WEEK_FILTER,
    box_summary,
    bucket_table_sql,
    histogram_sql,
    mann_whitney_sql,
    levene_sql,
    t_tests_sql,
    user_metrics_sql,
)

EXPERIMENT_USER_CTR = f"""
SELECT exp_group, user_id, {LIKE_VIEW_COUNTS}, {CTR} AS ctr
FROM feed_actions WHERE {EXPERIMENT_WEEK_FILTER} AND exp_group IS NOT NULL GROUP BY exp_group, user_id"""

GROUP_PAIR_KEYS = "control_group, test_group"
_ARM_PAIR_KEYS = "arm_a, arm_b, metric"
_RESULT_COLUMNS = "n_a, n_b, statistic, p_value"


def build_arm_pair_ctes(arm_pairs: str = "(1, 2)") -> str:
    """Build the ``units``, ``sides``, ``metrics`` and ``buckets`` CTEs for ``arm_pairs``."""
    return f"""
    WITH units AS ({EXPERIMENT_USER_CTR}),
    sides AS (
        SELECT * FROM (
            SELECT *, unnest(['a', 'b']) AS side, unnest([{GROUP_PAIR_KEYS}]) AS exp_group
            FROM (VALUES {arm_pairs}) AS pairs({GROUP_PAIR_KEYS}))
        LEFT JOIN units USING (exp_group)),
    metrics AS ({user_metrics_sql("sides", GROUP_PAIR_KEYS)}),
    buckets AS (
        SELECT {GROUP_PAIR_KEYS}, side, exp_group, 'buckets' AS metric, bucket_ctr AS value
        FROM ({bucket_table_sql("sides", f"{GROUP_PAIR_KEYS}, side, exp_group")}))
    """


_ARM_PAIR_CTES = f"""
WITH units AS ({EXPERIMENT_USER_CTR}),
arms AS (SELECT DISTINCT exp_group FROM units),
samples AS (
    SELECT a.exp_group AS arm_a, b.exp_group AS arm_b,
        if(units.exp_group = a.exp_group, 'a', 'b') AS side,
        unnest(['likes', 'views', 'ctr']) AS metric, unnest([likes, views, ctr]) AS value
    FROM arms AS a JOIN arms AS b ON a.exp_group < b.exp_group
    JOIN units ON units.exp_group IN (a.exp_group, b.exp_group))
"""

AB_TEST_JOB = f"""{build_arm_pair_ctes()}
SELECT * FROM (
    SELECT test || '_' || replace(metric, 'smoothed_ctr', 'smoothed') AS test, {_RESULT_COLUMNS}
    FROM ({t_tests_sql("(FROM metrics UNION ALL BY NAME FROM buckets)", "metric")})
    UNION ALL SELECT 'mann_whitney_' || metric, {_RESULT_COLUMNS}
    FROM ({mann_whitney_sql("(FROM metrics UNION ALL BY NAME FROM buckets)", "metric")})
    UNION ALL SELECT 'levene_' || metric, {_RESULT_COLUMNS} FROM ({levene_sql("metrics", "metric")}))
WHERE test IN ('welch_ctr', 'levene_ctr', 'mann_whitney_ctr', 'welch_smoothed',
    'mann_whitney_buckets', 'student_buckets')"""

LINEARIZED_TEST_JOB = f"""{build_arm_pair_ctes("(0, 3), (1, 2)")}
SELECT {GROUP_PAIR_KEYS}, metric, n_a AS n_control, n_b AS n_test, statistic, df, p_value
FROM ({t_tests_sql("metrics", f"{GROUP_PAIR_KEYS}, metric")}) WHERE test = 'welch' AND metric != 'smoothed_ctr'"""

SMOOTHED_USER_CTR = f"""
SELECT exp_group, user_id, likes, views,
    sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS global_ctr,
    (likes + 5 * global_ctr) / nullif(views + 5 * global_ctr, 0) AS smoothed_ctr,
    (likes + 5 * global_ctr) / (views + 5) AS standard_ctr
FROM ({EXPERIMENT_USER_CTR}) WINDOW arm AS (PARTITION BY exp_group)"""

LINEARIZED_USER_LIKES = f"""
WITH units AS ({EXPERIMENT_USER_CTR}),
rates AS (SELECT exp_group AS arm, sum(likes) / nullif(sum(views), 0) AS g FROM units GROUP BY 1)
SELECT exp_group, user_id, likes, views,
    likes - (SELECT g FROM rates WHERE arm = 0) * views AS lin_likes_0,
    likes - (SELECT g FROM rates WHERE arm = 1) * views AS lin_likes_1
FROM units"""

SORTED_METRIC_VALUES = f"""
SELECT exp_group, metric, list(value ORDER BY value) AS sorted FROM (
    SELECT *, unnest(['ctr', 'lin_likes']) AS metric, unnest([{CTR}, lin_likes_1]) AS value
    FROM ({LINEARIZED_USER_LIKES}))
WHERE value IS NOT NULL GROUP BY ALL"""

CTR_HASH_BUCKETS = f"""
WITH units AS (SELECT * FROM ({EXPERIMENT_USER_CTR}) WHERE exp_group IN (1, 2))
{bucket_table_sql("units", "exp_group")}"""

EXPERIMENT_HISTOGRAMS = build_arm_pair_ctes() + histogram_sql(
    "metrics", "metric", 50, "users"
)

CTR_BOX_SUMMARY = box_summary(
    f"(SELECT *, ctr AS value FROM ({EXPERIMENT_USER_CTR}))", "users"
)

PAIRWISE_T_TESTS = f"""{_ARM_PAIR_CTES}
SELECT {_ARM_PAIR_KEYS}, test, n_a, n_b, statistic, df, p_value FROM ({t_tests_sql("samples", _ARM_PAIR_KEYS)})"""

PAIRWISE_RANK_TESTS = _ARM_PAIR_CTES + mann_whitney_sql("samples", _ARM_PAIR_KEYS)

PAIRWISE_VARIANCE_TESTS = _ARM_PAIR_CTES + levene_sql("samples", _ARM_PAIR_KEYS)

SMOOTHING_STRENGTH_SWEEP = f"""{build_arm_pair_ctes()},
samples AS (
    SELECT formula, alpha, side,
        (likes + alpha * g) / nullif(views + alpha * if(formula = 'default', g, 1), 0) AS value
    FROM metrics, unnest(['default', 'standard']) AS formulas(formula),
        unnest([0, 1, 5, 10, 50, 100]) AS strengths(alpha)
    WHERE metric = 'ctr')
SELECT formula, alpha, n_a, n_b, mean_a, mean_b, statistic, p_value
FROM ({t_tests_sql("samples", "formula, alpha")}) WHERE test = 'welch'"""

EXPERIMENT_SEGMENT_TESTS = f"""
WITH samples AS (
    SELECT dimension, dimension_value, if(exp_group = 1, 'a', 'b') AS side, {LIKE_VIEW_COUNTS}, {CTR} AS value
    FROM (SELECT *, {UNNEST_DIMENSIONS} FROM feed_actions WHERE {EXPERIMENT_WEEK_FILTER} AND exp_group IN (1, 2))
    WHERE dimension_value IS NOT NULL
    GROUP BY dimension, dimension_value, exp_group, user_id HAVING views > 0)
SELECT dimension, dimension_value, n_a, n_b, mean_a, mean_b, statistic, p_value
FROM ({t_tests_sql("samples", "dimension, dimension_value")}) WHERE test = 'welch'"""
