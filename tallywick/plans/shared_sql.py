"""DuckDB SQL fragments and builders shared by the ``*_sql`` modules."""

CTR = "likes / nullif(views, 0)"
LIKE_VIEW_COUNTS = "count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views"
BUCKET = "time_bucket(INTERVAL 15 MINUTE, time)"

LAST_WEEK_FILTER = "time::DATE BETWEEN '2022-06-28' AND '2022-07-04'"
LAST_MONTH_FILTER = "time::DATE BETWEEN '2022-06-05' AND '2022-07-04'"
EXPERIMENT_WEEK_FILTER = "time::DATE BETWEEN '2022-06-13' AND '2022-06-19'"
NOW = "TIMESTAMP '2022-07-05 18:07:00'"
CLOSED_BUCKETS_FILTER = "time >= '2022-06-20' AND time < '2022-07-05 18:00:00'"

EVENTS = f"""(
    SELECT *, time::DATE AS day, {BUCKET} AS ts, source_table = 'feed_actions' AS in_feed FROM (
        SELECT *, 'feed_actions' AS source_table FROM feed_actions
        UNION ALL BY NAME SELECT *, 'message_actions' AS source_table FROM message_actions))"""

ACTION_COUNTS = f"""(
    SELECT day, if(in_feed, action, 'message') AS action, user_id, count(*) AS actions
    FROM {EVENTS} WHERE action IS NOT NULL OR NOT in_feed GROUP BY 1, 2, 3)"""

UNNEST_DIMENSIONS = """unnest(['gender', 'age', 'os']) AS dimension,
    unnest([gender::VARCHAR, age::VARCHAR, os]) AS dimension_value"""

# The five prime constants of the XXH64 hash algorithm.
_XXH64_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)


def with_hash_bucket(table: str, num_buckets: int = 50) -> str:
    """Build SQL that adds ``bucket`` to ``table``, hashing ``user_id`` with XXH64 in plain SQL."""
    p1, p2, p3, p4, p5, modulus = (
        f"{number}::UHUGEINT" for number in (*_XXH64_PRIMES, 2**64)
    )
    steps = [
        f"h * {p2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {p1} % {modulus}, {p5} + 8::UHUGEINT)",
        "(h << 27) | (h >> 37)",
        f"h * {p1} + {p4}",
        f"xor(h, h >> 33) * {p2}",
        f"xor(h, h >> 29) * {p3}",
        "xor(h, h >> 32)",
    ]
    sql = f"SELECT *, ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT AS h FROM {table}"
    for step in steps:
        sql = f"SELECT * REPLACE (({step}) % {modulus} AS h) FROM ({sql})"
    return f"SELECT * EXCLUDE (h), (h % {num_buckets}::UHUGEINT)::INT AS bucket FROM ({sql})"


def two_sided_p_value_sql(statistic: str, dof: str | None = None) -> str:
    """Build a SQL expression for the two-sided p-value of ``statistic``.

    Uses Student's t-distribution if ``dof`` (degrees of freedom) is given, otherwise the normal
    distribution. Evaluates Craig's integral with the trapezoidal rule on a logarithmic scale.
    """
    scaled_square = f"pow({statistic}, 2) * (1 + exp(-i / 4))"
    kernel = (
        f"exp(-{scaled_square} / 2)"
        if dof is None
        else f"pow(1 + {scaled_square} / {dof}, -{dof} / 2)"
    )
    return f"list_sum([{kernel} / cosh(i / 8) FOR i IN range(-280, 281)]) / 8 / pi()"


def t_tests_sql(samples: str, keys: str) -> str:
    """Build SQL for Welch's and Student's t-tests per group.

    ``samples`` must have one row per observation, with ``side`` and ``value`` columns.
    """
    sample_aggs = ", ".join(f"""count(value) FILTER (side = '{side}') AS n_{side},
        avg(value) FILTER (side = '{side}') AS mean_{side},
        var_samp(value) FILTER (side = '{side}') AS var_{side}""" for side in "ab")
    return f"""
    SELECT *, {two_sided_p_value_sql("statistic", "df")} AS p_value FROM (
        SELECT *,
            CASE WHEN var_a + var_b > 0 THEN (mean_a - mean_b) / sqrt(CASE test
                WHEN 'welch' THEN var_a / n_a + var_b / n_b
                ELSE ((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b)
            END) END AS statistic,
            CASE WHEN var_a + var_b > 0 THEN CASE test
                WHEN 'welch' THEN pow(var_a / n_a + var_b / n_b, 2)
                    / (pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1))
                ELSE n_a + n_b - 2
            END END AS df
        FROM (SELECT {keys}, {sample_aggs} FROM {samples} GROUP BY ALL),
            (VALUES ('welch'), ('student')) AS tests(test))"""


def mann_whitney_sql(samples: str, keys: str) -> str:
    """Build SQL for the Mann-Whitney U test per group of ``samples``, using pooled midranks."""
    return f"""
    SELECT {keys}, n_a, n_b, statistic, {two_sided_p_value_sql("z")} AS p_value FROM (
        SELECT *, n_a + n_b AS n,
            CASE WHEN defined THEN rank_sum - n_a * (n_a + 1) / 2 END AS statistic,
            CASE WHEN defined THEN greatest(abs(statistic - n_a * n_b / 2) - 0.5, 0)
                / sqrt(n_a * n_b / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
        FROM (
            SELECT {keys},
                count(value) FILTER (side = 'a') AS n_a, count(value) FILTER (side = 'b') AS n_b,
                sum(midrank) FILTER (side = 'a' AND value IS NOT NULL) AS rank_sum,
                sum(tied * tied - 1) FILTER (value IS NOT NULL) AS ties,
                n_a > 1 AND n_b > 1 AND min(value) < max(value) AS defined
            FROM (
                SELECT *, count(*) OVER (PARTITION BY {keys}, value) AS tied,
                    rank() OVER (PARTITION BY {keys} ORDER BY value) + (tied - 1) / 2 AS midrank
                FROM {samples})
            GROUP BY {keys}))"""


def levene_sql(samples: str, keys: str) -> str:
    """Build SQL for the median-centred Levene (Brown-Forsythe) test per group of ``samples``."""
    median_expr = f"median(value) OVER (PARTITION BY {keys}, side)"
    abs_deviations = f"(SELECT * REPLACE (round(abs(value - {median_expr}), 12) AS value) FROM {samples})"
    return f"""
    SELECT {keys}, n_a, n_b, statistic * statistic AS statistic, p_value
    FROM ({t_tests_sql(abs_deviations, keys)}) WHERE test = 'student'"""


def bucket_table_sql(units: str, keys: str) -> str:
    """Build SQL for the user count, pooled CTR and p90 user CTR per hash bucket of ``units``."""
    return f"""
    SELECT {keys}, bucket, count(*) AS users, sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
        list(ctr ORDER BY ctr)[count(ctr) * 9 // 10 + 1] AS ctr9
    FROM ({with_hash_bucket(units)}) GROUP BY ALL"""


def user_metrics_sql(units: str, keys: str) -> str:
    """Build SQL for raw CTR, smoothed CTR and linearized likes per unit, in long format."""
    return f"""
    SELECT *, unnest(['ctr', 'smoothed_ctr', 'lin_likes']) AS metric,
        unnest([ctr, (likes + 5 * g) / nullif(views + 5 * g, 0),
            if(user_id IS NULL, NULL, likes - c * views)]) AS value
    FROM (
        SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS g,
            sum(likes) FILTER (side = 'a') OVER pair
                / nullif(sum(views) FILTER (side = 'a') OVER pair, 0) AS c
        FROM {units} WINDOW own AS (PARTITION BY {keys}, side), pair AS (PARTITION BY {keys}))"""


def histogram_sql(
    samples: str, chart_keys: str, num_bins: int, count_alias: str
) -> str:
    """Build SQL for per-arm histograms of ``samples``, with equal-width bins shared per chart."""
    return f"""
    SELECT {chart_keys}, exp_group, bin, low + (high - low) * bin / {num_bins} AS lo,
        low + (high - low) * (bin + 1) / {num_bins} AS hi, count(*) AS {count_alias}
    FROM (
        SELECT *, min(value) OVER chart AS low, max(value) OVER chart AS high,
            if(low = high, 0,
                least(floor({num_bins} * (value - low) / (high - low) + 1e-9), {num_bins - 1}))::INT AS bin
        FROM {samples} WHERE value IS NOT NULL WINDOW chart AS (PARTITION BY {chart_keys}))
    GROUP BY ALL"""


def box_summary(samples: str, count_alias: str) -> str:
    """Build SQL for per-arm box plot statistics: count, quartiles, whiskers and outlier count."""
    return f"""
    SELECT exp_group, count(*) AS {count_alias}, q1, median, q3,
        min(value) FILTER (NOT outlier) AS whisker_lo,
        max(value) FILTER (NOT outlier) AS whisker_hi, count(*) FILTER (outlier) AS outliers
    FROM (
        SELECT *, quantile_cont(value, 0.25) OVER arm AS q1, median(value) OVER arm AS median,
            quantile_cont(value, 0.75) OVER arm AS q3,
            value < q1 - 1.5 * (q3 - q1) - 1e-9 OR value > q3 + 1.5 * (q3 - q1) + 1e-9 AS outlier
        FROM {samples} WHERE value IS NOT NULL WINDOW arm AS (PARTITION BY exp_group))
    GROUP BY ALL"""


def add_breach_flags(comparisons_sql: str) -> str:
    """Build SQL that adds the relative diff from each baseline and the day/week ``breach`` flag."""
    diff_exprs = ", ".join(f"""CASE WHEN day_0_value + day_{lag}_value IS NOT NULL
            THEN 1 - least(day_0_value, day_{lag}_value)
                / nullif(greatest(day_0_value, day_{lag}_value), 0)
        END AS day_{lag}_diff""" for lag in (1, 7))
    return f"""
    SELECT *, {diff_exprs},
        coalesce(day_1_diff >= 0.5 AND day_7_diff >= 0.5 AND day_0_value NOT BETWEEN
            least(day_1_value, day_7_value) AND greatest(day_1_value, day_7_value), false)::INT
            AS breach
    FROM ({comparisons_sql})"""


def firings(candidates: str) -> str:
    """Build SQL that selects the alerts in ``candidates`` not suppressed by the cooldown.

    A recursive CTE advances from each fired alert to the first candidate after its cooldown.
    """
    return f"""
    WITH RECURSIVE fired AS (
        SELECT min(time) AS time, slice, group_level, metric FROM {candidates} GROUP BY 2, 3, 4
        UNION ALL
        SELECT min(c.time), slice, group_level, metric
        FROM fired JOIN {candidates} AS c USING (slice, group_level, metric)
        WHERE c.time >= fired.time + INTERVAL 165 MINUTE GROUP BY 2, 3, 4)
    SELECT * FROM fired"""
