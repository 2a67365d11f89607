"""Alert cooldown: after a check fires, its further alerts are suppressed for three hours.

The cooldown is measured from the start of the bucket that fired. Suppressed alerts don't extend it.
Histories are partitioned by check and week, and only a small summary of each week is processed
sequentially per check, so one noisy check does not cause a straggler task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tallywick.execution import materialize, repartition_across_cores
from tallywick.functions.clock import (
    BUCKET,
    BUCKET_INTERVAL,
    hours_between,
    interval_literal,
    time_literal,
)
from tallywick.functions.columns import named
from tallywick.operators.reshape import join_group_summary, union_all

CHECK_KEYS = ("slice", "group_level", "metric")
COOLDOWN = timedelta(hours=3)

_WEEK = "trunc(date(time), 'week')"
_BY_CHECK = f"PARTITION BY {', '.join(CHECK_KEYS)}"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def min_alert_interval(cooldown: timedelta = COOLDOWN) -> timedelta:
    """Return the minimum time between two alerting buckets, given each is evaluated at its end."""
    if cooldown <= BUCKET:
        raise ValueError("A cooldown must be longer than one bucket.")
    return cooldown - BUCKET


def get_check_states(
    log: DataFrame, now: datetime, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Return each check's run and alert counts before ``now``, last alert and ``in_cooldown``."""
    return (
        log.filter(f"time < {time_literal(now)}")
        .groupBy(*CHECK_KEYS, "time")
        .agg(*named(fired="bool_or(is_alert = 1)"))
        .groupBy(*CHECK_KEYS)
        .agg(
            *named(
                checks="count(*)",
                alerts="count_if(fired)",
                last_alert_time="max(IF(fired, time, NULL))",
            )
        )
        .withColumn("hours_since", hours_between("last_alert_time", time_literal(now)))
        .selectExpr("*", f"int({_in_cooldown_sql(cooldown)}) AS in_cooldown")
    )


def suppress_in_cooldown(
    checks: DataFrame, log: DataFrame, now: datetime, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Add ``is_alert``, set for a ``breach`` unless ``log`` puts its check in cooldown at ``now``."""
    recent_alerts = log.filter(
        f"is_alert = 1 AND time > {time_literal(now - cooldown)}"
    )
    active_cooldowns = recent_alerts.groupBy(*CHECK_KEYS).agg(
        *named(fired_at="min(time)")
    )
    joined = checks.join(active_cooldowns, list(CHECK_KEYS), "left")
    return joined.selectExpr(
        *checks.columns, "IF(fired_at < time, 0, breach) AS is_alert"
    )


def check_against_log(
    candidates: DataFrame, log: DataFrame, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Return each distinct candidate's latest prior alert in ``log`` and whether it may fire.

    Candidates are evaluated independently. The as-of lookup uses a union and window functions
    instead of joining each candidate to every prior alert.
    """
    candidate_events = candidates.selectExpr(
        *CHECK_KEYS, "time", "true AS is_candidate"
    )
    alert_events = log.filter("is_alert = 1").selectExpr(
        *CHECK_KEYS, "time", "time AS fired_at"
    )
    events = union_all([candidate_events, alert_events]).selectExpr(
        "*", f"{_WEEK} AS week"
    )
    last_alert_before_week = (
        f"max(fired_at) OVER ({_BY_CHECK} ORDER BY week {_PRECEDING_ROWS_FRAME})"
    )
    last_alert_in_week = (
        f"max(fired_at) OVER ({_BY_CHECK}, week ORDER BY time {_PRECEDING_ROWS_FRAME})"
    )
    carried_alerts = (
        events.groupBy(*CHECK_KEYS, "week")
        .agg(*named(fired_at="max(fired_at)"))
        .selectExpr(*CHECK_KEYS, "week", f"{last_alert_before_week} AS fired_at")
    )
    timeline = events.groupBy(*CHECK_KEYS, "week", "time").agg(
        *named(is_candidate="bool_or(is_candidate)", fired_at="max(fired_at)")
    )
    # Rows carried forward from prior weeks have a null time, so they sort first within the week.
    return (
        union_all([timeline, carried_alerts])
        .selectExpr(
            "time",
            *CHECK_KEYS,
            "is_candidate",
            f"{last_alert_in_week} AS last_alert_time",
        )
        .filter("is_candidate")
        .drop("is_candidate")
        .withColumn(
            "hours_since", hours_between("last_alert_time", f"time + {BUCKET_INTERVAL}")
        )
        .selectExpr("*", f"int(NOT {_in_cooldown_sql(cooldown)}) AS is_alert")
    )


def last_firings(alerts: DataFrame) -> DataFrame:
    """Return the latest ``time`` per check among fired ``alerts``."""
    return alerts.groupBy(*CHECK_KEYS).agg(*named(time="max(time)"))


def replay_alerts(
    candidates: DataFrame,
    cooldown: timedelta = COOLDOWN,
    earlier_alerts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``is_alert`` and ``last_alert_time`` for a full history of distinct candidates.

    Each decision depends on the previous ones, but a week's outcome is determined by which of its
    first few candidates fires first. So all weeks compute in parallel the last alert for each
    possible first alert, a fold over these transitions finds the alert carried into each week, and
    then all weeks are resolved in parallel.

    ``earlier_alerts`` are alerts fired before this history; they provide the initial state.
    """
    min_interval = min_alert_interval(cooldown)
    weeks = candidates.groupBy(*CHECK_KEYS, *named(week=_WEEK)).agg(
        *named(times="sort_array(collect_set(time))")
    )
    if earlier_alerts is None:
        weeks = weeks.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS fired_before")
    else:
        last_alerts = last_firings(earlier_alerts).withColumnRenamed(
            "time", "fired_before"
        )
        weeks = weeks.join(last_alerts, list(CHECK_KEYS), "left")
    weeks = repartition_across_cores(weeks, *CHECK_KEYS, "week")
    carried_alerts = _carry_forward_last_alerts(
        _compute_weekly_transitions(weeks, min_interval), min_interval
    )
    alert_times = f"""aggregate(times, array(coalesce(carried, fired_before)), (fired, t) ->
        IF(t < element_at(fired, -1) + {interval_literal(min_interval)}, fired, array_append(fired, t)))"""
    # A plain explode would add a filter to one use of ``weeks``, causing it to be computed twice.
    return (
        join_group_summary(weeks, carried_alerts, [*CHECK_KEYS, "week"], "left")
        .selectExpr(*CHECK_KEYS, "times", f"{alert_times} AS firings")
        .selectExpr(*CHECK_KEYS, "firings", "explode_outer(times) AS time")
        .selectExpr(
            "time",
            *CHECK_KEYS,
            "int(array_contains(firings, time) IS TRUE) AS is_alert",
            "array_max(filter(firings, t -> t < time)) AS last_alert_time",
        )
    )


def suppress_repeats(
    checks: DataFrame,
    earlier_alerts: DataFrame | None = None,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Add ``is_alert`` to checks spanning multiple buckets by replaying breaches in time order.

    ``earlier_alerts`` are alerts that precede all of ``checks`` and may still be in cooldown.
    """
    decisions = replay_alerts(
        checks.filter("breach = 1"), cooldown, earlier_alerts
    ).drop("last_alert_time")
    return checks.join(decisions, ["time", *CHECK_KEYS], "left").fillna(0, ["is_alert"])


def suppress_backfilled_alerts(
    checks: DataFrame, log: DataFrame, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Add ``is_alert`` to checks that backfill gaps in ``log``, treating logged alerts as final.

    A breach suppressed by a logged alert cannot suppress others, so only the rest are replayed.
    """
    unsuppressed = check_against_log(checks.filter("breach = 1"), log, cooldown).filter(
        "is_alert = 1"
    )
    decisions = replay_alerts(materialize(unsuppressed), cooldown).drop(
        "last_alert_time"
    )
    return checks.join(decisions, ["time", *CHECK_KEYS], "left").fillna(0, ["is_alert"])


def _compute_weekly_transitions(weeks: DataFrame, min_interval: timedelta) -> DataFrame:
    """Map each candidate that could be its week's first alert to the resulting last alert."""
    interval_sql = interval_literal(min_interval)
    # For each candidate, binary search for the last candidate it would suppress by firing.
    search_steps = (
        "transform(sequence(int(log2(size(times))), 0), power -> shiftleft(1, power))"
    )
    successors = f"""transform(times, (t, i) -> 1 + aggregate({search_steps}, i, (last, step) ->
        IF(get(times, last + step) < t + {interval_sql}, last + step, last)))"""
    iterations = (
        f"sequence(0, least(size(times), {timedelta(weeks=1) // min_interval}))"
    )
    last_alert_index = f"""aggregate({iterations}, opener,
        (fired, jump) -> IF(successors[fired] < size(times), successors[fired], fired))"""
    transitions = f"""transform(sequence(0, least(successors[0], size(times) - 1)),
        opener -> struct(times[opener] AS first_fired, times[{last_alert_index}] AS last_fired))"""
    unsuppressed_times = (
        f"filter(times, t -> (t < fired_before + {interval_sql}) IS NOT TRUE)"
    )
    return (
        weeks.selectExpr(*CHECK_KEYS, "week", f"{unsuppressed_times} AS times")
        .filter("size(times) > 0")
        .selectExpr("*", f"{successors} AS successors")
        .selectExpr(*CHECK_KEYS, "week", f"{transitions} AS courses")
    )


def _carry_forward_last_alerts(
    transitions: DataFrame, min_interval: timedelta
) -> DataFrame:
    """Find each check's last alert before each week by folding over its weekly transitions."""
    last_alert = "element_at(fired, -1)"
    can_fire = f"(course.first_fired < {last_alert} + {interval_literal(min_interval)}) IS NOT TRUE"
    next_transition = f"get(filter(summary.courses, course -> {can_fire}), 0)"
    carried_alerts = f"""aggregate(summaries, array(CAST(NULL AS TIMESTAMP_NTZ)),
        (fired, summary) -> array_append(fired, coalesce({next_transition}.last_fired, {last_alert})))"""
    return (
        transitions.groupBy(*CHECK_KEYS)
        .agg(*named(summaries="sort_array(collect_list(struct(week, courses)))"))
        .selectExpr(
            *CHECK_KEYS,
            f"inline(arrays_zip(summaries.week, {carried_alerts})) AS (week, carried)",
        )
    )


def _in_cooldown_sql(cooldown: timedelta) -> str:
    return f"((hours_since < {cooldown / timedelta(hours=1)}D) IS TRUE)"
