"""Daily user activity and its rollup by gender, age and os.

The six measures are feed views and likes, plus message counts and distinct partner counts in
each direction. Attributes are recorded on each event and can change within a day, so a
user-day has one row per attribute combination in each log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer

from tallywick.execution import expected_rows, repartition_by_row_count
from tallywick.functions.columns import named, sum_columns
from tallywick.operators.events import (
    USER_ATTRIBUTES,
    LIKE_COUNT_SQL,
    VIEW_COUNT_SQL,
    explode_message_directions,
    union_logs,
    with_day,
)
from tallywick.operators.reshape import union_all

USER_DAY_KEYS = ("event_date", "user_id")
CONTACT_KEYS = (*USER_DAY_KEYS, "outgoing", "partner_id")
FEED_MEASURES = ("views", "likes")
MESSAGE_MEASURES = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)
MEASURES = FEED_MEASURES + MESSAGE_MEASURES

# Defaults the daily load writes when an attribute is missing from both logs.
_UNKNOWN_DEFAULTS = {"gender": "0", "age": "0", "os": "''"}

_OVER_USER_DAY = f"OVER (PARTITION BY {', '.join(USER_DAY_KEYS)})"
_SIDE_FILTERS = {"f": "in_feed", "m": "NOT in_feed"}
_BATCH_ROWS = 128


def feed_activity(feed: DataFrame) -> DataFrame:
    """Count views and likes per day, user and attribute combination."""
    grouped = with_day(feed, "event_date").groupBy(*USER_DAY_KEYS, *USER_ATTRIBUTES)
    return grouped.agg(*named(views=VIEW_COUNT_SQL, likes=LIKE_COUNT_SQL))


def message_activity(messages: DataFrame) -> DataFrame:
    """Compute the four message measures per day, sender and attribute combination.

    A user's received totals are repeated on each of their rows. Receive-only users get a single
    row with the default attribute values.
    """
    attribute_exprs = (
        f"IF(outgoing, {name}, {_UNKNOWN_DEFAULTS[name]}) AS {name}"
        for name in USER_ATTRIBUTES
    )
    return _aggregate_message_measures(messages).selectExpr(
        *USER_DAY_KEYS, *attribute_exprs, *MESSAGE_MEASURES
    )


def daily_activity(
    feed: DataFrame, messages: DataFrame, keep_nulls: bool = False
) -> DataFrame:
    """Full outer join feed and message activity on user-day.

    Each attribute is coalesced from the feed, the messenger and then the default. ``keep_nulls``
    skips the default, so a missing gender stays distinct from a real gender 0. A user with several
    combinations in both logs gets their cross product; :func:`attribute_conflicts` measures the
    resulting overcount.

    An automated account can have thousands of combinations in each log. To handle this skew, rows
    are salted into batches, and each pair of feed and message batches is joined independently.
    """
    batch_count_exprs = {
        f"{side}_lots": f"1 + count_if({side_filter}) {_OVER_USER_DAY} DIV {_BATCH_ROWS}"
        for side, side_filter in _SIDE_FILTERS.items()
    }
    activity_df = _union_activity(feed, messages).select(
        "*", *named(**batch_count_exprs)
    )
    for side, side_filter in _SIDE_FILTERS.items():
        salt = f"array(pmod(xxhash64({', '.join(USER_ATTRIBUTES)}), {side}_lots))"
        batch_expr = f"explode(IF({side_filter}, {salt}, sequence(0L, {side}_lots - 1))) AS {side}_lot"
        activity_df = activity_df.selectExpr("*", batch_expr)
    row_struct = f"struct({', '.join(USER_ATTRIBUTES + MEASURES)})"
    salted_keys = (*USER_DAY_KEYS, "f_lot", "m_lot")
    collect_exprs = {
        side: f"collect_list(IF({side_filter}, {row_struct}, NULL))"
        for side, side_filter in _SIDE_FILTERS.items()
    }
    joined_df = (
        activity_df.repartition(*salted_keys)
        .groupBy(*salted_keys)
        .agg(*named(**collect_exprs))
    )
    for side in _SIDE_FILTERS:
        joined_df = joined_df.withColumn(side, explode_outer(side))
    defaults = _unknown_values(keep_nulls)
    return joined_df.selectExpr(
        *USER_DAY_KEYS,
        *(
            f"coalesce(f.{name}, m.{name}, {defaults[name]}) AS {name}"
            for name in USER_ATTRIBUTES
        ),
        *(f"coalesce(f.{measure}, 0) AS {measure}" for measure in FEED_MEASURES),
        *(f"coalesce(m.{measure}, 0) AS {measure}" for measure in MESSAGE_MEASURES),
    )


def activity_rollup(
    feed: DataFrame, messages: DataFrame, keep_nulls: bool = False
) -> DataFrame:
    """Sum the :func:`daily_activity` measures per day by gender, by age and by os.

    The cross product is never built, since an automated account can have thousands of combinations
    in each log. Instead, each row contributes the total of the joined rows it would produce: a feed
    row with a non-null attribute is credited with all of the user's message measures, and feed rows
    with a null attribute are credited to each of the user's message rows.
    """
    total_exprs = {
        "feed_rows": "count_if(in_feed)",
        "message_rows": "count_if(NOT in_feed)",
    }
    total_exprs |= {f"all_{measure}": f"sum({measure})" for measure in MESSAGE_MEASURES}
    for name in USER_ATTRIBUTES:
        total_exprs[f"no_{name}_rows"] = f"count_if(in_feed AND {name} IS NULL)"
        total_exprs |= {
            f"no_{name}_{m}": f"sum(IF({name} IS NULL, {m}, 0))" for m in FEED_MEASURES
        }
    activity_df = _union_activity(feed, messages).selectExpr(
        "*",
        *(
            f"coalesce({sql} {_OVER_USER_DAY}, 0) AS {name}"
            for name, sql in total_exprs.items()
        ),
    )
    defaults = _unknown_values(keep_nulls)
    contributions = ", ".join(
        _rollup_contribution(name, defaults[name]) for name in USER_ATTRIBUTES
    )
    return (
        activity_df.selectExpr("event_date", f"inline(array({contributions}))")
        .filter("counts")
        .groupBy("event_date", "dimension", "dimension_value")
        .agg(*sum_columns(*MEASURES))
    )


def attribute_conflicts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return user-days with multiple attribute combinations and their daily load overcount."""
    combinations_df = (
        with_day(union_logs(feed, messages), "event_date")
        .groupBy(*USER_DAY_KEYS, *USER_ATTRIBUTES)
        .agg(
            *named(
                reads="bool_or(in_feed)",
                writes="bool_or(NOT in_feed)",
                views=VIEW_COUNT_SQL,
                sent="count(receiver_id)",
            )
        )
    )
    user_days_df = combinations_df.groupBy(*USER_DAY_KEYS).agg(
        *named(
            feed_combinations="count_if(reads)",
            message_combinations="count_if(writes)",
            combinations="count(*)",
            extra_views="sum(views) * greatest(count_if(writes) - 1, 0)",
            extra_messages="sum(sent) * greatest(count_if(reads) - 1, 0)",
        )
    )
    return user_days_df.filter("combinations > 1")


def partner_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count events per user-day, direction and message partner; both are null on feed rows."""
    # Contact keys rarely repeat, so partial aggregation before the shuffle would only waste memory.
    directed_df = with_day(explode_message_directions(messages), "event_date").select(
        *CONTACT_KEYS
    )
    contact_groups = repartition_by_row_count(
        directed_df, 2 * expected_rows(messages), *CONTACT_KEYS
    ).groupBy(*CONTACT_KEYS)
    feed_groups = with_day(feed, "event_date").groupBy(*USER_DAY_KEYS)
    return union_all(
        [
            contact_groups.agg(
                *named(views="0L", likes="0L", messages="count(partner_id)")
            ),
            feed_groups.agg(
                *named(views=VIEW_COUNT_SQL, likes=LIKE_COUNT_SQL, messages="0L")
            ),
        ]
    )


def user_totals(contacts: DataFrame) -> DataFrame:
    """Compute the six measures per user-day from :func:`partner_activity` with an ``is_new`` flag.

    Only new partners are counted, so totals are additive across incremental loads.
    """
    return contacts.groupBy(*USER_DAY_KEYS).agg(
        *sum_columns(*FEED_MEASURES),
        *named(
            messages_sent="sum(IF(outgoing, messages, 0))",
            users_sent="count_if(outgoing AND is_new AND messages > 0)",
            messages_received="sum(IF(outgoing, 0, messages))",
            users_received="count_if(NOT outgoing AND is_new)",
        ),
    )


def _union_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return union_all(
        [
            feed_activity(feed).selectExpr("*", "true AS in_feed"),
            _aggregate_message_measures(messages).selectExpr("*", "false AS in_feed"),
        ]
    )


def _aggregate_message_measures(messages: DataFrame) -> DataFrame:
    """Aggregate message measures in one scan; ``outgoing`` is false for receive-only users."""
    directed_df = with_day(
        explode_message_directions(messages), "event_date"
    ).selectExpr(
        *USER_DAY_KEYS,
        "outgoing",
        "partner_id",
        *(f"IF(outgoing, {name}, NULL) AS {name}" for name in USER_ATTRIBUTES),
    )
    direction_counts_df = directed_df.groupBy(
        *USER_DAY_KEYS, "outgoing", *USER_ATTRIBUTES
    ).agg(*named(messages="count(partner_id)", partners="count(DISTINCT partner_id)"))
    measures_df = direction_counts_df.selectExpr(
        *USER_DAY_KEYS,
        "outgoing",
        *USER_ATTRIBUTES,
        "IF(outgoing, messages, 0) AS messages_sent",
        "IF(outgoing, partners, 0) AS users_sent",
        f"sum(IF(outgoing, 0, messages)) {_OVER_USER_DAY} AS messages_received",
        f"sum(IF(outgoing, 0, partners)) {_OVER_USER_DAY} AS users_received",
        f"max(outgoing) {_OVER_USER_DAY} AS is_sender",
    )
    return measures_df.filter("outgoing OR NOT is_sender").drop("is_sender")


def _rollup_contribution(attribute: str, default_sql: str) -> str:
    """Build a SQL struct of a feed or message row's contribution to the ``attribute`` rollup."""
    # A missing side counts as one null row, as in a full outer join.
    message_rows = "greatest(message_rows, 1)"
    null_feed_rows = f"IF(feed_rows = 0, 1, no_{attribute}_rows)"
    uses_feed_value = f"{attribute} IS NOT NULL OR message_rows = 0"
    fields = {
        "counts": f"IF(in_feed, {uses_feed_value}, {null_feed_rows} > 0)",
        "dimension": f"'{attribute}'",
        "dimension_value": f"string(coalesce({attribute}, {default_sql}))",
        **{
            m: f"IF(in_feed, {m} * {message_rows}, no_{attribute}_{m})"
            for m in FEED_MEASURES
        },
        **{
            m: f"IF(in_feed, all_{m}, {m} * {null_feed_rows})" for m in MESSAGE_MEASURES
        },
    }
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def _unknown_values(keep_nulls: bool) -> dict[str, str]:
    return dict.fromkeys(USER_ATTRIBUTES, "NULL") if keep_nulls else _UNKNOWN_DEFAULTS
