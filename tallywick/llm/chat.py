"""Select the best branches of reply trees and format them as conversations with a loss mask."""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    conv,
    desc,
    desc_nulls_last,
    expr,
    format_string,
    inline,
    isnotnull,
    length,
    lit,
    nanvl,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallywick.execution import broadcast_if_small
from tallywick.llm.expressions import (
    extract_span_texts,
    let,
    or_empty,
    prefix_scan,
    make_span,
)
from tallywick.llm.runtime import stored

# Limits skew: the most messages per tree shuffled to a task, beyond those on the selected paths.
MAX_TREE_MESSAGES = 1000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, ``body``, text and ``end``.

    Where these delimiters or the ``reserved`` tokens occur in a role or text, they are escaped with
    a backslash after their first character. An occurrence that already has backslashes there gets
    one more, so escaping is exactly reversible. All other text is unchanged.
    """

    start: str = "<s>"
    body: str = "[TEXT]"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self._controls}
        suffix_chars = [set(token[1:]) for token in self._controls]
        if "\\" in "".join(self._controls) or any(
            not chars or chars & first_chars for chars in suffix_chars
        ):
            raise ValueError(
                "Control strings must begin with a character that none holds later."
            )

    def escape(self, text: Column) -> Column:
        """Escape every control token in the text."""
        first_chars = sorted({token[0] for token in self._controls})
        return _replace_if_marker_present(
            text, self._look_alikes(""), r"\\", first_chars
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`, restoring the original text."""
        return _replace_if_marker_present(text, self._look_alikes(r"\\"), "", ["\\"])

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = substr(
                substring_index(rendered_turn, self.body, 1), lit(len(self.start) + 1)
            )
            text = substring_index(rendered_turn, self.body, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by ``loss_spans``, unescaped and concatenated."""
        parts = transform(
            extract_span_texts(formatted, loss_spans), lambda part: self.unescape(part)
        )
        return array_join(parts, "")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.end, *self.reserved

    def _look_alikes(self, consumed_pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(c[0])}){consumed_pattern}(?=\\*+{re.escape(c[1:])})"
            for c in self._controls
        )


DEFAULT_TEMPLATE = ChatTemplate()


def build_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat transcripts (``conv_id``, ``turn``, ``role``, ``text``) to single-branch trees.

    Each row's parent is the previous row, and duplicates are kept. Null turns sort last, ties are
    broken by role and then text, and a null role or text is treated as empty.
    """
    filled_df = turns.select(
        "conv_id", "turn", *(or_empty(c).alias(c) for c in ("role", "text"))
    )
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    numbered_df = filled_df.withColumn("message_id", row_number().over(window)).drop(
        "turn"
    )
    return numbered_df.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score"
    )


def select_best_branches(messages_df: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return the messages on the top ``per_tree`` root-to-leaf paths of each ``conv_id``.

    Each message has a ``message_id`` scoped to its ``conv_id``, a ``parent_id``, ``role``, ``text``
    and ``score``. The result has ``conv_id``, ``branch`` (1-based rank), ``branch_score``, ``turn``
    (0-based), ``message_id``, ``role`` and ``text``.

    Paths are ranked by the mean of their known scores, unscored paths last, then by length and leaf
    ID. A message with a null or missing parent is a root; messages in or below a cycle are dropped.
    Null is a valid ID. Rows with the same IDs are deduplicated, keeping the highest score.
    """
    id_type = messages_df.schema["message_id"].dataType
    parent_key = struct("conv_id", col("parent_id").cast(id_type).alias("message_id"))
    payload = struct(
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        when(isnotnull("parent_id"), parent_key).alias("above"),
        "role",
        "text",
    )
    deduped_df = messages_df.groupBy("conv_id", "message_id").agg(
        F.max(payload).alias("best")
    )
    nodes_df = stored(
        deduped_df.selectExpr("struct(conv_id, message_id) AS node", "best.*"),
        "messages",
    )
    paths_df, ancestor_dfs = _compute_root_paths(nodes_df)

    parents_df = nodes_df.select(col("above").alias("node")).distinct()
    leaves_df = paths_df.join(parents_df, "node", "left_anti").selectExpr(
        "node", "turns - 1 AS turn", "try_divide(points, scored) AS branch_score"
    )
    sort_cols = desc_nulls_last("branch_score"), desc("turn"), "node.message_id"
    branch_rank = row_number().over(
        Window.partitionBy("node.conv_id").orderBy(*sort_cols)
    )
    branch_nodes_df = leaves_df.withColumn("branch", branch_rank).filter(
        col("branch") <= per_tree
    )

    # Binary lifting: taking or skipping each jump, longest first, visits every ancestor exactly once.
    for level, ancestor_df in reversed(list(enumerate(ancestor_dfs))):
        stack_expr = f"stack(2, node, turn, above, turn - {2**level}) AS (node, turn)"
        joined_df = branch_nodes_df.join(ancestor_df, "node", "left")
        branch_nodes_df = joined_df.selectExpr(
            "branch", "branch_score", stack_expr
        ).filter("turn >= 0")
    return branch_nodes_df.join(nodes_df, "node").select(
        "node.conv_id",
        "branch",
        "branch_score",
        "turn",
        "node.message_id",
        "role",
        "text",
    )


def format_branches(
    branches_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render each path from :func:`select_best_branches` as one ``text`` with its ``loss_spans``.

    The spans cover exactly the texts of the trained role. A null role or text is treated as empty.
    Trees can be any size, but each selected path must fit in a single row.
    """
    role, text = (template.escape(or_empty(column)) for column in ("role", "text"))
    turn = struct(
        "turn",
        concat(lit(template.start), role, lit(template.body)).alias("head"),
        text.alias("text"),
        (or_empty("role") == template.trained_role).alias("trained"),
    )
    grouped = branches_df.groupBy("conv_id", "branch", "branch_score")
    conversations_df = grouped.agg(sort_array(collect_list(turn)).alias("turns"))

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        text_end = turn_end - len(template.end)
        return when(turn.trained, make_span(text_end - length(turn.text), text_end))

    def build_conversation(rendered_turns: Column) -> Column:
        end_offsets = prefix_scan(transform(rendered_turns, lambda part: length(part)))
        spans = array_compact(zip_with("turns", end_offsets, build_loss_span))
        return struct(
            array_join(rendered_turns, "").alias("text"), spans.alias("loss_spans")
        )

    rendered_turns = transform(
        "turns", lambda turn: concat(turn.head, turn.text, lit(template.end))
    )
    return conversations_df.select(
        "*", inline(array(let(rendered_turns, build_conversation)))
    ).drop("turns")


def format_trees(
    messages_df: DataFrame, per_tree: int = 1, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Apply :func:`select_best_branches` and format each selected branch as one conversation.

    Texts are replaced by digests during path selection to keep them out of the self-joins.
    """
    branches_df = select_best_branches(
        messages_df.withColumn("text", _text_digest()), per_tree
    )
    return format_branches(
        _join_texts(branches_df, messages_df, _text_digest()), template
    )


def format_transcripts(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format transcripts like :func:`format_trees` applied to :func:`build_reply_chains`.

    Texts are replaced by digests during row numbering as well.
    """
    digest = format_string("%s:%s", _text_digest(), "turn")
    branches_df = select_best_branches(
        build_reply_chains(turns.withColumn("text", digest))
    )
    # Rows with the same turn and role were numbered by digest, so reorder them by text.
    tie_window = Window.partitionBy(
        "conv_id", expr("substr(digest, instr(digest, ':'))"), "role"
    )
    turn = (
        F.min("turn").over(tie_window)
        + row_number().over(tie_window.orderBy("text"))
        - 1
    )
    return format_branches(
        _join_texts(branches_df, turns, digest).withColumn("turn", turn), template
    )


def _replace_if_marker_present(
    text: Column, pattern: str, replacement: str, markers: list[str]
) -> Column:
    """Replace ``pattern`` in texts that contain one of ``markers``.

    Every match requires a marker, so this check lets most texts skip the much slower regex.
    """
    has_marker = reduce(operator.or_, map(text.contains, markers))
    return when(has_marker, regexp_replace(text, pattern, replacement)).otherwise(text)


def _text_digest() -> Column:
    return conv(xxhash64(or_empty("text")).cast("string"), 10, 36)


def _join_texts(
    branches_df: DataFrame, messages_df: DataFrame, digest: Column
) -> DataFrame:
    """Join the full texts back to the branches by digest, partitioned by ``conv_id``.

    One shuffle both matches texts to turns and co-locates each conversation. Only large trees need
    an earlier shuffle, which spreads the work of dropping their unused texts across all tasks.
    """
    tree_key = struct("conv_id").alias("tree")
    selected_df = stored(branches_df.withColumnRenamed("text", "digest"), "branches")
    texts_df = messages_df.select(
        tree_key, digest.alias("digest"), or_empty("text").alias("text")
    )
    tree_sizes_df = messages_df.groupBy("conv_id").count()
    large_trees_df = broadcast_if_small(
        tree_sizes_df.filter(col("count") > MAX_TREE_MESSAGES).select(tree_key)
    )
    pruned_texts_df = (
        texts_df.join(large_trees_df, "tree", "left_semi")
        .dropDuplicates(["tree", "digest"])
        .join(selected_df.select(tree_key, "digest"), ["tree", "digest"], "left_semi")
    )
    candidate_texts_df = texts_df.join(large_trees_df, "tree", "left_anti").unionByName(
        pruned_texts_df
    )
    combined_df = selected_df.unionByName(
        candidate_texts_df.select("tree.*", "digest", "text"), allowMissingColumns=True
    )
    text = F.max("text").over(Window.partitionBy("conv_id", "digest"))
    return (
        combined_df.repartition("conv_id")
        .withColumn("text", text)
        .filter("branch IS NOT NULL")
    )


def _compute_root_paths(nodes_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's root path sums, and tables of its ancestors 1, 2, 4, ... levels up.

    Uses pointer jumping: each self-join doubles the path length a row covers, so n turns take log n
    joins. Once few paths are unresolved, the resolved trees are split off so that one deep tree
    does not keep the rest in the loop.
    """
    sum_cols = ("turns", "points", "scored")
    initial_exprs = (
        "1L AS turns",
        "nvl(score, 0) AS points",
        "bigint(score IS NOT NULL) AS scored",
    )
    paths_df = nodes_df.selectExpr("node", "above", *initial_exprs)
    ancestor_dfs = []
    resolved_dfs = []
    previous_count = 0
    last_split_count = nodes_df.count()
    # Each join resolves at least one path unless only cycles remain.
    while (unresolved_count := paths_df.filter("above IS NOT NULL").count()) not in (
        0,
        previous_count,
    ):
        if 8 * unresolved_count < last_split_count:
            paths_df, resolved_df = _split_unresolved_trees(paths_df)
            resolved_dfs = [*resolved_dfs, resolved_df]
            last_split_count = unresolved_count
        ancestor_dfs.append(
            paths_df.filter("above IS NOT NULL").select("node", "above")
        )
        previous_count = unresolved_count
        ancestor_paths_df = paths_df.select(
            col("node").alias("above"), struct("above", *sum_cols).alias("upper")
        )
        joined_df = paths_df.filter("above IS NOT NULL").join(
            ancestor_paths_df, "above", "left"
        )
        extended_df = joined_df.selectExpr(
            "node",
            "upper.above",
            *(f"{name} + nvl(upper.{name}, 0) AS {name}" for name in sum_cols),
        )
        paths_df = stored(
            paths_df.filter("above IS NULL").unionByName(extended_df), "paths"
        )
    return (
        reduce(DataFrame.unionByName, resolved_dfs, paths_df.filter("above IS NULL")),
        ancestor_dfs,
    )


def _split_unresolved_trees(paths_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split paths by tree: trees with a path that has not reached the root, then all others."""
    tree_key = struct("node.conv_id").alias("tree")
    unresolved_df = (
        paths_df.filter("above IS NOT NULL")
        .select(tree_key, lit(True).alias("waits"))
        .distinct()
    )
    flagged_df = paths_df.select("*", tree_key).join(
        broadcast_if_small(unresolved_df), "tree", "left"
    )
    flagged_df = stored(flagged_df.drop("tree"), "paths")
    return flagged_df.filter("waits").drop("waits"), flagged_df.filter(
        "waits IS NULL"
    ).drop("waits")
