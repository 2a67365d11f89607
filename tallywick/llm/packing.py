"""Bulk-synchronous best-fit packing of token pieces into training sequences.

Each superstep range-sorts the pending pieces together with the gaps (remaining capacity) of the
open sequences, largest first. Assignment then reduces to bracket matching, with gaps as opening
brackets and pieces as closing ones: each piece gets the smallest gap that fits it and was not taken
by a higher-ranked piece. The gaps are updated, and unmatched pieces retry in the next superstep.

Only counts per size and range partition are collected to the driver, and no group exceeds twice the
capacity.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lag,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallywick.llm.runtime import stored

CAPACITY = 4096

_GAP, _PIECE = 1, -1


def pack(pieces_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Existing columns with those names are overwritten. Sequences are numbered from 0, hold at most
    ``capacity`` tokens and are filled contiguously. Ties in length are broken by ``doc_id`` and
    ``piece``, so the layout does not depend on input order. Duplicate rows are all packed. A row
    whose length is null or outside 1 to ``capacity`` gets nulls.
    """
    nested_df = pieces_df.drop("sequence_id", "offset").select(
        struct("*").alias("given")
    )
    indexed_df = stored(
        nested_df.withColumn("row", monotonically_increasing_id()), "pieces"
    )
    lengths_df = indexed_df.selectExpr(
        "row",
        "given.doc_id",
        "given.piece",
        "bigint(given.length) AS size",
        f"{_PIECE} AS step",
    )
    ranked_df = _sort_with_running_sum(
        lengths_df.filter(col("size").between(1, capacity)), "doc_id", "piece", "row"
    )
    ranked_df = ranked_df.selectExpr("row", "size", "step", "-1 - depth AS id")

    # No two pieces longer than half the capacity fit together, so each starts its own sequence.
    long_df = ranked_df.filter(2 * col("size") > capacity)
    assignment_dfs = [long_df.selectExpr("row", "id AS sequence_id", "0L AS offset")]
    short_df = ranked_df.filter(2 * col("size") <= capacity)
    state_df = short_df.unionByName(_build_gap_rows(long_df, f"{capacity} - size"))
    num_sequences = long_df.count()
    while True:
        piece_counts, gap_counts = _size_histograms(state_df, capacity)
        if not piece_counts.any():
            break
        min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        num_new = _sequences_needed(piece_counts, gap_counts)
        new_gaps_df = _build_gap_rows(
            pieces_df.sparkSession.range(num_sequences, num_sequences + num_new),
            str(capacity),
        )
        num_sequences += num_new
        gap_counts[capacity] += num_new
        active_df = state_df.filter(col("size") >= min_length).unionByName(new_gaps_df)
        offers = _gap_offers(gap_counts, max_length, piece_counts.sum())
        result_df = stored(
            _run_superstep(active_df.withColumn("offer", offers), capacity), "packing"
        )
        assignment_dfs.append(
            result_df.filter("offset IS NOT NULL").select(
                "row", "sequence_id", "offset"
            )
        )
        state_df = result_df.filter("offset IS NULL").select(*state_df.columns)
    all_assignments_df = reduce(DataFrame.unionByName, assignment_dfs)
    return indexed_df.join(all_assignments_df, "row", "left").select(
        "given.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' binary ``ids`` concatenated in order.

    ``doc_ids`` and ``offsets`` give the start of each document, for building attention masks.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id"))).alias("parts")
    ids = expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), ids, parts
    )
    return sequences_df.selectExpr(
        "sequence_id",
        "length",
        "ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _build_gap_rows(sequences_df: DataFrame, size: str) -> DataFrame:
    return sequences_df.selectExpr(
        "bigint(NULL) AS row", f"bigint({size}) AS size", f"{_GAP} AS step", "id"
    )


def _size_histograms(
    state_df: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    histograms = {step: np.zeros(capacity + 1, np.int64) for step in (_PIECE, _GAP)}
    for step, size, count in state_df.groupBy("step", "size").count().collect():
        histograms[step][size] = count
    return histograms[_PIECE], histograms[_GAP]


def _sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences the longer pieces need, by token and piece count.

    The bound leaves room for all of the longest pieces, so every superstep makes progress. Much
    shorter pieces are excluded; otherwise they would be packed into new sequences before the gaps
    they should fill exist.
    """
    sizes = np.arange(len(gap_counts))
    capacity = len(gap_counts) - 1
    lengths = np.flatnonzero(piece_counts)
    num_needed = 0
    per_sequence = capacity // lengths[-1]
    for length in lengths[lengths * per_sequence * (per_sequence + 1) >= 2 * capacity]:
        excess_tokens = (piece_counts - gap_counts)[length:] @ sizes[length:]
        excess_pieces = piece_counts[length:].sum() - gap_counts @ (sizes // length)
        num_needed = max(
            num_needed,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // length)),
        )
    return int(num_needed)


def _gap_offers(gap_counts: np.ndarray, max_length: int, num_pending: int) -> Column:
    """Explode each row into slots (``offer``) numbered from 1, one per longest piece that fits.

    Every row gets at least one slot. Slots per gap are capped once there are enough for all pending
    pieces; otherwise a few tiny pieces would explode every large gap into many rows.
    """
    slots_by_size = np.arange(len(gap_counts)) // max_length
    max_slots = 1
    while (
        max_slots < slots_by_size[-1]
        and gap_counts @ np.minimum(slots_by_size, max_slots) < num_pending
    ):
        max_slots *= 2
    return expr(
        f"explode(sequence(1L, greatest(1L, least(size DIV {max_length}, {max_slots}))))"
    )


def _run_superstep(state_df: DataFrame, capacity: int) -> DataFrame:
    """Match pieces to gaps, shrink the gaps, and set each match's ``sequence_id`` and ``offset``."""
    events_df = _sort_with_running_sum(state_df, "id", "offer")

    # Gaps and pieces alternate at each nesting level, with at most one of each per size.
    is_piece = col("step") == _PIECE
    level_window = Window.partitionBy(col("depth") + is_piece.cast("int")).orderBy(
        "place"
    )
    event = struct("id", "size")
    matched_df = events_df.withColumn(
        "gap", when(is_piece, lag(event).over(level_window)).otherwise(event)
    )

    # Each unmatched piece gets its own window partition, and a gap sorts after its matched pieces.
    sequence_window = Window.partitionBy(coalesce("gap.id", -1 - col("id"))).orderBy(
        "step", "place"
    )
    filled_df = matched_df.filter("offer = 1").withColumn(
        "taken", F.sum(is_piece.cast("int") * col("size")).over(sequence_window)
    )
    remaining = col("gap.size") - col("taken")
    return filled_df.select(
        "row",
        when(is_piece, col("size")).otherwise(remaining).alias("size"),
        "step",
        "id",
        col("gap.id").alias("sequence_id"),
        when(is_piece, capacity - remaining - col("size")).alias("offset"),
    )


def _sort_with_running_sum(events: DataFrame, *ties: str) -> DataFrame:
    """Range-sort by descending ``size`` and ``step``, adding the ``place`` and ``depth`` columns.

    ``place`` increases in sort order, and ``depth`` is the running sum of ``step``. Within a
    partition, rows with the same size and step form a run over which the sum changes linearly, so
    the run lengths are enough to compute the prefix sum across partitions.
    """
    sort_keys = (desc("size"), desc("step"), *ties)
    run_keys = ["range", "size", "step"]
    sorted_df = events.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_cols = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed_df = stored(sorted_df.withColumns(position_cols), "sweep")
    runs = indexed_df.groupBy(run_keys).agg(
        F.min("place").alias("first"), F.sum("step").alias("moved")
    )
    runs = runs.toArrow().sort_by("first")
    run_sums = runs["moved"].to_numpy()
    prefix_sums = runs.append_column("before", pa.array(np.cumsum(run_sums) - run_sums))
    joined_df = indexed_df.join(
        broadcast(events.sparkSession.createDataFrame(prefix_sums)), run_keys
    )
    depth_expr = "before + step * (place - first + 1) AS depth"
    return joined_df.selectExpr(*events.columns, "place", depth_expr)
