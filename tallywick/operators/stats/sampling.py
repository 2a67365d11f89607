"""Reproducible sampling without replacement, for one row sample or thousands of subsamples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallywick.execution import repartition_across_cores
from tallywick.functions.hashing import seeded_random_key
from tallywick.operators.stats.quantiles import compute_cumulative_weights, over

_SAMPLE_SHARDS = 256
_POSITIONS_PER_TASK = 1 << 22
_REPLICATES_PER_TASK = 1000
_SUMMARY = "replicate int, weight bigint, value double, scatter double"


def sample_exact_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows per group, or all rows if the group is smaller.

    ``key`` identifies a row within its group. The rows with the smallest seeded hash are selected,
    first per shard and then per group, so that no task sorts a whole group.
    """
    sampled_df = df.withColumn("_draw", seeded_random_key(seed, *by, key))
    sampled_df = sampled_df.selectExpr("*", f"_draw % {_SAMPLE_SHARDS} AS _shard")
    for partition_cols in ([*by, "_shard"], by):
        row_number_expr = (
            f"row_number() {over(partition_cols, f'_draw, {key}')} AS _place"
        )
        sampled_df = (
            sampled_df.selectExpr("*", row_number_expr)
            .filter(f"_place <= {size}")
            .drop("_place")
        )
    return sampled_df.drop("_draw", "_shard")


def summarize_subsamples(
    values_df: DataFrame, by: Sequence[str], size: int, replicates: int, seed: int
) -> DataFrame:
    """Sample ``size`` observations per group (all, if fewer) and summarize each replicate.

    Each ``replicate`` of a group is returned as one or more partial aggregates with a count
    (``weight``), mean (``value``) and sum of squared deviations (``scatter``). Merge them with
    ``compute_moments``.

    A group's observations are indexed in value order, and a replicate is a set of those positions.
    Each task handles one chunk of positions and one batch of replicates. It regenerates the batch's
    samples from the seed and aggregates those in its chunk, so sampled rows are never shuffled.
    """
    batch_starts = f"sequence(0, {replicates - 1}, {_REPLICATES_PER_TASK})"
    task_inputs_df = (
        compute_cumulative_weights(values_df, by)
        .selectExpr("*", f"below DIV {_POSITIONS_PER_TASK} AS stretch")
        .selectExpr("*", f"explode({batch_starts}) AS first_replicate")
        .withColumn("draw", seeded_random_key(seed, *by, "first_replicate"))
    )

    def summarize_chunk(chunk: pa.Table) -> pa.Table:
        first_row = chunk.slice(0, 1).to_pylist()[0]
        batch_size = min(
            _REPLICATES_PER_TASK, replicates - first_row["first_replicate"]
        )
        positions = _draw_positions(
            first_row["total"], size, batch_size, first_row["draw"]
        )
        partial_aggs = _summarize_positions(chunk.sort_by("below"), positions)
        partial_aggs["replicate"] += first_row["first_replicate"]
        key_arrays = {
            name: pa.repeat(chunk[name][0], len(partial_aggs["replicate"]))
            for name in by
        }
        return pa.table({**key_arrays, **partial_aggs})

    task_keys = [*by, "stretch", "first_replicate"]
    schema = StructType(
        [*(values_df.schema[name] for name in by), *StructType.fromDDL(_SUMMARY)]
    )
    return (
        repartition_across_cores(task_inputs_df, *task_keys)
        .groupBy(*task_keys)
        .applyInArrow(summarize_chunk, schema)
    )


def _draw_positions(
    population_size: int, size: int, replicates: int, seed: int
) -> np.ndarray:
    """Return one row of distinct positions in ``[0, population_size)`` per replicate."""
    if population_size <= size:
        return np.tile(np.arange(population_size), (replicates, 1))
    rng = np.random.default_rng(seed)
    samples = [
        rng.choice(population_size, size, replace=False, shuffle=False)
        for _ in range(replicates)
    ]
    return np.stack(samples)


def _summarize_positions(
    chunk: pa.Table, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each replicate's count, mean and sum of squared deviations within the chunk.

    Replicates with no positions in the chunk are omitted.
    """
    values = chunk["value"].to_numpy().astype(float)
    weights = chunk["weight"].to_numpy()
    offsets = positions - chunk["below"][0].as_py()
    in_chunk = (offsets >= 0) & (offsets < weights.sum())
    (replicate_indices,) = np.nonzero(in_chunk.any(axis=1))
    in_chunk = in_chunk[replicate_indices]
    # Only the last value can extend past the chunk, so store it once and clip the indices to it.
    expanded_values = np.repeat(values, np.append(weights[:-1], 1))
    sampled_values = expanded_values.take(offsets[replicate_indices], mode="clip")
    # Centre on one of the sampled values so that a constant sample has no rounding error.
    reference_values = sampled_values[
        np.arange(len(replicate_indices)), in_chunk.argmax(axis=1)
    ]
    deviations = (sampled_values - reference_values[:, None]) * in_chunk
    counts = in_chunk.sum(axis=1)
    mean_deviations = deviations.sum(axis=1) / counts
    return {
        "replicate": replicate_indices.astype(np.int32),
        "weight": counts,
        "value": reference_values + mean_deviations,
        "scatter": np.einsum("ij,ij->i", deviations, deviations)
        - counts * mean_deviations**2,
    }
