"""The Poisson bootstrap of pooled click-through rates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallywick.execution import repartition_across_cores
from tallywick.functions.columns import named, sum_columns
from tallywick.functions.hashing import seeded_random_key
from tallywick.operators.experiments.user_metrics import pooled_rate_aggregates
from tallywick.operators.reshape import join_group_summary, to_long

REPLICATES = 2000

# Each UDF call draws one block of replicates for one (likes, views) tile of at most 65,536 rows.
_TILE_WIDTH = 256
_BLOCK_SIZE = 500
_MAX_DRAWS_PER_BATCH = 1 << 22


def bootstrap_rates(
    profile: DataFrame, by: Sequence[str], seed: int, replicates: int = REPLICATES
) -> DataFrame:
    """Compute the resampled rates ``ctr_a`` and ``ctr_b`` and their ``diff`` (b - a) per replicate.

    Each unit gets a Poisson(1) weight that applies to both its likes and views. The weights of n
    units with the same counts sum to a Poisson(n) weight, so one draw per row of the side-labeled
    profile is exact, and the cost does not grow with the number of users.
    """
    group_keys = [*by, "side"]
    tile_keys = ["exp_group", "tile_x", "tile_y", "block"]
    partition_keys = [*group_keys, *tile_keys]
    tiled_df = (
        profile.groupBy(*group_keys, "exp_group", "likes", "views")
        .agg(*sum_columns("weight"))
        .fillna(0, ["likes", "views", "weight"])
        .selectExpr(
            "*",
            f"likes DIV {_TILE_WIDTH} AS tile_x",
            f"views DIV {_TILE_WIDTH} AS tile_y",
        )
        .selectExpr(
            "*", f"explode(sequence(0, {replicates - 1}, {_BLOCK_SIZE})) AS block"
        )
        .withColumn("draw", seeded_random_key(seed, *by, *tile_keys))
    )

    def resample_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("likes", "ascending"), ("views", "ascending")])
        rng = np.random.default_rng(table["draw"][0].as_py())
        weights = table["weight"].to_numpy()
        counts = np.column_stack([table["likes"], table["views"]])
        batch_size = max(_MAX_DRAWS_PER_BATCH // len(weights), 1)
        block_size = min(_BLOCK_SIZE, replicates - table["block"][0].as_py())
        batch_sizes = (
            min(batch_size, block_size - offset)
            for offset in range(0, block_size, batch_size)
        )
        totals = np.vstack(
            [
                rng.poisson(weights, (size, len(weights))) @ counts
                for size in batch_sizes
            ]
        )
        keys = {name: table[name].slice(0, 1) for name in (*group_keys, "block")}
        return pa.table({**keys, "likes": [totals[:, 0]], "views": [totals[:, 1]]})

    totals_schema = StructType.fromDDL(
        "block int, likes array<bigint>, views array<bigint>"
    )
    schema = StructType(
        [*(profile.schema[name] for name in group_keys), *totals_schema]
    )
    return (
        repartition_across_cores(tiled_df, *partition_keys)
        .groupBy(*partition_keys)
        .applyInArrow(resample_tile, schema)
        .selectExpr("*", "posexplode(arrays_zip(likes, views)) AS (place, totals)")
        .groupBy(*by, *named(replicate="block + place"))
        .agg(*pooled_rate_aggregates("totals.likes", "totals.views"))
        .selectExpr("*", "ctr_b - ctr_a AS diff")
    )


def bootstrap_intervals(
    profile: DataFrame,
    by: Sequence[str],
    seed: int,
    replicates: int = REPLICATES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return both sides' observed rates and their ``diff`` with its percentile interval."""
    tail_prob = (1 - confidence) / 2
    bounds_df = (
        bootstrap_rates(profile, by, seed, replicates)
        .groupBy(*by)
        .agg(*named(limits=f"percentile(diff, array({tail_prob}D, {1 - tail_prob}D))"))
    )
    observed_df = profile.groupBy(*by).agg(*pooled_rate_aggregates())
    return join_group_summary(observed_df, bounds_df, by).selectExpr(
        *by,
        "ctr_a",
        "ctr_b",
        "ctr_b - ctr_a AS diff",
        "limits[0] AS diff_low",
        "limits[1] AS diff_high",
    )


def replicate_histograms(replicates: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram per ``series`` of one comparison, including empty bins.

    Bins cover [``lo``, ``hi``), and the last bin also includes the maximum. A constant series falls
    entirely in the first bin. A series has at most one value per replicate, so its values are
    collected into an array and compared against the exact bin edges that are reported.
    """
    series_df = to_long(replicates, [], ["ctr_a", "ctr_b", "diff"]).filter(
        "value IS NOT NULL"
    )
    collected_df = series_df.groupBy(*named(series="metric")).agg(
        *named(draws="collect_list(value)", low="min(value)", high="max(value)")
    )
    in_bin = f"IF(x = high, bin = IF(low = high, 0, {bins - 1}), x >= lo AND x < hi)"
    return (
        collected_df.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            "*",
            f"low + (high - low) * bin / {bins} AS lo",
            f"IF(bin = {bins - 1}, high, low + (high - low) * (bin + 1) / {bins}) AS hi",
        )
        .selectExpr(
            "series", "bin", "lo", "hi", f"filter(draws, x -> {in_bin}) AS held"
        )
        .selectExpr("* EXCEPT (held)", "bigint(size(held)) AS replicates")
    )


def range_overlap(replicates: DataFrame) -> DataFrame:
    """Return each side's replicate range and whether they ``overlap`` (null if either is empty)."""
    return replicates.selectExpr(
        "min(ctr_a) AS low_a",
        "max(ctr_a) AS high_a",
        "min(ctr_b) AS low_b",
        "max(ctr_b) AS high_b",
        "low_a <= high_b AND low_b <= high_a AS overlap",
    )
