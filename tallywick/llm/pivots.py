"""Exact Hamming-distance self-join of 64-bit fingerprints using pivot filtering.

Each fingerprint is mapped to a vector of its distances to 64 reference fingerprints, the pivots. By
the triangle inequality, the difference in any coordinate is a lower bound on the distance between
two fingerprints. Candidate pairs are pruned by their largest coordinate difference, and only the
remaining pairs are verified.

The vectors also provide the blocking keys. 48 pivots differ from the first only within one of 16
four-bit bands, so their distances minus the first pivot's depend only on that band. Fingerprints
within d bits therefore agree in all but d groups of these coordinates, and share a *cell* (bucket)
for at least one choice of groups left *free* (excluded from the key). Oversized cells, such as those
caused by near-duplicates, are split again on their free bands, so no pair is missed and cell size
does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, collect_set, lit
from xxhash import xxh64_intdigest

from tallywick.llm.runtime import chunk_by_size, stored

CELL_SIZE = 256

_NUM_BANDS = 16
# The popcounts under these three masks uniquely identify all 16 values of a band.
_PROBE_MASKS = (0b0111, 0b1011, 0b1101)
_RANDOM_BITS = np.array(
    [xxh64_intdigest(b"pivot", seed) for seed in range(64)], np.uint64
)
_FLIP_MASKS = np.array(
    [probe << 4 * band for band in range(_NUM_BANDS) for probe in _PROBE_MASKS],
    np.uint64,
)
_PIVOTS = np.concatenate(
    [_RANDOM_BITS[:1], _RANDOM_BITS[0] ^ _FLIP_MASKS, _RANDOM_BITS[1:16]]
)
_HASH_COEFFICIENTS = _RANDOM_BITS[16:].view(np.int64)
_CELL_ENTRY_SCHEMA = "fingerprint long, free int, cell long"
_CHUNK_SIZE = 32_768


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return one row per fingerprint with its Hamming distance to each pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ _PIVOTS).astype(
        np.int8
    )


def find_hamming_pairs(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return the pairs ``a`` < ``b`` of ``fingerprint`` values within ``max_distance`` bits.

    Fingerprints should be distinct and non-null. A pair is emitted once per shared cell. A cell is
    searched once it holds at most ``cell_size`` fingerprints or has at most ``max_distance`` free
    bands, which bounds its size at ``16 ** max_distance``.
    """
    if not 0 <= max_distance < _NUM_BANDS:
        raise ValueError(f"max_distance must be from 0 to {_NUM_BANDS - 1}.")
    split_cells = partial(_split_cells, max_distance=max_distance)
    pending_df = fingerprints_df.select(
        "fingerprint", lit(2**_NUM_BANDS - 1).alias("free")
    )
    finished_dfs = []
    while True:
        entries_df = stored(
            pending_df.mapInArrow(split_cells, _CELL_ENTRY_SCHEMA), "cells"
        )
        cell_sizes_df = (
            entries_df.filter(bit_count("free") > max_distance).groupBy("cell").count()
        )
        oversized_df = stored(
            cell_sizes_df.filter(col("count") > cell_size).select("cell"),
            "crowded-cells",
        )
        if oversized_df.isEmpty():
            break
        finished_dfs.append(entries_df.join(oversized_df, "cell", "left_anti"))
        pending_df = entries_df.join(oversized_df, "cell", "left_semi")
    by_cell = reduce(DataFrame.unionByName, finished_dfs, entries_df).groupBy("cell")
    candidates_df = by_cell.agg(collect_set("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    return candidates_df.mapInArrow(
        partial(_search_cells, max_distance=max_distance), "a long, b long"
    )


def _split_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        free_masks = batch["free"].to_numpy()
        for free_mask in np.unique(free_masks).tolist():
            fingerprints = batch["fingerprint"].to_numpy()[free_masks == free_mask]
            distances = compute_pivot_distances(fingerprints)
            deltas = distances[:, 1 : 1 + len(_FLIP_MASKS)] - distances[:, :1]
            band_hashes = (
                (deltas * _HASH_COEFFICIENTS)
                .reshape(len(fingerprints), _NUM_BANDS, -1)
                .sum(axis=2)
            )
            free_bands = [band for band in range(_NUM_BANDS) if free_mask >> band & 1]
            groups = np.array_split(free_bands, min(len(free_bands), max_distance + 2))
            for free_groups in combinations(groups, max_distance):
                next_free_bands = [int(band) for group in free_groups for band in group]
                next_masks = np.full(
                    len(fingerprints),
                    sum(1 << band for band in next_free_bands),
                    np.int32,
                )
                cell_ids = (
                    np.delete(band_hashes, next_free_bands, axis=1).sum(axis=1)
                    + next_masks
                )
                yield pa.record_batch(
                    {"fingerprint": fingerprints, "free": next_masks, "cell": cell_ids}
                )


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cells in chunk_by_size(
            batch["members"], pc.list_value_length(batch["members"]), _CHUNK_SIZE
        ):
            fingerprints = cells.flatten().to_numpy()
            distances = compute_pivot_distances(fingerprints)
            # Sort by cell, then by one pivot distance. The stride keeps windows within one cell.
            sort_keys = (
                128 * pc.list_parent_indices(cells).to_numpy() + distances[:, -1]
            )
            order = np.argsort(sort_keys)
            fingerprints = fingerprints[order]
            distances = distances[order]
            sort_keys = sort_keys[order]
            window_ends = np.searchsorted(
                sort_keys, sort_keys + max_distance, side="right"
            )
            rows = np.arange(len(fingerprints))
            for shift in count(1):
                rows = rows[rows + shift < window_ends[rows]]
                if not len(rows):
                    break
                candidates = rows[
                    np.abs(distances[rows] - distances[rows + shift]).max(axis=1)
                    <= max_distance
                ]
                a, b = np.sort(
                    [fingerprints[candidates], fingerprints[candidates + shift]], axis=0
                )
                is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
                yield pa.record_batch({"a": a[is_match], "b": b[is_match]})
