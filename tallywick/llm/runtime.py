"""Helpers for materializing DataFrames, chunking Arrow batches and broadcasting tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tallywick.execution import make_scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory and read it back.

    The result survives executor loss and has no lineage. Unlike a checkpoint, it has accurate size
    statistics and supports column pruning. Adaptive query execution can also split a skewed key in
    a join between such tables.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def chunk_by_size(
    rows: pa.Array | pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator:
    """Yield consecutive slices of ``rows`` whose ``sizes`` total at most ``limit`` plus one row."""
    chunk_ids = np.cumsum(pc.fill_null(sizes, 0).to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows.slice(start, end - start)


def broadcast_tokenizer_file(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a tokenizer file's contents. A bare file name is resolved in ``TOKENIZER_DIR``."""
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    return spark.sparkContext.broadcast(path.read_bytes())
