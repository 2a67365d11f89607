"""Execution helpers for checkpointing, broadcast joins, partition sizing and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

BROADCAST_BYTES = 16 * 1024 * 1024
TASK_ROWS = 1_000_000
# Approximate size of TASK_ROWS events in a compressed columnar file.
TASK_BYTES = 8 * 1024 * 1024

_CONFIGURING = threading.RLock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tallywick-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that it is computed once for reuse and survives executor loss."""
    get_shared_dir(df.sparkSession)
    # Re-alias the columns so the result can be joined back to its parents without ambiguity.
    return df.toDF(*df.columns).checkpoint()


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a join's lookup side and add a broadcast hint if it fits in ``max_bytes``.

    Larger inputs use a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    materialized_df = materialize(df)
    (size_bytes,) = materialized_df.selectExpr(
        "sum(octet_length(to_json(struct(*))))"
    ).first()
    return (
        broadcast(materialized_df)
        if (size_bytes or 0) <= max_bytes
        else materialized_df
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores before a compute-heavy step on a small input.

    AQE sizes partitions by bytes and would otherwise coalesce such a step into a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_row_count(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``rows / TASK_ROWS`` partitions, with at least one per core.

    AQE sizes partitions by compressed bytes, but a high-cardinality aggregation with nearly one
    group per row needs many times that much memory.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, math.ceil(rows / TASK_ROWS)), *keys)


def expected_rows(log: DataFrame) -> int:
    """Estimate the row count from scanned file sizes, or call ``count()`` for other plans."""
    plan = log._jdf.queryExecution().sparkPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.getClass().getSimpleName() != "FileSourceScanExec":
        return log.count()
    return plan.selectedPartitions().totalFileSize() * TASK_ROWS // TASK_BYTES


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, holding a lock for the whole block."""
    with _CONFIGURING, ExitStack() as stack:
        for name, value in settings.items():
            if (previous_value := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous_value)
            spark.conf.set(name, value)
        yield


@contextmanager
def small_tasks(spark: SparkSession, shuffled_bytes: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes at about ``TASK_BYTES``, keeping any lower session limits.

    Use this for steps that buffer all their rows, which take 10-20 times more space in memory than
    on disk. Shuffles get at least one partition per ``TASK_BYTES`` of ``shuffled_bytes``.
    """
    with _CONFIGURING:
        conf = spark._jsparkSession.sessionState().conf()
        conf_entries = spark._jvm.org.apache.spark.sql.internal.SQLConf
        advisory_bytes = conf.getConf(conf_entries.ADVISORY_PARTITION_SIZE_IN_BYTES())
        num_partitions = max(
            conf.numShufflePartitions(), math.ceil(shuffled_bytes / TASK_BYTES)
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": min(
                conf.filesMaxPartitionBytes(), TASK_BYTES
            ),
            # Keep Spark's default ratio, which packs up to 32 small files into one task.
            "spark.sql.files.openCostInBytes": min(
                conf.filesOpenCostInBytes(), TASK_BYTES // 32
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": min(
                advisory_bytes, TASK_BYTES
            ),
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        }
        with configured(spark, settings):
            yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
