"""Readers and idempotent writers for Parquet tables.

Nothing here truncates a table. A write either appends or overwrites whole partitions after Spark
has staged them, so a mistyped output path cannot wipe a table and an interrupted job leaves no
partially written partition. Each table is assumed to have a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from tallywick.execution import materialize
from tallywick.functions.clock import Period, time_literal
from tallywick.sources import files


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame, built so that Spark can optimize away any join with it."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
        for f in _to_struct_type(schema)
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if nothing has been written yet."""
    if not files.has_data(spark, path):
        return empty(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(*_to_struct_type(schema).names)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    column: str,
    values: Iterable,
) -> DataFrame:
    """Read the partitions with the given numeric or date ``values``.

    Unlike a filter, this avoids listing the other partitions, so it stays fast as the table grows.
    """
    partition_dirs = files.glob_paths(
        spark, f"{path}/{column}={{{','.join(map(str, values))}}}"
    )
    if not partition_dirs:
        return empty(spark, schema)
    partitions_df = (
        spark.read.schema(schema).option("basePath", path).parquet(*partition_dirs)
    )
    return partitions_df.select(*_to_struct_type(schema).names)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in ``rows`` and leave all others unchanged."""
    _build_overwrite_writer(rows, *partition_by).parquet(path)


def replace_values(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable,
    format: str = "parquet",
    **options,
) -> None:
    """Overwrite the partitions for ``values``, emptying any that have no data in ``rows``."""
    spark = rows.sparkSession
    partition_dirs = [f"{path}/{column}={value}" for value in values]
    files_by_partition = [
        files.glob_paths(spark, f"{partition_dir}/part-*")
        for partition_dir in partition_dirs
    ]
    _build_overwrite_writer(rows, column).save(path, format, **options)
    for partition_dir, previous_files in zip(partition_dirs, files_by_partition):
        # File names are unique per write, so unchanged names mean the partition was not overwritten.
        if files.glob_paths(spark, f"{partition_dir}/part-*") == previous_files:
            empty_df = empty(spark, rows.drop(column).schema)
            empty_df.write.save(partition_dir, format, "overwrite", **options)


def write_run(rows: DataFrame, path: str, run: str) -> None:
    """Write a run's output to partition ``run``, overwriting any earlier attempt."""
    replace_values(rows.withColumn("run", lit(run)), path, "run", [run])


def export_csv(rows: DataFrame, path: str, run: str, order_by: str) -> None:
    """Write a small DataFrame to partition ``run`` as a single sorted CSV file with a header."""
    export_df = rows.withColumn("run", lit(run)).repartition("run")
    export_df = export_df.sortWithinPartitions("run", order_by)
    replace_values(export_df, path, "run", [run], "csv", header=True)


def read_csv_export(spark: SparkSession, path: str, run: str, ddl: str) -> DataFrame:
    """Read the output of :func:`export_csv`, failing if the header does not match ``ddl``."""
    exports_df = spark.read.csv(
        path, f"{ddl}, run string", header=True, enforceSchema=False, mode="FAILFAST"
    )
    return exports_df.filter(col("run") == run).drop("run")


def read_log(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    period: Period | None = None,
) -> DataFrame:
    """Read a table written by :func:`append_missing`, optionally only days overlapping ``period``."""
    storage_schema = (
        StructType([*_to_struct_type(schema)]).add("day", "date").add("month", "date")
    )
    if period is None:
        return read_table_or_empty(spark, path, storage_schema).drop("day", "month")
    partitions_df = read_partitions(spark, path, storage_schema, "month", period.months)
    return partitions_df.filter(period.touches("day")).drop("day", "month")


def append_missing(
    rows: DataFrame, path: str, keys: Sequence[str], time: str = "time"
) -> None:
    """Append the rows whose ``keys`` are not in the table yet; ``rows`` must be unique on ``keys``.

    ``time`` must be one of the keys. It determines the ``month`` partition column and a ``day``
    column used for data skipping, so only the date range of ``rows`` is read.
    """
    spark = rows.sparkSession
    rows = rows.selectExpr("*", f"date({time}) AS day", "trunc(day, 'month') AS month")
    if files.has_data(spark, path):
        rows = materialize(rows)
        months, min_day, max_day = rows.selectExpr(
            "collect_set(month)", "min(day)", "max(day)"
        ).first()
        if not months:
            return
        existing_df = read_partitions(spark, path, rows.schema, "month", months)
        existing_df = existing_df.filter(
            f"day BETWEEN DATE '{min_day}' AND DATE '{max_day}'"
        )
        rows = rows.join(
            existing_df,
            [rows[key].eqNullSafe(existing_df[key]) for key in keys],
            "left_anti",
        )
    _append(rows.hint("rebalance", "month"), path, "month")


def append_ingestion_batch(
    rows: DataFrame, path: str, day: str, arrival_col: str
) -> None:
    """Append a batch of keyless rows to a table partitioned by ``day``, keeping in-batch duplicates.

    A row is identified by all its columns, including ``arrival_col``, and is stored as many times
    as its highest count in any single batch, so batches may be replayed or overlap. Rows are
    compared only when arrival times overlap; a batch of new arrivals is written without a shuffle.
    """
    spark = rows.sparkSession
    if files.has_data(spark, path):
        days, min_arrival, max_arrival = rows.agg(
            collect_set(day), F.min(arrival_col), F.max(arrival_col)
        ).first()
        if not days:
            return
        existing_df = read_partitions(spark, path, rows.schema, day, days)
        existing_df = existing_df.filter(
            f"{arrival_col} BETWEEN {time_literal(min_arrival)} AND {time_literal(max_arrival)}"
        )
        if not existing_df.isEmpty():
            rows = rows.exceptAll(existing_df).hint("rebalance", day)
    _append(rows, path, day)


def get_isolated_staging_option() -> tuple[str, int]:
    """Return a writer option that prevents committing files left behind by a killed write.

    Appends to a path share one staging directory per attempt ID, and a commit publishes all of it.
    """
    return "mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31


def _append(rows: DataFrame, path: str, partition_by: str) -> None:
    rows.write.option(*get_isolated_staging_option()).parquet(
        path, "append", partition_by
    )


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _build_overwrite_writer(rows: DataFrame, *partition_by: str) -> DataFrameWriter:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)
