"""Write to existing catalog tables, preserving their format, column order and partitioning.

Targets are specified as ``table:NAME``. Table columns missing from the input are filled with nulls.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from tallywick.execution import make_scratch_path, get_shared_dir
from tallywick.functions.columns import text_literal
from tallywick.sources import files
from tallywick.sources.readers import Location
from tallywick.sources.tables import get_isolated_staging_option


def parse_table_name(target: str) -> str | None:
    """Return the table name from ``table:NAME``, or ``None`` if ``target`` is a path."""
    location = Location.parse(target)
    return location.path if location.format == "table" else None


def get_table_location(spark: SparkSession, table_name: str) -> str:
    """Return the table's storage location."""
    return _get_table_metadata(spark, table_name)["Location"]


def append(df: DataFrame, table_name: str) -> None:
    """Append ``df`` to the table, matching columns by name."""
    _stage_rows(_align_to_table_schema(df, table_name)).write.insertInto(
        _get_qualified_name(df.sparkSession, table_name)
    )
    df.sparkSession.catalog.refreshTable(table_name)


def replace(df: DataFrame, table_name: str, replace_where: Column) -> None:
    """Replace the rows matching ``replace_where`` with ``df``, even if ``df`` is empty.

    If no rows match, ``df`` is appended. Otherwise the affected partitions are rewritten, so
    partition the table by the predicate's columns. The new partition data is first staged in a
    journal in the shared directory, which lets the next call recover an interrupted rewrite.
    """
    spark = df.sparkSession
    partition_cols = [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ]
    journal_path = _get_journal_path(spark, table_name)
    for manifest_path in files.glob_paths(spark, f"{journal_path}/*/partitions"):
        rewrite_path = manifest_path.removesuffix("/partitions")
        if not files.has_data(spark, f"{rewrite_path}/done") and files.has_data(
            spark, manifest_path
        ):
            _commit_rewrite(spark, rewrite_path, table_name, partition_cols)

    spark.catalog.refreshTable(table_name)
    target_df = spark.table(table_name)
    df = _align_to_table_schema(df, table_name)
    if target_df.filter(replace_where).isEmpty():
        append(df.hint("rebalance", *partition_cols), table_name)
        return
    affected_partitions_df = (
        target_df.filter(replace_where)
        .union(df)
        .select(_partition(partition_cols))
        .distinct()
    )
    unmatched_df = target_df.filter(~replace_where.eqNullSafe(True)).select(
        "*", _partition(partition_cols)
    )
    retained_df = unmatched_df.join(
        affected_partitions_df, "_partition", "left_semi"
    ).drop("_partition")
    rewrite_path = f"{journal_path}/{uuid.uuid4().hex}"
    retained_df.union(df).hint("rebalance", *partition_cols).write.parquet(
        f"{rewrite_path}/rows"
    )
    # Write the partition manifest last: its presence marks the staged rows as complete.
    affected_partitions_df.repartition(1).write.parquet(f"{rewrite_path}/partitions")
    _commit_rewrite(spark, rewrite_path, table_name, partition_cols)


def _get_journal_path(spark: SparkSession, table_name: str) -> str:
    """Return the table's rewrite journal path, which changes if it is dropped and recreated."""
    metadata = _get_table_metadata(spark, table_name)
    table_id = f"{_get_qualified_name(spark, table_name)} {metadata.get('Location')} {metadata.get('Created Time')}"
    return f"{get_shared_dir(spark)}/rewrites-{hashlib.sha256(table_id.encode()).hexdigest()}"


def _commit_rewrite(
    spark: SparkSession, rewrite_path: str, table_name: str, partition_cols: list[str]
) -> None:
    """Apply a staged rewrite to the table and write its ``done`` marker."""
    staged_df = _read_in_write_session(
        spark, f"{rewrite_path}/rows", spark.table(table_name).schema
    )
    partition_dfs = (
        spark.read.parquet(f"{rewrite_path}/partitions"),
        staged_df.select(_partition(partition_cols)).distinct(),
    )
    affected_partitions, staged_partitions = (
        {tuple(values) for (values,) in df.collect()} for df in partition_dfs
    )
    qualified_name = _get_qualified_name(spark, table_name)
    staged_df.write.insertInto(qualified_name, overwrite=True)
    # Dynamic overwrite skips partitions with no rows, so truncate them (not needed if unpartitioned).
    staged_df.drop(*partition_cols).filter("false").createTempView("nothing")
    for values in affected_partitions - staged_partitions - {()}:
        literals = (
            "NULL" if value is None else text_literal(value) for value in values
        )
        partition_spec = ", ".join(
            f"`{column}` = {value}" for column, value in zip(partition_cols, literals)
        )
        staged_df.sparkSession.sql(
            f"INSERT OVERWRITE {qualified_name} PARTITION ({partition_spec}) TABLE nothing"
        )
    spark.catalog.refreshTable(table_name)
    spark.range(0, 1, 1, 1).write.parquet(f"{rewrite_path}/done", "append")


def _partition(partition_cols: list[str]) -> Column:
    values = array(*(col(column).cast("string") for column in partition_cols))
    return values.cast("array<string>").alias("_partition")


def _stage_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch path and read it back, breaking its lineage to the target table."""
    staging_path = make_scratch_path(df.sparkSession, "staged")
    df.write.parquet(staging_path)
    return _read_in_write_session(df.sparkSession, staging_path, df.schema)


def _read_in_write_session(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read ``path`` in a new session configured for table inserts.

    Inserts use session-level config, so a separate session avoids modifying the caller's.
    """
    write_session = spark.newSession()
    write_session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_session.conf.set(*get_isolated_staging_option())
    return write_session.read.schema(schema).parquet(path)


def _get_table_metadata(spark: SparkSession, table_name: str) -> dict[str, str]:
    rows = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    return {row.col_name: row.data_type for row in rows}


def _align_to_table_schema(df: DataFrame, table_name: str) -> DataFrame:
    table_schema = df.sparkSession.table(table_name).schema
    columns = (
        col(field.name) if field.name in df.columns else lit(None)
        for field in table_schema
    )
    return df.select(
        *(
            column.cast(f.dataType).alias(f.name)
            for column, f in zip(columns, table_schema)
        )
    )


def _get_qualified_name(spark: SparkSession, table_name: str) -> str:
    table = spark.catalog.getTable(table_name)
    return ".".join(
        f"`{part}`" for part in (table.catalog, *table.namespace, table.name)
    )
