"""A job's target table: either a Parquet directory or a catalog table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywick.sources import catalog, tables
from tallywick.sources.schemas import Schema


@dataclass(frozen=True)
class TargetTable:
    """A table at ``place`` (a path or ``table:NAME``), overwritten fully or by ``day`` partition."""

    spark: SparkSession
    place: str
    schema: Schema
    day: str | None = None

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read all rows, or only ``days``; return an empty DataFrame if the table does not exist.

        Raises ``SchemaError`` if a catalog table does not match the declared schema.
        """
        spark = self.spark
        ddl = self.schema.ddl
        table_name = catalog.parse_table_name(self.place)
        if table_name is None and days is None:
            return tables.read_table_or_empty(spark, self.place, ddl)
        if table_name is None:
            return tables.read_partitions(spark, self.place, ddl, self.day, days)
        if not spark.catalog.tableExists(table_name):
            return tables.empty(spark, ddl)
        spark.catalog.refreshTable(table_name)
        df = self.schema.conform(spark.table(table_name))
        return df if days is None else df.filter(col(self.day).isin(days))

    def replace_days(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for ``days``, emptying any that have no data in ``df``."""
        if table_name := self._prepared_table():
            catalog.replace(df, table_name, col(self.day).isin(days))
        else:
            tables.replace_values(
                df.hint("rebalance", self.day), self.place, self.day, days
            )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite a table that has no ``day`` partitioning, even if ``df`` is empty."""
        if table_name := self._prepared_table():
            catalog.replace(df, table_name, lit(True))
        else:
            tables.write_run(df, self.place, "current")

    def state_path(self, name: str) -> str:
        """Return a directory for job state about this table, hidden from the table's readers."""
        table_name = self._prepared_table()
        return f"{catalog.get_table_location(self.spark, table_name) if table_name else self.place}/_state/{name}"

    def _prepared_table(self) -> str | None:
        """Validate or create the catalog table and return its name; return ``None`` for a path."""
        table_name = catalog.parse_table_name(self.place)
        if table_name:
            self.read().write.saveAsTable(
                table_name, mode="ignore", partitionBy=self.day
            )
        return table_name
