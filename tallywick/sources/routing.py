"""Lookup tables for alert routing: metric display names, destinations and owners."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywick.sources import tables
from tallywick.sources.readers import Source, read_table
from tallywick.sources.schemas import ALERT_OWNERS, ALERT_ROUTES, METRIC_CATALOG, Schema


@dataclass(frozen=True)
class RoutingConfig:
    """Optional sources for the metric catalog, alert routes and alert owners tables."""

    catalog: Source | None = None
    routes: Source | None = None
    owners: Source | None = None

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read and validate the catalog, routes and owners; unset sources yield empty DataFrames."""

        def read_or_empty(source: Source | None, schema: Schema) -> DataFrame:
            if source is None:
                return tables.empty(spark, schema.ddl)
            return read_table(spark, source, schema)

        return (
            read_or_empty(self.catalog, METRIC_CATALOG),
            read_or_empty(self.routes, ALERT_ROUTES),
            read_or_empty(self.owners, ALERT_OWNERS),
        )
