"""Read inputs from files, catalog tables or any Spark connector, and validate their schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallywick.sources import files
from tallywick.sources.schemas import Schema

_FORMATS = ("parquet", "orc", "json", "csv", "table")


@dataclass(frozen=True)
class Location:
    """A table's location, format and read options.

    ``format`` is ``"table"`` for a catalog table, or the name of a Spark data source. Connectors
    such as ``jdbc`` take no ``path``, only ``options``, including ``preferTimestampNTZ``.
    ``renames`` maps source column names to the names in the declared schema.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, spec: str) -> Location:
        """Parse a spec like ``table:shop.feed`` or ``csv:/data/feed``; bare paths default to Parquet."""
        prefix, _, path = spec.partition(":")
        return cls(path, prefix) if prefix in _FORMATS and path else cls(spec)


Source = DataFrame | Location | str


def read_table(spark: SparkSession, source: Source, schema: Schema) -> DataFrame:
    """Read the declared columns of ``source``, or raise ``SchemaError`` listing the invalid ones.

    A date-typed ``event_date`` column, as added by the intake job, is preserved. It is assumed to
    be the date of ``time`` and enables partition pruning in period filters.
    """
    df = source if isinstance(source, DataFrame) else _load(spark, source, schema)
    if ("event_date", "date") in df.dtypes:
        schema = schema.plus(event_date="date")
    return schema.conform(df)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: Schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    Existing files are validated against the schema first, since a stream would silently read a
    missing column as nulls.
    """
    if files.has_data(spark, path):
        read_table(spark, path, schema)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema.ddl)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*schema.columns)


def run_statement(
    spark: SparkSession,
    statement: str,
    table_name: str,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run caller-supplied SQL with the table name and values bound as named parameters.

    The statement references the table as ``IDENTIFIER(:table)`` and values as ``:name``, which
    prevents SQL injection through either.
    """
    if params and "table" in params:
        raise ValueError("The parameter name 'table' is kept for the table itself.")
    return spark.sql(statement, args={"table": table_name, **(params or {})})


def _load(spark: SparkSession, source: Location | str, schema: Schema) -> DataFrame:
    location = Location.parse(source) if isinstance(source, str) else source
    if location.format == "table":
        df = spark.read.options(**location.options).table(location.path)
    elif location.format in ("csv", "json"):
        df = _load_text(spark, location, schema)
    else:
        df = spark.read.load(location.path, location.format, **location.options)
    return df.withColumnsRenamed(dict(location.renames)) if location.renames else df


def _load_text(spark: SparkSession, location: Location, schema: Schema) -> DataFrame:
    """Read CSV or JSON using the declared types, since these files only provide column names."""
    options = {"header": "true", "mode": "FAILFAST", **location.options}
    column_names = spark.read.load(location.path, location.format, **options).columns
    dtypes = (
        schema.columns.get(location.renames.get(name, name), "string")
        for name in column_names
    )
    ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in zip(column_names, dtypes))
    return spark.read.load(location.path, location.format, ddl, **options)
