"""Predefined queries over a data directory that stores each table as ``NAME.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Dates default to the values in
``defaults`` and can be overridden with keyword arguments. Queries that write output use a new path
under the shared checkpoint directory. Each module has a ``*_sql`` counterpart with equivalent
DuckDB SQL, which the tests use as an independent reference implementation.
"""
