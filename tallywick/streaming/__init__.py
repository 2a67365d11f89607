"""Structured Streaming queries over Parquet directories for the monitors and incremental tables.

Every ``start_*`` function returns the running query. Without ``every``, it processes the available
files and stops; with a trigger interval such as ``"1 minute"``, it keeps running. When restarted
from the same ``checkpoint``, it resumes without losing or duplicating output. A checkpoint is tied
to its output: to start from scratch, use new locations for both.
"""
