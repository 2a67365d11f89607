"""Tests for idempotent table writes and recovery from failed writes."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import desc

from tallywick.functions.clock import Period
from tallywick.sources import alert_log, outbox, tables
from tallywick.sources.schemas import SchemaError
from tests.builders import (
    MINUTE,
    NOON,
    make_arrow_table,
    check,
    make_alert_log_df,
    list_data_files,
    make_df,
)
from tests.compare import assert_rows_equal

PARTITIONED_DDL = "id bigint, amount bigint, part int"
LOG_DDL = "time timestamp_ntz, name string"


def test_only_written_partitions_are_replaced(spark, output):
    tables.replace_partitions(
        make_df(spark, PARTITIONED_DDL, [(1, 1, 1), (2, 2, 2)]), output, "part"
    )
    tables.replace_partitions(
        make_df(spark, PARTITIONED_DDL, [(3, 3, 2)]), output, "part"
    )
    assert_rows_equal(
        tables.read_table_or_empty(spark, output, PARTITIONED_DDL),
        [(1, 1, 1), (3, 3, 2)],
    )


def test_failed_write_leaves_partition_unchanged(spark, output):
    tables.replace_partitions(
        make_df(spark, PARTITIONED_DDL, [(1, 1, 1)]), output, "part"
    )
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "id", "IF(id < 3, id, raise_error('stop')) AS amount", "1 AS part"
    )
    with pytest.raises(PySparkException):
        tables.replace_partitions(failing_df, output, "part")
    assert_rows_equal(
        tables.read_table_or_empty(spark, output, PARTITIONED_DDL), [(1, 1, 1)]
    )


def test_append_skips_existing_keys_across_months_including_null_keys(spark, output):
    june = (datetime(2022, 6, 30, 23, 59), None)
    july = (datetime(2022, 7, 1), "a")
    far_future = (datetime(9999, 12, 31), "b")
    for rows in ([june], [june, july, far_future], [july, far_future], []):
        tables.append_missing(make_df(spark, LOG_DDL, rows), output, ["time", "name"])
    assert_rows_equal(tables.read_log(spark, output, LOG_DDL), [june, july, far_future])
    for first_day, expected in [(1, [july]), (2, [])]:
        period = Period.days(date(2022, 7, first_day), date(2022, 8, 21))
        assert_rows_equal(tables.read_log(spark, output, LOG_DDL, period), expected)


def test_files_staged_by_killed_append_are_not_committed(spark, output):
    # Mimic the staging layout of a finished task whose job has not committed yet.
    staging_dir = Path(
        output, "_temporary/0/task_202207050000_0001_m_000000/month=2022-07-01"
    )
    staging_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(LOG_DDL, [(NOON, "a")]),
        staging_dir / "part-00000-killed.parquet",
    )
    tables.append_missing(
        make_df(spark, LOG_DDL, [(NOON, "a")]), output, ["time", "name"]
    )
    assert_rows_equal(tables.read_log(spark, output, LOG_DDL), [(NOON, "a")])


def test_empty_rerun_clears_only_its_own_partition(spark, output):
    for run in ("a", "b"):
        tables.write_run(make_df(spark, PARTITIONED_DDL, [(1, 1, 1)]), output, run)
    files_before = list_data_files(f"{output}/run=a")
    tables.write_run(make_df(spark, PARTITIONED_DDL, []), output, "b")
    assert_rows_equal(spark.read.parquet(output), [(1, 1, 1, "a")])
    assert list_data_files(f"{output}/run=a") == files_before


def test_empty_export_contains_only_header(spark, output):
    for size in (5, 0):
        tables.export_csv(spark.range(size), output, "2022-07-05", "id")
    (file,) = list_data_files(output)
    assert Path(output, file).read_text() == "id\n"
    assert tables.read_csv_export(spark, output, "2022-07-05", "id bigint").isEmpty()


def test_export_writes_single_sorted_file_and_overwrites_on_rerun(spark, output):
    for size in (50, 30):
        shuffled = spark.range(size).repartition(5).sortWithinPartitions(desc("id"))
        tables.export_csv(shuffled, output, "2022-07-05", "id")
    (file,) = list_data_files(output)
    with open(Path(output, file), newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["id"], *([str(n)] for n in range(30))]
    assert (
        tables.read_csv_export(spark, output, "2022-07-05", "id bigint").count() == 30
    )


def test_outbox_deduplicates_messages_even_if_text_changes(spark, output):
    for text in ("DAU: 10", "DAU: 11"):
        outbox.send(
            make_df(spark, outbox.OUTBOX.ddl, [(NOON, "c", "digest", text, "daily")]),
            output,
        )
    assert_rows_equal(outbox.read(spark, output).select("text"), [("DAU: 10",)])


def test_alert_log_deduplication_prefers_fired_alert_and_fills_nulls(spark, output):
    duplicate_checks = [
        check(NOON, is_alert=0, day_0_value=9.0),
        check(NOON, day_0_value=None),
    ]
    alert_log.append(make_alert_log_df(spark, duplicate_checks), output)
    later_checks = [
        check(NOON, day_0_value=5.0),
        check(NOON + 15 * MINUTE, is_alert=None),
    ]
    alert_log.append(make_alert_log_df(spark, later_checks), output)
    stored = alert_log.read(spark, output).select("time", "day_0_value", "is_alert")
    assert_rows_equal(stored, [(NOON, 0.0, 1), (NOON + 15 * MINUTE, 1.0, 0)])


def test_alert_log_rejects_missing_column_and_unpartitioned_directory(spark, output):
    checks = make_alert_log_df(spark, [check(NOON)])
    with pytest.raises(SchemaError, match="day_7_diff is missing"):
        alert_log.append(checks.drop("day_7_diff"), output)
    assert not Path(output).exists()
    checks.write.parquet(output)
    with pytest.raises(SchemaError, match="month is missing"):
        alert_log.validate_log(spark, output)
