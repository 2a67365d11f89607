"""Tests for reading sources with schema enforcement."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tallywick.sources.readers import Location, read_stream, read_table, run_statement
from tallywick.sources.schemas import FEED, MESSAGES, SchemaError
from tests.builders import make_event, make_feed_df, make_messages_df
from tests.compare import assert_rows_equal


@pytest.fixture
def feed(spark):
    rows = [
        make_event(2**40, os='a,"b" é'),
        make_event(2, action=None, post_id=None, age=None),
    ]
    return make_feed_df(spark, rows).select(*FEED.columns)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, feed):
    invalid_df = feed.drop("action").withColumn("time", feed.time.cast("timestamp"))
    with pytest.raises(
        SchemaError, match="action is missing; column time is timestamp,"
    ):
        read_table(spark, invalid_df, FEED)


def test_widens_narrow_integers_and_drops_extra_columns(spark, feed):
    source_df = feed.withColumns(
        {"gender": feed.gender.cast("tinyint"), "city": feed.os}
    )
    assert read_table(spark, source_df, FEED).dtypes == list(FEED.columns.items())


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_files_round_trip_regardless_of_column_order(spark, feed, output, file_format):
    feed.select(*reversed(feed.columns)).write.save(output, file_format, header=True)
    assert_rows_equal(read_table(spark, f"{file_format}:{output}", FEED), feed)


def test_rejects_csv_with_missing_column(spark, feed, output):
    feed.drop("os").write.csv(output, header=True)
    with pytest.raises(SchemaError, match="os is missing"):
        read_table(spark, f"csv:{output}", FEED)


def test_reads_catalog_table_with_column_renames(spark):
    messages = make_messages_df(spark, [make_event(receiver_id=9)])
    messages.withColumnRenamed("receiver_id", "addressee").write.saveAsTable(
        "sent_messages"
    )
    source = Location("sent_messages", "table", renames={"addressee": "receiver_id"})
    assert read_table(spark, source, MESSAGES).first().receiver_id == 9


def test_uri_scheme_is_not_parsed_as_format():
    assert Location.parse("s3a://bucket/feed") == Location(
        "s3a://bucket/feed", "parquet"
    )
    assert Location.parse("orc:s3a://bucket/feed") == Location(
        "s3a://bucket/feed", "orc"
    )


def test_read_stream_validates_schema_of_existing_files(spark, feed, output):
    feed.drop("post_id").write.parquet(output)
    with pytest.raises(SchemaError, match="post_id is missing"):
        read_stream(spark, output, FEED)


def test_bound_parameters_prevent_sql_injection(spark):
    # Synthetic SQL injection payloads.
    payloads = ["iOS' OR '1'='1", "\\' OR true --", ":table"]
    rows = [make_event(), *(make_event(os=payload) for payload in payloads)]
    make_feed_df(spark, rows).createOrReplaceTempView("attacked")
    statement = "SELECT os FROM IDENTIFIER(:table) WHERE os = :os"
    for payload in payloads:
        assert_rows_equal(
            run_statement(spark, statement, "attacked", {"os": payload}), [(payload,)]
        )
    with pytest.raises(AnalysisException):
        run_statement(spark, statement, "attacked WHERE true --", {"os": "iOS"})
