"""Builders for small input tables. All rows are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallywick.sources import schemas

MINUTE = timedelta(minutes=1)
NOON = datetime(2022, 7, 4, 12)

SCHEMAS = (
    schemas.FEED_ARRIVALS,
    schemas.MESSAGE_ARRIVALS,
    schemas.EXPERIMENTS,
    schemas.ALERT_CANDIDATES,
    schemas.ALERTS_LOG,
    schemas.METRIC_CATALOG,
    schemas.ALERT_ROUTES,
    schemas.ALERT_OWNERS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_event(
    user_id: int = 1, time: datetime = NOON, action: str | None = "view", **columns
) -> dict:
    """Build a feed or message event row, using defaults for unspecified columns."""
    defaults = {
        "post_id": 1,
        "receiver_id": 2,
        "gender": 1,
        "age": 20,
        "os": "iOS",
        "exp_group": 1,
    }
    row = {"user_id": user_id, "time": time, "action": action, "ingested_at": time}
    return row | defaults | columns


def check(time: datetime, metric: str = "likes", is_alert: int = 1, **columns) -> dict:
    """Build a row for the ``alerts_log`` or ``alert_candidates`` table."""
    numeric_defaults = {
        name: 1.0
        for name, dtype in schemas.ALERTS_LOG.columns.items()
        if dtype == "double"
    }
    labels = {
        "slice": "total",
        "group_level": "total",
        "metric": metric,
        "metric_name": metric,
    }
    return numeric_defaults | labels | {"time": time, "is_alert": is_alert} | columns


def make_arrow_table(ddl: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the schema ``ddl`` from named or positional rows."""
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def make_feed_df(spark: SparkSession, rows: Iterable[Mapping] = ()) -> DataFrame:
    return make_df(spark, schemas.FEED_ARRIVALS.ddl, rows)


def make_messages_df(spark: SparkSession, rows: Iterable[Mapping] = ()) -> DataFrame:
    return make_df(spark, schemas.MESSAGE_ARRIVALS.ddl, rows)


def make_alert_log_df(spark: SparkSession, rows: Iterable[Mapping] = ()) -> DataFrame:
    return make_df(spark, schemas.ALERTS_LOG.ddl, rows)


def write_data_dir(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for schema in SCHEMAS:
        table = make_arrow_table(schema.ddl, tables.get(schema.table, ()))
        pq.write_table(table, data_dir / f"{schema.table}.parquet")
    return str(data_dir)


def list_data_files(table_dir: str | Path) -> set[Path]:
    """List a table's non-hidden data files.

    Spark generates new file names on every write, so an unchanged set means no rewrite.
    """
    files = (path.relative_to(table_dir) for path in Path(table_dir).rglob("part-*"))
    return {path for path in files if not path.parts[0].startswith("_")}


def count_rows_by_file(table_dir: str | Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under a directory, including hidden paths."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(table_dir).rglob("part-*.parquet")
    }


def make_edge_case_tables() -> dict[str, list]:
    """Generate all tables with nulls, duplicates, extreme IDs, malformed text and boundary timestamps."""
    rng = random.Random(7)
    user_ids = [0, -1, 2**31, 2**63 - 1, -(2**63), *range(100, 160)]
    # Deliberately malformed os values, including a SQL injection attempt.
    malformed_os_values = [
        None,
        "",
        "ios",
        " iOS",
        "ｉOS",
        "0",
        "total",
        "iOS' OR '1'='1",
        'a,"b"\\\n' * 200,
    ]
    ingestion_delays = [-60, 0, 5, 5, 5, 1800, 1801, 250_000]
    boundary_times = [
        datetime(2022, *month_day, *hour_minute)
        for month_day in [(6, 5), (6, 13), (6, 20), (6, 28), (7, 3), (7, 4), (7, 5)]
        for hour_minute in [
            (0, 0),
            (1, 0),
            (17, 30),
            (17, 45),
            (18, 0),
            (18, 7),
            (18, 15),
            (23, 45),
        ]
    ]
    dst_gap_time = datetime(2022, 3, 13, 2, 30)

    def random_timestamp() -> datetime:
        if rng.random() < 0.3:
            boundary = rng.choice([*boundary_times, dst_gap_time])
            return boundary + rng.choice([-1, 0, 1]) * timedelta.resolution
        day = datetime(2022, 6, 3) + timedelta(
            rng.choice([n for n in range(33) if n != 20])
        )
        return day + timedelta(
            hours=rng.choice([0, 1, 17, 23]), seconds=rng.randrange(3600)
        )

    def random_event() -> dict:
        user_id = rng.choice([7, rng.choice(user_ids), rng.choice(user_ids)])
        time = random_timestamp()
        return make_event(
            user_id,
            time,
            rng.choice(
                ["view"] * 9 + ["like"] * 4 + [None, "", "View", "like ", "share"]
            ),
            post_id=rng.choice([None, 2**40, *range(22)]),
            receiver_id=rng.choice(
                [None, user_id, 999, rng.choice(user_ids), rng.choice(user_ids)]
            ),
            gender=rng.choice([None, 0, 1, 1]),
            age=rng.choice([None, -1, 0, 25, 25, 999]),
            os=rng.choice(["iOS", "Android", rng.choice(malformed_os_values)]),
            exp_group=rng.choice([user_id % 4] * 8 + [None, rng.randrange(5)]),
            ingested_at=time + timedelta(seconds=rng.choice(ingestion_delays)),
        )

    def random_check(interval: timedelta) -> dict:
        segment = rng.choice(
            [("total", "total"), ("os", "iOS"), ("os", "iOS "), ("post", '"é\\')]
        )
        return check(
            datetime(2022, 7, 5, 19)
            - rng.randrange(timedelta(days=10) // interval) * interval,
            rng.choice(["likes", "likes", "ctr", "unheard of"]),
            rng.choice([0, 0, 1]),
            slice=segment[0],
            group_level=segment[1],
            metric_name=rng.choice(["a", "Z", "é"]),
            **{f"day_{n}_value": rng.choice([0.0, 1.0, 2.0, 5.0]) for n in (0, 1, 7)},
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 10)

    feed_rows = [
        row
        for _ in range(4000)
        if (row := random_event())["time"].date() != date(2022, 7, 1)
    ]
    message_rows = [
        row
        for _ in range(1200)
        if (row := random_event())["time"].date() != date(2022, 7, 2)
    ]
    like_without_view = make_event(5, datetime(2022, 6, 14, 9), "like", exp_group=9)
    return {
        "feed_actions": add_duplicates([*feed_rows, like_without_view]),
        "message_actions": add_duplicates(message_rows),
        "alert_candidates": add_duplicates(
            [random_check(2.5 * MINUTE) for _ in range(1500)]
        ),
        "alerts_log": add_duplicates([random_check(45 * MINUTE) for _ in range(1500)]),
        "experiments": [
            (1, date(2022, 6, 13), date(2022, 6, 19), 1, 2),
            (2, date(2022, 6, 21), None, 3, 0),
            (3, date(2022, 6, 13), date(2022, 6, 19), 1, 1),
            (4, date(2022, 6, 19), date(2022, 6, 13), 1, 2),
            (5, date(2000, 1, 1), date(9999, 12, 31), 9, 4),
            (6, date(2022, 6, 24), date(2022, 6, 24), 2, 77),
        ],
        "metric_catalog": [
            ("likes", "Likes ♥", "feed_actions", "likes", None),
            ("rpu", "Rows per user", "feed_actions", "rows", "users"),
            ("vpl", "Views per like", "feed_actions", "views", "likes"),
            ("message_views", "Always 0", "message_actions", "views", None),
            ("unknown_measure", "?", "message_actions", "rows", "Users"),
            ("unknown_log", "?", "Feed_actions", "rows", None),
        ],
        "alert_routes": [
            (
                "total",
                "likes",
                "feed",
                "https://charts.example/1",
                "https://boards.example/1",
            ),
            ("os", "likes", None, None, "https://boards.example/2"),
        ],
        "alert_owners": [
            ("metric", "likes", "a"),
            ("slice", "os", "a"),
            ("slice", "ctr", "b"),
        ],
    }
