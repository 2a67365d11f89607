"""Streams give the same result wherever batches are cut, across restarts and replayed batches."""

from __future__ import annotations

import shutil
from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from tallywick.jobs import monitors
from tallywick.plans import folder, streams_sql
from tallywick.sources import alert_log, outbox, tables
from tallywick.sources.schemas import ALERT_CANDIDATES, FEED_ARRIVALS, SchemaError
from tallywick.streaming import common, cooldown, day_week, intraday, running_tables
from tests.ahead import run_cases_in_background
from tests.builders import (
    MINUTE,
    NOON,
    make_arrow_table,
    check,
    make_event,
    count_rows_by_file,
)
from tests.compare import assert_matches_sql, assert_rows_equal

# In the middle of a busy hour, one bucket later, and at the same point of the next day.
BATCH_CUTOFFS = [
    datetime(2022, 7, 4, 17, 52),
    datetime(2022, 7, 4, 18, 8),
    datetime(2022, 7, 5, 17, 50),
]
ARRIVAL_COLUMNS = {"feed_actions": "ingested_at", "message_actions": "ingested_at"}


class StreamReplayer:
    """Lands a folder's tables in pieces, and runs a stream after each piece."""

    def __init__(self, data_dir: str, root: Path):
        self.data_dir = data_dir
        self.root = root
        self.output = str(root / "output")

    def inbox(self, table: str) -> str:
        (self.root / table).mkdir(exist_ok=True)
        return str(self.root / table)

    @property
    def logs(self) -> list[str]:
        return [self.inbox("feed_actions"), self.inbox("message_actions")]

    def run(self, start: Callable[[str], StreamingQuery], **order_by: str) -> None:
        """Each restart finds its last batch uncommitted, as after a crash, and so replays it."""
        for piece, (since, until) in enumerate(
            pairwise([datetime.min, *BATCH_CUTOFFS, datetime.max])
        ):
            for table, column in order_by.items():
                within = (pc.field(column) >= since) & (pc.field(column) < until)
                rows = pq.read_table(f"{self.data_dir}/{table}.parquet").filter(within)
                pq.write_table(rows, f"{self.inbox(table)}/{piece}.parquet")
            checkpoint = self.root / f"checkpoint-{piece}"
            if piece:
                copy_without_last_commit(
                    self.root / f"checkpoint-{piece - 1}", checkpoint
                )
            start(str(checkpoint)).awaitTermination()


def copy_without_last_commit(checkpoint: Path, copy: Path) -> None:
    last = max(int(commit.name) for commit in (checkpoint / "commits").glob("[0-9]*"))

    def skipped(directory: str, _names: list[str]) -> list[str]:
        return [str(last), f".{last}.crc"] if directory.endswith("commits") else []

    shutil.copytree(checkpoint, copy, ignore=skipped)


def intraday_metrics(spark, delivery):
    start = partial(
        intraday.start_intraday_metrics, spark, *delivery.logs, delivery.output
    )
    delivery.run(start, **ARRIVAL_COLUMNS)
    stored = tables.read_table_or_empty(spark, delivery.output, intraday.INTRADAY_DDL)
    assert_matches_sql(stored, delivery.data_dir, streams_sql.STREAM_INTRADAY_METRICS)


def band_alerts(spark, delivery):
    today = datetime(2022, 7, 5)
    output = delivery.output
    bands = f"{output}/bands"
    monitors.store_bands(
        spark, today.date(), *folder.get_log_paths(delivery.data_dir), bands
    )
    start = partial(
        intraday.start_band_alerts, spark, *delivery.logs, bands, today, output
    )
    delivery.run(start, **ARRIVAL_COLUMNS)
    checks = tables.read_log(spark, f"{output}/band_checks", intraday.BAND_CHECKS_DDL)
    assert_matches_sql(checks, delivery.data_dir, streams_sql.STREAM_BAND_ALERTS)
    alerts = checks.filter("is_alert = 1").select("ts", "metric").collect()
    assert alerts
    assert_rows_equal(
        outbox.read(spark, f"{output}/outbox").select("time", "subject"), alerts
    )


def band_alerts_on_rocksdb(spark, delivery):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.streaming.stateStore.providerClass", common.ROCKSDB_PROVIDER
    )
    band_alerts(session, delivery)
    assert any(delivery.root.glob("checkpoint-3/state/0/*/*.zip"))


def day_week_monitor(spark, delivery):
    log = f"{delivery.output}/log"
    start = partial(
        day_week.start_day_week_monitor, spark, *delivery.logs, log, delivery.output
    )
    delivery.run(start, **ARRIVAL_COLUMNS)
    checks = alert_log.read(spark, log)
    assert_matches_sql(checks, delivery.data_dir, streams_sql.STREAMED_ALERT_LOG)
    fired = checks.filter("is_alert = 1").select("time")
    assert_rows_equal(
        outbox.read(spark, f"{delivery.output}/outbox").select("time"), fired
    )


def alert_cooldown(spark, delivery):
    inbox = delivery.inbox("alert_candidates")
    start = partial(cooldown.start_alert_cooldown, spark, inbox, delivery.output)
    delivery.run(start, alert_candidates="time")
    decisions = tables.read_log(spark, delivery.output, cooldown.DECISIONS_DDL)
    assert_matches_sql(decisions, delivery.data_dir, streams_sql.STREAM_ALERT_COOLDOWN)


def daily_kpis(spark, delivery):
    inbox = delivery.inbox("feed_actions")
    start = partial(running_tables.start_daily_kpis, spark, inbox, delivery.output)
    delivery.run(start, feed_actions="ingested_at")
    stored = tables.read_table_or_empty(
        spark, delivery.output, running_tables.DAILY_KPIS_DDL
    )
    assert_matches_sql(stored, delivery.data_dir, streams_sql.STREAM_DAILY_KPIS)


def experiment_units(spark, delivery):
    sources = delivery.inbox("feed_actions"), f"{delivery.data_dir}/experiments.parquet"
    start = partial(
        running_tables.start_experiment_units, spark, *sources, delivery.output
    )
    delivery.run(start, feed_actions="ingested_at")
    stored = running_tables.read_experiment_units(spark, delivery.output)
    assert_matches_sql(stored, delivery.data_dir, streams_sql.STREAM_EXPERIMENT_UNITS)


SCENARIOS = [
    intraday_metrics,
    band_alerts,
    band_alerts_on_rocksdb,
    day_week_monitor,
    alert_cooldown,
    daily_kpis,
    experiment_units,
]


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, tmp_path_factory):
    def play(scenario):
        scenario(
            spark, StreamReplayer(odd_dir, tmp_path_factory.mktemp(scenario.__name__))
        )

    yield from run_cases_in_background(
        request, test_batches_restarts_and_replays_change_nothing, play
    )


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_batches_restarts_and_replays_change_nothing(outcomes, scenario):
    outcomes(scenario=scenario)


def test_a_backlog_in_uneven_files_leaves_only_the_open_buckets(
    spark, sample_dir, tmp_path
):
    delivery = StreamReplayer(sample_dir, tmp_path)
    for table, cuts in {
        "feed_actions": (5, 100_000),
        "message_actions": (20_000,),
    }.items():
        rows = pq.read_table(f"{sample_dir}/{table}.parquet")
        for start, end in pairwise((0, *cuts, len(rows))):
            pq.write_table(rows[start:end], f"{delivery.inbox(table)}/{start}.parquet")
    places = delivery.output, str(tmp_path / "checkpoint")
    intraday.start_intraday_metrics(spark, *delivery.logs, *places).awaitTermination()
    stored = tables.read_table_or_empty(spark, delivery.output, intraday.INTRADAY_DDL)
    assert_matches_sql(stored, sample_dir, streams_sql.STREAM_INTRADAY_METRICS)
    state = f"{delivery.output}/_state/open_visits"
    assert spark.read.parquet(state).select("ts").distinct().count() <= 3
    assert (
        sum(count_rows_by_file(state).values()) < 500
        and not (tmp_path / "checkpoint/state").exists()
    )


def test_an_outage_is_logged_as_checks_without_values(spark, tmp_path):
    delivery = StreamReplayer("", tmp_path)
    log = str(tmp_path / "log")
    for number, minutes in enumerate((0, 120)):
        rows = make_arrow_table(
            FEED_ARRIVALS.ddl, [make_event(time=NOON + minutes * MINUTE)]
        )
        pq.write_table(rows, f"{delivery.inbox('feed_actions')}/{number}.parquet")
        places = log, delivery.output, str(tmp_path / "checkpoint")
        day_week.start_day_week_monitor(
            spark, *delivery.logs, *places
        ).awaitTermination()
    logged = alert_log.read(spark, log).groupBy("time").count()
    assert_rows_equal(
        logged, [(NOON + minutes * MINUTE, 15) for minutes in range(0, 90, 15)]
    )


def test_the_monitor_streams_ask_only_for_the_columns_that_they_use(spark, tmp_path):
    def logs(name: str, *columns: str) -> list[str]:
        (tmp_path / name).mkdir()
        feed, messages = StreamReplayer("", tmp_path / name).logs
        rows = make_arrow_table(
            FEED_ARRIVALS.ddl, [make_event(), make_event(time=NOON + 45 * MINUTE)]
        )
        shared = ["user_id", "time", "ingested_at", *columns]
        pq.write_table(rows.select([*shared, "action"]), f"{feed}/0.parquet")
        pq.write_table(rows.select(shared), f"{messages}/0.parquet")
        return [feed, messages]

    plain = logs("plain")
    with_os = logs("with-os", "os")
    target = f"{tmp_path}/metrics"
    log = f"{tmp_path}/log"
    intraday.start_intraday_metrics(
        spark, *plain, target, f"{tmp_path}/first"
    ).awaitTermination()
    stored = tables.read_table_or_empty(spark, target, intraday.INTRADAY_DDL)
    assert_rows_equal(stored.select("ts", "views", "messages"), [(NOON, 1, 1)])

    places = log, f"{tmp_path}/output", f"{tmp_path}/second"
    with pytest.raises(SchemaError, match="feed_actions: column os is missing$"):
        day_week.start_day_week_monitor(spark, *plain, *places)
    day_week.start_day_week_monitor(spark, *with_os, *places).awaitTermination()
    assert_rows_equal(alert_log.read(spark, log).groupBy("time").count(), [(NOON, 15)])


def test_a_repeat_is_decided_once_and_a_straggler_is_suppressed(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    checkpoint = str(tmp_path / "checkpoint")
    inbox.mkdir()
    for number, minutes in enumerate([(0, 60), (0, 60, -600, 165)]):
        candidates = make_arrow_table(
            ALERT_CANDIDATES.ddl, [check(NOON + n * MINUTE) for n in minutes]
        )
        pq.write_table(candidates, inbox / f"{number}.parquet")
        cooldown.start_alert_cooldown(
            spark, str(inbox), output, checkpoint
        ).awaitTermination()
    assert_rows_equal(
        tables.read_log(spark, output, cooldown.DECISIONS_DDL).select(
            "time", "is_alert"
        ),
        [
            (NOON + n * MINUTE, fired)
            for n, fired in {-600: 0, 0: 1, 60: 0, 165: 1}.items()
        ],
    )


def test_a_stream_can_start_before_any_file_and_leaves_the_session_as_it_was(
    spark, tmp_path
):
    session = spark.newSession()
    delivery = StreamReplayer("", tmp_path)
    session.conf.unset("spark.sql.shuffle.partitions")
    places = delivery.output, str(tmp_path / "checkpoint")
    query = intraday.start_intraday_metrics(
        session, *delivery.logs, *places, every="1 second"
    )
    try:
        rows = make_arrow_table(
            FEED_ARRIVALS.ddl, [make_event(), make_event(time=NOON + 45 * MINUTE)]
        )
        pq.write_table(rows, tmp_path / "landing.parquet")
        (tmp_path / "landing.parquet").rename(tmp_path / "feed_actions" / "0.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    stored = tables.read_table_or_empty(spark, delivery.output, intraday.INTRADAY_DDL)
    assert_rows_equal(stored.select("ts", "views"), [(NOON, 1)])
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None
