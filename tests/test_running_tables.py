"""Tests that incremental tables stay correct, with bounded cost per load, as loads accumulate."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallywick.sources import running, tables
from tallywick.sources.running import IncrementalAggregateTable
from tallywick.sources.schemas import ALERT_CANDIDATES, EXPERIMENTS, FEED
from tallywick.streaming import cooldown, running_tables
from tests.builders import (
    MINUTE,
    NOON,
    make_arrow_table,
    check,
    make_event,
    make_df,
    count_rows_by_file,
)
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("side_by_side")

AMOUNTS_DDL = "id bigint, amount bigint"


def make_amounts_table(spark, path):
    return IncrementalAggregateTable(
        spark, path, AMOUNTS_DDL, ["id"], {"amount": "sum"}
    )


def test_loads_are_idempotent_and_accumulate_across_compaction(spark, output):
    amounts = make_amounts_table(spark, output)
    expected = Counter()
    for load in range(1, 10):
        changes = {load % 3: load, 100 + load: 1}
        expected.update(changes)
        for load_number in (load, load, 1):
            amounts.add(make_df(spark, AMOUNTS_DDL, changes.items()), load_number)
    assert_rows_equal(amounts.read(), expected.items())
    lookup_keys = make_df(spark, "id bigint", [(0,), (0,), (109,), (5,)])
    assert_rows_equal(amounts.lookup(lookup_keys), [(0, 18), (109, 1)])
    assert len({Path(file).parent for file in amounts.read().inputFiles()}) == 2


def test_each_load_is_in_exactly_one_directory_and_directory_count_is_bounded():
    loads_per_dir: dict[str, int] = {}
    for load in range(1, 5000):
        before, after = set(running._iter_load_dirs(load - 1)), list(
            running._iter_load_dirs(load)
        )
        assert after[0] not in before and set(after[1:]) <= before and len(after) < 30
        loads_per_dir[after[0]] = 1 + sum(
            loads_per_dir[load_dir] for load_dir in before - set(after)
        )
        assert sum(loads_per_dir[load_dir] for load_dir in after) == load


def test_interrupted_load_is_not_visible_and_sequence_gap_is_rejected(
    spark, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    amounts = make_amounts_table(spark, output)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "write_run", raise_interrupted)
        amounts.add(make_df(spark, AMOUNTS_DDL, [(1, 5)]), 1)
    assert amounts.read().isEmpty()
    with pytest.raises(ValueError, match="expects load 1"):
        amounts.add(make_df(spark, AMOUNTS_DDL, [(1, 6)]), 2)
    amounts.add(make_df(spark, AMOUNTS_DDL, [(1, 7)]), 1)
    assert_rows_equal(amounts.read(), [(1, 7)])


def units_stream(spark, inbox, target, checkpoint):
    experiments = make_df(spark, EXPERIMENTS.ddl, [(1, date(2022, 7, 1), None, 1, 2)])
    return running_tables.start_experiment_units(
        spark, inbox, experiments, target, checkpoint
    )


def feed_rows(users, time):
    return make_arrow_table(FEED.ddl, [make_event(user, time) for user in range(users)])


def candidate_rows(checks, time):
    return make_arrow_table(
        ALERT_CANDIDATES.ddl, [check(time, f"metric {n}") for n in range(checks)]
    )


@pytest.mark.parametrize(
    ("start", "rows", "written"),
    [
        (units_stream, feed_rows, 11),
        (cooldown.start_alert_cooldown, candidate_rows, 21),
        (running_tables.start_daily_kpis, feed_rows, 4),
    ],
)
def test_rows_written_by_small_batch_are_independent_of_table_size(
    spark, tmp_path, start, rows, written
):
    for initial_size in (100, 1000):
        inbox, target, checkpoint = (
            tmp_path / f"{name}-{initial_size}" for name in "itc"
        )
        inbox.mkdir()
        for batch_id, size in enumerate((initial_size, 10)):
            existing_files = count_rows_by_file(target)
            pq.write_table(
                rows(size, NOON + batch_id * 300 * MINUTE),
                inbox / f"{batch_id}.parquet",
            )
            start(spark, str(inbox), str(target), str(checkpoint)).awaitTermination()
        assert (
            sum(
                n
                for file, n in count_rows_by_file(target).items()
                if file not in existing_files
            )
            == written
        )


def test_state_deduplicates_users_across_batches(spark, tmp_path, output):
    (inbox := tmp_path / "inbox").mkdir()
    for batch_id in range(30):
        pq.write_table(
            feed_rows(50, NOON + batch_id * MINUTE), inbox / f"{batch_id}.parquet"
        )
    query = running_tables.start_daily_kpis(
        spark, str(inbox), output, f"{tmp_path}/checkpoint", 1
    )
    query.awaitTermination()
    kpis = tables.read_table_or_empty(spark, output, running_tables.DAILY_KPIS_DDL)
    assert_rows_equal(kpis, [(NOON.date(), 50, 1, 1500, 0, 0.0)])
    row_counts = [
        count_rows_by_file(Path(output, "_state/members", name))
        for name in running._iter_load_dirs(30)
    ]
    assert (
        sum(sum(by_file.values()) for by_file in row_counts) == 51
        and sum(map(len, row_counts)) < 10
    )
