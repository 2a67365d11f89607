"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tallywick import cli
from tallywick.functions.clock import Period
from tallywick.jobs import loads
from tallywick.operators.monitoring.day_week import RuleSet
from tallywick.operators.monitoring.metrics import BY_OS
from tallywick.plans import folder, warehouse_sql
from tallywick.sources import tables
from tests.compare import assert_matches_sql


def parse(line: str) -> dict:
    return vars(cli.build_parser().parse_args(line.split()))


def test_parser_converts_option_types_and_omits_unset_options():
    assert parse(
        "ab-study --feed f --period 2022-06-13:2022-06-19 --arms 1:2 --output o"
    ) == {
        "command": "ab-study",
        "feed": "f",
        "period": Period.days(date(2022, 6, 13), date(2022, 6, 19)),
        "arms": (1, 2),
        "output": "o",
    }
    monitor_command = "day-week-monitor --now 2022-07-05T18:07 --feed f --messages m --log l --output o"
    options = parse(f"{monitor_command} --rules os:likes,os:shares --cooldown 90")
    assert options["rules"] == [RuleSet.of(BY_OS, "likes"), RuleSet(BY_OS, ("shares",))]
    assert options["cooldown"] == timedelta(minutes=90)


@pytest.mark.parametrize(
    "line",
    [
        "feed-report --feed f",
        "backfill --feed f --messages m --target t --period 2022-07-05:2022-07-04",
    ],
)
def test_exits_on_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse(line)


def test_daily_load_runs_on_intake_output(spark, odd_dir, output):
    feed_path, messages_path = folder.get_log_paths(odd_dir)
    cli.main(
        ["intake", "--feed", feed_path, "--messages", messages_path, "--output", output]
    )
    input_args = ["--feed", f"{output}/feed", "--messages", f"{output}/messages"]
    cli.main(
        [
            "daily-load",
            "--run-date",
            "2022-07-05",
            *input_args,
            "--target",
            f"{output}/rollup",
        ]
    )
    rollup_df = tables.read_table_or_empty(spark, f"{output}/rollup", loads.ROLLUP.ddl)
    assert_matches_sql(rollup_df, odd_dir, warehouse_sql.DAILY_ACTIVITY_ETL)


def test_prints_query_results_and_error_messages(spark, odd_dir, output, capsys):
    cli.main(["query", "--name", "exploration.log_freshness", "--data-dir", odd_dir])
    assert "newest_arrival" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query reporting.nothing"):
        cli.main(["query", "--name", "reporting.nothing", "--data-dir", odd_dir])
    invalid_feed_args = ["--feed", f"{odd_dir}/message_actions.parquet"]
    with pytest.raises(SystemExit, match="action is missing"):
        cli.main(
            [
                "feed-report",
                "--run-date",
                "2022-07-05",
                *invalid_feed_args,
                "--output",
                output,
            ]
        )
