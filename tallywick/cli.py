"""Command-line interface. Each job is a subcommand with options derived from its parameters."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywick.functions.clock import Period
from tallywick.jobs import loads, monitors, reports, studies
from tallywick.operators.monitoring.day_week import RuleSet
from tallywick.operators.monitoring.metrics import SLICES
from tallywick.plans import folder
from tallywick.session import build_session
from tallywick.sources.schemas import SchemaError
from tallywick.streaming import cooldown, day_week, intraday, running_tables


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a directory of tables."""
    module_name, _, function_name = name.partition(".")
    try:
        query = getattr(
            importlib.import_module(f"tallywick.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"There is no query {name} in tallywick.plans.") from None
    return query(spark, data_dir)


COMMANDS: dict[str, Callable] = {
    "intake": loads.intake,
    "daily-load": loads.daily_load,
    "backfill": loads.backfill,
    "restate-rollup": loads.restate_rollup,
    "store-user-days": loads.store_user_days,
    "merge-user-activity": loads.merge_user_activity,
    "show-user-activity": loads.read_user_activity,
    "store-user-sketches": loads.store_user_sketches,
    "feed-report": reports.feed_report,
    "app-report": reports.app_report,
    "retention-report": reports.retention_report,
    "feed-digest": reports.send_feed_digest,
    "app-digest": reports.send_app_digest,
    "export-top-posts": reports.export_top_posts,
    "aa-study": studies.aa_study,
    "ab-study": studies.ab_study,
    "bootstrap-study": studies.bootstrap_study,
    "linearization-study": studies.linearization_study,
    "normality-study": studies.normality_study,
    "mixture-study": studies.mixture_study,
    "response-study": studies.response_study,
    "band-monitor": monitors.band_monitor,
    "band-preview": monitors.band_preview,
    "store-bands": monitors.store_bands,
    "day-week-monitor": monitors.day_week_monitor,
    "catalog-monitor": monitors.catalog_monitor,
    "import-checks": monitors.import_checks,
    "send-logged-alerts": monitors.send_logged_alerts,
    "stream-intraday-metrics": intraday.start_intraday_metrics,
    "stream-band-alerts": intraday.start_band_alerts,
    "stream-day-week-monitor": day_week.start_day_week_monitor,
    "stream-alert-cooldown": cooldown.start_alert_cooldown,
    "stream-daily-kpis": running_tables.start_daily_kpis,
    "stream-experiment-units": running_tables.start_experiment_units,
    "show-experiment-units": running_tables.read_experiment_units,
    "query": run_query,
}


def day_range(text: str) -> Period:
    first_day, last_day = map(date.fromisoformat, text.split(":"))
    if last_day < first_day:
        raise ValueError(text)
    return Period.days(first_day, last_day)


def arm_pair(text: str) -> tuple[int, int]:
    control, test = text.split(":")
    return int(control), int(test)


def arm_pairs(text: str) -> list[tuple[int, int]]:
    return [arm_pair(pair) for pair in text.split(",")]


def coefficient_list(text: str) -> dict[str, float]:
    return {
        name: float(value)
        for name, value in (item.split("=") for item in text.split(","))
    }


def rule_list(text: str) -> list[RuleSet]:
    slices = {slice_def.name: slice_def for slice_def in SLICES}
    rules = [rule.split(":") for rule in text.split(",")]
    if any(slice_name not in slices for slice_name, _ in rules):
        raise ValueError(text)
    return [RuleSet.of(slices[slice_name], metric) for slice_name, metric in rules]


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_SOURCE_HELP = "a Parquet path, or table:NAME, csv:PATH, json:PATH, orc:PATH"

# Maps each job parameter to its argparse type converter and help text.
CLI_OPTIONS: dict[str, tuple[Callable[[str], object], str]] = {
    "run_date": (date.fromisoformat, "the day of the run, like 2022-07-05"),
    "now": (
        datetime.fromisoformat,
        "the wall-clock time of the run, like 2022-07-05T18:07",
    ),
    "since": (datetime.fromisoformat, "the time from which buckets are judged"),
    "period": (day_range, "first and last day, like 2022-06-13:2022-06-19"),
    "feed": (str, f"the feed log: {_SOURCE_HELP}; streams take a Parquet folder"),
    "messages": (str, "the message log, given like the feed"),
    "experiments": (str, f"the table of experiments: {_SOURCE_HELP}"),
    "checks": (str, f"a table of logged checks: {_SOURCE_HELP}"),
    "candidates": (str, "the Parquet folder in which candidate alerts land"),
    "routing": (
        folder.routing,
        "the folder with metric_catalog, alert_routes and alert_owners",
    ),
    "bands": (str, "the folder that store-bands writes"),
    "log": (str, "the alert log: a folder, or table:NAME"),
    "target": (str, "the table's folder; rollups and cohorts may also be table:NAME"),
    "output": (str, "the folder under which the job's tables are written"),
    "checkpoint": (str, "the shared folder in which the stream keeps its progress"),
    "channel": (str, "where messages should be delivered"),
    "heartbeat_channel": (str, "where the heartbeat goes, if not with the alerts"),
    "footer": (str, "text to end every alert with"),
    "arms": (arm_pair, "control and test arm, like 1:2"),
    "pairs": (arm_pairs, "pairs of control and test arm, like 0:3,1:2"),
    "sample_size": (int, "users drawn from each arm per replicate"),
    "replicates": (int, "the number of replicates"),
    "seed": (int, "fixes all random draws"),
    "coefficients": (coefficient_list, "the metrics to judge, like views=1.3,ctr=2"),
    "rules": (
        rule_list,
        "checks of built-in or catalogued metrics, like total:messages,os:likes",
    ),
    "threshold": (float, "the distance from both baselines that makes a breach"),
    "cooldown": (minutes, "minutes for which a check stays silent after firing"),
    "lateness": (minutes, "minutes for which a bucket waits for late rows"),
    "load_id": (int, "the number of this load, counting from 1"),
    "days_per_step": (int, "days loaded between two records of progress"),
    "files_per_batch": (int, "the most input files that one batch takes"),
    "every": (str, "keep running at this interval, like '1 minute'"),
    "name": (str, "module and query, like reporting.top_posts_history"),
    "data_dir": (str, "the folder that holds each table as NAME.parquet"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="tallywick", description="Product analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            converter, help_text = CLI_OPTIONS[parameter.name]
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converter,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=help_text,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first result rows or await its streaming query."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session(f"tallywick {name}")
    try:
        result = COMMANDS[name](spark, **options)
    except SchemaError as error:
        raise SystemExit(f"tallywick {name}: {error}") from None
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(30, truncate=60)
