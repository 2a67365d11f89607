"""CLI that applies one operator to a directory of tables and writes the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallywick.llm import queries
from tallywick.session import build_session

COMMANDS = {
    "languages": queries.language_id,
    "quality": queries.quality_verdicts,
    "ablations": queries.quality_rule_ablations,
    "near-duplicates": queries.simhash_components,
    "personal-data": queries.personal_data_spans,
    "urls": queries.url_verdicts,
    "segmentations": queries.piece_segmentations,
    "packing": queries.best_fit_packing,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If the output path already exists, fail without overwriting it."""
    parser = argparse.ArgumentParser(
        prog="tallywick.llm", description="Training data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        help_text = inspect.getdoc(query).replace("``", "")
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--data-dir", required=True, help="holds each table as NAME.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallywick {args.command}"
    )
    COMMANDS[args.command](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
