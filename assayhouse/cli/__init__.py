"""CLI with one subcommand per job, run through ``python -m assayhouse`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from assayhouse.cli import lakehouse, models, outputs, runs
from assayhouse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected command's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="assayhouse", description="Spark jobs for language-model data and runs."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for module in (lakehouse, runs, models, outputs):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assayhouse").setLevel(logging.INFO)
    return args.run(spark or build_session(f"assayhouse {args.command}"), args) or 0
