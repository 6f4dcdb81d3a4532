"""Command registration helpers and shared CLI options."""

import pkgutil
from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from assayhouse.scoring import VALIDATION_THRESHOLD
from assayhouse.sources.landed_files import read_lines, read_samples
from assayhouse.sources.model_store import read_model_store
from assayhouse.sources.warehouse import Warehouse


class Option(NamedTuple):
    flag: str
    settings: dict


def option(flag: str, description: str, **kwargs) -> Option:
    """Define a CLI option. Keyword arguments are forwarded to ``add_argument``."""
    return Option(flag, {"help": description, **kwargs})


def required_option(flag: str, description: str, **kwargs) -> Option:
    return option(flag, description, required=True, **kwargs)


def flag_option(flag: str, description: str) -> Option:
    return option(flag, description, action="store_true")


class CommandRegistry:
    """Decorator that registers a function as a subcommand, using its name and its docstring as help text."""

    def __init__(self) -> None:
        self._options: dict[Callable, tuple[Option, ...]] = {}

    def __call__(self, *options: Option) -> Callable:
        def register(handler: Callable) -> Callable:
            self._options[handler] = options
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, options in self._options.items():
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or ``now``, assuming UTC if no offset is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def model_loader(reference: str) -> Callable:
    """Resolve a ``module:function`` reference. Tasks import the module too, so executors need it."""
    return pkgutil.resolve_name(reference)


NOW_OPTION = option(
    "--now",
    "the job's time in ISO format (default: the current time)",
    type=moment,
    default="now",
)
THRESHOLD_OPTION = option(
    "--threshold",
    "the lowest ml_score that passes",
    type=float,
    default=VALIDATION_THRESHOLD,
)
OUTPUT_OPTION = required_option("--output", "a folder that does not exist yet")
WAREHOUSE_OPTION = required_option("--warehouse", "the root folder of the tables")
TRAIN_FILES_OPTION = option(
    "--train-files",
    "JSON Lines training files, read instead of the dataset_lines table",
)
EVAL_FILES_OPTION = option(
    "--eval-files",
    "JSON Lines evaluation files, read instead of the eval_samples table",
)
MODEL_STORE_OPTION = option(
    "--model-store",
    "a folder with one sub-folder per model, read instead of model_files",
)
NO_SNAPSHOTS_OPTION = flag_option(
    "--no-snapshots", "ignore snapshot pins, and use each run's registered datasets"
)


def open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse from the CLI arguments. Any input paths given override the corresponding tables."""
    readers = {
        "dataset_lines": ("train_files", read_lines),
        "eval_samples": ("eval_files", read_samples),
        "model_files": ("model_store", read_model_store),
    }
    arg_values = vars(args)
    return Warehouse(
        spark,
        args.warehouse,
        inputs={
            name: reader(spark, arg_values[key])
            for name, (key, reader) in readers.items()
            if arg_values.get(key)
        },
        use_snapshots=not arg_values.get("no_snapshots"),
    )


def show_counts(df: DataFrame, *columns: str) -> None:
    """Print row counts grouped by the given columns."""
    df.groupBy(*columns).count().orderBy(*columns).show(100, truncate=False)
