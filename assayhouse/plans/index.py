"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from assayhouse.plans import (
    audit,
    evaluation,
    lakehouse,
    monitoring,
    reports,
    runs,
    streams,
    training,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: value
        for module in (
            lakehouse,
            training,
            evaluation,
            audit,
            runs,
            reports,
            monitoring,
            streams,
        )
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
