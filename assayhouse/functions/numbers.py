"""Arithmetic on scores that may be null, NaN or infinite."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added before rounding so that a decimal tie still rounds up when its floating-point value is slightly low.
ROUNDING_EPSILON = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN fails the comparison because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_zero(value: Column | str) -> Column:
    """Replace NaN and infinities with 0, preserving nulls."""
    return F.coalesce(F.when(F.abs(value) >= math.inf, 0.0), value)


def round_score(value: Column) -> Column:
    """Round a score to four decimal places, the precision used for display and threshold checks."""
    return F.round(value + ROUNDING_EPSILON, 4)


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float
) -> Column:
    """Return ``numerator / denominator``, or ``default`` if the denominator is 0 or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def clip_at_zero(value: Column) -> Column:
    """Clip negative scores to 0, preserving nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def total(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right."""
    return reduce(operator.add, columns)


def perplexity(loss: Column) -> Column:
    """Return ``exp(loss)``, or 0 if the loss is null or outside the plausible range (0, 100)."""
    return F.when((loss > 0) & (loss < 100), F.exp(loss)).otherwise(0.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
