"""Per-row statistics over array columns, such as verdicts and embeddings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayhouse.functions.logic import let
from assayhouse.functions.numbers import is_finite, safe_divide


def length(values: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def array_sum(values: Column | str) -> Column:
    """Return the sum of the elements as a double, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column, default: float | None) -> Column:
    """Return the mean of the elements, or ``default`` if there are none."""
    return let(
        values,
        lambda items: safe_divide(array_sum(items), F.array_size(items), default),
    )


def array_median(values: Column | str) -> Column:
    """Return the median, averaging the two middle values for an even-length array."""
    sorted_values = F.sort_array(values)
    size = F.array_size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def count_true(verdicts: Column | str) -> Column:
    """Return the number of true elements, or 0 for a null array."""
    return length(F.filter(verdicts, lambda verdict: verdict))


def fraction_true(verdicts: Column | str) -> Column:
    """Return the fraction of true elements, treating nulls as false, or NaN if there are no elements."""
    return safe_divide(count_true(verdicts), F.array_size(verdicts), math.nan)


def average_precision(verdicts: Column | str) -> Column:
    """Return the mean of precision@k over the ranks k with a true verdict, or 0 if none is true."""
    relevant_ranks = F.array_compact(
        F.transform(verdicts, lambda verdict, index: F.when(verdict, index + 1))
    )
    return array_mean(
        F.transform(relevant_ranks, lambda rank, index: (index + 1) / rank), 0.0
    )


def dot_product(left: Column, right: Column) -> Column:
    """Return the double-precision dot product, or null if the lengths differ or any element is null."""
    return array_sum(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def mean_cosine_similarity(vector: Column, others: Column) -> Column:
    """Return the mean cosine similarity between ``vector`` and each of ``others``, or NaN if none is defined.

    Similarity is undefined for null, zero, non-finite and length-mismatched vectors, so they are skipped.
    """

    def compute_similarities(squared_norm: Column) -> Column:
        return F.transform(
            others,
            lambda other: F.try_divide(
                dot_product(vector, other),
                F.sqrt(squared_norm * dot_product(other, other)),
            ),
        )

    return array_mean(
        F.filter(let(dot_product(vector, vector), compute_similarities), is_finite),
        math.nan,
    )
