"""Helpers for keying documents and attaching results, using temporary column names to avoid collisions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Non-null composite key that orders documents by id and distinguishes different texts with the same id.
DOC_KEY = ("order_id", "text_hash")
DOC_KEY_DDL = "order_id long, text_hash long"
_NULL_ID_SENTINEL = 2**63 - 1

OutputColumnsFn = Callable[[Column], dict[str, Column]]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the document key columns."""
    return docs.select("doc_id", "text").withColumns(
        dict(zip(DOC_KEY, _key_columns(), strict=True))
    )


def join_results(
    docs: DataFrame, results: DataFrame, output_fn: OutputColumnsFn
) -> DataFrame:
    """Left-join ``results`` and add the columns ``output_fn`` derives from the joined row (null if unmatched)."""
    (keyed_docs, key_cols), result_col = _with_temp_key(docs), _temp_column_name()
    joined = keyed_docs.join(
        results.select(*DOC_KEY, F.struct("*")).toDF(*key_cols, result_col),
        key_cols,
        "left",
    )
    return joined.withColumns(output_fn(F.col(result_col))).drop(result_col, *key_cols)


def with_struct_fields(
    docs: DataFrame, struct: Column, output_fn: OutputColumnsFn
) -> DataFrame:
    """Add the columns ``output_fn`` derives from an expensive ``struct``, evaluating it only once."""
    temp_col = _temp_column_name()
    return (
        docs.withColumn(temp_col, struct)
        .withColumns(output_fn(F.col(temp_col)))
        .drop(temp_col)
    )


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly one document per key in ``keys``, breaking ties on the non-text columns."""
    (keyed_docs, key_cols), row_number_col = _with_temp_key(docs), _temp_column_name()
    key_window = Window.partitionBy(key_cols).orderBy(F.to_json(_non_text_struct(docs)))
    return (
        keyed_docs.join(keys.select(*DOC_KEY).toDF(*key_cols), key_cols, "left_semi")
        .withColumn(row_number_col, F.row_number().over(key_window))
        .where(F.col(row_number_col) == 1)
        .drop(row_number_col, *key_cols)
    )


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` to filter rows or rewrite ``text``, leaving other columns unchanged and adding none."""
    packed = docs.select("doc_id", "text", _non_text_struct(docs).alias("others"))
    return (
        operator(packed)
        .select("others.*", "text")
        .select(*map(_quoted_col, docs.columns))
    )


def _key_columns() -> tuple[Column, Column]:
    return F.coalesce(
        F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)
    ), F.xxhash64("text")


def _with_temp_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    columns = {_temp_column_name(): expr for expr in _key_columns()}
    return docs.withColumns(columns), list(columns)


def _non_text_struct(docs: DataFrame) -> Column:
    return F.struct(*map(_quoted_col, docs.drop("text").columns))


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
