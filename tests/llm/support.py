"""Helpers for building small synthetic test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.session import create_literal_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "order_id",
    "text_hash",
    "count",
    "root",
    "found",
    "leaf",
    "place",
    "others",
    "a.b`c",
)


def random_text(seed: object, n_words: int) -> str:
    """Generate ``n_words`` random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(2, 11)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 2
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)}
    )


def preserves_conflicting_columns(rows: list[dict], *extra_columns: str) -> bool:
    return bool(rows) and all(
        row[name] == "own"
        for row in rows
        for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
