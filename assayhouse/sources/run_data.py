"""Load the datasets at the paths that runs resolve to.

A path is first looked up in the warehouse table of ingested lines or samples. Any other path is read directly
from storage: a JSON Lines file, a directory of them, or the Parquet directory of a Gold snapshot. A missing
path yields no rows, which fails only the runs that use it.
"""

import logging
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.lakehouse.references import filter_by_dataset_paths
from assayhouse.session import create_literal_df
from assayhouse.sources import files, landed_files
from assayhouse.sources.snapshots import GOLD_SCHEMA, get_columns_for_role
from assayhouse.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)
_PARALLEL_LOOKUPS = 16


def load_training_lines(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Load the lines at each ``dataset_path`` in ``runs``. Each Gold row is serialized as one JSON line."""
    stored_df = warehouse.read("dataset_lines")
    external_df = _read_external_lines(runs, stored_df, "train")
    return (
        filter_by_dataset_paths(stored_df, runs)
        if external_df is None
        else filter_by_dataset_paths(stored_df, runs).unionByName(external_df)
    )


def load_evaluation_samples(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Load the samples at each ``dataset_path`` in ``runs``. Malformed lines go to ``malformed_eval_lines``."""
    stored_df = warehouse.read("eval_samples")
    external_df = _read_external_lines(runs, stored_df, "eval")
    if external_df is None:
        return filter_by_dataset_paths(stored_df, runs)
    malformed_df = warehouse.table("malformed_eval_lines").upsert(
        landed_files.find_malformed_lines(external_df)
    )
    landed_files.log_malformed_lines(malformed_df)
    return filter_by_dataset_paths(stored_df, runs).unionByName(
        landed_files.parse_samples(external_df)
    )


def _read_external_lines(
    runs: DataFrame, stored_df: DataFrame, role: str
) -> DataFrame | None:
    """Read the lines at requested paths that are not in ``stored_df``. Return None if no such path exists."""
    spark = runs.sparkSession
    requested_df = runs.select(F.col("dataset_path").alias("file_path")).dropna()
    # Spark needs a list of paths to plan the scan, so collect only the paths to the driver.
    paths = [
        row.file_path
        for row in requested_df.subtract(
            stored_df.select("file_path").distinct()
        ).collect()
    ]
    with ThreadPoolExecutor(_PARALLEL_LOOKUPS) as pool:
        path_pairs = [
            (path, resolved)
            for path, resolved in zip(
                paths, pool.map(partial(_resolve_existing_path, spark), paths)
            )
            if resolved
        ]
    if not path_pairs:
        return None

    patterns = sorted({files.escaped(resolved) for _, resolved in path_pairs})
    path_mapping = create_literal_df(
        spark, path_pairs, "file_path string, place string"
    )
    line_dfs = []
    if text_patterns := [
        pattern for pattern in patterns if not landed_files.is_parquet(pattern)
    ]:
        text_df = landed_files.with_scan_order(
            landed_files.scan_text(spark.read, text_patterns)
        )
        line_dfs.append(
            landed_files.to_numbered_lines(
                _map_to_requested_paths(text_df, path_mapping)
            )
        )
    if parquet_patterns := [
        pattern for pattern in patterns if landed_files.is_parquet(pattern)
    ]:
        gold_df = spark.read.schema(GOLD_SCHEMA).parquet(*parquet_patterns)
        row_counts = _map_to_requested_paths(
            landed_files.count_rows_per_parquet_file(gold_df), path_mapping
        )
        line_dfs.append(
            landed_files.number_parquet_lines(
                gold_df, row_counts, F.to_json(F.struct(get_columns_for_role(role)))
            )
        )
    return reduce(DataFrame.unionByName, line_dfs)


def _map_to_requested_paths(df: DataFrame, path_mapping: DataFrame) -> DataFrame:
    """Replace ``file_path`` with each requested path that resolves to that file or its parent directory."""
    file_or_parent = F.explode(
        F.array("file_path", F.regexp_replace("file_path", r"/[^/]*\z", ""))
    )
    return skew_safe_join(
        df.withColumn("place", file_or_parent).drop("file_path"),
        path_mapping,
        ["place"],
        "inner",
    )


def _resolve_existing_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute path, or None if it is missing, invalid or unsupported. Storage errors propagate."""
    try:
        return files.plain(spark, path) if files.exists(spark, path) else None
    except (IllegalArgumentException, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and not re.search(
            "UnsupportedFileSystem|ClassNotFound", str(error)
        ):
            raise
        _LOG.warning("no file system of this session can open %r", path)
        return None
