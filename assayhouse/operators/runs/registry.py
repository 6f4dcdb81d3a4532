"""The dataset registry, with one row per unique file name."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.text import dataset_name, is_blank
from assayhouse.operators.ordering import OrderedRows, with_sequential_ids


def find_dataset_candidates(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one candidate per file name with its row count, keeping the smallest path for duplicate names."""
    train_files = lines.groupBy("file_path").agg(
        F.lit("train").alias("dataset_type"),
        F.count_if(~is_blank("raw_line")).alias("row_count"),
    )
    eval_files = samples.groupBy("file_path").agg(F.lit("eval"), F.count("*"))
    by_name = train_files.union(eval_files).groupBy(
        dataset_name("file_path").alias("dataset_name")
    )
    return by_name.agg(F.min(F.struct(*train_files.columns)).alias("file")).select(
        "dataset_name", "file.*"
    )


def build_new_registry_rows(
    candidates: DataFrame, registry: DataFrame, now: datetime
) -> DataFrame:
    """Build registry rows with new IDs for candidates whose name is not yet registered."""
    unregistered = candidates.join(registry, "dataset_name", "left_anti").withColumn(
        "created_at", F.lit(now)
    )
    return with_sequential_ids(unregistered, "dataset_id", registry, ["dataset_name"])


def list_datasets(registry: DataFrame, dataset_type: str | None = None) -> DataFrame:
    """List registered datasets with their position in name order, both overall and within their dataset type."""
    datasets = registry.select(
        "dataset_id", "dataset_name", "dataset_type", "file_path", "row_count"
    )
    if dataset_type is not None:
        datasets = datasets.where(F.col("dataset_type") == dataset_type)
    ordered = OrderedRows.of(datasets, [], ["dataset_name", "dataset_id"])
    return (
        ordered.with_position("list_pos")
        .with_position("type_pos", within=["dataset_type"])
        .rows()
    )
