"""Resolve a run's datasets from its pinned snapshots, or from the dataset registry if none is pinned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions import json_values
from assayhouse.functions.logic import first_matching_label
from assayhouse.functions.text import null_if_empty, strip
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.lakehouse.landing import get_string_field, records
from assayhouse.schemas import DEFAULT_BRANCH, DEFAULT_CATALOG

DATASET_ROLES = ("train", "eval")
REF_FIELDS = ("catalog", "namespace", "table", "reference", "snapshot_id")
PIN_KEY = ("table_name", "snapshot_id", "role")


def resolve_snapshot_refs(runs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return one row per snapshot reference in a run's columns, with its ``dataset_path`` or ``error``."""
    role_refs = [
        F.struct(F.lit(role).alias("role"), F.col(f"{role}_lakehouse_ref").alias("ref"))
        for role in DATASET_ROLES
    ]
    refs = runs.select("run_id", F.inline(F.array(*role_refs))).where(
        F.isnotnull("ref")
    )
    return _with_snapshot_path(refs, manifests).drop("ref")


def with_datasets(
    runs: DataFrame,
    registry: DataFrame,
    manifests: DataFrame,
    roles: Sequence[str] = DATASET_ROLES,
    use_snapshots: bool = True,
) -> DataFrame:
    """Return one row per run and role, with the run's columns and its dataset path or resolution error.

    Run columns take precedence over the stored request, and a pinned snapshot over a dataset id. An invalid
    snapshot reference never falls back to the id, since the run would silently use the wrong data.
    ``legacy_path`` always holds the registry path, even when a snapshot is pinned.
    """
    requested_datasets = F.array(
        *(_requested_dataset(role, use_snapshots) for role in roles)
    )
    requests = runs.withColumn("request", json_values.parse("config_snapshot"))
    resolved = _with_snapshot_path(
        requests.select(*runs.columns, F.inline(requested_datasets)), manifests
    )
    registry_paths = registry.select(
        "dataset_id", F.col("file_path").alias("legacy_path")
    )
    has_ref = F.isnotnull("ref")
    has_id = F.isnotnull("dataset_id")
    id_error = first_matching_label(
        {"no_dataset": ~has_id, "unknown_dataset": F.isnull("legacy_path")}
    )
    return skew_safe_join(resolved, registry_paths, ["dataset_id"]).select(
        *runs.columns,
        "role",
        first_matching_label({"snapshot": has_ref, "registry": has_id})
        .otherwise("none")
        .alias("origin"),
        F.when(has_ref, F.col("dataset_path"))
        .otherwise(F.col("legacy_path"))
        .alias("dataset_path"),
        F.when(has_ref, F.col("error")).otherwise(id_error).alias("error"),
        "legacy_path",
        F.when(~has_ref, F.col("dataset_id")).alias("dataset_id"),
        "table_name",
        "snapshot_id",
    )


def filter_by_dataset_paths(df: DataFrame, dataset_refs: DataFrame) -> DataFrame:
    """Keep the lines or samples whose ``file_path`` matches a ``dataset_path`` in ``dataset_refs``."""
    paths = dataset_refs.select(F.col("dataset_path").alias("file_path")).distinct()
    return skew_safe_join(df, paths, ["file_path"], "left_semi")


def get_pinned_snapshots(resolved_refs: DataFrame) -> DataFrame:
    """Return each successfully resolved snapshot and role, with its path and run count."""
    return (
        resolved_refs.where(F.isnull("error"))
        .groupBy(*PIN_KEY, "dataset_path")
        .agg(F.count("*").alias("n_runs"))
    )


def load_snapshot_rows(
    pinned_snapshots: DataFrame, lines: DataFrame, samples: DataFrame
) -> DataFrame:
    """Load each pinned snapshot's questions and answers once, regardless of how many runs reference it."""
    train_rows = records(lines).select(
        F.lit("train").alias("role"),
        F.col("file_path").alias("dataset_path"),
        F.col("line_no").alias("row_no"),
        get_string_field("question"),
        get_string_field("answer"),
    )
    eval_rows = samples.select(
        F.lit("eval"), "file_path", "sample_id", "question", "answer"
    )
    rows = skew_safe_join(
        train_rows.union(eval_rows), pinned_snapshots, ["role", "dataset_path"], "inner"
    )
    return rows.select(*PIN_KEY, "row_no", "question", "answer", "n_runs")


def parse_snapshot_ref(request: Column | str, role: str) -> Column:
    """Extract the snapshot reference from a parsed request. Fields of the wrong type become null."""
    path = f"$.{role}_lakehouse_ref"
    fields = (
        json_values.string_at(request, f"{path}.{name}").alias(name)
        for name in REF_FIELDS
    )
    return F.when(json_values.is_object(request, path), F.struct(*fields))


def _requested_dataset(role: str, use_snapshots: bool) -> Column:
    ref = F.coalesce(f"{role}_lakehouse_ref", parse_snapshot_ref("request", role))
    dataset_id = F.coalesce(
        f"{role}_dataset_id", json_values.integer_at("request", f"$.{role}_dataset_id")
    )
    return F.struct(
        F.lit(role).alias("role"),
        F.when(F.lit(use_snapshots), ref).alias("ref"),
        F.nullifzero(dataset_id).alias("dataset_id"),
    )


def _with_snapshot_path(refs: DataFrame, manifests: DataFrame) -> DataFrame:
    """Validate each ``ref`` against its table's latest manifest and select the path for its ``role``."""
    namespace, table, snapshot_id = (
        null_if_empty(strip(f"ref.{name}"))
        for name in ("namespace", "table", "snapshot_id")
    )
    normalized = refs.withColumns(
        {
            "table_name": F.concat(namespace, F.lit("."), table),
            "snapshot_id": snapshot_id,
        }
    )
    joined = skew_safe_join(
        normalized.withColumn("table_key", _normalized_table_key()),
        _get_latest_manifests(manifests),
        ["table_key"],
    )
    manifest = F.col("manifest")
    path = F.when(F.col("role") == "train", manifest["train_path"]).otherwise(
        manifest["eval_path"]
    )
    error = first_matching_label(
        {
            "incomplete": F.isnull("table_name") | F.isnull("snapshot_id"),
            "no_manifest": manifest.isNull(),
            "catalog_mismatch": _name_or_default("ref.catalog", DEFAULT_CATALOG)
            != manifest["catalog"],
            "table_mismatch": F.col("table_name") != manifest["table_name"],
            "reference_mismatch": _name_or_default("ref.reference", DEFAULT_BRANCH)
            != manifest["branch"],
            "snapshot_mismatch": F.col("snapshot_id") != manifest["snapshot_id"],
            "no_path": path.isNull(),
        }
    )
    validated = joined.withColumn("error", error).withColumn(
        "dataset_path", F.when(F.isnull("error"), path)
    )
    return validated.drop("table_key", "manifest")


def _get_latest_manifests(manifests: DataFrame) -> DataFrame:
    train_path = F.coalesce(
        null_if_empty("training_export_path"), null_if_empty("gold_path")
    )
    manifest = F.struct(
        _name_or_default("catalog_name", DEFAULT_CATALOG).alias("catalog"),
        "table_name",
        _name_or_default("ref_name", DEFAULT_BRANCH).alias("branch"),
        "snapshot_id",
        train_path.alias("train_path"),
        F.coalesce(null_if_empty("evaluation_export_path"), train_path).alias(
            "eval_path"
        ),
    )
    per_table = manifests.groupBy(_normalized_table_key().alias("table_key"))
    return per_table.agg(F.max_by(manifest, "manifest_id").alias("manifest"))


def _normalized_table_key() -> Column:
    """Build the manifest join key.

    Dots and underscores are equivalent, so a name differing only in those is reported as a table mismatch.
    """
    return F.translate("table_name", ".", "_")


def _name_or_default(column: str, default: str) -> Column:
    return strip(F.coalesce(null_if_empty(column), F.lit(default)))
