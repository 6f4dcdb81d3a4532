"""Queries on landed files, the Bronze, Silver and Gold layers, and their snapshots."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse import declarations
from assayhouse.jobs import lakehouse as jobs
from assayhouse.jobs.cutover import cut_over_to_gold
from assayhouse.operators.lakehouse import landing, quality, references
from assayhouse.plans import AS_OF
from assayhouse.schemas import BATCH_KEY, TEXT_COLUMNS
from assayhouse.sources.landed_files import read_lines
from assayhouse.sources.snapshots import format_snapshot_id
from assayhouse.sources.warehouse import Warehouse, read_table, read_tables, table_path

HISTORY_TIMESTAMPS = tuple(
    datetime(2025, month, day, tzinfo=UTC)
    for month, day in ((2, 15), (3, 1), (3, 15), (4, 1))
)


def bronze_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed lines to Bronze with lineage columns and return the full table."""
    layers = _create_scratch_layers(spark, data_dir)
    jobs.ingest_bronze(
        _read_landed_lines(spark, data_dir),
        layers.bronze,
        layers.catalog_table("bronze"),
    )
    return layers.bronze.read().select(
        *TEXT_COLUMNS, "corrupt_record", "ingestion_ts", *BATCH_KEY
    )


def bronze_skip_known_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load that skips batches already in Bronze and report the outcome per batch."""
    bronze = _create_scratch_layers(spark, data_dir).bronze
    lines = _read_landed_lines(spark, data_dir)
    bronze_before = bronze.read()
    jobs.ingest_bronze(lines, bronze, skip_known_batches=True)
    return landing.build_batch_load_report(bronze_before, lines, bronze.read())


def silver_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return Silver: the trimmed rows of every source that passes the quality gate."""
    layers = _create_scratch_layers(spark, data_dir)
    jobs.transform_silver(
        layers.bronze.read(), layers.silver, layers.catalog_table("silver")
    )
    return layers.silver.read()


def gold_materialize_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish a Gold snapshot and return its rows with the identifiers from its manifest."""
    layers = _create_scratch_layers(spark, data_dir)
    jobs.transform_silver(layers.bronze.read(), layers.silver)
    manifest = jobs.materialize_gold(
        layers.silver.read(), layers.gold, now, None, layers.catalog_table("gold")
    )
    id_fields = (
        "catalog_name",
        "table_name",
        "ref_name",
        "snapshot_id",
        "catalog_commit_id",
    )
    snapshot = layers.gold.read(manifest.snapshot_id)
    return snapshot.select(
        *(F.lit(manifest[name]).alias(name) for name in id_fields), *TEXT_COLUMNS
    )


def medallion_refresh_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load the landed lines through Bronze, Silver and Gold and return a summary per source."""
    return jobs.refresh_layers(
        _read_landed_lines(spark, data_dir),
        _create_scratch_layers(spark, data_dir),
        now,
    )


def compact_silver_gold_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Rebuild and compact Silver and Gold from the batches within retention, and return Gold."""
    return jobs.compact_layers(_create_scratch_layers(spark, data_dir), now)


def bronze_retention_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Delete expired Bronze batches and return every batch's age and remaining row count."""
    return jobs.expire_bronze(_create_scratch_layers(spark, data_dir).bronze, now)


def snapshot_history_readback(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = HISTORY_TIMESTAMPS
) -> DataFrame:
    """Backfill a Gold snapshot per timestamp, then read each one back and return its size."""
    layers = _create_scratch_layers(spark, data_dir)
    jobs.backfill_snapshots(layers.bronze.read(), layers.gold, moments)
    return jobs.get_snapshot_sizes(layers.gold, moments)


def snapshot_changes(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = HISTORY_TIMESTAMPS
) -> DataFrame:
    """Return the training examples added or removed between consecutive Gold snapshots."""
    layers = _create_scratch_layers(spark, data_dir)
    jobs.backfill_snapshots(layers.bronze.read(), layers.gold, moments)
    return jobs.compare_snapshots(
        layers.gold, [format_snapshot_id(timestamp) for timestamp in sorted(moments)]
    )


def gold_cutover_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Prepare or audit each queued training or audit run using its domain's new Gold snapshot."""
    return cut_over_to_gold(Warehouse.scratch(spark, data_dir), now)


def infer_jsonl_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's top-level fields, with their types and null counts."""
    return landing.infer_schema(_read_landed_lines(spark, data_dir))


def map_source_columns(
    spark: SparkSession, data_dir: str, mapping_file: str | None = None
) -> DataFrame:
    """Map each landed record to the Bronze column names using its source's configured mapping."""
    return landing.map_source_columns(
        _read_landed_lines(spark, data_dir),
        declarations.load_source_mappings(mapping_file),
    )


def check_bronze_contract(
    spark: SparkSession, data_dir: str, contract_file: str | None = None
) -> DataFrame:
    """Validate landed files against the Bronze data contract, with one result per file and source field."""
    fields = declarations.load_contract(contract_file).source_fields
    return landing.validate_files(_read_landed_lines(spark, data_dir), fields)


def check_layer_contract(
    spark: SparkSession, data_dir: str, contract_file: str | None = None
) -> DataFrame:
    """Validate the presence, type and nullability of each contract column in the stored Bronze layer."""
    return quality.validate_layer(
        read_table(spark, data_dir, "bronze_qa"),
        declarations.load_contract(contract_file).fields,
    )


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null or empty text values in each Bronze batch that would fail the Silver quality gate."""
    return quality.build_quality_report(
        read_table(spark, data_dir, "bronze_qa"), BATCH_KEY
    )


def resolve_snapshot_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pinned snapshot to a dataset path, or an error if it does not match the table manifest."""
    resolved = references.resolve_snapshot_refs(
        *read_tables(spark, data_dir, "model_runs", "snapshot_manifests")
    )
    return resolved.select("run_id", "role", "dataset_path", "error")


def resolve_run_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's training and evaluation datasets by pinned snapshot, or otherwise by registry ID."""
    tables = read_tables(
        spark, data_dir, "model_runs", "dataset_registry", "snapshot_manifests"
    )
    return references.with_datasets(*tables).select(
        "run_id", "role", "origin", "dataset_path", "error", "legacy_path"
    )


def read_pinned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of every snapshot with a valid pin from at least one run."""
    return jobs.load_pinned_snapshots(Warehouse.scratch(spark, data_dir))


def _create_scratch_layers(spark: SparkSession, data_dir: str) -> jobs.Layers:
    return jobs.Layers.of(Warehouse.scratch(spark, data_dir, inherited=["bronze_qa"]))


def _read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "dataset_lines"))
