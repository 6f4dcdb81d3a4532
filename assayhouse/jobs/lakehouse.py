"""Jobs that build and maintain the Bronze, Silver and Gold layers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayhouse.declarations import SourceMapping, load_contract
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.lakehouse import landing, quality, references, retention
from assayhouse.schemas import BATCH_KEY
from assayhouse.session import materialize, run_concurrently
from assayhouse.sources import catalog, files, run_data
from assayhouse.sources.snapshots import GOLD_SCHEMA, GoldTable, format_snapshot_id
from assayhouse.sources.stored_table import StoredTable
from assayhouse.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

MIN_FILES = 4
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Identifies a file delivery. A file that lands again, or arrives in another batch, is a new delivery.
_DELIVERY_KEY = ("file_path", *BATCH_KEY, "ingestion_ts")


class QualityGateError(ValueError):
    """Raised when a source fails the quality gate in strict mode."""


@dataclass(frozen=True)
class Layers:
    """A warehouse's Bronze, Silver and Gold tables, and their catalog namespace prefix."""

    bronze: StoredTable
    silver: StoredTable
    gold: GoldTable
    namespace_prefix: str = ""

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Layers":
        gold = GoldTable(warehouse.path("gold"), warehouse.table("snapshot_manifests"))
        return cls(
            warehouse.table("bronze_qa"),
            warehouse.table("silver_qa"),
            gold,
            warehouse.namespace_prefix,
        )

    def catalog_table(self, layer: str) -> str:
        """Return the catalog table name for ``bronze``, ``silver`` or ``gold``."""
        return self.namespace_prefix + (
            self.gold.name if layer == "gold" else f"{layer}.qa"
        )

    def commit_id(self, *settings: object) -> str:
        """Return a hash of a snapshot's inputs: the current Bronze segments and the job settings."""
        return sha256(repr((self.bronze.segments(), settings)).encode()).hexdigest()[
            :16
        ]


def ingest_bronze(
    lines: DataFrame,
    bronze: StoredTable,
    catalog_table: str | None = None,
    skip_known_batches: bool = False,
    mappings: Sequence[SourceMapping] = landing.IDENTITY_MAPPINGS,
) -> DataFrame:
    """Append landed lines to Bronze with lineage metadata, and return the appended rows.

    Deliveries already in Bronze are skipped, so restarts are idempotent. With ``skip_known_batches``, any
    file from a previously ingested batch is also skipped. The append is atomic: an interrupted batch leaves
    no rows in Bronze and is loaded in full on the next run.
    """
    incoming = lines.withColumn("ingestion_ts", F.col("landed_at"))
    dedup_key = BATCH_KEY if skip_known_batches else _DELIVERY_KEY
    deliveries = materialize(incoming.select(*_DELIVERY_KEY).distinct())
    ingestion_date = F.to_date("ingestion_ts")
    min_date, max_date = deliveries.agg(
        F.min(ingestion_date), F.max(ingestion_date)
    ).first()
    # A delivery is never stored in a partition before its landing date, so earlier partitions can be pruned.
    existing = bronze.read_segments(
        bronze.segments(date.min if skip_known_batches else min_date or date.max)
    )
    # The overlap is computed on keys only and is usually empty, which avoids shuffling the lines.
    ingested_keys = materialize(
        deliveries.select(*dedup_key)
        .distinct()
        .intersect(existing.select(*dedup_key).distinct())
    )
    new_lines = skew_safe_join(incoming, ingested_keys, dedup_key, "left_anti")
    appended = bronze.append(landing.bronze_rows(new_lines, mappings), day=max_date)
    if catalog_table:
        catalog.register_partitioned_table(bronze, catalog_table)
    return appended


def gate_report_table(silver: StoredTable) -> StoredTable:
    """Return the table that stores the quality gate report for a Silver table's sources."""
    return StoredTable(silver.spark, files.join(silver.path, "gate_report"))


def transform_silver(
    bronze: DataFrame,
    silver: StoredTable,
    catalog_table: str | None = None,
    strict: bool = False,
    n_files: int | None = None,
) -> DataFrame:
    """Rebuild Silver from the sources that pass the quality gate, and return the gate report.

    The gate runs before any row is written. A single invalid row excludes its entire source or, with
    ``strict``, fails the job. The previous Silver version stays readable until the new one is complete.
    """
    quality.require_columns(bronze, load_contract().fields)
    report_table = gate_report_table(silver)
    report = report_table.overwrite(quality.build_source_report(bronze))
    if strict and (n_failed := report.where(~F.col("passed")).count()):
        raise QualityGateError(
            f"{n_failed} source(s) hold null or empty texts; see {report_table.path}"
        )
    rows = quality.build_silver_rows(bronze, report)
    silver.overwrite(rows.repartition(n_files) if n_files else rows)
    if catalog_table:
        catalog.register_external_table(
            silver.spark, catalog_table, silver.segments()[0], rows.schema, silver.path
        )
    return report


def materialize_gold(
    silver: DataFrame,
    gold: GoldTable,
    now: datetime,
    snapshot_id: str | None = None,
    catalog_table: str | None = None,
    with_exports: bool = True,
    commit_id: str | None = None,
) -> Row:
    """Publish Silver as a new Gold snapshot, register it in the catalog, and return its manifest."""
    manifest = gold.publish(
        quality.gold_rows(silver), now, snapshot_id, commit_id, with_exports
    )
    if catalog_table:
        _publish_gold(gold, manifest, catalog_table)
    return manifest


def refresh_layers(
    lines: DataFrame,
    layers: Layers,
    now: datetime,
    strict: bool = False,
    with_exports: bool = False,
) -> DataFrame:
    """Load landed lines through all three layers, and return a per-source reconciliation report.

    ``now`` identifies the snapshot. Rerunning with the same timestamp resumes an interrupted job.
    """
    ingest_bronze(lines, layers.bronze, layers.catalog_table("bronze"))
    report, _ = _rebuild_silver_and_gold(
        layers.bronze.read(), layers, now, layers.commit_id(), with_exports, strict
    )
    return quality.reconcile_source_counts(lines, report)


def compact_layers(
    layers: Layers,
    now: datetime,
    n_files: int | None = None,
    days: int = retention.RETENTION_DAYS,
    with_exports: bool = False,
) -> DataFrame:
    """Rebuild Silver and Gold from the unexpired batches, and return the new Gold rows.

    Each layer is written as at most ``n_files`` files (default: four or one per 128 MiB, whichever is
    greater). Bronze is not modified.
    """
    bronze = layers.bronze.read()
    retained = retention.drop_expired_batches(
        bronze, materialize(retention.compute_batch_ages(bronze, now, days))
    )
    n_files = n_files or max(
        MIN_FILES, layers.bronze.size_in_bytes() // TARGET_FILE_BYTES
    )
    _, manifest = _rebuild_silver_and_gold(
        retained,
        layers,
        now,
        layers.commit_id(days, n_files),
        with_exports,
        n_files=n_files,
    )
    return layers.gold.read(manifest.snapshot_id)


def expire_bronze(
    bronze: StoredTable,
    now: datetime,
    days: int = retention.RETENTION_DAYS,
    catalog_table: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Remove expired batches from Bronze, and return every batch with its age and remaining row count.

    Bronze is partitioned by day, so fully expired partitions are dropped without a rewrite. Only segments
    that mix expired and unexpired batches have their unexpired rows rewritten, partitioned by day. This
    applies to the segment at the retention cutoff and, once, to a seed or backfill segment. Dropped
    directories are logged for the storage owner to clean up, since running jobs may still be reading them.
    """
    bronze_df = bronze.read()
    batch_ages = materialize(retention.compute_batch_ages(bronze_df, now, days))
    if not dry_run:
        affected_segments, live_segments = run_concurrently(
            bronze.spark,
            lambda: bronze.segments_holding(retention.get_expired_batches(batch_ages)),
            lambda: bronze.segments_holding(
                batch_ages.where(~F.col("expired")).select(*BATCH_KEY)
            ),
        )
        if affected_segments:
            partially_expired = bronze.read_segments(
                [path for path in affected_segments if path in live_segments]
            )
            bronze.replace_segments(
                affected_segments,
                retention.drop_expired_batches(partially_expired, batch_ages),
            )
            _LOG.info(
                "no longer part of %s: %s", bronze.path, ", ".join(affected_segments)
            )
        if catalog_table and bronze.exists():
            catalog.register_partitioned_table(bronze, catalog_table)
    remaining_counts = (
        bronze.read().groupBy(*BATCH_KEY).agg(F.count("*").alias("rows_left"))
    )
    return batch_ages.join(remaining_counts, list(BATCH_KEY), "left").fillna(
        0, "rows_left"
    )


def backfill_snapshots(
    bronze: DataFrame, gold: GoldTable, timestamps: Sequence[datetime]
) -> None:
    """Publish a point-in-time snapshot for each timestamp, in chronological order.

    A source is excluded from every snapshot after its first invalid row, so the quality gate only needs to
    run once.
    """
    first_invalid = materialize(
        bronze.where(quality.is_invalid_row())
        .groupBy("source_id")
        .agg(F.min("ingestion_ts").alias("since"))
    )
    for as_of in sorted(timestamps):
        report = first_invalid.withColumn("passed", F.col("since") >= as_of)
        silver = quality.build_silver_rows(
            bronze.where(F.col("ingestion_ts") < as_of), report
        )
        gold.publish(quality.gold_rows(silver), as_of)


def get_snapshot_sizes(gold: GoldTable, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the row and character counts of each timestamp's snapshot, read through its manifest."""
    sizes = run_concurrently(
        gold.manifests.spark,
        *(partial(_get_snapshot_size, gold, ts) for ts in timestamps),
    )
    return reduce(DataFrame.unionByName, sizes)


def compare_snapshots(gold: GoldTable, snapshot_ids: Sequence[str]) -> DataFrame:
    """Diff each snapshot against the previous one in ``snapshot_ids``. Raises an error for an unknown ID."""
    if len(set(snapshot_ids)) < max(len(snapshot_ids), 2):
        raise ValueError("name at least two snapshots, each once")
    snapshots = run_concurrently(
        gold.manifests.spark,
        *(partial(gold.read, snapshot_id) for snapshot_id in snapshot_ids),
    )
    return quality.snapshot_changes(dict(zip(snapshot_ids, snapshots, strict=True)))


def load_pinned_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return the rows of all validly pinned snapshots, recording the reads and why references were rejected."""
    resolved = materialize(
        references.resolve_snapshot_refs(
            warehouse.read("model_runs"), warehouse.read("snapshot_manifests")
        )
    )
    rejected_table = warehouse.table("refused_snapshot_refs")
    reads_table = warehouse.table("snapshot_reads")
    _, pinned_snapshots = run_concurrently(
        warehouse.spark,
        lambda: rejected_table.overwrite(
            resolved.where(F.isnotnull("error")).drop("dataset_path")
        ),
        lambda: reads_table.overwrite(references.get_pinned_snapshots(resolved)),
    )
    lines, samples = run_concurrently(
        warehouse.spark,
        lambda: run_data.load_training_lines(
            warehouse, pinned_snapshots.where("role = 'train'")
        ),
        lambda: run_data.load_evaluation_samples(
            warehouse, pinned_snapshots.where("role = 'eval'")
        ),
    )
    return references.load_snapshot_rows(pinned_snapshots, lines, samples)


def _rebuild_silver_and_gold(
    bronze: DataFrame,
    layers: Layers,
    now: datetime,
    commit_id: str,
    with_exports: bool,
    strict: bool = False,
    n_files: int | None = None,
) -> tuple[DataFrame, Row]:
    report = transform_silver(
        bronze, layers.silver, layers.catalog_table("silver"), strict, n_files
    )
    silver = layers.silver.read().coalesce(n_files) if n_files else layers.silver.read()
    manifest = layers.gold.publish_once(
        quality.gold_rows(silver), now, commit_id, with_exports
    )
    _publish_gold(layers.gold, manifest, layers.catalog_table("gold"))
    return report, manifest


def _publish_gold(gold: GoldTable, manifest: Row, catalog_table: str) -> None:
    schema = StructType.fromDDL(GOLD_SCHEMA)
    catalog.register_external_table(
        gold.manifests.spark, catalog_table, manifest.gold_path, schema, gold.root
    )


def _get_snapshot_size(gold: GoldTable, moment: datetime) -> DataFrame:
    return gold.read(format_snapshot_id(moment)).agg(
        F.lit(format_snapshot_id(moment)).alias("snapshot_id"),
        F.lit(moment).alias("materialized_at"),
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum(quality.text_length()), F.lit(0)).alias("n_chars"),
    )
