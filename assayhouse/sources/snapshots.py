"""Immutable Gold snapshots and the manifests that index them."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from assayhouse.schemas import (
    DEFAULT_BRANCH,
    DEFAULT_CATALOG,
    INPUT_SCHEMAS,
    TEXT_COLUMNS,
)
from assayhouse.session import create_literal_df, run_concurrently
from assayhouse.sources import files
from assayhouse.sources.exports import write_json_lines
from assayhouse.sources.stored_table import StoredTable

GOLD_TABLE = "gold.qa_train_ready"
GOLD_SCHEMA = "question string, answer string, context string"
# A snapshot's rows, or a function that writes them as a Parquet directory at the given path.
SnapshotRows = DataFrame | Callable[[str], None]
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Parquet's default row group size, which is buffered in memory for each open file.
_ROW_GROUP_BYTES = 128 * 1024**2


class SnapshotExistsError(FileExistsError):
    """Raised when a snapshot id is already published, since snapshots are immutable."""


def format_snapshot_id(timestamp: datetime) -> str:
    """Return the default id for a snapshot published at ``timestamp``."""
    return f"snapshot-{timestamp.astimezone(UTC):%Y%m%d%H%M%S}"


def get_columns_for_role(role: str) -> list[Column]:
    """Return the Gold columns for training or evaluation. Evaluation uses the answer as the ground truth."""
    question, answer, context = map(F.col, TEXT_COLUMNS)
    if role == "train":
        return [question, answer, context]
    return [
        question,
        answer,
        F.array(context).alias("contexts"),
        answer.alias("ground_truth"),
    ]


def split_by_table(
    df: DataFrame, partition_column: str, table_names: Sequence[str], root: str
) -> dict[str, SnapshotRows]:
    """Return a snapshot writer for each table under ``root``, splitting ``df`` by ``partition_column``.

    ``df`` is scanned once, lazily: the first writer called stages a partition per table, and each writer
    then moves its own partition into place.
    """
    spark = df.sparkSession

    @cache
    def stage_partitions() -> str:
        staging_dir = files.join(files.create_temp_dir(spark, root), "rows")
        _write_partitioned(df, partition_column, len(table_names), staging_dir)
        return staging_dir

    def write_table(name: str, path: str) -> None:
        partition_dir = files.join(stage_partitions(), f"{partition_column}={name}")
        if files.exists(spark, partition_dir):
            files.move_folder(spark, partition_dir, path)
        else:
            df.drop(partition_column).limit(0).write.parquet(path)

    return {name: partial(write_table, name) for name in table_names}


@dataclass(frozen=True)
class GoldTable:
    """The snapshots of one table under ``root``.

    Data is written to a new directory first and the manifest is committed last. Readers find snapshots only
    through manifests, so an interrupted publish is never visible to them.
    """

    root: str
    manifests: StoredTable
    name: str = GOLD_TABLE
    catalog: str = DEFAULT_CATALOG
    branch: str = DEFAULT_BRANCH

    def publish(
        self,
        rows: SnapshotRows,
        now: datetime,
        snapshot_id: str | None = None,
        commit_id: str | None = None,
        with_exports: bool = False,
        max_manifest_id: int | None = None,
    ) -> Row:
        """Write a snapshot and return its manifest. ``with_exports`` adds JSON Lines copies for other tools.

        A caller that has just checked that the snapshot id is unused can pass ``max_manifest_id`` to skip
        the manifest lookup.
        """
        snapshot_id = snapshot_id or format_snapshot_id(now)
        id_exists = False
        if max_manifest_id is None and self.manifests.exists():
            summary = self.manifests.read().agg(
                F.bool_or(self._is(snapshot_id)), F.max("manifest_id")
            )
            id_exists, max_manifest_id = summary.first()
        if id_exists:
            raise SnapshotExistsError(f"{self.name} already has {snapshot_id}")

        spark = self.manifests.spark
        snapshot_dir = files.plain(
            spark,
            files.join(self.root, self.name, f"{snapshot_id}-{uuid.uuid4().hex[:12]}"),
        )
        gold_path = files.join(snapshot_dir, "rows.parquet")
        write_rows = rows.write.parquet if isinstance(rows, DataFrame) else rows
        write_rows(gold_path)
        training_path, evaluation_path = (
            self._export(gold_path, snapshot_dir) if with_exports else (None, None)
        )
        manifest = Row(
            manifest_id=(max_manifest_id or 0) + 1,
            catalog_name=self.catalog,
            table_name=self.name,
            ref_name=self.branch,
            snapshot_id=snapshot_id,
            catalog_commit_id=commit_id or snapshot_id,
            materialized_at=now,
            gold_path=gold_path,
            training_export_path=training_path,
            evaluation_export_path=evaluation_path,
        )
        self.manifests.append(
            create_literal_df(spark, [manifest], INPUT_SCHEMAS["snapshot_manifests"])
        )
        return manifest

    def publish_once(
        self,
        rows: SnapshotRows,
        now: datetime,
        commit_id: str,
        with_exports: bool = False,
    ) -> Row:
        """Publish a snapshot for ``now``, unless the latest one has the same timestamp and commit id.

        This makes job restarts idempotent. Another commit at the same timestamp gets an id with a numeric suffix.
        """
        snapshot_id = format_snapshot_id(now)
        latest = None
        existing_ids = []
        max_manifest_id = None
        if self.manifests.exists():
            stored_id = F.col("snapshot_id")
            matches_table = self._is(stored_id)
            summary = self.manifests.read().agg(
                F.max_by(F.struct("*"), F.when(matches_table, F.col("manifest_id"))),
                F.collect_list(
                    F.when(matches_table & stored_id.startswith(snapshot_id), stored_id)
                ),
                F.max("manifest_id"),
            )
            latest, existing_ids, max_manifest_id = summary.first()
        if (
            latest
            and latest.catalog_commit_id == commit_id
            and latest.snapshot_id.startswith(snapshot_id)
        ):
            return latest
        snapshot_id += f"-{len(existing_ids) + 1}" if latest and existing_ids else ""
        if snapshot_id in existing_ids:
            raise SnapshotExistsError(f"{self.name} already has {snapshot_id}")
        return self.publish(
            rows, now, snapshot_id, commit_id, with_exports, max_manifest_id
        )

    def manifest(self, snapshot_id: str) -> Row | None:
        """Return the manifest of a current or superseded snapshot, or None if there is none."""
        if not self.manifests.exists():
            return None
        return (
            self.manifests.read()
            .where(self._is(snapshot_id))
            .orderBy(F.desc("manifest_id"))
            .first()
        )

    def read(self, snapshot_id: str) -> DataFrame:
        """Read the rows exactly as they were published under ``snapshot_id``."""
        manifest = self.manifest(snapshot_id)
        if manifest is None:
            raise LookupError(f"{self.name} has no {snapshot_id}")
        return self._scan(manifest.gold_path)

    def _is(self, snapshot_id: Column | str) -> Column:
        snapshot_key = F.array("catalog_name", "table_name", "ref_name", "snapshot_id")
        return snapshot_key == F.array(
            *map(F.lit, (self.catalog, self.name, self.branch, snapshot_id))
        )

    def _scan(self, gold_path: str) -> DataFrame:
        return self.manifests.spark.read.schema(GOLD_SCHEMA).parquet(gold_path)

    def _export(self, gold_path: str, output_dir: str) -> tuple[str, str]:
        df = self._scan(gold_path)
        training_path = files.join(output_dir, "train.jsonl")
        evaluation_path = files.join(output_dir, "eval.jsonl")
        run_concurrently(
            df.sparkSession,
            lambda: write_json_lines(df, training_path),
            lambda: write_json_lines(
                df.select(get_columns_for_role("eval")), evaluation_path
            ),
        )
        return training_path, evaluation_path


def _write_partitioned(
    df: DataFrame, partition_column: str, n_partitions: int, output_dir: str
) -> None:
    """Write Parquet partitioned by a low-cardinality column, using no more memory than an unpartitioned write."""
    conf = df.sparkSession.conf
    original_max_writers = conf.get(_MAX_FILE_WRITERS_KEY)
    # Spark sorts each task's rows unless the concurrent writer limit exceeds the number of partition values.
    conf.set(_MAX_FILE_WRITERS_KEY, n_partitions + 1)
    try:
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES // n_partitions)
        writer.parquet(output_dir, partitionBy=partition_column)
    finally:
        conf.set(_MAX_FILE_WRITERS_KEY, original_max_writers)
