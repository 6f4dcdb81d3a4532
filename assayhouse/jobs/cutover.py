"""Migrate pending runs from legacy training files to Gold snapshots."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from assayhouse.functions.logic import translate
from assayhouse.jobs import training
from assayhouse.jobs.bookkeeping import DATASET_KEY, resolve_datasets
from assayhouse.jobs.lakehouse import Layers, transform_silver
from assayhouse.operators.audit import datasets
from assayhouse.operators.lakehouse.quality import gold_rows
from assayhouse.operators.runs import tags
from assayhouse.operators.runs.queues import is_audit, is_in_queue
from assayhouse.schemas import DEFAULT_BRANCH, DEFAULT_CATALOG
from assayhouse.session import materialize, run_concurrently
from assayhouse.sources.run_data import load_training_lines
from assayhouse.sources.snapshots import split_by_table
from assayhouse.sources.warehouse import Warehouse

TABLE_PREFIX = "gold.qa_"
GENERAL_DOMAIN = "general"


def cut_over_to_gold(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Publish a snapshot per domain, pin pending runs to them, then prepare and audit their data.

    Runs that already pin a snapshot are resolved against the manifests that predate the cutover. If the
    warehouse does not use snapshots, nothing is published or pinned and runs read their legacy files.
    Returns each run with its ``gold_table`` and its sequence counts or data scores. ``now`` identifies the
    cutover: rerunning with the same timestamp resumes it and returns the same rows.
    """
    manifests = (
        _publish_domain_snapshots(warehouse, now) if warehouse.use_snapshots else []
    )
    is_new = F.col("manifest_id").isin([manifest.manifest_id for manifest in manifests])
    previous_manifests = {
        "snapshot_manifests": warehouse.read("snapshot_manifests").where(~is_new)
    }
    pre_cutover_warehouse = replace(
        warehouse, inputs={**warehouse.inputs, **previous_manifests}
    )
    plan = _plan_cutover(pre_cutover_warehouse, now)
    if manifests:
        _pin_runs(
            warehouse,
            plan,
            {manifest.table_name: manifest.snapshot_id for manifest in manifests},
        )

    pending_runs = (
        warehouse.read("model_runs")
        .where("status = 'pending'")
        .join(plan.drop("task_type"), "run_id")
    )
    view_filters = (
        (warehouse, F.isnotnull("gold_table")),
        (pre_cutover_warehouse, F.isnull("gold_table")),
    )
    migrated, unmigrated = (
        training.resolve_training_runs(
            view, pending_runs.where(condition), ["task_type", "security_config"]
        )
        for view, condition in view_filters
    )
    resolved = materialize(migrated.unionByName(unmigrated))
    training_runs = resolved.where(~is_audit())
    audit_runs = datasets.with_audit_outcome(resolved.where(is_audit()))
    all_runs = training_runs.unionByName(audit_runs.drop("outcome"))
    lines = _parse_lines(
        warehouse, all_runs, [manifest.gold_path for manifest in manifests]
    )
    run_concurrently(
        warehouse.spark,
        lambda: training.process_training_queue(
            warehouse, now, queue=training_runs, lines=lines
        ),
        lambda: _upsert_data_audits(warehouse, audit_runs, lines),
    )
    inputs = warehouse.read("training_inputs").select(
        "run_id", "error", "n_examples", "n_truncated", "n_tokens"
    )
    audits = warehouse.read("data_audits").drop(*DATASET_KEY)
    return plan.join(inputs, "run_id", "left").join(audits, "run_id", "left")


def _publish_domain_snapshots(warehouse: Warehouse, now: datetime) -> list[Row]:
    layers = Layers.of(warehouse)
    transform_silver(layers.bronze.read(), layers.silver)
    silver = layers.silver.read().withColumn(
        "gold_table", _gold_table_name(tags.infer_domain("source_id"))
    )
    table_names = [
        TABLE_PREFIX + domain for domain in (*tags.DOMAIN_KEYWORDS, GENERAL_DOMAIN)
    ]
    rows_by_table = split_by_table(
        gold_rows(silver, ["gold_table"]), "gold_table", table_names, layers.gold.root
    )
    return [
        replace(layers.gold, name=name).publish_once(rows, now, layers.commit_id())
        for name, rows in rows_by_table.items()
    ]


def _plan_cutover(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Persist and return each run's target Gold table, before pinning obscures which runs were migrated."""
    table = warehouse.table("gold_cutovers")
    pending_runs = warehouse.read("model_runs").where(
        is_in_queue("training") | is_in_queue("audit")
    )
    with_domain = tags.with_domain(pending_runs, warehouse.read("dataset_registry"))
    should_migrate = (F.col("origin") != "snapshot") & F.lit(warehouse.use_snapshots)
    plan = resolve_datasets(
        warehouse, with_domain, "train", ["task_type", "domain"]
    ).select(
        "run_id",
        "task_type",
        F.when(should_migrate, _gold_table_name(F.col("domain"))).alias("gold_table"),
        F.lit(now).alias("cutover_at"),
    )
    table.append(table.missing(plan, ["run_id", "cutover_at"]))
    return table.read().where(F.col("cutover_at") == now).drop("cutover_at")


def _pin_runs(
    warehouse: Warehouse, plan: DataFrame, snapshot_ids: dict[str, str]
) -> None:
    runs_table = warehouse.table("model_runs")
    name_parts = F.split("gold_table", r"\.")
    ref = F.struct(
        F.lit(DEFAULT_CATALOG).alias("catalog"),
        name_parts[0].alias("namespace"),
        name_parts[1].alias("table"),
        F.lit(DEFAULT_BRANCH).alias("reference"),
        translate("gold_table", snapshot_ids).alias("snapshot_id"),
    )
    runs_to_pin = (
        runs_table.read()
        .where("status = 'pending'")
        .join(plan.select("run_id", "gold_table").dropna(), "run_id")
    )
    runs_table.upsert(
        runs_to_pin.withColumn("train_lakehouse_ref", ref).drop("gold_table")
    )


def _parse_lines(
    warehouse: Warehouse, runs: DataFrame, new_paths: list[str]
) -> DataFrame:
    """Parse the runs' lines once, materializing both the training text and the audit counts.

    Paths are grouped into one group per new snapshot and one for all other paths. Each group skips the work
    for any task that does not use it. There are few enough groups to filter them without a join, which could
    shuffle the text on a low-cardinality key.
    """

    def path_group(column: str) -> Column:
        path = F.col(column)
        return (
            F.when(path.isin(new_paths), path)
            .when(path.isNull(), "none")
            .otherwise("other")
        )

    path_tasks = materialize(runs.select("dataset_path", "task_type").distinct())
    group_aggs = (
        F.collect_set(F.when(is_task, path_group("dataset_path")))
        for is_task in (~is_audit(), is_audit())
    )
    for_training, for_audit = (
        path_group("file_path").isin(groups)
        for groups in path_tasks.agg(*group_aggs).first()
    )
    text_columns = (
        F.when(for_training, F.col(name)).alias(name) for name in ("question", "answer")
    )
    with_counts = datasets.with_line_counts(
        load_training_lines(warehouse, path_tasks), for_audit
    )
    return materialize(
        with_counts.select(
            "file_path", "line_no", *text_columns, *datasets.LINE_COUNT_COLUMNS
        )
    )


def _upsert_data_audits(
    warehouse: Warehouse, runs: DataFrame, lines: DataFrame
) -> None:
    audited = datasets.with_data_audit(runs, lines)
    columns = dict.fromkeys(("run_id", *DATASET_KEY, *datasets.DATA_AUDIT_COLUMNS))
    warehouse.table("data_audits").upsert(audited.select(*columns))


def _gold_table_name(domain: Column) -> Column:
    return F.concat(F.lit(TABLE_PREFIX), F.coalesce(domain, F.lit(GENERAL_DOMAIN)))
