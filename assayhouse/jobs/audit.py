"""Jobs that process the security audit queue."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.declarations import ImportRule
from assayhouse.functions.numbers import round_score
from assayhouse.jobs.bookkeeping import (
    attempt,
    record_outcomes,
    resolve_datasets,
    append_metrics,
)
from assayhouse.operators.audit import (
    artifacts,
    datasets,
    dynamic_tests,
    own_reports,
    report,
)
from assayhouse.operators.inference import Model
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.ordering import with_sequential_ids
from assayhouse.operators.runs import lineage
from assayhouse.operators.runs.queues import is_in_queue
from assayhouse.session import checkpoint, materialize, run_concurrently
from assayhouse.sources.run_data import load_training_lines
from assayhouse.sources.warehouse import Warehouse

_REPORT_KEY = ("origin", "origin_id", "run_id", "tool", "check_name")


def resolve_audits(warehouse: Warehouse, condition: Column) -> DataFrame:
    """Return the runs matching ``condition`` with their training file and whether it can be audited."""
    runs = warehouse.read("model_runs").where(condition)
    resolved = resolve_datasets(
        warehouse, runs, "train", ["model_name", "model_id", "security_config"]
    )
    return materialize(datasets.with_audit_outcome(resolved))


def run_leakage_probes(
    warehouse: Warehouse, runs: DataFrame, model: Model
) -> DataFrame:
    """Probe the model with the first questions of each run's registered training file, parsing no others."""
    test_runs = materialize(
        dynamic_tests.select_leakage_test_runs(runs, warehouse.read("dataset_registry"))
    )
    prompts = dynamic_tests.build_leakage_prompts(
        load_training_lines(warehouse, test_runs)
    )
    return dynamic_tests.run_probes(
        dynamic_tests.build_leakage_attempts(test_runs, prompts), model
    )


def append_tool_reports(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Append tool reports that are not already stored, assigning sequential IDs after the existing ones."""
    table = warehouse.table("scan_reports")
    new_reports = table.missing(reports, _REPORT_KEY)
    return table.append(
        with_sequential_ids(
            new_reports, "report_id", table.read(), ["reported_at", *_REPORT_KEY]
        )
    )


def scan_audit_queue(
    warehouse: Warehouse,
    now: datetime,
    rules: Sequence[ImportRule],
    model: Model | None = dynamic_tests.memorising_model,
    open_archives: bool = True,
) -> DataFrame:
    """Scan and probe the models of pending audits, and store the findings as tool reports.

    Returns the reports with their counts. The contents of zipped checkpoints are scanned if
    ``open_archives`` is set; otherwise they count as unreadable. Each model is scanned once, regardless of
    how many runs audit it. Probing is skipped if ``model`` is None.
    """
    runs = warehouse.read("model_runs").where(is_in_queue("audit"))
    findings = own_reports.build_artifact_reports(
        runs, warehouse.require("model_files"), rules, open_archives
    )
    if model:
        leakage_reports = own_reports.build_leakage_reports(
            run_leakage_probes(warehouse, runs, model)
        )
        findings = findings.unionByName(leakage_reports, allowMissingColumns=True)
    metadata_columns = {
        "origin": F.lit("own"),
        "outcome": F.lit("ok"),
        "reported_at": F.lit(now),
    }
    attempts = runs.select("run_id", attempt().alias("origin_id"))
    reports = materialize(
        findings.join(attempts, "run_id").withColumns(metadata_columns)
    )
    append_tool_reports(warehouse, reports.drop(*own_reports.COUNT_COLUMNS))
    return reports


def score_audits(
    warehouse: Warehouse, audits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return scores and model file hashes for resolved audits, skipping invalid snapshot references."""
    runs = audits.where(F.col("outcome") != "bad_ref")
    model_files = warehouse.require("model_files")

    def compute_scores() -> DataFrame:
        lines = load_training_lines(warehouse, runs)
        return materialize(
            report.compute_audit_scores(
                runs, lines, model_files, warehouse.read("scan_reports")
            )
        )

    def hash_files() -> DataFrame:
        audited_files = skew_safe_join(
            model_files,
            runs.select("model_name").distinct(),
            ["model_name"],
            "left_semi",
        )
        return materialize(artifacts.hash_artifacts(audited_files))

    scores, hashes = run_concurrently(warehouse.spark, compute_scores, hash_files)
    return scores, hashes


def process_audit_queue(
    warehouse: Warehouse, now: datetime
) -> tuple[DataFrame, DataFrame]:
    """Score and finalize pending audits from the stored reports; return outcomes and status transitions.

    Writes a nested JSON report per audit and a result row per score. A run whose pinned snapshot cannot be
    resolved fails, since its training data cannot be identified. Other runs are unaffected.
    """
    queue = resolve_audits(warehouse, is_in_queue("audit"))
    scores, hashes = score_audits(warehouse, queue)
    has_failed = F.col("outcome") == "bad_ref"
    scored = queue.join(
        scores.select("run_id", "n_hashed", *report.STORED_METRICS), "run_id", "left"
    )
    next_status = F.when(has_failed, "failed").otherwise("completed")
    processed_runs = checkpoint(
        scored.withColumns(
            {"next_status": next_status, "error": F.when(has_failed, F.col("error"))}
        )
    )
    writes = (
        lambda: warehouse.table("artifact_hashes").upsert(hashes),
        lambda: warehouse.table("security_reports").upsert(
            report.security_reports(scores, hashes)
        ),
        lambda: append_metrics(
            warehouse, "audit", processed_runs, report.STORED_METRICS, now
        ),
    )
    return processed_runs, record_outcomes(
        warehouse, processed_runs, "security_scanning", now, *writes
    )


def propagate_data_risk(warehouse: Warehouse) -> DataFrame:
    """Audit each model's latest fine-tuning data and compute the minimum score inherited through lineage."""
    runs = lineage.get_latest_finetune_runs(warehouse.read("model_runs"))
    resolved = materialize(
        resolve_datasets(warehouse, runs, "train", ["model_name", "model_id"])
    )
    outcome = F.when(F.isnull("dataset_path"), "no_dataset").otherwise("audited")
    audited = datasets.with_data_audit(
        resolved.withColumn("outcome", outcome),
        load_training_lines(warehouse, resolved),
    )
    own_score = round_score(F.col("sec_data_poisoning")).alias("own_score")
    return lineage.compute_min_inherited_scores(
        materialize(audited.select("model_name", "model_id", "dataset_path", own_score))
    )
