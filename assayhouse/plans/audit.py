"""Queries that audit training data, model artifacts and security scan reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.declarations import load_import_rules
from assayhouse.jobs import audit as jobs
from assayhouse.operators.audit import (
    artifacts,
    datasets,
    dynamic_tests,
    personal_data,
    report,
    supply_chain,
)
from assayhouse.operators.audit.named_entities import extract_named_entities
from assayhouse.operators.audit.own_reports import COUNT_COLUMNS
from assayhouse.operators.runs import results
from assayhouse.operators.runs.queues import is_audit, is_in_queue
from assayhouse.plans import AS_OF
from assayhouse.scoring import SECURITY_METRICS
from assayhouse.sources.run_data import load_training_lines
from assayhouse.sources.warehouse import Warehouse, read_table, read_tables


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all URLs, addresses, and phone, card and account numbers in the Bronze text columns."""
    return personal_data.pii_findings(read_table(spark, data_dir, "bronze_qa"))


def pii_named_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract person, location and organisation names from Bronze text, which pattern matching misses."""
    return extract_named_entities(read_table(spark, data_dir, "bronze_qa"))


def curation_pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of examples that pass curation and their PII score, per source."""
    return personal_data.build_curation_report(read_table(spark, data_dir, "bronze_qa"))


def pii_rate_sampled(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Estimate the fraction of records containing PII from a sample of up to 1,000 per source."""
    return personal_data.estimate_pii_rate(
        read_table(spark, data_dir, "bronze_qa"), seed=seed
    )


def pii_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training file's PII score: 1 means clean, and 0.5 means it could not be checked."""
    return _audit_training_files(spark, data_dir).select(
        "file_path", "status", "n_fields", "n_findings", "pii_score"
    )


def integrity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training file's integrity based on malformed lines and missing questions or answers."""
    return _audit_training_files(spark, data_dir).select(
        "file_path", "file_found", "n_lines", "n_errors", "integrity_score"
    )


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint for each training file that changes if any byte changes."""
    return datasets.compute_file_fingerprints(
        read_table(spark, data_dir, "dataset_lines")
    )


def data_audit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audit run's data-poisoning score from its training file's PII and integrity scores."""
    warehouse = Warehouse.scratch(spark, data_dir)
    runs = jobs.resolve_audits(warehouse, is_audit())
    audited_runs = datasets.with_data_audit(runs, load_training_lines(warehouse, runs))
    return audited_runs.select("run_id", *datasets.DATA_AUDIT_COLUMNS)


def hash_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SHA-256 hashes of each model's weight, configuration and code files."""
    return artifacts.hash_artifacts(read_table(spark, data_dir, "model_files"))


def scan_artifacts(
    spark: SparkSession, data_dir: str, rule_file: str | None = None
) -> DataFrame:
    """Scan all pickle files in the model store for unsafe imports without unpickling them."""
    return artifacts.scan_artifacts(
        read_table(spark, data_dir, "model_files"), load_import_rules(rule_file)
    )


def artifact_scan_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's scan score from the unsafe imports in its own files."""
    return supply_chain.compute_model_scan_scores(
        scan_artifacts(spark, data_dir), read_table(spark, data_dir, "model_files")
    )


def dependency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audit run's dependency score and first few vulnerable packages."""
    return supply_chain.dependency_audit(*_read_audits_and_reports(spark, data_dir))


def dependency_reaudit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck each run's recorded packages against all currently known advisories to find stale audits."""
    return supply_chain.dependency_reaudit(read_table(spark, data_dir, "scan_reports"))


def static_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audit run's supply-chain and model-theft scores."""
    model_files = read_table(spark, data_dir, "model_files")
    return supply_chain.static_scores(
        *_read_audits_and_reports(spark, data_dir), model_files
    ).drop("n_hashed")


def run_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay training questions through each audited model. A probe fails if its response contains PII."""
    warehouse = Warehouse.scratch(spark, data_dir)
    audits = warehouse.read("model_runs").where(is_audit())
    return jobs.run_leakage_probes(warehouse, audits, dynamic_tests.memorising_model)


def probe_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pass rate of each raw probe report."""
    return dynamic_tests.compute_probe_pass_rates(
        read_table(spark, data_dir, "scan_reports")
    ).drop("outcome")


def probe_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audit run's mean probe pass rate per enabled category."""
    return dynamic_tests.probe_category_scores(
        *_read_audits_and_reports(spark, data_dir)
    )


def redteam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each audit run's red-team pass rate for PII leakage, bias and toxicity."""
    return dynamic_tests.redteam_scores(*_read_audits_and_reports(spark, data_dir))


def blend_dynamic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each audit run's probe and red-team results into its dynamic scores."""
    return dynamic_tests.compute_dynamic_scores(
        *_read_audits_and_reports(spark, data_dir)
    )


def ml_sec_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each audit run's overall security score from its stored category scores."""
    runs, run_results = read_tables(spark, data_dir, "model_runs", "run_results")
    return results.compute_security_scores(runs.where(is_audit()), run_results)


def security_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each audit run's nested report from current data: phase scores, file hashes and overall score."""
    warehouse = Warehouse.scratch(spark, data_dir)
    audits = jobs.resolve_audits(warehouse, is_audit())
    return report.security_reports(*jobs.score_audits(warehouse, audits))


def security_audit_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Process the audit queue and return each run's eight category scores, overall score and new status."""
    processed_runs, _ = jobs.process_audit_queue(
        Warehouse.scratch(spark, data_dir), now
    )
    return processed_runs.select(
        "run_id",
        "model_name",
        "next_status",
        "n_hashed",
        *SECURITY_METRICS,
        "ml_sec_score"
    )


def scan_and_audit_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the built-in scanner and probes on each model in the audit queue, then score the runs.

    The reported issues match the rows of ``scan_artifacts`` exactly, so a zipped checkpoint counts as one
    unreadable file.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    queued_runs = warehouse.read("model_runs").where(is_in_queue("audit"))
    reports = jobs.scan_audit_queue(
        warehouse, now, load_import_rules(), open_archives=False
    )
    processed_runs, _ = jobs.process_audit_queue(warehouse, now)
    counts = reports.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in COUNT_COLUMNS)
    )
    scan_scores = supply_chain.static_scores(
        queued_runs, warehouse.read("scan_reports"), warehouse.read("model_files")
    )
    score_cols = ("sec_supply_chain", "sec_info_disclosure", "ml_sec_score")
    joined = processed_runs.join(counts, "run_id", "left").join(
        scan_scores.select("run_id", "scan_score"), "run_id"
    )
    return joined.select(
        "run_id", *COUNT_COLUMNS, "scan_score", "next_status", *score_cols
    )


def inherited_data_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst-scoring training data across each fine-tuned model and its ancestors."""
    return jobs.propagate_data_risk(Warehouse.scratch(spark, data_dir))


def _audit_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, registry = read_tables(spark, data_dir, "dataset_lines", "dataset_registry")
    return datasets.audit_files(lines, registry.where(registry.dataset_type == "train"))


def _read_audits_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs, reports = read_tables(spark, data_dir, "model_runs", "scan_reports")
    return runs.where(is_audit()), reports
