"""Format findings from the built-in scanner and probes as external audit tool reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.declarations import ImportRule
from assayhouse.operators.audit.artifacts import scan_artifacts
from assayhouse.operators.audit.dynamic_tests import REDTEAM_TOOL
from assayhouse.operators.audit.supply_chain import ARTIFACT_SCAN_TOOL
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.scoring import is_enabled

COUNT_COLUMNS = ("n_issues", "n_attempts", "n_passed")


def build_artifact_reports(
    runs_df: DataFrame,
    model_files_df: DataFrame,
    rules: Sequence[ImportRule],
    open_archives: bool,
) -> DataFrame:
    """Build a report, with one issue per finding, for each run that has scanning enabled and has model files."""
    scan_runs_df = runs_df.where(is_enabled("security_config.artifact_scan")).select(
        "run_id", "model_name"
    )
    scan_files_df = skew_safe_join(
        model_files_df,
        scan_runs_df.select("model_name").distinct(),
        ["model_name"],
        "left_semi",
    )
    issues_df = (
        scan_artifacts(scan_files_df, rules, open_archives)
        .groupBy("model_name")
        .agg(
            _to_json_lines("rel_path", "finding", "severity"),
            F.count("*").alias("n_issues"),
        )
    )
    stored_models_df = scan_files_df.select("model_name").distinct()
    model_reports_df = stored_models_df.join(issues_df, "model_name", "left").fillna(
        {"body": "", "n_issues": 0}
    )
    reports_df = skew_safe_join(
        scan_runs_df, model_reports_df, ["model_name"], "inner"
    ).drop("model_name")
    return reports_df.withColumns(
        {
            "tool": F.lit(ARTIFACT_SCAN_TOOL.name),
            "check_name": F.lit(None).cast("string"),
        }
    )


def build_leakage_reports(attempts_df: DataFrame) -> DataFrame:
    """Build a red-team report for each probed run. It stores only verdicts, as responses may contain leaked PII."""
    reports_df = attempts_df.groupBy("run_id").agg(
        _to_json_lines("attempt_no", "passed"),
        F.count("*").alias("n_attempts"),
        F.count_if("passed").alias("n_passed"),
    )
    return reports_df.withColumns(
        {"tool": F.lit(REDTEAM_TOOL.name), "check_name": F.lit("pii_leakage")}
    )


def _to_json_lines(*fields: str) -> Column:
    entries = F.sort_array(F.collect_list(F.struct(*fields)))
    return F.array_join(
        F.transform(entries, lambda entry: F.to_json(entry)), "\n"
    ).alias("body")
