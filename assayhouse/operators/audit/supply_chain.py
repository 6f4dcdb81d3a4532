"""Static checks for a run: artifact scan, dependency audit and file hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions import json_values
from assayhouse.functions.arrays import array_sum, length
from assayhouse.functions.logic import let, translate
from assayhouse.functions.numbers import clip_at_zero
from assayhouse.functions.text import is_blank
from assayhouse.operators.audit.artifacts import count_hashed_files
from assayhouse.operators.audit.tool_reports import (
    AuditTool,
    parse_body_objects,
    get_latest_reports,
    filter_reports_by_tool,
    is_successful_report,
    with_latest_scores,
)
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.scoring import UNKNOWN_SCORE, is_enabled
from assayhouse.session import checkpoint

# Points (out of 100) deducted from the scan score per issue, by severity.
SEVERITY_PENALTIES = {"critical": 30, "high": 30, "medium": 10}
DEFAULT_SEVERITY_PENALTY = 2
# Weights of the scan and dependency scores in ``sec_supply_chain``.
SCAN_WEIGHT, DEPENDENCY_WEIGHT = 0.6, 0.4
MAX_LISTED_PACKAGES = 10


def issue_penalty(severity: Column | str) -> Column:
    """Return the penalty for one issue, matching its severity case-insensitively."""
    return F.coalesce(
        translate(F.lower(severity), SEVERITY_PENALTIES),
        F.lit(DEFAULT_SEVERITY_PENALTY),
    )


def scan_score(total_cost: Column) -> Column:
    """Return 1 when there are no issues, decreasing linearly to 0 at a total penalty of 100."""
    return clip_at_zero((100 - total_cost) / 100)


def dependency_score(n_vulnerable: Column) -> Column:
    """Return 1 minus 0.1 per vulnerable package, regardless of its advisory count, clipped at 0."""
    return clip_at_zero((10 - n_vulnerable) / 10)


def compute_model_scan_scores(
    findings_df: DataFrame, model_files_df: DataFrame
) -> DataFrame:
    """Compute the scan score of every stored model from the ``scan_artifacts`` findings."""
    penalties_df = findings_df.groupBy("model_name").agg(
        F.count("*").alias("n_issues"),
        F.sum(issue_penalty("severity")).alias("total_cost"),
    )
    models_df = (
        model_files_df.select("model_name")
        .distinct()
        .join(penalties_df, "model_name", "left")
        .fillna(0)
    )
    return models_df.withColumn("scan_score", scan_score(F.col("total_cost")))


def dependency_audit(runs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Summarise the vulnerable packages in each run's latest dependency report.

    The score is ``UNKNOWN_SCORE`` if the report is missing or unusable.
    """
    parsed_df = filter_reports_by_tool(reports_df, "dependency").withColumn(
        "vulnerable", _vulnerable_entries()
    )
    summaries_df = parsed_df.select(
        "run_id",
        "report_id",
        F.array_size("vulnerable").alias("n_vulnerable"),
        F.transform(
            F.slice("vulnerable", 1, MAX_LISTED_PACKAGES), _format_vulnerable_package
        ).alias("listed"),
    )
    score = F.coalesce(dependency_score(F.col("n_vulnerable")), F.lit(UNKNOWN_SCORE))
    audited_df = runs_df.select("run_id").join(
        get_latest_reports(summaries_df), "run_id", "left"
    )
    return audited_df.select(
        "run_id", "n_vulnerable", score.alias("dependency_score"), "listed"
    )


def dependency_reaudit(
    reports_df: DataFrame, advisories_df: DataFrame | None = None
) -> DataFrame:
    """Check each run's latest package inventory against the advisories reported across all runs.

    ``advisories_df`` optionally lists additional vulnerable packages by ``name`` and ``version``.
    """
    entries = let(json_values.parse("body"), _package_entries)
    parsed_df = filter_reports_by_tool(
        reports_df.where(is_successful_report()), "dependency"
    ).withColumn("entries", entries)
    package_lists_df = parsed_df.select(
        "run_id",
        "report_id",
        _distinct_packages(F.col("entries")).alias("packages"),
        _distinct_packages(F.filter("entries", _has_advisory)).alias("reported"),
    )
    inventories_df = checkpoint(package_lists_df).where(F.isnotnull("packages"))
    vulnerable_df = inventories_df.select(F.inline("reported"))
    if advisories_df is not None:
        vulnerable_df = vulnerable_df.union(advisories_df.select("name", "version"))
    known_vulnerable_df = vulnerable_df.distinct().withColumn("is_known", F.lit(True))
    latest_df = get_latest_reports(
        inventories_df.withColumn("n_reported", F.array_size("reported")).drop(
            "reported"
        )
    )
    packages_df = latest_df.select(
        "run_id", "report_id", "n_reported", F.inline_outer("packages")
    )
    counts_df = (
        skew_safe_join(packages_df, known_vulnerable_df, ["name", "version"])
        .groupBy("run_id", "report_id")
        .agg(
            F.count("name").cast("int").alias("n_packages"),
            F.max("n_reported").alias("n_reported"),
            F.count("is_known").cast("int").alias("n_known"),
        )
    )
    return counts_df.withColumn("score_now", dependency_score(F.col("n_known")))


def static_scores(
    runs_df: DataFrame, reports_df: DataFrame, model_files_df: DataFrame
) -> DataFrame:
    """Compute each run's supply-chain score, its two components, and the model-theft score."""
    scored_df = with_static_scores(
        with_latest_scores(
            runs_df, reports_df, [ARTIFACT_SCAN_TOOL, DEPENDENCY_CHECK_TOOL]
        ),
        model_files_df,
    )
    return scored_df.select(
        "run_id",
        "scan_score",
        "dependency_score",
        "sec_supply_chain",
        "sec_model_theft",
    )


def with_static_scores(runs_df: DataFrame, model_files_df: DataFrame) -> DataFrame:
    """Add the static scores and ``n_hashed`` to runs that already have the latest scores of both static tools.

    The scan score is 1 if scanning is disabled or the model has no files, and ``UNKNOWN_SCORE`` if the scan failed.
    """
    latest_scan_score, latest_dependency_score = (
        F.coalesce(tool.column(), F.lit(UNKNOWN_SCORE))
        for tool in (ARTIFACT_SCAN_TOOL, DEPENDENCY_CHECK_TOOL)
    )
    needs_scan = is_enabled("security_config.artifact_scan") & F.isnotnull("n_hashed")
    effective_scan_score = F.when(needs_scan, latest_scan_score).otherwise(1.0)
    return skew_safe_join(
        runs_df, count_hashed_files(model_files_df), ["model_name"]
    ).withColumns(
        {
            "scan_score": effective_scan_score,
            "dependency_score": latest_dependency_score,
            "sec_supply_chain": SCAN_WEIGHT * effective_scan_score
            + DEPENDENCY_WEIGHT * latest_dependency_score,
            "sec_model_theft": F.when(F.col("n_hashed") > 0, 1.0).otherwise(
                UNKNOWN_SCORE
            ),
            "n_hashed": F.zeroifnull("n_hashed"),
        }
    )


def _scan_report_score() -> Column:
    penalties = F.transform(
        parse_body_objects(),
        lambda issue: issue_penalty(json_values.string_at(issue, "$.severity")),
    )
    return F.when(is_successful_report(), let(array_sum(penalties), scan_score))


def _dependency_report_score() -> Column:
    return let(F.array_size(_vulnerable_entries()), dependency_score)


ARTIFACT_SCAN_TOOL = AuditTool("artifact", _scan_report_score)
DEPENDENCY_CHECK_TOOL = AuditTool("dependency", _dependency_report_score)


def _vulnerable_entries() -> Column:
    """Return the entries with an advisory, or null if the report is unusable. A blank body has no entries."""
    body = F.when(~is_blank("body"), F.col("body")).otherwise("[]")
    return F.when(
        is_successful_report(),
        F.filter(let(json_values.parse(body), _package_entries), _has_advisory),
    )


def _package_entries(document: Column) -> Column:
    """Return the package array from ``dependencies``, ``vulnerabilities`` or the document root, in that order."""
    fields = (
        json_values.at(document, path)
        for path in ("$.dependencies", "$.vulnerabilities")
    )
    empty_array = F.when(document.isNotNull(), F.array().cast("array<variant>"))
    return F.coalesce(json_values.array_at(F.coalesce(*fields, document)), empty_array)


def _has_advisory(entry: Column) -> Column:
    return length(json_values.array_at(entry, "$.vulns")) > 0


def _format_vulnerable_package(entry: Column) -> Column:
    parts = (
        F.coalesce(json_values.string_at(entry, path), F.lit("?"))
        for path in ("$.name", "$.version", "$.vulns[0].id")
    )
    return F.format_string("%s==%s (%s)", *parts)


def _distinct_packages(entries: Column) -> Column:
    def to_package_struct(entry: Column) -> Column:
        return F.struct(
            *(
                json_values.string_at(entry, f"$.{field}").alias(field)
                for field in ("name", "version")
            )
        )

    valid_packages = F.filter(
        F.transform(entries, to_package_struct),
        lambda pkg: pkg["name"].isNotNull() & pkg["version"].isNotNull(),
    )
    return F.array_distinct(valid_packages)
