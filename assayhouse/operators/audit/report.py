"""Compute each run's overall security score and build its nested report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.audit.datasets import DATA_AUDIT_COLUMNS, with_data_audit
from assayhouse.operators.audit.dynamic_tests import (
    PROBE_CATEGORIES,
    PROBE_TOOL,
    REDTEAM_TOOL,
    blended_score,
)
from assayhouse.operators.audit.supply_chain import (
    DEPENDENCY_CHECK_TOOL,
    ARTIFACT_SCAN_TOOL,
    with_static_scores,
)
from assayhouse.operators.audit.tool_reports import with_latest_scores
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.scoring import SECURITY_METRICS, UNKNOWN_SCORE, security_score

# Maps the two components of the supply-chain score to their stored metric names.
_SUPPLY_CHAIN_METRICS = {
    "scan_score": "sec_supply_chain_artifacts",
    "dependency_score": "sec_supply_chain_packages",
}
STORED_METRICS = (*SECURITY_METRICS, *_SUPPLY_CHAIN_METRICS.values(), "ml_sec_score")
HASHES_PER_PART = 10_000


def compute_audit_scores(
    runs_df: DataFrame,
    lines_df: DataFrame,
    model_files_df: DataFrame,
    reports_df: DataFrame,
) -> DataFrame:
    """Compute the static, data audit, dynamic and overall scores, with one row per run from ``with_audit_outcome``."""
    tools = [ARTIFACT_SCAN_TOOL, DEPENDENCY_CHECK_TOOL, PROBE_TOOL, REDTEAM_TOOL]
    scored_df = with_latest_scores(
        with_data_audit(runs_df, lines_df),
        reports_df.join(runs_df, "run_id", "left_semi"),
        tools,
    )
    return (
        with_static_scores(scored_df, model_files_df)
        .withColumnsRenamed(_SUPPLY_CHAIN_METRICS)
        .withColumn(
            "dynamic",
            F.struct(*(blended_score(name).alias(name) for name in PROBE_CATEGORIES)),
        )
        .withColumns(
            {
                name: F.coalesce(f"dynamic.{name}", F.lit(UNKNOWN_SCORE))
                for name in PROBE_CATEGORIES
            }
        )
        .withColumn("ml_sec_score", security_score())
        .select(
            "run_id",
            "attempt",
            "model_name",
            "model_id",
            "n_hashed",
            _phases_struct(),
            *STORED_METRICS,
        )
    )


def security_reports(
    scores_df: DataFrame, hashes_df: DataFrame, part_size: int = HASHES_PER_PART
) -> DataFrame:
    """Build each run's nested report with the model, per-phase scores, file hashes and all metrics.

    A report is split into ``n_parts`` records with the same schema, numbered from 1 by ``part``, each holding
    about ``part_size`` file hashes. All but the largest model directories fit in a single record.
    """
    part_counts_df = scores_df.withColumn(
        "n_parts", F.greatest(F.ceil(F.col("n_hashed") / part_size), F.lit(1))
    )
    hashes_by_part_df = (
        skew_safe_join(
            hashes_df,
            part_counts_df.select("model_name", "n_parts").distinct(),
            ["model_name"],
            "inner",
        )
        .groupBy(
            "model_name", (F.pmod(F.xxhash64("rel_path"), "n_parts") + 1).alias("part")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("rel_path", "sha256"))).alias(
                "file_hashes"
            )
        )
    )
    parts_df = part_counts_df.withColumn(
        "part", F.explode(F.sequence(F.lit(1), "n_parts"))
    )
    return skew_safe_join(parts_df, hashes_by_part_df, ["model_name", "part"]).select(
        "run_id",
        "attempt",
        "part",
        "n_parts",
        "model_name",
        "model_id",
        "phases",
        "n_hashed",
        F.coalesce("file_hashes", F.array()).alias("file_hashes"),
        F.struct(*STORED_METRICS).alias("scores"),
        "ml_sec_score",
    )


def _phases_struct() -> Column:
    static_phase = F.struct(
        "sec_supply_chain", *_SUPPLY_CHAIN_METRICS.values(), "sec_model_theft"
    ).alias("static")
    return F.struct(
        static_phase, F.struct(*DATA_AUDIT_COLUMNS).alias("data_audit"), "dynamic"
    ).alias("phases")
