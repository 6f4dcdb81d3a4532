"""Regression tests for the physical plan properties that let queries scale."""

import re

import pytest
from assayhouse.operators.runs.logs import build_ordered_logs
from assayhouse.plans.index import all_queries
from assayhouse.sources.warehouse import read_table
from tests.support import get_executed_plan, session_settings

MAP_ONLY_PLANS = [
    "format_sft_prompts",
    "pii_findings",
    "map_source_columns",
    "generate_answers",
    "lexical_faithfulness",
    "lexical_context_precision",
    "hash_artifacts",
    "probe_pass_rate",
]
PYTHON_STAGE_PATTERN = "EvalPython|InArrow|InPandas"


@pytest.fixture
def plan_of(spark, data_dir, as_on_a_cluster):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield lambda name: get_executed_plan(all_queries()[name](spark, data_dir))


@pytest.mark.parametrize("name", MAP_ONLY_PLANS)
def test_map_only_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(f"Exchange|{PYTHON_STAGE_PATTERN}", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["list_runs", "status_report", "champion", "score_drift_alert", "stage_durations"],
)
def test_rankings_avoid_single_partition_and_cross_joins(plan_of, name):
    assert not re.search(
        f"SinglePartition|Cartesian|NestedLoop|{PYTHON_STAGE_PATTERN}", plan_of(name)
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    leaderboard_plan = plan_of("leaderboard")
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(status,completed\)", leaderboard_plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*In\(metric_name", leaderboard_plan)
    assert "config_snapshot" not in leaderboard_plan
    assert "file_bytes" not in plan_of("static_scores")


def test_expensive_operations_run_once_and_are_pruned_when_unused(plan_of):
    integrity_plan = plan_of("integrity_score")
    assert integrity_plan.count("parseJson") == 1
    assert "regexp_extract_all" not in integrity_plan
    assert plan_of("blend_dynamic_scores").count("scan_reports.parquet") == 1


def test_logs_and_fingerprints_use_single_shuffle(spark, data_dir, plan_of):
    assert (
        get_executed_plan(
            build_ordered_logs(read_table(spark, data_dir, "run_events"))
        ).count("Exchange")
        == 1
    )
    assert plan_of("dataset_fingerprint").count("Exchange") == 1


def test_probes_parse_only_files_of_audited_runs(plan_of):
    _, parse_input_plan = plan_of("run_probes").split("parseJson", 1)
    assert parse_input_plan.index("LeftSemi") < parse_input_plan.index(
        "dataset_lines.parquet"
    )
