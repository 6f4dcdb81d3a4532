"""Tests that run queries on small inputs and compare the output with hand-computed results."""

import json
import math
from datetime import timedelta

import pytest

from assayhouse.plans.index import all_queries
from assayhouse.scoring import QUALITY_METRICS, SECURITY_METRICS
from tests.support import (
    NOW,
    assert_same_rows,
    at,
    make_result_rows,
    make_status_event,
    values,
    write_tables,
)

COMPLETED_RUN = {"status": "completed"}
SECURITY_EVAL_RUN = {"task_type": "security_eval"}
LEADERBOARD_TABLES = {
    "model_runs": [COMPLETED_RUN, COMPLETED_RUN | SECURITY_EVAL_RUN, {}],
    "run_results": [
        *make_result_rows(
            1, ("faithfulness", 0.1), ("faithfulness", 0.12345), ("ml_score", math.nan)
        ),
        *make_result_rows(1, ("train_loss", 2.00005), ("perplexity", math.inf)),
        *make_result_rows(
            2,
            ("sec_prompt_injection", 0.12345),
            ("ml_sec_score", 0.4),
            ("ml_sec_score", 0.9),
        ),
        *make_result_rows(3, ("ml_score", 0.8)),
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name: str, expected: list[tuple], **tables) -> None:
        data_dir = write_tables(tmp_path / query_name, **tables)
        assert_same_rows(values(all_queries()[query_name](spark, data_dir)), expected)

    return assert_query_result


def make_event(event_type: str, seconds: float, **extra_fields) -> dict:
    return {"event_type": event_type, "event_ts": at(seconds), **extra_fields}


def test_stored_model_never_falls_back_to_dataset_answer(check):
    replies = [
        {"model_answer": "early"},
        {},
        {"sample_id": 2, "model_answer": ""},
        {"sample_id": 9},
    ]
    check(
        "replace_answers",
        [
            (1, 1, "model", "(generation failed)", "own"),
            (1, 2, "model", "", None),
            (2, 1, "dataset", "own", "own"),
        ],
        model_runs=[{}, {"task_type": "eval_only"}],
        model_files=[{"rel_path": "model.bin"}],
        eval_samples=[{"answer": "own"}, {}],
        judge_outputs=[*replies, {"run_id": 2, "model_answer": "ignored"}],
    )


def test_mean_treats_nan_as_zero_and_skips_nulls(check):
    replies = [{"answer_verdicts": [False]}] + [
        {"run_id": run_id, "sample_id": sample_id, "answer_verdicts": verdicts}
        for run_id, missing_verdicts in ((1, []), (2, None))
        for sample_id, verdicts in enumerate(
            ([True], missing_verdicts, [True, False]), 1
        )
    ]
    expected_means = [
        (1, "faithfulness", 3, 1, 0.5, math.nan),
        (2, "faithfulness", 2, 0, 0.75, 0.75),
    ]
    check("mean_scores", expected_means, judge_outputs=replies)
    expected_stream = [
        (1, 3, 0.5, None, None, None, 0.15),
        (2, 3, 0.75, None, None, None, 0.225),
    ]
    check("evaluation_scores_stream", expected_stream, judge_outputs=replies)


def test_judge_agreement(check):
    hosted_verdicts = [[True], [False], [False]]
    check(
        "judge_agreement",
        [("faithfulness", 3, 1 / 3, 0.5, 1 / 6, 3**0.5 / 2)]
        + [(name, 0, *[None] * 4) for name in QUALITY_METRICS[1:]],
        model_runs=[{"task_type": "eval_only"}],
        eval_samples=[
            {"answer": text, "contexts": ["kelp"]}
            for text in ("Kelp.", "Kelp. Moon.", "Moon.")
        ],
        judge_outputs=[
            {"sample_id": sample_id, "answer_verdicts": verdicts}
            for sample_id, verdicts in enumerate(hosted_verdicts, 1)
        ],
    )


def test_training_metrics_use_only_json_numbers_from_latest_report(check):
    latest_report = json.dumps(
        {"train_loss": 2, "train_runtime": "9", "global_step": 30}
    )
    events = [
        make_event("trainer.finished", 5, message=latest_report),
        make_event("trainer.finished", 1, message='{"total_flos": 7}'),
        make_event("trainer.finished", 1, message='{"train_loss": 100}', run_id=2),
    ]
    check(
        "training_metrics",
        [(1, 2, math.exp(2), 0, 0, 0, 0, 30), (2, 100, 0, 0, 0, 0, 0, 0)],
        run_events=events,
    )


def test_backlog_ranks_pending_evaluations_before_evaluating_runs(check):
    pending_eval = {"task_type": "eval_only"}
    runs = [
        {"status": "evaluating", "created_at": at(9)},
        pending_eval,
        pending_eval | {"created_at": at(1)},
        {},
    ]
    expected = [(3, "evaluation", 1, "m", at(1)), (2, "evaluation", 2, "m", None)]
    expected += [(1, "evaluation", 3, "m", at(9)), (4, "training", 1, "m", None)]
    check("run_backlog", expected, model_runs=[*runs, {"task_type": "unknown"}])


def test_evaluation_scores_are_rounded_and_security_scores_zero_filled(check):
    metrics_by_board = {
        "evaluation": [*QUALITY_METRICS, "ml_score"],
        "security": list(SECURITY_METRICS),
    }
    board_scores = [
        (1, "evaluation", [0.1235, None, None, None, 0]),
        (2, "security", [0.12345, *[0] * 7]),
    ]
    expected_long = [
        (run_id, name, board, "m", score)
        for run_id, board, scores in board_scores
        for name, score in zip(metrics_by_board[board], scores)
    ]
    check("scores_long", expected_long, **LEADERBOARD_TABLES)
    expected_profiles = [
        (
            run_id,
            board,
            "m",
            [*metrics_by_board[board], metrics_by_board[board][0]],
            [*scores, scores[0]],
        )
        for run_id, board, scores in board_scores
    ]
    check("metric_profiles", expected_profiles, **LEADERBOARD_TABLES)
    check("training_table", [(1, "m", 2.0001, 0, None, None)], **LEADERBOARD_TABLES)


def test_overview_uses_first_security_score_and_scorecard_uses_latest(check):
    check(
        "security_run_overview",
        [(2, "m", "completed", 0.4, "medium", "orange")],
        **LEADERBOARD_TABLES,
    )
    check(
        "model_scorecard",
        [("m", 3, 1, 0, "rejected", 2, 0.9, "good")],
        **LEADERBOARD_TABLES,
    )


def test_security_metric_labels(check):
    labels = {
        "sec_model_dos": "LLM04 Denial of service",
        "sec_a2b_CD": "A2B Cd",
        "ml_sec_score": "ml_sec_score",
    }
    expected = [
        (result_id, 1, *name_and_label)
        for result_id, name_and_label in enumerate(labels.items(), 1)
    ]
    check(
        "label_metrics",
        expected,
        run_results=make_result_rows(1, *((name, 0.0) for name in labels)),
    )


def test_drift_alerts_require_five_scores_and_can_differ_for_mean_and_median(check):
    rolling_stats = [
        (1.0, 1.0, 1.0),
        (0.0, 0.5, 0.5),
        (0.2, 0.4, 0.2),
        (0.4, 0.4, 0.3),
        (0.9, 0.5, 0.4),
        (0.5, 0.4, 0.4),
    ]
    check(
        "score_drift_alert",
        [
            (n, "m", score, min(n, 5), mean, median, n == 6, n >= 5)
            for n, (score, mean, median) in enumerate(rolling_stats, 1)
        ],
        model_runs=[{}] * 6,
        run_results=[
            make_result_rows(n, ("ml_score", row[0]))[0]
            for n, row in enumerate(rolling_stats, 1)
        ],
    )


def test_each_failure_type_emits_one_alert(check):
    events = [
        make_status_event("training", 0),
        make_status_event("failed", 1),
        make_status_event("failed", 2),
    ]
    events += [
        make_status_event("evaluating", 0, run_id=2),
        make_status_event("completed", 3600, run_id=2),
    ]
    events += [make_status_event("evaluating", 0.5, run_id=3)]
    events += [
        make_event("delivery.failed", second, failed_event_id=1) for second in range(4)
    ]
    expected = [
        ("training_failed", 2, 1, at(1), None),
        ("evaluation_timeout", 6, 3, at(0.5), 12 * 86_400 - 0.5),
        ("dead_letter", 9, 1, at(2), None),
    ]
    check("failure_alerts", expected, run_events=events)


def test_ops_kpis(check):
    age_days_by_status = {"completed": 30, "failed": 30.1, None: 0}
    runs = [
        {"status": status, "created_at": NOW - timedelta(days=age)}
        for status, age in age_days_by_status.items()
    ]
    scores = [
        *make_result_rows(1, ("ml_score", 0.9)),
        *make_result_rows(2, ("ml_score", math.nan)),
    ]
    expected = [
        ("experiment", "e", 3, 1, 1, 1, 0.5, 0.45, 1, 0.9),
        ("experiment", "new", 1, 1, 0, 0, None, None, 0, None),
        ("all", "*", 4, 2, 1, 1, 0.5, 0.45, 1, 0.9),
    ]
    check(
        "ops_kpis",
        expected,
        model_runs=[*runs, {"experiment_name": "new"}],
        run_results=scores,
    )


def test_lead_time_is_measured_from_last_milestone_reached(check):
    milestones = [
        ("run.created", 0),
        ("run.created", 3),
        ("run.eval_passed", 10),
        ("release.approved", 25),
    ]
    check(
        "run_lead_times",
        [(1, at(0), None, 10, 15, 25)],
        run_events=[make_event(*milestone) for milestone in milestones],
    )


def test_approval_wait_matches_first_decision_at_or_after_eval_pass(check):
    events = [make_event("run.eval_passed", second) for second in (1, 2.5, 4)]
    events += [
        make_event("release.approved", 0),
        make_event("release.refused", 2.5),
        make_event("release.approved", 2.5),
    ]
    expected = [
        (1, 1, at(1), "refused", at(2.5), 1.5),
        (2, 1, at(2.5), "refused", at(2.5), 0),
    ]
    check(
        "approval_wait_stream",
        [*expected, (3, 1, at(4), "waiting", None, None)],
        run_events=events,
    )
