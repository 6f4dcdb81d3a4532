"""Tests for leaderboards, listings, exports and dashboard estimates on synthetic run history."""

import csv
import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from assayhouse.jobs.exports import export_results
from assayhouse.operators.monitoring import dashboard, stages
from assayhouse.operators.reports import boards, listings
from tests.support import (
    NOW,
    START,
    assert_same_rows,
    at,
    collect_sorted_dicts,
    make_result_rows,
    make_status_event,
    table,
    values,
)

COMPLETED_RUN = {"status": "completed"}


def test_retried_run_shows_latest_score_and_first_validation_result(spark):
    results = table(
        spark, "run_results", *make_result_rows(1, ("ml_score", 0.6), ("ml_score", 0.8))
    )
    leaderboard_df = boards.leaderboard(
        table(spark, "model_runs", COMPLETED_RUN),
        results,
        table(spark, "dataset_registry"),
    )
    assert values(leaderboard_df, "ml_score", "validation", "faithfulness") == [
        (0.8, "rejected", None)
    ]


def test_best_run_breaks_ties_by_recency_and_skips_single_run_experiments(spark):
    run_overrides = [
        {"created_at": at(1)},
        {"created_at": at(0)},
        {},
        {"experiment_name": "lone"},
    ]
    runs = table(
        spark, "model_runs", *(COMPLETED_RUN | overrides for overrides in run_overrides)
    )
    results = table(
        spark,
        "run_results",
        *(
            {"run_id": run_id, "metric_name": "ml_score", "metric_value": 0.5}
            for run_id in range(1, 5)
        ),
    )
    assert values(
        boards.select_best_runs(runs, results), "scope", "run_id", "n_runs"
    ) == [("all", 1, 4), ("experiment", 1, 3)]


def test_status_summary_shows_five_results_and_remaining_count(spark):
    displayed_metrics = [
        ("a", 1234.5675),
        ("a", math.nan),
        ("b", math.inf),
        ("c", -math.inf),
        ("d", -0.25),
    ]
    runs = table(spark, "model_runs", {}, {})
    results = table(
        spark,
        "run_results",
        *make_result_rows(1, *displayed_metrics, *displayed_metrics[:2]),
    )
    summaries = values(listings.status_report(runs, results, NOW), "summary")
    assert summaries == ["", "a=1234.568 | a=nan | b=inf | c=-inf | d=-0.250 (+2)"]
    listing_df = listings.list_runs(runs, results, status="pending", run_id=2)
    assert values(listing_df, "run_id", "results") == [(2, [])]


def test_wide_export_round_trips_arbitrary_metric_names(spark, tmp_path):
    metrics = [
        ("f1", 1.0),
        ("F1", math.nan),
        ("run_id", -math.inf),
        (' a,"b".c`\n', 0.1),
        ("", 2.0),
        ("é", 3.0),
    ]
    runs = table(
        spark,
        "model_runs",
        COMPLETED_RUN | {"model_name": "", "created_at": at(1.9)},
        COMPLETED_RUN,
        {},
    )
    results = table(
        spark,
        "run_results",
        *make_result_rows(1, *metrics),
        *make_result_rows(3, ("unfinished", 1.0)),
    )
    exported_df = export_results(runs, results, str(tmp_path / "csv"))
    expected = [(1, "", at(1), name, value) for name, value in metrics] + [
        (2, "m", None, None, None)
    ]
    assert_same_rows(
        values(
            exported_df,
            "run_id",
            "model_name",
            "created_at",
            "metric_name",
            "metric_value",
        ),
        expected,
    )
    for header, *rows in read_csv_parts(tmp_path / "csv"):
        assert header == [*boards.RUN_IDENTITY_COLUMNS, *sorted(dict(metrics))]
        assert all(len(row) == len(header) for row in rows)


def test_export_handles_high_cardinality_metric_names(spark, tmp_path):
    step_metrics = [(f"loss, step {step:05}", step / 8) for step in range(25_000)]
    results = table(
        spark,
        "run_results",
        *make_result_rows(1, *step_metrics),
        *make_result_rows(2, step_metrics[1]),
    )
    exported_df = export_results(
        table(spark, "model_runs", COMPLETED_RUN, COMPLETED_RUN),
        results,
        f"{tmp_path}/csv",
    )
    expected = [*((1, *metric) for metric in step_metrics), (2, *step_metrics[1])]
    assert values(exported_df, "run_id", "metric_name", "metric_value") == expected
    (sparse_row,) = (
        row
        for _, *rows in read_csv_parts(tmp_path / "csv")
        for row in rows
        if row[0] == "2"
    )
    assert sparse_row[len(boards.RUN_IDENTITY_COLUMNS) :] == [
        "",
        "0.125",
        *[""] * 24_998,
    ]


def read_csv_parts(output_dir) -> list[list[list[str]]]:
    return [
        list(csv.reader(path.read_text().splitlines(True)))
        for path in output_dir.glob("part-*.csv")
    ]


def test_exact_and_approximate_stage_duration_percentiles(spark, as_on_a_cluster):
    rng = random.Random(5)
    elapsed = 0.0
    events = []
    durations_by_day_stage = defaultdict(list)
    for index in range(6000):
        stage = ("training", "evaluating")[index % 2]
        seconds = rng.choice([2.0, rng.randrange(1, 400) / 4])
        events += [
            make_status_event(stage, elapsed),
            make_status_event(rng.choice([stage, None]), elapsed + seconds / 2),
        ]
        durations_by_day_stage[at(elapsed).date(), stage].append(seconds)
        elapsed += seconds
    intervals = stages.build_status_intervals(
        table(spark, "run_events", *events, make_status_event("pending", elapsed))
    )

    for stage, *actual_stats in values(stages.stage_durations(intervals)):
        stage_seconds = [
            seconds
            for (_, name), durations in durations_by_day_stage.items()
            if name == stage
            for seconds in durations
        ]
        assert actual_stats == pytest.approx(
            [3000, np.mean(stage_seconds), *np.percentile(stage_seconds, [50, 95])]
        )
    daily_stats = values(stages.estimate_daily_stage_durations(intervals))
    assert [row[:3] for row in daily_stats] == sorted(
        (*key, len(durations)) for key, durations in durations_by_day_stage.items()
    )
    for day, stage, n_intervals, *estimates in daily_stats:
        sorted_durations = sorted(durations_by_day_stage[day, stage])
        for quantile, estimate in zip((0.5, 0.95), estimates, strict=True):
            min_rank = math.floor((quantile - 0.01) * n_intervals)
            max_rank = math.ceil((quantile + 0.01) * n_intervals + 1)
            assert (
                sorted_durations[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_durations[min(max_rank, n_intervals) - 1]
            )


def test_daily_activity_estimates_are_within_five_percent(spark):
    run_ids_by_day = {
        day: range(day * 700, day * 700 + size)
        for day, size in ((0, 9000), (1, 1), (29, 5000), (30, 40))
    }
    events = [
        {
            "run_id": run_id,
            "event_type": "x",
            "event_ts": START + timedelta(days=day, seconds=run_id % 7),
        }
        for day, run_ids in run_ids_by_day.items()
        for run_id in [*run_ids, run_ids[0]]
    ]
    null_run_event = {
        "run_id": None,
        "event_type": "x",
        "event_ts": START + timedelta(days=5),
    }
    estimates = collect_sorted_dicts(
        dashboard.estimate_daily_activity(
            table(spark, "run_events", *events, null_run_event)
        )
    )
    for row, (day, run_ids) in zip(estimates, run_ids_by_day.items(), strict=True):
        run_ids_30d = {
            run_id
            for other_day, ids in run_ids_by_day.items()
            if 0 <= day - other_day < 30
            for run_id in ids
        }
        assert row["last_event_ts"] == START + timedelta(
            days=day, seconds=max(run_id % 7 for run_id in run_ids)
        )
        assert row["active_runs"] == pytest.approx(len(run_ids), rel=0.05)
        assert row["active_runs_30d"] == pytest.approx(len(run_ids_30d), rel=0.05)
