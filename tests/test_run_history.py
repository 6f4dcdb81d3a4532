"""Tests for the jobs and operators that manage the dataset registry, runs, results, tags and releases."""

import math
from datetime import timedelta

from assayhouse.jobs import runs as jobs
from assayhouse.operators.runs import lineage, logs, registry, tags
from tests.support import (
    NOW,
    at,
    collect_sorted_dicts,
    make_line_rows,
    pin,
    make_result_rows,
    make_status_event,
    stopped_at_commit,
    table,
    values,
    make_warehouse,
)


def test_register_datasets_creates_registry_and_inserts_only_new_names(spark, tmp_path):
    lines = [
        *make_line_rows("x", " ", "x", file_path="/b/qa.jsonl"),
        *make_line_rows("", file_path="/b/QA.jsonl.jsonl"),
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        dataset_lines=lines,
        eval_samples=[{"file_path": "/c/qa.jsonl"}],
    )
    with stopped_at_commit("dataset_registry"):
        jobs.register_datasets(warehouse, NOW)
    assert [jobs.register_datasets(warehouse, NOW).count() for _ in range(2)] == [2, 0]
    registry_df = warehouse.read("dataset_registry")
    assert values(registry_df, "dataset_id", "dataset_name", "row_count") == [
        (1, "QA.jsonl", 0),
        (2, "qa", 2),
    ]
    assert [
        registry.list_datasets(registry_df, kind).count() for kind in ("train", "eval")
    ] == [2, 0]


def test_apply_run_updates_is_idempotent(spark, tmp_path):
    events = [
        make_status_event("training", 0),
        make_status_event("failed", 1),
        make_status_event("pending", 1),
        make_status_event("pending", 1, event_id=3),
        {
            "event_type": "tracking.set",
            "event_ts": at(2),
            "tracking": {"registry_name": "new"},
        },
        {"event_type": "results.posted", "event_ts": at(9)},
    ]
    run = {"status": "evaluating", "updated_at": at(0), "tracker_run_id": "kept"}
    warehouse = make_warehouse(spark, tmp_path, model_runs=[run], run_events=events)
    assert [
        values(jobs.apply_run_updates(warehouse), "n_applied") for _ in range(2)
    ] == [[3], []]
    columns = ("status", "finished_at", "updated_at", "tracker_run_id", "registry_name")
    assert values(warehouse.read("model_runs"), *columns) == [
        ("pending", at(1), at(2), "kept", "new")
    ]


def test_posted_results_are_appended_once_after_existing_ids(spark, tmp_path):
    metrics = [
        {"metric_name": "a", "metric_value": math.inf},
        None,
        {"metric_name": "b", "metric_value": 2},
    ]
    results_event = {"event_id": 5, "event_type": "results.posted", "metrics": metrics}
    existing_results = [{"result_id": 70, "metric_name": "a", "metric_value": 1}]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[{}],
        run_events=[results_event] * 2,
        run_results=existing_results,
    )
    with stopped_at_commit("run_results"):
        jobs.append_posted_results(warehouse)
    assert [jobs.append_posted_results(warehouse).count() for _ in range(2)] == [2, 0]
    results = values(
        warehouse.read("run_results"),
        "result_id",
        "metric_name",
        "metric_value",
        "entry_pos",
    )
    assert results == [(70, "a", 1, None), (71, "a", 0, 1), (72, "b", 2, 3)]


def test_long_log_is_stored_in_order_without_truncation(
    spark, tmp_path, as_on_a_cluster
):
    messages = ["\U0001f9ea" * 4000, "a\nb", *[""] * 2500, "end"]
    events = [
        {"event_id": index, "event_type": "log.appended", "message": text}
        for index, text in enumerate(messages)
    ]
    logs_df = jobs.rebuild_run_logs(
        make_warehouse(spark, tmp_path, run_events=events[::-1] + events[:9])
    )
    full_log = "".join(f"{text}\n" for text in messages)
    rows_in_file_order = values(
        logs_df, "_metadata.file_name", "_metadata.row_index", "text"
    )
    assert "".join(text for *_, text in rows_in_file_order) == full_log
    assert values(logs.extract_log_tails(logs_df)) == [
        (1, len(messages), len(full_log), full_log[-2000:], full_log[-3000:])
    ]


def test_resume_runs_respects_failed_stale_and_dry_run_flags(spark, tmp_path):
    idle_runs = [
        {"status": "training", "updated_at": NOW - timedelta(seconds=seconds)}
        for seconds in (300, 301)
    ]
    runs = [
        *idle_runs,
        {"status": "evaluating"},
        {"status": "failed", "finished_at": at(0)},
    ]
    warehouse = make_warehouse(spark, tmp_path, model_runs=runs)
    before = collect_sorted_dicts(warehouse.read("model_runs"))

    def resume(**flags):
        return values(
            jobs.resume_runs(warehouse, NOW, **flags), "run_id", "reason", "status"
        )

    assert resume(dry_run=True) == [(2, "stale", "training"), (4, "failed", "failed")]
    assert collect_sorted_dicts(warehouse.read("model_runs")) == before
    assert [resume(failed=False), resume(stale=False), resume()] == [
        [(2, "stale", "pending")],
        [(4, "failed", "pending")],
        [],
    ]
    reset_fields = {"status": "pending", "updated_at": NOW}
    assert collect_sorted_dicts(warehouse.read("model_runs")) == [
        before[0],
        before[1] | reset_fields,
        before[2],
        before[3] | reset_fields,
    ]


def make_tag_event(key, value, event_ts, event_id):
    tag = {"entity_type": "run", "entity_id": "t", "tag_key": key, "tag_value": value}
    return {
        "event_id": event_id,
        "event_type": "tag.set",
        "tag": tag,
        "event_ts": event_ts,
    }


def test_sync_tags_is_idempotent_and_detects_later_edits(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            {
                "status": "training",
                "tracker_run_id": "t",
                "registry_name": "m",
                "registry_version": "",
            }
        ],
        run_results=make_result_rows(1, ("ml_score", math.inf), ("ml_score", 0.9)),
        run_events=[
            make_tag_event("lifecycle", None, NOW + timedelta(days=1), 1),
            make_tag_event("owner", "x", at(0), 2),
        ],
    )

    def sync():
        return {
            key: action
            for key, action in values(
                jobs.sync_tags(warehouse, NOW), "tag_key", "action"
            )
            if action != "unchanged"
        }

    with stopped_at_commit("tags"):
        sync()
    assert sync() == {
        "lifecycle": "updated",
        "validation": "inserted",
        "ml_score_threshold": "inserted",
    }
    segments = warehouse.table("tags").segments()
    assert sync() == {}
    assert warehouse.table("tags").segments() == segments

    warehouse.table("run_events").append(
        table(
            spark,
            "run_events",
            make_tag_event("validation", "?", NOW + timedelta(days=2), 3),
        )
    )
    assert sync() == {"validation": "updated"}
    stored_tags = dict(values(warehouse.read("tags"), "tag_key", "tag_value"))
    assert stored_tags == {
        "lifecycle": "training",
        "validation": "rejected",
        "ml_score_threshold": "0.7",
        "owner": "x",
    }


def test_domain_follows_dataset_role_precedence(spark):
    datasets_df = table(
        spark,
        "dataset_registry",
        {"dataset_name": "legal_MEDICAL"},
        {"dataset_name": "paraLegal"},
    )
    runs_df = table(spark, "model_runs", {"train_dataset_id": 1, "eval_dataset_id": 2})
    assert values(tags.with_domain(runs_df, datasets_df), "domain") == ["medic"]
    assert values(
        tags.with_domain(runs_df, datasets_df, ["eval", "train"]), "domain"
    ) == ["legal"]


def test_release_gate_does_not_repeat_stage_transitions(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            {"registry_name": "m", "registry_version": version} for version in "123"
        ],
        run_results=[
            {"run_id": run_id, "metric_name": "ml_score", "metric_value": score}
            for run_id, score in enumerate((0.7, 0.69, 0.9), 1)
        ],
        run_events=[
            {"run_id": run_id, "event_type": "release.approved"} for run_id in (1, 2)
        ],
    )
    later = NOW + timedelta(hours=1)
    with stopped_at_commit("release_decisions"):
        jobs.gate_releases(warehouse, NOW)
    jobs.gate_releases(warehouse, later)
    stages = values(warehouse.read("model_stages"), "entity_id", "stage", "changed_at")
    assert stages == [("m/1", "Production", NOW), ("m/2", "Archived", NOW)]
    assert values(warehouse.read("tags"), "entity_id", "tag_value") == [
        ("m/1", "go_prod"),
        ("m/2", "rejected"),
    ]

    jobs.gate_releases(warehouse, later, threshold=0.8)
    stages = values(warehouse.read("model_stages"), "entity_id", "stage", "changed_at")
    assert stages == [("m/1", "Archived", later), ("m/2", "Archived", NOW)]
    decisions = values(warehouse.read("release_decisions"), "run_id", "decision")
    assert decisions == [(1, "rejected"), (2, "rejected"), (3, "awaiting_approval")]


def test_model_ancestry_has_no_depth_limit_and_detects_cycles(spark):
    chain = {f"m{depth}": f"m{depth - 1}" for depth in range(1, 71)}
    parents = chain | {"self": "self", "a": "b", "b": "c", "c": "a", "tail": "a"}
    runs = (
        {"model_name": name, "model_id": parent, "status": "completed"}
        for name, parent in parents.items()
    )
    ancestry = values(lineage.model_ancestry(table(spark, "model_runs", *runs)))
    assert ancestry == sorted(
        (
            (name, parent, "m0", int(name[1:]), False)
            if name in chain
            else (name, parent, None, None, True)
        )
        for name, parent in parents.items()
    )


def test_check_run_pairs_requires_exact_snapshot_match(spark):
    runs_df = table(
        spark,
        "model_runs",
        *({"train_lakehouse_ref": pin(name)} for name in ("s", "s", "s ", "")),
    )
    pairs_df = spark.range(2, 6).selectExpr("id as run_id", "1L as previous_run_id")
    verdicts = values(lineage.check_run_pairs(pairs_df, runs_df), "run_id", "verdict")
    assert verdicts == [(2, "passed"), (3, "mismatch"), (4, "missing"), (5, "missing")]


def test_model_versions_can_filter_on_register_model(spark):
    runs_df = table(
        spark, "model_runs", {"register_model": False}, {"register_model": True}
    )
    events_df = table(
        spark,
        "run_events",
        *({"run_id": run_id, "event_type": "run.training_done"} for run_id in (1, 2)),
    )
    assert values(
        lineage.model_versions(runs_df, events_df, registered_only=True),
        "run_id",
        "version",
    ) == [(2, 1)]
