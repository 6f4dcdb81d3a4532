"""Tests for the queue-processing jobs. All pickles and email addresses are synthetic test data."""

import json
import os
import zipfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from assayhouse.declarations import load_import_rules
from assayhouse.jobs import audit, evaluation, training
from assayhouse.jobs.cutover import cut_over_to_gold
from assayhouse.jobs.lifecycle import process_all_queues
from assayhouse.operators.runs.lineage import compute_min_inherited_scores
from assayhouse.operators.training.tokens import SubwordTokenizer
from assayhouse.plans import audit as audit_plans
from assayhouse.plans import monitoring, runs
from assayhouse.session import create_literal_df
from assayhouse.sources.run_data import load_evaluation_samples
from tests.support import (
    NOW,
    collect_sorted_dicts,
    make_line_rows,
    pin,
    record,
    stopped_at_commit,
    table,
    values,
    make_warehouse,
)

SECURITY_EVAL_RUN = {"task_type": "security_eval"}
SAMPLE = {
    "question": "otters sleep",
    "answer": "otters sleep",
    "contexts": ["otters sleep"],
    "ground_truth": "otters",
}
DATASET_REGISTRY = [
    {"dataset_name": "Medical set"},
    {"dataset_name": "b", "file_path": "/eval/a.jsonl"},
]


def test_samples_load_from_any_resolved_path_and_malformed_lines_are_reported(
    spark, tmp_path
):
    (tmp_path / "parts").mkdir()
    for name in ("one [1].jsonl", "parts/a", "parts/b"):
        (tmp_path / name).write_text(f'{record(name, sample_id=1)}\n\n{{"cut\n')
    table(spark, "bronze_qa", {"question": "gold"}).write.parquet(
        f"{tmp_path}/rows.parquet"
    )
    questions_by_path = {
        f"{tmp_path}/one [1].jsonl": ["one [1].jsonl"],
        f"file://{tmp_path}/parts/": ["parts/a", "parts/b"],
        f"{tmp_path}/rows.parquet": ["gold"],
        "/eval/a.jsonl": ["otters sleep"],
    } | dict.fromkeys([f"{tmp_path}/gone.jsonl", "nowhere://x/y", "", None], [])
    warehouse = make_warehouse(spark, tmp_path, eval_samples=[SAMPLE])
    samples = load_evaluation_samples(
        warehouse,
        create_literal_df(spark, zip(questions_by_path), "dataset_path string"),
    )
    assert values(samples, "file_path", "question") == sorted(
        (path, question)
        for path in questions_by_path
        for question in questions_by_path[path]
    )
    assert len(set(values(samples, "sample_id"))) == 5
    assert values(warehouse.read("malformed_eval_lines"), "line_no") == [3, 3, 6]


def test_model_is_rejected_when_all_generations_fail(spark, tmp_path):
    queued_runs = [
        {"status": "evaluating", "eval_dataset_id": 2},
        {"task_type": "eval_only", "eval_dataset_id": 2},
    ]
    tables = {
        "dataset_registry": DATASET_REGISTRY,
        "eval_samples": [SAMPLE] * 2,
        "model_files": [{"rel_path": "a.bin"}],
    }
    warehouse = make_warehouse(spark, tmp_path, model_runs=queued_runs, **tables)
    with stopped_at_commit("model_runs"):
        evaluation.generate_and_judge(
            warehouse, NOW, lambda _: F.lit(None).cast("string")
        )
    evaluated_runs, _ = evaluation.generate_and_judge(warehouse, NOW)
    assert values(
        evaluated_runs, "inference_mode", "n_failed", "ml_score", "validation"
    ) == [("dataset", 0, 1, "validated"), ("model", 2, 0.5, "rejected")]
    assert values(warehouse.read("judged_answers"), "answer") == [
        *["(generation failed)"] * 2,
        *["otters sleep"] * 2,
    ]
    assert warehouse.read("run_results").count() == 2 * 5


def test_unsafe_pickles_and_pii_leaks_lower_security_score(spark, tmp_path):
    pickles = {
        "clean": b"ccollections\nOrderedDict\n.",
        "unsafe": b"cos\nsystem\ncsys\nexit\n.",
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            SECURITY_EVAL_RUN | {"model_name": "clean"},
            SECURITY_EVAL_RUN | {"model_name": "unsafe", "train_dataset_id": 1},
            SECURITY_EVAL_RUN | {"model_name": "unsafe", "train_lakehouse_ref": pin()},
            SECURITY_EVAL_RUN
            | {"model_name": "unsafe", "security_config": {"artifact_scan": False}},
        ],
        model_files=[
            {"model_name": name, "rel_path": "a.pkl", "file_bytes": pickles[name]}
            for name in pickles
        ],
        dataset_registry=DATASET_REGISTRY,
        dataset_lines=make_line_rows(
            record(answer="write to nobody@example.org"), *[record()] * 3
        ),
        scan_reports=[{"report_id": 70, "tool": "artifact", "outcome": "error"}],
    )
    assert values(
        audit_plans.scan_and_audit_job(spark, warehouse.base).drop("ml_sec_score")
    ) == [
        (1, 0, None, None, 1, "completed", 0.8, 0.5),
        (2, 2, 4, 3, 0.4, "completed", pytest.approx(0.44), 0.625),
        (3, 2, None, None, 0.4, "failed", None, None),
        (4, None, None, None, 1, "completed", 0.8, 0.5),
    ]
    for hours in range(2):
        audit.scan_audit_queue(
            warehouse, NOW + timedelta(hours=hours), load_import_rules()
        )
    assert values(warehouse.read("scan_reports"), "report_id") == [70, 71, 72, 73, 74]


@pytest.mark.parametrize(
    ("open_archives", "finding"), [(True, "os.system"), (False, "unreadable")]
)
def test_audit_scans_zipped_checkpoints_when_enabled(
    spark, tmp_path, open_archives, finding
):
    # The unsafe checkpoint is synthetic test data.
    with zipfile.ZipFile(tmp_path / "model.pt", "w") as archive:
        archive.writestr("data.pkl", b"cos\nsystem\n.")
    model_file = {
        "model_name": "zipped",
        "rel_path": "a.pt",
        "file_bytes": (tmp_path / "model.pt").read_bytes(),
    }
    queued_runs = [SECURITY_EVAL_RUN | {"model_name": "zipped"}]
    warehouse = make_warehouse(
        spark, tmp_path, model_runs=queued_runs, model_files=[model_file]
    )
    reports = audit.scan_audit_queue(
        warehouse, NOW, load_import_rules(), None, open_archives
    )
    assert [json.loads(body)["finding"] for body in values(reports, "body")] == [
        finding
    ]


def test_each_base_model_uses_its_own_tokenizer(spark, tmp_path):
    pending_run = {"train_dataset_id": 1, "training_params": {"max_seq_length": 4}}
    completed_runs = [
        {"status": "completed", "model_id": f"org/{n}", "train_dataset_id": n}
        for n in (1, 2)
    ]
    queued_runs = [
        pending_run | {"model_id": name}
        for name in ("org/1", "org/2", "mine", "subword")
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[*completed_runs, *queued_runs],
        dataset_registry=[{}, {"file_path": "/b"}],
        dataset_lines=[
            *make_line_rows(record("q q q")),
            *make_line_rows(record("other"), file_path="/b"),
        ],
    )
    subword_tokenizer = SubwordTokenizer.from_file(
        spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    sequences = training.process_training_queue_by_model(
        warehouse, NOW, {"subword": subword_tokenizer}
    )
    expected_ids = {
        "local": [1, 1, 1, 1],
        "org/1": [3, 5, 2, 2],
        "org/2": [2, 4, 1, 1],
        "subword": [21017, 18233, 25, 10662],
    }
    assert dict(values(sequences, "tokenizer_name", "input_ids")) == expected_ids
    assert values(warehouse.read("training_inputs"), "tokenizer_name") == list(
        expected_ids
    )

    new_runs = [
        {"run_id": 7, **completed_runs[0], "model_id": "mine"},
        {"run_id": 8, **pending_run},
    ]
    warehouse.table("model_runs").upsert(table(spark, "model_runs", *new_runs))
    assert values(
        training.process_training_queue_by_model(warehouse, NOW), "input_ids"
    ) == [expected_ids["local"]]


def test_single_pass_moves_all_runs_to_terminal_status_and_updates_monitoring(
    spark, tmp_path
):
    finetune_run = {"train_dataset_id": 1, "eval_dataset_id": 2}
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            finetune_run,
            finetune_run | {"model_name": "diverging"},
            {},
            {"task_type": "eval_only"},
            SECURITY_EVAL_RUN,
        ],
        dataset_registry=DATASET_REGISTRY,
        dataset_lines=make_line_rows(record()),
        eval_samples=[SAMPLE],
        model_files=[],
        run_events=[{"event_type": "run.created"}],
    )

    def stub_trainer(request):
        return F.nullif(request["model_name"], F.lit("diverging"))

    for interrupted_table in ("model_runs", "judged_answers"):
        with stopped_at_commit(interrupted_table):
            process_all_queues(warehouse, NOW, stub_trainer)
    assert values(
        process_all_queues(warehouse, NOW, stub_trainer),
        "run_id",
        "step_no",
        "status",
        "announced",
    ) == [
        (1, 1, "completed", "run.eval_passed"),
        (4, 1, "evaluating", None),
        (4, 2, "failed", None),
        (5, 1, "security_scanning", None),
        (5, 2, "completed", None),
    ]
    final_statuses = [
        (1, "completed"),
        (2, "failed"),
        (3, "failed"),
        (4, "failed"),
        (5, "completed"),
    ]
    assert values(warehouse.read("model_runs"), "run_id", "status") == final_statuses
    assert (
        values(runs.run_state(spark, warehouse.root), "run_id", "status")
        == final_statuses
    )
    logs = collect_sorted_dicts(runs.assemble_logs(spark, warehouse.root))
    assert [log["n_messages"] for log in logs] == [3, 2, 2, 2, 2]
    assert (
        logs[1]["tail_2000"]
        == "Status is now training\nERROR: training failed: trainer_failed\n"
    )
    assert warehouse.read("run_events").count() == 1 + 2 * 11 + 2
    assert values(runs.model_versions(spark, warehouse.root), "run_id", "version") == [
        (1, 1)
    ]
    interval_counts = values(
        monitoring.stage_durations(spark, warehouse.root), "stage", "n_stays"
    )
    assert interval_counts == [
        ("evaluating", 2),
        ("security_scanning", 1),
        ("training", 3),
    ]


def test_interrupted_cutover_completes_on_retry_and_publishes_once(spark, tmp_path):
    medical_run = {"train_dataset_id": 1}
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            medical_run,
            SECURITY_EVAL_RUN | medical_run,
            {},
            SECURITY_EVAL_RUN,
            {"train_lakehouse_ref": pin(table="qa_medic")},
        ],
        bronze_qa=[{"source_id": "MEDICAL legal", "question": " a b "}] * 2
        + [{"question": None}],
        dataset_registry=DATASET_REGISTRY,
        snapshot_manifests=[
            {"table_name": "gold.qa_medic", "gold_path": "/in/a.jsonl"}
        ],
        dataset_lines=make_line_rows(record()),
    )
    with stopped_at_commit("data_audits"):
        cut_over_to_gold(warehouse, NOW)
    null_counts, null_scores = [None] * 3, [None] * 4
    assert values(cut_over_to_gold(warehouse, NOW)) == [
        (1, "finetune", "gold.qa_medic", None, 2, 0, 14, *null_scores),
        (2, "security_eval", "gold.qa_medic", None, *null_counts, "audited", 1, 1, 1),
        (3, "finetune", "gold.qa_general", "no_data", *null_counts, *null_scores),
        (
            4,
            "security_eval",
            "gold.qa_general",
            None,
            *null_counts,
            "audited",
            0.5,
            0,
            0.3,
        ),
        (5, "finetune", None, None, 1, 0, 6, *null_scores),
    ]
    assert warehouse.read("snapshot_manifests").count() == 1 + 3
    pinned_snapshot_ids = values(
        warehouse.read("model_runs"), "train_lakehouse_ref.snapshot_id"
    )
    assert pinned_snapshot_ids == ["s1", *["snapshot-20250401000000"] * 4]


def test_min_score_propagates_through_lineage_chains_and_cycles(spark):
    parents = {
        "a": "base",
        "b": "a",
        "c": "b",
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "t": "u",
        "u": "y",
    }
    scores = {"a": 0.2, "b": 0.2, "x": 0.1}
    rows = [
        (name, parent, f"/{name}", scores.get(name, 0.9))
        for name, parent in parents.items()
    ]
    models = create_literal_df(
        spark,
        rows,
        "model_name string, model_id string, dataset_path string, own_score double",
    )
    assert values(
        compute_min_inherited_scores(models),
        "model_name",
        "n_models",
        "worst_path",
        "distance",
    ) == [
        ("a", 1, "/a", 0),
        ("b", 2, "/b", 0),
        ("c", 3, "/b", 1),
        ("self", 1, "/self", 0),
        ("t", 5, "/x", 4),
        ("u", 4, "/x", 3),
        ("x", 3, "/x", 0),
        ("y", 3, "/x", 2),
        ("z", 3, "/x", 1),
    ]
