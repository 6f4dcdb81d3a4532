"""End-to-end CLI tests on real files, from dataset ingestion to model audit and release gating."""

import json
import shlex
from pathlib import Path

import pytest

from assayhouse.cli import main
from assayhouse.sources.stored_table import read_layer
from assayhouse.sources.warehouse import Warehouse
from tests.support import (
    collect_sorted_dicts,
    pin,
    record,
    make_status_event,
    read_part_files,
    values,
    write_tables,
    zipped,
)

QA_PAIRS = [
    ("where do otters sleep", "otters sleep in kelp"),
    ("what is granite", "granite is a rock"),
]


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command), spark)


@pytest.fixture
def landing(tmp_path) -> Path:
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "medical.jsonl").write_text(
        "".join(f"{record(q, a, a)}\n" for q, a in QA_PAIRS)
    )
    return tmp_path / "landing"


def test_medallion_layer_commands_run_individually(
    spark, run, landing, tmp_path, capsys
):
    bronze_arg = f"--bronze {tmp_path}/b"
    silver_arg = f"--silver {tmp_path}/s"
    ingest_command = f"ingest --source {landing} {bronze_arg} --source-id feed --batch-id 007 --catalog-table steps.b"
    assert (run(ingest_command), run(ingest_command)) == (0, 0)
    assert capsys.readouterr().out.splitlines() == ["added 2 rows", "added 0 rows"]
    run(f"silver {bronze_arg} {silver_arg} --strict --catalog-table steps.s")
    run(
        f"gold {silver_arg} --gold {tmp_path}/g --manifests {tmp_path}/m --table steps.g --snapshot-id v1"
    )
    assert (
        values(spark.table("steps.s"), "source_id", "batch_id") == [("feed", "007")] * 2
    )
    assert values(spark.table("steps.g"), "question", "answer") == sorted(QA_PAIRS)
    assert values(read_layer(spark, f"{tmp_path}/m"), "table_name", "snapshot_id") == [
        ("steps.g", "v1")
    ]
    run(
        f"retention --bronze {tmp_path}/b --days 1 --now 2999-01-01 --catalog-table steps.b"
    )
    assert spark.table("steps.b").count() == 0


def load_answerer():
    return lambda requests: [
        f"{request['contexts'][0]} says {request['model_name']}" for request in requests
    ]


def load_trainer():
    return lambda requests: [
        str(Path(request["sequence_folder"]).stat().st_size) for request in requests
    ]


def test_end_to_end_pipeline_scores_and_audits_model(spark, run, landing, tmp_path):
    warehouse_dir = tmp_path / "w"
    model_store = tmp_path / "models"
    reports_dir = tmp_path / "reports"
    run(f"refresh --source {landing} --warehouse {warehouse_dir} --now 2025-04-01")
    snapshot_ref = pin("snapshot-20250401000000", table="qa_train_ready")
    request = {
        "model_name": "otter",
        "model_id": "tiny",
        "train_lakehouse_ref": snapshot_ref,
        "eval_lakehouse_ref": snapshot_ref,
    }
    audit_request = request | {"task_type": "security_eval", "security_config": {}}
    bodies = [
        request | {"task_type": "finetune"},
        audit_request,
        audit_request | {"model_name": "unsafe"},
    ]
    (tmp_path / "requests.jsonl").write_text("\n".join(map(json.dumps, bodies)))
    # These pickles are synthetic and are never loaded.
    contents = {
        model_store
        / "otter"
        / "model.pt": zipped({"data.pkl": b"ccollections\nOrderedDict\n."}),
        model_store / "unsafe" / "model.pt": zipped({"data.pkl": b"cos\nsystem\n."}),
        reports_dir / "2" / "probe-xss.jsonl": b'{"status": "pass"}\n',
    }
    for path, content in contents.items():
        path.parent.mkdir(parents=True)
        path.write_bytes(content)

    for command in (
        f"register-datasets --train-files {landing}",
        f"submit-runs --requests {tmp_path}/requests.jsonl",
        f"audit --model-store {model_store} --reports {reports_dir}",
        "prepare-training",
        f"serve --model-store {model_store} --trainer {__name__}:load_trainer --model {__name__}:load_answerer",
        "sync-tags",
        "gate-releases --threshold 0.1",
        f"export results --output {tmp_path}/results",
        f"export security --output {tmp_path}/security",
        "relaunch 1",
        "prepare-training --one-tokenizer words",
        "check-reproducibility",
        "compact-tables model_runs",
    ):
        assert run(f"{command} --warehouse {warehouse_dir}") == 0, command

    warehouse = Warehouse(spark, str(warehouse_dir))
    assert values(warehouse.read("model_runs"), "run_id", "model_name", "status") == [
        (1, "otter", "completed"),
        (2, "otter", "completed"),
        (3, "unsafe", "completed"),
        (4, "otter", "training"),
    ]
    assert values(warehouse.read("dataset_registry"), "dataset_name", "row_count") == [
        ("medical", 2)
    ]
    expected_answers = sorted(f"{answer} says otter" for _, answer in QA_PAIRS)
    assert (
        values(warehouse.read("inference_tables"), "model_answer") == expected_answers
    )
    score_columns = (
        f"scores.sec_{name}"
        for name in ("data_poisoning", "supply_chain_artifacts", "output_handling")
    )
    assert values(warehouse.read("security_reports"), "run_id", *score_columns) == [
        (2, 1, 1, 1),
        (3, 1, 0.7, 0.5),
    ]
    assert values(warehouse.read("release_decisions"), "decision") == [
        "awaiting_approval"
    ]
    assert "faithfulness" in read_part_files(tmp_path / "results")
    assert "otter" in read_part_files(tmp_path / "security")

    run(f"query leaderboard --data-dir {warehouse_dir} --output {tmp_path}/board")
    (top_entry,) = collect_sorted_dicts(spark.read.parquet(f"{tmp_path}/board"))
    assert top_entry["context_precision"] == top_entry["context_recall"] == 1


def test_experiments_run_from_yaml_files(spark, run, tmp_path):
    samples_path = tmp_path / "set.jsonl"
    samples_path.write_text(
        json.dumps(
            {"question": "q", "answer": "a", "contexts": ["a"], "ground_truth": "b"}
        )
    )
    (tmp_path / "study.yaml").write_text(
        f"models:\n  - {{name: m, model_id: b, task: eval_only, dataset: {{eval_path: {samples_path}}}}}\n"
    )
    run(
        f"run-experiments --experiments {tmp_path}/study.yaml --eval-files {samples_path} --output {tmp_path}/out"
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/out/model_metrics")
    assert values(metrics_df, "n_samples", "faithfulness", "context_recall") == [
        (1, 1, 0)
    ]


def test_run_history_commands_and_exit_codes(spark, run, tmp_path):
    events = [make_status_event("failed", 0), {"event_type": "run.created"}]
    runs = [{"train_lakehouse_ref": pin(snapshot_id)} for snapshot_id in "aab"]
    data_dir = write_tables(tmp_path / "tables", model_runs=runs, run_events=events)
    warehouse_arg = f"--warehouse {tmp_path}/w"
    with pytest.raises(FileNotFoundError, match="model_files"):
        run(f"audit {warehouse_arg}")
    run(f"adopt {warehouse_arg} --data-dir {data_dir}")
    assert run(f"query status_report --data-dir {tmp_path}/w") == 0
    exit_codes = [
        run(f"check-reproducibility {warehouse_arg} {pair}")
        for pair in ("", "--pair 1 2", "--pair 1 3")
    ]
    assert exit_codes == [1, 0, 1]

    warehouse = Warehouse(spark, f"{tmp_path}/w")
    statuses = []
    for command in (
        "apply-events",
        "resume-runs --stale",
        "resume-runs --failed --dry-run",
        "resume-runs --failed",
    ):
        run(f"{command} {warehouse_arg}")
        statuses += values(warehouse.read("model_runs").where("run_id = 1"), "status")
    assert statuses == ["failed", "failed", "failed", "pending"]

    run(f"stream run-state --source {data_dir}/run_events.parquet {warehouse_arg}")
    run(
        f"replay --start 2025-01-01 --end now --output {tmp_path}/replayed {warehouse_arg}"
    )
    assert values(warehouse.read("run_states"), "run_id", "status") == [(1, "failed")]
    assert values(
        spark.read.parquet(f"{tmp_path}/replayed"), "event_id", "subscription"
    ) == [(2, "release")]
