"""Tests for reading raw lines, evaluation samples, experiments and a model store from disk."""

import hashlib
import json

import pytest
from pyspark.errors import AnalysisException

from assayhouse.declarations import load_import_rules
from assayhouse.operators.audit import artifacts, datasets
from assayhouse.sources import landed_files
from assayhouse.sources.model_store import read_model_store
from tests.support import collect_sorted_dicts, record, session_settings, table, values


def test_line_numbers_and_bytes_are_preserved_across_splits(
    spark, tmp_path, as_on_a_cluster
):
    raw_lines = [["", f"{record(str(i))}\r", "é\rnot json"][i % 3] for i in range(900)]
    path = tmp_path / "in box+1" / "café 100%.jsonl"
    path.parent.mkdir()
    path.write_bytes("".join(f"{line}\n" for line in raw_lines).encode())
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    }
    with session_settings(spark, small_split_conf):
        lines = landed_files.read_lines(spark, str(tmp_path), batch_id="007")
        fingerprints = values(datasets.compute_file_fingerprints(lines))
    assert values(lines, "line_no", "raw_line") == list(enumerate(raw_lines, 1))
    assert set(values(lines, "file_path", "source_id", "batch_id")) == {
        (str(path), "café 100%", "007")
    }
    assert fingerprints == [
        (
            str(path),
            900,
            path.stat().st_size,
            hashlib.sha256(path.read_bytes()).hexdigest()[:16],
        )
    ]


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="does not exist"):
        landed_files.read_lines(spark, str(tmp_path / "absent.jsonl"))


def test_read_samples_assigns_stable_unique_ids_and_warns_on_malformed_lines(
    spark, tmp_path, caplog
):
    sample = {
        "question": "q",
        "answer": "a",
        "contexts": ["x", None],
        "ground_truth": "t",
    }
    lines = [
        json.dumps(sample),
        "",
        json.dumps(sample),
        "[]",
        json.dumps(sample | {"sample_id": 5}),
    ]
    (tmp_path / "set.jsonl").write_text("\n".join(lines))
    first_read, second_read = (
        collect_sorted_dicts(landed_files.read_samples(spark, str(tmp_path)))
        for _ in range(2)
    )
    assert first_read == second_read
    assert len({row["sample_id"] for row in first_read} - {5}) == 3
    assert f"the first at {tmp_path}/set.jsonl:4" in caplog.text
    assert all(row.items() >= sample.items() for row in first_read)


def test_experiment_files_are_converted_to_json(spark, tmp_path):
    # The last file is deliberately malformed.
    contents = {
        "a.yaml": "models:\n  - name: é\n",
        "b.json": '{"models": []}',
        "c.yaml": "a: [1",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    bodies = [
        body
        for _, body in values(
            landed_files.read_experiments(spark, str(tmp_path)), "file_path", "body"
        )
    ]
    assert [json.loads(bodies[0]), *bodies[1:]] == [
        {"models": [{"name": "é"}]},
        '{"models": []}',
        "a: [1",
    ]


def test_audit_results_match_for_on_disk_model_store_and_table(spark, tmp_path):
    # The pickle is synthetic test data and is never unpickled.
    contents = {
        "__init__.py": b"",
        ".hidden/a b%.json": b"{}",
        "deep/er/state.bin": b"cos\nsystem\n.",
        "x.pt": b"?",
    }
    for rel_path, content in contents.items():
        path = tmp_path / "model é" / rel_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    rows = (
        {"model_name": "model é", "rel_path": path, "file_bytes": data}
        for path, data in contents.items()
    )
    table_df = table(spark, "model_files", *rows)
    rules = load_import_rules()
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        disk_df = read_model_store(spark, root)
        assert values(disk_df, "rel_path") == sorted(contents)
        assert collect_sorted_dicts(
            artifacts.hash_artifacts(disk_df)
        ) == collect_sorted_dicts(artifacts.hash_artifacts(table_df))
        assert collect_sorted_dicts(
            artifacts.scan_artifacts(disk_df, rules)
        ) == collect_sorted_dicts(artifacts.scan_artifacts(table_df, rules))
