"""Tests that the Gold cutover scans its large tables only once. All texts and addresses are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from assayhouse.jobs.cutover import cut_over_to_gold
from assayhouse.session import create_literal_df
from assayhouse.sources.snapshots import (
    GoldTable,
    SnapshotExistsError,
    format_snapshot_id,
    split_by_table,
)
from tests.support import (
    NOW,
    make_line_rows,
    pin,
    record,
    stopped_at_commit,
    table,
    values,
    make_warehouse,
)

SECURITY_EVAL_RUN = {"task_type": "security_eval"}


@contextmanager
def recorded_writes() -> Iterator[list[DataFrame]]:
    """Yield a list that captures every DataFrame written inside the context."""
    written_dfs = []
    original_getter = DataFrame.write.fget
    with patch.object(
        DataFrame,
        "write",
        property(lambda df: written_dfs.append(df) or original_getter(df)),
    ):
        yield written_dfs


def count_frames_reading_from(dfs: list[DataFrame], path_fragment: str) -> int:
    return sum(any(path_fragment in path for path in df.inputFiles()) for df in dfs)


def test_silver_is_scanned_once_for_all_domains_and_skipped_when_published(
    spark, tmp_path
):
    sources = ["Medical", "legal", "medical legal", "Medical", "", None]
    bronze_rows = [
        {"record_id": 1, "source_id": source, "question": f"of {source}."}
        for source in sources
    ]
    warehouse = make_warehouse(spark, tmp_path, bronze_qa=bronze_rows, model_runs=[{}])
    with stopped_at_commit("snapshot_manifests"):
        cut_over_to_gold(warehouse, NOW)
    for expected_scans in (1, 0):
        with recorded_writes() as written_dfs:
            cut_over_to_gold(warehouse, NOW)
        assert (
            count_frames_reading_from(written_dfs, "/silver_qa/segments/")
            == expected_scans
        )
    published = values(warehouse.read("snapshot_manifests"), "table_name", "gold_path")
    assert [
        (name, values(spark.read.parquet(path), "question")) for name, path in published
    ] == [
        ("gold.qa_general", ["of .", "of None."]),
        ("gold.qa_legal", ["of legal."]),
        ("gold.qa_medic", ["of Medical.", "of Medical.", "of medical legal."]),
    ]


def test_split_by_table_preserves_row_order_and_allows_empty_tables(spark, tmp_path):
    df = create_literal_df(
        spark, [(n, "ba"[n % 2]) for n in range(6)], "n int, name string"
    ).coalesce(1)
    for name, write_rows in split_by_table(
        df, "name", ["none", "a", "b"], str(tmp_path)
    ).items():
        write_rows(f"{tmp_path}/{name}/rows.parquet")
    actual = [
        pq.read_table(tmp_path / name / "rows.parquet").to_pydict()
        for name in ("none", "a", "b")
    ]
    assert actual == [{"n": []}, {"n": [1, 3, 5]}, {"n": [0, 2, 4]}]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_training_and_audit_share_one_scan_and_skip_unused_snapshots(spark, tmp_path):
    medical_run = {"train_dataset_id": 1}
    legal_run = {"train_dataset_id": 2}
    pinned_run = {"train_lakehouse_ref": pin()}
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            {},
            SECURITY_EVAL_RUN,
            medical_run,
            SECURITY_EVAL_RUN | legal_run,
            pinned_run,
        ],
        bronze_qa=[
            {"source_id": source, "question": source, "context": "nobody@example.org"}
            for source in ("both", "medical", "legal")
        ],
        dataset_registry=[{"dataset_name": "medical"}, {"dataset_name": "legal"}],
        snapshot_manifests=[{"gold_path": "/in/a.jsonl"}],
        dataset_lines=make_line_rows(record("pinned")),
    )
    with recorded_writes() as written_dfs:
        result = cut_over_to_gold(warehouse, NOW)
    assert [
        count_frames_reading_from(written_dfs, path)
        for path in ("/dataset_lines.parquet", "/rows.parquet/")
    ] == [1, 1]
    (lines_df,) = (df for df in written_dfs if "n_findings" in df.columns)
    assert values(lines_df, "question", "n_findings") == [
        (None, 1),
        ("both", 1),
        ("medical", None),
        ("pinned", None),
    ]
    expected_score = pytest.approx(5 / 6)
    assert values(result, "run_id", "n_tokens", "pii_score") == [
        (1, 6, None),
        (2, None, expected_score),
        (3, 6, None),
        (4, None, expected_score),
        (5, 6, None),
    ]


def test_shared_scan_preserves_per_task_handling_of_legacy_edge_cases(spark, tmp_path):
    contents = {
        "/blank": ["", " "],
        "/null": [None],
        "/broken": [record(), '{"cut'],
        "/no answer": [record(answer=None)],
        "/mistyped": [record(context=1)],
        "/repeated": [record(), record(), ""],
        "/gone": [],
        None: [record()],
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            task | {"train_dataset_id": n + 1}
            for task in ({}, SECURITY_EVAL_RUN)
            for n in range(len(contents))
        ],
        dataset_registry=[{"file_path": path} for path in contents],
        dataset_lines=[
            line
            for path in contents
            for line in make_line_rows(*contents[path], file_path=path, line_no=1)
        ],
    )
    result = cut_over_to_gold(replace(warehouse, use_snapshots=False), NOW)
    assert values(
        result.where("task_type = 'finetune'"), "run_id", "error", "n_examples"
    ) == [
        (1, "no_data", None),
        (2, "no_data", None),
        (3, "bad_data", None),
        (4, "bad_data", None),
        (5, None, 1),
        (6, None, 2),
        (7, "no_data", None),
        (8, "unresolved", None),
    ]
    assert values(
        result.where("task_type <> 'finetune'"),
        "run_id",
        "pii_score",
        "integrity_score",
    ) == [
        (9, 1, 1),
        (10, 1, 1),
        (11, 0.5, 0.5),
        (12, 1, 0),
        (13, 0.5, 1),
        (14, 1, 1),
        (15, 0.5, 0),
        (16, 1, 1),
    ]


def test_publish_reads_manifests_once_and_never_reuses_ids(spark, tmp_path):
    snapshot_id = format_snapshot_id(NOW)
    df = table(spark, "bronze_qa", {})
    branch = {"catalog_name": "nessie", "ref_name": "main"}
    existing_manifests = [
        *[branch | {"manifest_id": 1, "snapshot_id": snapshot_id}] * 2,
        branch | {"snapshot_id": f"{snapshot_id}-5"},
        branch | {"snapshot_id": None},
        {"manifest_id": 40, "snapshot_id": snapshot_id},
    ]
    manifests = make_warehouse(
        spark, tmp_path, snapshot_manifests=existing_manifests
    ).table("snapshot_manifests")
    gold = GoldTable(f"{tmp_path}/gold", manifests, "gold.qa")
    with patch.object(manifests, "read", wraps=manifests.read) as read_spy:
        manifest = gold.publish_once(df, NOW, "first")
    assert (manifest.manifest_id, manifest.snapshot_id) == (41, f"{snapshot_id}-4")
    assert gold.publish_once(df, NOW, "first").gold_path == manifest.gold_path
    with pytest.raises(SnapshotExistsError):
        gold.publish_once(df, NOW, "second")
    assert read_spy.call_count == 1
