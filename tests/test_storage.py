"""Tests for stored tables, warehouses, exports and the shared checkpoint directory."""

import csv
import io
import math
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from assayhouse import session
from assayhouse.session import create_literal_df
from assayhouse.sources import exports, files, stored_table
from assayhouse.sources.stored_table import StoredTable, read_layer
from assayhouse.sources.warehouse import Warehouse, read_table
from tests.support import (
    assert_same_rows,
    at,
    collect_sorted_dicts,
    stopped_at_commit,
    read_part_files,
    values,
    make_warehouse,
)


def make_id_text_df(spark, *rows):
    return create_literal_df(spark, rows, "id bigint, text string")


def test_append_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert values(table.append(make_id_text_df(spark, (1, "a")))) == [(1, "a")]
    table.append(create_literal_df(spark, [(2, 0.5)], "id bigint, score double"))
    assert values(read_layer(spark, str(tmp_path))) == [(1, "a", None), (2, None, 0.5)]
    with pytest.raises(TypeError, match="id"):
        table.append(create_literal_df(spark, [("x",)], "id string"))


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MERGED_SEGMENTS", 4)
    table = StoredTable(spark, str(tmp_path), key=["id"])
    expected = {}
    for updates in ({1: "a", 2: "b"}, {2: "c", 3: "d"}, {2: None}, {1: "e"}, {3: "f"}):
        table.upsert(make_id_text_df(spark, *updates.items()))
        expected |= updates
        assert dict(values(table.read())) == expected
        assert table.read().count() == len(expected)
    assert len(table.segments()) == 2


def test_compaction_merges_only_small_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MERGED_SEGMENTS", 2)
    monkeypatch.setattr(stored_table, "MAX_MERGED_BYTES", 20_000)
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(50_000))
    (large_segment,) = table.segments()
    for _ in range(4):
        table.append(spark.range(1))
    assert table.read().count() == 50_004
    assert table.segments()[0] == large_segment
    assert len(table.segments()) == 3


def test_uncommitted_write_is_invisible_and_earlier_snapshots_stay_valid(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path / "t"))
    table.overwrite(make_id_text_df(spark, (1, "old")))
    snapshot_df = table.read()
    with stopped_at_commit("t"):
        table.overwrite(make_id_text_df(spark, (2, "lost")))
    assert values(table.read()) == [(1, "old")]
    table.overwrite(make_id_text_df(spark))
    assert values(table.read()) == []
    assert values(snapshot_df) == [(1, "old")]
    assert values(spark.read.parquet(*table.unused_segments())) == [
        (1, "old"),
        (2, "lost"),
    ]


def test_replayed_micro_batch_is_appended_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    appended_dfs = [
        table.append(make_id_text_df(spark, (1, "a")), batch)
        for batch in (("s", 0), ("s", 0), ("t", 0), ("s", 1))
    ]
    assert [df.count() for df in appended_dfs] == [1, 0, 1, 1]


def test_only_one_writer_can_commit_a_version(spark, tmp_path):
    files.create_json(spark, str(tmp_path / "1.json"), "first")
    with pytest.raises(FileExistsError):
        files.create_json(spark, str(tmp_path / "1.json"), "second")
    assert files.read_json(spark, str(tmp_path / "1.json")) == "first"


def test_write_after_stale_read_fails(spark, tmp_path):
    writer, concurrent_writer = (
        StoredTable(spark, str(tmp_path), schema="id bigint") for _ in range(2)
    )
    new_rows_df = spark.range(2).exceptAll(writer.read())
    concurrent_writer.append(spark.range(1))
    with pytest.raises(FileExistsError, match="another job"):
        writer.append(new_rows_df)
    assert values(writer.append(writer.missing(spark.range(2), ["id"])), "id") == [1]


def test_missing_tables_and_directories_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    with pytest.raises(FileNotFoundError):
        Warehouse.scratch(spark, str(tmp_path / "absent"))
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "model_runs")


def test_scratch_warehouse_reads_source_changes_and_isolates_writes(spark, tmp_path):
    def set_status(warehouse, status):
        runs_table = warehouse.table("model_runs")
        runs_table.upsert(
            runs_table.read()
            .where("run_id = 1")
            .replace(["pending", "training"], status, "status")
        )

    source = make_warehouse(spark, tmp_path, model_runs=[{}, {}])
    set_status(source, "training")
    scratch = Warehouse.scratch(spark, source.root)
    set_status(scratch, "failed")
    statuses = [
        values(read_table(spark, root, "model_runs"), "status")
        for root in (source.base, source.root, scratch.root)
    ]
    assert statuses == [
        ["pending", "pending"],
        ["pending", "training"],
        ["failed", "pending"],
    ]


EDGE_CASE_ROWS = [
    ("", math.nan, at(0.000001)),
    (None, None, None),
    (' é, "b" \\', -math.inf, at(1)),
    ("a\r\nb\rc\n", 0.1 + 0.2, at(2)),
    ("#\U0001f9ea", 1e-7, at(3)),
]


def test_csv_round_trips_and_parses_with_standard_reader(spark, tmp_path):
    df = create_literal_df(
        spark, EDGE_CASE_ROWS, "text string, score double, time timestamp"
    ).coalesce(1)
    output_dir = str(tmp_path / "csv")
    exports.write_csv(df, output_dir)
    assert_same_rows(
        collect_sorted_dicts(exports.read_csv(spark, output_dir, df.schema)),
        collect_sorted_dicts(df),
    )
    first_column = [
        row[0]
        for row in csv.reader(io.StringIO(read_part_files(output_dir), newline=""))
    ]
    assert first_column == ["text", *(row[0] or "" for row in EDGE_CASE_ROWS)]


def test_json_lines_preserve_nulls_and_non_ascii_text(spark, tmp_path):
    df = create_literal_df(
        spark, EDGE_CASE_ROWS, "text string, score double, time timestamp"
    )
    output_dir = str(tmp_path / "json")
    exports.write_json_lines(df, output_dir)
    assert_same_rows(
        collect_sorted_dicts(exports.read_json_lines(spark, output_dir, df.schema)),
        collect_sorted_dicts(df),
    )
    assert all(
        substring in read_part_files(output_dir)
        for substring in ("é", "\U0001f9ea", '"text":null')
    )
    with pytest.raises(AnalysisException, match="already exists"):
        exports.write_json_lines(df, output_dir)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path
        for path in session.materialize(spark.range(3)).inputFiles()
    )
    assert session.checkpoint(spark.range(3)).count() == 3
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)
