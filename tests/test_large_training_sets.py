"""Tests that snapshot reads and sequence writes scale to large training sets."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from assayhouse.jobs.training import process_training_queue
from assayhouse.operators.training.tokens import to_padded_sequences, store_sequences
from assayhouse.session import create_literal_df
from assayhouse.sources.arrow_parquet import write_expanded
from assayhouse.sources.run_data import load_training_lines
from tests.support import (
    NOW,
    collect_sorted_dicts,
    get_executed_plan,
    make_line_rows,
    record,
    session_settings,
    values,
    make_warehouse,
)

ENCODED_SCHEMA = "line_no bigint, token_ids array<int>, max_len int, pad_id int"


def test_snapshot_rows_are_numbered_across_part_files_without_shuffle(
    spark, tmp_path, as_on_a_cluster
):
    snapshot_dir = tmp_path / "gold +1.parquet"
    snapshot_dir.mkdir()
    for part, numbers in enumerate([range(1, 301), [], range(301, 306)]):
        arrow_table = pa.table({"question": pa.array(map(str, numbers), pa.string())})
        pq.write_table(
            arrow_table, snapshot_dir / f"part-{part}.parquet", row_group_size=20
        )
    paths = [str(snapshot_dir), f"file://{snapshot_dir}/"]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        paths_df = create_literal_df(spark, zip(paths), "dataset_path string")
        lines = load_training_lines(make_warehouse(spark, tmp_path), paths_df)
        plan = get_executed_plan(lines)
        rows = values(lines, "file_path", "line_no", "raw_line")
    assert [(path, line_no, json.loads(line)) for path, line_no, line in rows] == [
        (path, number, {"question": str(number)})
        for path in paths
        for number in range(1, 306)
    ]
    assert "ExistingRDD" not in plan
    assert (
        "Exchange"
        not in plan[plan.index("BroadcastHashJoin [part") : plan.index("AS raw_line")]
    )


def test_padding_of_single_file_is_distributed_across_tasks(
    spark, tmp_path, as_on_a_cluster
):
    tables = {
        "dataset_registry": [{}],
        "dataset_lines": make_line_rows(*[record()] * 200),
    }
    warehouse = make_warehouse(
        spark, tmp_path, model_runs=[{"train_dataset_id": 1}], **tables
    )
    process_training_queue(warehouse, NOW)
    row_counts = [
        pq.read_metadata(part).num_rows
        for part in tmp_path.rglob("sequences.parquet/part-*")
    ]
    assert sum(row_counts) == 200
    assert max(row_counts) < 2 * 200 / 8


def test_stored_sequences_are_truncated_and_padded_per_row(spark, tmp_path):
    cases = [
        (n, max_len, pad_id)
        for n in (0, 1, 4, 9)
        for max_len in (1, 4, 600)
        for pad_id in (0, 7)
    ]
    rows = [
        (line_no, list(range(n)), *padding_params)
        for line_no, (n, *padding_params) in enumerate(cases)
    ]
    encoded_df = create_literal_df(spark, rows, ENCODED_SCHEMA)
    zero_padded_df, seven_padded_df = (
        to_padded_sequences(
            encoded_df.where(F.col("pad_id") == pad_id).drop("pad_id"),
            F.col("max_len"),
            pad_id,
        )
        for pad_id in (0, 7)
    )
    expected = collect_sorted_dicts(zero_padded_df.union(seven_padded_df))
    assert (
        collect_sorted_dicts(
            store_sequences(encoded_df, ["line_no"], f"{tmp_path}/out")
        )
        == expected
    )
    assert pq.read_table(tmp_path / "out").sort_by("line_no").to_pylist() == expected


def test_long_sequences_are_padded_in_small_batches(spark, tmp_path):
    encoded_df = create_literal_df(
        spark, [(n, [n], 1_000_000, 0) for n in range(1, 6)], ENCODED_SCHEMA
    )
    stored_df = store_sequences(encoded_df, ["line_no"], f"{tmp_path}/out")
    summary_df = stored_df.select(
        "line_no", F.slice("input_ids", 1, 2), F.size("labels")
    )
    assert values(summary_df) == [(n, [n, 0], 1_000_000) for n in range(1, 6)]
    footers = [pq.read_metadata(part) for part in tmp_path.glob("out/part-*")]
    assert (
        max(
            footer.row_group(n).num_rows
            for footer in footers
            for n in range(footer.num_row_groups)
        )
        == 2
    )


def test_empty_sequence_output_preserves_schema(spark, tmp_path):
    stored_df = store_sequences(
        create_literal_df(spark, [], ENCODED_SCHEMA), ["line_no"], f"{tmp_path}/out"
    )
    assert stored_df.count() == 0
    assert pq.read_table(tmp_path / "out").column_names == stored_df.columns


def test_writer_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    df = spark.range(0, 10, numPartitions=1)
    stored_df = write_expanded(
        df, lambda batch: [batch] * 3, df.schema, f"{tmp_path}/out", file_bytes=1
    )
    assert values(stored_df, "id") == sorted([*range(10)] * 3)
    assert sorted(
        pq.read_metadata(part).num_rows for part in tmp_path.glob("out/part-*")
    ) == [0, 10, 10, 10]
