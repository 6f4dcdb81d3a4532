"""Test helpers for building small input tables and comparing results."""

import io
import json
import math
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayhouse.plans import sql
from assayhouse.schemas import INPUT_SCHEMAS
from assayhouse.sources import files
from assayhouse.sources.warehouse import Warehouse

NOW = datetime(2025, 4, 1, tzinfo=UTC)
START = datetime(2025, 3, 20, tzinfo=UTC)

# Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Each table's auto-increment column, and default values for its other non-nullable columns.
_DEFAULTS = {
    "dataset_lines": (
        "line_no",
        {
            "file_path": "/in/a.jsonl",
            "source_id": "s",
            "batch_id": "b",
            "landed_at": START,
        },
    ),
    "bronze_qa": (
        "record_id",
        {
            "question": "q",
            "answer": "a",
            "context": "c",
            "ingestion_ts": START,
            "source_id": "s",
            "batch_id": "b",
        },
    ),
    "eval_samples": ("sample_id", {"file_path": "/eval/a.jsonl"}),
    "dataset_registry": (
        "dataset_id",
        {"dataset_name": "a", "file_path": "/in/a.jsonl", "dataset_type": "train"},
    ),
    "snapshot_manifests": (
        "manifest_id",
        {"table_name": "gold.qa", "snapshot_id": "s1", "materialized_at": START},
    ),
    "run_requests": ("request_id", {"received_at": START, "request_kind": "run"}),
    "model_runs": (
        "run_id",
        {
            "experiment_name": "e",
            "status": "pending",
            "model_name": "m",
            "model_id": "base",
            "task_type": "finetune",
            "config_snapshot": "{}",
        },
    ),
    "run_results": ("result_id", {"run_id": 1}),
    "run_events": ("event_id", {"run_id": 1, "event_ts": START}),
    "judge_outputs": (
        "judgement_id",
        {"run_id": 1, "sample_id": 1, "judged_at": START},
    ),
    "model_files": (None, {"model_name": "m", "modified_at": START, "file_bytes": b""}),
    "scan_reports": ("report_id", {"run_id": 1, "outcome": "ok", "reported_at": START}),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    id_column, defaults = _DEFAULTS[name]
    filled_rows = [
        {id_column: row_id, **defaults, **row} for row_id, row in enumerate(rows, 1)
    ]
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    assert all(row.keys() <= {None, *schema.names} for row in filled_rows)
    return pa.Table.from_pylist(filled_rows, schema)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build an input DataFrame from partial rows, filling in defaults and sequential IDs starting at 1."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def make_warehouse(
    spark: SparkSession, root_dir: Path, **rows_by_table: Iterable[dict]
) -> Warehouse:
    """Create a warehouse seeded with only the given tables."""
    base_dir = write_tables(root_dir / "base", **rows_by_table)
    return Warehouse(
        spark,
        str(root_dir / "warehouse"),
        base_dir,
        list(rows_by_table),
        namespace_prefix=f"{root_dir.name}_",
    )


def make_line_rows(*raw_lines: str, **shared_fields) -> list[dict]:
    return [{"raw_line": raw_line, **shared_fields} for raw_line in raw_lines]


def record(
    question: object = "q", answer: object = "a", context: object = "c", **extra_fields
) -> str:
    return json.dumps(
        {"question": question, "answer": answer, "context": context, **extra_fields},
        ensure_ascii=False,
    )


def pin(snapshot_id: str | None = "s1", **overrides) -> dict:
    return {"namespace": "gold", "table": "qa", "snapshot_id": snapshot_id, **overrides}


def make_status_event(status: str | None, seconds: float, **overrides) -> dict:
    return {
        "event_type": "status.set",
        "status": status,
        "event_ts": at(seconds),
        **overrides,
    }


def zipped(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def read_part_files(directory: str | Path) -> str:
    """Return the concatenated contents of all part files under a directory."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(directory).rglob("part-*"))
    )


def make_result_rows(run_id: int, *metrics: tuple[str, float]) -> list[dict]:
    return [
        {"run_id": run_id, "metric_name": name, "metric_value": value}
        for name, value in metrics
    ]


def collect_sorted_dicts(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=_sort_key)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or as sorted values if only one is given."""
    rows = [
        tuple(row.values())
        for row in collect_sorted_dicts(df.select(*columns) if columns else df)
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, sql.load_sql(query_name))
    assert df.columns == expected.column_names
    assert_same_rows(collect_sorted_dicts(df), expected.to_pylist())


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert rows are equal ignoring order, with a 1e-9 relative float tolerance and NaN equal to NaN."""
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_equal(left, right), f"\n  actual: {left}\nexpected: {right}"
    assert len(actual) == len(expected)


@contextmanager
def stopped_at_commit(table_name: str) -> Iterator[None]:
    """Simulate a crash after a table's data is written, just before the commit, and assert that it occurs."""
    original_create_json = files.create_json

    def create_json_or_crash(spark: SparkSession, path: str, value: object) -> None:
        if f"/{table_name}/versions/" in path:
            raise SimulatedCrash(f"stopped before committing {table_name}")
        original_create_json(spark, path, value)

    expect_crash = pytest.raises(
        Exception, match=f"stopped before committing {table_name}"
    )
    with patch.object(files, "create_json", create_json_or_crash), expect_crash:
        yield


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(value, 6))
    return (0, 0) if value is None else (2, value)


def _values_equal(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_equal(left[key], right[key]) for key in left
        )
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return False
