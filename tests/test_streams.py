"""Tests that streams match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assayhouse.declarations import Subscription, load_subscriptions
from assayhouse.operators.monitoring import routing
from assayhouse.plans import sql
from assayhouse.session import create_literal_df
from assayhouse.sources.streams import read_stream
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming import bronze, run_events, scores
from assayhouse.streaming.runtime import build_id_range_filter
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    record,
    run_sql,
    stopped_at_commit,
    table,
    values,
)


@pytest.fixture
def warehouse(spark, data_dir, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), data_dir, inherited=["model_runs"]
    )


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox.parquet").mkdir()
    return tmp_path / "inbox.parquet"


def split_into_shuffled_parts(
    data_dir: str, table_name: str, n_parts: int = 3
) -> list[pa.Table]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(2).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [
        arrow_table.take(shuffled_indices[start::n_parts]) for start in range(n_parts)
    ]


def uncommit_last_batch(warehouse: Warehouse) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(warehouse.path("checkpoints")).glob("*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def deliver_with_restarts(
    parts, inbox: Path, warehouse: Warehouse, start_query, sink_table: str | None
) -> None:
    """Write each part to the inbox and restart the query to process it.

    The second part first fails before its commit to ``sink_table``, if given. Once it succeeds,
    its checkpoint commit is deleted so that the next restart replays it.
    """
    for index, part in enumerate(parts):
        pq.write_table(part, inbox / f"{index}.parquet")
        if index == 1 and sink_table:
            with stopped_at_commit(sink_table):
                start_query().awaitTermination()
        start_query().awaitTermination()
        if index == 1:
            uncommit_last_batch(warehouse)


def test_id_range_filter_prunes_history_scan_for_small_late_batch(spark, warehouse):
    # Skew the data so that a third of the replies belong to one run.
    run_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(7).alias("run_id")
    history_table = warehouse.table("reply_scores")
    history_table.append(
        spark.range(2_000_000, numPartitions=1).select(
            run_id, F.col("id").alias("sample_id")
        )
    )
    late_df = create_literal_df(
        spark,
        [(1, 1), (7, 900_000), (1_999_999, 1_999_999)],
        "run_id long, sample_id long",
    )
    matched_df = (
        history_table.read()
        .where(build_id_range_filter(late_df, late_df.columns))
        .select(late_df.columns)
    )
    assert matched_df.collect() == late_df.collect()
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2_000_000 / 20


def test_routing_delivers_events_exactly_once_per_subscription(
    spark, data_dir, warehouse, inbox
):
    def start_query():
        return run_events.start_routing(
            read_stream(spark, "run_events", str(inbox)),
            warehouse,
            load_subscriptions(),
        )

    parts = split_into_shuffled_parts(data_dir, "run_events")
    deliver_with_restarts([*parts, parts[0]], inbox, warehouse, start_query, None)
    assert_matches_sql(
        run_events.read_deliveries(warehouse), "route_events_stream", data_dir
    )
    assert len(list(Path(warehouse.path("deliveries")).glob("subscription=*"))) == 4


def test_each_run_has_one_immutable_release(spark, data_dir, warehouse, inbox):
    def start_query():
        return run_events.start_release_opening(
            read_stream(spark, "run_events", str(inbox)), warehouse
        )

    deliver_with_restarts(
        split_into_shuffled_parts(data_dir, "run_events"),
        inbox,
        warehouse,
        start_query,
        "releases",
    )
    releases = values(warehouse.read("releases"), "run_id", "event_id", "opened_at")
    created_events = run_sql(
        data_dir,
        """SELECT run_id, event_id, event_ts FROM run_events
           WHERE event_type = 'run.created' AND run_id IS NOT NULL""",
    )
    assert set(releases) <= {tuple(row.values()) for row in created_events.to_pylist()}
    assert [release[0] for release in releases] == sorted(
        set(created_events["run_id"].to_pylist())
    )

    resent_event = {
        "event_id": -1,
        "run_id": releases[0][0],
        "event_type": "run.created",
        "event_ts": at(-1e8),
    }
    pq.write_table(
        make_arrow_table("run_events", [resent_event]), inbox / "resent.parquet"
    )
    start_query().awaitTermination()
    assert (
        values(warehouse.read("releases"), "run_id", "event_id", "opened_at")
        == releases
    )


def test_bronze_ingests_each_line_of_split_file_exactly_once(
    data_dir, warehouse, inbox
):
    def start_query():
        return bronze.start_bronze_ingest(str(inbox), warehouse)

    deliver_with_restarts(
        split_into_shuffled_parts(data_dir, "dataset_lines"),
        inbox,
        warehouse,
        start_query,
        "bronze_qa",
    )
    columns = run_sql(data_dir, sql.load_sql("bronze_ingest_stream")).column_names
    bronze_df = warehouse.read("bronze_qa").selectExpr(
        "*", "corrupt_record IS NOT NULL AS is_corrupt"
    )
    assert_matches_sql(bronze_df.select(columns), "bronze_ingest_stream", data_dir)


def test_bronze_ingests_text_files_incrementally(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for names in (["a", "b"], ["c"]):
        for name in names:
            (landing_dir / f"{name}.jsonl").write_text(f"\n{record(name)}\n")
        bronze.start_bronze_ingest(
            str(landing_dir), warehouse, max_files=1
        ).awaitTermination()
    assert values(warehouse.read("bronze_qa"), "source_id", "line_no", "question") == [
        (name, 2, name) for name in "abc"
    ]


def test_stream_with_new_checkpoint_does_not_skip_batches(warehouse, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
        (tmp_path / name / "lines.jsonl").write_text(record(name))
        bronze.start_bronze_ingest(str(tmp_path / name), warehouse).awaitTermination()
        Path(warehouse.path("checkpoints")).rename(tmp_path / f"checkpoints_of_{name}")
    assert values(warehouse.read("bronze_qa"), "question") == ["a", "b"]


def test_watermark_evicts_old_state(spark, warehouse, inbox):
    for day in range(3):
        error_events = [
            {
                "event_id": day * 10 + index,
                "event_type": "api.error",
                "http_status": 503,
                "event_ts": at(day * 86_400),
            }
            for index in range(6)
        ]
        pq.write_table(
            make_arrow_table("run_events", error_events * 2), inbox / f"{day}.parquet"
        )
        query = run_events.start_error_bursts(
            read_stream(spark, "run_events", str(inbox)),
            warehouse,
            max_lateness="1 hour",
        )
        query.awaitTermination()
    assert values(warehouse.read("error_bursts"), "n_errors") == [6] * 15
    assert sorted(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ) == [5, 6]


def test_replay_routes_time_range_to_given_subscriptions(spark):
    events = (
        {"event_type": "x", "event_ts": at(second), "payload": {"task_type": "t"}}
        for second in range(4)
    )
    subscriptions = [
        Subscription("all", "x"),
        Subscription("all", "x", "t"),
        Subscription("none", "x", "other"),
    ]
    replayed_df = routing.replay_events(
        table(spark, "run_events", *events), subscriptions, at(1), at(3)
    )
    assert values(replayed_df, "event_id", "subscription") == [(2, "all"), (3, "all")]
