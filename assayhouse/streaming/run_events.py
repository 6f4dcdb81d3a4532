"""Consumers of the run-event stream: run state, routing, releases, approvals and error bursts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assayhouse.declarations import Subscription
from assayhouse.operators.monitoring import alerts, releases, routing
from assayhouse.operators.runs.state import run_state
from assayhouse.sources.warehouse import Warehouse
from assayhouse.streaming.runtime import (
    for_each_change,
    build_id_range_filter,
    create_stream_writer,
)

_DELIVERIES_SCHEMA = "event_id bigint, subscription string, run_id bigint, event_type string, event_ts timestamp"


def start_run_state(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``run_states`` up to date. State is one fixed-size row per run, pre-aggregated before the shuffle."""
    states_table = warehouse.table("run_states")
    return for_each_change(
        run_state(events),
        warehouse.path("checkpoints", "run_states"),
        every,
        states_table.upsert,
    )


def start_routing(
    events: DataFrame,
    warehouse: Warehouse,
    subscriptions: Sequence[Subscription],
    every: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Deliver each event exactly once to ``deliveries/subscription=<name>`` for every matching subscription."""
    routed_df = routing.route_events(events, subscriptions, max_lateness)
    writer = create_stream_writer(
        routed_df, warehouse.path("checkpoints", "deliveries"), every
    ).partitionBy("subscription")
    return writer.start(warehouse.path("deliveries"), format="parquet")


def read_deliveries(warehouse: Warehouse) -> DataFrame:
    """Read all committed deliveries. Filtering on ``subscription`` enables partition pruning."""
    deliveries = warehouse.spark.read.schema(_DELIVERIES_SCHEMA).parquet(
        warehouse.path("deliveries")
    )
    return deliveries.select(
        "event_id", "subscription", "run_id", "event_type", "event_ts"
    )


def start_release_opening(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one row to ``releases`` per created run, deduplicating against the rows already in the table."""
    table = warehouse.table("releases")

    def append_new_releases(batch_df: DataFrame) -> None:
        run_id_filter = build_id_range_filter(batch_df)
        new_releases = releases.build_releases(batch_df)
        if table.exists():
            new_releases = new_releases.join(
                table.read().where(run_id_filter), "run_id", "left_anti"
            )
        runs = (
            warehouse.read("model_runs")
            .where(run_id_filter)
            .select("run_id", "model_name", "task_type")
        )
        table.append(new_releases.join(runs, "run_id", "left"))

    return for_each_change(
        releases.filter_creation_events(events),
        warehouse.path("checkpoints", "releases"),
        every,
        append_new_releases,
    )


def start_approval_waits(
    events: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``approval_gates`` up to date. A late-arriving decision corrects the gates that it applies to."""
    decisions_table = warehouse.table("gate_decisions")
    gates_table = warehouse.table("approval_gates")

    def update_gates(batch_df: DataFrame) -> None:
        run_id_filter = build_id_range_filter(batch_df)
        decisions_table.append(batch_df.where("review IS NOT NULL"))
        stored_gates = gates_table.read().where(run_id_filter)
        gates_table.upsert(
            releases.compute_gate_updates(
                batch_df, decisions_table.read().where(run_id_filter), stored_gates
            )
        )

    checkpoint_dir = warehouse.path("checkpoints", "approval_gates")
    return for_each_change(
        releases.filter_gate_events(events), checkpoint_dir, every, update_gates
    )


def start_error_bursts(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Upsert one alert into ``error_bursts`` for each five-minute window with too many server errors."""
    bursts = alerts.error_bursts(
        routing.deduplicate_events(alerts.filter_server_errors(events), max_lateness)
    )
    table = warehouse.table("error_bursts")
    return for_each_change(
        bursts, warehouse.path("checkpoints", "error_bursts"), every, table.upsert
    )
