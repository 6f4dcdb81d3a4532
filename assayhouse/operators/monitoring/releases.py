"""The release gate: an automatic score threshold followed by manual approval."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import first_matching_label, translate
from assayhouse.functions.numbers import seconds_between
from assayhouse.operators.keyed import get_latest_records, skew_safe_join
from assayhouse.operators.ordering import OrderedRows
from assayhouse.operators.runs.results import pivot_metrics
from assayhouse.operators.runs.state import is_run_event
from assayhouse.operators.runs.tags import model_version_id
from assayhouse.schemas import EVENT_ORDER
from assayhouse.scoring import VALIDATION_THRESHOLD

# Review outcome for each approver event type, and registry stage for each decision.
REVIEW_BY_EVENT_TYPE = {"release.approved": "approved", "release.refused": "refused"}
STAGES = {"rejected": "Archived", "go_prod": "Production", "awaiting_approval": "None"}


def filter_creation_events(events: DataFrame) -> DataFrame:
    """Return all ``run.created`` events. A run may have more than one."""
    return events.where(is_run_event("run.created")).select("run_id", *EVENT_ORDER)


def build_releases(creation_events: DataFrame) -> DataFrame:
    """Build one release per created run, opened by its earliest creation event."""
    earliest = creation_events.groupBy("run_id").agg(
        F.min(F.struct(*EVENT_ORDER)).alias("first")
    )
    return earliest.select(
        "run_id", "first.event_id", F.col("first.event_ts").alias("opened_at")
    )


def release_decisions(
    runs: DataFrame,
    results: DataFrame,
    events: DataFrame,
    threshold: float = VALIDATION_THRESHOLD,
) -> DataFrame:
    """Derive each scored run's release decision from its latest score and latest review.

    An approval never overrides a score below ``threshold``.
    """
    reviews = get_latest_records(
        filter_gate_events(events).where(F.isnotnull("review")), ["run_id"], EVENT_ORDER
    )
    decision = first_matching_label(
        {
            "rejected": (F.col("ml_score") < threshold)
            | (F.col("review") == "refused"),
            "go_prod": F.col("review") == "approved",
        }
    )
    return (
        runs.select(
            "run_id",
            "model_name",
            "registry_version",
            model_version_id().alias("entity_id"),
        )
        .join(pivot_metrics(results, ["ml_score"]), "run_id")
        .join(reviews.select("run_id", "review"), "run_id", "left")
        .withColumn("decision", decision.otherwise("awaiting_approval"))
        .withColumn("stage", translate("decision", STAGES))
    )


def get_version_stages(decisions: DataFrame) -> DataFrame:
    """Return each model version's decision and stage, taken from its latest decided run."""
    decided = decisions.where(
        F.isnotnull("entity_id") & (F.col("decision") != "awaiting_approval")
    )
    return get_latest_records(
        decided.select("entity_id", "run_id", "decision", "stage"),
        ["entity_id"],
        ["run_id"],
    )


def filter_gate_events(events: DataFrame) -> DataFrame:
    """Return approval gate events: decisions with their ``review``, and passed evaluations with a null one."""
    return events.where(is_run_event("run.eval_passed", *REVIEW_BY_EVENT_TYPE)).select(
        "run_id",
        *EVENT_ORDER,
        translate("event_type", REVIEW_BY_EVENT_TYPE).alias("review")
    )


def compute_approval_waits(gate_events: DataFrame) -> DataFrame:
    """Match each passed evaluation with its run's first decision at or after it, and compute the wait.

    The as-of join is a single ordered scan, which avoids a per-run cross join of evaluations and decisions.
    """
    flagged = gate_events.distinct().withColumn("is_decision", F.isnotnull("review"))
    ordered = OrderedRows.of(
        flagged, ["run_id"], ["event_ts", "is_decision", "event_id"]
    )
    decision_event = F.when(F.col("is_decision"), F.struct(*EVENT_ORDER, "review"))
    passed_evals = (
        ordered.with_min_after("decision", decision_event)
        .rows()
        .where(~F.col("is_decision"))
    )
    return passed_evals.select(
        "event_id",
        "run_id",
        F.col("event_ts").alias("passed_at"),
        F.coalesce("decision.review", F.lit("waiting")).alias("review"),
        F.col("decision.event_ts").alias("decided_at"),
        seconds_between("event_ts", "decision.event_ts").alias("wait_seconds"),
    )


def compute_gate_updates(
    new_events: DataFrame, decisions: DataFrame, gates: DataFrame
) -> DataFrame:
    """Incrementally compute the gates that ``new_events`` open or may change.

    Gates are matched against all ``decisions``, including new ones. A stored gate is recomputed only if a
    new decision could resolve it or precede its current decision. Decisions before a run's first new event
    cannot change any of these gates, so that history is skipped.
    """
    decided_at = F.when(F.isnotnull("review"), F.col("event_ts"))
    time_bounds = new_events.groupBy("run_id").agg(
        F.min("event_ts").alias("since"),
        F.min(decided_at).alias("first"),
        F.max(decided_at).alias("last"),
    )
    affected_gates = skew_safe_join(gates, time_bounds, ["run_id"], "inner").where(
        "passed_at <= last AND (decided_at IS NULL OR decided_at >= first)"
    )
    passed_evals = affected_gates.select(
        "run_id", F.col("passed_at").alias("event_ts"), "event_id"
    )
    recent_decisions = skew_safe_join(
        decisions, time_bounds, ["run_id"], "inner"
    ).where("event_ts >= since")
    gate_events = new_events.union(recent_decisions.select(new_events.columns))
    return compute_approval_waits(
        gate_events.unionByName(passed_evals, allowMissingColumns=True)
    )
