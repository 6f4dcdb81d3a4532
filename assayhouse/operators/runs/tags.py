"""Derive lifecycle, domain and validation tags for runs, and reconcile them with the experiment tracker's tags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions.logic import first_matching_label, translate
from assayhouse.functions.text import null_if_empty
from assayhouse.operators.keyed import get_latest_records, skew_safe_join
from assayhouse.operators.runs.results import first_metric_value, aggregate_per_run
from assayhouse.schemas import EVENT_ORDER, TAG_KEY
from assayhouse.scoring import VALIDATION_THRESHOLD, validation

# Maps each domain to the keyword that identifies it in a dataset name. Earlier entries take precedence.
DOMAIN_KEYWORDS = {"medic": "medical", "legal": "legal"}
# Lifecycle tag of a completed run, by task type.
_COMPLETED_TAG_BY_TASK = {"finetune": "finetuned", "eval_only": "completed"}
_TAGGED_STATUSES = ("completed", "failed", "training", "evaluating")


def lifecycle() -> Column:
    """Return the run's lifecycle tag as shown in the model registry."""
    status = F.col("status")
    return F.when(status.isin("training", "evaluating"), status).when(
        status == "completed", translate("task_type", _COMPLETED_TAG_BY_TASK)
    )


def report_lifecycle() -> Column:
    """Return the lifecycle shown in reports: whether a run registered a model version or only trained."""
    return first_matching_label(
        {
            "finetuned": F.col("registry_version") != "",
            "trained": F.col("task_type") == "finetune",
        }
    )


def model_version_id() -> Column:
    """Return the ``name/version`` of a run's model registry entry, or null if it has none."""
    return F.concat(
        null_if_empty("registry_name"), F.lit("/"), null_if_empty("registry_version")
    )


def infer_domain(name: Column | str) -> Column:
    """Infer the domain from a dataset or source name, or return null if no keyword matches."""
    return first_matching_label(
        {
            tag: F.lower(name).contains(keyword)
            for tag, keyword in DOMAIN_KEYWORDS.items()
        }
    )


def with_domain(
    runs: DataFrame, registry: DataFrame, roles: Sequence[str] = ("train", "eval")
) -> DataFrame:
    """Add the first non-null ``domain`` among a run's registered datasets, in ``roles`` order."""
    domains = registry.select("dataset_id", infer_domain("dataset_name")).dropna()
    joined = runs
    for role in roles:
        joined = skew_safe_join(
            joined,
            domains.toDF(f"{role}_dataset_id", f"{role}_domain"),
            [f"{role}_dataset_id"],
        )
    return joined.select(
        *runs.columns, F.coalesce(*(f"{role}_domain" for role in roles)).alias("domain")
    )


def with_tags(
    runs: DataFrame,
    registry: DataFrame,
    results: DataFrame,
    threshold: float = VALIDATION_THRESHOLD,
) -> DataFrame:
    """Add both lifecycle tags, the domain, and the validation result for the run's first stored ``ml_score``."""
    validations = aggregate_per_run(
        results,
        ["ml_score"],
        validation(first_metric_value("ml_score"), threshold).alias("validation"),
    )
    runs_with_lifecycle = runs.withColumns(
        {"lifecycle": lifecycle(), "report_lifecycle": report_lifecycle()}
    )
    return with_domain(runs_with_lifecycle, registry).join(
        validations, "run_id", "left"
    )


def build_desired_tags(
    tagged_runs: DataFrame, threshold: float = VALIDATION_THRESHOLD
) -> DataFrame:
    """Build the desired tags for tracked runs and model versions. On conflict, use the oldest run's value."""
    entities = F.create_map(
        F.lit("run"),
        null_if_empty("tracker_run_id"),
        F.lit("model_version"),
        model_version_id(),
    )
    is_gated_run = (F.col("entity_type") == "run") & F.isnotnull("validation")
    return (
        tagged_runs.where(F.col("status").isin(*_TAGGED_STATUSES))
        .select(
            "run_id",
            "lifecycle",
            "domain",
            "validation",
            F.explode(entities).alias("entity_type", "entity_id"),
        )
        .withColumn("ml_score_threshold", F.when(is_gated_run, str(threshold)))
        .unpivot(["run_id", "entity_type", "entity_id"], None, "tag_key", "tag_value")
        .dropna()
        .groupBy(*TAG_KEY)
        .agg(F.min_by("tag_value", "run_id").alias("tag_value"))
    )


def extract_latest_tags(events: DataFrame) -> DataFrame:
    """Return the latest value and timestamp of each tag from ``tag.set`` events."""
    tag_events = events.where(F.col("event_type") == "tag.set").select(
        "tag.*", *EVENT_ORDER
    )
    latest = get_latest_records(
        tag_events.dropna(subset=list(TAG_KEY)), TAG_KEY, EVENT_ORDER
    )
    return latest.select(*TAG_KEY, "tag_value", F.col("event_ts").alias("set_at"))


def reconcile_tags(current: DataFrame, desired: DataFrame) -> DataFrame:
    """Upsert the desired tags into the current tags, recording the ``action`` for each. Tags are never deleted."""
    old = F.col("tag_value")
    new = F.col("wanted_value")
    merged = current.withColumn("exists", F.lit(True)).join(
        desired.withColumnRenamed("tag_value", "wanted_value"), list(TAG_KEY), "full"
    )
    action = first_matching_label(
        {
            "inserted": F.isnull("exists"),
            "updated": new.isNotNull() & ~new.eqNullSafe(old),
        }
    )
    reconciled = merged.withColumns(
        {"tag_value": F.coalesce(new, old), "action": action.otherwise("unchanged")}
    )
    return reconciled.drop("exists", "wanted_value")
