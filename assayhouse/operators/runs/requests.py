"""Parse and validate JSON run requests, and rebuild requests from previous runs."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayhouse.functions import json_values
from assayhouse.functions.logic import all_of, first_matching_label, translate
from assayhouse.functions.text import null_if_empty, strip
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.ordering import with_sequential_ids
from assayhouse.schemas import DEFAULT_BRANCH, DEFAULT_CATALOG, DEFAULT_EXPERIMENT
from assayhouse.scoring import QUALITY_METRICS


class Field(NamedTuple):
    """Schema of a request field: its type name or nested fields, its default, and whether it is optional.

    An ``optional`` field may be missing or null. Any other field may be missing only if it has a default, or
    if all its nested fields have one.
    """

    type: str | Mapping[str, "Field"]
    default: object = None
    optional: bool = False


# Run request schema and default values.
_LORA_FIELDS = {
    "r": Field("int", 8),
    "lora_alpha": Field("int", 16),
    "lora_dropout": Field("double", 0.05),
    "target_modules": Field("strings", ["q_proj", "v_proj"]),
}
_TRAINING_PARAM_FIELDS = {
    "epochs": Field("int", 3),
    "batch_size": Field("int", 4),
    "learning_rate": Field("double", 2e-5),
    "warmup_steps": Field("int", 100),
    "max_seq_length": Field("int", 512),
    "gradient_accumulation_steps": Field("int", 4),
    "fp16": Field("boolean", True),
    "lora": Field(_LORA_FIELDS, optional=True),
}
_SECURITY_CONFIG_FIELDS = {
    "artifact_scan": Field("boolean", True),
    "training_data_audit": Field("boolean", True),
    "prompt_injection": Field("boolean", True),
    "pii_leakage": Field("boolean", True),
    "toxicity": Field("boolean", True),
    "bias": Field("boolean", True),
    "hallucination": Field("boolean", True),
    "dos_resilience": Field("boolean", True),
    "max_probes_per_category": Field("int", 50),
    "timeout_per_probe_seconds": Field("int", 300),
}
_SNAPSHOT_REF_FIELDS = {
    "catalog": Field("name", DEFAULT_CATALOG),
    "namespace": Field("name"),
    "table": Field("name"),
    "reference": Field("name", DEFAULT_BRANCH),
    "snapshot_id": Field("name"),
}
REQUEST_FIELDS = {
    "experiment_name": Field("string", DEFAULT_EXPERIMENT),
    "model_name": Field("string"),
    "model_id": Field("string"),
    "task_type": Field("string"),
    "train_dataset_id": Field("bigint", optional=True),
    "eval_dataset_id": Field("bigint", optional=True),
    "register_model": Field("boolean", False),
    "train_lakehouse_ref": Field(_SNAPSHOT_REF_FIELDS, optional=True),
    "eval_lakehouse_ref": Field(_SNAPSHOT_REF_FIELDS, optional=True),
    "training_params": Field(_TRAINING_PARAM_FIELDS, optional=True),
    "metric_flags": Field(dict.fromkeys(QUALITY_METRICS, Field("boolean", True))),
    "security_config": Field(_SECURITY_CONFIG_FIELDS, optional=True),
}

# HTTP status code for each validation error.
_HTTP_STATUS_BY_ERROR = {
    "invalid_body": 422,
    "train_catalog": 400,
    "eval_catalog": 400,
    "no_security_config": 400,
    "no_eval_data": 400,
    "unknown_eval_dataset": 404,
    "no_train_data": 400,
    "unknown_train_dataset": 404,
}
_HTTP_CREATED = 201


def parse_run_requests(requests: DataFrame) -> DataFrame:
    """Parse each ``run`` request into a typed ``request`` struct with defaults, or null if the body is invalid.

    Unknown fields are ignored. A value of the wrong JSON type makes the body invalid; it is never coerced.
    """
    root_field = Field(REQUEST_FIELDS)
    request = F.when(_is_valid_field(root_field, "$", F.col("typed")), F.col("typed"))
    return (
        requests.where(F.col("request_kind") == "run")
        .withColumn("document", json_values.parse("body"))
        .withColumn("typed", _parse_field(root_field, "$"))
        .select("request_id", "received_at", "body", request.alias("request"))
    )


def validate_run_requests(
    parsed_requests: DataFrame, registry: DataFrame, catalog: str = DEFAULT_CATALOG
) -> DataFrame:
    """Add each parsed request's first validation ``error`` (null if accepted) and its ``http_status``."""
    joined = parsed_requests
    for role in ("train", "eval"):
        dataset_ids = registry.select(
            F.col("dataset_id").alias(f"{role}_id"), F.lit(True).alias(f"{role}_known")
        )
        joined = skew_safe_join(
            joined.withColumn(f"{role}_id", F.col(f"request.{role}_dataset_id")),
            dataset_ids,
            [f"{role}_id"],
        )

    def has_catalog_mismatch(role: str) -> Column:
        return F.lower(f"request.{role}_lakehouse_ref.catalog") != catalog.lower()

    def has_no_data_source(role: str) -> Column:
        return F.isnull(f"{role}_id") & F.isnull(f"request.{role}_lakehouse_ref")

    task_type = F.col("request.task_type")
    is_audit = task_type == "security_eval"
    error = first_matching_label(
        {
            "invalid_body": F.isnull("request"),
            "train_catalog": has_catalog_mismatch("train"),
            "eval_catalog": has_catalog_mismatch("eval"),
            "no_security_config": is_audit & F.isnull("request.security_config"),
            "no_eval_data": ~is_audit & has_no_data_source("eval"),
            "unknown_eval_dataset": ~is_audit
            & F.isnotnull("eval_id")
            & F.isnull("eval_known"),
            "no_train_data": (task_type == "finetune") & has_no_data_source("train"),
            "unknown_train_dataset": (F.col("train_id") != 0) & F.isnull("train_known"),
        }
    )
    http_status = F.coalesce(
        translate("error", _HTTP_STATUS_BY_ERROR), F.lit(_HTTP_CREATED)
    )
    return joined.select(*parsed_requests.columns, error.alias("error")).withColumn(
        "http_status", http_status
    )


def build_pending_runs(validated_requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Build pending runs for accepted requests, assigning IDs in arrival order after those in ``runs``."""
    accepted = validated_requests.where(F.isnull("error")).select(
        "request_id",
        F.lit("pending").alias("status"),
        "request.*",
        F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"),
        _serialize_request(F.col("request")).alias("config_snapshot"),
    )
    return with_sequential_ids(accepted, "run_id", runs, ["created_at", "request_id"])


def relaunch_requests(runs: DataFrame, now: datetime) -> DataFrame:
    """Build a new request for each run with the same configuration, including pinned snapshots.

    Each field is read from the run's stored request, falling back to the run's column if missing or null.
    """

    def resolve_field(name: str) -> Column:
        stored_value = json_values.at("stored", f"$.{name}")
        column_value = json_values.at("own", f"$.{name}")
        return F.coalesce(
            F.when(~F.is_variant_null(stored_value), stored_value), column_value
        ).alias(name)

    documents = runs.select(
        "run_id",
        json_values.parse("config_snapshot").alias("stored"),
        F.parse_json(F.to_json(F.struct(*REQUEST_FIELDS))).alias("own"),
    )
    return documents.select(
        "run_id",
        F.xxhash64("run_id", F.lit(now)).alias("request_id"),
        F.lit(now).alias("received_at"),
        F.lit("run").alias("request_kind"),
        F.to_json(F.struct(*map(resolve_field, REQUEST_FIELDS))).alias("body"),
    )


def get_run_setting(path: str) -> Column:
    """Return the run setting at ``path``, such as ``training_params.epochs``, or its default if unset."""
    field = Field(REQUEST_FIELDS)
    for name in path.split("."):
        field = field.type[name]
    return F.coalesce(path, F.lit(field.default))


def _serialize_request(request: Column) -> Column:
    return F.to_json(request, {"ignoreNullFields": "false"})


def _parse_field(field: Field, path: str) -> Column:
    """Parse a field from the ``document`` column. Return its default if missing, or null on a type mismatch."""
    raw = json_values.at("document", path)
    if isinstance(field.type, str):
        value = _FIELD_PARSERS[field.type]("document", path)
        return (
            value if field.default is None else F.nvl2(raw, value, F.lit(field.default))
        )
    struct = F.struct(
        *(
            _parse_field(child, f"{path}.{name}").alias(name)
            for name, child in field.type.items()
        )
    )
    is_object = json_values.is_object("document", path)
    return F.when(is_object if field.optional else is_object | F.isnull(raw), struct)


def _is_valid_field(field: Field, path: str, parsed: Column) -> Column:
    children = {} if isinstance(field.type, str) else field.type
    child_checks = (
        _is_valid_field(child, f"{path}.{name}", parsed[name])
        for name, child in children.items()
    )
    is_complete = all_of([F.isnotnull(parsed), *child_checks])
    if not field.optional:
        return is_complete
    raw = json_values.at("document", path)
    return is_complete | F.isnull(raw) | F.is_variant_null(raw)


def _string_array_at(document: str, path: str) -> Column:
    items = F.transform(
        json_values.array_at(document, path), lambda item: json_values.string_at(item)
    )
    return F.when(F.forall(items, F.isnotnull), items)


_FIELD_PARSERS = {
    "string": json_values.string_at,
    "name": lambda document, path: null_if_empty(
        strip(json_values.string_at(document, path))
    ),
    "strings": _string_array_at,
    "boolean": json_values.boolean_at,
    "int": lambda document, path: json_values.integer_at(document, path).try_cast(
        "int"
    ),
    "bigint": json_values.integer_at,
    "double": json_values.number_at,
}
