"""Tests for parsing, validating, storing and relaunching run requests."""

import json

import pytest

from assayhouse.jobs.runs import submit_runs
from assayhouse.operators.runs import requests
from assayhouse.operators.runs.requests import REQUEST_FIELDS, Field
from assayhouse.plans import runs as plans
from assayhouse.sources.warehouse import read_table
from tests import brute_force
from tests.support import (
    NOW,
    collect_sorted_dicts,
    pin,
    stopped_at_commit,
    table,
    values,
    make_warehouse,
)

ABSENT = object()
PYTHON_TYPES = {
    "string": [str],
    "name": [str],
    "strings": [list],
    "boolean": [bool],
    "int": [int],
    "bigint": [int],
    "double": [int, float],
}
BASE_REQUEST = {
    "model_name": "m",
    "model_id": "b",
    "task_type": "eval_only",
    "eval_dataset_id": 1,
}


def reference_parse_field(field: Field, value):
    """Return the field's value with defaults applied, or raise ``ValueError`` if it is invalid."""
    if field.optional and (value is None or value is ABSENT):
        return None
    if not isinstance(field.type, str):
        if value is not ABSENT and not isinstance(value, dict):
            raise ValueError(value)
        provided = {} if value is ABSENT else value
        return {
            name: reference_parse_field(subfield, provided.get(name, ABSENT))
            for name, subfield in field.type.items()
        }
    value = field.default if value is ABSENT else value
    if (
        type(value) not in PYTHON_TYPES[field.type]
        or field.type == "name"
        and not value.strip()
    ):
        raise ValueError(value)
    return value.strip() if field.type == "name" else value


def reference_parse_request(body: str | None) -> dict | None:
    try:
        return reference_parse_field(
            Field(REQUEST_FIELDS), brute_force.parse_json_object(body)
        )
    except ValueError:
        return None


def reference_validate_request(
    request: dict | None, dataset_ids: set[int]
) -> tuple[int, str | None]:
    if request is None:
        return 422, "invalid_body"
    for role in ("train", "eval"):
        if (ref := request[f"{role}_lakehouse_ref"]) and ref[
            "catalog"
        ].lower() != "nessie":
            return 400, f"{role}_catalog"
    train_id = request["train_dataset_id"]
    eval_id = request["eval_dataset_id"]
    if request["task_type"] == "security_eval":
        if not request["security_config"]:
            return 400, "no_security_config"
    elif eval_id is None and not request["eval_lakehouse_ref"]:
        return 400, "no_eval_data"
    elif eval_id not in {None, *dataset_ids}:
        return 404, "unknown_eval_dataset"
    if (
        request["task_type"] == "finetune"
        and train_id is None
        and not request["train_lakehouse_ref"]
    ):
        return 400, "no_train_data"
    return (
        (201, None)
        if train_id in {None, 0, *dataset_ids}
        else (404, "unknown_train_dataset")
    )


def test_request_parsing_and_validation_match_reference(spark, data_dir):
    bodies = values(
        read_table(spark, data_dir, "run_requests").where("request_kind = 'run'"),
        "request_id",
        "body",
    )
    expected = {
        request_id: reference_parse_request(body) for request_id, body in bodies
    }
    assert collect_sorted_dicts(plans.parse_run_requests(spark, data_dir)) == [
        {
            "request_id": request_id,
            "is_valid": bool(request),
            **(request or dict.fromkeys(REQUEST_FIELDS)),
        }
        for request_id, request in expected.items()
    ]
    dataset_ids = set(
        values(read_table(spark, data_dir, "dataset_registry"), "dataset_id")
    )
    responses = values(plans.submit_runs_job(spark, data_dir))
    for response, (request_id, request) in zip(
        responses, expected.items(), strict=True
    ):
        status, error = reference_validate_request(request, dataset_ids)
        run_fields = (
            (None, None, None)
            if error
            else ("pending", request["model_name"], request["task_type"])
        )
        assert response == (request_id, status, error, *run_fields)


CASES = [
    ({"unknown": 1, "task_type": "distill", "train_dataset_id": 0}, None),
    (
        {
            "training_params": {"learning_rate": 1, "lora": {}},
            "eval_lakehouse_ref": pin(" s1 ", catalog="NESSIE"),
        },
        None,
    ),
    ({"model_id": 7}, "invalid_body"),
    ({"metric_flags": None}, "invalid_body"),
    ({"security_config": []}, "invalid_body"),
    ({"training_params": {"epochs": 2**31}}, "invalid_body"),
    ({"training_params": {"lora": {"target_modules": ["a", 1]}}}, "invalid_body"),
    ({"eval_lakehouse_ref": pin("\xa0")}, "invalid_body"),
    (
        {
            "eval_lakehouse_ref": pin(catalog="x"),
            "train_lakehouse_ref": pin(catalog="x"),
        },
        "train_catalog",
    ),
    ({"task_type": "security_eval"}, "no_security_config"),
    ({"eval_dataset_id": None}, "no_eval_data"),
    ({"eval_dataset_id": 0}, "unknown_eval_dataset"),
    ({"task_type": "finetune"}, "no_train_data"),
    ({"train_dataset_id": 2}, "unknown_train_dataset"),
]


@pytest.mark.parametrize("stopped_table", ["model_runs", "refused_requests"])
def test_submit_runs_stores_each_request_once_after_failed_commit(
    spark, tmp_path, stopped_table
):
    warehouse = make_warehouse(
        spark, tmp_path, dataset_registry=[{}], model_runs=[{"run_id": 40}]
    )
    requests_df = table(
        spark,
        "run_requests",
        *({"body": json.dumps(BASE_REQUEST | overrides)} for overrides, _ in CASES),
    )
    with stopped_at_commit(stopped_table):
        submit_runs(warehouse, requests_df)
    submit_runs(warehouse, requests_df)

    expected_errors = [
        (request_id, error) for request_id, (_, error) in enumerate(CASES, 1) if error
    ]
    assert (
        values(warehouse.read("refused_requests"), "request_id", "error")
        == expected_errors
    )
    runs = collect_sorted_dicts(warehouse.read("model_runs"))
    assert [(run["run_id"], run["request_id"]) for run in runs] == [
        (40, None),
        (41, 1),
        (42, 2),
    ]
    snapshot = json.loads(runs[2]["config_snapshot"])
    assert snapshot == {name: runs[2][name] for name in REQUEST_FIELDS}
    assert snapshot["eval_lakehouse_ref"] == pin(catalog="NESSIE", reference="main")
    assert snapshot["training_params"]["lora"]["target_modules"] == ["q_proj", "v_proj"]
    assert (snapshot["experiment_name"], snapshot["training_params"]["epochs"]) == (
        "default",
        3,
    )


def test_relaunch_reproduces_original_request(spark):
    original_request = reference_parse_request(
        json.dumps(
            BASE_REQUEST
            | {
                "model_name": 'é "x"',
                "train_lakehouse_ref": pin(),
                "training_params": {},
            }
        )
    )
    partial_snapshot_run = {
        "config_snapshot": '{"model_name": "stored", "model_id": null}',
        "eval_dataset_id": 3,
    }
    runs_df = table(
        spark,
        "model_runs",
        {"config_snapshot": json.dumps(original_request)},
        partial_snapshot_run,
        {"config_snapshot": "?"},
    )
    relaunched_df = requests.relaunch_requests(runs_df, NOW)
    parsed_df = requests.parse_run_requests(relaunched_df).join(
        relaunched_df.select("request_id", "run_id"), "request_id"
    )
    fallback_fields = {
        "experiment_name": "e",
        "model_name": "m",
        "model_id": "base",
        "task_type": "finetune",
    }
    assert values(parsed_df, "run_id", "request") == [
        (1, original_request),
        (
            2,
            reference_parse_request(
                json.dumps(
                    fallback_fields | {"model_name": "stored", "eval_dataset_id": 3}
                )
            ),
        ),
        (3, reference_parse_request(json.dumps(fallback_fields))),
    ]
