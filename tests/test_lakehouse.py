"""Tests for the bronze, silver and gold jobs: stored output, failure recovery and idempotency."""

import json
from datetime import timedelta

import pytest

from assayhouse import declarations
from assayhouse.jobs import lakehouse as jobs
from assayhouse.operators.lakehouse import landing, quality, references
from assayhouse.sources.landed_files import read_lines, read_samples
from assayhouse.sources.snapshots import SnapshotExistsError, format_snapshot_id
from tests.support import (
    NOW,
    collect_sorted_dicts,
    make_line_rows,
    pin,
    record,
    stopped_at_commit,
    table,
    values,
    make_warehouse,
)

VALID_AND_INVALID_ROWS = [
    {"question": " a ", "source_id": "good"},
    {"question": "\t", "source_id": "good"},
    {"source_id": "bad"},
    {"question": "  ", "answer": None, "source_id": "bad"},
]


@pytest.fixture
def layers(spark, tmp_path) -> jobs.Layers:
    return jobs.Layers.of(
        make_warehouse(spark, tmp_path, bronze_qa=VALID_AND_INVALID_ROWS)
    )


def landed(spark, *raw_lines, **common_fields):
    return table(spark, "dataset_lines", *make_line_rows(*raw_lines, **common_fields))


def test_ingest_preserves_extra_fields_and_corrupt_records(spark, layers):
    # The truncated line is synthetic test data.
    lines = landed(
        spark,
        record({"z": 1.0, "a": [1, 2]}, 7, None, lang="fr", Question=1),
        "\xa0",
        '{"cut',
    )
    assert (
        jobs.ingest_bronze(lines, layers.bronze, layers.catalog_table("bronze")).count()
        == 2
    )
    published_df = spark.table(layers.catalog_table("bronze"))
    new_rows = published_df.where("source_id = 's'")
    assert values(new_rows, "question", "answer", "corrupt_record", "extra_fields") == [
        (None, None, '{"cut', None),
        ('{"z":1.0,"a":[1,2]}', "7", None, [("Question", "1"), ("lang", '"fr"')]),
    ]
    existing_rows = published_df.where("source_id <> 's'")
    assert values(existing_rows, "record_id", "question", "extra_fields") == [
        (1, " a ", None),
        (2, "\t", None),
        (3, "q", None),
        (4, "  ", None),
    ]


def test_bronze_preserves_numeric_literals_verbatim(spark):
    literals = [
        "12345678.5",
        "0.12345678901234567890123",
        "1e400",
        "-0.0",
        "1.50",
        "1" + "0" * 50,
    ]
    raw_lines = [
        f'{{"question": {text}, "answer": [ "\\" 7", {{"k 1": {text}}}, true ]}}'
        for text in literals
    ]
    assert values(
        landing.bronze_rows(landed(spark, *raw_lines)), "question", "answer"
    ) == sorted((text, f'["\\" 7",{{"k 1":{text}}},true]') for text in literals)


@pytest.mark.parametrize("skip_known_batches", [False, True])
def test_interrupted_ingest_completes_on_retry_and_is_idempotent(
    spark, layers, skip_known_batches
):
    def ingest(**lineage):
        lines = landed(spark, record(), record(), **lineage)
        return jobs.ingest_bronze(
            lines, layers.bronze, skip_known_batches=skip_known_batches
        ).count()

    with stopped_at_commit("bronze_qa"):
        ingest()
    assert [ingest(), ingest(), ingest(batch_id="next")] == [2, 0, 2]
    assert ingest(file_path="/in/other.jsonl") == (0 if skip_known_batches else 2)


def test_quality_gate_rejects_entire_source_and_reports_violations(spark, layers):
    report = jobs.transform_silver(
        layers.bronze.read(), layers.silver, layers.catalog_table("silver")
    )
    assert values(report) == [
        ("bad", 2, 1, 1, 0, 1, False, 4),
        ("good", 2, 0, 0, 0, 0, True, 6),
    ]
    initial_rows = collect_sorted_dicts(layers.silver.read())
    assert [row["question"] for row in initial_rows] == ["a", "\t"]
    jobs.transform_silver(layers.silver.read(), layers.silver)
    assert collect_sorted_dicts(layers.silver.read()) == initial_rows
    jobs.transform_silver(
        table(spark, "bronze_qa", {"question": "new"}),
        layers.silver,
        layers.catalog_table("silver"),
    )
    assert values(spark.table(layers.catalog_table("silver")), "question") == ["new"]


def test_failed_or_interrupted_transform_leaves_silver_unchanged(spark, layers):
    jobs.transform_silver(
        table(spark, "bronze_qa", {"question": "earlier"}), layers.silver
    )
    with pytest.raises(jobs.QualityGateError):
        jobs.transform_silver(layers.bronze.read(), layers.silver, strict=True)
    with pytest.raises(quality.ContractError, match="batch_id"):
        jobs.transform_silver(layers.bronze.read().drop("batch_id"), layers.silver)
    with stopped_at_commit("silver_qa"):
        jobs.transform_silver(layers.bronze.read(), layers.silver)
    assert values(layers.silver.read(), "question") == ["earlier"]


def test_snapshots_are_immutable_and_resolved_only_through_manifests(spark, layers):
    def publish(question, snapshot_id):
        silver_df = table(spark, "bronze_qa", {"question": question})
        return jobs.materialize_gold(
            silver_df, layers.gold, NOW, snapshot_id, layers.catalog_table("gold")
        )

    first_manifest = publish("é", "v1")
    with stopped_at_commit("snapshot_manifests"):
        publish("lost", "v2")
    with pytest.raises(LookupError):
        layers.gold.read("v2")
    assert publish("two", "v2").manifest_id == first_manifest.manifest_id + 1
    with pytest.raises(SnapshotExistsError):
        publish("changed", "v1")
    assert [values(layers.gold.read(snapshot_id)) for snapshot_id in ("v1", "v2")] == [
        [("é", "a", "c")],
        [("two", "a", "c")],
    ]
    assert values(spark.table(layers.catalog_table("gold")), "question") == ["two"]

    exported_df = landing.bronze_rows(
        read_lines(spark, first_manifest.training_export_path)
    )
    assert values(exported_df, "file_path", "question") == [
        (first_manifest.training_export_path, "é")
    ]
    samples = read_samples(spark, first_manifest.evaluation_export_path)
    assert values(samples, "contexts", "ground_truth") == [(["c"], "a")]


@pytest.mark.parametrize(
    "stopped_table", ["bronze_qa", "silver_qa", "snapshot_manifests"]
)
def test_refresh_is_idempotent_after_interruption_in_any_layer(
    spark, layers, stopped_table
):
    lines = landed(spark, record(" xy "), "", source_id="good")
    with stopped_at_commit(stopped_table):
        jobs.refresh_layers(lines, layers, NOW)
    for _ in range(2):
        source_summary = jobs.refresh_layers(lines, layers, NOW)
        assert values(source_summary) == [
            ("bad", 2, 0, 1, False, 0, 0),
            ("good", 3, 1, 0, True, 3, 10),
        ]
    assert layers.gold.manifests.read().count() == 1
    row_counts = [
        spark.table(layers.catalog_table(name)).count()
        for name in ("bronze", "silver", "gold")
    ]
    assert row_counts == [5, 3, 3]


def test_retention_removes_only_expired_batches(spark, tmp_path):
    def make_batches(**ages):
        batch_rows = (
            {"batch_id": name, "ingestion_ts": NOW - timedelta(days=days)}
            for name, days in ages.items()
        )
        return table(spark, "bronze_qa", *batch_rows)

    layers = jobs.Layers.of(make_warehouse(spark, tmp_path))
    bronze = layers.bronze
    catalog_table = layers.catalog_table("bronze")
    assert values(jobs.expire_bronze(bronze, NOW, catalog_table=catalog_table)) == []
    for load_df in (
        make_batches(old=31),
        make_batches(older=50, again=50),
        make_batches(young=30.9, again=1),
    ):
        bronze.append(load_df)
    retained_segment = bronze.segments()[-1]
    jobs.expire_bronze(bronze, NOW, days=99, catalog_table=catalog_table)
    jobs.expire_bronze(bronze, NOW, dry_run=True)
    with stopped_at_commit("bronze_qa"):
        jobs.expire_bronze(bronze, NOW)
    assert bronze.read().count() == spark.table(catalog_table).count() == 5

    report = jobs.expire_bronze(bronze, NOW, catalog_table=catalog_table)
    assert values(report, "batch_id", "expired", "rows_left") == [
        ("again", False, 2),
        ("old", True, 0),
        ("older", True, 0),
        ("young", False, 1),
    ]
    assert values(spark.table(catalog_table), "batch_id") == ["again", "again", "young"]
    assert retained_segment in bronze.segments()


def test_retention_drops_daily_segments_without_rewrite_and_ingest_skips_old_segments(
    spark, tmp_path
):
    daily_rows = [
        {"batch_id": str(age), "ingestion_ts": NOW - timedelta(days=age)}
        for age in (28, 29, 30, 31)
    ]
    bronze = jobs.Layers.of(
        make_warehouse(spark, tmp_path, bronze_qa=daily_rows)
    ).bronze
    jobs.expire_bronze(bronze, NOW)
    oldest_segment, *newer_segments = bronze.segments()
    part_files = set(tmp_path.rglob("part-*"))
    jobs.expire_bronze(bronze, NOW + timedelta(days=1))
    assert bronze.segments() == newer_segments
    assert values(bronze.read(), "batch_id") == ["28", "29"]
    assert set(tmp_path.rglob("part-*")) == part_files
    assert oldest_segment in bronze.unused_segments()

    # Deliberately corrupt the existing files so that the ingest fails if it reads any of them.
    for path in part_files:
        path.write_bytes(b"unreadable")
    assert [
        jobs.ingest_bronze(landed(spark, record()), bronze).count() for _ in range(2)
    ] == [1, 0]


def test_gold_matches_silver_when_refresh_and_compaction_share_a_timestamp(
    spark, tmp_path
):
    expired_row = {
        "question": "old",
        "batch_id": "old",
        "ingestion_ts": NOW - timedelta(days=40),
    }
    layers = jobs.Layers.of(make_warehouse(spark, tmp_path, bronze_qa=[expired_row]))
    jobs.refresh_layers(landed(spark, record("new")), layers, NOW)
    for _ in range(2):
        assert values(jobs.compact_layers(layers, NOW), "question") == ["new"]
    assert values(spark.table(layers.catalog_table("gold")), "question") == ["new"]
    assert values(layers.gold.read(format_snapshot_id(NOW)), "question") == [
        "new",
        "old",
    ]
    assert values(layers.gold.manifests.read(), "snapshot_id") == [
        format_snapshot_id(NOW),
        f"{format_snapshot_id(NOW)}-2",
    ]


def test_compaction_changes_file_count_and_preserves_rows(spark, tmp_path):
    expired_invalid_row = {
        "question": None,
        "batch_id": "old",
        "ingestion_ts": NOW - timedelta(days=40),
    }
    bronze_rows = [expired_invalid_row, *({"question": str(i)} for i in range(40))]
    layers = jobs.Layers.of(make_warehouse(spark, tmp_path, bronze_qa=bronze_rows))
    segments = layers.bronze.segments()
    three_file_df = jobs.compact_layers(layers, NOW, n_files=3)
    one_file_df = jobs.compact_layers(layers, NOW + timedelta(hours=1), n_files=1)
    assert [
        len(df.inputFiles())
        for df in (three_file_df, one_file_df, layers.silver.read())
    ] == [3, 1, 1]
    assert (
        values(three_file_df)
        == values(one_file_df)
        == values(layers.gold.read(format_snapshot_id(NOW)))
    )
    assert one_file_df.count() == 40
    assert layers.bronze.segments() == segments


MANIFESTS = [
    {"snapshot_id": "s0", "gold_path": "/old"},
    {
        "gold_path": "/gold",
        "training_export_path": "",
        "evaluation_export_path": "/eval",
    },
    {"table_name": "gold.empty_one"},
]
PIN_ERRORS = {
    None: pin(" s1\xa0", catalog="", reference=" main"),
    "incomplete": pin("\t"),
    "no_manifest": pin(table="other"),
    "catalog_mismatch": pin(catalog="Nessie"),
    "table_mismatch": pin(namespace="gold_empty", table="one"),
    "reference_mismatch": pin(reference=" "),
    "snapshot_mismatch": pin("s0"),
    "no_path": pin(table="empty_one"),
}


def test_invalid_snapshot_refs_report_first_error(spark, tmp_path):
    runs = [
        {"model_name": str(error), "train_lakehouse_ref": ref}
        for error, ref in PIN_ERRORS.items()
    ]
    lines = make_line_rows(record(), file_path="/gold")
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=runs,
        snapshot_manifests=MANIFESTS,
        dataset_lines=lines,
    )
    assert values(jobs.load_pinned_snapshots(warehouse)) == [
        ("gold.qa", "s1", "train", 1, "q", "a", 1)
    ]
    rejected_refs = values(warehouse.read("refused_snapshot_refs"), "run_id", "error")
    assert rejected_refs == list(enumerate(PIN_ERRORS, 1))[1:]
    assert values(warehouse.read("snapshot_reads")) == [
        ("gold.qa", "s1", "train", "/gold", 1)
    ]


def test_snapshot_ref_overrides_dataset_id_unless_snapshots_are_disabled(spark):
    runs = table(
        spark,
        "model_runs",
        {"eval_dataset_id": 1, "eval_lakehouse_ref": pin("s0")},
        {
            "eval_dataset_id": 1,
            "config_snapshot": json.dumps({"eval_lakehouse_ref": pin()}),
        },
        {
            "config_snapshot": '{"eval_dataset_id": "1", "eval_lakehouse_ref": "gold.qa"}'
        },
        {"eval_dataset_id": 0, "config_snapshot": '{"eval_dataset_id": 1}'},
    )
    tables = (
        runs,
        table(spark, "dataset_registry", {}),
        table(spark, "snapshot_manifests", *MANIFESTS),
    )

    def resolve_paths_or_errors(use_snapshots):
        rows = collect_sorted_dicts(
            references.with_datasets(*tables, ["eval"], use_snapshots)
        )
        return [row["dataset_path"] or row["error"] for row in rows]

    assert resolve_paths_or_errors(True) == [
        "snapshot_mismatch",
        "/eval",
        "no_dataset",
        "no_dataset",
    ]
    assert resolve_paths_or_errors(False) == [
        "/in/a.jsonl",
        "/in/a.jsonl",
        "no_dataset",
        "no_dataset",
    ]


def test_mappings_and_contracts_load_from_custom_files(spark, tmp_path):
    mapping_file = tmp_path / "mapping.json"
    contract_file = tmp_path / "contract.json"
    mapping_file.write_text(
        json.dumps([{"source_prefix": "s", "fields": {"the.query text": "question"}}])
    )
    field_specs = [
        ("votes", "double", True),
        ("question", "boolean", False),
        ("answer", "string", False),
    ]
    fields = [
        dict(zip(("name", "type", "nullable"), spec, strict=True))
        for spec in field_specs
    ]
    contract_file.write_text(json.dumps({"source_fields": fields}))
    lines = landed(
        spark, record(votes=1, **{"the.query text": "why"}), record(answer=None)
    )

    mapped_df = landing.map_source_columns(
        lines, declarations.load_source_mappings(str(mapping_file))
    )
    assert values(mapped_df, "question", "answer") == [(None, None), ("why", None)]
    contract = declarations.load_contract(str(contract_file))
    expected = {"answer": "has_nulls", "question": "wrong_type", "votes": "ok"}
    assert (
        dict(
            values(
                landing.validate_files(lines, contract.fields), "field_name", "verdict"
            )
        )
        == expected
    )
    layer_report = quality.validate_layer(
        table(spark, "bronze_qa", {"answer": None}), contract.fields
    )
    assert dict(values(layer_report, "field_name", "verdict")) == expected | {
        "votes": "missing_column"
    }


def test_schema_inference_uses_numeric_literal_format(spark):
    lines = landed(
        spark,
        '{"a": 1, "b": 1.0, "c": 1, "d": null, "e": 9223372036854775808, "A": {}}',
        '{"c": true}',
    )
    types = dict(values(landing.infer_schema(lines), "field_name", "inferred_type"))
    assert types == {
        "a": "bigint",
        "b": "double",
        "c": "string",
        "d": "string",
        "e": "double",
        "A": "struct",
    }
