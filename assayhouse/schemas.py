"""Schemas of the input tables, and the keys of the tables that jobs update."""

TEXT_COLUMNS = ("question", "answer", "context")
BATCH_KEY = ("source_id", "batch_id")
TAG_KEY = ("entity_type", "entity_id", "tag_key")
EVENT_ORDER = ("event_ts", "event_id")

# Defaults for snapshot references and manifests that omit the catalog or branch.
DEFAULT_CATALOG = "nessie"
DEFAULT_BRANCH = "main"
# Default for requests that omit the experiment name.
DEFAULT_EXPERIMENT = "default"

_SNAPSHOT_REF = """
    struct<catalog: string, namespace: string, table: string, reference: string, snapshot_id: string>"""
_TRAINING_PARAMS = """
    struct<epochs: int, batch_size: int, learning_rate: double, warmup_steps: int, max_seq_length: int,
           gradient_accumulation_steps: int, fp16: boolean,
           lora: struct<r: int, lora_alpha: int, lora_dropout: double, target_modules: array<string>>>"""
_METRIC_FLAGS = """
    struct<faithfulness: boolean, answer_relevancy: boolean, context_precision: boolean,
           context_recall: boolean>"""
_SECURITY_CONFIG = """
    struct<artifact_scan: boolean, training_data_audit: boolean, prompt_injection: boolean,
           pii_leakage: boolean, toxicity: boolean, bias: boolean, hallucination: boolean,
           dos_resilience: boolean, max_probes_per_category: int, timeout_per_probe_seconds: int>"""

INPUT_SCHEMAS = {
    "dataset_lines": """
        file_path string, line_no bigint, source_id string, batch_id string, landed_at timestamp,
        raw_line string""",
    "bronze_qa": """
        record_id bigint, question string, answer string, context string, ingestion_ts timestamp,
        source_id string, batch_id string""",
    "eval_samples": """
        sample_id bigint, file_path string, question string, answer string, contexts array<string>,
        ground_truth string""",
    "dataset_registry": """
        dataset_id bigint, dataset_name string, description string, file_path string, dataset_type string,
        row_count bigint, created_at timestamp""",
    "snapshot_manifests": """
        manifest_id bigint, catalog_name string, table_name string, ref_name string, snapshot_id string,
        catalog_commit_id string, materialized_at timestamp, gold_path string, training_export_path string,
        evaluation_export_path string""",
    "run_requests": "request_id bigint, received_at timestamp, request_kind string, body string",
    "model_runs": f"""
        run_id bigint, experiment_name string, status string, model_name string, model_id string,
        task_type string, train_dataset_id bigint, eval_dataset_id bigint, register_model boolean,
        created_at timestamp, updated_at timestamp, finished_at timestamp, error_message string,
        tracker_run_id string, registry_name string, registry_version string,
        train_lakehouse_ref {_SNAPSHOT_REF}, eval_lakehouse_ref {_SNAPSHOT_REF},
        training_params {_TRAINING_PARAMS}, metric_flags {_METRIC_FLAGS},
        security_config {_SECURITY_CONFIG}, config_snapshot string""",
    "run_results": """
        result_id bigint, run_id bigint, metric_name string, metric_value double, created_at timestamp""",
    "run_events": """
        event_id bigint, run_id bigint, event_type string, event_ts timestamp,
        payload struct<model_name: string, model_id: string, task_type: string, experiment_name: string>,
        status string, message string, metrics array<struct<metric_name: string, metric_value: double>>,
        tracking struct<tracker_run_id: string, registry_name: string, registry_version: string>,
        tag struct<entity_type: string, entity_id: string, tag_key: string, tag_value: string>,
        http_status int, failed_event_id bigint""",
    "judge_outputs": """
        judgement_id bigint, run_id bigint, sample_id bigint, judged_at timestamp, model_answer string,
        answer_verdicts array<boolean>, truth_verdicts array<boolean>, context_verdicts array<boolean>,
        question_vec array<float>, derived_vecs array<array<float>>""",
    "model_files": "model_name string, rel_path string, modified_at timestamp, file_bytes binary",
    "scan_reports": """
        report_id bigint, run_id bigint, tool string, check_name string, outcome string,
        reported_at timestamp, body string""",
}

# Columns that jobs add to an input table to identify rows they already wrote. Null in older rows.
LINEAGE_COLUMNS = {
    "bronze_qa": "corrupt_record string, extra_fields map<string, string>, file_path string, line_no bigint",
    "model_runs": "request_id bigint",
    "run_results": "origin string, origin_id bigint, entry_pos int",
    "scan_reports": "origin string, origin_id bigint",
}

# Schemas of the tables that a job reads before its first write to them.
JOB_SCHEMAS = {
    "approval_gates": """
        event_id bigint, run_id bigint, passed_at timestamp, review string, decided_at timestamp,
        wait_seconds double""",
    "gate_decisions": "run_id bigint, event_ts timestamp, event_id bigint, review string",
    "gold_cutovers": "run_id bigint, task_type string, gold_table string, cutover_at timestamp",
    "reply_scores": """
        run_id bigint, sample_id bigint, judgement_id bigint, faithfulness double, answer_relevancy double,
        context_precision double, context_recall double""",
    "vocabularies": "tokenizer_name string, token string, token_id int",
}

# Upsert keys: a newer row replaces the older one with the same key. All other tables are append-only.
TABLE_KEYS = {
    "approval_gates": ("event_id",),
    "artifact_hashes": ("model_name", "rel_path"),
    "data_audits": ("run_id",),
    "error_bursts": ("window_start",),
    "inference_tables": ("run_id", "sample_id"),
    "malformed_eval_lines": ("file_path", "line_no"),
    "model_runs": ("run_id",),
    "model_stages": ("entity_id",),
    "release_decisions": ("run_id",),
    "run_scores": ("run_id",),
    "run_states": ("run_id",),
    "security_reports": ("run_id", "attempt", "part"),
    "tags": TAG_KEY,
    "training_inputs": ("run_id",),
}

# Tables partitioned by day, mapped to the timestamp column that determines the partition.
DAY_PARTITION_COLUMNS = {"bronze_qa": "ingestion_ts"}

# Streams run point lookups on these tables, so their files are sorted by the lookup keys.
SORT_ORDERS = {
    "approval_gates": ("run_id",),
    "gate_decisions": ("run_id",),
    "releases": ("run_id",),
    "reply_scores": ("run_id", "sample_id"),
    "run_scores": ("run_id",),
}

# Tables that people read directly are stored as JSON Lines. All others are Parquet.
JSON_TABLES = ("inference_tables", "security_reports")


def get_stored_schema(name: str) -> str | None:
    """Return a stored table's DDL schema, or ``None`` if the schema is determined by its first write."""
    ddl_parts = [
        schemas[name]
        for schemas in (INPUT_SCHEMAS, LINEAGE_COLUMNS, JOB_SCHEMAS)
        if name in schemas
    ]
    return ", ".join(ddl_parts) or None
