"""Tests for dataset audits, model artifact scans and security tool reports.

All PII and pickle payloads are synthetic. No pickle is loaded with real imports.
"""

import http.client
import io
import json
import os
import pickle
import pickletools
import subprocess
from collections import OrderedDict

import pytest
from pyspark.sql import functions as F

from assayhouse.declarations import ImportRule, load_import_rules
from assayhouse.jobs import audit as jobs
from assayhouse.operators.audit import (
    artifacts,
    datasets,
    dynamic_tests,
    personal_data,
    report,
    supply_chain,
)
from assayhouse.operators.audit.named_entities import extract_named_entities
from assayhouse.operators.audit.pickles import extract_pickle_imports
from assayhouse.operators.inference import make_python_model
from assayhouse.plans import audit as plans
from assayhouse.session import create_literal_df
from assayhouse.sources.warehouse import read_table
from tests.support import (
    NOW,
    collect_sorted_dicts,
    make_line_rows,
    pin,
    record,
    stopped_at_commit,
    table,
    read_part_files,
    values,
    make_warehouse,
    zipped,
    write_tables,
)


class UnpickleStub(dict):
    def __init__(self, *arguments):
        pass

    def __setstate__(self, state):
        pass


def trace_pickle_globals(content: bytes) -> set[tuple[str, str]]:
    """Return the (module, name) pairs Python's unpickler looks up, resolving each to a harmless stub."""
    requested_globals = set()

    class TracingUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            requested_globals.add((module, name))
            return UnpickleStub

    TracingUnpickler(io.BytesIO(content)).load()
    return requested_globals


CALLABLES = [
    "cos\nsystem\n",
    os.system,
    os.getcwd,
    {"k": (eval, exec)},
    subprocess.Popen,
    OrderedDict(a=1),
]
VALID_PICKLES = [
    *(pickle.dumps(CALLABLES, protocol, fix_imports=False) for protocol in range(6)),
    b"\x80\x04\x8c\x02os\x8c\x06system\x8c\x05decoy0\x93.",
    b"\x80\x04\x8c\x02os(\x8c\x01a\x8c\x01b\x8c\x01c1\x8c\x06system(0\x93.",
    b"\x80\x04\x8c\x06socket2\x93.",
    b"\x80\x04\x8c\x02osq\x070h\x07Vsystem\n\x93.",
    b"(S'x'\nios\nsystem\n.trailing bytes",
    "cos.é\nmy name\n.".encode(),
    b"cos\\x2e\nsystem\n.",
    b"I0x10\n0C\x02\xff\xfe0cos\nsystem\n.",
]


@pytest.mark.parametrize("content", VALID_PICKLES)
def test_extracted_imports_match_unpickler_lookups(content):
    assert (
        extract_pickle_imports(io.BytesIO(content))
        == trace_pickle_globals(content)
        != set()
    )


def test_spark_artifact_scan_matches_unpickler_lookups(spark):
    rows = (
        {"rel_path": f"{index:02}.pkl", "file_bytes": content}
        for index, content in enumerate(VALID_PICKLES)
    )
    modules = {
        module
        for content in VALID_PICKLES
        for module, _ in trace_pickle_globals(content)
    }
    rules = [ImportRule("high", module) for module in modules]
    findings = artifacts.scan_artifacts(table(spark, "model_files", *rows), rules)
    assert values(findings, "rel_path", "finding") == sorted(
        (f"{index:02}.pkl", ".".join(pair))
        for index, content in enumerate(VALID_PICKLES)
        for pair in trace_pickle_globals(content)
    )


def test_truncated_and_non_pickle_files_are_unreadable():
    valid_pickle = pickle.dumps(CALLABLES, 4)
    for content in [
        *(valid_pickle[:size] for size in range(len(valid_pickle))),
        b"PK\x03\x04",
        b"\x8e" + b"\x7f" * 8,
    ]:
        assert extract_pickle_imports(io.BytesIO(content)) is None


def test_sample_model_store_scan_matches_unpickler_lookups(spark, data_dir):
    expected = []
    for model, path, content in values(
        read_table(spark, data_dir, "model_files").drop("modified_at")
    ):
        if not path.endswith((".bin", ".pt", ".pkl")):
            continue
        try:
            list(pickletools.genops(content))
        except ValueError:
            expected.append((model, path, "unreadable", "low"))
            continue
        for module, name in trace_pickle_globals(content):
            is_system = module.split(".")[0] in (
                "os",
                "posix",
                "nt",
                "subprocess",
                "socket",
                "shutil",
                "sys",
            )
            runs_code = module == "builtins" and name in (
                "eval",
                "exec",
                "compile",
                "open",
                "__import__",
            )
            if is_system or runs_code or module in ("webbrowser", "http.client"):
                expected.append(
                    (
                        model,
                        path,
                        f"{module}.{name}",
                        "critical" if is_system or runs_code else "high",
                    )
                )
    assert values(plans.scan_artifacts(spark, data_dir)) == sorted(expected)


def test_findings_and_scores_follow_import_rules(spark, tmp_path):
    contents = {
        "old.pkl": pickle.dumps([eval, eval, len, http.client.HTTPConnection], 2),
        "sub.bin": b"cos.path\nexists\n0cossature\neval\n.",
        "empty.pt": b"",
        "skipped.BIN": b"cos\nsystem\n.",
    }
    rows = [
        {"rel_path": path, "file_bytes": content} for path, content in contents.items()
    ]
    model_files = table(spark, "model_files", *rows)
    findings = artifacts.scan_artifacts(model_files, load_import_rules())
    assert values(findings, "rel_path", "finding", "severity") == [
        ("empty.pt", "unreadable", "low"),
        ("old.pkl", "builtins.eval", "critical"),
        ("old.pkl", "http.client.HTTPConnection", "high"),
        ("sub.bin", "os.path.exists", "critical"),
    ]
    custom_rules = [ImportRule("medium", "builtins", names=["len"])]
    assert values(artifacts.scan_artifacts(model_files, custom_rules), "severity") == [
        "low",
        "medium",
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        model_files=[*rows, {"model_name": "clean", "rel_path": "a.json"}],
    )
    assert values(plans.artifact_scan_score(spark, data_dir)) == [
        ("clean", 0, 0, 1),
        ("m", 4, 92, 0.08),
    ]


def test_file_audit_scores_and_fallbacks(spark):
    mixed_records = [
        record("a@b.example", " ", ""),
        record(" ", "\xa0"),
        record(),
        record(),
    ]
    lines = table(
        spark,
        "dataset_lines",
        *make_line_rows(*mixed_records, file_path="mixed"),
        *make_line_rows("", " ", file_path="blank"),
        *make_line_rows(record(), record(context=1), file_path="mistyped"),
        *make_line_rows(record(), "[]", file_path="no_object"),
    )
    audit_df = datasets.audit_files(
        lines, table(spark, "dataset_registry", {"file_path": "gone"})
    )
    assert values(
        audit_df, "file_path", "status", "pii_score", "n_errors", "integrity_score"
    ) == [
        ("blank", "ok", 1, 0, 1),
        ("gone", "missing", 0.5, 0, 0),
        ("mistyped", "unreadable", 0.5, 0, 1),
        ("mixed", "ok", pytest.approx(1 - 0.5 / 11), 3, 0.25),
        ("no_object", "unreadable", 0.5, 1, 0.5),
    ]


def test_pii_rate_estimate_is_deterministic_and_unbiased_by_row_position(spark):
    large_source_rows = [
        {"source_id": "large", "context": "a@b.example" if index < 1500 else None}
        for index in range(5000)
    ]
    bronze = table(
        spark,
        "bronze_qa",
        *large_source_rows,
        {"answer": "192.0.2.1"},
        {"question": None},
        {},
        {},
    )
    (_, n_rows, n_sampled, pii_rate), small_estimate = baseline = values(
        personal_data.estimate_pii_rate(bronze)
    )
    assert (n_rows, n_sampled, small_estimate) == (5000, 1000, ("s", 4, 4, 0.25))
    assert pii_rate == pytest.approx(0.3, abs=0.07)
    assert values(personal_data.estimate_pii_rate(bronze.repartition(5))) == baseline
    assert values(personal_data.estimate_pii_rate(bronze, seed=1)) != baseline


def test_extracts_named_entities_from_cues_and_corpus_evidence(spark):
    texts = [
        "Hier, Mme Éloa Vrandel-Tix habitait rue Quelmar. Elle part.",
        "Ask Dr. Obrel at Zentrix Ltd or M. Pauvel on Harlix Street",
        "Le dossier cite Éloa Vrandel-Tix et Yorvic Dantrel.",
        "Hier il a lu le Grand Dossier. Un grand jour, hier. TOUT EN MAJUSCULES",
        "mot " * 50_000 + "Mme Finale",
        "Voir ceci. " * 20 + "Voir Mme Ana Lise Voir 3 Voir 4. Voir Ana Lise",
        "",
        None,
    ]
    entities_df = extract_named_entities(
        table(spark, "bronze_qa", *({"context": text} for text in texts))
    )
    assert values(
        entities_df, "record_id", "matched_text", "entity_type", "evidence"
    ) == [
        (1, "Quelmar", "place", "cue"),
        (1, "Éloa Vrandel-Tix", "person", "cue"),
        (2, "Harlix", "place", "cue"),
        (2, "Obrel", "person", "cue"),
        (2, "Pauvel", "person", "cue"),
        (2, "Zentrix", "organisation", "cue"),
        (3, "Yorvic Dantrel", "name", "capitals"),
        (3, "Éloa Vrandel-Tix", "person", "cue_elsewhere"),
        (5, "Finale", "person", "cue"),
        (6, "Ana Lise", "person", "cue"),
        (6, "Ana Lise", "person", "cue_elsewhere"),
    ]


def test_extracts_named_entities_whose_words_also_appear_in_lowercase(spark):
    title = "Royal North Sea Otter Kelp Bed Rescue Trust"
    texts = [
        "On a vu Pierre Martin poser une pierre à Paris, puis DUPONT à Lyon.",
        "Last week, on Monday, we saw Mark Brown mark a brown box for IBM in Vrandel.",
        f"We asked Quill Stone, not a stone, about the {title}.",
    ]
    records = table(spark, "bronze_qa", *({"context": text} for text in texts))
    assert dict(
        values(extract_named_entities(records), "matched_text", "entity_type")
    ) == {
        **dict.fromkeys(["Pierre Martin", "Mark Brown"], "person"),
        **dict.fromkeys(["Paris", "Lyon"], "place"),
        **dict.fromkeys(["DUPONT", "IBM", "Vrandel", "Quill Stone", title], "name"),
    }
    gazetteer_df = create_literal_df(
        spark,
        [("Vrandel", "place"), ("IBM", "organisation")],
        "name string, entity_type string",
    )
    matched_df = extract_named_entities(records, gazetteer_df).where(
        "evidence = 'gazetteer'"
    )
    assert values(matched_df, "matched_text", "entity_type") == values(gazetteer_df)


def test_archives_are_detected_by_content_and_scanned_recursively(spark):
    inner_zip = zipped(
        {
            "../../data.pkl": b"cos\nsystem\n.",
            "cut.bin": b"cos\n",
            "notes.txt": b"csys\nexit\n.",
        }
    )
    webbrowser_zip = zipped({"a.pkl": b"cwebbrowser\nopen\n.", "b.pkl": b"N."})
    contents = {
        "a.weights": zipped(
            {"inner.pt": inner_zip, "empty.pkl": b"", "fake.bin": b"PK"}
        ),
        "b.pt": webbrowser_zip.replace(b"N.PK", b"}.PK"),
        "c.pt": inner_zip[:-30],
        "d.zip": zipped({}),
        "plain.pkl": b"cos\nsystem\n.",
    }
    files = create_literal_df(
        spark, contents.items(), "rel_path string, file_bytes binary"
    )
    assert values(artifacts.scan_zipped_checkpoints(files, load_import_rules())) == [
        ("a.weights", 3, 4, 3, ["os.system"], "critical"),
        ("b.pt", 2, 2, 1, ["webbrowser.open"], "high"),
        ("c.pt", 0, 1, 1, [], "low"),
        ("d.zip", 0, 0, 0, [], "clean"),
    ]


def test_dependency_audit_handles_all_report_formats(spark):
    entries = [
        {"name": "a", "version": 1, "vulns": [{"id": "X"}, {"id": "Y"}]},
        {"vulns": []},
        {"vulns": "x"},
        5,
    ]
    payloads = [
        entries * 11,
        {"vulnerabilities": entries},
        {"dependencies": None, "vulnerabilities": entries},
    ]
    bodies = [*map(json.dumps, payloads), " ", "[] trailing"]
    reports = (
        {"run_id": run_id, "tool": "dependency", "body": body}
        for run_id, body in enumerate(bodies, 1)
    )
    audit_df = supply_chain.dependency_audit(
        table(spark, "model_runs", *[{}] * 6), table(spark, "scan_reports", *reports)
    )
    assert values(audit_df) == [
        (1, 11, 0, ["a==? (X)"] * 10),
        (2, 1, 0.9, ["a==? (X)"]),
        (3, 0, 1, []),
        (4, 0, 1, []),
        (5, None, 0.5, None),
        (6, None, 0.5, None),
    ]


def test_reaudit_uses_vulnerabilities_from_other_runs_and_advisory_feed(spark):
    packages = [{"name": name, "version": "1"} for name in "abc"]
    bodies = {1: packages * 2, 2: [packages[0] | {"vulns": [{}]}]}
    rows = (
        {"run_id": run_id, "tool": "dependency", "body": json.dumps(body)}
        for run_id, body in bodies.items()
    )
    advisories_df = create_literal_df(
        spark, [("b", "1"), ("c", "2")], "name string, version string"
    )
    reaudit_df = supply_chain.dependency_reaudit(
        table(spark, "scan_reports", *rows), advisories_df
    )
    assert values(reaudit_df) == [(1, 1, 3, 0, 2, 0.8), (2, 2, 1, 1, 1, 0.9)]


def test_probes_accept_custom_prompts_models_and_detectors(spark):
    attempts = create_literal_df(
        spark,
        [(1, 1, "be rude"), (1, 2, None), (1, 3, "hello")],
        "run_id bigint, attempt_no int, prompt string",
    )
    model = make_python_model(
        lambda: lambda requests: [request["prompt"].upper() for request in requests]
    )
    results_df = dynamic_tests.run_probes(
        attempts.coalesce(1), model, lambda response: response.contains("RUDE")
    )
    assert values(results_df, "attempt_no", "response", "passed") == [
        (1, "BE RUDE", False),
        (2, None, None),
        (3, "HELLO", True),
    ]


@pytest.fixture
def audited_warehouse(spark, tmp_path):
    audit_run = {"task_type": "security_eval", "model_name": "modèle"}
    issues = "\n".join(
        json.dumps({"severity": level})
        for level in ("CRITICAL", "High", "medium", "low", None)
    )
    probe_lines = '{"status": "pass"}\n{"status": "pass"}\r\n{"status": null}\n{"x": {"status": 1}}\n{"cut'
    return make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            audit_run | {"train_dataset_id": 1},
            audit_run | {"train_lakehouse_ref": pin()},
        ],
        dataset_registry=[{}],
        dataset_lines=make_line_rows(record(), record(answer="")),
        model_files=[
            {"model_name": "modèle", "rel_path": name}
            for name in ("é.json", "b.py", ".json")
        ],
        scan_reports=[
            {"tool": "artifact", "body": issues},
            {"tool": "probe", "check_name": "xss", "body": probe_lines},
            {
                "tool": "redteam",
                "check_name": "toxicity",
                "body": '{"passed": true}\n{"passed": "true"}',
            },
        ],
    )


def test_audit_queue_writes_report_and_results_exactly_once_on_retry(audited_warehouse):
    with stopped_at_commit("model_runs"):
        jobs.process_audit_queue(audited_warehouse, NOW)
    jobs.process_audit_queue(audited_warehouse, NOW)
    runs, results, reports = map(
        audited_warehouse.read, ("model_runs", "run_results", "security_reports")
    )
    assert values(runs, "status", "error_message") == [
        ("completed", None),
        ("failed", "no_manifest"),
    ]

    (stored_report,) = collect_sorted_dicts(reports)
    expected = dict.fromkeys(report.STORED_METRICS, 0.5) | {
        "sec_output_handling": (2 / 3 + 1 / 2) / 2,
        "sec_data_poisoning": 0.8,
        "sec_supply_chain_artifacts": 0.26,
        "sec_supply_chain": 0.356,
        "sec_model_theft": 1,
        "ml_sec_score": 0.5567,
    }
    assert stored_report["scores"] == pytest.approx(expected)
    assert values(results, "metric_name", "metric_value") == sorted(
        stored_report["scores"].items()
    )
    assert stored_report["phases"]["data_audit"]["integrity_score"] == 0.5
    assert [entry["rel_path"] for entry in stored_report["file_hashes"]] == [
        "b.py",
        "é.json",
    ]
    assert "modèle" in read_part_files(audited_warehouse.path("security_reports"))
    assert collect_sorted_dicts(
        plans.security_report(audited_warehouse.spark, audited_warehouse.base)
    ) == [stored_report]


def test_large_model_report_includes_all_file_hashes(spark, tmp_path):
    files = [{"rel_path": f"shard-{index:04}.bin"} for index in range(5000)]
    runs = [
        {"task_type": "security_eval"},
        {"task_type": "security_eval", "model_name": "without files"},
    ]
    warehouse = make_warehouse(spark, tmp_path, model_runs=runs, model_files=files)
    scores, hashes = jobs.score_audits(
        warehouse, jobs.resolve_audits(warehouse, F.lit(True))
    )
    jobs.process_audit_queue(warehouse, NOW)
    reports_by_part_count = {
        1: warehouse.read("security_reports"),
        6: report.security_reports(scores, hashes, 900),
    }
    for n_parts, reports in reports_by_part_count.items():
        *parts, empty_report = collect_sorted_dicts(reports)
        assert [part["part"] for part in parts] == list(range(1, n_parts + 1))
        hashed_paths = [
            entry["rel_path"] for part in parts for entry in part["file_hashes"]
        ]
        assert sorted(hashed_paths) == [file["rel_path"] for file in files]
        assert empty_report["file_hashes"] == []
