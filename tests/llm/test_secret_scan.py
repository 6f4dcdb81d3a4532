"""Tests for incremental secret scanning. All credentials here are fake."""

import random
import shutil

import pytest

from assayhouse.llm.secret_scan import BASE_RULES, Rule, SecretLedger
from assayhouse.session import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_dicts, values

LOCATION_COLUMNS = ["path", "revision"]
FILE_REVISIONS = [
    ("a.env", 1, "token=made-up"),
    ("a.env", 2, "token="),
    ("copy.env", 2, "token=made-up"),
]


def versions(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "path string, revision int, text string")


def spans(secrets: list[dict]) -> list[tuple]:
    return [tuple(secret.values()) for secret in secrets]


@pytest.fixture
def ledger(spark, tmp_path) -> SecretLedger:
    return SecretLedger(spark, f"{tmp_path}/ledger", BASE_RULES)


def test_spans_match_python_regex_reference(spark, ledger, as_on_a_cluster):
    rng = random.Random(6)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "EXAMPLE0",
        "abcdef012345",
        "x",
    ]
    docs = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(300)]
    docs += [
        (1, None),
        (2, ""),
        (None, "passwd=123456"),
        (3, "token=token = abcdefg"),
        *[(4, "token=" + "0" * 24)] * 3,
    ]
    docs += [
        (5, "é" * 1_000_000 + f" {'f' * 24}" * 20_000),
        (6, f"AKIA{'X' * 15} AKIA{'X' * 16} {'e' * 23}"),
    ]
    rows = collect_sorted_dicts(
        ledger.scan(
            with_conflicting_columns(
                documents(spark, docs), "findings", "blob_id", "secrets"
            )
        )
    )
    assert preserves_conflicting_columns(rows, "findings")
    expected = [(doc_id, brute_force.find_secret_spans(text)) for doc_id, text in docs]
    assert_same_rows([(row["doc_id"], spans(row["secrets"])) for row in rows], expected)


def test_scans_only_new_blob_rule_pairs(spark, ledger, tmp_path):
    def update_and_count_rules(
        target_ledger: SecretLedger, rows: list[tuple]
    ) -> list[int]:
        return [
            len(rules)
            for rules in values(
                target_ledger.update(versions(spark, rows), LOCATION_COLUMNS),
                "rule_versions",
            )
        ]

    # Simulate the first scan crashing after writing all its data, just before the commit.
    update_and_count_rules(ledger, FILE_REVISIONS)
    (success_marker,) = tmp_path.glob("ledger/*/_SUCCESS")
    success_marker.unlink()
    extended_revisions = [*FILE_REVISIONS, ("b.env", 3, "pin 1234")]
    assert [
        update_and_count_rules(ledger, rows)
        for rows in (FILE_REVISIONS, FILE_REVISIONS, extended_revisions)
    ] == [[3, 3], [], [3]]

    revised_ledger = SecretLedger(
        spark, ledger.path, [*BASE_RULES[1:], Rule("pin", r"pin \d+")]
    )
    assert (
        values(revised_ledger.findings(versions(spark, extended_revisions)), "secrets")
        == [None] * 4
    )
    assert update_and_count_rules(revised_ledger, extended_revisions) == [1, 1, 1]
    for reader, expected in (
        (ledger, [[("assign", 0, 13)], [], [], [("assign", 0, 13)]]),
        (revised_ledger, [[], [], [("pin", 0, 8)], []]),
    ):
        assert [
            spans(row["secrets"])
            for row in collect_sorted_dicts(
                reader.findings(versions(spark, extended_revisions))
            )
        ] == expected
    assert "made-up" not in str(collect_sorted_dicts(ledger.read()))


def test_deduplicates_findings_recorded_by_two_scans(spark, ledger, tmp_path):
    history_df = versions(spark, FILE_REVISIONS)
    ledger.update(history_df, LOCATION_COLUMNS)
    (scan_dir,) = (tmp_path / "ledger").iterdir()
    assert spark.read.parquet(str(scan_dir)).count() == 2
    shutil.copytree(scan_dir, f"{scan_dir}-again")
    actual = [
        spans(row["secrets"])
        for row in collect_sorted_dicts(ledger.scan(history_df, LOCATION_COLUMNS))
    ]
    assert actual == [[("assign", 0, 13)], [], [("assign", 0, 13)]]
    assert ledger.read().count() == 4 and len(list(scan_dir.parent.iterdir())) == 2


def test_detects_private_keys_web_tokens_and_url_passwords(spark, tmp_path):
    text = "-----BEGIN RSA PRIVATE KEY----- eyJmadeupaa.eyJmadeupbb.madeupcc"
    text += " db://me:madeup@host http://host:8080/a@b"
    (row,) = collect_sorted_dicts(
        SecretLedger(spark, str(tmp_path)).scan(documents(spark, [(1, text)]))
    )
    assert spans(row["secrets"]) == [
        ("private_key", 0, 31),
        ("web_token", 32, 64),
        ("url_password", 67, 80),
    ]


def test_empty_input_has_no_findings(spark, ledger):
    assert ledger.scan(documents(spark, [])).count() == 0
