"""Tests for the corpus pipeline stages. The low-quality documents and the benchmark item are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

import corpus_pipeline
from assayhouse.session import create_literal_df, materialize
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_dicts, values

FOOTER = "Copyright 2021 all rights reserved"
ITEM = random_text("item", 15)
CLEAN_DOCS = [
    (doc_id, f"{random_text(doc_id, 2000)}\n{FOOTER}") for doc_id in range(40)
]
LOW_QUALITY_DOCS = [
    (doc_id, " ".join(f"{word}!!" for word in random_text(doc_id, 90).upper().split()))
    for doc_id in range(40, 60)
]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (60, CLEAN_DOCS[5][1]),
    (61, f"Extra {CLEAN_DOCS[6][1]}"),
    CLEAN_DOCS[7],
    (62, f"{random_text(62, 300)} {ITEM}"),
]
EDGE_CASE_DOCS = [
    (63, None),
    (64, ""),
    (None, random_text("no id", 300)),
    (65, random_text("long", 100_000)),
]
EXTRA_COLUMNS = ("score", "n_lines", "fingerprint", "contaminated", "token_ids")


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(55)]
    create_literal_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = create_literal_df(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            CLEAN_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_AND_CONTAMINATED_DOCS
            + EDGE_CASE_DOCS,
        ),
        *EXTRA_COLUMNS,
    )
    stage_dfs = [docs_df.withColumn("n_chars", F.length("text").cast("long"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])

    clean_ids = [None, *range(40)]
    ids_before_dedup = [*clean_ids[:9], 7, *clean_ids[9:], 60, 61, 62, 63, 64, 65]
    assert [values(df, "doc_id") for df in stage_dfs[1:]] == [
        ids_before_dedup,
        ids_before_dedup,
        [*clean_ids, 62, 63, 65],
        [*clean_ids, 63, 65],
        [*clean_ids, 63, 65],
    ]
    cleaned_rows = collect_sorted_dicts(stage_dfs[4])
    assert preserves_conflicting_columns(cleaned_rows, *EXTRA_COLUMNS)
    assert [row["doc_id"] for row in cleaned_rows if FOOTER in (row["text"] or "")] == [
        0
    ]
    assert all(
        row["n_chars"] == (row["text"] and len(row["text"])) for row in cleaned_rows
    )
    encode = brute_force.build_reference_tokenizer(
        brute_force.load_token_ranks()
    ).encode_ordinary
    assert values(stage_dfs[5], "doc_id", "is_lossless", "token_ids") == [
        (row["doc_id"], True, encode(row["text"] or "")) for row in cleaned_rows
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, folder, monkeypatch):
    started_stages = []

    def make_stage(name: str, condition: str) -> tuple:
        def filter_docs(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, filter_docs

    with_conflicting_columns(documents(spark, CLEAN_DOCS[:3])).write.parquet(
        f"{folder}/documents.parquet"
    )
    first_stage = make_stage("first", "doc_id > 0")
    work_dir = f"{folder}/work"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "1 / (doc_id - 2) < 0")],
    )
    with pytest.raises(ArithmeticException):
        corpus_pipeline.run(spark, folder, work_dir)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id < 2")]
    )
    rows = collect_sorted_dicts(corpus_pipeline.run(spark, folder, work_dir))
    assert [row["doc_id"] for row in rows] == [1] and preserves_conflicting_columns(
        rows
    )
    assert started_stages == ["first", "second", "second"]

    documents(spark, []).write.parquet(f"{folder}/other/documents.parquet")
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, f"{folder}/other", work_dir)


def test_stage_output_is_plain_parquet_and_reused_only_with_success_marker(
    spark, folder, monkeypatch
):
    def run_with_filter(condition: str) -> list[int]:
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("only", lambda _, docs, __: docs.where(condition))],
        )
        return values(corpus_pipeline.run(spark, folder, str(work_dir)), "doc_id")

    work_dir = Path(folder, "work[1]")
    documents(spark, CLEAN_DOCS[:3]).write.parquet(f"{folder}/documents.parquet")
    assert run_with_filter("doc_id = 0") == run_with_filter("doc_id = 1") == [0]
    (first_output_dir,) = (work_dir / "only").iterdir()
    (first_output_dir / "_SUCCESS").unlink()
    assert run_with_filter("doc_id = 2") == [2]
    assert pq.read_table(first_output_dir)["doc_id"].to_pylist() == [0]


def test_empty_corpus_produces_no_tokens(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
