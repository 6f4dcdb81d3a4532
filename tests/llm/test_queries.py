"""Compare the predefined queries with plain Python reference implementations on the sample tables."""

import math
import zlib

from assayhouse.llm import queries
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.support import read_stored_rows
from tests.support import (
    assert_same_rows,
    collect_sorted_dicts,
    get_executed_plan,
    values,
)


def texts(data_dir: str) -> list[tuple]:
    return read_stored_rows(data_dir, "documents", "doc_id", "text")


def test_substring_dedup(spark, data_dir):
    docs = texts(data_dir)
    expected = [
        (
            doc_id,
            len(brute_force.words(text)),
            len(brute_force.words(text)) - len(kept_words),
            sha256(" ".join(kept_words)),
        )
        for (doc_id, text), kept_words in zip(
            docs, brute_force.remove_duplicate_windows(docs, 50)
        )
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_same_rows(values(queries.substring_dedup(spark, data_dir)), expected)


def test_line_dedup(spark, data_dir):
    docs, expected = texts(data_dir), []
    for (doc_id, text), dropped_indices in zip(
        docs, brute_force.dropped_lines(docs, 5)
    ):
        lines = text.split("\n")
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in dropped_indices
        )
        expected.append((doc_id, len(lines), len(dropped_indices), deduped_text))
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert_same_rows(values(queries.line_dedup(spark, data_dir)), expected)


def test_quality_classifier_is_accurate_on_held_out_labels(spark, data_dir):
    rows = {
        row["doc_id"]: row
        for row in collect_sorted_dicts(queries.quality_classifier(spark, data_dir))
    }
    assert len(rows) == len(texts(data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows.values()
    )
    labels = read_stored_rows(data_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        predictions = [
            rows[doc_id]["predicted"]
            for doc_id, quality in labels
            if quality == label and rows[doc_id]["held_out"]
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_warc_round_trip(spark, data_dir):
    pages = read_stored_rows(data_dir, "pages", "page_id", "html")
    expected = [
        (page_id, len(html.encode()), sha256(html), "response", None)
        for page_id, html in pages
    ]
    assert_same_rows(values(queries.warc_round_trip(spark, data_dir)), expected)


def test_simhash_near_dedup(spark, data_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in brute_force.cluster_near_duplicates(
            texts(data_dir)
        )
    ]
    assert_same_rows(values(queries.simhash_near_dedup(spark, data_dir)), expected)


def test_secret_scan_runs_without_python_udfs(spark, data_dir):
    expected = []
    for doc_id, text in texts(data_dir):
        spans = brute_force.find_secret_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    result_df = queries.secret_scan(spark, data_dir)
    assert_same_rows(values(result_df), expected)
    assert not any(
        keyword in get_executed_plan(result_df) for keyword in ("Python", "Arrow")
    )


def test_exact_top_k(spark, data_dir):
    vectors = [
        (vec_id, {term: math.floor(64 * x) for term, x in enumerate(vector)})
        for vec_id, vector in read_stored_rows(
            data_dir, "embeddings", "vec_id", "embedding"
        )
    ]
    expected = brute_force.top_k_matches(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    assert_same_rows(values(queries.exact_top_k(spark, data_dir)), expected)


def test_benchmark_decontamination(spark, data_dir):
    items = read_stored_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(matches),
            sha256(",".join(matches)),
            bool(hits),
        )
        for doc_id, n_words, hits, matches in brute_force.find_contamination(
            texts(data_dir), items, 10
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        values(queries.benchmark_decontamination(spark, data_dir)), expected
    )


def test_byte_bpe_round_trip(spark, data_dir):
    encode = brute_force.build_reference_tokenizer(
        brute_force.load_token_ranks()
    ).encode_ordinary
    expected = []
    for doc_id, text in texts(data_dir):
        token_ids = encode(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text),
            )
        )
    assert_same_rows(values(queries.byte_bpe_round_trip(spark, data_dir)), expected)
