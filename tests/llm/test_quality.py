"""Tests for training and applying the quality classifier. The low-quality texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayhouse.llm import quality, queries
from assayhouse.llm.quality import FtrlOptimizer, HashingVectorizer, QualityModel
from assayhouse.session import create_literal_df
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_dicts, values


def make_doc_text(doc_id: int) -> str:
    words = random_text(doc_id, 20 + doc_id % 70).split()
    spam_variants = [
        [f"{word.upper()}!!" for word in words],
        [word for word in words[:5] for _ in range(9)],
    ]
    return " ".join(spam_variants[doc_id % 8] if doc_id % 8 < 2 else words)


DOCS = [(doc_id, make_doc_text(doc_id)) for doc_id in range(300)]
LABELS = [(doc_id, int(doc_id % 8 >= 2)) for doc_id in range(300)]


def labels(spark, rows: list[tuple]):
    return create_literal_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    return quality.train_quality_model(
        documents(spark, DOCS), labels(spark, LABELS[:200]), shard_size=70
    )


def test_ftrl_update_matches_published_formula():
    optimizer = FtrlOptimizer(0.5, 1, 0.1, 0.2)
    state = np.zeros((2, 3))
    z = [0.0] * 3
    n = [0.0] * 3
    for features, label in [
        ({0: 1.0, 2: 0.5}, 1),
        ({1: 0.1, 2: 2.0}, 0),
        ({0: 1.0, 1: 0.1}, 1),
    ] * 4:
        optimizer.update(
            state, np.array(list(features)), np.array(list(features.values())), label
        )
        w = {
            i: -(z[i] - math.copysign(0.1, z[i]))
            / ((1 + n[i] ** 0.5) / 0.5 + 0.2)
            * (abs(z[i]) > 0.1)
            for i in features
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x for i, x in features.items()))) - label
        for i, x in features.items():
            z[i] += (
                error * x
                - ((n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            )
            n[i] += (error * x) ** 2
    assert state == pytest.approx(np.array([z, n]))
    assert optimizer.weights(*state)[1] == 0


def test_ngrams_do_not_cross_document_boundaries():
    texts = [b"a b", b"", b"b", b"b b c"]
    offsets, indices, feature_values = HashingVectorizer(max_words=3).rows(texts)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        _, expected_indices, expected_values = HashingVectorizer(max_words=3).rows(
            [text]
        )
        assert (indices[start:stop] == expected_indices).all() and (
            feature_values[start:stop] == expected_values
        ).all()


def test_classifies_texts_with_unseen_words_correctly(spark, model):
    held_out_df = documents(spark, DOCS[200:])
    assert (
        values(quality.score_quality(held_out_df, model), "doc_id", "predicted")
        == LABELS[200:]
    )
    assert values(quality.drop_low_quality(held_out_df, model)) == [
        row for row in DOCS[200:] if row[0] % 8 >= 2
    ]


def test_model_is_invariant_to_partitioning_and_edge_case_rows(
    spark, model, as_on_a_cluster, tmp_path
):
    docs_df = with_conflicting_columns(
        documents(spark, [*DOCS[::-1], *DOCS[:9], (None, "x")], 5), "label", "quality"
    )
    edge_case_labels_df = labels(
        spark, [*LABELS[:200], *LABELS[:9], (None, 0), (250, None), (777, 1)]
    )
    quality.train_quality_model(docs_df, edge_case_labels_df, shard_size=70).save(
        spark, f"{tmp_path}/model.json"
    )
    assert np.array_equal(
        QualityModel.load(spark, f"{tmp_path}/model.json").weights, model.weights
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels(spark, LABELS).write.parquet(f"{tmp_path}/true/labels.parquet")
    labels(spark, LABELS).withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/flipped/labels.parquet"
    )
    baseline_model, flipped_model = (
        queries.fit_quality_model(spark, documents(spark, DOCS), f"{tmp_path}/{name}")
        for name in ("true", "flipped")
    )
    assert np.array_equal(baseline_model.weights, flipped_model.weights)


def test_handles_edge_case_rows_and_long_text(spark, model):
    docs = [
        (1, None),
        (2, ""),
        (2, " "),
        (3, random_text(0, 200) + " spam" * 300_000),
        (None, random_text(0, 200)),
    ]
    rows = collect_sorted_dicts(
        quality.score_quality(
            with_conflicting_columns(documents(spark, docs), "score"), model
        )
    )
    assert preserves_conflicting_columns(rows)
    assert 0 < rows[1]["score"] == rows[2]["score"] == rows[3]["score"] < 1
    assert (rows[0]["predicted"], rows[4]["predicted"]) == (1, 0)


def test_empty_training_set_keeps_all_documents(spark):
    untrained_model = quality.train_quality_model(
        documents(spark, []), labels(spark, LABELS)
    )
    scored_df = quality.score_quality(documents(spark, DOCS[:2]), untrained_model)
    assert values(scored_df, "score", "predicted") == [(0.5, 1)] * 2
    assert quality.score_quality(documents(spark, []), untrained_model).count() == 0
