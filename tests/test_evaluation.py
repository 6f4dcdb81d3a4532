"""Tests for answer generation, judges, the evaluation queue and experiments."""

import json
import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from assayhouse.jobs import evaluation as jobs
from assayhouse.operators.evaluation import generation, model_judge
from assayhouse.operators.inference import make_python_model
from assayhouse.operators.runs.results import apply_quality_gate
from assayhouse.plans import evaluation as plans
from assayhouse.scoring import QUALITY_METRICS
from assayhouse.sources.warehouse import read_tables
from tests import brute_force
from tests.support import (
    NOW,
    collect_sorted_dicts,
    make_result_rows,
    stopped_at_commit,
    table,
    read_part_files,
    values,
    make_warehouse,
)

EDGE_CASE_SAMPLES = [
    {
        "question": "Where do otters sleep?",
        "answer": "Otters sleep in kelp. Moons hum!",
        "contexts": ["Granite is hard", None, "Sea otters sleep in kelp beds."],
        "ground_truth": "OTTERS sleep in kelp",
    },
    {"question": None, "answer": "...", "contexts": [], "ground_truth": ""},
    {"question": "é?", "answer": None, "contexts": None, "ground_truth": "é. É"},
]


def test_token_budget_reserves_tokens_for_the_answer(spark):
    samples = table(
        spark, "eval_samples", {"question": "w " * 597}, {"question": "w " * 37}
    )
    for context_window, expected in (
        (512, [(40, 472), (462, 50)]),
        (128, [(40, 88), (96, 32)]),
    ):
        assert (
            values(
                generation.with_rag_prompt(samples, context_window),
                "input_len",
                "max_new_tokens",
            )
            == expected
        )


def test_python_model_failure_is_isolated_to_the_failing_sample(spark):
    def load_model():
        return lambda requests: [
            f" {request['question'].upper()} {request['max_new_tokens']}"
            for request in requests
        ]

    samples = table(
        spark, "eval_samples", *({"question": text} for text in ("a", None, "b c"))
    ).coalesce(1)
    assert values(
        generation.generate_answers(samples, make_python_model(load_model))
    ) == [
        (1, "A 508", False),
        (2, "(generation failed)", True),
        (3, "B C 507", False),
    ]


def test_disabled_metrics_keep_their_weight_unless_renormalized(spark):
    complete = make_result_rows(
        1, *zip(QUALITY_METRICS, (0.9, 0.8, 0.7, 0.6), strict=True)
    )
    at_threshold = make_result_rows(2, *((name, 0.7) for name in QUALITY_METRICS))
    partial = make_result_rows(
        3, ("faithfulness", 0.0), ("faithfulness", 1.0), ("answer_relevancy", 1.0)
    )
    results = table(spark, "run_results", *complete, *at_threshold, *partial)
    assert values(apply_quality_gate(results)) == [
        (1, 4, 0.755, "validated"),
        (2, 4, 0.7, "validated"),
        (3, 2, 0.5, "rejected"),
    ]
    assert values(apply_quality_gate(results, renormalize=True))[2] == (
        3,
        2,
        1.0,
        "validated",
    )


def test_evaluation_queue_writes_each_attempt_exactly_once(spark, tmp_path):
    verdicts = {
        "answer_verdicts": [True],
        "truth_verdicts": [True],
        "context_verdicts": [True],
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            {"status": "evaluating", "eval_dataset_id": 1, "tracker_run_id": "t1"},
            {"task_type": "eval_only", "eval_dataset_id": 9},
        ],
        dataset_registry=[{"dataset_name": "Legal set", "file_path": "/eval/a.jsonl"}],
        eval_samples=[{"question": "où"}, {"file_path": "/eval/other.jsonl"}],
        judge_outputs=[
            {"model_answer": "là", **verdicts},
            {"sample_id": 2, "answer_verdicts": [False]},
        ],
        model_files=[{"rel_path": "model.bin"}],
    )
    with stopped_at_commit("model_runs"):
        jobs.process_evaluation_queue(warehouse, NOW)
    retry_time = NOW + timedelta(hours=1)
    jobs.process_evaluation_queue(warehouse, retry_time)

    runs = warehouse.table("model_runs")
    assert values(runs.read(), "status", "error_message") == [
        ("completed", None),
        ("failed", "unknown_dataset"),
    ]
    expected_results = [
        (1, "faithfulness", 1),
        (2, "context_precision", 1),
        (3, "context_recall", 1),
        (4, "ml_score", 0.8),
    ]
    assert (
        values(
            warehouse.read("run_results"), "result_id", "metric_name", "metric_value"
        )
        == expected_results
    )
    assert values(warehouse.read("inference_tables"), "question", "model_answer") == [
        ("où", "là")
    ]
    assert "où" in read_part_files(warehouse.path("inference_tables"))
    assert dict(values(warehouse.read("tags"), "tag_key", "tag_value")) == {
        "lifecycle": "finetuned",
        "domain": "legal",
        "validation": "validated",
        "ml_score_threshold": "0.7",
    }

    runs.upsert(
        runs.read().where("run_id = 1").withColumn("status", F.lit("evaluating"))
    )
    jobs.process_evaluation_queue(warehouse, retry_time + timedelta(hours=1))
    assert values(warehouse.read("run_results"), "result_id") == list(range(1, 9))


def test_invalid_experiments_are_reported_without_blocking_valid_ones(spark, tmp_path):
    model = {
        "name": "m",
        "model_id": "b",
        "task": "finetune",
        "dataset": {"eval_path": "/eval/a.jsonl"},
    }
    model_to_register = model | {
        "name": "r",
        "register_model": True,
        "metric_flags": {"faithfulness": False},
    }
    bodies = [
        {"models": [model, model_to_register]},
        [],
        {"models": {}},
        {"models": [model, 1]},
        {"models": [model | {"task": "x"}]},
    ]
    requests = table(
        spark,
        "run_requests",
        *({"request_kind": "experiment", "body": json.dumps(body)} for body in bodies),
    )
    metrics_df = jobs.run_experiments(
        requests, table(spark, "eval_samples", EDGE_CASE_SAMPLES[0]), str(tmp_path)
    )
    assert values(
        metrics_df, "model_name", "model_id", "dataset_path", "faithfulness"
    ) == [
        ("m", "b", "/eval/a.jsonl", 0.5),
        ("r", "b", "/eval/a.jsonl", None),
    ]
    assert values(
        spark.read.json(str(tmp_path / "models_to_register")), "model_name"
    ) == ["r"]
    errors = ["not_a_json_object", "no_model_list", "incomplete_model", "unknown_task"]
    invalid_df = spark.read.json(str(tmp_path / "invalid_experiments"))
    assert values(invalid_df, "request_id", "error") == list(enumerate(errors, 2))


def exact_auc(rows: list[dict]) -> float:
    positive, negative = (
        [row["p_relevant"] for row in rows if row["label"] is label]
        for label in (True, False)
    )
    return sum((p > n) + (p == n) / 2 for p in positive for n in negative) / (
        len(positive) * len(negative)
    )


def test_context_judge_meets_auc_threshold_on_held_out_contexts(spark, data_dir):
    rows = collect_sorted_dicts(plans.learn_context_judge(spark, data_dir))
    assert len(rows) >= 500
    assert exact_auc(rows) >= 0.85
    assert rows == collect_sorted_dicts(plans.learn_context_judge(spark, data_dir))


def test_context_judge_predictions_have_no_label_leakage(spark, tmp_path):
    rng = random.Random(3)
    labels = [rng.choice([[True, False], [False, True]]) for _ in range(60)]
    sample_rows = [
        {
            "ground_truth": f"fact{index}",
            "contexts": [f"fact{index} x" if label else None for label in pair],
        }
        for index, pair in enumerate(labels)
    ]
    samples = table(spark, "eval_samples", *sample_rows)

    def train_and_predict(first_sample_votes, subdir):
        votes = [(1, verdicts) for verdicts in first_sample_votes] + list(
            enumerate(labels[1:], 2)
        )
        judge_outputs = (
            {"sample_id": sample_id, "context_verdicts": verdicts}
            for sample_id, verdicts in votes
        )
        return collect_sorted_dicts(
            jobs.train_context_judge(
                table(spark, "judge_outputs", *judge_outputs),
                samples,
                str(tmp_path / subdir),
            )
        )

    baseline = train_and_predict([labels[0]], "honest")
    flipped = train_and_predict(
        [
            [not labels[0][0], True],
            [not labels[0][0], False],
            [None, None],
            [True],
            None,
        ],
        "flipped",
    )
    assert [
        (row["context_pos"], row["n_votes"]) for row in flipped if row["sample_id"] == 1
    ] == [(1, 2)]
    assert flipped[0]["label"] != baseline[0]["label"]
    assert flipped[0]["p_relevant"] == baseline[0]["p_relevant"]

    held_out_metrics = json.loads(
        (tmp_path / "flipped" / "held_out_quality.json").read_text()
    )
    assert held_out_metrics["roc_auc"] == pytest.approx(exact_auc(flipped), abs=1e-3)
    unseen_df = table(
        spark, "eval_samples", {"ground_truth": "new", "contexts": ["old", "new one"]}
    )
    scored_df = jobs.load_context_judge(spark, str(tmp_path / "honest")).score(
        unseen_df
    )
    assert values(scored_df, "context_pos", "predicted") == [(1, False), (2, True)]


def test_unigram_judge_matches_reference_formula(spark):
    samples = table(spark, "eval_samples", *EDGE_CASE_SAMPLES)
    judge = model_judge.UnigramJudge.fit(samples)
    texts = [
        text
        for row in EDGE_CASE_SAMPLES
        for text in (
            row["question"],
            row["answer"],
            row["ground_truth"],
            *(row["contexts"] or []),
        )
    ]
    corpus = [term for text in texts for term in brute_force.terms(text)]

    def supports(evidence, claim):
        weights = {
            term: math.log((len(corpus) + 2) / (corpus.count(term) + 1))
            for term in brute_force.terms(claim)
        }
        matched_weight = sum(
            weight
            for term, weight in weights.items()
            if term in brute_force.terms(evidence)
        )
        return matched_weight >= judge.min_coverage * sum(weights.values()) > 0

    for row, sample in zip(
        collect_sorted_dicts(model_judge.judge_samples(samples, judge)),
        EDGE_CASE_SAMPLES,
        strict=True,
    ):
        contexts = sample["contexts"] or []
        combined_context = " ".join(filter(None, contexts))
        assert row["answer_verdicts"] == [
            supports(combined_context, claim)
            for claim in brute_force.statements(sample["answer"])
        ]
        assert row["truth_verdicts"] == [
            supports(combined_context, claim)
            for claim in brute_force.statements(sample["ground_truth"])
        ]
        assert row["context_verdicts"] == [
            supports(context, sample["ground_truth"]) for context in contexts
        ]
        assert (
            len(row["derived_vecs"])
            == len(row["derived_questions"])
            == len(row["answer_verdicts"])
        )


def test_unigram_judge_masks_most_informative_term_of_each_statement(spark):
    train_df = table(spark, "eval_samples", {"question": "Otters sleep in kelpbeds"})
    judge = model_judge.UnigramJudge.fit(train_df)
    answers = ["Otters sleep in KELP, kelp, kelpbeds. Moons hum!", "...", None]
    samples = table(spark, "eval_samples", *({"answer": answer} for answer in answers))
    assert values(judge.with_questions(samples), "sample_id", "derived_questions") == [
        (1, ["Otters sleep in ___, ___, kelpbeds?", "Moons ___?"]),
        (2, []),
        (3, []),
    ]


def test_unigram_judge_agrees_with_unseen_recorded_verdicts(spark, data_dir):
    predictions = dict(
        values(
            plans.judge_with_language_model(spark, data_dir),
            "sample_id",
            "context_verdicts",
        )
    )
    recorded = values(
        plans.learn_context_judge(spark, data_dir), "sample_id", "context_pos", "label"
    )
    assert (
        sum(
            predictions[sample_id][pos - 1] == label
            for sample_id, pos, label in recorded
        )
        / len(recorded)
        > 0.8
    )


def test_saved_judge_is_accurate_on_held_out_statements_and_batch_independent(
    spark, data_dir, tmp_path
):
    samples, judge_outputs = read_tables(
        spark, data_dir, "eval_samples", "judge_outputs"
    )
    train_df, held_out_df = (
        samples.where(f"sample_id % 2 = {parity}") for parity in (0, 1)
    )
    model_judge.UnigramJudge.fit(train_df).calibrated(train_df, judge_outputs).save(
        str(tmp_path)
    )
    judge = model_judge.UnigramJudge.load(spark, str(tmp_path))
    sample = EDGE_CASE_SAMPLES[0] | {
        "sample_id": -1,
        "answer": "Otters sleep on the moon. Otters sleep in kelp.",
    }
    single_sample_df = table(spark, "eval_samples", sample)
    assert values(
        model_judge.judge_samples(single_sample_df, judge), "answer_verdicts"
    ) == [[False, True]]

    judged_batch_df = model_judge.judge_samples(
        held_out_df.unionByName(single_sample_df), judge
    )
    predictions = dict(values(judged_batch_df, "sample_id", "answer_verdicts"))
    assert predictions[-1] == [False, True]
    recorded = values(
        judge_outputs.where("model_answer IS NULL"), "sample_id", "answer_verdicts"
    )
    pairs = [
        pair
        for sample_id, labels in recorded
        for pair in zip(predictions.get(sample_id, []), labels or [])
    ]
    for label in (False, True):
        verdicts = [
            verdict for verdict, recorded_label in pairs if recorded_label is label
        ]
        assert verdicts.count(label) > 0.6 * len(verdicts) > 10


def test_prompted_judge_calls_models_and_tolerates_failures(spark):
    def fake_llm(prompt):
        instruction, _, body = prompt.partition("\n\n")
        if instruction.startswith("Does"):
            evidence, claim = body.split("\n\nClaim: ")
            if "Granite" in evidence and "otters" not in evidence:
                raise TimeoutError
            return "Yes." if claim.lower() in evidence.lower() else "no"
        return body.removeprefix("Text: ").replace(".", "\n")

    judge = model_judge.PromptedJudge(
        make_python_model(
            lambda: lambda prompts: [fake_llm(prompt) for prompt in prompts]
        ),
        make_python_model(
            lambda: lambda texts: [
                [float("tters" in text), float("hum" in text)] for text in texts
            ],
            "array<float>",
        ),
    )
    first, *others = collect_sorted_dicts(
        model_judge.judge_samples(
            table(spark, "eval_samples", *EDGE_CASE_SAMPLES), judge
        )
    )
    assert first["answer_statements"] == ["Otters sleep in kelp", "Moons hum!"]
    assert first["context_verdicts"] == [None, False, True]
    assert [first[name] for name in QUALITY_METRICS] == pytest.approx(
        [0.5, 0.5, 1 / 3, 1]
    )
    assert all(math.isnan(row["faithfulness"]) for row in others)
