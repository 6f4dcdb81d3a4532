"""Tests for tokenization, the training queue and the bigram language model."""

import json
import math
from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

from assayhouse.jobs import training as jobs
from assayhouse.operators.training import bigram
from assayhouse.operators.training.prompts import format_sft_prompts
from assayhouse.operators.training.tokens import WordTokenizer
from assayhouse.plans import training as plans
from assayhouse.session import create_literal_df
from assayhouse.sources.warehouse import read_table
from tests import brute_force
from tests.support import (
    NOW,
    assert_same_rows,
    collect_sorted_dicts,
    make_line_rows,
    record,
    stopped_at_commit,
    table,
    values,
    make_warehouse,
    write_tables,
)

EDGE_CASE_RECORDS = [
    {"question": "b a\xa0b", "answer": "a\vÉ a"},
    {"question": None, "answer": ""},
    {"question": "<|endoftext|> \U0001f9ea", "answer": "long " * 600},
]


def test_sequences_are_truncated_padded_and_masked(spark, tmp_path):
    records_df = table(
        spark,
        "bronze_qa",
        {"question": "x y", "answer": "x x x"},
        {"question": None, "answer": "z"},
    )
    tokenizer = WordTokenizer.fit(format_sft_prompts(records_df), "prompt", size=3)
    assert tokenizer.vocabulary == ["###", "x", "Answer:"]
    sequences_df = jobs.tokenize_records(
        records_df, str(tmp_path), tokenizer, max_len=6, mask_padding=True
    )
    assert values(sequences_df) == [
        (1, 9, [2, 1, 3, 1, 2, 4], [1] * 6, [2, 1, 3, 1, 2, 4]),
        (2, 5, [2, 1, 2, 4, 1, 0], [1, 1, 1, 1, 1, 0], [2, 1, 2, 4, 1, -100]),
    ]
    assert WordTokenizer.load(spark, str(tmp_path)) == tokenizer


def test_subword_sequences_round_trip_through_tokenizer(spark, tmp_path):
    tokenizer = tokenizers.ByteLevelBPETokenizer()
    tokenizer.train_from_iterator(
        map(brute_force.prompt, EDGE_CASE_RECORDS),
        300,
        special_tokens=["<s>", "<|endoftext|>"],
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    data_dir = write_tables(tmp_path / "tables", bronze_qa=EDGE_CASE_RECORDS)
    rows = collect_sorted_dicts(
        plans.tokenize_sft_subword(spark, data_dir, str(tmp_path / "tokenizer.json"))
    )
    for row, input_record in zip(rows, EDGE_CASE_RECORDS, strict=True):
        unpadded_len = sum(row["attention_mask"])
        decoded = tokenizer.decode(row["input_ids"][:unpadded_len])
        prompt = brute_force.prompt(input_record)
        assert unpadded_len == min(row["n_tokens"], 512)
        assert (
            prompt.startswith(decoded) if row["n_tokens"] > 512 else decoded == prompt
        )
        assert row["input_ids"][unpadded_len:] == [1] * (512 - unpadded_len)
    assert rows[2]["n_tokens"] > 600


def test_training_queue_processes_each_run_once_and_isolates_failures(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        model_runs=[
            {"train_dataset_id": 1, "training_params": {"max_seq_length": 5}},
            {"train_dataset_id": 1, "training_params": {"max_seq_length": 8}},
            {"train_dataset_id": 2},
            {"train_dataset_id": 3},
            {},
        ],
        dataset_registry=[{}, {"file_path": "/bad"}, {"file_path": "/gone"}],
        dataset_lines=[
            *make_line_rows(record(), " "),
            *make_line_rows(record(), record(answer=3), file_path="/bad"),
        ],
    )
    with stopped_at_commit("model_runs"):
        jobs.process_training_queue(warehouse, NOW)
    jobs.process_training_queue(warehouse, NOW)
    assert jobs.process_training_queue(warehouse, NOW).count() == 0

    assert values(
        warehouse.read("model_runs"), "run_id", "status", "error_message", "finished_at"
    ) == [
        (1, "training", None, None),
        (2, "training", None, None),
        (3, "failed", "bad_data", NOW),
        (4, "failed", "no_data", NOW),
        (5, "failed", "unresolved", NOW),
    ]
    inputs = collect_sorted_dicts(warehouse.read("training_inputs"))
    assert [(row["origin"], row["dataset_id"]) for row in inputs[:2]] == [
        ("registry", 1)
    ] * 2
    assert (
        warehouse.read("run_events").where("event_type = 'status.set'").count()
        == 2 + 3 * 2
    )
    sequence_dir = inputs[0]["sequence_folder"]
    assert WordTokenizer.load(spark, sequence_dir).vocabulary == [
        "###",
        "Answer:",
        "Question:",
        "a",
        "q",
    ]
    sequences_df = spark.read.parquet(f"{sequence_dir}/sequences.parquet")
    assert values(sequences_df, "max_len", "labels", "attention_mask") == [
        (5, [2, 4, 6, 2, 3], [1] * 5),
        (8, [2, 4, 6, 2, 3, 5, 0, 0], [1] * 6 + [0] * 2),
    ]


def test_saved_bigram_model_is_valid_probability_distribution(spark, tmp_path):
    records_df = table(spark, "bronze_qa", *EDGE_CASE_RECORDS)
    losses_df = jobs.train_next_token_model(records_df, str(tmp_path))
    model = bigram.BigramModel.load(spark, str(tmp_path))
    tokens = values(model.vocabulary, "token")
    all_bigrams = [
        (previous, token)
        for previous in [bigram.START_TOKEN, "unseen", *tokens]
        for token in tokens
    ]
    probabilities_df = model.with_probability(
        create_literal_df(spark, all_bigrams, "previous string, token string")
    )
    for _, total_probability, min_probability in values(
        probabilities_df.groupBy("previous").agg(
            F.sum("probability"), F.min("probability")
        )
    ):
        assert total_probability == pytest.approx(1)
        assert min_probability > 0

    bigram_counts_df = bigram.count_word_bigrams(
        format_sft_prompts(records_df), ["source_id"]
    )
    assert_same_rows(
        collect_sorted_dicts(losses_df),
        collect_sorted_dicts(
            bigram.BigramModel.fit(bigram_counts_df).training_losses(
                bigram_counts_df, ["source_id"]
            )
        ),
    )
    assert json.loads((tmp_path / "training.json").read_text())["max_len"] == 512


def test_bigram_model_outperforms_unigram_baseline(spark, data_dir):
    prompts = map(
        brute_force.prompt,
        collect_sorted_dicts(read_table(spark, data_dir, "bronze_qa")),
    )
    counts = Counter(
        word for prompt in prompts for word in brute_force.words(prompt)[:512]
    )
    total_unigram_loss = -sum(n * math.log(n / counts.total()) for n in counts.values())
    losses = collect_sorted_dicts(plans.finetune_next_token_model(spark, data_dir))
    assert sum(row["n_tokens"] for row in losses) == counts.total()
    assert (
        sum(row["train_loss"] * row["n_tokens"] for row in losses)
        < 0.9 * total_unigram_loss
    )
