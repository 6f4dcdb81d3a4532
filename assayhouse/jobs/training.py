"""Jobs that prepare training sequences and fit the count-based language model."""

import time
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.functions.logic import first_matching_label
from assayhouse.jobs.bookkeeping import DATASET_KEY, record_outcomes, resolve_datasets
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.runs.queues import is_in_queue
from assayhouse.operators.training import bigram
from assayhouse.operators.training.prompts import (
    format_sft_prompts,
    build_prompts_from_lines,
)
from assayhouse.operators.training.tokens import (
    END_OF_TEXT_ID,
    MAX_SEQUENCE_LENGTH,
    Tokenizer,
    WordTokenizer,
    to_padded_sequences,
    store_sequences,
    with_token_ids,
)
from assayhouse.operators.training.vocabularies import (
    fit_vocabularies,
    tokenizer_name,
    with_vocabulary_ids,
)
from assayhouse.session import materialize, run_concurrently
from assayhouse.sources import files
from assayhouse.sources.run_data import load_training_lines
from assayhouse.sources.warehouse import Warehouse

SEQUENCE_COUNTS = ("n_examples", "n_truncated", "n_tokens", "n_padding")
SHARED_TOKENIZER = "shared"
# Runs with the same values in these columns share one set of sequences.
_SEQUENCE_SET_KEY = ("tokenizer_name", "dataset_path", "max_len")
_EXAMPLE_KEY = ("dataset_path", "line_no")


def tokenize_records(
    records: DataFrame,
    output_dir: str,
    tokenizer: Tokenizer | None = None,
    max_len: int = MAX_SEQUENCE_LENGTH,
    mask_padding: bool = False,
) -> DataFrame:
    """Tokenize the records, write the sequences and vocabulary to a new directory, and read the sequences back.

    If no tokenizer is given, a word vocabulary is fitted on the records. Padding, attention masks and labels
    would dominate the stored data, so ``read_sequences`` derives them at read time.
    """
    spark = records.sparkSession
    prompts = format_sft_prompts(records).drop("source_id")
    tokenizer = tokenizer or WordTokenizer.fit(prompts, "prompt")
    _write_sequences(
        spark,
        partial(materialize, with_token_ids(prompts, tokenizer)),
        tokenizer,
        output_dir,
    )
    layout = {
        "max_len": max_len,
        "pad_id": tokenizer.pad_id,
        "mask_padding": mask_padding,
    }
    files.create_json(spark, files.join(output_dir, "layout.json"), layout)
    return read_sequences(spark, output_dir)


def read_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the sequences saved by ``tokenize_records`` as fixed-length ids, attention masks and labels."""
    layout = files.read_json(spark, files.join(input_dir, "layout.json"))
    reader = spark.read.schema("record_id bigint, token_ids array<int>")
    encoded = reader.parquet(files.join(input_dir, "sequences.parquet"))
    return to_padded_sequences(
        encoded, F.lit(layout["max_len"]), layout["pad_id"], layout["mask_padding"]
    )


def resolve_training_runs(
    warehouse: Warehouse, runs: DataFrame | None = None, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Resolve the dataset and ``max_len`` of each run (default: the training queue), keeping ``extra_cols``."""
    runs = (
        warehouse.read("model_runs").where(is_in_queue("training"))
        if runs is None
        else runs
    )
    requested_len = F.col("training_params.max_seq_length")
    max_len = F.when(requested_len >= 1, requested_len).otherwise(MAX_SEQUENCE_LENGTH)
    passthrough_cols = ["model_id", "max_len", *extra_cols]
    return resolve_datasets(
        warehouse, runs.withColumn("max_len", max_len), "train", passthrough_cols
    )


def load_training_sets(
    warehouse: Warehouse, runs: DataFrame, lines: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the resolved runs with their final ``error``, and the prompts from the valid files.

    Each file is read once, however many runs train on it. A single bad example invalidates the whole file.
    Callers that have already materialized the runs and their lines, as parsed by ``with_text_columns``, can
    pass the latter as ``lines``.
    """
    if lines is None:
        runs = materialize(runs)
        prompts = materialize(
            build_prompts_from_lines(load_training_lines(warehouse, runs))
        )
    else:
        prompts = build_prompts_from_lines(lines)
    prompts = prompts.withColumnRenamed("file_path", "dataset_path")
    file_checks = prompts.groupBy("dataset_path").agg(
        F.bool_or(F.isnull("prompt")).alias("has_bad_example")
    )
    error = first_matching_label(
        {
            "unresolved": F.isnull("dataset_path"),
            "no_data": F.isnull("has_bad_example"),
            "bad_data": F.col("has_bad_example"),
        }
    )
    validated_runs = materialize(
        skew_safe_join(runs, file_checks, ["dataset_path"])
        .withColumn("error", error)
        .drop("has_bad_example")
    )
    valid_paths = (
        validated_runs.where(F.isnull("error")).select("dataset_path").distinct()
    )
    return validated_runs, skew_safe_join(
        prompts, valid_paths, ["dataset_path"], "left_semi"
    )


def process_training_queue(
    warehouse: Warehouse,
    now: datetime,
    tokenizer: Tokenizer | None = None,
    queue: DataFrame | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Write the sequences for pending fine-tuning runs, and return the runs' status changes.

    Each file is encoded once and stored once per distinct ``max_len``. The ``training_inputs`` table records
    each run's sequence location for the trainer, along with its data lineage. If no ``tokenizer`` is given, the
    warehouse's shared word vocabulary is used; it is fitted and saved the first time the queue has any data.
    A resolved ``queue`` can be passed together with its ``lines``; see ``load_training_sets``.
    """
    queue = resolve_training_runs(warehouse) if queue is None else queue
    runs, prompts = load_training_sets(warehouse, queue, lines)
    tokenizer = tokenizer or _get_shared_tokenizer(warehouse, prompts)
    runs_with_tokenizer = runs.withColumn("tokenizer_name", F.lit(SHARED_TOKENIZER))
    sequence_sets = runs_with_tokenizer.select(*_SEQUENCE_SET_KEY).distinct()
    encoded = skew_safe_join(
        with_token_ids(prompts, tokenizer), sequence_sets, ["dataset_path"], "inner"
    )
    output_dir = warehouse.new_folder("training_sets")
    write_fn = partial(
        store_sequences,
        encoded.withColumn("pad_id", F.lit(tokenizer.pad_id)),
        _EXAMPLE_KEY,
    )
    sequences = _write_sequences(warehouse.spark, write_fn, tokenizer, output_dir)
    return _mark_runs_prepared(
        warehouse, runs_with_tokenizer, sequences, output_dir, now
    )


def process_training_queue_by_model(
    warehouse: Warehouse,
    now: datetime,
    pretrained: Mapping[str, Tokenizer] | None = None,
) -> DataFrame:
    """Process the training queue with the tokenizer of each run's base model, and return the stored sequences.

    ``pretrained`` maps ``model_id`` to a tokenizer. Any other base model gets a word vocabulary fitted on the
    data of its completed runs. It is saved in ``vocabularies`` and never changes, regardless of what is queued.
    """
    pretrained = pretrained or {}
    name_expr = tokenizer_name(list(pretrained))
    runs, prompts = load_training_sets(
        warehouse,
        resolve_training_runs(warehouse).withColumn("tokenizer_name", name_expr),
    )
    sequence_sets = materialize(
        runs.where(F.isnull("error"))
        .groupBy(*_SEQUENCE_SET_KEY)
        .agg(F.count("*").alias("n_runs"))
    )
    join_keys = ["tokenizer_name", "dataset_path"]
    output_dir = warehouse.new_folder("training_sets")
    texts = skew_safe_join(
        prompts, sequence_sets.select(join_keys).distinct(), ["dataset_path"], "inner"
    )

    def join_sequence_sets(encoded: DataFrame, pad_id: int) -> DataFrame:
        return skew_safe_join(encoded, sequence_sets, join_keys, "inner").withColumn(
            "pad_id", F.lit(pad_id)
        )

    uses_word_vocab = ~F.col("tokenizer_name").isin(list(pretrained))
    vocabularies = _get_or_fit_vocabularies(
        warehouse, sequence_sets.where(uses_word_vocab), name_expr
    )
    encoded_dfs = [
        join_sequence_sets(
            with_vocabulary_ids(texts.where(uses_word_vocab), vocabularies),
            END_OF_TEXT_ID,
        )
    ]
    for model_id, tokenizer in pretrained.items():
        tokenizer.save(
            warehouse.spark,
            files.join(output_dir, "tokenizers", quote(model_id, safe="")),
        )
        model_texts = texts.where(F.col("tokenizer_name") == model_id)
        encoded_dfs.append(
            join_sequence_sets(with_token_ids(model_texts, tokenizer), tokenizer.pad_id)
        )
    sequences = store_sequences(
        reduce(DataFrame.unionByName, encoded_dfs),
        _EXAMPLE_KEY,
        files.join(output_dir, "sequences.parquet"),
    )
    _mark_runs_prepared(warehouse, runs, sequences, output_dir, now)
    return sequences


def train_next_token_model(
    records: DataFrame,
    output_dir: str,
    max_len: int = MAX_SEQUENCE_LENGTH,
    discount: float = bigram.DISCOUNT,
) -> DataFrame:
    """Fit a bigram model on all prompts, save it to a new directory, and return its loss per source.

    The losses are computed with the reloaded model, and are saved alongside it with the training settings.
    """
    spark = records.sparkSession
    start_time = time.monotonic()
    bigram_counts = materialize(
        bigram.count_word_bigrams(format_sft_prompts(records), ["source_id"], max_len)
    )
    bigram.BigramModel.fit(bigram_counts, discount).save(output_dir)
    losses = bigram.BigramModel.load(spark, output_dir).training_losses(
        bigram_counts, ["source_id"]
    )
    stored_losses = materialize(losses, files.join(output_dir, "metrics.parquet"))
    settings = {
        "model": "bigram",
        "max_len": max_len,
        "discount": discount,
        "seconds": time.monotonic() - start_time,
    }
    files.create_json(spark, files.join(output_dir, "training.json"), settings)
    return stored_losses


def _write_sequences(
    spark: SparkSession,
    write_fn: Callable[[str], DataFrame],
    tokenizer: Tokenizer,
    output_dir: str,
) -> DataFrame:
    sequences, _ = run_concurrently(
        spark,
        lambda: write_fn(files.join(output_dir, "sequences.parquet")),
        lambda: tokenizer.save(spark, output_dir),
    )
    return sequences


def _get_shared_tokenizer(warehouse: Warehouse, prompts: DataFrame) -> WordTokenizer:
    spark = warehouse.spark
    path = warehouse.path("tokenizers", f"{SHARED_TOKENIZER}.json")
    if files.exists(spark, path):
        return WordTokenizer(files.read_json(spark, path))
    tokenizer = WordTokenizer.fit(prompts, "prompt")
    if tokenizer.vocabulary:
        files.create_json(spark, path, tokenizer.vocabulary)
    return tokenizer


def _get_or_fit_vocabularies(
    warehouse: Warehouse, sequence_sets: DataFrame, name_expr: Column
) -> DataFrame:
    """Fit and append any missing vocabularies that ``sequence_sets`` need, then return all stored vocabularies."""
    table = warehouse.table("vocabularies")
    missing_names = table.missing(
        sequence_sets.select("tokenizer_name").distinct(), ["tokenizer_name"]
    )
    if not missing_names.isEmpty():
        completed_runs = warehouse.read("model_runs").where(
            "status = 'completed' AND task_type = 'finetune'"
        )
        resolved_runs = resolve_training_runs(warehouse, completed_runs).withColumn(
            "tokenizer_name", name_expr
        )
        source_runs = skew_safe_join(
            resolved_runs, missing_names, ["tokenizer_name"], "left_semi"
        )
        table.append(
            fit_vocabularies(missing_names, *load_training_sets(warehouse, source_runs))
        )
    return table.read()


def _mark_runs_prepared(
    warehouse: Warehouse,
    runs: DataFrame,
    sequences: DataFrame,
    output_dir: str,
    now: datetime,
) -> DataFrame:
    """Upsert each run's input into ``training_inputs``, then dequeue the runs."""
    max_len = F.col("max_len")
    truncated_len = F.least("n_tokens", max_len)
    counts = sequences.groupBy(*_SEQUENCE_SET_KEY).agg(
        F.count("*").alias("n_examples"),
        F.count_if(F.col("n_tokens") > max_len).alias("n_truncated"),
        F.sum(truncated_len).alias("n_tokens"),
        F.sum(max_len - truncated_len).alias("n_padding"),
    )
    is_ready = F.isnull("error")
    outcomes = runs.withColumn(
        "next_status", F.when(is_ready, "training").otherwise("failed")
    )
    inputs = skew_safe_join(outcomes, counts, _SEQUENCE_SET_KEY).select(
        "run_id",
        "attempt",
        *DATASET_KEY,
        "error",
        "next_status",
        "tokenizer_name",
        "max_len",
        *SEQUENCE_COUNTS,
        F.when(is_ready, output_dir).alias("sequence_folder"),
    )
    table = warehouse.table("training_inputs")
    return record_outcomes(
        warehouse, outcomes, "training", now, lambda: table.upsert(inputs)
    )
