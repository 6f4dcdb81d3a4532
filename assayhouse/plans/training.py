"""Queries that prepare training data and report training metrics."""

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.jobs import training as jobs
from assayhouse.operators.training import prompts, trainer_stats
from assayhouse.operators.training.tokens import UNKNOWN_ID, SubwordTokenizer
from assayhouse.plans import AS_OF
from assayhouse.session import new_scratch_path
from assayhouse.sources import files
from assayhouse.sources.warehouse import Warehouse, read_table


def format_sft_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each Bronze record as a supervised fine-tuning (SFT) prompt."""
    return prompts.format_sft_prompts(read_table(spark, data_dir, "bronze_qa"))


def tokenize_sft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a word vocabulary on all prompts and encode each as 512 token IDs, an attention mask and labels."""
    return jobs.tokenize_records(
        read_table(spark, data_dir, "bronze_qa"), new_scratch_path(spark)
    )


def tokenize_sft_subword(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize prompts with a pretrained tokenizer, by default the byte-level BPE in ``TOKENIZER_DIR``."""
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give a tokenizer.json as tokenizer_file, or set TOKENIZER_DIR"
        )
    path = tokenizer_file or files.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    records = read_table(spark, data_dir, "bronze_qa")
    return jobs.tokenize_records(
        records, new_scratch_path(spark), SubwordTokenizer.from_file(spark, path)
    )


def training_data_job(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Process pending fine-tuning runs and return each run's sequence counts, or its error if it failed."""
    warehouse = Warehouse.scratch(spark, data_dir)
    jobs.process_training_queue(warehouse, now)
    inputs = warehouse.read("training_inputs")
    return inputs.select(
        "run_id",
        "dataset_path",
        "error",
        "next_status",
        "max_len",
        *jobs.SEQUENCE_COUNTS
    )


def tokenize_by_model(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Tokenize the training queue's datasets using the saved vocabulary of each run's base model."""
    sequences = jobs.process_training_queue_by_model(
        Warehouse.scratch(spark, data_dir), now
    )
    n_unknown = F.size(
        F.filter("input_ids", lambda token_id: token_id == UNKNOWN_ID)
    ).alias("n_unknown")
    return sequences.select(
        "tokenizer_name",
        "dataset_path",
        "max_len",
        "line_no",
        "n_runs",
        "input_ids",
        n_unknown,
    )


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's loss, perplexity and throughput from the raw trainer statistics."""
    return trainer_stats.training_metrics(read_table(spark, data_dir, "run_events"))


def finetune_next_token_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-token model on all prompts and return its loss and perplexity per source."""
    return jobs.train_next_token_model(
        read_table(spark, data_dir, "bronze_qa"), new_scratch_path(spark)
    )
