"""Predefined queries that each apply one operator to a full table in a data directory.

They report digests instead of texts, spans and tokens, so that two runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayhouse.llm.byte_bpe import Vocabulary, encode_texts
from assayhouse.llm.decontamination import mark_contamination
from assayhouse.llm.line_dedup import drop_recurring_lines
from assayhouse.llm.quality import QualityModel, score_quality, train_quality_model
from assayhouse.llm.secret_scan import BASE_RULES, SecretLedger
from assayhouse.llm.simhash import near_duplicate_groups
from assayhouse.llm.substring_dedup import remove_repeated_passages
from assayhouse.llm.top_k import quantise, top_k
from assayhouse.llm.warc import read_warc, resolve_revisits, write_warc
from assayhouse.session import configure_session, materialize, new_scratch_path
from assayhouse.sources.warehouse import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the 50,000-token vocabulary from a local directory, which defaults to ``TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"give the folder that holds {RANK_FILE}, or set TOKENIZER_DIR"
        )
    return Vocabulary.load(spark, f"file:{Path(vocab_dir, RANK_FILE).resolve()}")


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for evaluation. Null ids are never held out."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model for ``docs`` on the ``labels`` table, excluding the holdout set."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )


def token_digest_columns() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digests of the space-separated ``token_ids`` and the ``decoded`` text."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a digest of the remaining text."""
    deduped = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, boilerplate line count, and text with the boilerplate removed."""
    cleaned = drop_recurring_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", _size_as_long("dropped_lines").alias("n_dropped"), "text"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(docs, fit_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read them back; return each payload's size, digest and record metadata."""
    warc_dir = new_scratch_path(spark)
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize(
        read_warc(spark, warc_dir).withColumns(metrics).drop("payload")
    )
    return resolve_revisits(records, list(metrics)).select(
        "page_id", *metrics, "record_type", "refers_to"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = near_duplicate_groups(_read_texts(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan with a new ledger; return each document's counts per base rule, their span digest, and all spans."""
    findings = SecretLedger(spark, new_scratch_path(spark)).scan(
        _read_texts(spark, data_dir)
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(labels, ",")

    return findings.select(
        "doc_id",
        *(
            _size_as_long(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("weights")
    )
    return top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of words in benchmark 10-grams, and matched item summary."""
    marked = mark_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "n_words",
        _size_as_long("hit_words").alias("n_hit"),
        _size_as_long("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_texts(
        _read_texts(spark, data_dir),
        load_default_vocabulary(spark, tokenizer_dir),
        decode_again=True,
    )
    return encoded.select("doc_id", *token_digest_columns())


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _size_as_long(values: Column | str) -> Column:
    return F.size(values).cast("long")
