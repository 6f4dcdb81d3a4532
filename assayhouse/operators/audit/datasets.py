"""Training dataset audits: PII, integrity, file fingerprints, and the per-run data-poisoning score."""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from assayhouse.functions.logic import any_of, first_matching_label
from assayhouse.functions.numbers import clip_at_zero, safe_divide, total
from assayhouse.functions.pii import count_pii_in_texts
from assayhouse.functions.text import is_blank, empty_if_null
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.operators.lakehouse.landing import get_field_kind, with_text_columns
from assayhouse.schemas import TEXT_COLUMNS
from assayhouse.scoring import UNKNOWN_SCORE, is_enabled

# Weights of the PII and integrity scores in ``sec_data_poisoning``.
PII_WEIGHT, INTEGRITY_WEIGHT = 0.6, 0.4
DATA_AUDIT_COLUMNS = (
    "outcome",
    "dataset_path",
    "pii_score",
    "integrity_score",
    "sec_data_poisoning",
)
# The only per-line columns an audit needs, apart from ``file_path``.
LINE_COUNT_COLUMNS = ("is_line", "n_errors", "is_unreadable", "n_fields", "n_findings")
FINGERPRINT_DIGITS = 16
_REQUIRED_FIELDS = ("question", "answer")
_FINGERPRINT_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "n_lines": pa.int64(),
        "n_bytes": pa.int64(),
        "fingerprint": pa.string(),
    }
)


def pii_score(n_findings: Column, n_fields: Column) -> Column:
    """Return 1 for data without PII, decreasing linearly to 0 at two findings per field."""
    return clip_at_zero(1 - 0.5 * safe_divide(n_findings, n_fields, 0.0))


def with_line_counts(
    lines_df: DataFrame, is_audited: Column | bool = True
) -> DataFrame:
    """Add the text columns and ``LINE_COUNT_COLUMNS`` to each line. Unaudited lines are only parsed."""
    is_malformed = F.col("is_line") & F.isnull("record")
    has_invalid_type = any_of(
        ~get_field_kind(name).isin("string", "null") for name in TEXT_COLUMNS
    )
    n_missing = total(
        is_blank(empty_if_null(name)).cast("int") for name in _REQUIRED_FIELDS
    )
    counts = {
        "n_errors": F.when(is_malformed, 1)
        .when(F.col("is_line"), n_missing)
        .otherwise(0),
        "is_unreadable": is_malformed | has_invalid_type,
        "n_fields": total(
            (empty_if_null(name) != "").cast("int") for name in TEXT_COLUMNS
        ),
        "n_findings": count_pii_in_texts(*TEXT_COLUMNS),
    }
    return with_text_columns(lines_df).withColumns(
        {name: F.when(F.lit(is_audited), counts[name]) for name in counts}
    )


def audit_files(lines_df: DataFrame, expected_files_df: DataFrame) -> DataFrame:
    """Compute the PII and integrity scores of every file in either input, in a single pass over the lines.

    ``lines_df`` may be raw or already contain ``LINE_COUNT_COLUMNS``. Column pruning skips the computation of
    any column that the caller does not select.
    """
    stats_df = _aggregate_line_stats(lines_df).join(
        expected_files_df.select("file_path").distinct(), "file_path", "full"
    )
    is_found = F.isnotnull("n_lines")
    is_readable = ~F.col("unreadable")
    n_fields = F.when(is_readable, F.col("n_fields"))
    n_findings = F.when(is_readable, F.col("n_findings"))
    integrity_score = F.when(
        is_found, clip_at_zero(1 - safe_divide("n_errors", "n_lines", 0.0))
    ).otherwise(0.0)
    return stats_df.select(
        "file_path",
        first_matching_label({"missing": ~is_found, "ok": is_readable})
        .otherwise("unreadable")
        .alias("status"),
        n_fields.alias("n_fields"),
        n_findings.alias("n_findings"),
        F.when(is_readable, pii_score(n_findings, n_fields))
        .otherwise(UNKNOWN_SCORE)
        .alias("pii_score"),
        is_found.alias("file_found"),
        F.zeroifnull("n_lines").alias("n_lines"),
        F.zeroifnull("n_errors").alias("n_errors"),
        integrity_score.alias("integrity_score"),
    )


def with_audit_outcome(runs_df: DataFrame) -> DataFrame:
    """Add the audit ``outcome`` to runs with a resolved training set, nulling ``dataset_path`` if not audited."""
    outcome = first_matching_label(
        {
            "disabled": ~is_enabled("security_config.training_data_audit"),
            "audited": F.isnotnull("dataset_path"),
            "bad_ref": F.col("origin") == "snapshot",
        }
    )
    audited_path = F.when(F.col("outcome") == "audited", F.col("dataset_path"))
    return runs_df.withColumn("outcome", outcome.otherwise("no_dataset")).withColumn(
        "dataset_path", audited_path
    )


def with_data_audit(runs_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add the data-poisoning score to runs from ``with_audit_outcome``, given the lines of their training files."""
    paths_df = runs_df.select(F.col("dataset_path").alias("file_path")).dropna()
    file_scores_df = audit_files(lines_df, paths_df).select(
        F.col("file_path").alias("dataset_path"), "pii_score", "integrity_score"
    )
    score = (
        F.when(F.col("outcome") == "disabled", 1.0)
        .when(F.col("outcome") == "no_dataset", UNKNOWN_SCORE)
        .otherwise(
            PII_WEIGHT * F.col("pii_score")
            + INTEGRITY_WEIGHT * F.col("integrity_score")
        )
    )
    return skew_safe_join(runs_df, file_scores_df, ["dataset_path"]).withColumn(
        "sec_data_poisoning", score
    )


def compute_file_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Compute the truncated SHA-256 digest of each file, matching the prefix of its ``sha256sum`` output.

    A single shuffle partitions the lines by file before sorting. SHA-256 cannot be parallelised, so each file's
    lines are streamed in order through one task, using constant memory regardless of file size.
    """
    sorted_df = lines_df.repartition("file_path").sortWithinPartitions(
        "file_path", "line_no"
    )
    content_df = sorted_df.select(
        "file_path", F.concat("raw_line", F.lit("\n")).cast("binary").alias("content")
    )
    return content_df.mapInArrow(
        _hash_sorted_lines, from_arrow_schema(_FINGERPRINT_SCHEMA)
    )


def _aggregate_line_stats(lines_df: DataFrame) -> DataFrame:
    line_counts_df = (
        lines_df
        if set(LINE_COUNT_COLUMNS) <= set(lines_df.columns)
        else with_line_counts(lines_df)
    )
    return line_counts_df.groupBy("file_path").agg(
        F.count_if("is_line").alias("n_lines"),
        F.sum("n_errors").alias("n_errors"),
        (F.count_if("is_unreadable") > 0).alias("unreadable"),
        F.sum("n_fields").alias("n_fields"),
        F.sum("n_findings").alias("n_findings"),
    )


def _hash_sorted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(map(_iter_file_chunks, batches))
    rows = (
        _hash_file(path, file_chunks)
        for path, file_chunks in groupby(chunks, itemgetter(0))
    )
    while output_rows := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(output_rows, _FINGERPRINT_SCHEMA)


def _iter_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, int, bytes]]:
    """Iterate over the path, line count and concatenated bytes of each file in a batch."""
    paths = pc.run_end_encode(batch["file_path"])
    lines = pa.ListArray.from_arrays([0, *paths.run_ends.to_pylist()], batch["content"])
    return zip(
        *(
            column.to_pylist()
            for column in (
                paths.values,
                lines.value_lengths(),
                pc.binary_join(lines, b""),
            )
        )
    )


def _hash_file(path: str, chunks: Iterator[tuple[str, int, bytes]]) -> dict:
    digest, n_lines, n_bytes = hashlib.sha256(), 0, 0
    for _, line_count, content in chunks:
        digest.update(content)
        n_lines += line_count
        n_bytes += len(content)
    fingerprint = digest.hexdigest()[:FINGERPRINT_DIGITS]
    return {
        "file_path": path,
        "n_lines": n_lines,
        "n_bytes": n_bytes,
        "fingerprint": fingerprint,
    }
