"""Readers that load landed text files into the line, sample and request tables.

A path can be a file, a directory or a glob; a missing path raises an error. A directory named ``*.jsonl``,
such as a Gold export, is treated as one logical file made of its part files. A ``*.parquet`` path is read as
an already parsed table.
"""

import json
import logging

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from assayhouse.functions import json_values
from assayhouse.functions.text import dataset_name, is_blank, null_if_empty
from assayhouse.operators.ordering import with_position
from assayhouse.schemas import INPUT_SCHEMAS
from assayhouse.session import configure_session

_LOG = logging.getLogger(__name__)
_SAMPLE_FIELDS = "struct<question: string, answer: string, contexts: array<string>, ground_truth: string>"


def is_parquet(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than text files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession,
    path: str,
    source_id: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Read JSON Lines files as a ``dataset_lines`` table, keeping blank and malformed lines."""
    if is_parquet(path):
        lines = _read_parquet(spark, "dataset_lines", path)
    else:
        lines = to_numbered_lines(scan_text(configure_session(spark).read, str(path)))
    return with_lineage(lines, source_id, batch_id)


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read physical lines with their source file and block. Only a line feed counts as a line separator."""
    return select_raw_lines(
        reader.text(paths, lineSep="\n", recursiveFileLookup=True), F.col("value")
    )


def select_raw_lines(scan_df: DataFrame, line_col: Column) -> DataFrame:
    """Select ``line_col`` as ``raw_line``, along with the file metadata that ``to_numbered_lines`` needs."""
    return scan_df.select(
        F.regexp_replace(_normalize_file_path(), r"(\.jsonl)/[^/]+\z", "$1").alias(
            "file_path"
        ),
        F.struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        line_col.alias("raw_line"),
    )


def to_numbered_lines(raw_lines: DataFrame) -> DataFrame:
    """Add line numbers, a ``source_id`` from the file name and a ``batch_id`` from the UTC landing time."""
    if "index" not in raw_lines.columns:
        raw_lines = with_scan_order(raw_lines)
    return _select_line_columns(
        with_position(raw_lines, ["file_path"], ["block", "index"], "line_no")
    )


def count_rows_per_parquet_file(scan_df: DataFrame) -> DataFrame:
    """Return the URI (``part``), ``file_path`` and ``n_rows`` of each non-empty file in a Parquet scan."""
    part_counts = scan_df.groupBy(F.col("_metadata.file_path").alias("part")).agg(
        F.count("*").alias("n_rows")
    )
    return part_counts.withColumn("file_path", _normalize_file_path("part"))


def number_parquet_lines(
    scan_df: DataFrame, part_counts: DataFrame, line_col: Column
) -> DataFrame:
    """Convert Parquet rows to lines, numbered consecutively across part files that share a ``file_path``.

    Parquet provides each row's index within its file, so only ``part_counts`` is sorted and the data rows
    are not shuffled.
    """
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_offsets = part_counts.withColumn(
        "first_line", F.zeroifnull(F.sum("n_rows").over(preceding_window)) + 1
    )
    rows = scan_df.select(
        F.col("_metadata.file_path").alias("part"),
        "_metadata.row_index",
        F.col("_metadata.file_modification_time").alias("landed_at"),
        line_col.alias("raw_line"),
    )
    joined_df = rows.join(F.broadcast(part_offsets), "part")
    return _select_line_columns(
        joined_df.withColumn("line_no", F.col("first_line") + F.col("row_index"))
    )


def with_scan_order(raw_lines: DataFrame) -> DataFrame:
    """Add an ``index`` column that records line order within each block. Call this before any shuffle."""
    return raw_lines.withColumn("index", F.monotonically_increasing_id())


def with_lineage(
    lines: DataFrame, source_id: str | None, batch_id: str | None
) -> DataFrame:
    """Override ``source_id`` and ``batch_id`` on all lines, skipping arguments that are ``None``."""
    overrides = {"source_id": source_id, "batch_id": batch_id}
    return lines.withColumns(
        {name: F.lit(value) for name, value in overrides.items() if value is not None}
    )


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read evaluation files as an ``eval_samples`` table, dropping malformed lines with a warning."""
    if is_parquet(path):
        return _read_parquet(spark, "eval_samples", path)
    lines = read_lines(spark, path)
    log_malformed_lines(find_malformed_lines(lines))
    return parse_samples(lines)


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse each line that is a JSON object into a sample.

    ``sample_id`` is a hash of the file path and line number; any ID in the record is ignored.
    """
    records = json_values.parse_objects(F.array("raw_line"))
    typed_records = F.transform(
        records, lambda record: F.try_variant_get(record, "$", _SAMPLE_FIELDS)
    )
    return lines.select(
        F.xxhash64("file_path", "line_no").alias("sample_id"),
        "file_path",
        F.inline(typed_records),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither blank nor a JSON object."""
    is_malformed = ~is_blank("raw_line") & json_values.parse_object("raw_line").isNull()
    return lines.where(is_malformed).select("file_path", "line_no", "raw_line")


def log_malformed_lines(malformed_lines: DataFrame) -> None:
    """Log a warning with the number of malformed lines and the location of the first, if there are any."""
    n_lines, first_location = malformed_lines.agg(
        F.count("*"), F.min(F.struct("file_path", "line_no"))
    ).first()
    if n_lines:
        _LOG.warning(
            "left out %d malformed evaluation line(s), the first at %s:%d",
            n_lines,
            *first_location
        )


def read_run_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read files with one JSON request per line as a ``run_requests`` table.

    ``received_at`` is offset by one microsecond per line, so that run IDs are assigned in line order.
    """
    if is_parquet(path):
        return _read_parquet(spark, "run_requests", path)
    lines = read_lines(spark, path).where(~is_blank("raw_line"))
    return lines.select(
        F.xxhash64("file_path", "line_no", "raw_line").alias("request_id"),
        F.timestamp_add("MICROSECOND", "line_no", "landed_at").alias("received_at"),
        F.lit("run").alias("request_kind"),
        F.col("raw_line").alias("body"),
    )


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    """Read YAML or JSON experiment files as a ``run_requests`` table."""
    if is_parquet(path):
        return read_run_requests(spark, path)
    documents = configure_session(spark).read.text(
        str(path), wholetext=True, recursiveFileLookup=True
    )
    is_json = F.col("_metadata.file_name").endswith(".json")
    json_from_yaml = F.pandas_udf(_yaml_to_json, "string")(
        F.when(~is_json, F.col("value"))
    )
    return documents.select(
        F.xxhash64(_normalize_file_path()).alias("request_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.lit("experiment").alias("request_kind"),
        F.coalesce(json_from_yaml, "value").alias("body"),
        _normalize_file_path().alias("file_path"),
    )


def read_tool_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read ``<run id>/<tool>[-<check>].json[l]`` files as tool reports, without assigning report IDs.

    An overwritten file counts as a new report. A zero-byte file is treated as not yet written, so a report
    with no findings must contain a blank line.
    """
    reader = (
        configure_session(spark)
        .read.format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    path_pattern = r"/([0-9]+)/([a-z]+)(?:-(\w+))?\.jsonl?\z"
    run_id, tool, check_name = (
        F.regexp_extract("path", path_pattern, group) for group in (1, 2, 3)
    )
    return (
        reader.load(str(reports_dir))
        .where(F.col("path").rlike(path_pattern))
        .select(
            run_id.cast("bigint").alias("run_id"),
            tool.alias("tool"),
            null_if_empty(check_name).alias("check_name"),
            F.lit("ok").alias("outcome"),
            F.col("modificationTime").alias("reported_at"),
            F.col("content").cast("string").alias("body"),
            F.lit("landed").alias("origin"),
            F.xxhash64("path", "modificationTime", "content").alias("origin_id"),
        )
    )


def _select_line_columns(numbered_lines: DataFrame) -> DataFrame:
    return numbered_lines.select(
        "file_path",
        "line_no",
        dataset_name("file_path").alias("source_id"),
        F.date_format("landed_at", "yyyyMMddHHmmss").alias("batch_id"),
        "landed_at",
        "raw_line",
    )


def _read_parquet(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return (
        configure_session(spark)
        .read.schema(INPUT_SCHEMAS[table_name])
        .parquet(str(path))
    )


def _yaml_to_json(documents: pd.Series) -> pd.Series:
    import yaml

    def convert(document: str) -> str | None:
        try:
            return json.dumps(yaml.safe_load(document), default=str, skipkeys=True)
        except (yaml.YAMLError, ValueError):
            return None

    return documents.map(convert, na_action="ignore")


def _normalize_file_path(column: str = "_metadata.file_path") -> Column:
    """URL-decode the scanned file's path and strip the ``file:`` scheme from local paths."""
    uri = F.replace(F.col(column), F.lit("+"), F.lit("%2B"))
    return F.regexp_replace(F.url_decode(uri), "^file:(//)?", "")
