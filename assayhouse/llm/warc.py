"""Read and write ``.warc.gz`` archives on any file system that Spark supports."""

import gzip
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from assayhouse.llm.warc_records import (
    BLANK_LINE,
    CorruptRecordError,
    encode_record,
    read_records,
)
from assayhouse.operators.keyed import skew_safe_join
from assayhouse.session import configure_session, materialize
from assayhouse.sources import files
from assayhouse.sources.model_store import open_content

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + BLANK_LINE
)
_MEGABYTE = 1024 * 1024
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {"payload": pa.binary(), "error": pa.string()}
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_megabytes: int = 16,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response and the rest as revisits of it. Rows tied for that ID are all responses, and null IDs
    sort last. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and other columns are
    ignored. Record IDs are derived from the page ID, URL and payload, so task retries write identical bytes
    and duplicate rows share a record ID.
    """
    spark = configure_session(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    originals = materialize(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .select("digest", "original")
    )
    is_revisit = ~F.equal_null("page_id", "original.page_id")
    records = skew_safe_join(captures, originals, ["digest"]).withColumn(
        "original", F.when(is_revisit, F.col("original"))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    blocks = records.mapInArrow(partial(_encode_gzip_blocks, date), "block binary")

    # Spark has no binary sink, but its text sink writes bytes verbatim and commits each task atomically.
    # It appends a line separator to every row, which restores the trailing zero byte stripped from each block.
    writer = blocks.select(F.col("block").cast("string")).write.option(
        "maxRecordsPerFile", archive_megabytes
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    files.rename_text_parts(spark, output_dir, ".warc.gz")


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, stream: bool = False
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path``. Each file is read sequentially by a single task.

    Returns one row per record: ``archive``, ``offset``, ``record_id``, ``record_type``, ``page_id`` (null for
    third-party archives), ``url``, ``captured_at``, ``refers_to_record``, ``payload`` and ``error``. A corrupt
    record fails the read if ``strict`` is set, and otherwise produces a row with ``error`` populated.

    By default Spark loads each file fully into memory. For larger archives, set ``stream`` to read them
    incrementally through pyarrow, which must support the file system.
    """
    reader = configure_session(spark).read.format("binaryFile")
    archives = reader.options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).load(path)
    sources = archives.select("path") if stream else archives.select("path", "content")
    records = sources.mapInArrow(
        partial(_read_record_batches, strict), from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "captured_at": F.try_to_timestamp("captured_at"),
        }
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references, and add that page's ID as ``refers_to``.

    These values are null if the response is missing from ``records``. All other records pass through without
    a shuffle. ``records`` is scanned several times, so persist it first.
    """
    is_revisit = F.equal_null("record_type", F.lit("revisit"))
    join_key = "refers_to_record"
    revisits = records.where(is_revisit)
    responses = records.where(F.col("record_type") == "response")
    originals = (
        responses.select(
            F.col("record_id").alias(join_key),
            F.struct("page_id", *columns).alias("_original"),
        )
        .join(revisits.select(join_key).distinct(), join_key, "left_semi")
        .groupBy(join_key)
        .agg(F.min("_original").alias("_original"))
    )
    resolved = skew_safe_join(revisits, originals, [join_key]).withColumns(
        {name: F.col("_original")[name] for name in columns}
        | {"refers_to": F.col("_original.page_id")}
    )
    return resolved.drop("_original").unionByName(
        records.where(~is_revisit), allowMissingColumns=True
    )


def _encode_gzip_blocks(
    date: str, pages: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield roughly 1 MB blocks of concatenated gzip members, each block with its trailing zero byte stripped."""
    block = bytearray()
    for batch in pages:
        for page in batch.to_pylist():
            block += _encode_page_record(date, **page)
            if len(block) >= _MEGABYTE:
                yield _block_to_batch(block)
                block = bytearray()
    if block:
        yield _block_to_batch(block)


def _block_to_batch(block: bytearray) -> pa.RecordBatch:
    # A gzip member ends with the high byte of its uncompressed size. If that is non-zero, pad with an empty member.
    padding = gzip.compress(b"", mtime=0) if block[-1] else b""
    return pa.record_batch({"block": [bytes(block + padding)[:-1]]})


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(
        headers, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    )


def _record_id(digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest} {page_id} {url}').urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters in a URL to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read_record_batches(
    strict: bool, archives: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for path, archive in _iter_archive_streams(archives):
        for record in read_records(archive):
            if strict and record.error:
                raise CorruptRecordError(
                    f"{path} at byte {record.offset}: {record.error}"
                )
            row = {
                "archive": path,
                "offset": record.offset,
                "payload": record.payload,
                "error": record.error,
            }
            rows.append(
                row
                | {
                    column: record.headers.get(name)
                    for column, name in _HEADER_COLUMNS.items()
                }
            )
            batch_bytes += len(record.payload or b"") + 1024
            if batch_bytes >= 4 * _MEGABYTE:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_archive_streams(
    archives: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, BinaryIO]]:
    for batch in archives:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            uri = re.sub("^s3a:", "s3:", path.removeprefix("file:"))
            content = (
                batch["content"][row_index].as_py()
                if "content" in batch.schema.names
                else uri
            )
            with open_content(content) as archive:
                yield path, archive
