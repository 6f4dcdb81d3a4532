"""Tests for writing and reading WARC files. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from assayhouse.llm import queries
from assayhouse.llm.warc import read_warc, resolve_revisits, write_warc
from assayhouse.llm.warc_records import encode_record, read_records
from assayhouse.session import create_literal_df
from tests.llm.brute_force import sha256
from tests.llm.support import with_conflicting_columns
from tests.support import NOW, assert_same_rows, values

BLOCKS = [
    b"first",
    random.Random(1).randbytes(100_000),
    b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08",
    b"",
]
GZIP_MEMBERS = [encode_record({"WARC-Type": "resource"}, block) for block in BLOCKS]


def pages(spark, rows: list[tuple]):
    return create_literal_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        record.error or record.payload for record in read_records(io.BytesIO(archive))
    ]


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_records_are_length_delimited_and_readable_by_offset():
    archive = b"".join(GZIP_MEMBERS)
    assert read_payloads_or_errors(archive) == BLOCKS
    assert [
        read_payloads_or_errors(archive[record.offset :])[0]
        for record in read_records(io.BytesIO(archive))
    ] == BLOCKS
    assert read_payloads_or_errors(gzip.compress(gzip.decompress(archive))) == BLOCKS
    assert read_payloads_or_errors(b"") == []


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (
            replace_in_gzip_member(GZIP_MEMBERS[0], b"first", b"forst"),
            "warc-block-digest does not match",
        ),
        (
            replace_in_gzip_member(GZIP_MEMBERS[0], b"Length: 5", b"Length: 4"),
            "does not end where",
        ),
        (
            replace_in_gzip_member(
                GZIP_MEMBERS[0], b"Length: 5", b"Length: 99999999999999"
            ),
            "does not end where",
        ),
        (
            replace_in_gzip_member(GZIP_MEMBERS[0], b"Length: 5", b"Length: -5"),
            "no valid Content-Length",
        ),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "warc-payload-digest does not match",
        ),
        (GZIP_MEMBERS[0][:-8] + bytes(8), "incorrect data check"),
        (GZIP_MEMBERS[1][:50_000], "ends inside"),
        (gzip.compress(b"HTTP/1.1 200\r\n"), "no WARC version"),
        (b"not gzip at all", "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_without_affecting_other_records(damaged, error):
    before, reported_error, after = read_payloads_or_errors(
        GZIP_MEMBERS[2] + damaged + GZIP_MEMBERS[0]
    )
    assert (before, after) == (BLOCKS[2], BLOCKS[0])
    assert error in reported_error


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"<p>").digest())
    header = b"WARC/1.0\r\ncontent-type: application/http;\r\n msgtype=response\r\nCONTENT-LENGTH:19\r\n"
    header += b"WARC-Payload-Digest: sha1:%b\r\n\r\n" % digest
    assert read_payloads_or_errors(
        gzip.compress(header + b"HTTP/1.0 200\r\n\r\n<p>\r\n\r\n")
    ) == [b"<p>"]


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(
    spark, tmp_path, as_on_a_cluster
):
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    rows = [
        (7, "u", html_100_bytes),
        (3, "b", html_100_bytes),
        (3, "a", html_100_bytes),
        (None, "u", html_100_bytes),
        (7, "u", html_100_bytes),
    ]
    rows += [
        (1, None, html_99_bytes),
        (2, "u", html_99_bytes),
        (4, "u", None),
        (5, "u", ""),
        *[(None, "n", "y" * 200)] * 2,
    ]
    with_conflicting_columns(pages(spark, rows), "digest", "payload").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = [
        (page_id, len((html or "").encode()), sha256(html or ""))
        + (
            ("revisit", 3)
            if html == html_100_bytes and page_id != 3
            else ("response", None)
        )
        for page_id, _, html in rows
    ]
    assert_same_rows(values(queries.warc_round_trip(spark, str(tmp_path))), expected)


@pytest.mark.parametrize("stream", [False, True])
def test_archives_are_standard_gzip_and_round_trip(spark, tmp_path, stream):
    rng = random.Random(2)
    output_dir = tmp_path / "crawl é 100%"
    htmls = [
        "\0\r\n\r\n" * 40,
        "\0\r\n\r\n" * 40,
        *(rng.randbytes(700_000).hex() for _ in range(4)),
        "z" * 17_000_000,
    ]
    rows = [
        (page_id, "http://example.org/a b\r\nWARC-Type: x", html)
        for page_id, html in enumerate(htmls)
    ]
    write_warc(
        pages(spark, rows).coalesce(1), str(output_dir), NOW, archive_megabytes=1
    )

    archives = list(output_dir.glob("*.warc.gz"))
    decompressed = b"".join(gzip.decompress(path.read_bytes()) for path in archives)
    assert len(archives) > 1
    assert (
        decompressed.count(b"WARC/1.1\r\n"),
        decompressed.count(htmls[0].encode()),
    ) == (len(rows), 1)
    records_df = resolve_revisits(read_warc(spark, str(output_dir), stream=stream))
    assert values(records_df, "page_id", "url", "captured_at", "payload") == [
        (page_id, "http://example.org/a%20b%0D%0AWARC-Type:%20x", NOW, html.encode())
        for page_id, _, html in rows
    ]


def test_resolve_revisits_keeps_unmatched_revisits_and_other_records(
    spark, as_on_a_cluster
):
    schema = "page_id long, record_id string, record_type string, refers_to_record string, payload binary"
    rows = [
        *[(1, "a", "response", None, b"one")] * 2,
        (2, None, "response", None, b"two"),
    ]
    rows += [
        (3, "c", "revisit", "a", b""),
        (4, "d", "revisit", "gone", b""),
        (5, "e", "revisit", None, b""),
    ]
    rows += [(6, "f", "metadata", "a", b"about"), (7, None, None, None, None)]
    assert values(
        resolve_revisits(create_literal_df(spark, rows, schema)),
        "page_id",
        "payload",
        "refers_to",
    ) == [
        *[(1, b"one", None)] * 2,
        (2, b"two", None),
        (3, b"one", 1),
        (4, None, None),
        (5, None, None),
        (6, b"about", None),
        (7, None, None),
    ]


def test_corruption_raises_in_strict_mode_and_is_reported_in_lenient_mode(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:500])
    with pytest.raises(
        PythonException, match=f"cut.warc.gz at byte {len(GZIP_MEMBERS[0])}"
    ):
        read_warc(spark, str(tmp_path)).collect()
    assert values(read_warc(spark, str(tmp_path), strict=False), "error") == [
        None,
        "the archive ends inside a gzip member",
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(pages(spark, []), f"{tmp_path}/out")
    assert read_warc(spark, f"{tmp_path}/out").count() == 0
