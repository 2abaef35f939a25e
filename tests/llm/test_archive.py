"""Test that archived records round-trip byte for byte and payloads are deduplicated. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from playmart.llm import queries
from playmart.llm.archive import archive_pages, archive_records, read_records
from playmart.llm.tasks import CHUNK_BYTES
from playmart.llm.warc import (
    describe_records,
    read_warc_files,
    split_record,
    stream_records,
    write_warc_files,
)
from tests.llm.support import make_df, prose, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
TRICKY_HTML = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def record(warc_type, block, content_type=b"application/http;msgtype=response"):
    header = (
        b"WARC/1.0\r\nwarc-type:  %b \r\nContent-Type: %b\r\nContent-Length: %d\r\n\r\n"
    )
    return header % (warc_type, content_type, len(block)) + block + b"\r\n\r\n"


def expected_records(rows, min_revisit_bytes=0):
    canonical_ids = {}
    for page_id, _, html in rows:
        if page_id is not None:
            canonical_ids[html or ""] = max(
                page_id, canonical_ids.get(html or "", page_id)
            )
    record_counts = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = canonical_ids.get(html or "")
        type_and_ref = (
            ("response", None)
            if canonical_id == page_id or len(payload) < min_revisit_bytes
            else ("revisit", canonical_id)
        )
        record_counts[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    return record_counts


@pytest.mark.parametrize("least", [0, 10])
def test_archives_pages_as_response_and_revisit_records(
    spark, many_tasks, tmp_path, least
):
    rows = [
        (1, "http://a", None),
        (2, None, ""),
        (3, "http://b\r\nPage-ID: 9", TRICKY_HTML),
        (None, "http://c", TRICKY_HTML),
    ]
    rows += [
        (4, "http://d", prose(0, 50_000)),
        (None, "http://e", "no id"),
        (5, "http://f", "twice"),
        (5, "http://f", "twice"),
    ]
    rows += [(n, f"http://hot/{n}", prose(1)) for n in range(10, 60)]
    archive_pages(
        with_clashing_columns(make_df(spark, rows, PAGES_SCHEMA)),
        str(tmp_path / "a"),
        min_revisit_bytes=least,
    )
    records_df = read_records(spark, str(tmp_path / "a"))
    assert Counter(
        describe_records(records_df).drop("url").collect()
    ) == expected_records(rows, least)
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 6

    headers = [split_record(bytes(row.record))[0] for row in records_df.collect()]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert all(
        header["warc-refers-to"] in response_ids
        for header in headers
        if header["warc-type"] == "revisit"
    )


def test_records_round_trip_through_warc_files_and_archive(spark, tmp_path):
    body = bytes(range(256)) + TRICKY_HTML.encode()
    original_records = [
        record(b"warcinfo", b"software: test\r\n", b"application/warc-fields"),
        *(
            record(b"response", b"HTTP/1.1 200 OK\r\nX-Try: %d\r\n\r\n" % n + body)
            for n in (1, 2, 2)
        ),
        record(b"request", b"GET / HTTP/1.1\r\n\r\n"),
        record(b"resource", b"", b"text/plain"),
    ]
    write_warc_files(
        make_df(
            spark, [(raw_record,) for raw_record in original_records], "record binary"
        ),
        str(tmp_path / "files"),
    )
    archive_records(
        read_warc_files(spark, str(tmp_path / "files")), str(tmp_path / "a")
    )
    assert sorted(
        bytes(row.record) for row in read_records(spark, str(tmp_path / "a")).collect()
    ) == sorted(original_records)
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 2


def test_stream_records_reads_file_in_chunks():
    raw_record = record(b"resource", b"x" * 10_000, b"text/plain")
    chunks = stream_records(file := io.BytesIO(raw_record * 2000))
    first_chunk = next(chunks)["record"]
    assert len(first_chunk) > 1 and file.tell() <= 2 * CHUNK_BYTES
    assert (
        first_chunk
        + [streamed_record for chunk in chunks for streamed_record in chunk["record"]]
        == [raw_record] * 2000
    )


def test_corrupt_payload_or_truncated_record_raises(spark, tmp_path):
    """Simulate corruption by replacing a payload and truncating a record."""
    archive_pages(
        make_df(spark, [(1, "http://a", "true")], PAGES_SCHEMA), str(tmp_path / "a")
    )
    spark.read.parquet(str(tmp_path / "a/headers")).write.parquet(
        str(tmp_path / "b/headers")
    )
    corrupt_df = spark.read.parquet(str(tmp_path / "a/payloads")).withColumn(
        "payload", lit(zstandard.compress(b"false"))
    )
    corrupt_df.write.parquet(str(tmp_path / "b/payloads"))
    with pytest.raises(PythonException, match="missing or damaged"):
        read_records(spark, str(tmp_path / "b")).collect()
    with pytest.raises(ValueError, match="whole WARC record"):
        split_record(record(b"resource", b"some bytes")[:-6])


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "a"))
    assert describe_records(read_records(spark, str(tmp_path / "a"))).collect() == []


def test_archived_pages_query_on_sample_data(spark, data_root):
    rows = (
        spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
        .select("page_id", "url", "html")
        .collect()
    )
    assert Counter(
        queries.archived_pages(spark, str(data_root / "sf0.01")).drop("url").collect()
    ) == expected_records(rows)
