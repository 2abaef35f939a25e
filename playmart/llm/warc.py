"""Build and parse WARC 1.1 records, and read and write WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    substring,
    when,
)

from playmart.llm.tasks import CHUNK_BYTES, map_chunks, map_partitions
from playmart.sources.trees import Stores, Tree
from playmart.storage.scratch import spill

# Terminates both headers and records.
BLANK_LINE = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_HEADER_FIELD_PATTERN = re.compile(rb"^([^:\s]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)
_DESCRIPTION_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record_headers(is_revisit: Column, captured_at: datetime) -> Column:
    """Build a binary column with the WARC and HTTP headers that precede a page's payload.

    Reads the columns ``page_id``, ``url``, ``size``, ``payload_digest``, ``digest`` and, for
    revisits, ``owner`` (the page whose record stores the payload). Null-valued fields are omitted.
    """

    def format_field(
        name: str, value: Column | str, condition: Column | None = None
    ) -> Column:
        line = concat(lit(f"{name}: "), lit(value).cast("string"), lit("\r\n"))
        return line if condition is None else when(condition, line)

    def build_record_id(id_column: str) -> Column:
        hex_digest = md5(concat_ws(":", col(id_column).cast("string"), F.hex("digest")))
        return regexp_replace(
            hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        )

    url = coalesce("url", lit("about:blank"))
    for char in "\r\n\t ":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    http_header = concat(
        lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        format_field("Content-Length", col("size")),
        lit("\r\n"),
    )
    return concat_ws(
        "",
        lit("WARC/1.1\r\n"),
        format_field("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_field("WARC-Record-ID", build_record_id("page_id")),
        format_field("WARC-Date", f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        format_field("WARC-Target-URI", url),
        format_field("WARC-Payload-Digest", concat(lit("sha1:"), "payload_digest")),
        format_field("WARC-Profile", _REVISIT_PROFILE, is_revisit),
        format_field("WARC-Refers-To", build_record_id("owner"), is_revisit),
        format_field("Page-ID", col("page_id")),
        format_field("Refers-To-Page-ID", col("owner"), is_revisit),
        format_field("Content-Type", "application/http; msgtype=response"),
        format_field(
            "Content-Length",
            octet_length(http_header) + when(is_revisit, 0).otherwise(col("size")),
        ),
        lit("\r\n"),
        http_header,
    ).cast("binary")


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    return {
        name.decode("latin-1").lower(): value.decode("utf-8", "replace")
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    }


def split_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Split a record into its WARC fields, raw header bytes and payload.

    Raises ``ValueError`` if the record is truncated or has trailing data.
    """
    header, _, rest = record.partition(BLANK_LINE)
    fields = parse_header_fields(header)
    if (
        not header.startswith(b"WARC/")
        or rest[int(fields.get("content-length", len(rest))) :] != BLANK_LINE
    ):
        raise ValueError(f"Not one whole WARC record: {record[:80]!r}")
    block = rest[: -len(BLANK_LINE)]
    payload = (
        block.partition(BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
    return fields, record[: len(record) - len(payload) - len(BLANK_LINE)], payload


def describe_records(records_df: DataFrame) -> DataFrame:
    """Extract page metadata from each ``record``, including the size and digest of the full payload.

    Size and digest are computed from the payload, except for revisit records, where they come from the headers.
    """

    def describe_record(record: bytes) -> tuple:
        fields, headers, payload = split_record(record)
        size = len(payload)
        digest = payload_digest(payload)
        if fields.get("warc-type") == "revisit":
            size = parse_header_fields(headers.partition(BLANK_LINE)[2]).get(
                "content-length"
            )
            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        numeric_fields = fields.get("page-id"), size, fields.get("refers-to-page-id")
        page_id, size, refers_to = (
            None if value is None else int(value) for value in numeric_fields
        )
        return (
            page_id,
            size,
            digest,
            fields.get("warc-type"),
            refers_to,
            fields.get("warc-target-uri"),
        )

    def describe_chunk(chunk: pa.RecordBatch) -> dict:
        column_names = [column.split()[0] for column in _DESCRIPTION_SCHEMA.split(",")]
        return dict(
            zip(column_names, zip(*map(describe_record, chunk["record"].to_pylist())))
        )

    return map_chunks(
        records_df.select("record").where(isnotnull("record")),
        describe_chunk,
        _DESCRIPTION_SCHEMA,
        by="record",
    )


def write_warc_files(records_df: DataFrame, output_dir: str) -> None:
    """Write the ``record`` column to a new directory, as one gzipped WARC file per partition."""
    unterminated = substring("record", 1, length("record") - len(BLANK_LINE)).cast(
        "string"
    )
    records_df.select(unterminated).write.text(
        output_dir, compression="gzip", lineSep=BLANK_LINE.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read plain or gzipped WARC files into a ``record`` column. Empty files produce no rows.

    Files are listed and streamed on the executors, so they can be of any size. If Arrow cannot
    access the filesystem, each task instead loads one raw file into memory at a time.
    """
    if not (tree := Tree(spark, path)).is_reachable():
        contents_df = spark.read.load(
            path, "binaryFile", recursiveFileLookup=True
        ).select("content")
        return map_partitions(contents_df, _read_contents, "record binary")
    with tree.walked() as (files_df, num_files):
        return map_partitions(
            spill(files_df).repartition(max(num_files, 1), "file_path"),
            _read_files,
            "record binary",
        )


def stream_records(file: io.RawIOBase | io.BytesIO | pa.NativeFile) -> Iterator[dict]:
    """Yield ``record`` values from an open WARC file in size-limited chunks. Oversized records are never split."""
    stream = io.BufferedReader(file, CHUNK_BYTES)
    stream = (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(b"\x1f\x8b")
        else stream
    )
    records, size = [], 0
    while header := _read_header(stream):
        records.append(
            header
            + stream.read(
                int(parse_header_fields(header)["content-length"]) + len(BLANK_LINE)
            )
        )
        size += len(records[-1])
        if size >= CHUNK_BYTES:
            yield {"record": records}
            records, size = [], 0
    yield {"record": records}


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    stores = Stores()
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        filesystem, path = stores.resolve(uri)
        with filesystem.open_input_file(path) as file:
            yield from stream_records(file)


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for content in (value.as_py() for batch in batches for value in batch["content"]):
        yield from stream_records(io.BytesIO(content))


def _read_header(stream: io.BufferedIOBase) -> bytes:
    lines = []
    while (line := stream.readline()) not in (b"", b"\r\n"):
        lines.append(line)
    return b"".join(lines) + line
