"""Content-addressed web archive with deduplicated payloads and lossless record reconstruction.

    <path>/payloads   ``digest`` (SHA-256) and the compressed ``payload``
    <path>/headers    each record's raw ``head`` bytes and the ``digest`` of its payload, if any

The headers table is written last, so its presence marks a complete archive. Digests are verified
twice: writes check for hash collisions, and reads rehash each payload to detect corruption.
"""

from __future__ import annotations

import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    unhex,
    when,
)

from playmart.llm.tasks import eager_shuffle_cleanup, map_chunks, text_bytes
from playmart.llm.warc import (
    BLANK_LINE,
    build_record_headers,
    payload_digest,
    split_record,
)
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import spilled


def archive_pages(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, those with the largest id become response records and the rest become revisit records.
    Null ids sort first, and null URLs default to ``about:blank``. Duplicate rows produce identical
    records, including the record id. Other columns are ignored, and empty input produces an empty archive.
    """
    payloads_df = pages_df.select("page_id", "url", text_bytes("html").alias("payload"))
    _write_payloads(payloads_df, path)
    schema = "page_id long, url string, size long, payload_digest string, digest binary"
    with spilled(
        map_chunks(payloads_df, _compute_payload_metadata, schema, by="payload")
    ) as metadata_df:
        by_digest = metadata_df.where(col("size") >= min_revisit_bytes).groupBy(
            "digest"
        )
        owners_df = by_digest.agg(
            F.max("page_id").alias("owner"), count("*").alias("copies")
        ).where("copies > 1")
        is_revisit = isnotnull("owner") & ~col("page_id").eqNullSafe(col("owner"))
        header_col = build_record_headers(
            is_revisit, captured_at or datetime.now(UTC)
        ).alias("head")
        headers_df = lookup_join(metadata_df, owners_df, ["digest"]).select(
            header_col, when(~is_revisit, col("digest")).alias("digest")
        )
        headers_df.write.parquet(f"{path}/headers", compression="zstd")


def archive_records(records_df: DataFrame, path: str) -> None:
    """Write each WARC ``record`` unchanged to a new archive. Skips nulls and raises on malformed records."""

    def split_records(chunk: pa.RecordBatch) -> dict:
        _, headers, payloads = zip(*map(split_record, chunk["record"].to_pylist()))
        return {"head": headers, "payload": [payload or None for payload in payloads]}

    parts_df = map_chunks(
        records_df.select("record").dropna(),
        split_records,
        "head binary, payload binary",
        by="record",
    )
    _write_payloads(parts_df.where(isnotnull("payload")), path)
    headers_df = parts_df.select("head", unhex(sha2("payload", 256)).alias("digest"))
    headers_df.write.parquet(f"{path}/headers", compression="zstd")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every ``record`` in an archive. Fails if a payload is missing or does not match its digest."""
    headers_df, payloads_df = (
        spark.read.parquet(f"{path}/{table}") for table in ("headers", "payloads")
    )
    joined_df = lookup_join(
        headers_df.where(isnotnull("digest")), payloads_df, ["digest"]
    )
    header_only_df = headers_df.where(isnull("digest")).select(
        concat("head", lit(BLANK_LINE)).alias("record")
    )
    return map_chunks(joined_df, _rebuild_records, "record binary", by="payload").union(
        header_only_df
    )


def _write_payloads(payloads_df: DataFrame, path: str) -> None:
    """Write the distinct payloads, compressing and deduplicating them map-side before the shuffle."""
    compressed_df = map_chunks(
        payloads_df.select("payload"),
        _compress_payloads,
        "digest binary, payload binary",
        by="payload",
    )
    with eager_shuffle_cleanup(payloads_df.sparkSession):
        compressed_df.distinct().write.parquet(f"{path}/payloads", compression="none")
    stored_df = payloads_df.sparkSession.read.parquet(f"{path}/payloads")
    if collision := stored_df.groupBy("digest").count().where("count > 1").first():
        raise ValueError(f"Different payloads have the digest {collision.digest.hex()}")


def _compress_payloads(chunk: pa.RecordBatch) -> dict:
    payloads = chunk["payload"].to_pylist()
    compressor = zstandard.ZstdCompressor()
    return {
        "digest": [hashlib.sha256(payload).digest() for payload in payloads],
        "payload": [compressor.compress(payload) for payload in payloads],
    }


def _compute_payload_metadata(chunk: pa.RecordBatch) -> dict:
    payloads = chunk["payload"].to_pylist()
    return {
        "page_id": chunk["page_id"],
        "url": chunk["url"],
        "size": [len(payload) for payload in payloads],
        "payload_digest": [payload_digest(payload) for payload in payloads],
        "digest": [hashlib.sha256(payload).digest() for payload in payloads],
    }


def _rebuild_records(chunk: pa.RecordBatch) -> dict:
    records = []
    decompressor = zstandard.ZstdDecompressor()
    for header, digest, compressed in zip(
        *(chunk[name].to_pylist() for name in ("head", "digest", "payload"))
    ):
        if (
            compressed is None
            or hashlib.sha256(payload := decompressor.decompress(compressed)).digest()
            != digest
        ):
            raise ValueError(
                f"The payload with the digest {digest.hex()} is missing or damaged"
            )
        records.append(header + payload + BLANK_LINE)
    return {"record": records}
