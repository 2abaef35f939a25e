"""Corpus operators configured with production parameters, exposed as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from playmart.llm import (
    archive,
    collocations,
    matrices,
    maxscore,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    tokenization,
    toxicity,
    warc,
)
from playmart.llm.datasets import read_documents, read_table, get_tokenizer_path
from playmart.llm.vocabulary import Vocabulary
from playmart.storage.scratch import new_scratch_path

THRESHOLD = 0.7

# (modulus, remainder) per label: documents with crc32(doc_id) % modulus == remainder are held out of training.
_HOLDOUT_SPLITS = {"quality": (4, 2), "toxic": (3, 1)}


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as rows of 4096 token ids, with segment lengths and positions, and read them back."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path())
    (eos_token_id,) = tokenization.encode(
        pa.array(["<|endoftext|>"]), vocabulary
    ).values.tolist()
    packed_rows = matrices.pack_matrices(
        read_documents(spark, data_dir), vocabulary, eos_token_id
    )
    return matrices.write_matrices(packed_rows, new_scratch_path(spark))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % 100 == 0), k=10
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, rebuild their WARC records from the archive, and summarise each record."""
    archive_path = new_scratch_path(spark)
    archive.archive_pages(read_table(spark, data_dir, "pages"), archive_path)
    return warc.describe_records(archive.read_records(spark, archive_path))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the ``held_out`` labels."""
    scored = quality.score_quality(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return _to_predictions(scored, "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without the ``held_out`` labels."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _to_predictions(scored, "toxic")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path())
    return tokenization.encode_documents(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        (length("ids") / tokenization.ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes and return each document's removal counts and retained text digest."""
    return repeats.find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    return pack(read_documents(spark, data_dir)).drop("ids")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2000 most strongly associated bigrams and trigrams for each language."""
    return collocations.mine_collocations(read_documents(spark, data_dir))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all quantized embeddings for the top 5 inner products with each vector whose id is divisible by 50."""
    vectors = maxscore.quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return maxscore.search_top_k(
        maxscore.build_posting_index(vectors),
        vectors.where(col("vec_id") % 50 == 0),
        k=5,
    )


def pack(documents: DataFrame) -> DataFrame:
    pieces = packing.pack_documents(
        documents, Vocabulary.from_file(get_tokenizer_path())
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    return quality.fit_quality(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def _is_held_out(label_column: str) -> Column:
    modulus, remainder = _HOLDOUT_SPLITS[label_column]
    return (crc32(col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out(label_column))
        .select("doc_id", col(label_column).alias("label"))
    )


def _to_predictions(scored: DataFrame, label_column: str) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(label_column).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
