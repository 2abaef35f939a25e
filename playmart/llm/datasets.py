"""Readers for the Parquet datasets used by the corpus queries, all stored in one directory.

documents   ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
labels      ``quality`` and ``toxic`` flags (0 or 1) for a subset of ``doc_id`` values
embeddings  an ``embedding`` for each ``vec_id``
pages       the ``url`` and ``html`` of each ``page_id``
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.sizing import repartition_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the queries' vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
