"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, octet_length, xxhash64

from playmart.llm.tasks import sanitize_utf8
from playmart.storage.scratch import spilled


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total bytes of untruncated text in a training sample."""

    documents: int = 20_000
    text_bytes: int = 128 << 20


@contextmanager
def labelled_sample(
    documents: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the examples (``key``, ``text``, ``label``) with the lowest id hashes, and their count.

    The sample is materialised for the duration of the ``with`` block.

    ``labels`` must have ``doc_id`` and ``label``. Labels other than 0 and 1, null ids and ids with
    conflicting labels are ignored. Documents are deduplicated by id, keeping the lexicographically
    greatest text. ``key`` is the hash of the id and is only used to sort and split the examples.
    """
    sampled_labels_df = (
        labels.where(isnotnull("doc_id") & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .select("doc_id", "label", xxhash64("doc_id").alias("key"))
        .orderBy("key")
        .limit(bound.documents)
    )
    labelled_df = documents.select("doc_id", sanitize_utf8().alias("text")).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    with spilled(
        labelled_df.groupBy("key", "label").agg(F.max("text").alias("text"))
    ) as examples_df:
        sizes = sorted(examples_df.select("key", octet_length("text")).collect())
        count = int(
            np.searchsorted(
                np.cumsum([size for _, size in sizes]), bound.text_bytes, "right"
            )
        )
        yield examples_df.where(
            col("key") <= sizes[count - 1].key if count else lit(False)
        ), count


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))
