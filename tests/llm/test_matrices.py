"""Tests that segment-tree best-fit packing matches a linear scan and that packed token matrices are lossless."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.matrices import best_fit_decreasing, pack_matrices
from playmart.llm.vocabulary import Vocabulary
from tests.llm.support import make_df, prose, tokenizer_path, with_clashing_columns

END_TOKEN_ID = 49407


def assert_lossless(rows, texts, width):
    """Assert that the packed rows reproduce every document's tokens, and return the padding ratio."""
    segments_by_doc = defaultdict(dict)
    for row in rows:
        ids, positions, num_tokens = (
            np.frombuffer(row.ids, "<u4"),
            np.frombuffer(row.positions, "<u2"),
            row.cu_seqlens[-1],
        )
        assert (
            len(ids) == len(positions) == width
            and (ids[num_tokens:] == END_TOKEN_ID).all()
            and not positions[num_tokens:].any()
        )
        for doc_id, doc_offset, start, end in zip(
            row.doc_ids,
            row.starts,
            row.cu_seqlens[:-1],
            row.cu_seqlens[1:],
            strict=True,
        ):
            assert (
                positions[start:end].tolist() == list(range(end - start))
                and doc_offset not in segments_by_doc[doc_id]
            )
            segments_by_doc[doc_id][doc_offset] = ids[start:end].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in texts:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_TOKEN_ID,
        ]
        assert segments_by_doc.pop(doc_id) == {
            doc_offset: ids[doc_offset : doc_offset + width]
            for doc_offset in range(0, len(ids), width)
        }
    assert not segments_by_doc and len({row.row_id for row in rows}) == len(rows)
    return 1 - sum(row.cu_seqlens[-1] for row in rows) / (width * len(rows))


@pytest.mark.parametrize("width", [1, 8, 100])
def test_best_fit_decreasing_matches_linear_scan(width):
    sizes, free_space = np.random.default_rng(width).integers(1, width + 1, 500), []
    rows, offsets = best_fit_decreasing(sizes, width)
    for segment in np.argsort(-sizes, kind="stable"):
        best_fit = min(
            (capacity for capacity in free_space if capacity >= sizes[segment]),
            default=width,
        )
        free_space += [width] * int(best_fit == width)
        assert free_space[rows[segment]] == best_fit == width - offsets[segment]
        free_space[rows[segment]] -= sizes[segment]


def test_packing_is_lossless_and_splits_only_oversized_documents(spark):
    texts = [
        (None, "no id"),
        *enumerate(
            [None, "", "a " * 127, "a " * 128, prose(0, 9000), *map(prose, range(60))]
        ),
    ]
    documents_df = with_clashing_columns(make_df(spark, texts))
    packed_df = pack_matrices(
        documents_df,
        Vocabulary.from_file(tokenizer_path()),
        END_TOKEN_ID,
        width=128,
        pool_tokens=3000,
    )
    assert_lossless(packed_df.collect(), texts, 128)


def test_padding_stays_low_regardless_of_input_partitioning(spark):
    texts = [(n, prose(n, 5 + n % 60)) for n in range(400)]
    vocabulary = Vocabulary.from_file(tokenizer_path())
    few_partitions_padding, many_partitions_padding = (
        assert_lossless(
            pack_matrices(
                make_df(spark, texts, partitions=n), vocabulary, END_TOKEN_ID, 512
            ).collect(),
            texts,
            512,
        )
        for n in (4, 211)
    )
    assert few_partitions_padding < 0.02 and many_partitions_padding < 0.02


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    vocabulary = Vocabulary.from_file(tokenizer_path())
    rows = pack_matrices(
        make_df(spark, [(4, "same"), (4, "same")]), vocabulary, END_TOKEN_ID
    ).collect()
    assert Counter(doc_id for row in rows for doc_id in row.doc_ids) == {4: 2}
    assert pack_matrices(make_df(spark, []), vocabulary, END_TOKEN_ID).collect() == []


def test_query_packs_sample_data_losslessly_with_low_padding(spark, data_root):
    texts = (
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        assert_lossless(
            queries.token_matrices(spark, str(data_root / "sf0.01")).collect(),
            texts,
            4096,
        )
        < 0.05
    )
