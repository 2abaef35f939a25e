"""Tests that sequence packing preserves every token, minimizes padding and groups related documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.arrays import RaggedArray, lengths_to_offsets
from playmart.llm.bm25 import (
    B,
    K1,
    NEIGHBOUR_DTYPE,
    PLACE_BITS,
    Corpus,
    CorpusStatistics,
    InvertedIndex,
    Postings,
)
from playmart.llm.packing import PackingSettings, assemble_sequences, pack_documents
from playmart.llm.vocabulary import Vocabulary
from tests.llm.support import make_df, prose, tokenizer_path, with_clashing_columns


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def checked_sequence_lengths(pieces, window):
    """Assert that each sequence's pieces are contiguous and fit the window, and return token counts by sequence."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= window
    return sequence_lengths


def test_bm25_scores_match_formula():
    documents = [[1, 1, 2], [2, 3], [1, 3, 3, 3, 4], [5]]
    doc_freqs = np.bincount([term for document in documents for term in set(document)])
    shard = RaggedArray(
        np.concatenate(documents).astype("<u2"),
        lengths_to_offsets([len(document) for document in documents]),
    )

    def term_score(term, document):
        idf = math.log(1 + (4 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * document.count(term)
            * (K1 + 1)
            / (document.count(term) + K1 * (1 - B + B * len(document) / 2.75))
        )

    query = RaggedArray(np.array([1, 2], "<u2"), lengths_to_offsets([2]))
    ((scores,),) = InvertedIndex(
        Postings.of(shard, 6), CorpusStatistics(4, 11, doc_freqs)
    ).scores(query)
    assert scores == pytest.approx(
        [term_score(1, document) + term_score(2, document) for document in documents],
        rel=1e-5,
    )


@pytest.mark.parametrize("shard_tokens", [2_000, 1 << 22])
def test_every_token_is_packed_exactly_once(spark, vocabulary, ids_of, shard_tokens):
    texts = [
        None,
        "",
        prose("long", 6000),
        *(prose(n, n % 90) for n in range(120)),
        *[prose("copy", 30)] * 60,
    ]
    settings = PackingSettings(window=256, shard_tokens=shard_tokens)
    packed_df = pack_documents(
        with_clashing_columns(make_df(spark, list(enumerate(texts)))),
        vocabulary,
        settings,
    )
    pieces = packed_df.collect()
    reconstructed_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reconstructed_ids[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        assert piece.doc_tokens == len(ids_of(texts[piece.doc_id]))
        reconstructed_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reconstructed_ids == {
        doc_id: ids_of(text) for doc_id, text in enumerate(texts)
    }

    sequence_lengths = checked_sequence_lengths(pieces, 256)
    assert sum(length < 256 for length in sequence_lengths.values()) <= math.ceil(
        sequence_lengths.total() / shard_tokens
    )
    sequences = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: len(row.ids) // 4 for row in sequences} == sequence_lengths


def test_packs_documents_by_topic(spark, vocabulary):
    rng = np.random.default_rng(0)
    topics = [
        "cat dog horse sheep cow goat",
        "red green blue pink brown grey",
        "piano drum flute harp violin organ",
    ]
    rows = [
        (doc_id, " ".join(rng.choice(topics[doc_id % 3].split(), 15)))
        for doc_id in range(96)
    ]
    pieces = pack_documents(
        make_df(spark, rows), vocabulary, PackingSettings(window=128)
    ).collect()
    assert (
        len({(piece.sequence_id, piece.doc_id % 3) for piece in pieces})
        == len(checked_sequence_lengths(pieces, 128))
        == 12
    )


def reference_bm25(documents):
    """Return pairwise BM25 scores, where entry [i, j] scores document j against the distinct terms of document i."""
    term_freqs = np.array(
        [np.bincount(ids, minlength=max(map(max, documents)) + 1) for ids in documents]
    )
    term_freqs = term_freqs[:, term_freqs.any(axis=0)]
    doc_freqs = (term_freqs > 0).sum(axis=0)
    doc_lengths = term_freqs.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(documents) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (term_freqs > 0) @ (
        idf
        * term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * doc_lengths / doc_lengths.mean()))
    ).T


def test_sharded_search_matches_global_ranking(spark):
    rng = np.random.default_rng(0)
    documents = [
        (rng.zipf(1.2, rng.integers(1, 200)) % 3000).astype("<u2") for _ in range(400)
    ]
    documents_df = make_df(
        spark,
        [(doc_id, ids.tobytes()) for doc_id, ids in enumerate(documents)],
        "doc_id long, ids binary",
    )
    corpus = Corpus.index(
        documents_df, np.dtype("<u2"), 3000, tokens=12_000, shard_tokens=4000
    )
    doc_id_by_number = {
        row.bundle + offset: doc_id
        for row in corpus.bundles.collect()
        for offset, doc_id in enumerate(row.doc_ids)
    }
    eligible = rng.random(400) < 0.8
    scores = reference_bm25(documents)
    eligible_by_shard = defaultdict(list)
    for doc_number, doc_id in sorted(doc_id_by_number.items()):
        eligible_by_shard[doc_number >> PLACE_BITS].append(int(eligible[doc_id]))
    remaining_df = make_df(
        spark, list(eligible_by_shard.items()), "shard long, left array<int>"
    )
    seeds = np.array(
        [
            doc_number
            for doc_number, doc_id in doc_id_by_number.items()
            if doc_id % 2 == 0
        ]
    )
    with corpus.searching(seeds, remaining_df, eligible.sum(), depth=60) as rankings_df:
        rankings_by_seed = {
            doc_id_by_number[seed]: [
                doc_id_by_number[doc_number]
                for doc_number in np.frombuffer(neighbours, NEIGHBOUR_DTYPE)["number"]
            ]
            for seed, neighbours in rankings_df.collect()
        }
    assert sorted(rankings_by_seed) == list(range(0, 400, 2))
    for seed, ranking in rankings_by_seed.items():
        assert eligible[ranking].all() and 8 < len(set(ranking)) == len(ranking) <= 60
        assert scores[seed, ranking] == pytest.approx(
            np.sort(scores[seed, eligible])[::-1][: len(ranking)], rel=1e-5
        )


def test_seed_is_paired_with_best_unused_neighbour_across_shards(
    spark, vocabulary, ids_of
):
    rng = np.random.default_rng(0)
    words = "cat dog horse sheep cow goat red green blue pink brown grey piano drum flute harp violin organ".split()
    texts = [" ".join(["the", *rng.choice(words, 7)]) for _ in range(60)]
    settings = PackingSettings(window=18, shard_tokens=60)
    pieces = pack_documents(
        make_df(spark, list(enumerate(texts))), vocabulary, settings
    ).collect()
    packed_doc_ids = [
        piece.doc_id
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    ]
    scores = reference_bm25([ids_of(text) for text in texts])
    assert sorted(packed_doc_ids) == list(range(60))
    for i in range(0, 60, 2):
        seed, neighbour, *remaining = packed_doc_ids[i:]
        assert scores[seed, neighbour] == pytest.approx(
            scores[seed, [neighbour, *remaining]].max(), rel=1e-5
        )


def test_scoring_uses_all_terms_of_long_seed(spark, vocabulary, ids_of):
    rng = np.random.default_rng(0)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    words = sorted({tokenizer.decode([token_id]).strip() for token_id in range(5000)})
    words = [
        word
        for word in words
        if word.isascii() and word.isalpha() and len(ids_of(f"the {word}")) == 3
    ][:400]
    texts = [
        " ".join(["the", *rng.choice(words, 150, replace=False)]) for _ in range(40)
    ]
    pieces = pack_documents(
        make_df(spark, list(enumerate(texts))), vocabulary, PackingSettings(window=304)
    ).collect()
    packed_doc_ids = [
        piece.doc_id
        for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    ]
    scores = reference_bm25([ids_of(text) for text in texts])
    assert sorted(packed_doc_ids) == list(range(40))
    for i in range(0, 40, 2):
        seed, *unused = packed_doc_ids[i:]
        assert scores[seed, unused[0]] == pytest.approx(
            scores[seed, unused].max(), rel=1e-5
        )


def test_repeats_search_when_neighbours_are_already_packed(spark, vocabulary, ids_of):
    texts = [prose(n, 5 + n % 20) for n in range(24)]
    settings = PackingSettings(
        window=128, shard_tokens=400, block_seeds=6, block_neighbours=18
    )
    pieces = pack_documents(
        make_df(spark, list(enumerate(texts))), vocabulary, settings
    ).collect()
    packed_positions = sorted(
        (piece.doc_id, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert packed_positions == [
        (doc_id, offset)
        for doc_id, text in enumerate(texts)
        for offset in range(len(ids_of(text)))
    ]
    assert len(checked_sequence_lengths(pieces, 128)) == math.ceil(
        len(packed_positions) / 128
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, vocabulary):
    pieces = pack_documents(
        make_df(spark, [(None, "one two"), (4, "same"), (4, "same")]), vocabulary
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (None, 3): 1,
        (4, 2): 2,
    }
    assert pack_documents(make_df(spark, []), vocabulary).count() == 0


def test_packed_pieces_query_on_sample_data(spark, data_root, ids_of):
    data_dir = data_root / "sf0.001"
    token_ids = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    }
    pieces = queries.packed_pieces(spark, str(data_dir)).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    sequence_lengths = checked_sequence_lengths(pieces, 4096)
    total_tokens = sum(map(len, token_ids.values()))
    assert (sequence_lengths.total(), len(sequence_lengths)) == (
        total_tokens,
        math.ceil(total_tokens / 4096),
    )
