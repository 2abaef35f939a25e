"""Tests that the transducer and decoder match the Hugging Face tokenizers library."""

import functools
import hashlib
import json
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import queries
from playmart.llm.arrays import RaggedArray
from playmart.llm.tokenization import (
    StreamDecoder,
    StreamEncoder,
    decode,
    decode_documents,
    encode,
    encode_documents,
)
from playmart.llm.transducer import Transducer
from playmart.llm.vocabulary import Vocabulary
from tests.llm.support import make_df, prose, tokenizer_path, with_clashing_columns

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    "",
    " \n\t ",
    "It's 2024, isn't it?! They'LL pay $1,000.50 ''s",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "İstanbul ΟΔΟΣ Straße é J̌ 가 ǅ ﬁ ²½",
    "漢字かな交じり文。 \U0001f469‍\U0001f467 \x00\x1c\x7f",
    "a  b  \n c　  d\u0085 e  ",
    "a" * 3001 + " " + "!" * 2000 + " " + "ab" * 900,
    "".join(random.Random(0).choices("etaoinshré", k=4000)),
    "7" * 500 + "\n" * 500 + "x",
]
FRAGMENTS = st.sampled_from(
    [*"abet 'sÉ.!7\ń 漢<", "<|endoftext|>", "the", "ing", "  "]
)


@functools.cache
def both(name):
    return Vocabulary.from_file(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference(name, texts):
    vocabulary, tokenizer = both(name)
    token_ids = encode(pa.array(texts, pa.string()), vocabulary)
    expected = [reference_token_ids(tokenizer, text) for text in texts]
    assert token_ids.as_lists().to_pylist() == expected
    assert decode(token_ids, vocabulary).to_pylist() == [
        tokenizer.decode(row, skip_special_tokens=False) for row in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_cases_match_reference_batched_and_individually(name):
    assert_matches_reference(name, [*EDGE_CASE_TEXTS, prose(1, 3000)])
    for text in EDGE_CASE_TEXTS:
        assert_matches_reference(name, [text])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_low_code_points_between_letters_match_reference(name):
    assert_matches_reference(
        name, [f"A{chr(code_point)}b {chr(code_point)}" for code_point in range(0x3100)]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=60)
@given(st.lists(st.one_of(st.text(), st.lists(FRAGMENTS).map("".join)), max_size=5))
def test_arbitrary_texts_match_reference(name, texts):
    assert_matches_reference(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("step", [37, 1000])
def test_stream_encoder_matches_reference_with_bounded_buffer(name, step):
    vocabulary, tokenizer = both(name)
    encoder = StreamEncoder(vocabulary)
    for text in [*EDGE_CASE_TEXTS, " ".join(EDGE_CASE_TEXTS[:7]) * 5, prose(2, 500)]:
        token_ids = []
        for start in range(0, len(text), step):
            token_ids += encoder.feed(text[start : start + step]).tolist()
            assert encoder.held <= vocabulary.transducer.window + 200
        assert token_ids + encoder.finish().tolist() == reference_token_ids(
            tokenizer, text
        )


def test_streams_text_longer_than_chunk_size():
    vocabulary, tokenizer = both(TOKENIZER_FILES[0])
    text = prose(3, 2000)
    assert encode(
        pa.array([text]), vocabulary, step=501
    ).values.tolist() == reference_token_ids(tokenizer, text)


def test_lookahead_covers_merge_chain():
    """Adjacent pairs merge from right to left, so the last byte determines the first token."""
    merges = [
        (left, left + 1, 256 + rank) for rank, left in enumerate(range(19, -1, -1))
    ]
    transducer = Transducer(merges, range(256), range(256), 276)
    assert transducer.lookahead == 20
    for period in (20, 21):
        word = RaggedArray(
            np.tile(np.arange(period, dtype=np.uint8), 9), np.array([0, 9 * period])
        )
        period_ids = transducer.advance(
            RaggedArray(word.values[:period], np.array([0, period]))
        )[0].values.tolist()
        assert period_ids[0] == (275 if period == 20 else 0)
        assert transducer.advance(word)[0].values.tolist() == period_ids * 9


def test_stream_decoder_buffers_incomplete_utf8_sequences():
    vocabulary, tokenizer = both(TOKENIZER_FILES[1])
    decoder = StreamDecoder(vocabulary)
    token_ids = np.array(reference_token_ids(tokenizer, "\U0001f469 é"))
    decoded_chunks = [decoder.feed(token_ids[i : i + 1]) for i in range(len(token_ids))]
    assert (
        decoded_chunks[0] == ""
        and "".join(decoded_chunks) + decoder.finish() == "\U0001f469 é"
    )
    invalid_ids = np.append(np.random.default_rng(0).integers(0, 256, 2000), 10**6)
    assert decoder.feed(invalid_ids) + decoder.finish() == tokenizer.decode(
        invalid_ids.tolist(), skip_special_tokens=False
    )


def test_rejects_unsupported_tokenizer_definitions():
    definition = json.loads(Path(tokenizer_path()).read_text("utf-8"))
    with pytest.raises(ValueError, match="known way to split"):
        Vocabulary({**definition, "normalizer": {"type": "NFKC"}})
    with pytest.raises(ValueError, match=re.escape("no lookahead")):
        Transducer([(256, 2, 257), (0, 1, 256)], range(256), range(256), 258)


def test_round_trip_handles_nulls_duplicates_and_extra_columns(spark):
    vocabulary, tokenizer = both(TOKENIZER_FILES[1])
    rows = [
        (1, None),
        (None, "no id"),
        (2, "twice"),
        (2, "twice"),
        (3, prose(4, 30_000)),
    ]
    encoded_df = encode_documents(
        with_clashing_columns(make_df(spark, rows)), vocabulary
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist(), row.text)
        for row in decode_documents(encoded_df, vocabulary).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        (
            (doc_id, reference_token_ids(tokenizer, text), text or "")
            for doc_id, text in rows
        ),
        key=str,
    )
    assert encode_documents(make_df(spark, []), vocabulary).count() == 0


def test_token_digests_query_on_sample_data(spark, data_root):
    tokenizer = both(TOKENIZER_FILES[0])[1]
    data_dir = data_root / "sf0.001"
    expected = set()
    for row in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        token_ids = reference_token_ids(tokenizer, row.text)
        hash_inputs = (
            np.array(token_ids, "<u4").tobytes(),
            tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        expected.add(
            (
                row.doc_id,
                len(token_ids),
                *(hashlib.sha256(value).hexdigest() for value in hash_inputs),
            )
        )
    assert set(queries.token_digests(spark, str(data_dir)).collect()) == expected
