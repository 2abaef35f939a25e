"""Encode documents to token ids and decode them, with memory usage independent of text length.

Token ids are stored in binary columns as little-endian uint32 values. Training data loaders
read this format directly, and it is much cheaper for Spark to transfer than array columns.
"""

from __future__ import annotations

import codecs
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playmart.llm.arrays import RaggedArray, lengths_to_offsets
from playmart.llm.hashing import BYTE_KINDS, SPACE
from playmart.llm.tasks import chunked_udf, map_chunks, sanitize_utf8
from playmart.llm.vocabulary import Vocabulary

ID_DTYPE = np.dtype("<u4")

# Words are deduplicated per chunk before encoding, so a larger chunk size than the default is faster.
ENCODING_CHUNK_BYTES = 4 << 20

# Characters of context needed on each side of a split point to determine its pre-tokenization.
_CONTEXT = 64
_IS_SPACE = BYTE_KINDS == SPACE


def encode_documents(
    documents_df: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` of each row, returning ``doc_id``, ``ids`` and, if ``round_trip``, ``decoded``.

    The ids match the ``tokenizers`` library without added special tokens. Null text is treated as
    empty and produces no ids. Keeps duplicate rows, drops other columns and does not shuffle.
    """
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> dict:
        ids = encode(chunk["text"], broadcast_vocab.value)
        decoded = {"decoded": decode(ids, broadcast_vocab.value)} if round_trip else {}
        return {"doc_id": chunk["doc_id"], "ids": ids.as_binary(), **decoded}

    schema = "doc_id long, ids binary" + (", decoded string" if round_trip else "")
    return map_chunks(
        documents_df.select("doc_id", sanitize_utf8().alias("text")),
        encode_chunk,
        schema,
        limit=ENCODING_CHUNK_BYTES,
    )


def decode_documents(
    df: DataFrame, vocabulary: Vocabulary, column: str = "text"
) -> DataFrame:
    """Decode each row's ``ids`` into ``column``. Nulls are treated as empty and unknown ids are skipped."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    decode_udf = chunked_udf(
        df.sparkSession,
        lambda ids: decode(RaggedArray.of(ids, ID_DTYPE), broadcast_vocab.value),
        "string",
    )
    return df.withColumn(column, decode_udf("ids"))


def encode(
    texts: pa.Array, vocabulary: Vocabulary, step: int = ENCODING_CHUNK_BYTES
) -> RaggedArray:
    """Return the token ids of each text in a chunk. A single-text chunk larger than ``step`` bytes is streamed."""
    raw = RaggedArray.of(texts)
    if raw.count > 1 or len(raw.values) <= step:
        return _encode_texts(raw, vocabulary)
    utf8_decoder = codecs.getincrementaldecoder("utf-8")()
    encoder = StreamEncoder(vocabulary)
    parts = (
        raw.values[start : start + step].tobytes()
        for start in range(0, len(raw.values), step)
    )
    ids = np.concatenate(
        [*(encoder.feed(utf8_decoder.decode(part)) for part in parts), encoder.finish()]
    )
    return RaggedArray(ids, np.array([0, len(ids)]))


def decode(ids: RaggedArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each sequence of token ids to a string."""
    decoder = StreamDecoder(vocabulary)
    return pa.array(
        [decoder.feed(ids.at(i)) + decoder.finish() for i in range(ids.count)],
        pa.string(),
    )


class StreamEncoder:
    """Incremental encoder that emits each token id as soon as further input cannot change it.

    Between calls it buffers a few characters that have not been pre-tokenized yet, plus at most
    one transducer window of the preceding word.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unsplit, self._open_word = "", b""

    @property
    def held(self) -> int:
        """Number of buffered characters and bytes awaiting more input."""
        return len(self._unsplit) + len(self._open_word)

    def feed(self, fragment: str) -> np.ndarray:
        text = self._unsplit + fragment
        split_pos, inside_word = self._last_safe_cut(text)
        self._unsplit = text[split_pos:]
        return (
            self._consume(text[:split_pos], inside_word)
            if split_pos
            else np.empty(0, ID_DTYPE)
        )

    def finish(self) -> np.ndarray:
        """Flush the remaining token ids and reset the encoder for the next text."""
        text, self._unsplit = self._unsplit, ""
        return self._consume(text, inside_word=False)

    def _consume(self, text: str, inside_word: bool) -> np.ndarray:
        """Encode ``text``, continuing any buffered partial word. If ``inside_word``, its last word is incomplete."""
        raw = np.frombuffer(text.encode(), np.uint8)
        boundaries = _find_phrase_boundaries(RaggedArray(raw, np.array([0, len(raw)])))
        head_end, tail_start = (
            (boundaries[1], boundaries[-2])
            if len(boundaries) > 2
            else (len(raw), len(raw))
        )
        head, tail = (
            self._vocabulary.words(part.tobytes().decode())
            for part in (raw[:head_end], raw[tail_start:])
        )
        if self._open_word:
            head[0] = self._open_word + head[0]
        partial_word = (tail or head).pop() if inside_word else b""

        middle_ids = _encode_texts(
            RaggedArray(raw[head_end:tail_start], np.array([0, tail_start - head_end])),
            self._vocabulary,
        )
        edge_ids = [
            _encode_words(pa.array(words, pa.large_binary()), self._vocabulary)
            for words in (head, tail)
        ]
        stable_ids, consumed = self._vocabulary.transducer.advance(
            RaggedArray.of(pa.array([partial_word])), finished=False
        )
        self._open_word = partial_word[consumed[0] :]
        return np.concatenate(
            [
                edge_ids[0].values,
                middle_ids.values,
                edge_ids[1].values,
                stable_ids.values,
            ]
        )

    def _last_safe_cut(self, text: str) -> tuple[int, bool]:
        """Return the last safe split position and whether it falls inside a word.

        A split is safe if it leaves the pre-tokenized words unchanged or only divides one in two.
        """
        pre_tokenize = self._vocabulary.words
        for split_pos in range(len(text) - _CONTEXT, _CONTEXT - 1, -1):
            if unicodedata.category(text[split_pos]).startswith("M"):
                continue
            left = text[split_pos - _CONTEXT : split_pos]
            right = text[split_pos : split_pos + _CONTEXT]
            before = pre_tokenize(left)
            after = pre_tokenize(right)
            combined = pre_tokenize(left + right)
            if combined == before + after:
                return split_pos, False
            if (
                before
                and after
                and combined == [*before[:-1], before[-1] + after[0], *after[1:]]
            ):
                return split_pos, True
        return 0, False


class StreamDecoder:
    """Incremental decoder that emits each character as soon as its last byte arrives.

    Its only state is the incomplete UTF-8 sequence (at most three bytes) and whether the text
    has started. Invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._spellings = vocabulary.spellings.as_binary()
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: np.ndarray) -> str:
        token_bytes = RaggedArray.of(
            self._spellings.take(np.minimum(ids, self._vocabulary.size))
        ).values
        prefix_length = int(self._vocabulary.spaced and not self._begun)
        self._begun |= len(token_bytes) > 0
        return self._characters.decode(token_bytes[prefix_length:].tobytes())

    def finish(self) -> str:
        """Flush any incomplete UTF-8 sequence and reset the decoder for the next text."""
        self._begun = False
        return self._characters.decode(b"", final=True)


def _encode_texts(texts: RaggedArray, vocabulary: Vocabulary) -> RaggedArray:
    """Encode texts by splitting them into phrases and then words, deduplicating at both levels."""
    boundaries = _find_phrase_boundaries(texts)
    phrases = RaggedArray(texts.values, boundaries).as_binary().dictionary_encode()
    words, word_indices = vocabulary.words_of_all(
        phrases.dictionary.view(pa.large_string())
    )
    ids_by_phrase = (
        _encode_words(words, vocabulary)
        .take(word_indices.values)
        .joined(word_indices.offsets)
    )
    return ids_by_phrase.take(phrases.indices).joined(
        np.searchsorted(boundaries, texts.offsets)
    )


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    ids, _ = vocabulary.transducer.advance(RaggedArray.of(words))
    special_indices = pc.index_in(
        words, pa.array(list(vocabulary.special_ids), pa.large_binary())
    )
    if special_indices.null_count == len(words):
        return ids
    special_ids = np.array(list(vocabulary.special_ids.values()), ID_DTYPE)
    combined_ids = RaggedArray(
        np.append(special_ids, ids.values),
        lengths_to_offsets(np.append([1] * len(special_ids), ids.lengths)),
    )
    return combined_ids.take(
        pc.coalesce(
            special_indices,
            pa.array(np.arange(len(words), dtype=np.int32) + len(special_ids)),
        )
    )


def _find_phrase_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace that follows a known non-whitespace character."""
    data = texts.values
    is_space = _IS_SPACE.take(data)
    candidates = np.flatnonzero(is_space[1:] > is_space[:-1]) + 1
    # Non-ASCII whitespace has lead byte C2, or is a three-byte sequence with lead byte E1 to E3.
    third_last = data.take(candidates - 3, mode="clip")
    is_ambiguous = (data.take(candidates - 2, mode="clip") == 0xC2) | (
        (third_last >= 0xE1) & (third_last <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~is_ambiguous]] = is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
