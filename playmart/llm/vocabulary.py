"""Byte-level BPE vocabulary in the ``tokenizers`` file format, with pre-tokenization and id-to-bytes lookup."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from playmart.llm.arrays import RaggedArray, lengths_to_offsets
from playmart.llm.hashing import BYTE_KINDS, MARK, SPACE, find_runs
from playmart.llm.transducer import Transducer

# Normalisers and split pattern used by vocabularies that lowercase text and drop whitespace.
_LOWER_CASING_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Fast-path text that these vocabularies process character by character: printable ASCII except the apostrophe
# and "<", plus precomposed Latin, Greek and Cyrillic letters that lowercase to a single character.
_PLAIN_TEXT_PATTERN = r"^[\t\n\r -&(-;=-~À-ÖØ-öø-įı-ſΑ-ΡΣ-Ωα-ωЀ-ҁ]*$"

# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if byte != 32 and chr(byte).isprintable() else next(fallback_chars)
        for byte in range(256)
    ]


class Vocabulary:
    """Loads the two common byte-level BPE variants: whitespace-preserving, and lowercased with end-of-word suffixes.

    Other tokenizer configurations are rejected. Truncation, padding and post-processing are not applied.
    """

    def __init__(self, config: dict):
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._lower_casing = _is_lower_casing(config)
        _check_supported(config, self._lower_casing)
        token_to_id = model["vocab"]
        alphabet = _bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""
        self.size = max([*token_to_id.values(), *special_tokens.values()]) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.transducer = Transducer(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            [token_to_id[char] for char in alphabet],
            [token_to_id[char + suffix] for char in alphabet],
            self.size,
        )

        tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        self.special_ids = {
            _SPECIAL_TOKEN_MARKER + text.encode(): token_id
            for text, token_id in special_tokens.items()
        }

        self.spaced = config["decoder"] is None
        id_to_token = {
            token_id: token
            for token, token_id in (token_to_id | special_tokens).items()
        }
        token_bytes = [
            self._spell(id_to_token[token_id]) if token_id in id_to_token else b""
            for token_id in range(self.size)
        ]
        self.spellings = RaggedArray.of(pa.array([*token_bytes, b""]))

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        return cls(json.loads(Path(path).read_text("utf-8")))

    def words(self, text: str) -> list[bytes]:
        """Normalise and pre-tokenize ``text`` into words. Special tokens are returned as keys of ``special_ids``."""
        words = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pieces = self._pre_tokenizer.pre_tokenize_str(part)
                words += [
                    piece.translate(self._to_byte).encode("latin-1")
                    for piece, _ in pieces
                ]
        return words

    def words_of_all(self, phrases: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Pre-tokenize a batch of short phrases, returning the distinct words and each phrase's indices into them."""
        is_plain = np.zeros(len(phrases), bool)
        if self._lower_casing:
            is_plain = pc.match_substring_regex(phrases, _PLAIN_TEXT_PATTERN).to_numpy(
                zero_copy_only=False
            )
        plain_indices = np.flatnonzero(is_plain)
        fallback_indices = np.flatnonzero(~is_plain)

        lowercased = RaggedArray.of(pc.utf8_lower(phrases.take(plain_indices)))
        kinds = BYTE_KINDS.take(lowercased.values)
        digit_positions = np.flatnonzero(
            (lowercased.values >= ord("0")) & (lowercased.values <= ord("9"))
        )
        kinds[digit_positions] = MARK + 1 + digit_positions % 2
        runs = find_runs(lowercased, kinds)
        plain_words = RaggedArray(
            lowercased.values[kinds != SPACE],
            lengths_to_offsets(runs.ends - runs.starts),
        ).as_binary()

        fallback_words = [
            self.words(phrase) for phrase in phrases.take(fallback_indices).to_pylist()
        ]
        flattened = pa.array(
            [word for words in fallback_words for word in words], pa.large_binary()
        )
        dict_encoded = pa.concat_arrays([plain_words, flattened]).dictionary_encode()
        counts = np.append(
            np.bincount(runs.owners, minlength=len(plain_indices)),
            np.fromiter(map(len, fallback_words), np.int64),
        )
        word_indices = RaggedArray(
            dict_encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )
        return dict_encoded.dictionary, word_indices.take(
            np.argsort(np.append(plain_indices, fallback_indices), kind="stable")
        )

    def _spell(self, token: str) -> bytes:
        """Decode a token to bytes. If no decoder is configured, return it verbatim with a leading space."""
        if self.spaced:
            return b" " + token.encode()
        is_byte_level = all(ord(char) in self._to_byte for char in token)
        return (
            token.translate(self._to_byte).encode("latin-1")
            if is_byte_level
            else token.encode()
        )


def _is_lower_casing(config: dict) -> bool:
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (config["normalizer"] or {}).get("normalizers") == _LOWER_CASING_NORMALIZERS
        and len(pre_tokenizers) == 2
        and pre_tokenizers[0]
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and _is_byte_level(pre_tokenizers[1], use_regex=False)
        and all("<" in token["content"] for token in config["added_tokens"])
    )


def _is_byte_level(pre_tokenizer: dict | None, use_regex: bool) -> bool:
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": use_regex}
    return expected.items() <= (pre_tokenizer or {}).items()


def _check_supported(config: dict, lower_casing: bool) -> None:
    model = config["model"]
    preserves_whitespace = config["normalizer"] is None and _is_byte_level(
        config["pre_tokenizer"], use_regex=True
    )
    requirements = {
        "a known way to split words": lower_casing or preserves_whitespace,
        "plain BPE": model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "a byte-level decoder or none": (config["decoder"] or {"type": "ByteLevel"})[
            "type"
        ]
        == "ByteLevel",
        "added tokens that match literally and hold no white space": not any(
            any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise ValueError(f"The tokenizer needs {', '.join(unmet)}")
