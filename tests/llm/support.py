"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = (
    "block",
    "document",
    "ids",
    "key",
    "kept",
    "label",
    "node",
    "score",
    "shard",
    "class_id",
    "a.b",
)

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "to",
    "su",
    "vé",
    "dra",
    "pin",
    "ßo",
    "ne",
    "wa",
    "qui",
    "zu",
    "hel",
    "or",
]


def prose(seed, words=120):
    """Generate text from random pseudo-words, with several sentences per line."""
    rng = random.Random(seed)
    tokens = []
    for index in range(words):
        word = (
            rng.choice(["the", "of", "and"])
            if index % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        tokens.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0])
    return "".join(tokens).strip()


def replace_words(text, num_edits, seed=0):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def thue_morse_pair(length=2048):
    """Return two strings that collide under every polynomial hash modulo 2^64."""
    return [
        "".join(letters[n.bit_count() % 2] for n in range(length))
        for letters in ("ab", "ba")
    ]


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return spark.createDataFrame(rows, schema).repartition(partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))
