"""Tests of suffix sorting against Python's sort, and of substring deduplication against a brute-force reference."""

import hashlib
import os
import random

import numpy as np
import pytest

from playmart.llm import queries
from playmart.llm.hashing import BASE
from playmart.llm.repeats import RepeatSettings, find_repeats, remove_repeats
from playmart.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    replace_words,
    make_df,
    prose,
    thue_morse_pair,
    with_clashing_columns,
)


def brute_force_remove_repeats(rows, min_length):
    """Remove repeated substrings by brute force and return the removed spans and remaining bytes by document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = True
            seen.add(data[start : start + min_length])
        spans = np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2)
        result[doc_id] = (
            list(map(tuple, spans.tolist())),
            np.frombuffer(data, np.uint8)[~removed_mask[:-1]].tobytes(),
        )
    return result


def found(spark, rows, settings):
    result = find_repeats(make_df(spark, rows), settings).collect()
    return {
        row.document.doc_id: (list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    }


def random_suffixes(seed):
    rng = np.random.default_rng(seed)
    data = rng.integers(0, 2, 900).astype(np.uint8)
    starts = rng.integers(0, 870, 400)
    return data, starts, rng.integers(0, 30, 400), np.sort(rng.geometric(0.3, 400))


def assert_sorted(data, starts, lengths, groups, order, lcp):
    keys = [
        (group, data[start : start + length].tobytes())
        for start, length, group in zip(starts, lengths, groups)
    ]
    ordered_keys = [keys[i] for i in order]
    assert sorted(order) == list(range(len(keys))) and ordered_keys == sorted(keys)
    expected_lcp = [
        len(os.path.commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
        for a, b in zip(ordered_keys, ordered_keys[1:])
    ]
    assert lcp.tolist() == [-1, *expected_lcp]


@pytest.mark.parametrize("seed", range(5))
def test_sorts_suffixes_within_groups(seed):
    case = random_suffixes(seed)
    assert_sorted(*case, *sort_suffixes(*case))


def test_retries_sort_on_hash_collision():
    """With hash base 1, strings with the same byte sum collide."""
    case = random_suffixes(0)
    for bases in ([1], [1, BASE]):
        assert_sorted(*case, *sort_suffixes(*case, bases=bases))


def test_sorts_strings_that_collide_under_every_hash_base():
    first, second = thue_morse_pair()
    data = np.frombuffer((second + first).encode(), np.uint8)
    order, lcp = sort_suffixes(
        data, np.array([0, 2048]), np.array([2048, 2048]), np.zeros(2, int)
    )
    assert (order.tolist(), lcp.tolist()) == ([1, 0], [-1, 0])


@pytest.mark.parametrize("length, hot_anchor", [(1, 50), (9, 4096), (14, 3), (21, 40)])
def test_matches_brute_force_on_binary_alphabet(spark, length, hot_anchor):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(-20, 130)
    ]
    settings = RepeatSettings(length, block_bytes=1500, hot_anchor=hot_anchor)
    assert found(spark, rows, settings) == brute_force_remove_repeats(rows, length)


@pytest.mark.parametrize("hot_anchor", [5, 4096])
def test_matches_brute_force_on_duplicates_shared_passages_and_periodic_texts(
    spark, many_tasks, hot_anchor
):
    passage = prose("passage", 60)
    line = prose("line", 9)
    texts = [
        None,
        "",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "é" * 5000,
        "ab " * 3000,
        prose(0, 40_000),
        prose(0, 300),
    ]
    texts += [f"{prose(n, 20)} {passage} {prose(-n, 20)}" for n in range(1, 40)]
    texts += [
        f"{prose(n % 7 + 50, 12)} {line} {prose(n % 5 + 60, 12)}" for n in range(60)
    ]
    texts += [replace_words(prose("near", 200), n % 4, n) for n in range(30)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert found(
        spark, rows, RepeatSettings(block_bytes=20_000, hot_anchor=hot_anchor)
    ) == brute_force_remove_repeats(rows, 100)


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=160))
    rows = [(1, text[:80]), (2, text[80:]), (3, text)]
    assert found(spark, rows, RepeatSettings())[3] == ([], text.encode())


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    first, second = prose(1), prose(2)
    documents_df = with_clashing_columns(
        make_df(spark, [(None, first), (5, first), (7, second), (7, second), (8, None)])
    )
    result_df = remove_repeats(documents_df)
    assert result_df.columns == documents_df.columns
    assert sorted(((row.doc_id or 0, row.text) for row in result_df.collect())) == [
        (0, ""),
        (5, first),
        (7, ""),
        (7, second),
        (8, ""),
    ]
    assert {(row.block, row["a.b"]) for row in result_df.collect()} == {
        ("block", "a.b")
    }
    assert remove_repeats(make_df(spark, [])).count() == 0


def test_output_is_valid_utf8_when_repeat_ends_mid_character(spark):
    prefix = prose(3, 40)
    result_df = remove_repeats(
        make_df(spark, [(1, f"{prefix}é one"), (2, f"{prefix}è two")])
    )
    assert dict(result_df.collect())[2] == " two"


def test_repeated_passages_query_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (
            doc_id,
            len(remaining_bytes)
            + (removed_length := sum(end - start for start, end in spans)),
            removed_length,
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (spans, remaining_bytes) in brute_force_remove_repeats(
            rows, 100
        ).items()
    }
    assert set(queries.repeated_passages(spark, str(data_dir)).collect()) == expected
