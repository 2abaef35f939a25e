"""Blocking keys for edit distance joins that avoid an all-pairs comparison.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged. Each
target is therefore indexed by its segments, and each probe looks up the few substrings that
could match an unchanged segment (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
Only pairs that share a key are candidates, and no pair within k edits is missed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def index_keys(text_col: str, max_edits: int) -> Column:
    """Return the blocking keys that index a target string, one per segment."""
    return expr(
        f"array({', '.join(_segment_hash(text_col, 0, segment, 0, max_edits) for segment in range(max_edits + 1))})"
    )


def probe_keys(text_col: str, max_edits: int) -> Column:
    """Return the blocking keys for a probe string. Every target within ``max_edits`` shares at least one."""
    keys = [
        _segment_hash(text_col, length_diff, segment, shift, max_edits)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        # The edits before and after the unchanged segment must account for the length difference.
        if abs(shift + length_diff) <= max_edits - segment
    ]
    return expr(f"array_distinct(array({', '.join(keys)}))")


def _segment_hash(
    text_col: str, length_diff: int, segment: int, shift: int, max_edits: int
) -> str:
    """Build SQL to hash one segment, offset by ``shift``, assuming a target ``length_diff`` characters longer."""
    target_length = f"(length(`{text_col}`) + {length_diff})"
    start, end = (
        f"({target_length} * {boundary} div {max_edits + 1})"
        for boundary in (segment, segment + 1)
    )
    return f"xxhash64({target_length}, {segment}, substring(`{text_col}`, int({start} + {shift} + 1), int({end} - {start})))"
