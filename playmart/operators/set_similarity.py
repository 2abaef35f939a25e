"""Jaccard set similarity join using prefix filtering.

Elements are ordered globally, rarest first. Two sets can only be similar if their
prefixes share several elements, so only prefixes are joined, and frequent elements
that occur in nearly every set generate no candidate pairs. There are no false negatives.
See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection",
WWW 2008, and Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import spill

# Ordering by frequency tier lets a set be ranked from at most a few thousand counts, without sorting its elements.
_TIERS_PER_DOUBLING = 4
_TIERS_PER_FREQUENCY = 16

# Fraction of a pair's required overlap that must fall within the prefixes. A higher value makes
# the prefix join larger but leaves fewer candidate pairs to verify.
_PREFIX_FRACTION = Fraction(1, 8)

# In each candidate pair, ``a`` is the smaller set.
_PAIR_COLUMNS = ["a", "b", "size_a", "size_b"]


def find_similar_sets(
    df: DataFrame,
    set_id_col: str,
    element_cols: Sequence[str],
    threshold: Fraction,
    min_size: int = 1,
) -> DataFrame:
    """Return set id pairs ``a`` < ``b`` that meet ``threshold``, with exact overlap (``shared``) and ``similarity``."""
    members = _tiered_members(
        df.select(col(set_id_col).alias("owner"), *element_cols).distinct(),
        element_cols,
    )
    elements = members.select("owner", "element")
    candidate_elements = lookup_join(
        _candidate_pairs(members, threshold, min_size),
        elements.toDF("a", "element"),
        ["a"],
        "inner",
    )
    common_elements = lookup_join(
        candidate_elements, elements.toDF("b", "element"), ["b", "element"], "left_semi"
    )

    overlap = col("shared")
    union_size = col("size_a") + col("size_b") - overlap
    return (
        common_elements.groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
        .where(_meets_ratio(overlap, threshold, union_size))
        .select(least("a", "b"), greatest("a", "b"), overlap, overlap / union_size)
        .toDF("a", "b", "shared", "similarity")
    )


def _tiered_members(members: DataFrame, element_cols: Sequence[str]) -> DataFrame:
    """Return ``owner``, a numeric ``element`` id and its frequency ``tier``. Rarer elements get lower tiers."""
    members = spill(members)
    base_tier = floor(log2(F.count("*")) * _TIERS_PER_DOUBLING) * _TIERS_PER_FREQUENCY
    tier = base_tier + pmod(xxhash64(*element_cols), lit(_TIERS_PER_FREQUENCY))
    tiers = members.groupBy(*element_cols).agg(tier.alias("_tier"))
    numbered = lookup_join(
        members,
        spill(tiers.withColumn("_number", monotonically_increasing_id())),
        element_cols,
        "inner",
    )
    return spill(
        numbered.select("owner", "_number", "_tier").toDF("owner", "element", "tier")
    )


def _candidate_pairs(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the pairs with enough prefix overlap to meet the threshold if their suffixes matched fully."""
    # The required overlap as a fraction of the two sets' combined size, and the part that may fall in the suffixes.
    overlap_ratio = threshold / (1 + threshold)
    suffix_ratio = overlap_ratio * (1 - _PREFIX_FRACTION)
    size_a, size_b = col("size_a"), col("size_b")

    # Size bounds: any match is at least ``threshold`` times a set's size, and the smaller set's is at least as large.
    tiers = _tier_positions(members).where(col("size") >= min_size)
    tiers = tiers.where(
        _meets_ratio(col("rest"), suffix_ratio * (1 + threshold), col("size"))
    )
    prefixes = spill(
        lookup_join(members, tiers, ["owner", "tier"], "inner").select(
            "element", "owner", "size", "rest"
        )
    )
    prefixes_b = prefixes.toDF("element", "b", "size_b", "rest_b")
    prefixes_a = prefixes.toDF("element", "a", "size_a", "rest_a").where(
        _meets_ratio(col("rest_a"), suffix_ratio, 2 * size_a)
    )

    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a") < col("b")))
    in_both_prefixes = _meets_ratio(
        least("rest_a", "rest_b"), suffix_ratio, size_a + size_b
    )
    return (
        lookup_join(
            prefixes_b,
            prefixes_a,
            ["element"],
            "inner",
            is_ordered & _meets_ratio(size_a, threshold, size_b) & in_both_prefixes,
        )
        .groupBy(*_PAIR_COLUMNS)
        .count()
        .where(
            _meets_ratio(col("count"), overlap_ratio - suffix_ratio, size_a + size_b)
        )
        .select(*_PAIR_COLUMNS)
    )


def _tier_positions(members: DataFrame) -> DataFrame:
    """For each set and tier, return the set's ``size`` and its element count in this tier or higher (``rest``)."""
    set_window = Window.partitionBy("owner")
    size = F.sum("count").over(set_window)
    remaining = F.sum("count").over(set_window.orderBy(desc("tier")))
    return (
        members.groupBy("owner", "tier")
        .count()
        .select("owner", "tier", size.alias("size"), remaining.alias("rest"))
    )


def _meets_ratio(count: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``count >= ratio * total`` using integer arithmetic."""
    return count * ratio.denominator >= total * ratio.numerator
