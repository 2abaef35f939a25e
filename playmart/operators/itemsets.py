"""Frequent itemset mining with exact support counts.

As in Apriori, candidates extend frequent itemsets by one item at a time. Two optimizations
limit the quadratic pair explosion in very large baskets:

* The 63 largest baskets are never expanded. Each item has a bitmask of the ones that contain it,
  whose bit count is added to the support from other baskets. Itemsets found only in these masked baskets
  come from comparing distinct masks; a few baskets produce only a few masks, regardless of their size.
* Other large baskets are split into chunks, and each task holds two chunks at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_get,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from playmart.operators.joins import lookup_join, salted_lookup_join
from playmart.operators.rows import top, top_per_group
from playmart.storage.scratch import release_spills, spill

_MASK_BITS = 63


def find_frequent_itemsets(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: int,
    max_size: int,
    chunk_size: int = 64,
) -> list[DataFrame]:
    """Return the itemsets in at least ``min_support`` baskets, as one DataFrame per size from 1 to ``max_size``.

    Each DataFrame has the sorted ``items`` and their basket count as ``support``. An item counts
    once per basket. Basket and item columns must not be null.
    """
    singletons, occurrences = _frequent_items(
        df, basket_cols, item_col, min_support, chunk_size
    )
    levels = [singletons]
    for size in range(2, max_size + 1):
        candidates = _merge_pairs(_pairs(occurrences, basket_cols))
        levels.append(
            _count(
                candidates,
                _merge_pairs(
                    _masked_pairs(levels[-1], levels[-1], min_support, chunk_size)
                ),
                min_support,
            )
        )
        previous_occurrences = occurrences
        if size < max_size:
            occurrences = spill(
                lookup_join(
                    candidates,
                    levels[-1].select("prefix", "item"),
                    ["prefix", "item"],
                    "left_semi",
                )
            )
        release_spills(previous_occurrences)
    return list(map(_format_itemsets, levels))


def find_top_pair_candidates(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: int,
    k: int,
    chunk_size: int = 64,
) -> tuple[DataFrame, DataFrame]:
    """Return frequent itemsets of size 1 and 2, pruning pairs that cannot be among an item's ``k`` most similar.

    Pairs rank by Jaccard similarity over baskets, with ties broken by higher support and then the smaller
    partner. Among partners with the same mask that co-occur with an item only in masked baskets, the
    rarest are the most similar. Each mask therefore keeps ``k`` + 1 items, as one may be the item itself.
    """
    singletons, occurrences = _frequent_items(
        df, basket_cols, item_col, min_support, chunk_size
    )
    rarest_items = top_per_group(
        singletons.where(bit_count("mask") >= min_support),
        ["mask"],
        ["support", "item"],
        k + 1,
    )
    masked_pairs = _masked_pairs(singletons, rarest_items, min_support, chunk_size)
    return _format_itemsets(singletons), _format_itemsets(
        _count(
            _merge_pairs(_pairs(occurrences, basket_cols)),
            _merge_pairs(masked_pairs),
            min_support,
        )
    )


def _frequent_items(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    min_support: int,
    chunk_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent 1-itemsets and their occurrences in unmasked baskets.

    Here and below, an itemset is represented as a ``prefix`` array followed by its last ``item``.
    """
    basket_items = _basket_items(df, basket_cols, item_col, chunk_size)
    singletons = spill(
        basket_items.groupBy("item")
        .agg(count("*").alias("support"), bit_or("bit").alias("mask"))
        .where(col("support") >= min_support)
    )
    occurrences = salted_lookup_join(
        basket_items.where("bit = 0"), singletons, ["item"], "inner", by=basket_cols[-1]
    )
    prefix = F.slice(array("item"), 1, 0).alias("prefix")
    return singletons.select("*", prefix), occurrences.select(
        *basket_cols, "chunks", prefix, "item", "mask"
    )


def _basket_items(
    df: DataFrame, basket_cols: Sequence[str], item_col: str, chunk_size: int
) -> DataFrame:
    """Return each basket's distinct items, with its number of ``chunks`` and its mask ``bit`` (0 if unmasked)."""
    basket_items = spill(
        df.select(*basket_cols, col(item_col).alias("item")).distinct()
    )
    sizes = (
        basket_items.groupBy(*basket_cols)
        .agg(count("*").alias("size"))
        .where(col("size") > chunk_size)
    )
    masked_baskets = top(sizes, [desc("size"), *basket_cols], _MASK_BITS).select(
        *basket_cols, "rank"
    )
    large_baskets = spill(sizes.join(masked_baskets, list(basket_cols), "left"))
    return salted_lookup_join(
        basket_items, large_baskets, basket_cols, by="item"
    ).select(
        *basket_cols,
        "item",
        coalesce(ceil(col("size") / chunk_size), lit(1)).alias("chunks"),
        coalesce(expr("shiftleft(1L, rank - 1)"), lit(0)).alias("bit"),
    )


def _pairs(occurrences: DataFrame, basket_cols: Sequence[str]) -> DataFrame:
    """Pair itemsets that share a basket and prefix, returning their last items and masks as ``one`` and ``other``."""

    def chunk_id(item: Column) -> Column:
        return pmod(xxhash64(item), col("chunks"))

    def tile_id(chunk_a: Column, chunk_b: Column) -> Column:
        return least(chunk_a, chunk_b) * col("chunks") + greatest(chunk_a, chunk_b)

    tiles = (
        occurrences.withColumn("partner", explode(sequence(lit(0), col("chunks") - 1)))
        .groupBy(
            *basket_cols,
            "chunks",
            "prefix",
            tile_id(chunk_id(col("item")), col("partner")).alias("tile"),
        )
        .agg(collect_list(struct("item", "mask")).alias("lasts"))
    )
    pairs = tiles.select("*", posexplode("lasts").alias("at", "one")).withColumn(
        "other", explode(F.slice("lasts", col("at") + 2, F.size("lasts")))
    )
    in_own_tile = (col("chunks") == 1) | (
        tile_id(chunk_id(col("one.item")), chunk_id(col("other.item"))) == col("tile")
    )
    return pairs.where(in_own_tile).select(
        *basket_cols, "chunks", "prefix", "one", "other"
    )


def _masked_pairs(
    sets: DataFrame, partners: DataFrame, min_support: int, chunk_size: int
) -> DataFrame:
    """Like ``_pairs``, but pair ``sets`` with ``partners`` that share at least ``min_support`` masked baskets."""
    pairs = _overlapping_masks(sets, min_support, chunk_size)
    for side, itemsets in [("one", sets), ("other", partners)]:
        last_items = itemsets.select(
            "prefix",
            col("mask").alias(f"{side}_mask"),
            struct("item", "mask").alias(side),
        )
        pairs = lookup_join(pairs, last_items, ["prefix", f"{side}_mask"], "inner")
    return pairs.where("one.item != other.item").select("prefix", "one", "other")


def _overlapping_masks(sets: DataFrame, min_support: int, chunk_size: int) -> DataFrame:
    """Return mask pairs per prefix that share at least ``min_support`` bits, including both orders and self-pairs.

    Each pair is matched on its highest common bit, which has at least ``min_support`` - 1 common bits below it.
    A mask therefore need not be indexed by its lowest set bits, which represent its largest baskets.
    """
    masks = (
        sets.where(bit_count("mask") >= min_support).select("prefix", "mask").distinct()
    )
    set_bits = F.filter(
        sequence(lit(0), lit(_MASK_BITS - 1)), lambda bit: bit_get("mask", bit) == 1
    )
    masks_by_bit = masks.select(
        "*",
        col("mask").alias("item"),
        explode(F.slice(set_bits, min_support, _MASK_BITS)).alias("bit"),
    )
    chunk_counts = masks_by_bit.groupBy("prefix", "bit").agg(
        ceil(count("*") / chunk_size).alias("chunks")
    )
    matches = _pairs(
        lookup_join(masks_by_bit, chunk_counts, ["prefix", "bit"], "inner"), ["bit"]
    ).where(
        f"bit_count(one.mask & other.mask) >= {min_support} AND shiftright(one.mask & other.mask, bit) = 1"
    )
    symmetric_pairs = matches.selectExpr(
        "prefix", "stack(2, one.mask, other.mask, other.mask, one.mask)"
    )
    return symmetric_pairs.union(masks.select("prefix", "mask", "mask")).toDF(
        "prefix", "one_mask", "other_mask"
    )


def _merge_pairs(pairs: DataFrame) -> DataFrame:
    """Merge each pair of k-itemsets into a (k + 1)-itemset."""
    last_items = ("one.item", "other.item")
    merged_cols = {
        "prefix": array_append("prefix", least(*last_items)),
        "item": greatest(*last_items),
        "mask": col("one.mask").bitwiseAND(col("other.mask")),
    }
    return pairs.withColumns(merged_cols).drop("one", "other")


def _count(
    candidates: DataFrame, masked_candidates: DataFrame, min_support: int
) -> DataFrame:
    """Count support for ``candidates`` (one row per occurrence) and ``masked_candidates``, keeping frequent ones."""
    key_cols = ["prefix", "item", "mask"]
    occurrences = candidates.select(*key_cols, lit(1).alias("baskets")).union(
        masked_candidates.select(*key_cols, lit(0))
    )
    support_counts = occurrences.groupBy(*key_cols).agg(
        (F.sum("baskets") + bit_count("mask")).alias("support")
    )
    return spill(support_counts.where(col("support") >= min_support))


def _format_itemsets(sets: DataFrame) -> DataFrame:
    return sets.select(array_append("prefix", col("item")).alias("items"), "support")
