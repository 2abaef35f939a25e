"""Build a Merkle manifest for a dataset: a single root hash and an inclusion proof for each row.

Nodes are grouped into aligned blocks, and each block stores every level of its subtree as one hex string.
A parent is the hash of a fixed-width substring, and a node's siblings are the substrings on either
side of it. Block roots become the nodes of the next tier, recursively. Proofs are propagated down
per block and only expanded per row at the end, so row-level proofs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from playmart.operators.numbering import with_rank
from playmart.storage.scratch import spill, spilled

INTACT = "intact"
CHANGED = "changed"
MISSING = "missing"
ADDED = "added"

_DIGEST_HEX_LENGTH = 64
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class ManifestLayout:
    """Tree layout: leaves hash ``fields``, and each ``group`` value has its own subtree ordered by ``key``.

    ``arity`` is the branching factor. ``block_levels`` is the number of levels per block and does not affect digests.
    """

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    key: str = "doc_id"
    arity: int = 2
    block_levels: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "A parent needs at least two children, and a block at least one level"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as '<byte length>:<text>', or '-' if null."""
    texts = [
        (col(f"`{field}`") if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    ]
    return sha2(concat(*encoded), 256)


def build_manifest(
    df: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one entry per row with its key, group, ``leaf``, ``subroot``, ``root``, ``proof`` and ``extra_columns``.

    Each level is hashed in runs of ``arity`` nodes, including a shorter final run, until one node remains.
    This gives each group's subroot; the subroots, ordered by group, are hashed into the root. ``proof``
    holds the ``left`` and ``right`` siblings at each step from leaf to root.

    Null groups and keys sort first, and null fields hash differently from empty ones. Texts are never
    truncated. Ties on the key are broken by leaf digest, and each duplicate row gets its own leaf. Other
    columns are ignored, and empty input produces no entries.
    """
    return _build_entries(df, leaf_digest(layout.fields), layout, extra_columns or {})


def audit_rows(
    df: DataFrame,
    manifest: DataFrame,
    root: str | None,
    layout: ManifestLayout = ManifestLayout(),
) -> DataFrame:
    """Compare rows to a manifest, returning each key's ``status`` and ``released``, ``present`` and ``intact`` counts.

    Only ``root`` is trusted. Inclusion proofs cannot detect entries deleted together with their rows, so the
    root is first recomputed from the manifest's leaves, and a mismatch raises ValueError.

    A key is 'intact' if its rows match the release exactly, including duplicate counts; 'missing' if it has no rows;
    'added' if it was not released; and 'changed' otherwise. Null is a regular key, and other columns are ignored.
    Texts are hashed in full before the shuffle. The root of an empty release is None.
    """
    if (computed_root := compute_root(manifest, layout)) != root:
        raise ValueError(
            f"The manifest's leaves give the root {computed_root}, not {root}"
        )
    key = col(f"`{layout.key}`").alias("key")
    expected = manifest.select(
        key, "leaf", lit(1).alias("released"), lit(0).alias("present")
    )
    actual = df.select(key, leaf_digest(layout.fields), lit(0), lit(1))
    sums = [F.sum(side).alias(side) for side in ("released", "present")]
    per_leaf = expected.union(actual).groupBy("key", "leaf").agg(*sums)
    per_key = per_leaf.groupBy("key").agg(
        *sums, F.sum(least("released", "present")).alias("intact")
    )
    status = (
        when(col("present") == 0, MISSING)
        .when(col("released") == 0, ADDED)
        .when(col("intact") == greatest("released", "present"), INTACT)
        .otherwise(CHANGED)
    )
    return per_key.select(
        col("key").alias(layout.key),
        status.alias("status"),
        "released",
        "present",
        "intact",
    )


def compute_root(
    manifest: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> str | None:
    """Recompute the root from a manifest's leaves, ignoring its stored root and proofs. Return None if it is empty."""
    entry = _build_entries(manifest, col("leaf"), layout, {}).select("root").first()
    return entry and entry.root


def verify_proofs(entries: DataFrame, leaf: Column | str) -> DataFrame:
    """Add ``folded_root``, computed from ``leaf`` and each proof, and ``verified``, true if it matches the root."""
    computed_root = aggregate(
        "proof",
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )
    return entries.withColumn("folded_root", computed_root).withColumn(
        "verified", expr("folded_root <=> root")
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Return the SHA-256 of a proof's siblings, concatenated from leaf to root and left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _build_entries(
    df: DataFrame,
    leaf: Column,
    layout: ManifestLayout,
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    item_columns = {
        layout.key: col(f"`{layout.key}`"),
        layout.group: col(f"`{layout.group}`"),
        **extra_columns,
    }
    leaves = df.select(
        struct(item_columns[layout.group].alias("name")).alias("tree"),
        item_columns[layout.key].alias("key"),
        leaf.alias("digest"),
        struct(*(value.alias(name) for name, value in item_columns.items())).alias(
            "item"
        ),
    )

    def merge_subtrees(tops: DataFrame) -> DataFrame:
        subroots = tops.select(
            lit(0).alias("tree"), col("tree").alias("key"), "digest", "item"
        )
        return _sort_and_build_proofs(subroots, layout, _finalize_root).withColumn(
            "subroot", col("digest")
        )

    with_proofs = _sort_and_build_proofs(leaves, layout, merge_subtrees)
    return with_proofs.select(
        "item.*", col("digest").alias("leaf"), "subroot", "root", "proof"
    )


def _finalize_root(tops: DataFrame) -> DataFrame:
    """Mark the single remaining node as the root, with an empty proof."""
    return tops.select(
        "item",
        "digest",
        col("digest").alias("root"),
        array().cast(_PROOF_SCHEMA).alias("proof"),
    )


def _sort_and_build_proofs(
    nodes: DataFrame, layout: ManifestLayout, finalize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rank each ``tree``'s nodes by ``key`` and build their proofs. Duplicate rows can span range partitions."""
    with spilled(
        nodes.withColumn("copy", monotonically_increasing_id())
    ) as spilled_nodes:
        max_width = (
            spilled_nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
        )
        ranked = with_rank(spilled_nodes, ["key", "digest", "copy"], within=["tree"])
    return _build_proofs(
        ranked.select("tree", (col("rank") - 1).alias("place"), "digest", "item"),
        max_width,
        layout,
        finalize,
    )


def _build_proofs(
    nodes: DataFrame,
    max_width: int,
    layout: ManifestLayout,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each node's ``item``, ``digest`` and ``proof``, plus the columns ``finalize`` adds to its tree's root."""
    if max_width == 1:
        return finalize(nodes)
    blocks = spill(_build_block_subtrees(nodes, layout))
    block_key = struct("tree", "block").alias("item")
    block_roots = blocks.select(
        "tree",
        col("block").alias("place"),
        element_at("levels", -1).alias("digest"),
        block_key,
    )
    block_proofs = _build_proofs(
        block_roots, -(-max_width // layout.block_size), layout, finalize
    ).drop("digest")

    inherited_columns = [
        column for column in block_proofs.columns if column not in ("item", "proof")
    ]
    joined = blocks.select(block_key, "items", "levels").join(block_proofs, "item")
    members = joined.select(
        *inherited_columns,
        "proof",
        "levels",
        posexplode("items").alias("place", "item"),
    )
    steps = array(
        *(_get_siblings(level, layout.arity) for level in range(layout.block_levels))
    )
    return members.select(
        "item",
        substring(
            col("levels")[0], col("place") * _DIGEST_HEX_LENGTH + 1, _DIGEST_HEX_LENGTH
        ).alias("digest"),
        *inherited_columns,
        concat(F.slice(steps, 1, size("levels") - 1), "proof").alias("proof"),
    )


def _build_block_subtrees(nodes: DataFrame, layout: ManifestLayout) -> DataFrame:
    """Return each aligned block's ordered ``items`` and the ``levels`` of its subtree, bottom-up.

    Once the first block is reduced to one node, that node is the tree's root and hashing stops. Later blocks
    have neighbours at every level, so they keep hashing even when only one node remains.
    """
    members = sort_array(collect_list(struct("place", "digest", "item")))
    block = expr(f"place div {layout.block_size}").alias("block")
    grouped = nodes.groupBy("tree", block).agg(members.alias("members"))
    run_length = layout.arity * _DIGEST_HEX_LENGTH

    def append_parent_level(levels: Column, _: Column) -> Column:
        level = element_at(levels, -1)
        starts = sequence(lit(1), octet_length(level), lit(run_length))
        parents = array_join(
            transform(
                starts, lambda start: sha2(substring(level, start, run_length), 256)
            ),
            "",
        )
        is_root = (col("block") == 0) & (octet_length(level) == _DIGEST_HEX_LENGTH)
        return when(is_root, levels).otherwise(array_append(levels, parents))

    initial_levels = array(array_join("members.digest", ""))
    levels = aggregate(
        array_repeat(lit(0), layout.block_levels), initial_levels, append_parent_level
    )
    return grouped.select(
        "tree", "block", col("members.item").alias("items"), levels.alias("levels")
    )


def _get_siblings(level: int, arity: int) -> Column:
    """Return the concatenated left and right sibling digests of a node's ancestor at ``level``."""
    digests = get("levels", level)
    ancestor = expr(f"int(place div {arity**level})")
    num_left = ancestor % arity
    return struct(
        substring(
            digests,
            (ancestor - num_left) * _DIGEST_HEX_LENGTH + 1,
            num_left * _DIGEST_HEX_LENGTH,
        ).alias("left"),
        substring(
            digests,
            (ancestor + 1) * _DIGEST_HEX_LENGTH + 1,
            (arity - 1 - num_left) * _DIGEST_HEX_LENGTH,
        ).alias("right"),
    )
