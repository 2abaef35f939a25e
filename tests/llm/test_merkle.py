"""Tests that manifests match a reference Merkle tree hashed node by node, regardless of block size."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from playmart.llm.merkle import (
    ManifestLayout,
    audit_rows,
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from tests.llm.support import make_df, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_hash(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, arity):
    """Return the Merkle root and each leaf's inclusion proof as (left, right) sibling hashes per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % arity
            proof.append(
                (
                    "".join(nodes[start:node_index]),
                    "".join(nodes[node_index + 1 : start + arity]),
                )
            )
        nodes, leaves_per_node = [
            sha256_hex(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes[0], proofs


def brute_force_manifest(rows, arity=2):
    """Return a (row, leaf hash, subroot, root, proof) tuple for each row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_hash(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        build_reference_tree([leaf_hash(row) for row in rows_by_lang[lang]], arity)
        for lang in langs
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, leaf_hash(row), subroot, root, (*proof, *subroot_proof))
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_lang[lang], proofs)
    ]


def assert_manifest(manifest_df, rows, arity=2):
    entries = (
        verify_proofs(manifest_df, "leaf")
        .withColumn("digest", proof_digest())
        .collect()
    )
    actual = [
        (e.doc_id, e.lang, e.leaf, e.subroot, e.root, tuple(map(tuple, e.proof)))
        for e in entries
    ]
    assert Counter(actual) == Counter(
        (row[0], row[2], *rest) for row, *rest in brute_force_manifest(rows, arity)
    )
    assert all(
        e.verified
        and e.digest == sha256_hex(*(siblings for step in e.proof for siblings in step))
        for e in entries
    )


def documents(**counts_by_lang):
    return [
        (7 * n - 20, "web", lang, n, f"{lang} {n}")
        for lang, count in counts_by_lang.items()
        for n in range(count)
    ]


@pytest.mark.parametrize("arity, block_levels", [(2, 2), (2, 8), (3, 1)])
def test_manifest_matches_reference_at_block_boundaries(
    spark, many_tasks, arity, block_levels
):
    rows = documents(
        **{f"l{size}": size for size in (1, 2, 3, 4, 5, 9, 16, 17, 27, 33)}
    )
    layout = ManifestLayout(arity=arity, block_levels=block_levels)
    assert_manifest(
        build_manifest(make_df(spark, rows, DOCUMENTS_SCHEMA), layout), rows, arity
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None,) * 5,
        (None, "", None, 0, ""),
        (1, "-", "", -1, "1:é"),
        (2, None, "～", None, "long " * 4_000_000),
    ]
    rows += [(3, "a", "🎵", 1, "same")] * 3 + [
        (3, "a", "🎵", 1, "other"),
        (-(2**63), "a", "🎵", 2**63 - 1, None),
    ]
    documents_df = with_clashing_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 AS leaf", "2 AS tree", "3 AS rank")
    assert_manifest(build_manifest(documents_df), rows)


def test_single_leaf_is_root_and_empty_input_has_no_entries(spark):
    (row,) = documents(en=1)
    entry = build_manifest(make_df(spark, [row], DOCUMENTS_SCHEMA)).first()
    assert (entry.leaf, entry.subroot, entry.root, entry.proof) == (
        leaf_hash(row),
    ) * 3 + ([],)
    assert build_manifest(make_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_stored_manifest_detects_modified_and_deleted_rows(spark, tmp_path):
    original_df = make_df(spark, documents(en=300), DOCUMENTS_SCHEMA)
    build_manifest(original_df).write.parquet(str(tmp_path / "manifest"))
    modified_df = original_df.where("doc_id != 1").withColumn(
        "text", expr("if(doc_id = 8, text || ' ', text)")
    )
    digests_df = modified_df.select(
        "doc_id", leaf_digest(ManifestLayout().fields).alias("presented")
    )
    result_df = verify_proofs(
        spark.read.parquet(str(tmp_path / "manifest")).join(
            digests_df, "doc_id", "left"
        ),
        "presented",
    )
    assert sorted(row.doc_id for row in result_df.where("NOT verified").collect()) == [
        1,
        8,
    ]


def test_audit_reports_changed_missing_added_and_duplicate_rows(spark):
    intact, edited, deleted, deduplicated, duplicated, lang_changed = documents(en=6)
    released_rows = [
        intact,
        edited,
        deleted,
        deduplicated,
        deduplicated,
        duplicated,
        lang_changed,
        (None,) * 5,
    ]
    current_rows = [
        intact,
        (*edited[:4], ""),
        deduplicated,
        duplicated,
        duplicated,
        (*lang_changed[:2], "de", *lang_changed[3:]),
        (None,) * 5,
        (99, *intact[1:]),
    ]
    manifest_df = build_manifest(make_df(spark, released_rows, DOCUMENTS_SCHEMA))
    root = brute_force_manifest(released_rows)[0][3]
    current_df = with_clashing_columns(
        make_df(spark, current_rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 AS leaf", "2 AS present")
    assert Counter(audit_rows(current_df, manifest_df, root).collect()) == Counter(
        [
            (intact[0], "intact", 1, 1, 1),
            (None, "intact", 1, 1, 1),
            (edited[0], "changed", 1, 1, 0),
            (lang_changed[0], "changed", 1, 1, 0),
            (deduplicated[0], "changed", 2, 1, 1),
            (duplicated[0], "changed", 1, 2, 1),
            (deleted[0], "missing", 1, 0, 0),
            (99, "added", 0, 1, 0),
        ]
    )


def test_audit_raises_when_row_and_manifest_entry_are_both_deleted(spark):
    documents_df = make_df(spark, documents(en=5), DOCUMENTS_SCHEMA)
    tampered_manifest_df = build_manifest(documents_df).where("doc_id != 1")
    root = brute_force_manifest(documents(en=5))[0][3]
    assert verify_proofs(tampered_manifest_df, "leaf").where("NOT verified").isEmpty()
    with pytest.raises(ValueError, match=f"not {root}"):
        audit_rows(documents_df.where("doc_id != 1"), tampered_manifest_df, root)


def test_audit_handles_empty_manifest(spark):
    empty_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    manifest_df = build_manifest(empty_df)
    assert audit_rows(empty_df, manifest_df, None).isEmpty()
    assert [
        row.status
        for row in audit_rows(
            make_df(spark, documents(en=1), DOCUMENTS_SCHEMA), manifest_df, None
        ).collect()
    ] == ["added"]


def test_physical_plan_has_no_python_udfs_or_cross_joins(spark):
    manifest_df = build_manifest(
        make_df(spark, documents(en=300, de=2), DOCUMENTS_SCHEMA)
    )
    plan = manifest_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
