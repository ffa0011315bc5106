"""Tests for the Merkle manifest against a pure-Python reference implementation."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.manifest import (
    ManifestSpec,
    Manifest,
    audit,
    build_manifest,
    proof_digest,
    add_inclusion_proofs,
)
from tallyhouse.llm.merkle_dag import TreeLayout, compute_root_from_proof
from tallyhouse.llm.recipe import MANIFEST_SPEC
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMAS, with_extra_columns
from tests.support import assert_same_rows, get_data_dir, create_df, records


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[str]]]:
    """Return the Merkle root and each leaf's sibling hashes in bottom-up order."""
    positions, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for position, proof in zip(positions, siblings):
            proof += [
                node
                for i, node in enumerate(chunks[position // fanout])
                if i != position % fanout
            ]
        nodes, positions = [sha256_hex(*chunk) for chunk in chunks], [
            position // fanout for position in positions
        ]
    return nodes[0], siblings


def build_reference_manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    """Return the expected ID, leaf hash, subroot, root and proof digest for each row."""
    ordered = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            leaf_of(r),
        ),
    )
    groups = [list(members) for _, members in groupby(ordered, lambda row: row[2])]
    trees = [
        build_reference_merkle_tree(list(map(leaf_of, members)), fanout)
        for members in groups
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in trees], fanout
    )
    return [
        (row[0], leaf_of(row), subroot, root, sha256_hex(*leaf_proof, *subroot_proof))
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(members, leaf_proofs)
    ]


# Group sizes are near powers of two and three. The last two keys sort in the opposite order in UTF-16.
ROW_COUNTS_BY_LANGUAGE = {
    None: 3,
    "": 1,
    "de": 2,
    "en": 33,
    "es": 16,
    "fr": 9,
    "Z": 1,
    "￮": 5,
    "𠀀": 28,
}
LANGUAGES = [lang for lang, size in ROW_COUNTS_BY_LANGUAGE.items() for _ in range(size)]
ROWS = [
    (
        i * 37 % 101 - 20,
        EDGE_CASE_TEXTS[i % 6],
        lang,
        [None, "-", "web"][i % 3],
        i or None,
    )
    for i, lang in enumerate(LANGUAGES)
] + [(500, EDGE_CASE_TEXTS[-1], "en", "web", 1)]
DUPLICATE_ID_ROWS = [(7, "same", "xx", None, 4)] * 9 + [
    (7, "other", "xx", None, 5),
    (None,) * 5,
    (None, "no id", "xx", "", 0),
]


def test_manifest_audit_matches_reference_on_sample_data(spark):
    rows = [tuple(row.values()) for row in records(get_data_dir("sf0.01"), "documents")]
    expected = [(*row, row[3], True) for row in build_reference_manifest(rows)]
    assert_same_rows(queries.manifest_audit(spark, get_data_dir("sf0.01")), expected)


@pytest.mark.usefixtures("scalable_plans")
@pytest.mark.parametrize(
    ("rows", "shape"),
    [
        (ROWS + DUPLICATE_ID_ROWS, TreeLayout(2, 2)),
        (ROWS, TreeLayout(3, 3)),
        (ROWS[:1], TreeLayout()),
    ],
    ids=["odd rows and repeats in three tiers", "three children", "a lone leaf"],
)
def test_every_leaf_has_valid_inclusion_proof(spark, rows, shape):
    documents_df = with_extra_columns(
        create_df(spark, SCHEMAS["documents"], rows),
        "leaf group key position rank size",
    )
    manifest = build_manifest(documents_df, MANIFEST_SPEC, shape)
    proofs_df = add_inclusion_proofs(
        manifest, with_extra_columns(manifest.leaves, "leaf digest path size")
    )
    actual_df = proofs_df.select(
        "key",
        "leaf",
        "subroot",
        compute_root_from_proof("leaf", "proof"),
        proof_digest("proof"),
        "digest",
    )
    expected = build_reference_manifest(rows, shape.fanout)
    assert manifest.root == expected[0][3]
    assert_same_rows(actual_df, [(*row, "digest") for row in expected])


def test_saved_manifest_verifies_only_unmodified_rows(spark, tmp_path):
    rows = ROWS[:30] + DUPLICATE_ID_ROWS
    build_manifest(create_df(spark, SCHEMAS["documents"], rows), MANIFEST_SPEC).save(
        str(tmp_path)
    )
    # Synthetic changes: modify each column in turn, including an empty text set to null and an unknown document ID.
    doc_id, text, lang, source, n_chars = ROWS[7]
    modified_rows = [
        (doc_id, None, lang, source, n_chars),
        (doc_id, text, "de", source, n_chars),
        (doc_id, text, lang, None, n_chars),
        (doc_id, text, lang, source, n_chars + 1),
        (999, text, lang, source, n_chars),
    ]
    actual_df = audit(
        Manifest.load(spark, str(tmp_path)),
        create_df(spark, SCHEMAS["documents"], rows[5:] + modified_rows),
    )
    expected = [(row[0], True, True) for row in rows[5:]] + [
        (row[0], False, row[0] != 999) for row in modified_rows
    ]
    assert_same_rows(
        actual_df.select("doc_id", "verified", F.isnotnull("proof")), expected
    )


def test_proofs_are_valid_when_groups_share_subtrees(spark):
    rows = [
        (key, group)
        for group, size in [("a", 2), ("b", 4), ("c", 4), ("d", 9)]
        for key in range(size)
    ]
    manifest = build_manifest(
        create_df(spark, "key int, kind string", rows),
        ManifestSpec(["key"], "kind", "key"),
        TreeLayout(2, 2),
    )
    actual_df = add_inclusion_proofs(manifest, manifest.leaves).select(
        "leaf", compute_root_from_proof("leaf", "proof")
    )
    assert_same_rows(
        actual_df, [(sha256_hex(f"1:{key}"), manifest.root) for key, _ in rows]
    )


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(create_df(spark, SCHEMAS["documents"], []), MANIFEST_SPEC)
    [row] = audit(manifest, create_df(spark, SCHEMAS["documents"], ROWS[:1])).collect()
    assert (manifest.root, row.folded_root, row.verified) == (None, None, False)
