"""Tests for manifests against an in-memory Merkle tree. All documents are synthetic."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, lower, when

from seedline.llm import jobs
from seedline.llm.manifest import (
    FIELDS,
    audit_corpus,
    build_manifest,
    find_coverage_errors,
    leaf_digest,
    verify_leaves,
)
from seedline.llm.time_forward import PROOF_TYPE
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, stored

EXTRA_COLUMNS_DDL = ", source string, lang string, n_chars bigint"
COLUMNS = "doc_id leaf subroot root proof"
MANIFEST_SCHEMA = (
    f"doc_id long, leaf string, subroot string, root string, proof {PROOF_TYPE}"
)


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, pos = divmod(leaf_index // leaves_per_node, fanout)
            group = groups[group_index]
            proof.append(
                {"before": "".join(group[:pos]), "after": "".join(group[pos + 1 :])}
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Build the expected manifest for rows whose columns are ``FIELDS``."""

    def sort_key(row: tuple) -> tuple:
        doc_id, source = row[:2]
        key_prefix = (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
        )
        return *key_prefix, plain_leaf(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_reference_merkle_tree(list(map(plain_leaf, group)), fanout)
        for group in source_groups
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def make_corpus_df(spark, rows: list[tuple]):
    docs = documents(
        spark, [(row[0], row[4], *row[1:4]) for row in rows], EXTRA_COLUMNS_DDL
    )
    return docs.withColumns(
        dict.fromkeys(["tree", "index", "width", "root", "proof"], lit(7))
    )


@pytest.mark.parametrize("fanout, tier_levels", [(16, 3), (16, 1), (3, 2)])
def test_manifest_matches_reference_across_tree_shapes(spark, fanout, tier_levels):
    sizes = {None: 17, "": 1, "～": 256, "😀": 257, "Z": 16} | {
        f"s{n}": n for n in range(1, 15)
    }
    rows = [
        (n * 7 % 300, s, "en", n, f"t{n}")
        for s, size in sizes.items()
        for n in range(size)
    ]
    manifest = build_manifest(
        make_corpus_df(spark, rows), fanout=fanout, tier_levels=tier_levels
    )
    assert_rows(manifest, COLUMNS, build_reference_manifest(rows, fanout))


@pytest.mark.parametrize("n_rows", [0, 1, len(EDGE_CASE_ROWS)])
def test_edge_case_rows_and_small_tables(spark, n_rows):
    rows = [
        (doc_id, "web", None, None, text) for doc_id, text in EDGE_CASE_ROWS[:n_rows]
    ]
    assert_rows(
        build_manifest(make_corpus_df(spark, rows)),
        COLUMNS,
        build_reference_manifest(rows) if rows else [],
    )


def test_only_unchanged_rows_are_verified(spark):
    rows = [(n, f"s{n % 2}", "en", 4, "Text" if n % 3 else "text") for n in range(40)]
    claimed_digest = when(col("doc_id") > 0, leaf_digest(*FIELDS[:-1], lower("text")))
    manifest = build_manifest(
        make_corpus_df(spark, rows), claimed_digest.alias("claimed")
    )
    expected = [(n, n > 0 and n % 3 == 0) for n in range(40)]
    assert_rows(verify_leaves(manifest, col("claimed")), "doc_id verified", expected)


def test_job_matches_reference_manifest(spark, data_dir):
    expected = build_reference_manifest(stored(data_dir, "documents", *FIELDS))
    assert_rows(jobs.dataset_manifest(spark, data_dir), COLUMNS, expected)


def test_audit_reports_status_of_each_document(spark):
    def make_row(
        doc_id: int | None, text: str | None = "text", source: str | None = "web"
    ) -> tuple:
        return doc_id, source, None, None, text

    edge_case_rows = [make_row(*pair) for pair in EDGE_CASE_ROWS]
    published_rows = [*edge_case_rows, *map(make_row, range(8))]
    root = build_reference_manifest(published_rows)[0][3]
    # Forge the manifest leaf of document 4 to match its altered text, and drop document 7's proof.
    leaf = when(col("doc_id") == 4, plain_leaf(make_row(4, "lie"))).otherwise(
        col("leaf")
    )
    proof = when(~col("doc_id").eqNullSafe(7), col("proof"))
    manifest = build_manifest(make_corpus_df(spark, published_rows)).withColumns(
        {"leaf": leaf, "proof": proof}
    )
    current_rows = [
        make_row(0),
        make_row(1, "Text"),
        make_row(2, source=None),
        make_row(4, "lie"),
        *map(make_row, (5, 5, 6, 7, 8)),
    ]
    statuses = "verified altered altered missing forged altered verified forged unlisted".split()
    expected = dict(enumerate(statuses)) | {
        doc_id: "verified" for doc_id, _ in EDGE_CASE_ROWS
    }
    audit = audit_corpus(
        make_corpus_df(spark, edge_case_rows + current_rows), manifest, root
    )
    assert_rows(audit, "doc_id status", expected.items())
    assert_rows(audit.filter("doc_id IN (5, 906)"), "n_rows n_listed", [(2, 1), (2, 2)])
    assert audit_corpus(make_corpus_df(spark, []), manifest.limit(0), root).isEmpty()


def test_saved_manifest_verifies_corpus_only_with_matching_root(
    spark, data_dir, tmp_path
):
    manifest_path = str(tmp_path / "manifest")
    jobs.dataset_manifest(spark, data_dir).write.parquet(manifest_path)
    rows = build_reference_manifest(stored(data_dir, "documents", *FIELDS))
    for root, status in ((rows[0][3], "verified"), (digest("another"), "forged")):
        audit = jobs.manifest_audit(spark, data_dir, manifest=manifest_path, root=root)
        assert_rows(audit, "doc_id status", [(row[0], status) for row in rows])
        expected_errors = [] if status == "verified" else [("withheld", root)]
        assert_rows(
            jobs.manifest_coverage(spark, manifest_path, root=root),
            "fault digest",
            expected_errors,
        )


@pytest.mark.parametrize("kept_share", [0.9, 0.3, 0])
def test_coverage_errors_match_full_tree_traversal(spark, kept_share):
    rng = random.Random(4)
    entries = build_reference_manifest([(n, *"abcd") for n in range(81)], 3)
    sampled_ids = rng.sample(range(81), int(81 * kept_share))
    entry_counts = Counter({n: rng.choice([1, 1, 3]) for n in sampled_ids})

    def traverse(ids: range, path: list[int], neighbour_id: int | None):
        listed_ids = [n for n in ids if entry_counts[n]]
        subtree_root = build_reference_merkle_tree([entries[n][1] for n in ids], 3)[0]
        if not listed_ids:
            yield "withheld", path, subtree_root, 0, neighbour_id
        elif child_size := len(ids) // 3:
            for i in range(3):
                yield from traverse(
                    ids[i * child_size :][:child_size], [*path, i], listed_ids[0]
                )
        elif entry_counts[ids[0]] > 1:
            yield "repeated", path, subtree_root, entry_counts[ids[0]], ids[0]

    manifest = spark.createDataFrame(
        [entries[n] for n in entry_counts.elements()], MANIFEST_SCHEMA
    )
    errors_df = find_coverage_errors(manifest, entries[0][3])
    assert_rows(
        errors_df,
        "fault path digest n_listed doc_id",
        list(traverse(range(81), [], None)),
    )


def test_coverage_with_duplicate_rows_invalid_proofs_and_single_leaf(spark):
    def find_errors(entries: list[tuple]):
        conflicting_columns = dict.fromkeys(
            ["path", "step", "depth", "children"], lit(7)
        )
        manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA).withColumns(
            conflicting_columns
        )
        return find_coverage_errors(manifest, entries[0][3])

    null_row = (None,) * len(FIELDS)
    first, second, other = build_reference_manifest(
        [null_row, null_row, (5, "web", "en", 0, "")]
    )
    assert find_errors([first, second, other]).isEmpty()
    expected_errors = [("repeated", [0, 0], None), ("withheld", [0, 1], None)]
    assert_rows(
        find_errors([first, first, other]), "fault path doc_id", expected_errors
    )
    invalid_entries = [(*other[:4], None), (*other[:4], [None]), (5, None, *other[2:])]
    assert_rows(
        find_errors([first, second, *invalid_entries]),
        "fault digest",
        [("withheld", other[1])],
    )
    single_leaf_manifest = build_reference_manifest([null_row])
    assert find_errors(single_leaf_manifest).isEmpty()
    assert_rows(
        find_errors(single_leaf_manifest * 2),
        "fault path n_listed",
        [("repeated", [], 2)],
    )
