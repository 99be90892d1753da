"""Merkle manifest of a corpus: a single root hash, and an inclusion proof for each row.

Each source has a tree over its rows, ordered by id, whose root is the source's subroot. The
subroots, sorted bytewise by source, are the leaves of a top-level tree. Both are evaluated by
:mod:`seedline.llm.time_forward`. Texts are read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    reverse,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from seedline.llm.time_forward import PROOF_TYPE, MerkleForest
from seedline.operators.ranking import with_row_number
from seedline.sources.scratch import save_step

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
TIER_LEVELS = 3
_DIGEST_CHARS = 64


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<bytes>:<value>``, or ``-`` if null."""
    texts = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf's proof. It matches the manifest only if the row is unchanged."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(concat(step["before"], digest, step["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def build_manifest(
    docs: DataFrame,
    *passthrough_cols: Column,
    fields: Sequence[str] = FIELDS,
    fanout: int = FANOUT,
    tier_levels: int = TIER_LEVELS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Any ``passthrough_cols`` are appended. A leaf is the hash of ``fields``, which can be any length;
    nulls and empty strings hash differently, and other columns are ignored. Null sources and null
    ids sort first. Rows with the same id are ordered by leaf, and each duplicate row gets its own
    leaf. Empty input yields no rows.
    """
    row = struct("doc_id", *passthrough_cols).alias("row")
    source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
    hashed_df = save_step(
        docs.select(source_key.alias("tree"), leaf_digest(*fields).alias("digest"), row)
    )
    source_trees = MerkleForest(
        _assign_leaf_indices(hashed_df, "row.doc_id", "digest"), fanout, tier_levels
    )

    subroots_df = source_trees.roots().select(
        lit("").alias("tree"), "digest", struct("tree", "level").alias("source")
    )
    top_tree = MerkleForest(
        _assign_leaf_indices(subroots_df, "source.tree"), fanout, tier_levels
    )
    root = next((node.digest for node in top_tree.roots().take(1)), None)

    top_leaves_df = top_tree.proven_leaves(
        top_tree.roots().withColumn("proof", array().cast(PROOF_TYPE))
    )
    subroot_proofs_df = save_step(top_leaves_df.select("source.*", "digest", "proof"))
    return source_trees.proven_leaves(subroot_proofs_df).select(
        "row.doc_id",
        col("digest").alias("leaf"),
        col("root").alias("subroot"),
        lit(root).cast("string").alias("root"),
        "proof",
        *(
            col("row")[name].alias(name)
            for name in docs.select(*passthrough_cols).columns
        ),
    )


def verify_leaves(manifest: DataFrame, claimed_leaf: Column) -> DataFrame:
    """Verify a claimed leaf against each row's proof, and hash the proof as ``proof_sha256``.

    A row is ``verified`` if ``folded_root`` equals the manifest root. A null claim always fails.
    """
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    return manifest.select(
        *"doc_id leaf subroot root".split(),
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        compute_root_from_proof(claimed_leaf, col("proof")).alias("folded_root"),
    ).withColumn("verified", col("folded_root").eqNullSafe(col("root")))


def audit_corpus(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Reconcile a corpus with a stored manifest, trusting only the published ``root``.

    Return ``n_rows``, ``n_listed`` (manifest leaves) and ``status`` for each ``doc_id`` in either:

    - ``forged`` if any of its proofs is null or does not resolve to the root;
    - ``missing`` if it is absent from the corpus, and ``unlisted`` if absent from the manifest;
    - ``altered`` if its row hashes do not exactly match its leaves, including duplicate counts;
    - ``verified`` otherwise.

    Null ids are grouped as one id, and other columns are ignored. Texts are hashed map-side, and
    duplicate rows are counted before the shuffle. Rows dropped from or duplicated in both inputs
    are not detected here; use :func:`find_coverage_errors` for those.
    """
    is_forged = ~compute_root_from_proof(col("leaf"), col("proof")).eqNullSafe(root)
    expected_df = manifest.select("doc_id", "leaf", lit(True), is_forged)
    actual_df = docs.select("doc_id", leaf_digest(*fields), lit(False), lit(False))
    leaf_counts_df = (
        expected_df.union(actual_df)
        .toDF("doc_id", "leaf", "listed", "forged")
        .groupBy("doc_id", "leaf")
        .agg(
            count_if(~col("listed")).alias("n_rows"),
            count_if("listed").alias("n_listed"),
            bool_or("forged").alias("forged"),
        )
        .withColumn("altered", col("n_rows") != col("n_listed"))
    )
    doc_counts_df = leaf_counts_df.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_listed")),
        *(bool_or(name).alias(name) for name in ("forged", "altered")),
    )
    status = (
        when(col("forged"), "forged")
        .when(col("n_rows") == 0, "missing")
        .when(col("n_listed") == 0, "unlisted")
        .when(col("altered"), "altered")
        .otherwise("verified")
    )
    return doc_counts_df.select("doc_id", "n_rows", "n_listed", status.alias("status"))


def find_coverage_errors(manifest: DataFrame, root: str) -> DataFrame:
    """Find where a manifest fails to list each leaf under the published ``root`` exactly once.

    A proof contains the sibling hashes along its leaf's path, so the remaining proofs reveal any
    removed rows. Each error has a ``digest`` and a ``path`` of child indices from the root.
    ``withheld`` marks a maximal subtree with no listed leaf; its ``doc_id`` is the minimum listed
    under its parent. ``repeated`` marks a duplicate leaf, listed ``n_listed`` times. A complete
    manifest yields no errors.

    Rows whose proof is null or does not resolve to the root count as unlisted, so an empty manifest
    reports the root itself as withheld. Identical rows are distinguished by path, and other columns
    are ignored. The manifest is scanned once, and each task shuffles one row per node.
    """
    verified_df = manifest.filter(
        compute_root_from_proof(col("leaf"), col("proof")) == root
    )
    root_path = array().cast("array<int>").alias("path")
    paths_df = _explode_proof_paths(verified_df).unionByName(
        manifest.sparkSession.range(1).select(root_path), allowMissingColumns=True
    )
    nodes_df = paths_df.groupBy("path").agg(
        collect_set("place").alias("taken"),
        count("leaf").alias("n_listed"),
        *(F.min(name).alias(name) for name in ("children", "leaf", "doc_id")),
    )

    def build_error(
        error_type: str, path: Column, digest: Column, n_listed: Column
    ) -> Column:
        fields = {
            "fault": lit(error_type),
            "path": path,
            "digest": digest,
            "n_listed": n_listed,
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    def build_withheld_error(child_idx: Column) -> Column:
        digest = substring("children", child_idx * _DIGEST_CHARS + 1, _DIGEST_CHARS)
        return build_error(
            "withheld", array_append(path, child_idx), digest, lit(0).cast("long")
        )

    path, n_listed = col("path"), col("n_listed")
    missing_children = array_except(
        sequence(lit(0), _n_digests(col("children")) - 1), "taken"
    )
    errors = (
        when(isnotnull("children"), transform(missing_children, build_withheld_error))
        .when(n_listed > 1, array(build_error("repeated", path, col("leaf"), n_listed)))
        .when(n_listed == 0, array(build_error("withheld", path, lit(root), n_listed)))
    )
    return nodes_df.select(inline(errors), "doc_id")


def _explode_proof_paths(manifest: DataFrame) -> DataFrame:
    """Explode each proof into one row per node on the path from the root to its ``leaf``.

    ``place`` is the index of the next node in ``children``. The proof omits that child's digest,
    so it is left blank.
    """
    steps, depth = reverse("proof"), col("depth")
    child_indices = transform(steps, lambda step: _n_digests(step["before"]))
    paths_df = manifest.select(
        "doc_id", "leaf", steps.alias("steps"), child_indices.alias("places")
    )
    exploded_steps = posexplode(array_append("steps", lit(None))).alias("depth", "step")
    return paths_df.select("doc_id", "leaf", "places", exploded_steps).select(
        F.slice("places", 1, depth).alias("path"),
        get("places", depth).alias("place"),
        concat("step.before", lit(" " * _DIGEST_CHARS), "step.after").alias("children"),
        when(isnull("step"), col("leaf")).alias("leaf"),
        "doc_id",
    )


def _n_digests(digests: Column) -> Column:
    return (length(digests) / _DIGEST_CHARS).cast("int")


def _assign_leaf_indices(leaves_df: DataFrame, *order_cols: str) -> DataFrame:
    indexed_df = with_row_number(
        leaves_df, ["tree"], order_cols, "index", out_of="width"
    )
    return indexed_df.withColumn("index", col("index") - 1)
