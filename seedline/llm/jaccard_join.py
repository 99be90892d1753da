"""Exact Jaccard similarity join on word shingles, using count-vector R-trees.

A single tree over all documents would not fit in one task, so shingle sets are first assigned to
blocks such that similar sets always share a block. Within each block, an R-tree of count vectors
bounds the overlap of every pair, and the remaining candidates are verified on the full sets.

1. Deduplicate identical texts and prune those with too many unique shingles to have a match.
2. Order the remaining shingles by frequency. Similar sets must share one of their rarest shingles
   (prefix filtering). A shingle's block id is the id of the first set that contains it, and each
   set is assigned to the blocks of its prefix shingles.
3. Filter by size. In the first block that two sets share, they have no rarer shingle in common,
   which bounds the size of a set's matches there. For the smaller set of a pair, that bound must be
   at least its own size; such sets are indexed. Sets that cannot match any indexed set, such as
   pages generated from one template, are removed from the block.
4. Split large blocks into tiles of bounded size.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size has
one shingle. A null text, or one without words, has none and matches nothing. Shingles are compared
by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from seedline.llm.batching import save_large_step
from seedline.llm.count_tree import CountTree, count_vectors
from seedline.llm.documents import (
    left_join_sparse,
    doc_key,
    nulls_last_key,
    text_or_empty,
    wrap_with_doc_key,
)
from seedline.llm.key_filter import KeyFilter
from seedline.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    chunks,
    list_array,
    shingles,
    split_words,
)
from seedline.operators.graph import connected_components
from seedline.operators.joins import lookup
from seedline.operators.keyed import deduplicate_by_key
from seedline.sources.scratch import save_step

Batches = Iterator[pa.RecordBatch]

# Oversampling factor, relative to the number of shingles needed to prove a text has no match.
_PRUNING_MARGIN = 1.35
# Each set-to-cell assignment row takes about 80 bytes.
MAX_BROADCAST_ROWS = 200_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: shingle size, minimum Jaccard similarity (``percent``) and tile sizes."""

    shingle_words: int = 5
    percent: int = 80
    tile_sets: int = 512
    tile_shingles: int = 2_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"not a possible similarity: {self}")

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a similar set."""
        return floor(size * (100 - self.percent) / 100)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Clusters are the connected components of the similarity graph. ``component_id`` is the smallest
    document id in the component, and is null only if all of its ids are null. Already connected
    pairs skip verification, so a large cluster of near duplicates takes linear time.
    """
    return _assign_components(docs, similarity).select(
        "doc.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per component, preserving all columns."""
    clustered = (
        _assign_components(docs, similarity)
        .filter("component_size > 1")
        .select("doc", "first")
    )
    joined, unmatched = left_join_sparse(
        wrap_with_doc_key(docs), save_step(clustered.distinct())
    )
    representatives = deduplicate_by_key(
        joined.filter("doc = first"), ["doc"], "row.doc_id"
    )
    deduplicated = unmatched.union(
        joined.filter("first IS NULL").union(representatives).drop("first")
    )
    return deduplicated.select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a document-to-representative mapping.

    Pairs have ``left_id`` and ``right_id``, each the smallest id among documents with that text.
    The mapping gives that ``representative_id`` for every ``doc_id``. The number of pairs is
    quadratic in cluster size; to deduplicate, use :func:`cluster_near_duplicates`.
    """
    doc_digests, texts, sets = _build_shingle_sets(docs, similarity)
    blocks = save_step(_assign_blocks(sets, similarity)).withColumn(
        "label", col("node")
    )
    cells = _build_join_cells(blocks, blocks.filter("indexed"), similarity)
    edges = _links(cells, sets, similarity, every_link=True)
    node_docs = lookup(
        sets.select("node", "digest"), texts.select("digest", "first"), ["digest"]
    )
    for side in ("node", "target"):
        side_docs = node_docs.select(
            col("node").alias(side), col("first").alias(f"{side}_doc")
        )
        edges = lookup(edges, side_docs, [side])
    endpoints = sort_array(array("node_doc", "target_doc"))
    pairs = (
        edges.filter("node_doc != target_doc")
        .select(endpoints.alias("ends"))
        .distinct()
    )
    return (
        pairs.selectExpr("ends[0].doc_id AS left_id", "ends[1].doc_id AS right_id"),
        lookup(doc_digests, texts, ["digest"]).selectExpr(
            "doc.doc_id", "first.doc_id AS representative_id"
        ),
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles``, ``component_size`` and canonical doc ``first``."""
    doc_digests, texts, sets = _build_shingle_sets(docs, similarity)
    text_components = (
        lookup(sets.drop("shingles"), _find_components(sets, similarity), ["node"])
        .groupBy("digest")
        .agg(
            F.max("n_shingles").alias("set_size"), F.max("component").alias("component")
        )
    )
    texts = save_step(lookup(texts, text_components, ["digest"]))
    clustered = texts.filter("component IS NOT NULL")
    component_stats = clustered.groupBy("component").agg(
        _min_doc_key("first"), F.sum("copies").alias("copies")
    )
    texts = lookup(
        clustered.drop("first", "copies"), component_stats, ["component"]
    ).unionByName(texts.filter("component IS NULL"))
    n_shingles = coalesce("n_shingles", "set_size")
    return lookup(doc_digests, texts, ["digest"]).select(
        "doc",
        n_shingles.alias("n_shingles"),
        when(n_shingles > 0, col("first")).otherwise(col("doc")).alias("first"),
        when(n_shingles > 0, col("copies")).otherwise(1).alias("component_size"),
    )


def _min_doc_key(doc: str) -> Column:
    return F.min(struct(nulls_last_key(col(doc)["doc_id"]), doc))[doc].alias("first")


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ...]:
    """Return all document keys, the distinct texts, and the shingle sets of candidate texts.

    All three include the text ``digest``. In the second, only pruned texts have ``n_shingles``.
    """
    keyed_docs = docs.select(doc_key(), text_or_empty())
    digest = unhex(sha2("text", 256)).substr(1, 16).alias("digest")
    doc_digests = save_step(keyed_docs.select("doc", digest))
    texts = doc_digests.groupBy("digest", "doc.text_hash").agg(
        _min_doc_key("doc"), count("*").alias("copies")
    )
    texts = save_large_step(
        texts.join(_find_isolated_texts(keyed_docs, similarity), "text_hash", "left")
    )
    candidate_filter = KeyFilter(texts.filter("n_shingles IS NULL"), xxhash64("first"))
    # False positives from the filter are harmless: each only adds an extra set.
    candidates = candidate_filter.flag(keyed_docs, xxhash64("doc"), "wanted").filter(
        "wanted"
    )
    sets = _shingle_texts(candidates.select(digest, "text"), similarity, share=1.0)
    return (
        doc_digests,
        texts,
        save_step(sets.withColumn("node", monotonically_increasing_id())),
    )


def _find_isolated_texts(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find texts that cannot match because the number of shingles unique to them exceeds the slack.

    All texts sample shingles from the same hash range, so counts within that range are exact.
    """
    sample_fraction = _PRUNING_MARGIN * (100 - similarity.percent) / 100
    return (
        _shingle_texts(
            keyed_docs.select("doc.text_hash", "text"), similarity, sample_fraction
        )
        .select("text_hash", "n_shingles", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("text_hash").alias("text_hash"),
            F.max("text_hash").alias("last_hash"),
            F.max("n_shingles").alias("n_shingles"),
        )
        .filter("text_hash = last_hash")
        .groupBy("text_hash", "n_shingles")
        .count()
        .filter(col("count") > similarity.slack(col("n_shingles")))
        .drop("count")
    )


def _shingle_texts(
    df: DataFrame, similarity: SimilarityConfig, share: float
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and the sorted, distinct ``shingles``.

    ``shingles`` is limited to the fraction ``share`` of the hash space; ``n_shingles`` is not.
    """
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    def shingle_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            words = split_words(chunk["text"], WHITESPACE_SPLIT_TABLE)
            word_hashes, sizes, sets = words.hashes(), [], []
            for start, end in pairwise(words.offsets):
                hashes = np.sort(
                    shingles(word_hashes[start:end], similarity.shingle_words)
                )
                hashes = np.concatenate(
                    [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
                )
                sizes.append(len(hashes))
                sets.append(hashes[hashes <= max_hash])
            output_batch = chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes)
            )
            yield output_batch.append_column("shingles", list_array(sets))

    base_schema = df.drop("text").schema.toDDL().replace(" NOT NULL", "")
    return df.mapInArrow(
        shingle_batches, f"{base_schema}, n_shingles long, shingles array<long>"
    )


def _assign_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign sets to blocks and add each block's ``n_tiles`` and ``pivot``.

    The pivot is the member with the highest fraction of shared shingles. Shingles are ordered by
    document frequency, then block id, so a set's counts per (frequency, block) are enough to
    determine the blocks of its rarest shingles.
    """
    postings = sets.select("node", explode("shingles").alias("shingle"))
    shared = save_large_step(
        postings.groupBy("shingle")
        .agg(
            count("*").alias("frequency"),
            F.min("node").alias("block"),
            F.max("node").alias("last"),
        )
        .filter("frequency > 1")
    )
    # Most shared shingles occur in two sets, already known from min/max. Only the rest need a join.
    pair_postings = shared.filter("frequency = 2").withColumn(
        "node", explode(array("block", "last"))
    )
    frequent = shared.filter("frequency > 2")
    shingle = col("shingle")
    candidates = (
        KeyFilter(frequent, shingle).flag(postings, shingle, "passes").filter("passes")
    )
    shared_postings = (
        candidates.drop("passes").join(frequent, "shingle").unionByName(pair_postings)
    )
    shingle_groups = shared_postings.groupBy("node", "frequency", "block")
    node_window = Window.partitionBy("node")
    most_frequent_first = node_window.orderBy(desc("frequency"), desc("block"))
    size = col("n_shingles")
    percent = similarity.percent
    max_match_size = expr(
        f"((n_shingles - n_rarer) * {100 + percent}) div {percent} - n_shingles"
    )
    members = save_large_step(
        shingle_groups.count()
        .join(sets.select("node", "n_shingles"), "node")
        .withColumn("n_rarer", size - F.sum("count").over(most_frequent_first))
        .withColumn("common_share", F.sum("count").over(node_window) / size)
        .filter(col("n_rarer") <= similarity.slack(size))
        .groupBy("block", "node", "n_shingles", "common_share")
        .agg(F.max(max_match_size).alias("reach"))
        .withColumn("indexed", col("reach") >= size)
    )
    size_bounds = (
        members.filter("indexed")
        .groupBy("block")
        .agg(F.min(size).alias("least_size"), F.max("reach").alias("most_reach"))
    )
    members = (
        lookup(members, size_bounds, ["block"], "inner")
        .filter("least_size <= reach AND n_shingles <= most_reach")
        .select(*members.columns)
    )
    block_stats = members.groupBy("block").agg(
        count("*").alias("n_sets"),
        _n_tiles(similarity).alias("n_tiles"),
        F.max(struct("common_share", "node"))["node"].alias("pivot"),
    )
    return lookup(members, block_stats.filter("n_sets > 1"), ["block"], "inner")


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge.

    The first pass joins each tile with itself and its block's pivot. This usually connects most of
    a large block, so only members outside its largest component are compared across tiles.
    """
    blocks = save_step(_assign_blocks(sets, similarity))
    tiles = when(col("node") == col("pivot"), _all_tile_ids("n_tiles"))
    cells = blocks.withColumn(
        "tile", explode(tiles.otherwise(array(_tile_id("n_tiles"))))
    ).select(
        array("block", "tile").alias("cell"),
        "node",
        col("node").alias("label"),
        lit(True).alias("probe"),
    )
    components = _cluster_cells(cells, sets, similarity)

    split_blocks = blocks.filter("n_tiles > 1")
    if split_blocks.isEmpty():
        return components
    split_blocks = save_step(
        lookup(split_blocks, components, ["node"]).withColumn(
            "label", coalesce("component", "node")
        )
    )
    largest_components = (
        split_blocks.groupBy("block", "label")
        .count()
        .groupBy("block")
        .agg(F.max(struct("count", "label"))["label"].alias("largest"))
    )
    remaining = save_step(
        lookup(split_blocks, largest_components, ["block"]).filter("label != largest")
    )
    if remaining.isEmpty():
        return components
    # Every unresolved pair includes a set from `remaining` and an indexed set, possibly the same.
    indexed_cells = _build_join_cells(
        split_blocks, remaining.filter("indexed"), similarity
    )
    unindexed_cells = _build_join_cells(
        split_blocks.filter("indexed"), remaining.filter("NOT indexed"), similarity
    )
    unindexed_cells = unindexed_cells.withColumn(
        "cell", array_append("cell", lit(-1).cast("long"))
    )
    merged = _cluster_cells(indexed_cells.union(unindexed_cells), sets, similarity)
    component_mapping = merged.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    return (
        lookup(components, component_mapping, ["component"])
        .select("node", coalesce("merged", "component").alias("component"))
        .unionByName(merged)
        .distinct()
    )


def _build_join_cells(
    members: DataFrame, probes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Partition each block's cross product of probes and members into cells of bounded size."""
    probe_tile_counts = probes.groupBy("block").agg(
        _n_tiles(similarity).alias("n_probe_tiles")
    )

    def assign_cells(
        df: DataFrame, tile: Column, probe_tile: Column, is_probe: bool
    ) -> DataFrame:
        tiled = lookup(df, probe_tile_counts, ["block"], "inner").select(
            "*", tile.alias("tile"), probe_tile.alias("probe_tile")
        )
        cell = array("block", "tile", "probe_tile").alias("cell")
        return tiled.select(cell, "node", "label", lit(is_probe).alias("probe"))

    return assign_cells(
        members, _tile_id("n_tiles"), explode(_all_tile_ids("n_probe_tiles")), False
    ).union(
        assign_cells(
            probes, explode(_all_tile_ids("n_tiles")), _tile_id("n_probe_tiles"), True
        )
    )


def _n_tiles(similarity: SimilarityConfig) -> Column:
    by_count = count("*") / similarity.tile_sets
    by_size = least(F.sum("n_shingles") / similarity.tile_shingles, count("*"))
    return ceil(greatest(by_count, by_size))


def _tile_id(n_tiles_col: str) -> Column:
    return pmod(xxhash64("block", "node"), col(n_tiles_col))


def _all_tile_ids(n_tiles_col: str) -> Column:
    return sequence(lit(0), col(n_tiles_col) - 1)


def _cluster_cells(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    edges = save_step(_links(cells, sets, similarity, every_link=False))
    return save_step(connected_components(edges, []))


def _links(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Return edges between the labels of similar sets.

    Unless ``every_link`` is set, only enough edges to preserve connectivity are returned.
    """
    if cells.count() <= MAX_BROADCAST_ROWS:
        cells = broadcast(cells)
    return (
        cells.join(sets.select("node", "shingles"), "node")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: _join_cell(cell, similarity.percent, every_link),
            "node long, target long",
        )
    )


def _join_cell(cell: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Query the cell's R-tree with each probe and verify the candidates from other clusters."""
    sets = [shingle_set.values.to_numpy() for shingle_set in cell["shingles"]]
    vectors = count_vectors(sets)
    tree = CountTree(vectors)
    labels = cell["label"].to_numpy()
    clusters = labels.copy()
    visited = np.zeros(len(sets), bool)
    edges = set()
    for probe in np.flatnonzero(cell["probe"].to_numpy()):
        visited[probe] = True
        candidates = tree.candidates(vectors[probe], percent)
        for candidate in candidates[
            ~visited[candidates] & (clusters[candidates] != clusters[probe])
        ]:
            low, high = sorted((clusters[probe], clusters[candidate]))
            if low == high or not _meets_jaccard_threshold(
                sets[probe], sets[candidate], percent
            ):
                continue
            if every_link:
                edges.add((high, low))
            else:
                clusters[clusters == high] = low
    edges.update(zip(labels[labels != clusters], clusters[labels != clusters]))
    return pa.table(
        [*np.array(list(edges), np.int64).reshape(-1, 2).T], ["node", "target"]
    )


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    n_shared = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return 100 * n_shared >= percent * (len(left) + len(right) - n_shared)
