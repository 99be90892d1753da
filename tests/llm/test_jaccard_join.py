"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from seedline.llm import jaccard_join, jobs, statements
from seedline.llm.count_tree import CountTree
from seedline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.comparing import assert_rows, assert_same_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents, min_non_null_id, generate_text


def build_shingle_set(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    shingle_sets = [
        build_shingle_set(text, similarity.shingle_words) for _, text in rows
    ]
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def generate_near_duplicates(count: int) -> list[tuple]:
    """Generate texts by mutating earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(4)
    extra_words = generate_text(99, 12).split()
    word_lists = [
        generate_text(seed, size).split() for seed, size in enumerate([2, 25, 40, 60])
    ]
    while len(word_lists) < count:
        words = list(rng.choice(word_lists))
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 1)] = [rng.choice(extra_words)]
        word_lists.append(words)
    texts = (" ".join(words).replace("k", rng.choice("kK")) for words in word_lists)
    return list(zip(rng.sample(range(count), count), texts))


def test_count_tree_candidates_match_brute_force():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.poisson(5, (30, 12)), 20, axis=0) + rng.poisson(
        0.5, (600, 12)
    )
    tree = CountTree(points)
    for point in points[::7]:
        mask = 100 * np.minimum(points, point).sum(1) >= 85 * np.maximum(
            points, point
        ).sum(1)
        assert sorted(tree.candidates(point, 85)) == np.flatnonzero(mask).tolist()


def test_job_matches_reference_sql(spark, data_dir, duck):
    expected = duck.sql(statements.NEAR_DUPLICATES).to_arrow_table()
    assert_same_table(jobs.near_duplicates(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 85, tile_sets=5)]
)
def test_connected_components_match_brute_force_with_edge_cases(spark, similarity):
    rows = generate_near_duplicates(250) + EDGE_CASE_ROWS
    components = [{index} for index in range(len(rows))]
    for i, j in brute_force_similar_pairs(rows, similarity):
        for member in (merged := components[i] | components[j]):
            components[member] = merged
    shingle_counts = [
        len(build_shingle_set(text, similarity.shingle_words)) for _, text in rows
    ]
    expected = [
        (
            doc_id,
            n_shingles,
            min_non_null_id(rows[i][0] for i in component),
            len(component),
        )
        for (doc_id, _), n_shingles, component in zip(rows, shingle_counts, components)
    ]
    result_df = cluster_near_duplicates(documents(spark, rows), similarity)
    assert_rows(result_df, "doc_id n_shingles component_id component_size", expected)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_near_duplicates(120)
    similarity = SimilarityConfig(3, 80, tile_sets=8)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    distinct = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    pairs, members = find_similar_pairs(documents(spark, rows), similarity)
    expected = [
        (distinct[i][0], distinct[j][0])
        for i, j in brute_force_similar_pairs(distinct, similarity)
    ]
    assert_rows(pairs, "left_id right_id", expected)
    assert_rows(
        members,
        "doc_id representative_id",
        [(n, min_id_by_text[text]) for n, text in rows],
    )


def test_deduplication_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (2, generate_text(1, 104)),
        (1, generate_text(1, 84)),
        (3, generate_text(2, 104)),
        (4, generate_text(2, 83)),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df, "doc_id text", {*rows[1:], *EDGE_CASE_ROWS})


@pytest.mark.parametrize("n_pages", [2000, 8000])
def test_pages_sharing_a_template_are_not_compared_pairwise(
    spark, monkeypatch, n_pages
):
    original_links = jaccard_join._links
    cell_row_counts = []

    def links_spy(cells, *args, **kwargs):
        cell_row_counts.append(cells.count())
        return original_links(cells, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    rows = [
        (n, f"{generate_text(-1, 100)} {generate_text(n + 2, 10)}")
        for n in range(n_pages)
    ]
    rows.append((n_pages, rows[7][1] + " more"))
    result_df = cluster_near_duplicates(documents(spark, rows), SimilarityConfig(4, 85))
    assert_rows(
        result_df.filter("doc_id != component_id"),
        "doc_id component_id",
        [(n_pages, 7)],
    )
    assert sum(cell_row_counts) == 2


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
