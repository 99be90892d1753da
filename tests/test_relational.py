"""Tests for generic operators: results against brute force, and query plans under key skew."""

import random
import string
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    levenshtein,
    spark_partition_id,
    when,
)

from seedline.operators.graph import connected_components, follow_chains
from seedline.operators.joins import join_both_sides, lookup, tiled_join
from seedline.operators.keyed import latest, upsert
from seedline.operators.ranking import with_row_number, find_order_statistics
from seedline.operators.similarity import generate_candidate_pairs, find_similar_pairs
from seedline.plans.brackets import advancement_probabilities
from tests.building import make_df
from tests.comparing import assert_rows, get_executed_plan, rows_of

EDGES_SCHEMA = "league bigint, node string, target string"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = spark.range(60_000, numPartitions=8)
    return df.selectExpr("id", "IF(id % 3 = 0, 0, id % 500) AS key")


def test_lookup_uses_skew_join_between_aggregations_on_join_key(as_if_large, skewed):
    counts_df = skewed.groupBy("key").count()
    joined_df = (
        lookup(skewed, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("count"), F.max("id"))
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup(skewed, skewed.selectExpr("int(key) AS key"), ["key"])


def test_latest_applies_window_group_limit_before_shuffle(skewed):
    latest_df = latest(skewed, ["key"], "id")
    pre_shuffle_plan = get_executed_plan(latest_df).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert rows_of(latest_df, "key", "id") == rows_of(skewed.groupBy("key").max("id"))


def test_join_both_sides_reuses_ratings_exchange(spark, as_if_large):
    games_df = spark.range(100).selectExpr(
        "id % 2 AS league", "id AS team", "id + 2 AS opponent"
    )
    ratings_df = spark.range(100).selectExpr(
        "id % 2 AS league", "id AS team", "2 * id AS rating"
    )
    joined_df = join_both_sides(games_df, ratings_df, ["league"])
    assert "ReusedExchange" in get_executed_plan(joined_df)
    subset_df = joined_df.filter("team IN (5, 99)")
    assert_rows(subset_df, "team_rating opp_rating", [(10, 14), (198, None)])


def test_tiled_join_matches_inner_join(spark):
    keys = [0] * 40 + [1, 1, 2, None]
    left_df = make_df(spark, "a bigint, key bigint", enumerate(keys))
    right_df = make_df(spark, "b bigint, key bigint", enumerate([*keys, 3]))
    joined_df = tiled_join(left_df, right_df, ["key"], rows_per_tile=7)
    assert rows_of(joined_df, "a", "b") == rows_of(
        left_df.join(right_df, "key"), "a", "b"
    )


@pytest.mark.parametrize("sizes", [(600, 5), (5, 600), (3000, 1)])
def test_tiled_join_spreads_hot_key_on_either_side_across_all_partitions(spark, sizes):
    left_df, right_df = (
        spark.range(size, numPartitions=1).selectExpr(
            f"id AS {name}", "id div 10000 AS key"
        )
        for name, size in zip("ab", sizes)
    )
    joined_df = tiled_join(left_df, right_df, ["key"], rows_per_tile=10)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3000
        and len(partition_sizes) == 4
        and max(partition_sizes) < 1500
    )


def test_upsert_overwrites_with_nulls_and_preserves_other_columns(spark):
    target_df = make_df(
        spark, "key bigint, value string, note string", [(1, "a", "x"), (2, "b", "y")]
    )
    updates_df = make_df(spark, "key bigint, value string", [(2, None), (3, "c")])
    assert_rows(
        upsert(target_df, updates_df, ["key"]),
        "key value note outcome",
        [(1, "a", "x", "kept"), (2, None, "y", "updated"), (3, "c", None, "inserted")],
    )


def test_row_numbers_are_consecutive_when_group_spans_partitions(spark, as_if_large):
    df = spark.range(900).selectExpr("id", "IF(id % 10 < 7, 5, id % 10) AS key")
    counts, expected = {}, []
    for row_id, key in sorted(df.collect(), reverse=True):
        counts[key] = counts.get(key, 0) + 1
        expected.append((row_id, counts[key]))
    assert_rows(
        with_row_number(df, ["key"], [desc("id")], "place"), "id place", expected
    )


def test_order_statistics_are_exact_for_skewed_distribution(spark):
    rng = random.Random(3)
    values = [-(2**63), 2**63 - 1, *range(-3000, 3000), *[7] * 50]
    values += [rng.randrange(2**bits) for bits in range(1, 63)]
    df = make_df(
        spark, "key bigint, value bigint", [(2, 5), *((1, value) for value in values)]
    )
    ranks = [1, 2, 1500, 3030, len(values) - 9, len(values)]
    actual = find_order_statistics(
        df, "key", "value", [(2, 1), *((1, rank) for rank in ranks)]
    )
    assert actual == [5, *(sorted(values)[rank - 1] for rank in ranks)]


def make_graph_edges() -> dict[tuple[int, str], str]:
    """Build a long chain, a long cycle with a tail, a star and random edges across two leagues."""
    rng = random.Random(5)
    edges = {(1, f"chain {i:02}"): f"chain {i + 1:02}" for i in range(70)}
    edges |= {(1, f"loop {i}"): f"loop {(i + 1) % 16}" for i in range(16)} | {
        (1, "tail"): "loop 3"
    }
    edges |= {(1, f"spoke {i}"): "hub" for i in range(60)}
    edges |= {(2, f"chain {i:02}"): f"chain {rng.randrange(60):02}" for i in range(45)}
    return {key: target for key, target in edges.items() if key[1] != target}


def test_follow_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = make_graph_edges()

    def traverse(league, node):
        for hops in range(len(edges) + 1):
            if (league, node) not in edges:
                return node, hops
            node = edges[league, node]
        return None, None

    chains_df = follow_chains(
        make_df(spark, EDGES_SCHEMA, [(*k, v) for k, v in edges.items()]), ["league"]
    )
    terminals_df = chains_df.selectExpr(
        "*", "IF(ended, target, NULL) AS end", "IF(ended, hops, NULL) AS n"
    )
    assert_rows(
        terminals_df, "league node end n", [(*key, *traverse(*key)) for key in edges]
    )


def test_connected_components_match_brute_force(spark):
    edges = [(*key, target) for key, target in make_graph_edges().items()] + [
        (1, "alone", "alone")
    ]
    expected = set()
    for league, *names in edges:
        endpoints = frozenset((league, name) for name in names)
        overlapping = {group for group in expected if group & endpoints}
        expected = expected - overlapping | {endpoints.union(*overlapping)}

    actual = {}
    members = connected_components(
        make_df(spark, EDGES_SCHEMA, edges), ["league"]
    ).collect()
    for league, node, component in members:
        actual.setdefault((league, component), set()).add((league, node))
    assert set(map(frozenset, actual.values())) == expected
    assert len(members) == sum(map(len, expected))


def test_graph_operators_handle_chain_with_thousands_of_nodes(spark):
    edges_df = spark.range(5000).selectExpr(
        "1 AS league", "id AS node", "id + 1 AS target"
    )
    component_sizes_df = (
        connected_components(edges_df, ["league"]).groupBy("component").count()
    )
    assert_rows(component_sizes_df, "count", [(5001,)])
    terminals_df = follow_chains(edges_df, ["league"])
    assert_rows(
        terminals_df,
        "node target hops",
        [(node, 5000, 5000 - node) for node in range(5000)],
    )


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


@pytest.mark.parametrize(
    "max_distance, max_block_size", [(1, 1000), (3, 1000), (3, 2), (1, 1)]
)
def test_finds_all_pairs_within_edit_distance(spark, max_distance, max_block_size):
    rng = random.Random(max_distance)

    def add_typos(name):
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *"aÉ学𝒜 "])
                + name[pos + rng.randrange(2) :]
            )
        return name

    # The names and their misspellings are synthetic.
    base_names = [
        "",
        "Ab",
        "Alder",
        "Birch State",
        "Larch State",
        "St. Hawthorn's (North)",
    ]
    base_names.append("The Old Whitebeam Institute of Technology")
    names = sorted({add_typos(name) for name in base_names for _ in range(25)})
    normalized = {name: name.strip(" ").lower() for name in names}
    distances = {
        (a, b): edit_distance(normalized[a], normalized[b])
        for a in names
        for b in names
    }
    pairs_df = find_similar_pairs(
        make_df(spark, "league bigint, name string", [(1, name) for name in names]),
        make_df(
            spark,
            "league bigint, candidate string",
            [(2, "Alder!"), *((1, n) for n in names)],
        ),
        ["league"],
        max_distance,
        max_block_size,
    )
    expected = [
        (*pair, distance)
        for pair, distance in distances.items()
        if distance <= max_distance
    ]
    assert_rows(pairs_df.distinct(), "name candidate distance", expected)


@pytest.mark.parametrize(
    "pattern, count", [("University of {}", 20_000), ("x" * 90 + "{}" + "y" * 90, 3000)]
)
def test_blocking_limits_comparisons_for_long_names_with_shared_substrings(
    spark, pattern, count
):
    rng = random.Random(0)
    random_strings = (
        "".join(rng.choices(string.ascii_lowercase, k=22)) for _ in range(count)
    )
    candidates = list(map(pattern.format, random_strings))
    names_df = make_df(
        spark, "name string", [(f"{text[:20]}?{text[22:]}!",) for text in candidates]
    )
    pairs_df = generate_candidate_pairs(
        names_df, make_df(spark, "candidate string", zip(candidates)), [], 3
    )
    matched_name = when(levenshtein("name_text", "candidate_text", 3) >= 0, col("name"))
    n_compared, n_matched = pairs_df.agg(
        F.count("*"), count_distinct(matched_name)
    ).first()
    assert n_matched == count and n_compared < 20 * count
