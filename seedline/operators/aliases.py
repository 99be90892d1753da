"""Alias mappings from a source's team names to the canonical names used in games.

Names are always matched exactly, including case, whitespace and Unicode form. The mappings grow
with the leagues, so they use regular joins and are not assumed to be small enough to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    when,
)

from seedline.domain import ALIAS_KEY
from seedline.functions.numbers import all_not_null, has_multiple_values
from seedline.operators.graph import connected_components, follow_chains
from seedline.operators.joins import lookup
from seedline.operators.keyed import upsert
from seedline.sources.scratch import materialize


def alias_dictionary(lines: DataFrame) -> DataFrame:
    """Deduplicate complete mapping lines to the latest per alias, with each alias's line count."""
    return (
        lines.filter(all_not_null("alias_name", "canonical_name"))
        .groupBy(*ALIAS_KEY)
        .agg(
            max_by("canonical_name", "alias_id").alias("canonical_name"),
            F.max("alias_id").alias("alias_id"),
            count("*").alias("n_lines"),
        )
    )


def canonicalize(ratings: DataFrame, dictionary: DataFrame, source: str) -> DataFrame:
    """Map each ``team`` to its canonical name (one hop only). Unmatched names are unchanged."""
    mappings = dictionary.filter(col("source") == source).select(
        "league_id", col("alias_name").alias("team"), "canonical_name"
    )
    return (
        lookup(ratings, mappings, ["league_id", "team"])
        .withColumn("team", coalesce("canonical_name", "team"))
        .select(*ratings.columns)
    )


def find_changed_targets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the aliases that two dictionaries map differently, with the old and new ``targets``."""
    joined = before.select(*ALIAS_KEY, col("canonical_name").alias("was")).join(
        after.select(*ALIAS_KEY, col("canonical_name").alias("now")),
        list(ALIAS_KEY),
        "full",
    )
    old_name, new_name = (coalesce(name, "alias_name") for name in ("was", "now"))
    return joined.filter(old_name != new_name).select(
        *ALIAS_KEY, array(old_name, new_name).alias("targets")
    )


def merge_name_maps(dictionary: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Upsert uploaded mappings into the dictionary, overwriting stored entries for the same alias."""
    mapping_cols = [*ALIAS_KEY, "canonical_name"]
    return upsert(
        dictionary.select(*mapping_cols), uploaded.select(*mapping_cols), ALIAS_KEY
    ).drop("outcome")


def find_renamed_ratings(
    ratings: DataFrame, dictionary: DataFrame, source: str
) -> DataFrame:
    """Return the stored ratings that the dictionary renames, flagging name collisions.

    ``collides`` is true if rows with different original names share the new name.
    """
    originals = ratings.selectExpr(
        "rating_id", "league_id", "season", "team", "team AS old_team"
    )
    mapped = canonicalize(originals, dictionary, source).withColumnRenamed(
        "team", "new_team"
    )
    key = ["league_id", "season", "new_team"]
    collisions = mapped.groupBy(*key).agg(
        has_multiple_values("old_team").alias("collides")
    )
    return lookup(
        mapped.filter(col("new_team") != col("old_team")), collisions, key
    ).select(
        lit(source).alias("source"),
        "rating_id",
        "league_id",
        "season",
        "old_team",
        "new_team",
        "collides",
    )


def audit_name_maps(lines: DataFrame, team_names: DataFrame) -> DataFrame:
    """Return each dictionary entry with data quality indicators.

    These show whether the alias has had other targets, and whether its target is shared, is itself
    an alias, or is missing from ``team_names``, the distinct team names in each league's games.
    """
    entries = alias_dictionary(lines).select(*ALIAS_KEY, "canonical_name")
    target_key = ["league_id", "source", "canonical_name"]
    is_self_map = col("alias_name") == col("canonical_name")
    match_flag = lit(True)

    target_counts = lines.groupBy(*ALIAS_KEY).agg(
        count_distinct("canonical_name").alias("n_targets")
    )
    alias_counts = entries.groupBy(*target_key).agg(count("*").alias("n_sharing"))
    chained = (
        entries.filter(~is_self_map)
        .select(*ALIAS_KEY, match_flag)
        .toDF(*target_key, "chained")
    )
    used_names = team_names.select("league_id", "name", match_flag).toDF(
        "league_id", "canonical_name", "used"
    )

    audit = lookup(
        entries.join(target_counts, list(ALIAS_KEY)), alias_counts, target_key
    )
    audit = lookup(
        lookup(audit, chained, target_key), used_names, ["league_id", "canonical_name"]
    )
    return audit.select(
        *entries.columns,
        "n_targets",
        "n_sharing",
        is_self_map.alias("self_map"),
        col("chained").isNotNull().alias("chained"),
        col("used").isNotNull().alias("target_in_games"),
    )


def resolve_alias_chains(dictionary: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its final name, or set ``in_loop`` if it hits a cycle."""
    scope_cols = ["league_id", "source"]
    edges = dictionary.select(*ALIAS_KEY, "canonical_name").toDF(
        *scope_cols, "node", "target"
    )
    is_self_map = col("node") == col("target")
    self_maps = edges.filter(is_self_map).withColumns(
        {"hops": lit(0), "ended": lit(True)}
    )
    is_resolved = col("ended")
    return (
        follow_chains(edges.filter(~is_self_map), scope_cols)
        .unionByName(self_maps)
        .select(
            *scope_cols,
            col("node").alias("alias_name"),
            when(is_resolved, col("target")).alias("final_name"),
            when(is_resolved, col("hops")).alias("hops"),
            (~is_resolved).alias("in_loop"),
        )
    )


def cluster_names(dictionary: DataFrame, team_names: DataFrame) -> DataFrame:
    """Cluster the names linked by a league's two mappings, labelling each cluster by its minimum name.

    A cluster should contain one name used in games. More than one means two teams were conflated.
    """
    edges = dictionary.select("league_id", "alias_name", "canonical_name")
    components = connected_components(
        edges.toDF("league_id", "node", "target"), ["league_id"]
    )
    members = materialize(
        components.withColumnRenamed("node", "name").join(
            team_names.withColumn("in_games", lit(True)), ["league_id", "name"], "left"
        )
    )
    cluster_key = ["league_id", "component"]
    clusters = members.groupBy(*cluster_key).agg(
        F.min("name").alias("cluster_name"),
        count("*").alias("n_names"),
        count("in_games").alias("n_game_names"),
    )
    return lookup(members, clusters, cluster_key).select(
        "league_id", "name", "cluster_name", "n_names", "n_game_names"
    )
