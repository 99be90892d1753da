"""Detect and rank team names missing from the rating sources, and suggest matches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from seedline.domain import ROLE_PREFIXES, SOURCES, TEAM_KEY
from seedline.operators import features
from seedline.operators.games import in_rated_season
from seedline.operators.joins import lookup, tiled_join
from seedline.operators.profiles import count_games_per_team
from seedline.operators.ranking import with_row_number
from seedline.operators.similarity import find_similar_pairs
from seedline.sources.scratch import materialize

_NAME_KEY = ["league_id", "season", "source", "name"]


def matched_names() -> dict[str, Column]:
    """Return a column per game side and source: the team name if matched, otherwise null."""
    return {
        prefix + source: when(col(f"{prefix}has_{source}"), col(role))
        for source in SOURCES
        for role, prefix in ROLE_PREFIXES.items()
    }


def has_missing_rating() -> Column:
    """Return whether either team in a training game lacks a rating from either source."""
    return greatest(*(name.isNull() for name in matched_names().values()))


def matched_lookup_count() -> Column:
    """Count how many of a training game's four rating lookups matched."""
    return sum(name.isNotNull().cast("bigint") for name in matched_names().values())


def with_relaxed_matches(
    games: DataFrame, strict_profiles: DataFrame, relaxed_profiles: DataFrame
) -> DataFrame:
    """Build training games from ``relaxed_profiles`` and compare with ``strict_profiles``.

    ``n_recovered`` counts a game's lookups that succeed only with relaxed matching, and
    ``was_unmatched`` flags games where any strict lookup failed.
    """
    strict_games = features.training_games(games, strict_profiles).select(
        *games.columns,
        matched_lookup_count().alias("n_before"),
        has_missing_rating().alias("was_unmatched"),
    )
    relaxed_games = features.training_games(strict_games, relaxed_profiles)
    return relaxed_games.withColumn(
        "n_recovered", matched_lookup_count() - col("n_before")
    ).drop("n_before")


def unmatched_games(training_games: DataFrame) -> DataFrame:
    """Return games with a missing rating, with a null for each failed lookup."""
    return training_games.filter(has_missing_rating()).select(
        "side_id",
        "league_id",
        "season",
        "team",
        "opponent",
        *(name.alias(column) for column, name in matched_names().items()),
    )


def summarize_unmatched_names(unmatched: DataFrame) -> DataFrame:
    """Count the games for each unmatched name by league, season and source."""
    unmatched_structs = (
        expr(
            f"struct('{source}' AS source, IF({prefix}{source} IS NULL, {role}, NULL) AS name)"
        )
        for source in SOURCES
        for role, prefix in ROLE_PREFIXES.items()
    )
    return (
        unmatched.select(
            "league_id", "season", inline(array_distinct(array(*unmatched_structs)))
        )
        .filter("name IS NOT NULL")
        .groupBy(*_NAME_KEY)
        .agg(count("*").alias("n_games"))
    )


def compare_unmatched_names(
    before: DataFrame, after: DataFrame, remapped_names: DataFrame
) -> DataFrame:
    """Classify each name that is unmatched before or after a change to the name mappings.

    ``page_names`` lists the source spellings that mapped to the name while it was matched.
    """
    missing_before = count_if("before") > 0
    missing_after = count_if(~col("before")) > 0
    outcome = (
        when(missing_before & missing_after, "still_missing")
        .when(missing_before, "fixed")
        .otherwise("broken")
    )
    names = (
        before.withColumn("before", lit(True))
        .union(after.withColumn("before", lit(False)))
        .groupBy(*_NAME_KEY)
        .agg(outcome.alias("outcome"), F.max("n_games").alias("n_games"))
    )
    spellings = remapped_names.groupBy(*_NAME_KEY).agg(
        collect_set("page_name").alias("page_names")
    )
    return names.join(spellings, _NAME_KEY, "left").withColumn(
        "page_names", sort_array(coalesce("page_names", array()))
    )


def compute_import_coverage(
    efficiency: DataFrame, power: DataFrame, training_games: DataFrame
) -> DataFrame:
    """Count ratings, games and games with a missing rating by league and season."""

    def tag_rows(df: DataFrame, kind: str, is_unmatched: Column) -> DataFrame:
        return df.select(
            "league_id",
            "season",
            lit(kind).alias("kind"),
            is_unmatched.alias("unmatched"),
        )

    kinds = ("efficiency", "power", "games")
    return (
        tag_rows(efficiency, "efficiency", lit(False))
        .union(tag_rows(power, "power", lit(False)))
        .union(tag_rows(training_games, "games", has_missing_rating()))
        .groupBy("league_id", "season")
        .agg(
            *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in kinds),
            count_if("unmatched").alias("n_unmatched"),
        )
        .withColumn("ok", col("n_unmatched") == 0)
    )


def compute_name_coverage(games: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count blocked games by league, source and name, and flag names the source has ever rated.

    A game is blocked if it is eligible for training but the source lacks the name in that season.
    """
    game_counts = count_games_per_team(games.filter(in_rated_season()))
    rated_by_source = create_map(
        *(item for source in SOURCES for item in (lit(source), col(f"has_{source}")))
    )
    is_rated = coalesce("rated", lit(False))
    n_blocked = when(~is_rated, col("n_games"))
    blocked_season = when(n_blocked.isNotNull(), col("season"))
    return (
        game_counts.join(profiles, list(TEAM_KEY), "full")
        .select(*TEAM_KEY, "n_games", explode(rated_by_source).alias("source", "rated"))
        .groupBy("league_id", "source", col("team").alias("name"))
        .agg(
            zeroifnull(F.sum(n_blocked)).alias("n_games"),
            F.min(blocked_season).alias("first_season"),
            F.max(blocked_season).alias("last_season"),
            bool_or(is_rated).alias("ever_rated"),
        )
    )


def rank_blocking_names(coverage: DataFrame) -> DataFrame:
    """Rank unmatched names within each league by blocked game count, descending."""
    blocking_names = coverage.filter(col("n_games") > 0)
    order_by = [desc("n_games"), "source", "name"]
    ranked_names = with_row_number(blocking_names, ["league_id"], order_by, "priority")
    return ranked_names.withColumnRenamed("ever_rated", "rated_elsewhere")


def suggest_by_spelling(
    coverage: DataFrame, max_distance: int, n_choices: int
) -> DataFrame:
    """Return the closest fuzzy matches for each blocking name within its league and source."""
    group_cols = ["league_id", "source"]
    coverage = materialize(
        coverage.select(*group_cols, "name", "n_games", "ever_rated")
    )
    candidates = coverage.filter("ever_rated").withColumnRenamed("name", "candidate")
    pairs = find_similar_pairs(
        coverage.filter(col("n_games") > 0), candidates, group_cols, max_distance
    )
    distance_window = Window.partitionBy(*group_cols, "name").orderBy(
        "distance", "candidate"
    )
    return (
        pairs.filter(col("name") != col("candidate"))
        .withColumn("choice_no", dense_rank().over(distance_window))
        .filter(col("choice_no") <= n_choices)
        .select(
            *group_cols,
            "name",
            col("choice_no").cast("bigint"),
            "candidate",
            "distance",
        )
        .distinct()
    )


def suggest_by_record(profiles: DataFrame) -> DataFrame:
    """Pair names found in only one source each that share a win-loss record in some season.

    A pair is ``unrivalled`` if it matches in more seasons than any other pair with either name.
    """
    join_keys = ["league_id", "season", "wins", "losses"]
    profiles = materialize(
        profiles.filter("has_efficiency != has_power").select(
            *join_keys,
            "team",
            "power_wins",
            "power_losses",
            "has_efficiency",
            "has_power",
        )
    )
    efficiency_only = profiles.filter(~col("has_power")).select(*join_keys, "team")
    power_only = profiles.filter(~col("has_efficiency")).select(
        "league_id", "season", "power_wins", "power_losses", "team"
    )
    name_cols = ["efficiency_name", "power_name"]
    pairs = materialize(
        tiled_join(
            efficiency_only.toDF(*join_keys, name_cols[0]),
            power_only.toDF(*join_keys, name_cols[1]),
            join_keys,
        )
        .groupBy("league_id", *name_cols)
        .agg(count("*").alias("n_seasons"), F.max("season").alias("last_season"))
    )
    enriched_pairs = pairs
    is_unique_best = lit(True)
    for name in name_cols:
        best_match_stats = (
            pairs.groupBy("league_id", name, "n_seasons")
            .count()
            .groupBy("league_id", name)
            .agg(F.max(struct("n_seasons", "count")).alias(f"best_of_{name}"))
        )
        enriched_pairs = lookup(enriched_pairs, best_match_stats, ["league_id", name])
        best = col(f"best_of_{name}")
        is_unique_best &= (best["n_seasons"] == col("n_seasons")) & (best["count"] == 1)
    return enriched_pairs.select(*pairs.columns, is_unique_best.alias("unrivalled"))
