"""Build one deduplicated rating profile per team and season, and report on the source ratings."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collate,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    shiftright,
    stack,
    struct,
    when,
    zeroifnull,
)

from seedline.domain import EFFICIENCY, POWER, SOURCES, TEAM_KEY
from seedline.functions.arrays import is_in_values
from seedline.functions.numbers import all_not_null, finite_or_null, parse_as, pearson
from seedline.functions.text import remove_parentheses
from seedline.operators.games import has_result, names_in_game
from seedline.sources.scratch import save_step
from seedline.sources.shards import UNSHARDED, Shards, get_shard_local_keys
from seedline.sources.tables import (
    PARENTHESIZED_COLUMNS,
    POWER_RECORD_RENAMES,
    POWER_VALUES,
    PROFILE_VALUES,
)

# Each source's overall team strength metric.
STRENGTH_COLUMNS = {EFFICIENCY: "adj_em", POWER: "predictor"}
ROW_ID_COLUMNS = tuple(f"{source}_id" for source in SOURCES)
# The league IDs of a small set of games are covered by about 2 ** 5 range predicates.
_LEAGUE_RANGE_BITS = 5


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all double columns."""
    return df.withColumns(
        {c: finite_or_null(c) for c, dtype in df.dtypes if dtype == "double"}
    )


def cast_power_ratings(stored_power: DataFrame) -> DataFrame:
    """Cast the two schedule columns of stored power ratings from strings to numbers."""
    return stored_power.withColumns(
        {
            c: parse_as(remove_parentheses(col(c)), POWER_VALUES[c])
            for c in PARENTHESIZED_COLUMNS
        }
    )


def with_case_insensitive_team(teams: DataFrame) -> DataFrame:
    """Apply a case-insensitive collation to ``team`` for grouping and joins.

    Comparisons remain sensitive to whitespace, accents and Unicode normalization form.
    """
    return teams.withColumn("team", collate("team", "UTF8_LCASE"))


def build_profiles_with_row_ids(
    stored_efficiency: DataFrame, stored_power: DataFrame, shards: Shards = UNSHARDED
) -> DataFrame:
    """Build stored profiles with their source row IDs, ``efficiency_id`` and ``power_id``."""
    return team_profiles(
        stored_efficiency, cast_power_ratings(stored_power), "rating_id", shards=shards
    )


def build_stored_profiles(
    stored_efficiency: DataFrame, stored_power: DataFrame, shards: Shards = UNSHARDED
) -> DataFrame:
    """Build profiles from stored ratings, treating the highest ``rating_id`` as the latest."""
    return build_profiles_with_row_ids(stored_efficiency, stored_power, shards).drop(
        *ROW_ID_COLUMNS
    )


def build_profiles_for_games(
    games: DataFrame, stored_efficiency: DataFrame, stored_power: DataFrame
) -> DataFrame:
    """Build stored profiles for only the teams in a small set of games.

    Filters on those games' seasons and league ID ranges are pushed down to Parquet, and only
    their teams' rows are aggregated.
    """
    teams = save_step(count_games_per_team(games).select(*TEAM_KEY).dropna())
    league = col("league_id")
    seasons, min_id, max_id = teams.agg(
        collect_set("season"), F.min(league), F.max(league)
    ).first()
    shift = (
        max((max_id - min_id).bit_length() - _LEAGUE_RANGE_BITS, 0) if seasons else 0
    )
    ranges = (
        teams.groupBy(shiftright(league, shift))
        .agg(F.min(league), F.max(league))
        .collect()
    )
    in_range = reduce(
        or_, (league.between(low, high) for _, low, high in ranges), lit(False)
    )
    pushdown_filter = is_in_values("season", seasons) & in_range
    filtered_ratings = (
        df.filter(pushdown_filter) for df in (stored_efficiency, stored_power)
    )
    return build_stored_profiles(
        *(df.join(teams, list(TEAM_KEY), "semi") for df in filtered_ratings)
    )


def build_imported_profiles(
    efficiency: DataFrame, power: DataFrame, shards: Shards = UNSHARDED
) -> DataFrame:
    """Build profiles from imported pages, keeping the latest by ``page_id``, then ``record_no``."""
    return team_profiles(efficiency, power, "page_id", "record_no", shards=shards).drop(
        *ROW_ID_COLUMNS
    )


def team_profiles(
    efficiency: DataFrame,
    power: DataFrame,
    *recency_cols: str,
    shards: Shards = UNSHARDED,
) -> DataFrame:
    """Merge each team's latest row from each source into a single profile.

    ``has_efficiency`` and ``has_power`` flag which sources contain the team. ``ROW_ID_COLUMNS``
    hold the ``recency_cols`` values of the latest rows. Nulls are not filled from older rows.
    """
    sort_key = struct(*recency_cols) if len(recency_cols) > 1 else col(recency_cols[0])
    efficiency, power = (
        df.select(*TEAM_KEY, *PROFILE_VALUES[source], sort_key.alias(source))
        for source, df in zip(
            SOURCES, (efficiency, power.withColumnsRenamed(POWER_RECORD_RENAMES))
        )
    )
    combined = efficiency.unionByName(power, allowMissingColumns=True)
    ratings = shards.deal(combined.filter(all_not_null(*TEAM_KEY)))
    # Aggregate each column separately so Spark can prune unused ones from the scan and shuffle.
    return nullify_non_finite(
        ratings.groupBy(*get_shard_local_keys(TEAM_KEY, ratings)).agg(
            *(
                expr(f"count({source}) > 0 AS has_{source}")
                for source in PROFILE_VALUES
            ),
            *(
                F.max(source).alias(name)
                for source, name in zip(SOURCES, ROW_ID_COLUMNS)
            ),
            *(
                expr(f"max_by({name}, {source}) AS {name}")
                for source, names in PROFILE_VALUES.items()
                for name in names
            ),
        )
    )


def find_duplicate_rating_keys(
    stored_efficiency: DataFrame, stored_power: DataFrame, games: DataFrame
) -> DataFrame:
    """Find duplicate team-season keys and count the games that a naive join would duplicate."""
    efficiency, power = (
        df.select(
            lit(source).alias("source"),
            *TEAM_KEY,
            "rating_id",
            "loaded_at",
            finite_or_null(STRENGTH_COLUMNS[source]).alias("strength"),
        )
        for source, df in ((EFFICIENCY, stored_efficiency), (POWER, stored_power))
    )
    duplicates = (
        efficiency.unionByName(power)
        .filter(col("team").isNotNull())
        .groupBy("source", *TEAM_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("loaded_at").alias("n_loads"),
            count_distinct("strength").alias("n_values"),
            F.max("rating_id").alias("current_rating_id"),
        )
        .filter(col("n_rows") > 1)
    )
    return duplicates.join(count_games_per_team(games), list(TEAM_KEY), "left").select(
        *duplicates.columns, zeroifnull("n_games").alias("n_games")
    )


def count_games_per_team(games: DataFrame) -> DataFrame:
    """Count games by league, season and team name."""
    return (
        games.select("league_id", "season", explode(names_in_game()).alias("team"))
        .groupBy(*TEAM_KEY)
        .agg(count("*").alias("n_games"))
    )


def compute_source_agreement(profiles: DataFrame) -> DataFrame:
    """Compare the sources' team coverage, win-loss records and strength by league and season."""
    has_efficiency = col("has_efficiency")
    has_power = col("has_power")
    records_differ = (col("wins") != col("power_wins")) | (
        col("losses") != col("power_losses")
    )
    has_both_ratings = (
        col(STRENGTH_COLUMNS[EFFICIENCY]).isNotNull()
        & col(STRENGTH_COLUMNS[POWER]).isNotNull()
    )
    x, y = (when(has_both_ratings, col(name)) for name in STRENGTH_COLUMNS.values())
    return profiles.groupBy("league_id", "season").agg(
        count_if(has_efficiency & has_power).alias("n_both"),
        count_if(~has_power).alias("n_efficiency_only"),
        count_if(~has_efficiency).alias("n_power_only"),
        count_if(records_differ).alias("n_record_conflicts"),
        when(count(x) >= 3, pearson(x, y)).alias("correlation"),
    )


def compute_conference_strength(
    profiles: DataFrame, training_games: DataFrame
) -> DataFrame:
    """Compute each conference's mean ratings, best team and non-conference record."""
    conference_key = ["league_id", "season", "conference"]
    sort_key = when(col("adj_em").isNotNull(), struct(-col("adj_em"), "team"))
    conference_stats = (
        profiles.filter(col("conference").isNotNull())
        .groupBy(*conference_key)
        .agg(
            count("*").alias("n_teams"),
            avg("adj_o").alias("mean_adj_o"),
            avg("adj_d").alias("mean_adj_d"),
            F.min(sort_key)["team"].alias("best_team"),
        )
    )
    team_conf = col("team_conference")
    opp_conf = col("opp_conference")
    wins = col("wins")
    sides = stack(lit(2), team_conf, wins, opp_conf, 1 - wins).alias(
        "conference", "won"
    )
    non_conference_records = (
        training_games.filter(has_result() & (team_conf != opp_conf))
        .select("league_id", "season", sides)
        .groupBy(*conference_key)
        .agg(
            F.sum("won").alias("outside_wins"),
            F.sum(1 - col("won")).alias("outside_losses"),
        )
    )
    return conference_stats.join(non_conference_records, conference_key, "left").fillna(
        0, ["outside_wins", "outside_losses"]
    )
