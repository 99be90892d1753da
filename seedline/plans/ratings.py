"""Jobs that import, maintain and compare the two sources' ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from seedline.domain import EFFICIENCY, LAST_SEASON, POWER, TEAM_KEY, seasons_through
from seedline.operators import profiles
from seedline.operators.keyed import latest
from seedline.parallel import run_concurrently
from seedline.plans import steps
from seedline.plans.league_data import LeagueData
from seedline.sources.scratch import owns_scratch
from seedline.sources.tables import (
    CURRENT_POWER,
    EFFICIENCY_HISTORY,
    NAME_ALIASES,
    POWER_VALUES,
    RATING_PAGES,
)
from seedline.sources.warehouse import Warehouse


@owns_scratch
def efficiency_ratings_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Overwrite the efficiency table with the typed rows from all current pages.

    Team names are mapped to those used in the games. A malformed page is quarantined in full.
    """
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    ratings = steps.import_ratings(
        warehouse, data, EFFICIENCY, seasons_through(last_season)
    )
    return ratings.drop("division_no")


@owns_scratch
def power_ratings_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Overwrite the power table with the typed rows from all current pages, in all three layouts.

    Team names are mapped to those used in the games. A malformed page is quarantined in full.
    """
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    ratings = steps.import_ratings(warehouse, data, POWER, seasons_through(last_season))
    return ratings.drop("division_no")


@owns_scratch
def season_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = LAST_SEASON,
) -> DataFrame:
    """Overwrite a single season partition of the efficiency history from its current pages.

    The history is initialised from the stored ratings. The overwrite is atomic: readers see the
    season's old rows until all the new ones are written.
    """
    data = LeagueData(spark, data_dir)
    stored = data.stored_efficiency.withColumn("origin", lit("stored"))
    with Warehouse(spark, output_dir).transaction(f"reload season {season}") as txn:
        _, ratings = run_concurrently(
            spark,
            lambda: txn.create_if_absent(EFFICIENCY_HISTORY, stored),
            lambda: steps.load_validated_ratings(txn, data, EFFICIENCY, [season]),
        )
        reloaded = ratings.withColumn("origin", lit("reloaded"))
        txn.put_partition(EFFICIENCY_HISTORY, reloaded, season=season)
        return txn.read(EFFICIENCY_HISTORY).drop("record_no", "loaded_at")


@owns_scratch
def power_ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Upsert the current pages into the power ratings table, keeping teams absent from the pages.

    The table holds the latest stored ratings, overridden by all pages imported so far.
    """
    data = LeagueData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    has_team = col("team").isNotNull()

    def get_latest_stored_ratings(stored: DataFrame) -> DataFrame:
        return latest(
            profiles.cast_power_ratings(stored).filter(has_team), TEAM_KEY, "rating_id"
        )

    def load_updates(txn: Warehouse) -> DataFrame:
        ratings = steps.load_ratings_incrementally(
            txn, data, POWER, seasons_through(last_season)
        )
        latest_ratings = latest(
            ratings.filter(has_team), TEAM_KEY, "page_id", "record_no"
        )
        return latest_ratings.select(*TEAM_KEY, *POWER_VALUES)

    fingerprint = (
        f"{data.fingerprint(RATING_PAGES, NAME_ALIASES)} through {last_season}"
    )
    power = steps.merge(
        warehouse,
        CURRENT_POWER,
        TEAM_KEY,
        data.stored_power,
        get_latest_stored_ratings,
        load_updates,
        fingerprint,
    )
    return power.selectExpr(
        *TEAM_KEY,
        *"rating wins losses predictor predictor_rank".split(),
        "previous.predictor AS previous_predictor",
        "outcome",
    )


@owns_scratch
def team_season_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the latest stored ratings from both sources into one row per team and season."""
    return LeagueData(spark, data_dir).profiles


@owns_scratch
def rating_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate team-season rating keys and the games that a naive join would duplicate."""
    data = LeagueData(spark, data_dir)
    return profiles.find_duplicate_rating_keys(
        data.stored_efficiency, data.stored_power, data.games
    )


@owns_scratch
def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the two sources on teams, records and strength per season."""
    return profiles.compute_source_agreement(LeagueData(spark, data_dir).profiles)


@owns_scratch
def conference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conferences by their members' ratings and inter-conference results."""
    data = LeagueData(spark, data_dir)
    return profiles.compute_conference_strength(data.profiles, data.training_games)
