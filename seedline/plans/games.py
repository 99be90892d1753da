"""Jobs that read only the game reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seedline.domain import DEFAULT_SEED, GAME_KEY, QUALIFYING
from seedline.operators import games, rpi
from seedline.plans.league_data import LeagueData
from seedline.sources.scratch import owns_scratch
from seedline.sources.tables import GAME_VALUES


@owns_scratch
def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mirrored and repeated reports into one canonical row per game."""
    return games.count_reports_per_game(LeagueData(spark, data_dir).game_sides).select(
        "side_id",
        *GAME_KEY,
        "bracket_id",
        "round_name",
        *GAME_VALUES,
        "n_rows",
        "n_reports"
    )


@owns_scratch
def one_side_per_game(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a reproducible random sample of one side per game to balance wins and losses."""
    sampled = games.sample_one_report_per_game(
        LeagueData(spark, data_dir).game_sides, seed
    )
    return sampled.select(*GAME_KEY, "side_id", "team", "opponent", "wins")


@owns_scratch
def mirror_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games with missing, duplicate or conflicting mirror reports."""
    return games.audit_mirror_rows(LeagueData(spark, data_dir).game_sides)


@owns_scratch
def seed_matchup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical upset rate for each seed pairing and knockout round."""
    return games.compute_seed_upset_rates(LeagueData(spark, data_dir).games)


@owns_scratch
def rpi_from_results(
    spark: SparkSession, data_dir: str, *, min_games: int = rpi.MIN_GAMES
) -> DataFrame:
    """Compute every team's rating percentage index and its rank from the qualifying results."""
    qualifying_games = LeagueData(spark, data_dir).games.filter(
        col("round_name") == QUALIFYING
    )
    return rpi.rating_percentage_index(qualifying_games, min_games)


@owns_scratch
def approx_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-season and cumulative distinct teams and pairings to size the training data."""
    return games.estimate_distinct_counts(LeagueData(spark, data_dir).game_sides)
