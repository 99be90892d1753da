"""Deduplicate, audit and aggregate game reports. Most games have two mirror rows, one per side."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    when,
    xxhash64,
)

from seedline.domain import FIRST_SEASON, GAME_KEY
from seedline.functions.draws import seeded_hash
from seedline.functions.knockout import round_number
from seedline.functions.numbers import all_not_null, has_multiple_values
from seedline.operators.keyed import deduplicate_by_key, deduplicate_with_totals

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def winner_name() -> Column:
    """Return ``team`` if the report records a win, otherwise ``opponent``."""
    return when(col("wins") == 1, col("team")).otherwise(col("opponent"))


def has_result() -> Column:
    """Return whether ``wins`` is a valid result (0 or 1). Never null."""
    return coalesce(col("wins").isin(0, 1), lit(False))


def in_rated_season() -> Column:
    """Return whether a game's season is recent enough to be covered by the rating sources."""
    return col("season") >= FIRST_SEASON


def names_in_game() -> Column:
    """Return an array of the distinct non-null names of a game's two sides."""
    return array_except(array("team", "opponent"), array(lit(None).cast("string")))


def keyed_reports(reports: DataFrame) -> DataFrame:
    """Add ``winner`` and drop reports with a null in any game key column.

    Both mirror rows of a game have the same winner, so the winner and date identify the game.
    """
    return reports.withColumn("winner", winner_name()).filter(all_not_null(*GAME_KEY))


def distinct_games(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per game, keeping the lowest ``side_id`` for determinism."""
    return deduplicate_by_key(keyed_reports(reports), GAME_KEY, "side_id")


def count_reports_per_game(reports: DataFrame) -> DataFrame:
    """Return one row per game with its raw row count and its deduplicated report count."""
    keyed = keyed_reports(reports).drop("received_at")
    distinct_reports = keyed.groupBy(*keyed.columns).count()
    return deduplicate_with_totals(
        distinct_reports,
        GAME_KEY,
        "side_id",
        n_rows=F.sum("count"),
        n_reports=count("*"),
    ).drop("count")


def sample_one_report_per_game(reports: DataFrame, seed: int) -> DataFrame:
    """Randomly sample one report per game, so that about half the rows are wins.

    Duplicates of a report hash to the same value, so they do not bias the sample.
    """
    return deduplicate_by_key(
        keyed_reports(reports), GAME_KEY, seeded_hash("side", seed, "side_id")
    )


def get_distinct_team_names(reports: DataFrame) -> DataFrame:
    """Return each league's distinct names across the ``team`` and ``opponent`` columns."""
    return reports.select(
        "league_id", explode(names_in_game()).alias("name")
    ).distinct()


def filter_knockout_games(games: DataFrame) -> DataFrame:
    """Keep the games played in a knockout round and add their ``round_no``."""
    with_round_no = games.withColumn("round_no", round_number(col("round_name")))
    return with_round_no.filter(all_not_null("round_no"))


def audit_mirror_rows(reports: DataFrame) -> DataFrame:
    """Return the most severe problem of each game without exactly one consistent report per side."""
    team, opponent = col("team"), col("opponent")
    is_side_a = team <= opponent

    def has_conflict(stat: str) -> Column:
        team_value = col(f"team_{stat}")
        opp_value = col(f"opp_{stat}")
        value_a = when(is_side_a, team_value).otherwise(opp_value)
        value_b = when(is_side_a, opp_value).otherwise(team_value)
        return has_multiple_values(value_a) | has_multiple_values(value_b)

    n_reports = count_distinct("side_id")
    problem = (
        when(bool_or(team == opponent), "self_game")
        .when(~bool_and(has_result()), "bad_result")
        .when(~has_multiple_values(is_side_a), "one_sided")
        .when(has_multiple_values(is_side_a == (col("wins") == 1)), "result_conflict")
        .when(has_conflict("seed") | has_conflict("rpi"), "detail_conflict")
        .when(n_reports > 2, "repeated")
    )
    return (
        reports.filter(all_not_null("season", "game_date", "team", "opponent"))
        .groupBy(
            "league_id",
            "season",
            "game_date",
            least(team, opponent).alias("name_a"),
            greatest(team, opponent).alias("name_b"),
        )
        .agg(problem.alias("problem"), n_reports.alias("n_reports"))
        .filter(col("problem").isNotNull())
    )


def compute_seed_upset_rates(games: DataFrame) -> DataFrame:
    """Compute how often the worse seed won, per knockout round and pair of different seeds."""
    team_seed = col("team_seed")
    opp_seed = col("opp_seed")
    is_upset = (team_seed > opp_seed) == (col("wins") == 1)
    return (
        filter_knockout_games(games)
        .filter(has_result() & (team_seed != opp_seed))
        .groupBy(
            "round_no",
            least(team_seed, opp_seed).alias("better_seed"),
            greatest(team_seed, opp_seed).alias("worse_seed"),
        )
        .agg(count("*").alias("n_games"), count_if(is_upset).alias("n_upsets"))
        .withColumn("upset_rate", col("n_upsets") / col("n_games"))
    )


def estimate_distinct_counts(reports: DataFrame) -> DataFrame:
    """Estimate distinct team and pairing counts, both per season and cumulatively.

    One pass builds HyperLogLog sketches per season. The cumulative counts merge those sketches, so
    their window holds one row per season and the reports themselves are never shuffled.
    """

    def build_sketch(*cols: Column | str) -> Column:
        return hll_sketch_agg(xxhash64("league_id", *cols), SKETCH_BITS)

    season_sketches = (
        reports.filter(all_not_null("season", "team", "opponent"))
        .groupBy("season")
        .agg(
            count("*").alias("n_rows"),
            hll_union(build_sketch("team"), build_sketch("opponent")).alias("teams"),
            build_sketch(least("team", "opponent"), greatest("team", "opponent")).alias(
                "pairings"
            ),
        )
    )
    cumulative_window = Window.orderBy("season")
    sketch_cols = ("teams", "pairings")
    return season_sketches.select(
        "season",
        "n_rows",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ),
    )
