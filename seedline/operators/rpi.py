"""Rating percentage index (RPI): a team's winning percentage adjusted for strength of schedule."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stack, try_divide, when

from seedline.domain import TEAM_KEY
from seedline.operators.games import has_result
from seedline.operators.joins import lookup
from seedline.operators.ranking import with_rank
from seedline.sources.scratch import owns_scratch, save_step

# Weights for the winning percentages of a team, its opponents, and its opponents' opponents.
WEIGHTS = {"wp": 0.25, "owp": 0.5, "oowp": 0.25}
MIN_GAMES = 3
# Round RPI values before ranking so that floating-point error does not break ties.
RANK_DECIMALS = 9
_SCOPE_COLUMNS = ["league_id", "season"]


@owns_scratch
def rating_percentage_index(games: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute each team's ``n_games``, three RPI components, ``rpi_value`` and ``rpi_rank``.

    ``wp`` is the fraction of its games that a team won. ``owp`` is the per-game mean of its
    opponents' win rates, excluding their games against the team, and ``oowp`` is the per-game mean
    of its opponents' ``owp``. Null rates are skipped. Teams with a null component or fewer than
    ``min_games`` games get a null value and rank. Games without a result or without two distinct
    team names are excluded.

    Games are pre-aggregated by team pair, so later steps scale with the number of distinct pairs.
    """
    wins = col("wins")
    sides = stack(lit(2), "team", "opponent", wins, "opponent", "team", 1 - wins)
    head_to_head = save_step(
        games.filter(has_result() & (col("team") != col("opponent")))
        .select(*_SCOPE_COLUMNS, sides.alias("team", "opponent", "won"))
        .groupBy(*TEAM_KEY, "opponent")
        .agg(count("*").alias("n_met"), F.sum("won").alias("n_won"))
    )
    team_totals = head_to_head.groupBy(*TEAM_KEY).agg(
        F.sum("n_met").alias("n_games"), F.sum("n_won").alias("n_wins")
    )
    wp_vs_others = try_divide(
        col("n_wins") - col("n_won"), col("n_games") - col("n_met")
    )
    team_stats = save_step(
        _group_by_opponent(lookup(head_to_head, team_totals, TEAM_KEY)).agg(
            F.sum("n_met").alias("n_games"),
            (F.sum(col("n_met") - col("n_won")) / F.sum("n_met")).alias("wp"),
            _game_weighted_mean(wp_vs_others).alias("owp"),
        )
    )
    team_oowp = _group_by_opponent(lookup(head_to_head, team_stats, TEAM_KEY)).agg(
        _game_weighted_mean(col("owp")).alias("oowp")
    )
    rpi = sum(weight * col(component) for component, weight in WEIGHTS.items())
    teams = team_stats.join(team_oowp, list(TEAM_KEY)).withColumn(
        "rpi_value", when(col("n_games") >= min_games, rpi)
    )
    return with_rank(
        teams, _SCOPE_COLUMNS, F.round("rpi_value", RANK_DECIMALS), "rpi_rank"
    )


def _group_by_opponent(head_to_head: DataFrame) -> GroupedData:
    """Group by ``opponent``, aliased as ``team``, to aggregate over each team's opponents."""
    return head_to_head.groupBy(*_SCOPE_COLUMNS, col("opponent").alias("team"))


def _game_weighted_mean(value: Column) -> Column:
    weight = when(value.isNotNull(), col("n_met"))
    return try_divide(F.sum(value * weight), F.sum(weight))
