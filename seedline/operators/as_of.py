"""Point-in-time features, built only from ratings loaded before each game.

A season's final ratings already reflect the games being predicted. An as-of join on load time
prevents later results from leaking into training.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    last,
    lead,
    struct,
    trunc,
)

from seedline.domain import (
    EFFICIENCY,
    EFFICIENCY_FEATURES,
    POWER,
    POWER_FEATURES,
    ROLE_PREFIXES,
)
from seedline.operators.profiles import nullify_non_finite

_FEATURES_BY_SOURCE = {EFFICIENCY: EFFICIENCY_FEATURES, POWER: POWER_FEATURES}


def point_in_time_features(
    games: DataFrame, efficiency: DataFrame, power: DataFrame
) -> DataFrame:
    """Return rating features as of the start of each game's day, with the rating ids used.

    The range join is binned by team and calendar quarter. Each side is compared with at most 92
    intervals, regardless of the team's number of loads, and exactly one contains the game date.
    """
    games = games.withColumn("quarter", trunc("game_date", "quarter"))
    intervals = _build_rating_intervals(games, efficiency, power)
    for role, prefix in ROLE_PREFIXES.items():
        join_condition = expr(
            f"{role} = {prefix}name AND league_id = {prefix}league_id "
            f"AND quarter = {prefix}quarter "
            f"AND game_date >= {prefix}day AND coalesce(game_date < {prefix}next_day, TRUE)"
        )
        games = games.join(
            intervals.toDF(*(prefix + c for c in intervals.columns)),
            join_condition,
            "left",
        )
    return games.selectExpr(
        "side_id",
        *(
            f"{prefix}{source}.rating_id AS {prefix}{source}_id"
            for source in _FEATURES_BY_SOURCE
            for prefix in ROLE_PREFIXES.values()
        ),
        *(
            f"try_subtract(team_{source}.{name}, opp_{source}.{name}) AS {name}"
            for source, names in _FEATURES_BY_SOURCE.items()
            for name in names
        ),
    )


def _build_rating_intervals(
    games: DataFrame, efficiency: DataFrame, power: DataFrame
) -> DataFrame:
    """Build each team's rating validity intervals, from ``day`` to ``next_day`` (exclusive).

    An interval starts at each load and at each quarter in which the team plays. Rows are first
    aggregated to one per day, which bounds each window partition by the number of calendar days.
    """
    quarter_starts = games.select(
        "league_id",
        explode(array(*ROLE_PREFIXES)).alias("name"),
        col("quarter").alias("day"),
    )
    team_window = Window.partitionBy("name", "league_id").orderBy("day")
    fill_window = team_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        quarter_starts.distinct()
        .unionByName(
            _loads_by_effective_day(efficiency, EFFICIENCY), allowMissingColumns=True
        )
        .unionByName(_loads_by_effective_day(power, POWER), allowMissingColumns=True)
        .groupBy("name", "league_id", "day")
        .agg(*(F.max(source).alias(source) for source in _FEATURES_BY_SOURCE))
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(fill_window)
                for name in _FEATURES_BY_SOURCE
            }
            | {
                "next_day": lead("day").over(team_window),
                "quarter": trunc("day", "quarter"),
            }
        )
    )


def _loads_by_effective_day(ratings: DataFrame, source: str) -> DataFrame:
    """Return each rating as a struct that sorts by recency, effective the day after its load."""
    return nullify_non_finite(ratings).select(
        "league_id",
        col("team").alias("name"),
        date_add(col("loaded_at").cast("date"), 1).alias("day"),
        struct("loaded_at", "rating_id", *_FEATURES_BY_SOURCE[source]).alias(source),
    )
