"""The training table, features shared by training and forecasting, and feature statistics."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from seedline.domain import FEATURES
from seedline.functions.arrays import literal_rows
from seedline.functions.numbers import all_not_null, pearson
from seedline.operators.games import has_result, in_rated_season
from seedline.operators.joins import join_both_sides
from seedline.sources.inputs import create_small_dataframe
from seedline.sources.tables import columns

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def with_ratings(
    matchups: DataFrame, profiles: DataFrame, reports: DataFrame | None = None
) -> DataFrame:
    """Join both sides' season profiles to games or matchups. Unmatched sides get nulls.

    The ``reports`` that the games were derived from are a cheap way to detect skewed team keys.
    """
    return join_both_sides(matchups, profiles, ["league_id", "season"], reports)


def training_games(
    games: DataFrame, profiles: DataFrame, reports: DataFrame | None = None
) -> DataFrame:
    """Return games from rated seasons, joined with all ratings for both sides."""
    return with_ratings(games.filter(in_rated_season()), profiles, reports)


def with_features(matchups: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add each feature as team minus opponent, and a ``scorable`` flag set when none is null.

    Unlisted features are set to 0, so they are never missing and get no weight in a fit.
    """
    differences = {
        name: expr(f"try_subtract(team_{name}, opp_{name})") for name in features
    }
    feature_exprs = {name: differences.get(name, lit(0)) for name in FEATURES}
    return matchups.withColumns(feature_exprs).withColumn(
        "scorable", all_not_null(*FEATURES)
    )


def with_label(games: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add the features, the ``label``, and a ``complete`` flag for scorable games with a result."""
    return with_features(games, features).withColumns(
        {"label": col("wins"), "complete": col("scorable") & has_result()}
    )


def is_example(target_season: int) -> Column:
    """Check whether a labelled game is a valid training example for the target season."""
    return col("complete") & (col("season") < target_season)


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass. Null if either variable is constant.

    Each pair is a separate group, as a single aggregate over all pairs would be too wide for codegen.
    """
    pairs = [(a, b, i, j) for (i, a), (j, b) in combinations(enumerate(variables), 2)]
    schema = columns("variable_a string, variable_b string, i int, j int")
    values = col("values")
    correlations = (
        df.select(array(*variables).alias("values"))
        .select("values", inline(literal_rows(pairs, schema)))
        .select("i", "j", values[col("i")].alias("x"), values[col("j")].alias("y"))
        .groupBy("i", "j")
        .agg(
            pearson(col("x"), col("y")).alias("correlation"),
            count("*").alias("n_examples"),
        )
    )
    all_pairs = create_small_dataframe(df.sparkSession, pairs, schema)
    return (
        all_pairs.join(correlations, ["i", "j"], "left")
        .drop("i", "j")
        .fillna(0, ["n_examples"])
    )


def estimate_feature_quantiles(
    games: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each feature per season, using sketches built before the shuffle."""
    quantiles = lit([percentile / 100 for percentile in percentiles])
    sketches = games.groupBy("season").agg(
        *(
            struct(
                count(name).alias("n_values"),
                percentile_approx(
                    col(name).cast("double"), quantiles, QUANTILE_ACCURACY
                ).alias("estimates"),
            ).alias(name)
            for name in FEATURES
        )
    )
    estimates_by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "summary.estimates"
    )
    return (
        sketches.unpivot("season", list(FEATURES), "feature", "summary")
        .select("*", explode(estimates_by_percentile).alias("percentile", "estimate"))
        .select("season", "feature", "percentile", "summary.n_values", "estimate")
    )
