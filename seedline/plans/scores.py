"""Jobs that score historical games with every stored model and evaluate the models.

When ``features`` is given, games need only those features and models use only those weights.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seedline.domain import (
    EFFICIENCY_FEATURES,
    ENTRY_FEATURES,
    FEATURES,
    POWER_FEATURES,
)
from seedline.operators import evaluation
from seedline.operators.scoring import score
from seedline.plans.league_data import LeagueData
from seedline.sources.scratch import owns_scratch

# The features that remain available if one rating source fails.
FEATURES_WITHOUT_SOURCE = {
    "no_power": ENTRY_FEATURES + EFFICIENCY_FEATURES,
    "no_efficiency": ENTRY_FEATURES + POWER_FEATURES,
}


@owns_scratch
def game_scoring(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each model's win probability and predicted class for every complete game."""
    return _score_complete_games(LeagueData(spark, data_dir).using(features)).select(
        "model_name", "side_id", "league_id", "season", "label", "p", "predicted"
    )


@owns_scratch
def classification_report(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Report each model's precision, recall, F1 and support per class, with three averages."""
    return evaluation.classification_report(
        _score_complete_games(LeagueData(spark, data_dir).using(features))
    )


@owns_scratch
def feature_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a classification report excluding each rating source in turn, to check robustness.

    Models are not refitted. Both settings reuse one shuffle of the game reports.
    """
    reports = (
        classification_report(spark, data_dir, features=features).select(
            lit(setting).alias("setting"), "*"
        )
        for setting, features in FEATURES_WITHOUT_SOURCE.items()
    )
    return reduce(DataFrame.union, reports)


@owns_scratch
def model_scorecard(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare the models by accuracy, log loss and Brier score per league and season."""
    return evaluation.build_scorecard(
        _score_complete_games(LeagueData(spark, data_dir).using(features))
    )


@owns_scratch
def calibration_table(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare each model's predicted probabilities with the observed win rates."""
    data = LeagueData(spark, data_dir).using(features)
    return evaluation.calibration(_score_complete_games(data), data.scoring_models)


@owns_scratch
def model_ranking_quality(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each model's exact ROC AUC, which measures how well it ranks wins above losses."""
    return evaluation.compute_roc_auc(
        _score_complete_games(LeagueData(spark, data_dir).using(features))
    )


@owns_scratch
def side_swap_sensitivity(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count the games whose predicted winner changes when team and opponent are swapped."""
    return evaluation.side_swap_sensitivity(
        _score_complete_games(LeagueData(spark, data_dir).using(features))
    )


def _score_complete_games(data: LeagueData) -> DataFrame:
    return score(data.complete_games, data.models())
