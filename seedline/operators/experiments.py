"""Model experiments: per-league fits, walk-forward validation, feature ablation and scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    lit,
    stddev_pop,
    when,
)

from seedline.domain import (
    EFFICIENCY_FEATURES,
    FEATURES,
    LEARNED_MODEL,
    RATING_FEATURES,
)
from seedline.functions.chances import log_loss
from seedline.functions.numbers import has_multiple_values
from seedline.operators.evaluation import accuracy
from seedline.operators.fitting import FitSpec, fit_models, fit_per_group, label_counts
from seedline.operators.forest import ForestParams, fit_forest, with_forest_probability
from seedline.operators.scoring import (
    WinModel,
    descending_ranks,
    create_models_table,
    score,
    score_by_key,
)
from seedline.sources.inputs import create_small_dataframe
from seedline.sources.scratch import cached, materialize
from seedline.sources.tables import columns

# Twelve weights fitted on fewer games than this are mostly noise.
MIN_EXAMPLES = 100
# Inclusive range of seeds whose games are close enough for upsets to be worth predicting.
MIDDLE_SEEDS = (5, 12)


def fit_on_all(examples: DataFrame, c: float = 1.0) -> tuple[list[WinModel], int]:
    """Fit one model on all examples (none unless both labels occur); return models and row count."""
    with cached(examples.select("label", *FEATURES)) as train_df:
        counts = label_counts(train_df)
        return fit_models(
            train_df, [FitSpec(LEARNED_MODEL, c)] if all(counts) else []
        ), sum(counts)


def league_models(examples: DataFrame, min_examples: int = MIN_EXAMPLES) -> DataFrame:
    """Fit a model per league with enough examples and both labels, and return the weights table."""
    with cached(
        examples.select("league_id", "side_id", "label", *FEATURES)
    ) as train_df:
        eligible_leagues = (
            train_df.groupBy("league_id")
            .agg(
                count("*").alias("n_examples"),
                has_multiple_values("label").alias("both_labels"),
            )
            .filter(col("both_labels") & (col("n_examples") >= min_examples))
        )
        return fit_per_group(
            train_df, materialize(eligible_leagues.drop("both_labels"))
        )


def compare_league_and_shared_models(games: DataFrame, target_season: int) -> DataFrame:
    """Compare each league's target-season log loss under its own model and the shared model."""
    season = col("season")
    eligible_games = games.filter(season <= target_season)
    with cached(
        eligible_games.select("league_id", "side_id", "season", "label", *FEATURES)
    ) as df:
        train_df, test_df = df.filter(season < target_season), df.filter(
            season == target_season
        )
        shared_models, _ = fit_on_all(train_df)
        test_df = score(test_df, shared_models).select(
            *test_df.columns, _log_loss_column().alias("shared_loss")
        )
        return materialize(
            score_by_key(test_df, league_models(train_df), "league_id")
            .groupBy("league_id")
            .agg(
                count("*").alias("n_test"),
                avg("shared_loss").alias("shared_log_loss"),
                avg(_log_loss_column()).alias("own_log_loss"),
            )
            .withColumn("own_is_better", col("own_log_loss") < col("shared_log_loss"))
        )


def oversample_upsets(
    games: DataFrame, target_season: int, max_copies: int
) -> DataFrame:
    """Evaluate target-season predictions with past upsets oversampled 1 to ``max_copies`` times.

    An upset is a win by the worse seed. Oversampling uses sample weights, so no rows are duplicated.
    """

    def is_upset(outcome_col: str) -> Column:
        return when(col(outcome_col) == 1, col("seed") > 0).otherwise(col("seed") < 0)

    specs = [
        FitSpec(str(copies), parts=[0] + [1] * copies)
        for copies in range(1, max_copies + 1)
    ]
    season = col("season")
    eligible_games = games.filter(season <= target_season).select(
        "season", "label", *FEATURES
    )
    with cached(eligible_games):
        train_df = eligible_games.filter(season < target_season)
        train_df = train_df.withColumn("upset", is_upset("label").cast("int"))
        models = fit_models(
            train_df, specs if all(label_counts(train_df)) else [], part="upset"
        )
        return materialize(
            score(eligible_games.filter(season == target_season), models)
            .groupBy(col("model_name").cast("bigint").alias("copies"))
            .agg(
                count("*").alias("n_test"),
                count_if(is_upset("label")).alias("n_upsets"),
                count_if(is_upset("predicted")).alias("n_upsets_picked"),
                count_if(is_upset("label") & is_upset("predicted")).alias(
                    "n_upsets_caught"
                ),
                accuracy().alias("accuracy"),
                avg(_log_loss_column()).alias("log_loss"),
            )
        )


def compare_forest_and_logistic(
    games: DataFrame, target_season: int, forest_params: ForestParams
) -> DataFrame:
    """Return target-season games with ``p_forest``, ``p_logistic`` and training size ``n_train``."""
    season = col("season")
    eligible_games = games.filter(season <= target_season).select(
        "side_id", "season", "label", *FEATURES
    )
    eligible_games = materialize(eligible_games)
    train_df = eligible_games.filter(season < target_season)
    models, n_train = fit_on_all(train_df)
    test_df = score(
        eligible_games.filter(season == target_season), models
    ).withColumnRenamed("p", "p_logistic")
    if models:
        test_df = with_forest_probability(
            test_df, fit_forest(train_df, n_train, forest_params), "p_forest"
        )
    else:
        test_df = test_df.withColumn("p_forest", lit(None).cast("double"))
    n_train_col = lit(n_train).cast("bigint").alias("n_train")
    return test_df.select("side_id", "label", "p_forest", "p_logistic", n_train_col)


def walk_forward_validate(
    games: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Evaluate each season's complete games with a model fitted on all earlier seasons."""
    spark = games.sparkSession
    with cached(games.select("season", "label", *FEATURES)) as df:
        season_counts = sorted(
            df.groupBy("season").agg(count("*"), F.sum("label")).collect()
        )
        specs, n_train = [], {}
        train_seasons, n_games, n_wins = [], 0, 0
        for season, games_in_season, wins_in_season in season_counts:
            if n_games >= min_examples and 0 < n_wins < n_games:
                specs.append(FitSpec(f"before {season}", parts=tuple(train_seasons)))
                n_train[season] = n_games
            train_seasons.append(season)
            n_games, n_wins = n_games + games_in_season, n_wins + wins_in_season

        weights = create_models_table(
            spark, fit_models(df, specs, part="season"), season=list(n_train)
        )
        test_metrics = (
            score_by_key(df, weights, "season")
            .groupBy("season")
            .agg(
                count("*").alias("n_test"),
                accuracy().alias("accuracy"),
                avg(_log_loss_column()).alias("log_loss"),
            )
        )
        train_sizes = create_small_dataframe(
            spark, n_train.items(), columns("season bigint, n_train bigint")
        )
        return train_sizes.join(materialize(test_metrics), "season")


def run_feature_ablation(games: DataFrame, target_season: int) -> DataFrame:
    """Compute log loss on complete games with each feature, or each source, excluded from the fit."""
    ablations: dict[str, Sequence[str]] = {"none": ()}
    ablations |= {name: (name,) for name in FEATURES}
    ablations |= {"efficiency": EFFICIENCY_FEATURES, "ratings": RATING_FEATURES}
    specs = [
        FitSpec(
            name, features=[feature for feature in FEATURES if feature not in dropped]
        )
        for name, dropped in ablations.items()
    ]
    n_features = create_map(
        *(lit(v) for spec in specs for v in (spec.name, len(spec.features)))
    )
    is_train = col("season") < target_season
    eligible_games = games.filter(col("season") <= target_season).select(
        "season", "label", *FEATURES
    )
    with cached(eligible_games):
        train_df = eligible_games.filter(is_train)
        models = fit_models(train_df, specs if all(label_counts(train_df)) else [])
        return materialize(
            score(eligible_games, models)
            .groupBy("model_name")
            .agg(
                n_features[col("model_name")].cast("bigint").alias("n_features"),
                count_if(is_train).alias("n_train"),
                count_if(~is_train).alias("n_test"),
                avg(when(is_train, _log_loss_column())).alias("train_log_loss"),
                avg(when(~is_train, _log_loss_column())).alias("test_log_loss"),
            )
            .withColumnRenamed("model_name", "dropped")
        )


def fit_standardized_weights(examples: DataFrame) -> DataFrame:
    """Fit on standardized features (zero mean, unit variance) and rank the weights by magnitude."""
    with cached(examples.select("label", *FEATURES)) as train_df:
        std_exprs = (
            when(has_multiple_values(name), stddev_pop(name)).otherwise(0.0)
            for name in FEATURES
        )
        has_both_labels, means, std_devs = train_df.agg(
            has_multiple_values("label"), array(*map(avg, FEATURES)), array(*std_exprs)
        ).first()
        scaled = {
            name: (col(name) - mean) / std_dev if std_dev else lit(0.0)
            for name, mean, std_dev in zip(FEATURES, means, std_devs)
        }
        models = fit_models(
            train_df.withColumns(scaled),
            [FitSpec("standardized")] if has_both_labels else [],
        )
    report = [
        row
        for _, _, weights in models
        for row in zip(
            FEATURES, std_devs, weights, descending_ranks(list(map(abs, weights)))
        )
    ]
    schema = columns(
        "feature string, std_dev double, weight double, importance_rank bigint"
    )
    return create_small_dataframe(examples.sparkSession, report, schema)


def is_mid_seed_matchup() -> Column:
    """Check whether a game or matchup is between two different middle seeds."""
    team = col("team_seed")
    opponent = col("opp_seed")
    return (
        team.between(*MIDDLE_SEEDS)
        & opponent.between(*MIDDLE_SEEDS)
        & (team != opponent)
    )


def _log_loss_column() -> Column:
    return log_loss(col("margin"), col("label"))
