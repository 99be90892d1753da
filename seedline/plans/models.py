"""Jobs that train win models on the games before a target season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, create_map, explode, lit

from seedline.domain import DEFAULT_SEED, FEATURES, LAST_SEASON
from seedline.functions.chances import weight
from seedline.functions.knockout import WIN_THRESHOLD
from seedline.operators import experiments, forecasts, training
from seedline.operators.evaluation import classification_report
from seedline.operators.forest import ForestParams
from seedline.operators.scoring import coefficients
from seedline.plans import steps
from seedline.plans.league_data import LeagueData
from seedline.sources.scratch import cached, materialize, owns_scratch, save_step
from seedline.sources.warehouse import Warehouse


@owns_scratch
def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    target_season: int = LAST_SEASON,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each example to the training or holdout set using a reproducible random split."""
    examples = LeagueData(spark, data_dir).examples(target_season)
    return examples.select(
        "side_id", "label", training.is_train(seed).alias("is_train")
    )


@owns_scratch
def stratified_folds(
    spark: SparkSession, data_dir: str, *, target_season: int = LAST_SEASON
) -> DataFrame:
    """Split the examples into three unshuffled folds, stratified by label."""
    examples = LeagueData(spark, data_dir).examples(target_season)
    labels = materialize(examples.select("side_id", "label"))
    return training.with_folds(labels, training.compute_label_stats(labels))


@owns_scratch
def logistic_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    target_season: int = LAST_SEASON,
    c: float = 1.0,
) -> DataFrame:
    """Fit a regularised logistic regression on all examples and rank its signed coefficients."""
    examples = LeagueData(spark, data_dir).examples(target_season)
    models, n_examples = experiments.fit_on_all(examples, c)
    terms = coefficients(spark, models).drop("model_name")
    return terms.withColumn("n_examples", lit(n_examples).cast("bigint"))


@owns_scratch
def regularization_search(
    spark: SparkSession, data_dir: str, *, target_season: int = LAST_SEASON
) -> DataFrame:
    """Cross-validate ten regularisation strengths and flag the most accurate."""
    examples = LeagueData(spark, data_dir).examples(target_season)
    with cached(examples.select("side_id", "label", *FEATURES)) as cv_examples:
        candidates = training.cross_validate(
            cv_examples, training.compute_label_stats(cv_examples)
        )
    return training.build_grid_search_report(spark, candidates)


@owns_scratch
def win_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Train the cross-validated win model, save it for later runs, and rank its coefficients."""
    data = LeagueData(spark, data_dir).using(features)
    warehouse = Warehouse(spark, output_dir)
    result = steps.train_and_save(
        warehouse, data.training_games, target_season, seed, features
    )
    return steps.rank_coefficients(spark, result, features).drop("n_set_aside")


@owns_scratch
def win_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
    seed: int = DEFAULT_SEED,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Train the win model and report its precision, recall and F1 on the holdout set."""
    data = LeagueData(spark, data_dir).using(features)
    warehouse = Warehouse(spark, output_dir)
    result = steps.train_and_save(
        warehouse, data.training_games, target_season, seed, features
    )
    return result.holdout_report.withColumn(
        "n_examples", lit(result.n_examples).cast("bigint")
    )


@owns_scratch
def per_league_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
) -> DataFrame:
    """Fit a model for each league with enough games and save them for per-league scoring."""
    examples = LeagueData(spark, data_dir).examples(target_season)
    models = Warehouse(spark, output_dir).save(
        "league_models", experiments.league_models(examples)
    )
    weights = array(*map(weight, FEATURES)).alias("weights")
    return models.select("league_id", "n_examples", "objective", "intercept", weights)


@owns_scratch
def league_model_gain(
    spark: SparkSession, data_dir: str, *, target_season: int = LAST_SEASON
) -> DataFrame:
    """Report where a league-specific model outperforms the shared model."""
    return experiments.compare_league_and_shared_models(
        LeagueData(spark, data_dir).complete_games, target_season
    )


@owns_scratch
def upset_oversampling(
    spark: SparkSession,
    data_dir: str,
    *,
    target_season: int = LAST_SEASON,
    max_copies: int = 4,
) -> DataFrame:
    """Measure how much oversampling upsets improves upset recall, and at what cost."""
    games = LeagueData(spark, data_dir).complete_games
    return experiments.oversample_upsets(games, target_season, max_copies)


@owns_scratch
def forest_challenger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_season: int = LAST_SEASON,
    n_trees: int = ForestParams.n_trees,
    max_depth: int = ForestParams.max_depth,
    min_leaf_size: int = ForestParams.min_leaf_size,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the target season with both a random forest and the logistic model.

    Both are trained on earlier seasons only. Each row includes both season-level Brier scores,
    and both classification reports are written to ``challenger_reports``. The result is empty
    unless the training data contains both classes.
    """
    forest_params = ForestParams(n_trees, max_depth, min_leaf_size, seed)
    games = LeagueData(spark, data_dir).complete_games
    scored = save_step(
        experiments.compare_forest_and_logistic(games, target_season, forest_params)
    )
    model_names = ("forest", "logistic")
    picks = create_map(
        *(c for n in model_names for c in (lit(n), col(f"p_{n}") > WIN_THRESHOLD))
    )
    predictions = scored.select("label", explode(picks).alias("model_name", "picked"))
    reports = classification_report(
        predictions.withColumn("predicted", col("picked").cast("bigint"))
    )
    Warehouse(spark, output_dir).save("challenger_reports", reports)
    season_metrics = scored.agg(
        *(
            avg((col(f"p_{n}") - col("label")) ** 2).alias(f"brier_{n}")
            for n in model_names
        ),
        F.max("n_train").alias("n_train"),
        count("*").alias("n_test"),
    )
    metrics_row = season_metrics.first()
    metric_columns = (
        lit(metrics_row[name]).cast(dtype).alias(name)
        for name, dtype in season_metrics.dtypes
    )
    return scored.select("side_id", "label", "p_forest", "p_logistic", *metric_columns)


@owns_scratch
def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model on each season, training only on earlier seasons."""
    return experiments.walk_forward_validate(LeagueData(spark, data_dir).complete_games)


@owns_scratch
def feature_ablation(
    spark: SparkSession, data_dir: str, *, target_season: int = LAST_SEASON
) -> DataFrame:
    """Measure the contribution of each feature and each source by refitting without it."""
    return experiments.run_feature_ablation(
        LeagueData(spark, data_dir).complete_games, target_season
    )


@owns_scratch
def standardized_importance(
    spark: SparkSession, data_dir: str, *, target_season: int = LAST_SEASON
) -> DataFrame:
    """Refit on standardised features so that coefficient magnitudes are comparable."""
    return experiments.fit_standardized_weights(
        LeagueData(spark, data_dir).examples(target_season)
    )


@owns_scratch
def middle_seed_upset_model(
    spark: SparkSession, data_dir: str, *, target_season: int = LAST_SEASON
) -> DataFrame:
    """Train only on games between middle seeds and predict the target season's upsets."""
    data = LeagueData(spark, data_dir)
    is_mid_seed = experiments.is_mid_seed_matchup()
    models, n_train = experiments.fit_on_all(
        data.examples(target_season).filter(is_mid_seed)
    )
    sides = data.brackets_of(target_season).rated_sides
    return forecasts.get_upset_candidates(
        forecasts.predict_matchups(sides, models).filter(is_mid_seed)
    ).select(
        "bracket_id",
        "matchup_no",
        "underdog",
        "favourite",
        "upset_chance",
        (col("upset_chance") > WIN_THRESHOLD).alias("pick_upset"),
        lit(n_train).cast("bigint").alias("n_train"),
    )
