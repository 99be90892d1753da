"""Tests comparing fitted models with MLlib and an in-memory reference fit of the same objective."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr

from seedline.domain import FEATURES
from seedline.operators import evaluation, experiments, newton, training
from seedline.operators.fitting import FitSpec, fit_models, fit_per_group
from seedline.operators.forest import ForestParams
from seedline.plans import end_to_end, models, sql
from seedline.plans.league_data import LeagueData
from tests.building import make_df
from tests.comparing import assert_rows, list_parquet_files, rows_of

ALL_FEATURES = list(FEATURES)


def build_design_matrix(
    examples: pd.DataFrame, feature_names=ALL_FEATURES
) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(examples)), examples[feature_names].to_numpy(float)]
    )


def fit(
    examples: pd.DataFrame, c: float = 1.0, feature_names=ALL_FEATURES
) -> np.ndarray:
    """Return logistic weights, intercept first, fitted by iteratively reweighted least squares."""
    x = build_design_matrix(examples, feature_names)
    y = examples["label"].to_numpy(float)
    penalty = np.diag([0] + [1 / c] * len(feature_names))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T @ (x * (p * (1 - p))[:, None])
        weights = np.linalg.solve(hessian + penalty, hessian @ weights + x.T @ (y - p))
    return weights


def compute_gradient(
    examples: pd.DataFrame, weights: np.ndarray, c: float
) -> np.ndarray:
    x = build_design_matrix(examples)
    return (
        x.T @ ((1 + np.tanh(x @ weights / 2)) / 2 - examples["label"])
        + np.r_[0, weights[1:]] / c
    )


def compute_log_loss(
    examples: pd.DataFrame, weights, feature_names=ALL_FEATURES
) -> float:
    margin = build_design_matrix(examples, feature_names) @ weights
    return np.mean(np.logaddexp(0, margin) - examples["label"].to_numpy(float) * margin)


def accuracy(examples: pd.DataFrame, weights) -> float:
    return np.mean(
        (build_design_matrix(examples) @ weights > 0)
        == (examples["label"].to_numpy(float) == 1)
    )


def approx(expected):
    return pytest.approx(expected, rel=1e-6, abs=1e-7)


def extract_weights(term_rows) -> list[float]:
    weight_by_term = {row.term: row.weight for row in term_rows}
    return [weight_by_term[name] for name in ("intercept", *FEATURES)]


def generate_examples(size: int, seed: int) -> pd.DataFrame:
    """Generate synthetic examples with one large-scale, one constant and two identical features."""
    rng = np.random.default_rng(seed)
    examples = pd.DataFrame(
        rng.normal(size=(size, len(ALL_FEATURES))), columns=ALL_FEATURES
    )
    label = (examples["seed"] - examples["rpi"] + rng.logistic(size=size) > 0.3).astype(
        "int64"
    )
    edge_case_features = {
        "rpi": examples["rpi"] * 1000,
        "luck": 0.1,
        "adj_d": examples["adj_o"],
    }
    return examples.assign(
        label=label, side_id=np.arange(size), league_id=seed, **edge_case_features
    )


def compute_fold_accuracies(examples: pd.DataFrame, c: float) -> list[float]:
    splits_per_label = [
        np.array_split(group["side_id"].to_numpy(), 3)
        for _, group in examples.groupby("label")
    ]
    test_masks = [
        examples["side_id"].isin(np.concatenate(ids)) for ids in zip(*splits_per_label)
    ]
    return [accuracy(examples[mask], fit(examples[~mask], c)) for mask in test_masks]


def test_weights_match_mllib(spark):
    examples_df = spark.createDataFrame(
        generate_examples(800, seed=1).assign(luck=np.linspace(-1, 1, 800))
    )
    assembled_df = (
        VectorAssembler(inputCols=ALL_FEATURES, outputCol="features")
        .transform(examples_df)
        .coalesce(1)
    )
    (model,) = fit_models(examples_df, [FitSpec("ours", c=0.1)])
    estimator = LogisticRegression(
        regParam=1 / (0.1 * 800), standardization=False, tol=1e-12
    )
    mllib_model = estimator.fit(assembled_df)
    expected = [mllib_model.intercept, *mllib_model.coefficients]
    assert [model.intercept, *model.weights] == pytest.approx(expected, abs=1e-5)


def test_fit_converges_with_separable_data_and_collinear_features(spark):
    examples = generate_examples(30, seed=2)
    examples["label"] = (examples["seed"] > 0).astype("int64")
    (model,) = fit_models(
        spark.createDataFrame(examples), [FitSpec("weak penalty", c=10_000)]
    )
    weights = np.array([model.intercept, *model.weights])
    assert np.abs(compute_gradient(examples, weights, c=10_000)).max() < 1e-6


def test_weight_initialization_is_robust_to_outliers(spark, monkeypatch):
    examples = generate_examples(4000, seed=5)
    for index, name in enumerate(FEATURES):
        examples.loc[350 * index, name] = (-1) ** index * 1e5
    monkeypatch.setattr(newton, "MAX_ITERATIONS", 30)
    (model,) = fit_models(spark.createDataFrame(examples), [FitSpec("with outliers")])
    weights = np.array([model.intercept, *model.weights])
    assert np.abs(compute_gradient(examples, weights, c=1)).max() < 1e-2


def test_large_groups_fitted_in_slices_match_reference_fit(spark):
    leagues = {size: generate_examples(size, seed=size) for size in (120, 700, 1500)}
    examples_df = spark.createDataFrame(pd.concat(leagues.values()))
    groups_df = make_df(
        spark, "league_id bigint, n_examples bigint", zip(leagues, leagues)
    )
    model_rows = fit_per_group(examples_df, groups_df, rows_per_slice=200).collect()
    assert len(model_rows) == len(leagues)
    for league_id, _, _, *weights in model_rows:
        assert weights == approx(fit(leagues[league_id]))


def test_single_class_data_produces_no_model(spark):
    examples_df = spark.createDataFrame(
        generate_examples(20, seed=3).assign(label=1, complete=True)
    )
    assert experiments.fit_on_all(examples_df) == ([], 20)
    assert experiments.fit_standardized_weights(examples_df).isEmpty()
    assert training.train_win_model(examples_df).models == []


def test_training_without_examples_preserves_saved_model(spark, data_dir, tmp_path):
    models.win_model_training(spark, data_dir, str(tmp_path), features=["seed", "rpi"])
    files_before = list_parquet_files(tmp_path)
    assert models.win_model_training(
        spark, data_dir, str(tmp_path), target_season=2003
    ).isEmpty()
    assert list_parquet_files(tmp_path) == files_before
    model = LeagueData(spark, data_dir).model(f"{tmp_path}/win_model")
    assert [weight != 0 for weight in model.weights] == [True, True] + [False] * 9


def test_forecast_does_not_require_unused_source_table(spark, data_dir, tmp_path):
    for table_path in Path(data_dir).iterdir():
        if table_path.stem != "stored_power":
            (tmp_path / table_path.name).symlink_to(table_path)
    picks_df = end_to_end.train_and_forecast(
        spark, str(tmp_path), features=FEATURES[:-1]
    )
    assert picks_df.where("round_no = 6 AND p IS NOT NULL").count() > 0


def test_classification_report_returns_zero_on_zero_division(spark):
    mixed_rows = [
        ("mixed", *pair) for pair in zip([1, 1, 1, 1, 0, 0], [1, 1, 0, 0, 1, 0])
    ]
    rows = [*mixed_rows, ("one class", 1, 1)]
    scored_df = make_df(
        spark, "model_name string, label bigint, predicted bigint", rows
    )
    report_df = evaluation.classification_report(scored_df)
    assert_rows(
        report_df.where("model_name = 'mixed' OR report_row = '0'"),
        "report_row precision recall f1 support",
        [
            ("0", 1 / 3, 0.5, 0.4, 2),
            ("1", 2 / 3, 0.5, 4 / 7, 4),
            ("micro", 0.5, 0.5, 0.5, 6),
            ("macro", 0.5, 0.5, 17 / 35, 6),
            ("weighted", 5 / 9, 0.5, 18 / 35, 6),
            ("0", 0.0, 0.0, 0.0, 0),
        ],
    )


def test_roc_auc_matches_pairwise_calculation(spark):
    rng = np.random.default_rng(4)
    p = rng.choice([0.0, 0.2, 0.20000001, 0.2 + 1e-12, 0.5, 0.50005, 1.0], size=200)
    label = rng.integers(0, 2, size=200)
    positive_scores = np.round(p[label == 1], 9)
    negative_scores = np.round(p[label == 0], 9)
    expected = float(
        np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    )
    rows = [("m", *pair) for pair in zip(label.tolist(), p.tolist())] + [
        ("only wins", 1, 0.5)
    ]
    scored_df = make_df(spark, "model_name string, label bigint, p double", rows)
    auc_df = evaluation.compute_roc_auc(scored_df)
    assert_rows(auc_df, "model_name auc", [("m", expected), ("only wins", None)])


def test_forest_learns_nonlinear_boundary_from_earlier_seasons_only(spark):
    games_df = spark.range(1800).selectExpr(
        "id AS side_id",
        "2016 + id % 2 AS season",
        "bigint(abs(id % 9 - 4) < 2) AS label",
        *(f"id % 9 - 4 AS {name}" for name in FEATURES),
    )
    params = ForestParams(n_trees=3, max_depth=3)
    flipped_label_expr = "IF(season < 2017, label, 1 - label)"
    scored_df = experiments.compare_forest_and_logistic(games_df, 2017, params)
    assert scored_df.where("abs(p_forest - label) > 0.1").isEmpty()
    assert not scored_df.where("abs(p_logistic - label) > 0.5").isEmpty()
    flipped_df = games_df.withColumn("label", expr(flipped_label_expr)).repartition(3)
    probabilities = rows_of(scored_df, "side_id", "p_forest", "p_logistic")
    assert_rows(
        experiments.compare_forest_and_logistic(flipped_df, 2017, params),
        "side_id p_forest p_logistic",
        probabilities,
    )
    assert experiments.compare_forest_and_logistic(
        games_df.where("label = 1"), 2017, params
    ).isEmpty()
    with pytest.raises(ValueError, match="nodes"):
        ForestParams(max_depth=25)
