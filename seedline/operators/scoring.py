"""Store win models as rows of weights and use them to score games and matchups."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from seedline.domain import FEATURES
from seedline.functions.arrays import literal_rows
from seedline.functions.chances import margin, predicted_label, win_probability
from seedline.operators.joins import lookup
from seedline.sources.inputs import create_small_dataframe
from seedline.sources.tables import MODEL_WEIGHTS, SCORING_MODELS, columns

# Models applied to every row are embedded in the query plan as literals, about 100 bytes each.
MAX_BROADCAST_MODELS = 10_000


class WinModel(NamedTuple):
    """A logistic regression model with weights in ``FEATURES`` order."""

    name: str
    intercept: float
    weights: tuple[float, ...]


def load_models(weights_df: DataFrame) -> list[WinModel]:
    """Collect models sorted by name, raising if there are more than ``MAX_BROADCAST_MODELS``."""
    rows = weights_df.select(*SCORING_MODELS.columns).take(MAX_BROADCAST_MODELS + 1)
    if len(rows) > MAX_BROADCAST_MODELS:
        raise ValueError(
            "too many models to score every row with each; use score_by_key"
        )
    return sorted(
        WinModel(name, intercept, tuple(weights)) for name, intercept, *weights in rows
    )


def load_model(weights_df: DataFrame, name: str) -> WinModel:
    """Load a model by name, raising unless there is exactly one match."""
    models = load_models(weights_df.filter(col("model_name") == name))
    if len(models) != 1:
        raise LookupError(f"expected one model named {name!r}, found {len(models)}")
    return models[0]


def create_models_table(
    spark: SparkSession, models: Sequence[WinModel], **keys: Sequence[int]
) -> DataFrame:
    """Create a weights table. Each keyword argument adds a key column with one value per model."""
    rows = [
        (*row, *key)
        for row, *key in zip(_to_weight_rows(models), *keys.values(), strict=True)
    ]
    return create_small_dataframe(
        spark, rows, SCORING_MODELS.columns | dict.fromkeys(keys, "bigint")
    )


def with_models(df: DataFrame, models: Sequence[WinModel]) -> DataFrame:
    """Replicate each row per model, adding the model's name and weights without a shuffle."""
    return df.select(
        "*", inline(literal_rows(_to_weight_rows(models), SCORING_MODELS.columns))
    )


def score(df: DataFrame, models: Sequence[WinModel]) -> DataFrame:
    """Add ``margin``, ``p`` and ``predicted`` for every model. Rows must have all features."""
    return _with_scores(with_models(df, models))


def score_by_part(
    df: DataFrame, models: Sequence[Sequence[WinModel]], part_col: str
) -> DataFrame:
    """Score each row with the small model list at its 0-based ``part_col`` index, with no join."""
    models_by_part = array(
        *(
            literal_rows(_to_weight_rows(group), SCORING_MODELS.columns)
            for group in models
        )
    )
    return _with_scores(
        df.select("*", inline(models_by_part[col(part_col).cast("int")]))
    )


def score_by_key(df: DataFrame, weights_df: DataFrame, key: str) -> DataFrame:
    """Score each row with the models joined on ``key`` from a weights table of any size."""
    model_cols = [
        name
        for name in weights_df.columns
        if name in (key, "model_name", *MODEL_WEIGHTS)
    ]
    return _with_scores(lookup(df, weights_df.select(*model_cols), [key], "inner"))


def coefficients(
    spark: SparkSession, models: Sequence[WinModel], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per model and term, with the given features ranked by signed weight."""
    rows = []
    for model in models:
        terms = [term for term in zip(FEATURES, model.weights) if term[0] in features]
        ranks = descending_ranks([weight for _, weight in terms])
        rows += [(model.name, *term, rank) for term, rank in zip(terms, ranks)]
        rows.append((model.name, "intercept", model.intercept, None))
    schema = columns(
        "model_name string, term string, weight double, weight_rank bigint"
    )
    return create_small_dataframe(spark, rows, schema)


def descending_ranks(values: Sequence[float]) -> list[int]:
    """Return each value's 1-based rank in descending order, breaking ties by input order."""
    order = sorted(range(len(values)), key=lambda index: -values[index])
    return [order.index(index) + 1 for index in range(len(values))]


def _to_weight_rows(models: Sequence[WinModel]) -> list[tuple]:
    return [(model.name, model.intercept, *model.weights) for model in models]


def _with_scores(df: DataFrame) -> DataFrame:
    log_odds = col("margin")
    return df.withColumn("margin", margin()).withColumns(
        {"p": win_probability(log_odds), "predicted": predicted_label(log_odds)}
    )
