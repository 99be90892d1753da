"""Win model training: holdout split, cross-validation and regularization grid search."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, struct, when

from seedline.domain import DEFAULT_SEED, FEATURES, LEARNED_MODEL
from seedline.functions.draws import uniform
from seedline.operators.evaluation import accuracy, classification_report
from seedline.operators.fitting import FitSpec, fit_models
from seedline.operators.ranking import find_order_statistics
from seedline.operators.scoring import WinModel, score, score_by_part
from seedline.sources.inputs import create_small_dataframe
from seedline.sources.scratch import cached, materialize
from seedline.sources.tables import columns

# Training defaults: the fraction of examples to train on, the number of folds, and ten log-spaced
# values of C from 0.0001 to 10000.
TRAIN_FRACTION = 0.75
N_FOLDS = 3
C_GRID = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))


@dataclass(frozen=True)
class CandidateModel:
    """The per-fold accuracies for one value of C, and the model fitted on all folds."""

    c: float
    accuracies: tuple[float, ...]
    fold_sizes: tuple[int, ...]
    model: WinModel

    @property
    def mean_accuracy(self) -> float:
        """The unweighted mean accuracy across folds."""
        return fmean(self.accuracies)


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run. ``models`` holds one model, or none if data is insufficient."""

    models: list[WinModel]
    chosen_c: float | None
    n_train: int
    n_examples: int
    n_set_aside: int
    holdout_report: DataFrame


class LabelStats(NamedTuple):
    """The loss and win counts of a set of examples, and their minimum and maximum ``side_id``."""

    label_counts: Sequence[int]
    id_bounds: tuple[int, int]


def label_stats_aggregates(condition: Column) -> list[Column]:
    """Build the :class:`LabelStats` aggregate expressions for rows matching ``condition``."""
    ids = when(condition, col("side_id"))
    counts = (count_if(condition & (col("label") == label)) for label in (0, 1))
    return [array(*counts), struct(F.min(ids), F.max(ids))]


def compute_label_stats(examples: DataFrame) -> LabelStats:
    """Compute label counts and ID bounds for all examples in a single pass."""
    return LabelStats(*examples.agg(*label_stats_aggregates(lit(True))).first())


def is_train(seed: int, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Flag training examples. Adding games never moves an existing example into the holdout."""
    return uniform("holdout", seed, "side_id") <= train_fraction


def with_folds(
    examples: DataFrame, stats: LabelStats, n_folds: int = N_FOLDS
) -> DataFrame:
    """Add a stratified ``fold`` by splitting each label's examples evenly in ``side_id`` order.

    Each example is compared with a small set of fold boundary IDs, which avoids sorting or
    shuffling the examples.
    """
    boundary_ranks = [
        (label, fold * (count // n_folds) + min(fold, count % n_folds))
        for label, count in enumerate(stats.label_counts)
        for fold in range(1, n_folds)
        if count
    ]
    boundary_ids = find_order_statistics(
        examples, "label", "side_id", boundary_ranks, stats.id_bounds
    )
    past_boundary_flags = (
        ((col("label") == label) & (col("side_id") > boundary_id)).cast("bigint")
        for (label, _), boundary_id in zip(boundary_ranks, boundary_ids)
    )
    return examples.withColumn("fold", sum(past_boundary_flags, lit(0).cast("bigint")))


def cross_validate(
    examples: DataFrame,
    stats: LabelStats,
    c_grid: Sequence[float] = C_GRID,
    n_folds: int = N_FOLDS,
) -> list[CandidateModel]:
    """Cross-validate each C on cached examples. Return ``[]`` unless every fold has both labels."""
    if min(stats.label_counts) < n_folds:
        return []
    folds_df = with_folds(examples, stats, n_folds)
    folds = range(n_folds)
    trials = [(c, fold) for c in c_grid for fold in folds]
    specs = [
        FitSpec(repr(c), c, parts=[f for f in folds if f != fold]) for c, fold in trials
    ]
    models = fit_models(
        folds_df, specs + [FitSpec(LEARNED_MODEL, c) for c in c_grid], part="fold"
    )
    cv_models = models[: len(specs)]
    full_models = models[len(specs) :]

    models_by_fold = [cv_models[fold::n_folds] for fold in folds]
    grouped = score_by_part(folds_df, models_by_fold, "fold").groupBy(
        "model_name", "fold"
    )
    metrics = {
        (c, fold): values
        for c, fold, *values in grouped.agg(accuracy(), F.count("*")).collect()
    }
    return [
        CandidateModel(c, *zip(*(metrics[repr(c), fold] for fold in folds)), model)
        for c, model in zip(c_grid, full_models)
    ]


def select_best_candidate(
    candidates: Sequence[CandidateModel],
) -> CandidateModel | None:
    """Return the most accurate candidate, breaking ties by smallest C (the simplest model)."""
    return max(
        candidates,
        key=lambda candidate: (candidate.mean_accuracy, -candidate.c),
        default=None,
    )


def build_grid_search_report(
    spark: SparkSession, candidates: Sequence[CandidateModel]
) -> DataFrame:
    """Build a report with one row per value of C and fold."""
    best = select_best_candidate(candidates)
    rows = [
        (
            c_no,
            fold,
            candidate.c,
            n_test,
            fold_accuracy,
            candidate.mean_accuracy,
            candidate is best,
        )
        for c_no, candidate in enumerate(candidates)
        for fold, (n_test, fold_accuracy) in enumerate(
            zip(candidate.fold_sizes, candidate.accuracies)
        )
    ]
    schema = columns(
        "c_no bigint, fold bigint, c double, n_test bigint, accuracy double, "
        "mean_accuracy double, chosen boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def train_win_model(
    labelled_games: DataFrame, seed: int = DEFAULT_SEED
) -> TrainingResult:
    """Tune C and fit on 75% of the complete games, then evaluate on the holdout set.

    Games with a missing feature or label are counted and excluded.
    """
    is_complete = col("complete")
    in_train_set = col("is_train")
    games = labelled_games.select(
        "side_id", "label", *FEATURES, is_complete, is_train(seed).alias("is_train")
    )
    with cached(games):
        filters = (is_complete & in_train_set, is_complete, ~is_complete)
        *sizes, counts, bounds = games.agg(
            *map(count_if, filters), *label_stats_aggregates(filters[0])
        ).first()
        best = select_best_candidate(
            cross_validate(games.filter(filters[0]), LabelStats(counts, bounds))
        )
        models = [best.model] if best else []
        report = classification_report(
            score(games.filter(is_complete & ~in_train_set), models)
        )
        return TrainingResult(
            models, best and best.c, *sizes, materialize(report.drop("model_name"))
        )
