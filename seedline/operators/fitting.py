"""Fit multiple logistic regression win models using shared passes over the training data.

Every model minimises ``C * summed log loss + |weights|^2 / 2`` with an unregularised intercept, on
unscaled features. MLlib gives the same weights with ``regParam = 1 / (C * n)`` and no
standardisation, but fits one model at a time and needs dozens of passes for each. With only twelve
weights the exact Hessian is cheap, so Newton's method converges in about four passes, which are
shared across all folds and regularisation strengths.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from seedline.domain import FEATURES
from seedline.operators import newton
from seedline.operators.joins import lookup
from seedline.operators.scoring import WinModel
from seedline.sources.scratch import materialize, save_step
from seedline.sources.tables import MODEL_WEIGHTS

# About 5 MB of training examples.
ROWS_PER_SLICE = 50_000
# Batches with fewer wins or losses than this are too noisy to use for the warm start.
_MIN_WARM_START_ROWS = 200

_N_WEIGHTS = len(MODEL_WEIGHTS)
_N_SUMS = 1 + _N_WEIGHTS + _N_WEIGHTS * (_N_WEIGHTS + 1) // 2
_VECTOR = pa.list_(pa.float64())
_ARROW_SOLVER_STATE = pa.struct(
    zip(
        newton.SolverState._fields,
        (_VECTOR, _VECTOR, pa.float64(), pa.bool_(), pa.bool_()),
    )
)
_SOLVER_STATE_SCHEMA = from_arrow_type(_ARROW_SOLVER_STATE).simpleString()


@dataclass(frozen=True)
class FitSpec:
    """Settings for one model. ``parts`` weights each example by how often its part is listed."""

    name: str
    c: float = 1.0
    features: Sequence[str] = FEATURES
    parts: Sequence[int] | None = None


def label_counts(examples: DataFrame) -> tuple[int, int]:
    """Return the loss and win counts. Both must be non-zero to fit a model."""
    return tuple(examples.agg(*(count_if(col("label") == y) for y in (0, 1))).first())


def fit_models(
    examples: DataFrame, specs: Sequence[FitSpec], part: str | None = None
) -> list[WinModel]:
    """Fit all models together on examples with no missing values. The caller should cache them.

    ``part`` names the column, such as a fold or the season, that ``FitSpec.parts`` selects by.
    """
    if not specs:
        return []
    train_df = examples.select(
        "label", *FEATURES, (col(part) if part else lit(0)).alias("part")
    )
    feature_masks = [
        [True, *(name in spec.features for name in FEATURES)] for spec in specs
    ]
    initial_weights = _estimate_initial_weights(train_df)
    guesses = [(initial_weights * mask).tolist() for mask in feature_masks]
    states = [newton.SolverState(guess, guess, from_guess=True) for guess in guesses]
    for _ in range(newton.MAX_ITERATIONS):
        unconverged = [index for index, state in enumerate(states) if not state.done]
        if not unconverged:
            return [
                WinModel(spec.name, state.weights[0], tuple(state.weights[1:]))
                for spec, state in zip(specs, states)
            ]
        weights = np.array([states[index].weights for index in unconverged])
        totals = _aggregate_loss_sums(
            train_df, weights, [specs[index].parts for index in unconverged]
        )
        for index, sums in zip(unconverged, totals):
            states[index] = newton.step(
                states[index], sums, specs[index].c, feature_masks[index]
            )
    raise RuntimeError(f"no convergence within {newton.MAX_ITERATIONS} iterations")


def fit_per_group(
    examples: DataFrame,
    groups: DataFrame,
    c: float = 1.0,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Fit one model per row of ``groups``, which holds a group key and its ``n_examples``.

    Adds each group's weights and minimised ``objective``. Group count and size are unbounded, so
    models stay in a DataFrame and groups are salted into task-sized slices. A single-slice group
    is fitted within its task. A larger group is warm-started from the mean of its slices' weights,
    which is near the optimum, and refined with Newton steps on sums over all its slices.
    """
    key = groups.columns[0]
    n_slices = ceil(col("n_examples") / rows_per_slice)

    def fit_slice(table: pa.Table) -> pa.Table:
        matrix = newton.build_design_matrix(table, FEATURES)
        state = newton.solve(matrix, c)
        is_final = state.done and table["n_examples"][0].as_py() == table.num_rows
        return pa.table(
            {
                key: table[key][:1],
                "search": pa.array([state], _ARROW_SOLVER_STATE),
                "matrix": pa.array(
                    [None if is_final else matrix.tobytes()], pa.binary()
                ),
            }
        )

    slices = materialize(
        lookup(examples, groups, [key], "inner")
        .withColumn("slice_no", pmod(xxhash64("side_id"), n_slices))
        .select(key, "slice_no", "n_examples", "label", *FEATURES)
        .groupBy(key, "slice_no")
        .applyInArrow(
            fit_slice,
            f"{key} {groups.dtypes[0][1]}, search {_SOLVER_STATE_SCHEMA}, matrix binary",
        )
    )
    fitted = slices.where(col("matrix").isNull()).select(key, "search")
    for converged in _fit_multi_slice_groups(
        slices.where(col("matrix").isNotNull()), key, c
    ):
        fitted = fitted.unionByName(converged)
    return groups.join(fitted, key).select(
        *groups.columns,
        (col("search.objective") * c).alias("objective"),
        *(
            col("search.weights")[index].alias(name)
            for index, name in enumerate(MODEL_WEIGHTS)
        ),
    )


def _estimate_initial_weights(df: DataFrame) -> np.ndarray:
    """Average per-batch fits, weighted by row count. This warm start halves the passes needed."""

    def compute_weighted_fit(batch: pa.RecordBatch) -> np.ndarray:
        if np.bincount(batch["label"], minlength=2).min() < _MIN_WARM_START_ROWS:
            return np.zeros(1 + _N_WEIGHTS)
        weights = newton.solve(
            newton.build_design_matrix(batch, FEATURES), c=1.0
        ).weights
        return batch.num_rows * np.array([1.0, *weights])

    n_rows, *weighted_sum = _sum_over_batches(df, compute_weighted_fit, 1 + _N_WEIGHTS)
    return np.array(weighted_sum) / max(n_rows, 1)


def _aggregate_loss_sums(
    df: DataFrame, weights: np.ndarray, parts_by_model: Sequence[Sequence[int] | None]
) -> np.ndarray:
    """Sum each model's loss, gradient and Hessian over the parts that it is trained on."""

    def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
        batch_parts, codes = np.unique(batch["part"].to_numpy(), return_inverse=True)
        part_counts = np.array(
            [
                [1 if parts is None else parts.count(p) for p in batch_parts]
                for parts in parts_by_model
            ]
        )
        return newton.compute_loss_sums(
            newton.build_design_matrix(batch, FEATURES), weights, part_counts[:, codes]
        ).ravel()

    return _sum_over_batches(df, compute_batch_sums, len(weights) * _N_SUMS).reshape(
        -1, _N_SUMS
    )


def _sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``batch_fn`` over all Arrow batches in one pass, collecting only the final vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(size))
        yield pa.record_batch({"slot": np.arange(size), "value": total})

    partial_sums = df.mapInArrow(sum_partition, "slot bigint, value double")
    totals = dict(partial_sums.groupBy("slot").sum("value").collect())
    return np.array([totals.get(index, 0.0) for index in range(size)])


def _fit_multi_slice_groups(
    slices: DataFrame, key: str, c: float
) -> Iterator[DataFrame]:
    """Run Newton steps on multi-slice groups, yielding the groups that converge at each step."""

    @arrow_udf("array<double>")
    def compute_slice_sums(matrices: pa.Array, weights: pa.Array) -> pa.Array:
        decoded = (
            np.frombuffer(m.as_buffer()).reshape(_N_WEIGHTS, -1) for m in matrices
        )
        slice_weights = np.array(weights.to_pylist())[:, None, :]
        return pa.array(
            [newton.compute_loss_sums(m, w)[0] for m, w in zip(decoded, slice_weights)]
        )

    @arrow_udf(_SOLVER_STATE_SCHEMA)
    def apply_newton_step(states: pa.Array, totals: pa.Array) -> pa.Array:
        pairs = zip(states.to_pylist(), np.array(totals.to_pylist()))
        return pa.array(
            [newton.step(newton.SolverState(**s), t, c) for s, t in pairs],
            _ARROW_SOLVER_STATE,
        )

    if slices.isEmpty():
        return
    mean_weights = array(
        *(avg(col("search.weights")[index]) for index in range(_N_WEIGHTS))
    )
    initial_state = struct(
        mean_weights, mean_weights, lit(float("inf")), lit(False), lit(True)
    ).cast(_SOLVER_STATE_SCHEMA)
    states = save_step(slices.groupBy(key).agg(initial_state.alias("search")))
    for _ in range(newton.MAX_ITERATIONS):
        totals = (
            lookup(slices.drop("search"), states, [key], "inner")
            .select(key, posexplode(compute_slice_sums("matrix", "search.weights")))
            .groupBy(key, "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy(key)
            .agg(
                sort_array(collect_list(struct("pos", "total")))["total"].alias(
                    "totals"
                )
            )
        )
        updated_states = save_step(
            states.join(totals, key).select(
                key, apply_newton_step("search", "totals").alias("search")
            )
        )
        yield updated_states.where("search.done")
        states = updated_states.where(~col("search.done"))
        if states.isEmpty():
            return
    raise RuntimeError(f"no convergence within {newton.MAX_ITERATIONS} iterations")
