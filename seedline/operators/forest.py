"""A non-linear challenger model: a random forest trained on the win model's features."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from seedline.domain import DEFAULT_SEED, FEATURES
from seedline.sources.scratch import materialize, new_scratch_folder

# Every task holds the whole forest, so its worst-case size is validated before training.
MAX_NODES = 1 << 21
_EXAMPLES_PER_TASK = 20_000
_MAX_TASKS = 20_000
# Each task shuffles histograms for every node of every tree, regardless of its row count. Once
# this task count is reached, increase the task size before adding more tasks.
_LARGE_TASK_COUNT = 48
_EXAMPLES_PER_LARGE_TASK = 500_000


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters. Large leaves matter most, as each leaf predicts its own win rate."""

    n_trees: int = 40
    max_depth: int = 8
    min_leaf_size: int = 25
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.n_trees * 2 ** (self.max_depth + 1) > MAX_NODES:
            raise ValueError(
                f"these trees could have more than {MAX_NODES} nodes together"
            )


def fit_forest(
    examples: DataFrame, n_examples: int, params: ForestParams
) -> RandomForestClassificationModel:
    """Fit a random forest. The examples must include both labels and be unique by ``side_id``.

    MLlib's bootstrap sampling depends on row order within each partition. Repartitioning and
    sorting by id makes training deterministic across clusters and task retries.
    """
    partitioned = examples.repartition(
        get_task_count(n_examples), "side_id"
    ).sortWithinPartitions("side_id")
    classifier = RandomForestClassifier(
        numTrees=params.n_trees,
        maxDepth=params.max_depth,
        minInstancesPerNode=params.min_leaf_size,
        seed=params.seed,
    )
    forest = classifier.fit(
        materialize(_with_feature_vector(partitioned).select("label", "features"))
    )
    # A freshly fitted model references its session, which is not serialisable once it has
    # observed metrics. Saving and reloading the model drops that reference.
    model_path = new_scratch_folder(examples.sparkSession)
    forest.save(model_path)
    return RandomForestClassificationModel.load(model_path)


def get_task_count(n_examples: int) -> int:
    """Return the number of training tasks, based on the example count and not on the cluster."""
    base_count = min(math.ceil(n_examples / _EXAMPLES_PER_TASK), _LARGE_TASK_COUNT)
    return min(
        max(base_count, math.ceil(n_examples / _EXAMPLES_PER_LARGE_TASK)), _MAX_TASKS
    )


def with_forest_probability(
    games: DataFrame, forest: RandomForestClassificationModel, output_col: str
) -> DataFrame:
    """Add the team's predicted win probability. The games must have no missing features."""
    scored = forest.transform(_with_feature_vector(games))
    return scored.select(
        *games.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def _with_feature_vector(games: DataFrame) -> DataFrame:
    return games.withColumn(
        "features", array_to_vector(array(*FEATURES).cast("array<double>"))
    )
