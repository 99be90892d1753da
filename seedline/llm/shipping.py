"""Broadcast a trained model to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model along with its class definition. Model size is bounded during training."""
    return spark.sparkContext.broadcast(PickleByValue(model))


class PickleByValue:
    """Wrapper that unpickles as the model. Plain pickle would store its class only by reference."""

    def __init__(self, model: object):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
