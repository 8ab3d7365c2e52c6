"""Helpers for broadcasting models and vocabularies to the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serialises an object with its class definition and unpickles to the original object."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a fixed-size object with its code, so that executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
