"""EPS models: training, scoring, evaluation and storage."""

import sys
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle the training code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Model(Protocol):
    """Interface for models that predict EPS from a row's features and company."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unrounded ``prediction`` column, dropping rows with a null or NaN feature."""
