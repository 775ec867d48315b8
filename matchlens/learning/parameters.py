"""Save and load small numeric model parameters as a single Parquet row that any tool can read."""

import logging

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

log = logging.getLogger(__name__)


def save_parameters(spark: SparkSession, path: str, **parameters: ArrayLike) -> None:
    """Write the parameters to a new directory. An existing model is never overwritten."""
    columns = (
        lit(np.asarray(value).tolist()).alias(name)
        for name, value in parameters.items()
    )
    spark.range(1, numPartitions=1).select(*columns).write.parquet(path)
    log.info("saved %s to %s", ", ".join(parameters), path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the parameters written by ``save_parameters``."""
    return {
        name: np.array(value)
        for name, value in spark.read.parquet(path).first().asDict().items()
    }
