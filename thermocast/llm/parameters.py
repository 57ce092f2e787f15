"""Save and load fitted model parameters on any file system that Spark can access."""

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from thermocast.sources.paths import escape_glob


def save_parameters(
    spark: SparkSession, parameters: Mapping[str, ArrayLike], path: str
) -> None:
    """Write a new Parquet table with one row per array or scalar: its ``name`` and its ``content`` in .npy format."""

    def serialize(value: ArrayLike) -> bytes:
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {"name": list(parameters), "content": list(map(serialize, parameters.values()))}
    )
    spark.createDataFrame(table).write.parquet(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, ArrayLike]:
    """Load the output of ``save_parameters`` losslessly. Nothing is unpickled, so a stored model cannot execute code."""
    arrays = {
        row.name: np.load(io.BytesIO(row.content))
        for row in spark.read.parquet(escape_glob(path)).collect()
    }
    return {
        name: array if array.ndim else array.item() for name, array in arrays.items()
    }
