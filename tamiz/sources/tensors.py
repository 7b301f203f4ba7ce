"""Model weights stored as a table with one row per matrix: name, shape and values in row-major order."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import InvalidInput
from tamiz.sources.tables import SCHEMAS

TENSOR_SCHEMA = SCHEMAS["network_weights"]


def collect_tensors(
    df: DataFrame, shapes: Mapping[str, tuple[int, int]]
) -> dict[str, np.ndarray]:
    """Collect the matrices named in `shapes` to the driver.

    Raises `InvalidInput` if a matrix is missing, has the wrong shape or contains non-finite values.
    """
    max_size = max(n_rows * n_cols for n_rows, n_cols in shapes.values())
    selected_df = df.filter(F.col("tensor").isin(*shapes)).withColumn(
        "weights", F.slice("weights", 1, max_size + 1)
    )
    rows_by_name = {row.tensor: row for row in selected_df.collect()}
    tensors = {}
    for name, shape in shapes.items():
        if name not in rows_by_name:
            raise InvalidInput(f"the network lacks the tensor {name}")
        values = np.array(rows_by_name[name].weights, dtype=np.float32)
        if (
            rows_by_name[name].n_rows,
            rows_by_name[name].n_cols,
        ) != shape or values.size != shape[0] * shape[1]:
            raise InvalidInput(
                f"the tensor {name} should hold {shape[0]} x {shape[1]} values"
            )
        if not np.isfinite(values).all():
            raise InvalidInput(f"the tensor {name} holds values that are not finite")
        tensors[name] = values.reshape(shape)
    return tensors


def tensors_to_dataframe(
    spark: SparkSession, tensors: Mapping[str, np.ndarray]
) -> DataFrame:
    """Convert matrices to a DataFrame in the format that `collect_tensors` reads."""
    columns = {
        "tensor": list(tensors),
        "n_rows": [matrix.shape[0] for matrix in tensors.values()],
        "n_cols": [matrix.shape[1] for matrix in tensors.values()],
        "weights": [matrix.ravel() for matrix in tensors.values()],
    }
    return spark.createDataFrame(pa.table(columns), TENSOR_SCHEMA)
