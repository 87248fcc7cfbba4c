"""Tall-and-skinny matrices, stored as DataFrames with a key and a ``vector`` array per row."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a 2D NumPy array."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def gram_matrix(df: DataFrame, n_cols: int) -> np.ndarray:
    """Compute the ``n_cols`` x ``n_cols`` Gram matrix of column dot products."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((n_cols, n_cols))
        for batch in batches:
            block = as_matrix(batch["vector"])
            partial_gram += block.T @ block
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    partial_sums = df.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(n_cols * n_cols)
    result[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return result.reshape(n_cols, n_cols)


def right_multiply(df: DataFrame, local_matrix: np.ndarray) -> DataFrame:
    """Right-multiply the distributed matrix by a small local matrix."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        product = as_matrix(vectors) @ local_matrix
        offsets = np.arange(0, product.size + 1, local_matrix.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, product.ravel())

    return df.withColumn("vector", multiply("vector"))
