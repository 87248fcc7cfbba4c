"""Compute the leading singular values of A, the user-item matrix of unit deviations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, expr

from tastekin.learning.dense import as_matrix, gram_matrix, right_multiply
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.locality import assign_communities, add_load_offsets
from tastekin.operators.partitioning import partition_count
from tastekin.settings import HOT_KEY_ROWS
from tastekin.sources.scratch import IterationScratchTable, shuffle_cleanup, materialize

# Singular values below this are not reported.
MIN_SINGULAR_VALUE = 0.001

# A sum of squares below this fraction of the largest one is treated as rounding error.
_NOISE_TOLERANCE = 1e-14
_OVERSAMPLING = 6
_MIN_STEPS, _MAX_STEPS = 3, 40
_ENTRIES_PER_BAND = 2**19


def _multiply_band_gram(columns: pa.Table, block: pa.Table) -> pa.Table:
    """Multiply ``block`` by B^T B, where row band B of A is given by its non-empty ``columns``."""
    columns, block = columns.sort_by("item_id").combine_chunks(), block.sort_by(
        "item_id"
    )
    item_idx = pc.list_parent_indices(columns["users"]).to_numpy()
    user_idx, _ = pd.factorize(pc.list_flatten(columns["users"]).to_numpy())
    weights = pc.list_flatten(columns["weights"]).to_numpy()
    product = {
        f"x{j}": np.bincount(
            item_idx,
            weights * np.bincount(user_idx, weights * column[item_idx])[user_idx],
        )
        for j, column in enumerate(as_matrix(block["vector"]).T)
    }
    return pa.table({"item_id": block["item_id"], **product})


class _ItemCovariance:
    """Multiplies a block of item vectors by A^T A.

    A is partitioned once into row bands of users who rate the same movies. Each band receives and
    returns one vector per movie rather than one per rating. Hot users are excluded from the bands
    and handled with joins and aggregations.
    """

    def __init__(self, vectors: DataFrame, width: int):
        spark = vectors.sparkSession
        entries = vectors.where("unit_deviation != 0")
        self._names = [f"x{j}" for j in range(width)]
        edges = entries.selectExpr("user_id AS subject", "item_id AS link")
        self._items = materialize(
            edges.groupBy("link").count().toDF("link", "length"), "items"
        )
        self.n_items, n_entries = self._items.agg(count("*"), F.sum("length")).first()
        if not self.n_items:
            return
        user_counts = materialize(
            edges.groupBy("subject").count().toDF("subject", "load"), "users"
        )
        is_hot = col("load") > HOT_KEY_ROWS.of(spark)
        users = assign_communities(edges, self._items).select("subject", "community")
        band_size = (
            n_entries // partition_count(spark, n_entries, _ENTRIES_PER_BAND) + 1
        )
        bands = add_load_offsets(
            users.join(user_counts.where(~is_hot), "subject")
        ).selectExpr("subject AS user_id", f"load_before div {band_size} AS band")
        columns = (
            skew_safe_join(entries, bands, "user_id")
            .repartition("band", "item_id")
            .groupBy("band", "item_id")
            .agg(collect_list("user_id"), collect_list("unit_deviation"))
        )
        self._columns = materialize(
            columns.toDF("band", "item_id", "users", "weights"), "bands"
        )
        hot_users = user_counts.where(is_hot).selectExpr("subject AS user_id")
        self._n_hot = hot_users.count()
        if self._n_hot:
            hot_entries = skew_safe_join(
                entries, hot_users, "user_id", "left_semi", self._n_hot
            )
            self._of_hot = materialize(
                hot_entries.select("user_id", "item_id", "unit_deviation"), "hot"
            )

    def random_block(self) -> DataFrame:
        """Return a hash-based pseudo-random block whose columns have approximately unit norm."""
        scale = (3 / self.n_items) ** 0.5 / 2**63
        random_exprs = ", ".join(
            f"xxhash64(link, {j}) * {scale}D" for j in range(len(self._names))
        )
        return self._items.selectExpr(
            "link AS item_id", f"array({random_exprs}) AS vector"
        )

    def apply(self, block: DataFrame) -> DataFrame:
        band_vectors = skew_safe_join(
            self._columns.selectExpr("band AS wanted_by", "item_id"), block, "item_id"
        )
        schema = ", ".join(
            ["item_id bigint", *(f"{name} double" for name in self._names)]
        )
        bands = self._columns.toDF(*self._columns.columns).groupBy("band")
        partial_products = bands.cogroup(
            band_vectors.groupBy("wanted_by")
        ).applyInArrow(_multiply_band_gram, schema)
        if self._n_hot:
            partial_products = partial_products.union(self._through_hot_users(block))
        sums = array(*map(F.sum, self._names))
        return partial_products.groupBy("item_id").agg(sums.alias("vector"))

    def _through_hot_users(self, block: DataFrame) -> DataFrame:
        sums = (
            f"sum(unit_deviation * vector[{j}]) AS {name}"
            for j, name in enumerate(self._names)
        )
        user_products = (
            skew_safe_join(self._of_hot, block, "item_id")
            .groupBy("user_id")
            .agg(*map(expr, sums))
        )
        joined = skew_safe_join(
            self._of_hot, user_products, "user_id", table_rows=self._n_hot
        )
        return joined.selectExpr(
            "item_id", *(f"unit_deviation * {name}" for name in self._names)
        )


class _KrylovProjection:
    """Projection of A^T A onto the current Krylov basis. Its matrices are a few blocks wide."""

    def __init__(self, width: int):
        self._width = width
        self._projected = np.zeros((0, 0))

    def take_in(self, gram: np.ndarray) -> None:
        """Extend the projection by one block and update the Ritz values.

        ``gram`` is the Gram matrix of the basis concatenated with A^T A times its latest block.
        """
        basis_size = len(gram) - self._width
        cross_gram = gram[:basis_size, basis_size:]
        product_gram = gram[basis_size:, basis_size:]
        self._projected = np.pad(self._projected, (0, self._width))
        self._projected[:, -self._width :], self._projected[-self._width :] = (
            cross_gram,
            cross_gram.T,
        )
        # Whiten the basis: rounding leaves it not quite orthonormal, and some columns may be zero.
        eigenvalues, eigenvectors = np.linalg.eigh(gram[:basis_size, :basis_size])
        is_significant = eigenvalues > np.sqrt(_NOISE_TOLERANCE)
        whitening = eigenvectors[:, is_significant] / np.sqrt(
            eigenvalues[is_significant]
        )
        ritz_values, coefficients = np.linalg.eigh(
            whitening.T @ self._projected @ whitening
        )
        self.values, self._mixtures = (
            ritz_values[::-1],
            whitening @ coefficients[:, ::-1],
        )
        self._inside = whitening @ whitening.T @ cross_gram
        self._outside = product_gram - cross_gram.T @ self._inside
        self._noise = _NOISE_TOLERANCE * (product_gram.trace() + self.values[0] ** 2)

    def is_within(self, tolerance: float, n: int) -> bool:
        """Return whether the top ``n`` Ritz values have relative residuals within ``tolerance``."""
        latest_coefficients = self._mixtures[-self._width :, :n]
        squared_residuals = np.einsum(
            "ij,ik,kj->j", latest_coefficients, self._outside, latest_coefficients
        )
        max_residuals = tolerance * np.maximum(self.values[:n], MIN_SINGULAR_VALUE**2)
        return (squared_residuals <= max_residuals**2 + self._noise).all()

    def extension(self) -> np.ndarray:
        """Return the matrix that maps [basis, product] to [basis, next orthonormal block]."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._outside)
        whitening = eigenvectors / np.sqrt(np.maximum(eigenvalues, self._noise))
        block = np.vstack([-self._inside @ whitening, whitening])
        return np.hstack([np.eye(len(block), len(self._inside)), block])


def leading_singular_values(
    vectors: DataFrame, n: int = 10, tolerance: float = 0.02
) -> list[float]:
    """Compute the ``n`` largest singular values to a relative ``tolerance`` using block Lanczos.

    They are the square roots of the eigenvalues of A^T A. The Krylov basis stays distributed, with
    one row per movie. Only its Gram matrix is collected to the driver, regardless of data size.
    """
    width = n + _OVERSAMPLING
    covariance = _ItemCovariance(vectors, width)
    projection = _KrylovProjection(width)
    if not covariance.n_items:
        return []
    basis = covariance.random_block()
    basis_table = IterationScratchTable("basis")
    block_table = IterationScratchTable("block")
    latest_block = basis
    for step in range(1, _MAX_STEPS + 1):
        with shuffle_cleanup(vectors.sparkSession):
            product = covariance.apply(block_table.replace(latest_block))
            augmented = basis.join(product.toDF("item_id", "image"), "item_id")
            augmented = basis_table.replace(
                augmented.selectExpr("item_id", "concat(vector, image) AS vector")
            )
        projection.take_in(gram_matrix(augmented, (step + 1) * width))
        if step >= _MIN_STEPS and projection.is_within(2 * tolerance, n):
            eigenvalues = projection.values[:n]
            return np.sqrt(eigenvalues[eigenvalues >= MIN_SINGULAR_VALUE**2]).tolist()
        extension = projection.extension()
        basis = right_multiply(augmented, extension)
        latest_block = right_multiply(augmented, extension[:, -width:])
    raise RuntimeError(f"the singular values did not settle within {_MAX_STEPS} steps")
