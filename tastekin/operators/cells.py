"""A cell index for maximum inner product search over low-dimensional vectors.

A k-d tree fitted to a sample partitions n vectors into about sqrt(n) cells of similar vectors. A
cell's bounding box and maximum norm give an upper bound on its members' scores. A search visits cells
in descending order of bound and stops at the first that cannot improve its results. The bounds are
computed from all vectors, so the sample affects only how much data is read, never the results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tastekin.functions.hashing import uniform
from tastekin.learning.dense import as_matrix
from tastekin.operators.strips import round_scores
from tastekin.sources.scratch import materialize

# An unfinished search multiplies its cell limit by this factor for the next round.
WIDENING_FACTOR = 4

_MAX_CELLS = 2**13
_MIN_CELL_SIZE = 16
_SAMPLES_PER_CELL = 32
_EQUALITY_TOLERANCE = 1e-12


def _build_split_coordinates(
    ids: pa.Array, biases: pa.Array, vectors: pa.Array
) -> np.ndarray:
    """Build the coordinates the tree splits on. The id is last and only separates equal vectors.

    Components are scaled down because a split on norm or bias tightens a bound by itself, while a
    split on one component helps only in combination with all the others.
    """
    matrix = as_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1)
    return np.column_stack([matrix / matrix.shape[1], norms, biases, ids])


def _build_kd_tree(points: np.ndarray, leaf_size: float) -> np.ndarray:
    """Build a k-d tree as rows of axis, split threshold and left child index (0 for a leaf)."""
    nodes, groups = [], [points]
    for group in groups:
        if len(group) > leaf_size:
            spreads = np.ptp(group[:, :-1], axis=0)
            axis = spreads.argmax() if spreads.max() > _EQUALITY_TOLERANCE else -1
            values = np.sort(group[:, axis])
            split_indexes = np.flatnonzero(np.diff(values)) + 1
            if len(split_indexes):
                threshold = values[
                    split_indexes[np.abs(split_indexes - len(group) / 2).argmin()]
                ]
                nodes.append((axis, threshold, len(groups)))
                groups += [
                    group[group[:, axis] < threshold],
                    group[group[:, axis] >= threshold],
                ]
                continue
        nodes.append((0, 0.0, 0))
    return np.array(nodes)


def _assign_leaves(tree: np.ndarray, points: np.ndarray) -> np.ndarray:
    axes = tree[:, 0].astype(int)
    thresholds = tree[:, 1]
    children = tree[:, 2].astype(np.int32)
    assignments = np.zeros(len(points), np.int32)
    while len(active := np.flatnonzero(children[assignments])):
        nodes = assignments[active]
        assignments[active] = children[nodes] + (
            points[active, axes[nodes]] >= thresholds[nodes]
        )
    return assignments


class CellIndex:
    """A cell index over one or more ``id, bias, vector`` rows, scored as bias plus dot product.

    ``members`` holds the rows with their ``cell``, and ``size`` is the typical cell size.
    ``granularity`` multiplies the number of cells, for searches where scoring a member is costly.
    Only the sample and one summary per cell are collected to the driver; both are bounded in size.
    """

    def __init__(self, df: DataFrame, granularity: int = 1):
        df = df.select("id", "bias", "vector")
        n_rows = df.count()
        self.size = max(
            math.isqrt(n_rows) // granularity, n_rows // _MAX_CELLS, _MIN_CELL_SIZE
        )
        sample_rate = min(_SAMPLES_PER_CELL / self.size, 1)
        sample = df.filter(uniform("cells", "id") < sample_rate).toArrow()
        tree = _build_kd_tree(
            _build_split_coordinates(*sample.columns), 1.5 * sample_rate * self.size
        )

        def assign_cells(
            ids: pa.Array, biases: pa.Array, vectors: pa.Array
        ) -> pa.Array:
            return pa.array(
                _assign_leaves(tree, _build_split_coordinates(ids, biases, vectors))
            )

        with_cell = df.withColumn("cell", arrow_udf(assign_cells, "int")(*df.columns))
        self.members = materialize(with_cell, "cells")
        axes = range(len(sample["vector"][0]))
        summaries = self.members.groupBy("cell").agg(
            expr("min(id) AS first_id"),
            expr("max(bias) AS bias"),
            expr(
                "max(sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))) AS length"
            ),
            expr(f"array({', '.join(f'min(vector[{axis}])' for axis in axes)}) AS low"),
            expr(
                f"array({', '.join(f'max(vector[{axis}])' for axis in axes)}) AS high"
            ),
        )
        self._summaries = summaries.toArrow().sort_by("first_id")

    def promising(self, limit: int) -> Column:
        """Return up to ``limit`` candidate cells, best first, for each ``vector, bar, last`` row.

        A cell qualifies if a member could score above the threshold ``bar``, or tie it with an id
        below ``last``. The order is independent of the threshold, so raising it only shortens the list.
        """
        cells, min_ids, biases, norms = (
            c.to_numpy() for c in self._summaries.columns[:4]
        )
        low = as_matrix(self._summaries["low"])
        high = as_matrix(self._summaries["high"])

        def select_cells(
            vector: np.ndarray, threshold: float, last_id: int
        ) -> np.ndarray:
            box_bounds = high @ np.maximum(vector, 0) + low @ np.minimum(vector, 0)
            bounds = biases + np.minimum(box_bounds, norms * np.linalg.norm(vector))
            bounds = round_scores(bounds + _EQUALITY_TOLERANCE)
            eligible = np.flatnonzero(
                (bounds > threshold) | ((bounds == threshold) & (min_ids < last_id))
            )
            if len(eligible) > limit:
                eligible = eligible[
                    bounds[eligible] >= np.partition(bounds[eligible], -limit)[-limit]
                ]
            return cells[eligible[np.argsort(-bounds[eligible], kind="stable")[:limit]]]

        def select_cells_batch(
            vectors: pa.Array, thresholds: pa.Array, last_ids: pa.Array
        ) -> pa.Array:
            cell_lists = map(
                select_cells,
                as_matrix(vectors),
                thresholds.to_numpy(),
                last_ids.to_numpy(),
            )
            return pa.array(list(cell_lists), pa.list_(pa.int32()))

        return arrow_udf(select_cells_batch, "array<int>")("vector", "bar", "last")
