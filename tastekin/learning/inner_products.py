"""Exact maximum inner product search for each user's top movies, scored as bias + dot product.

Movies are partitioned into :mod:`~tastekin.operators.cells`. For each user, the search probes the
cells with the highest score bounds and stops once no remaining cell can improve the top-N list.
Each task multiplies one block of user vectors by one cell's movie vectors.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, expr

from tastekin.functions.hashing import hash_bucket
from tastekin.learning.dense import as_matrix
from tastekin.operators.cells import WIDENING_FACTOR, CellIndex
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.partitioning import spread
from tastekin.operators.shortlists import top_items_selector
from tastekin.operators.strips import round_scores
from tastekin.sources.scratch import IterationScratchTable, materialize
from tastekin.sources.tables import create_empty_df

_PRODUCTS_PER_BLOCK = 2**23
_PREDICTION_SCHEMA = "user_id bigint, item_id bigint, prediction double"


def _top_items_in_cell(users: pa.Table, cell: pa.Table, n: int) -> pa.Table:
    """Return each user's top ``n`` unrated movies in the cell that score at least ``bar``."""
    cell = cell.sort_by("id")
    scores = (
        as_matrix(users["vector"]) @ as_matrix(cell["vector"]).T
        + cell["bias"].to_numpy()
    )
    rated_idx = np.searchsorted(
        cell["id"].to_numpy(), pc.list_flatten(users["rated"]).to_numpy()
    )
    scores[pc.list_parent_indices(users["rated"]).to_numpy(), rated_idx] = -np.inf
    user_idx = np.arange(len(users))
    thresholds = users["bar"].to_numpy()
    results = []
    for _ in range(n):
        item_idx = scores.argmax(axis=1)
        top_scores, scores[user_idx, item_idx] = (
            round_scores(scores[user_idx, item_idx]),
            -np.inf,
        )
        valid_idx = np.flatnonzero((top_scores >= thresholds) & np.isfinite(top_scores))
        columns = (
            users["user_id"].take(valid_idx),
            cell["id"].take(item_idx[valid_idx]),
            top_scores[valid_idx],
        )
        results.append(pa.table(columns, ["user_id", "item_id", "prediction"]))
    return pa.concat_tables(results)


def _visit(visits: DataFrame, cells: CellIndex, rated: DataFrame, n: int) -> DataFrame:
    """Score the ``user_id, vector, bar, cell`` probes, replicating hot cells across tasks."""
    n_blocks = expr(
        f"int(ceil(count(*) * {cells.size / _PRODUCTS_PER_BLOCK}D)) AS n_blocks"
    )
    block_counts = visits.groupBy("cell").agg(n_blocks)
    # Safe to broadcast: there is one row per cell, and the number of cells is bounded.
    users = visits.join(broadcast(block_counts), "cell").join(
        rated, ["user_id", "cell"], "left"
    )
    users = users.withColumn("block", hash_bucket("user_id", col("n_blocks")))
    movies = cells.members.join(broadcast(block_counts), "cell").selectExpr(
        "id",
        "bias",
        "vector",
        "cell AS home",
        "explode(sequence(0, n_blocks - 1)) AS copy",
    )
    cogrouped = users.groupBy("cell", "block").cogroup(movies.groupBy("home", "copy"))
    return cogrouped.applyInArrow(
        lambda block, cell: _top_items_in_cell(block, cell, n), _PREDICTION_SCHEMA
    )


def top_items_by_inner_product(
    users: DataFrame, items: DataFrame, rated: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` items, excluding ``rated`` pairs.

    ``users`` has ``user_id, vector`` and ``items`` has ``item_id, bias, vector``. The result has
    columns ``user_id, item_id, prediction, rank``.
    """
    selector = top_items_selector(n)
    top_items = selector.select(create_empty_df(users.sparkSession, _PREDICTION_SCHEMA))
    items = materialize(items.withColumnRenamed("item_id", "id"), "item-vectors")
    if items.isEmpty():
        return top_items
    cells = CellIndex(items)
    rated = skew_safe_join(
        rated, cells.members.selectExpr("id AS item_id", "cell"), "item_id"
    )
    rated = rated.groupBy("user_id", "cell").agg(collect_set("item_id").alias("rated"))
    rated = materialize(rated, "rated-by-cell")

    probes_table = IterationScratchTable("visits")
    top_items_table = IterationScratchTable("top-lists")
    active_users = users
    n_probed = 0
    limit = 2 * WIDENING_FACTOR
    while True:
        thresholds = top_items.filter(f"rank = {n}")
        thresholds = thresholds.selectExpr(
            "user_id", "prediction AS bar", "item_id AS last"
        )
        active_users = active_users.select("user_id", "vector").join(
            thresholds, "user_id", "left"
        )
        active_users = spread(
            active_users.fillna({"bar": -math.inf, "last": 0}), "user_id"
        )
        active_users = probes_table.replace(
            active_users.withColumn("cells", cells.promising(limit))
        )
        active_users = active_users.filter(f"size(cells) > {n_probed}")
        if active_users.isEmpty():
            return top_items
        next_cells = f"explode(slice(cells, {n_probed + 1}, {limit})) AS cell"
        scored = _visit(
            active_users.selectExpr("user_id", "vector", "bar", next_cells),
            cells,
            rated,
            n,
        )
        top_items = top_items_table.replace(selector.merge(top_items, scored))
        n_probed, limit = limit, WIDENING_FACTOR * limit
