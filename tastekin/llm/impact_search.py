"""Exact top-k inner product search over an impact-ordered index, scored a segment at a time.

Vectors are hash-partitioned into blocks, each indexed in its own task. A dimension's postings are
grouped into segments of equal quantised impact. A query accumulates whole segments in descending
order of absolute contribution. The remaining segments and the quantisation error bound how far a
partial score is from the exact one. The scan terminates early once those bounds prune all but a few
candidates, which are rescored exactly. Spark then merges the top k from every block.

Queries are partitioned too, so neither side is broadcast or has to fit in a single task.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    transform,
    when,
)

from tastekin.functions.hashing import hash_bucket
from tastekin.llm.words import segment_ids, segment_positions
from tastekin.operators.partitioning import repartition_by_tile, partition_count
from tastekin.operators.ranking import top_per_group
from tastekin.sources.scratch import materialize

_IMPACT_LEVELS = 63
# Fractions of a query's postings at which to check for early termination.
_EARLY_STOP_FRACTIONS = np.array([0.3, 0.5, 0.6, 0.7, 0.8, 0.9])
# Once at most this fraction of a block remains as candidates, rescoring is cheaper than scanning.
_RESCORED_SHARE = 0.05
_LONG = np.iinfo(np.int64)


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Quantise each component x to floor(scale * x). Return null unless all are finite."""
    vector = vector.cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x * scale)))


class ImpactIndex:
    """An impact-ordered inverted index over a block of integer vectors, one per matrix row."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._largest = np.abs(vectors.astype(float)).max(initial=0)
        self._step = max(math.ceil(self._largest / _IMPACT_LEVELS), 1)
        impacts = np.rint(vectors / self._step).astype(np.int64)
        rows, dimensions = np.nonzero(impacts)
        n_levels = 2 * _IMPACT_LEVELS + 1
        keys = dimensions * n_levels + impacts[rows, dimensions] + _IMPACT_LEVELS
        segments, self._sizes = np.unique(keys, return_counts=True)
        self._dimensions = segments // n_levels
        self._impacts = (segments % n_levels - _IMPACT_LEVELS) * float(self._step)
        self._postings = np.split(
            rows[np.argsort(keys, kind="stable")], np.cumsum(self._sizes)
        )

    def possible_members(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the top-k candidates among ``allowed`` rows and the number of postings scanned."""
        weights = query.astype(float)
        gains = weights[self._dimensions] * self._impacts
        order = np.argsort(-np.abs(gains))[: np.count_nonzero(gains)]
        n_scanned = np.append(0, np.cumsum(self._sizes[order]))
        # Allow half a quantisation step per dimension, plus a margin for floating-point error.
        max_error = np.abs(weights).sum() * (self._step // 2 + 1e-9 * self._largest)
        scores = np.where(allowed, 0.0, -np.inf)
        is_candidate = allowed
        start = 0
        for stop in [
            *np.searchsorted(n_scanned, _EARLY_STOP_FRACTIONS * n_scanned[-1]),
            len(order),
        ]:
            if np.count_nonzero(is_candidate) <= max(k, _RESCORED_SHARE * len(scores)):
                break
            if stop > start:
                batch, remaining, start = order[start:stop], order[stop:], stop
                rows = np.concatenate(
                    [self._postings[segment] for segment in batch.tolist()]
                )
                scores += np.bincount(
                    rows, np.repeat(gains[batch], self._sizes[batch]), len(scores)
                )
                # A vector appears in at most one remaining segment per dimension.
                max_gain = np.zeros(len(query))
                max_loss = np.zeros(len(query))
                np.maximum.at(max_gain, self._dimensions[remaining], gains[remaining])
                np.maximum.at(max_loss, self._dimensions[remaining], -gains[remaining])
                kth_lower_bound = (
                    np.partition(scores, -k)[-k] - max_loss.sum() - max_error
                )
                is_candidate = scores + max_gain.sum() + max_error >= kth_lower_bound
        return np.flatnonzero(is_candidate), n_scanned[start]

    def search(
        self, query: np.ndarray, k: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k ``allowed`` rows and their exact scores. Ties go to the earlier row."""
        if np.abs(query.astype(float)).sum() * self._largest < _LONG.max / 2:
            rows, _ = self.possible_members(query, k, allowed)
            scores = self._vectors[rows] @ query
        else:
            # Scores that overflow a bigint are clamped and tie, so no row can be pruned.
            rows = np.flatnonzero(allowed)
            scores = self._vectors[rows].astype(object) @ query.astype(object)
            scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        top_k = np.argsort(~scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[segment_ids(lengths), segment_positions(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _prepare_vectors(df: DataFrame, id_col: str) -> tuple[DataFrame, int, int]:
    """Return deduplicated, null-free ``id, vector`` rows, their count and max vector length."""
    df = df.selectExpr(
        f"cast({id_col} AS bigint) AS id", "cast(vector AS array<bigint>)"
    )
    df = df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)").distinct()
    df = materialize(df, "vectors")
    n_rows, width = df.agg(count("*"), F.max(size("vector"))).first()
    return df, n_rows, width or 1


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_components: int = 2**20,
) -> DataFrame:
    """Return the top k vectors for each query as ``query_id, rank, vec_id, score``.

    The inputs have columns ``vec_id, vector`` and ``query_id, vector``; others are ignored. Vectors
    are integer arrays, and the score is their exact inner product, clamped to the bigint range.
    Ties go to the smaller id, and a query with fewer than k candidates returns all of them. Rows
    with a null id, vector or component are dropped, duplicates are removed, and short vectors are
    zero-padded. If either input is empty, so is the result. Each vector or query block holds about
    ``block_components`` values, so longer vectors mean fewer rows per block.
    """
    spark = vectors.sparkSession
    vectors, n_vectors, vector_width = _prepare_vectors(vectors, "vec_id")
    queries, n_queries, query_width = _prepare_vectors(queries, "query_id")
    width = max(vector_width, query_width)
    n_blocks = partition_count(spark, n_vectors * width, block_components)
    n_batches = max(math.ceil(n_queries * width / block_components), 1)

    def search_tile(block: pa.Table, batch: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids = block["id"].to_numpy()
        index = ImpactIndex(_to_matrix(block["vector"], width))
        results = [np.empty((3, 0), np.int64)]
        for query_id, query in zip(
            batch["id"].to_numpy(), _to_matrix(batch["vector"], width)
        ):
            rows, scores = index.search(
                query, k, (ids != query_id) | (not exclude_self)
            )
            results.append(np.stack([np.full(len(rows), query_id), ids[rows], scores]))
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def group_by_tile(df: DataFrame, block: Column, batch: Column) -> DataFrame:
        tiled = df.select("*", block.alias("block"), batch.alias("batch"))
        tiled = tiled.selectExpr("id", "vector", f"batch * {n_blocks} + block AS tile")
        return repartition_by_tile(tiled, n_blocks * n_batches).groupBy("tile")

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    vector_tiles = group_by_tile(
        vectors, hash_bucket("id", n_blocks), explode_range(n_batches)
    )
    query_tiles = group_by_tile(
        queries, explode_range(n_blocks), hash_bucket("id", n_batches)
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    candidates = vector_tiles.cogroup(query_tiles).applyInArrow(search_tile, schema)
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")
