"""Alternating least squares for several settings at once, on ratings partitioned once into tiles.

A *node* is a user, a movie, or a shard of a hot user or movie. Its row holds the ``node`` id, its
``bias``, the ``tile`` that solves it, the opposite-side nodes it shares a rating with (``others``),
those ratings minus the global mean (``offsets``), and the tiles of those nodes (``readers``).

A tile's users and movies are cached in the same partition, so a pass shuffles only the factors that
another tile reads. Tile assignment affects the shuffle size but never the result. The passes run on
RDDs because a DataFrame loses its partitioning information after a Python UDF.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from tastekin.learning.dense import as_matrix
from tastekin.sources.scratch import materialize, scratch_path

_RATINGS_PER_BATCH = 2**14

# Checkpoint the factors after this many passes, as a longer lineage could overflow the stack.
_CHECKPOINT_INTERVAL = 6

# One (number of factors, regularisation) pair per setting.
ParamGrid = Sequence[tuple[int, float]]


def _group_rows_by_tile(tiles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(tiles, kind="stable")
    unique_tiles, starts = np.unique(tiles[order], return_index=True)
    return zip(unique_tiles.tolist(), np.split(order, starts[1:]))


def _to_tile_rdd(nodes: DataFrame, n_tiles: int) -> RDD:
    """Return a cached RDD of (tile, Arrow table of nodes) pairs, with one partition per tile."""
    schema = to_arrow_schema(nodes.schema)

    def serialize_by_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile, row_idx in _group_rows_by_tile(batch["tile"].to_numpy()):
                payload = batch.take(row_idx).serialize().to_pybytes()
                yield pa.record_batch({"tile": [tile], "piece": [payload]})

    def deserialize_table(payloads: Iterable[bytes]) -> pa.Table:
        batches = [pa.ipc.read_record_batch(payload, schema) for payload in payloads]
        return pa.Table.from_batches(batches).combine_chunks()

    serialized = nodes.mapInArrow(serialize_by_tile, "tile bigint, piece binary").rdd
    return (
        serialized.groupByKey(n_tiles)
        .mapValues(deserialize_table)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def _to_dataframe(tiles: RDD, template_df: DataFrame) -> DataFrame:
    schema = to_arrow_schema(template_df.schema)

    def serialize_table(nodes: pa.Table) -> list[tuple[bytes]]:
        batches = nodes.select(schema.names).to_batches(_RATINGS_PER_BATCH)
        return [(batch.serialize().to_pybytes(),) for batch in batches]

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["piece"]:
                yield pa.ipc.read_record_batch(payload.as_py(), schema)

    serialized = template_df.sparkSession.createDataFrame(
        tiles.values().flatMap(serialize_table), "piece binary"
    )
    return serialized.mapInArrow(deserialize_batches, template_df.schema)


def _record_dtype(n_factors: int) -> np.dtype:
    return np.dtype(
        [
            ("node", np.int32),
            ("bias", np.float64),
            ("factors", np.float32, (n_factors,)),
        ]
    )


def _to_records(nodes: pa.Table) -> np.ndarray:
    factors = as_matrix(nodes["factors"])
    columns = [nodes["node"].to_numpy(), nodes["bias"].to_numpy(), factors]
    return np.rec.fromarrays(columns, _record_dtype(factors.shape[1]))


def _build_outgoing_messages(
    source_tile: int, nodes: pa.Table
) -> Iterator[tuple[int, bytes]]:
    records = _to_records(nodes)
    node_idx = pc.list_parent_indices(nodes["readers"]).to_numpy()
    for target_tile, positions in _group_rows_by_tile(
        pc.list_flatten(nodes["readers"]).to_numpy()
    ):
        if target_tile != source_tile:
            yield target_tile, records[node_idx[positions]].tobytes()


def _solve_factors(
    nodes: pa.Table, messages: Iterable[bytes], grid: ParamGrid
) -> pa.Table:
    """Solve one ridge regression per node and setting, holding the other side's factors fixed."""
    ends = list(accumulate(size for size, _ in grid))
    fixed_nodes = np.frombuffer(b"".join(messages), _record_dtype(ends[-1]))
    fixed_idx = pc.index_in(
        pc.list_flatten(nodes["others"]), pa.array(fixed_nodes["node"])
    ).to_numpy()
    degrees = pc.list_value_length(nodes["others"]).to_numpy()
    centred_ratings = pc.list_flatten(nodes["offsets"]).to_numpy()
    biases = nodes["bias"].to_numpy()
    starts = degrees.cumsum() - degrees
    factors = np.empty((len(nodes), ends[-1]), np.float32)
    for degree in np.unique(degrees):
        node_idx = np.flatnonzero(degrees == degree)
        batch_size = math.ceil(_RATINGS_PER_BATCH / degree)
        for batch in np.split(node_idx, range(batch_size, len(node_idx), batch_size)):
            rating_idx = starts[batch, None] + np.arange(degree)
            neighbours = fixed_nodes[fixed_idx[rating_idx]]
            residuals = (
                centred_ratings[rating_idx] - neighbours["bias"] - biases[batch, None]
            ).astype(np.float32)
            features = neighbours["factors"].astype(float)
            y = residuals[..., None].astype(float)
            for (size, regularisation), end in zip(grid, ends):
                x = features[..., end - size : end]
                normal_matrix = x.mT @ x + degree * regularisation * np.eye(size)
                factors[batch, end - size : end] = np.linalg.solve(
                    normal_matrix, x.mT @ y
                )[..., 0]
    list_offsets = np.arange(0, factors.size + 1, ends[-1], dtype=np.int32)
    passthrough_cols = [
        name
        for name in nodes.column_names
        if name not in ("others", "offsets", "factors")
    ]
    factor_lists = pa.ListArray.from_arrays(list_offsets, factors.ravel())
    return nodes.select(passthrough_cols).append_column("factors", factor_lists)


def _run_half_iteration(target_side: RDD, fixed_side: RDD, grid: ParamGrid) -> RDD:
    n_tiles = target_side.getNumPartitions()
    local_factors = fixed_side.mapValues(lambda nodes: _to_records(nodes).tobytes())
    remote_factors = fixed_side.flatMap(
        lambda tile: _build_outgoing_messages(*tile)
    ).partitionBy(n_tiles)
    cogrouped = target_side.cogroup(local_factors.union(remote_factors), n_tiles)
    solved = cogrouped.flatMapValues(
        lambda sides: [_solve_factors(nodes, sides[1], grid) for nodes in sides[0]]
    )
    solved.persist(StorageLevel.MEMORY_AND_DISK).count()
    return solved


def _truncate_lineage(tiles: RDD, path: str) -> RDD:
    tiles.saveAsPickleFile(path, batchSize=1)
    tiles.unpersist()
    return tiles.context.pickleFile(path).partitionBy(tiles.getNumPartitions())


def alternating_least_squares(
    users: DataFrame, items: DataFrame, n_tiles: int, grid: ParamGrid, passes: int
) -> DataFrame:
    """Run ALS and return all nodes with their ``side`` and fitted ``factors``, without ratings.

    The factors of all settings are concatenated in one array. ``users`` holds the initial factors.
    """
    user_ratings = _to_tile_rdd(users, n_tiles)
    item_ratings = _to_tile_rdd(items, n_tiles)
    item_factors = _run_half_iteration(item_ratings, user_ratings, grid)
    user_factors = _run_half_iteration(user_ratings, item_factors, grid)
    for iteration in range(1, passes):
        if iteration % _CHECKPOINT_INTERVAL == 0:
            user_factors = _truncate_lineage(
                user_factors, scratch_path(users.sparkSession, "pass")
            )
        item_factors.unpersist()
        item_factors = _run_half_iteration(item_ratings, user_factors, grid)
        user_factors.unpersist()
        user_factors = _run_half_iteration(user_ratings, item_factors, grid)
    template_df = users.drop("others", "offsets", "readers")
    users = _to_dataframe(user_factors, template_df).withColumn("side", lit("user"))
    items = _to_dataframe(item_factors, template_df).withColumn("side", lit("item"))
    solved = materialize(users.union(items), "factors")
    for tiles in (user_ratings, item_ratings, user_factors, item_factors):
        tiles.unpersist()
    return solved
