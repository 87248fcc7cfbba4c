"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential arrival time from a hash of the row's key and its
own path, with a rate equal to its weight, and the earliest is selected. Shards therefore receive
rows in proportion to their weights, and reweighting only moves rows into or out of the subtrees
whose weights change. All steps are DataFrame operations.

On its own, this would redistribute rows across a whole region when it gains one shard. To avoid
that, a tree may have vacant leaves, which have weights and arrival times like any other leaf. A
subtree with vacancies is delayed by the time between its earliest leaf and its earliest shard.
The exponential distribution is memoryless, so proportions stay exact, and adding a shard in a
vacant leaf or a new region only moves rows to that shard.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    expr,
    get,
    lit,
    log1p,
    transform,
    when,
    xxhash64,
)

from tastekin.functions.hashing import uniform
from tastekin.llm.documents import pack_columns, unpack_columns
from tastekin.operators.ranking import add_row_index

_LEVELS = ("region", "rack", "place")


@dataclass(frozen=True)
class Leaf:
    """A leaf of the shard tree. It is vacant if ``shard`` is None."""

    shard: int | None
    weight: float = 1.0


type Tree = Sequence[Sequence[Sequence[Leaf]]]
type _Node = Leaf | Sequence[_Node]


def build_regular_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
) -> Tree:
    """Build a tree of equally weighted shards numbered 0 to ``n_shards`` - 1.

    The last region is padded with vacant leaves.
    """
    per_region = shards_per_rack * racks_per_region
    leaves = [Leaf(shard) for shard in range(n_shards)] + [Leaf(None)] * (
        -n_shards % per_region
    )
    return tuple(batched(batched(leaves, shards_per_rack), racks_per_region))


def _get_leaves(node: _Node) -> list[Leaf]:
    return (
        [node]
        if isinstance(node, Leaf)
        else [leaf for child in node for leaf in _get_leaves(child)]
    )


def _subtree_weight(node: _Node) -> float:
    return float(sum(leaf.weight for leaf in _get_leaves(node)))


def _nodes(node: _Node, depth: int, path: tuple = ()) -> Iterator[tuple[tuple, _Node]]:
    """Yield ``(path, node)`` for each node at the given depth."""
    if depth == 0:
        yield path, node
    else:
        for i, child in enumerate(node):
            yield from _nodes(child, depth - 1, (*path, i))


def _to_nested_sql_array(node: _Node, depth: int, to_sql) -> str:
    """Build a nested SQL array of ``to_sql(n)`` for each node ``n`` at the given depth."""
    if depth == 0:
        return to_sql(node)
    return f"array({', '.join(_to_nested_sql_array(child, depth - 1, to_sql) for child in node)})"


def _exponential_draw(path: Sequence[Column | int], weight: Column | float) -> Column:
    return -log1p(-uniform("shard tree", "key", *map(lit, path))) / weight


def _first_shard_delay(node: _Node, path: tuple) -> Column:
    """Return the time between a subtree's earliest leaf and its earliest non-vacant leaf."""
    vacant = [leaf.shard is None for leaf in _get_leaves(node)]
    if all(vacant) or not any(vacant):
        return lit(math.inf if all(vacant) else 0.0)
    children = list(_nodes(node, 1, path))
    draws = [
        _exponential_draw(child_path, _subtree_weight(child))
        for child_path, child in children
    ]
    arrivals = [
        draw + _first_shard_delay(child, child_path)
        for draw, (child_path, child) in zip(draws, children)
    ]
    return array_min(array(*arrivals)) - array_min(array(*draws))


def _select_child(tree: Tree, parent_path: Sequence[Column]) -> Column:
    """Return the index of the child of ``parent_path`` with the earliest arrival time."""
    depth = len(parent_path) + 1

    def arrival_time(weight: Column, child_idx: Column) -> Column:
        delay = lit(0.0)
        for path, node in _nodes(tree, depth):
            if any(leaf.shard is None for leaf in _get_leaves(node)):
                matches_path = array(*parent_path, child_idx) == lit(list(path))
                delay = when(matches_path, _first_shard_delay(node, path)).otherwise(
                    delay
                )
        return _exponential_draw([*parent_path, child_idx], weight) + delay

    weights = expr(
        _to_nested_sql_array(tree, depth, lambda node: f"{_subtree_weight(node)!r}D")
    )
    arrivals = transform(reduce(get, parent_path, weights), arrival_time)
    return (array_position(arrivals, array_min(arrivals)) - 1).cast("int")


def _validate_tree(tree: Tree) -> None:
    shards = [leaf.shard for leaf in _get_leaves(tree) if leaf.shard is not None]
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("a tree needs at least one shard, and none in two places")
    weights = [
        _subtree_weight(node) for depth in (1, 2, 3) for _, node in _nodes(tree, depth)
    ]
    if not all(0 < weight < math.inf for weight in weights):
        raise ValueError("every region, rack and place needs a positive weight")


def assign_shards(df: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """Add ``region, rack, shard``, which depend only on the row's ``key`` and the tree.

    No shuffle is needed. Rows with the same key, including null, share a shard, and ties go to the
    child with the lower index. Other columns of any type are preserved unless their names collide
    with an output column. Empty input produces empty output.
    """
    _validate_tree(tree)
    assigned = pack_columns(df, xxhash64(col(key).cast("string")).alias("key"))
    path = [col(level) for level in _LEVELS]
    for depth, level in enumerate(_LEVELS):
        assigned = assigned.withColumn(level, _select_child(tree, path[:depth]))
    shards_sql = _to_nested_sql_array(
        tree, 3, lambda leaf: "null" if leaf.shard is None else str(leaf.shard)
    )
    assigned = assigned.withColumn("shard", reduce(get, path, expr(shards_sql)))
    return unpack_columns(assigned, "region", "rack", "shard")


def assign_slots(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, a contiguous zero-based index within each ``shard``, ordered by ``key`` hash.

    Rows with the same key get adjacent slots. The sort is range-partitioned, so a shard does not
    have to fit in one task, and only each shard's start offset is broadcast.
    """
    hashed = pack_columns(
        df, "shard", uniform("slot", key).alias("draw"), col(key).alias("key")
    )
    indexed = add_row_index(hashed, ["shard", "draw", "key"], "position")
    shard_offsets = indexed.groupBy("shard").agg(F.min("position").alias("first"))
    joined = indexed.join(broadcast(shard_offsets), "shard")
    return unpack_columns(
        joined.withColumn("slot", col("position") - col("first")), "slot"
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
