"""Compare all pairs that share a *link* (a join key), without shuffling the pairs.

Users are linked by items, and items by raters. A self-join would emit n^2 rows for a link with n
members. Instead, Spark partitions the work into tiles (:mod:`~tastekin.operators.tiling`). Each
task sums the products in its tile (:mod:`~tastekin.operators.strips`) and returns only the reduced
result, such as the top k partners or one sum per prediction.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastekin.operators.joins import union_all
from tastekin.operators.strips import Strip, Tile
from tastekin.operators.tiling import Workload, partition_into_tiles
from tastekin.sources.scratch import materialize

_STRIPS_PER_BATCH = 8

Reducer = Callable[[Strip], list[np.ndarray]]


class Overlap:
    """All subject-partner pairs that share a link, ready to be reduced.

    ``subjects`` has the columns ``subject, link`` and ``partners`` has ``partner, link``, all
    bigint. Additional columns, usually a ``weight``, are passed to the reducer and must not be
    null. When both sides hold the same entity type, ``pair_rule`` filters pairs by their ids:
    ``np.not_equal`` excludes self-pairs and ``np.less`` keeps each unordered pair once.

    If ``subjects`` has an ``asked`` column, rows where it is true are queries: they do not count
    towards the overlap, but expose the partners with that link to the reducer. A partner's
    ``deviation`` is available only to queries, and its ``weight`` only to the other rows.
    """

    def __init__(
        self,
        subjects: DataFrame,
        partners: DataFrame,
        pair_rule: np.ufunc | None = None,
        work: Workload | None = None,
    ):
        self._pair_rule = pair_rule
        self._whole, *self._sliced = partition_into_tiles(
            subjects, partners, pair_rule is not None, work
        )

    @property
    def has_slices(self) -> bool:
        """Whether any subject has so many partners that they are split across several tiles."""
        return bool(self._sliced)

    def reduce(
        self,
        reducer: Reducer,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Run ``reducer`` on every strip; it must return one array per column of ``schema``.

        A sliced subject gets one partial result per slice. Pass ``merge`` to combine them.
        """
        unsliced = self.reduce_whole(reducer, schema)
        if not self.has_slices:
            return unsliced
        sliced = self.reduce_sliced(reducer, schema)
        return unsliced.unionByName(merge(sliced) if merge else sliced)

    def reduce_together(self, *reducer_specs: tuple[Reducer, str]) -> list[DataFrame]:
        """Run several reducers in a single pass. Their output column names must be distinct."""

        def run_reducers(strip: Strip) -> list[np.ndarray]:
            results = [reducer(strip) for reducer, _ in reducer_specs]
            sizes = [len(columns[0]) for columns in results]
            return [np.repeat(range(len(sizes)), sizes)] + [
                np.pad(column, (sum(sizes[:i]), sum(sizes[i + 1 :])))
                for i, columns in enumerate(results)
                for column in columns
            ]

        schemas = [schema for _, schema in reducer_specs]
        table = materialize(
            self.reduce(run_reducers, ", ".join(["result int", *schemas])), "reduced"
        )
        return [
            table.where(f"result = {i}").select(StructType.fromDDL(schema).names)
            for i, schema in enumerate(schemas)
        ]

    def reduce_whole(self, reducer: Reducer, schema: str) -> DataFrame:
        """Reduce only the subjects whose partners all fit in one tile."""
        return self._run(self._whole, reducer, schema)

    def reduce_sliced(
        self, reducer: Reducer, schema: str, unread: Sequence[str] = ()
    ) -> DataFrame:
        """Reduce only the sliced subjects. Requires :attr:`has_slices` to be true.

        ``unread`` lists partner columns unused by the reducer, which are pruned before the shuffle.
        """
        unused_columns = [f"right_{name}" for name in unread]
        return union_all(
            self._run(tiles.drop(*unused_columns), reducer, schema)
            for tiles in self._sliced
        )

    def _run(self, tiles: DataFrame, reducer: Reducer, schema: str) -> DataFrame:
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)
        pair_rule = self._pair_rule

        def reduce_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            results = map(reducer, Tile(batches, pair_rule).strips())
            for chunk in batched(results, _STRIPS_PER_BATCH):
                yield pa.record_batch(
                    [np.concatenate(parts) for parts in zip(*chunk)], arrow_schema
                )

        return tiles.groupBy("tile").applyInArrow(reduce_tile, spark_schema)
