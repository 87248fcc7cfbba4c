"""Parquet tables stored as numbered batches, each written exactly once.

A batch is written to a hidden staging directory and committed atomically by renaming it. Writing
an existing batch number is a no-op, so reruns and replayed micro-batches are idempotent. As with
Spark's streaming checkpoints, this requires atomic renames and a single writer per table.

A table with a ``locality`` expression, such as a key hash or a day, is partitioned by it. An update
can then pass its rows as ``near`` to prune the partitions it does not affect.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, struct

from tastekin.settings import TABLE_PARTS
from tastekin.sources.filesystem import Folder
from tastekin.sources.tables import create_empty_df

# With n partitions, a row's partition ID is n + (locality mod n), so the ID also encodes n.
_PART_COUNTS = [2**exponent for exponent in range(13)]


def partition_by_key(column: str) -> str:
    """Return a partitioning expression that colocates rows with the same key."""
    return f"xxhash64({column})"


def partition_by_day(column: str) -> str:
    """Return a partitioning expression that colocates a day's rows and separates adjacent days."""
    return f"unix_date({column})"


class AppendTable:
    """An append-only table stored as ``<path>/batch=<number>``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        locality: str | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, batch bigint"
        self._empty = create_empty_df(spark, self._schema)
        self._partition_by = [*partition_by, "part"] if locality else list(partition_by)
        self._locality = locality
        self.columns = self._empty.columns[:-1]

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        split_names = (name.partition("=") for name in self._folder.names())
        return sorted(
            int(batch_id) for prefix, _, batch_id in split_names if prefix == "batch"
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch, unless that batch already exists."""
        target_dir = self._folder.child(f"batch={batch_id}")
        if not target_dir.exists():
            staging_dir = self._folder.child(f"_staged-{uuid.uuid4().hex}")
            self._in_parts(df).write.parquet(
                staging_dir.path, partitionBy=self._partition_by
            )
            staging_dir.rename(target_dir)

    def add_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not already in the table."""
        self.write(
            self.next_batch(), df.join(self.read(near=df), list(keys), "left_anti")
        )

    def parts_near(self, df: DataFrame | None) -> str:
        """Return a SQL predicate for the partitions ``df`` maps to, or for all if it is None."""
        if df is None or not self._locality:
            return "true"
        buckets_df = df.selectExpr(f"pmod({self._locality}, {_PART_COUNTS[-1]})")
        buckets = buckets_df.distinct().collect()
        part_ids = {
            n_parts + bucket % n_parts
            for (bucket,) in buckets
            for n_parts in _PART_COUNTS
        }
        return (
            f"part IN ({', '.join(map(str, sorted(part_ids)))})"
            if part_ids
            else "false"
        )

    def read_batches(
        self, batch_ids: Sequence[int], partition_filter: str = "true"
    ) -> DataFrame:
        """Read the matching partitions of the given batches, including a ``batch`` ID column."""
        if not batch_ids:
            return self._empty
        reader = self._spark.read.schema(f"{self._schema}, part int")
        paths = (f"{self._folder.path}/batch={batch_id}" for batch_id in batch_ids)
        df = reader.option("basePath", self._folder.path).parquet(*paths)
        return df.filter(partition_filter).drop("part")

    def read(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as of batch ``as_of`` and pruned to ``near``'s partitions."""
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if as_of is None or batch_id <= as_of
        ]
        partition_filter = self.parts_near(near if batch_ids else None)
        return self.read_batches(batch_ids, partition_filter).select(self.columns)

    def _in_parts(self, df: DataFrame) -> DataFrame:
        df = df.select(self.columns)
        if not self._locality:
            return df
        n_requested = min(TABLE_PARTS.of(self._spark), _PART_COUNTS[-1])
        n_parts = min(count for count in _PART_COUNTS if count >= n_requested)
        part_id = expr(f"int({n_parts} + pmod({self._locality}, {n_parts}))")
        return df.withColumn("part", part_id).hint("rebalance", "part")


class KeyedTable:
    """A merge-on-read table with one row per key, stored as change batches and periodic snapshots.

    A batch's cost is proportional to the rows it changes. Reads merge the latest snapshot with
    subsequent changes; the first batch serves as the initial snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
        locality: str | None = None,
    ):
        change_schema = f"{schema}, is_deleted boolean"
        self._changes = AppendTable(
            spark, f"{path}/changes", change_schema, locality=locality
        )
        self._snapshots = AppendTable(
            spark, f"{path}/snapshots", change_schema, locality=locality
        )
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self.columns = self._changes.columns[:-1]

    def batches(self) -> list[int]:
        return self._changes.batches()

    def next_batch(self) -> int:
        return self._changes.next_batch()

    def write(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert one row per key, or delete the key if ``is_deleted`` is true."""
        if "is_deleted" not in changes.columns:
            changes = changes.withColumn("is_deleted", lit(False))
        self._changes.write(batch_id, changes)
        if batch_id and batch_id % self._snapshot_every == 0:
            self._snapshots.write(batch_id, self._merged(batch_id))

    def write_difference(
        self, batch_id: int, old_df: DataFrame, new_df: DataFrame
    ) -> None:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the changed keys."""
        values = struct(*(name for name in self.columns if name not in self._keys))
        diff_df = (
            old_df.select(*self._keys, values.alias("before"))
            .join(new_df.select(*self._keys, values.alias("after")), self._keys, "full")
            .filter("NOT before <=> after")
        )
        self.write(
            batch_id, diff_df.selectExpr("*", "after.*", "after IS NULL AS is_deleted")
        )

    def compact(self, batch_id: int, df: DataFrame) -> None:
        """Snapshot ``df``, the table as of ``batch_id``, if enough changes have accumulated.

        Compaction runs once the changes since the last snapshot reach half the row count. This
        keeps read cost close to the table size, and snapshot cost within twice that of the changes.
        """
        base_id = max(self._snapshots.batches(), default=self.batches()[0])
        changes = self._changes.read_batches(
            [n for n in self.batches() if base_id < n <= batch_id]
        )
        if 2 * changes.count() >= df.count():
            self._snapshots.write(batch_id, df.withColumn("is_deleted", lit(False)))

    def changes(self, batch_id: int) -> DataFrame:
        """Return the changes written by one batch, including deletes."""
        return self._changes.read_batches([batch_id]).drop("batch")

    def changes_after(self, batch_id: int) -> DataFrame:
        """Return the latest change per key written after ``batch_id``, including deletes."""
        later_ids = [n for n in self.batches() if n > batch_id]
        return self._newest(self._changes.read_batches(later_ids), len(later_ids)).drop(
            "batch"
        )

    def read(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as of batch ``as_of`` and pruned to ``near``'s partitions."""
        as_of = self.next_batch() if as_of is None else as_of
        return self._merged(as_of, near).select(self.columns)

    def _merged(self, as_of: int, near: DataFrame | None = None) -> DataFrame:
        batch_ids = [
            batch_id for batch_id in self._changes.batches() if batch_id <= as_of
        ]
        partition_filter = self._changes.parts_near(near if batch_ids else None)
        snapshot_ids = [
            batch_id for batch_id in self._snapshots.batches() if batch_id <= as_of
        ]
        if snapshot_ids:
            df = self._snapshots.read_batches(snapshot_ids[-1:], partition_filter)
            later_ids = [
                batch_id for batch_id in batch_ids if batch_id > snapshot_ids[-1]
            ]
        else:
            df = self._changes.read_batches(batch_ids[:1], partition_filter)
            later_ids = batch_ids[1:]
        if later_ids:
            changes = self._changes.read_batches(later_ids, partition_filter)
            df = df.join(changes, self._keys, "left_anti")
            df = df.unionByName(self._newest(changes, len(later_ids)))
        return df.filter("NOT is_deleted")

    def _newest(self, changes: DataFrame, n_batches: int) -> DataFrame:
        if n_batches <= 1:
            return changes
        latest_change = max_by(struct(*changes.columns), "batch").alias("newest")
        return changes.groupBy(self._keys).agg(latest_change).select("newest.*")


class TotalsTable(KeyedTable):
    """A keyed table of running counts and sums, updated incrementally by each batch.

    ``derived`` maps additional column names to SQL expressions over the totals, such as a mean.
    A key is deleted when its totals satisfy the SQL predicate ``empty_when``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        derived: Mapping[str, str],
        empty_when: str = "false",
        locality: str | None = None,
    ):
        super().__init__(spark, path, schema, keys, locality=locality)
        self._amounts = [name for name in self.columns if name not in (*keys, *derived)]
        self._derived = {**derived, "is_deleted": empty_when}

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Add the deltas in ``df`` to the totals preceding ``batch_id``. Keys may repeat."""
        deltas = df.select(*self._keys, *self._amounts)
        sums = [F.sum(name).alias(name) for name in self._amounts]
        affected_keys = deltas.select(self._keys).distinct()
        existing = self.read(batch_id - 1, near=deltas).join(
            affected_keys, self._keys, "left_semi"
        )
        totals = (
            deltas.unionByName(existing.select(deltas.columns))
            .groupBy(self._keys)
            .agg(*sums)
        )
        derived = {name: expr(expression) for name, expression in self._derived.items()}
        self.write(batch_id, totals.withColumns(derived))
