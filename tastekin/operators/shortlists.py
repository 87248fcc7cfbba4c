"""Exact top-n lists over a whole catalogue, without scoring every user-item pair.

Candidates are stored in shared lists, sorted best first. The relevant lists are scanned for each
owner (the grouping key) until no remaining candidate could enter its top n. This is the threshold
algorithm of Fagin, Lotem and Naor, run for all owners at once in batches of increasing size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tastekin.operators.joins import skew_safe_join
from tastekin.operators.partitioning import spread
from tastekin.operators.ranking import add_row_index, top_per_group
from tastekin.sources.scratch import IterationScratchTable, materialize

DEFAULT_TOP_N = 5
RECOMMENDATION_COLUMNS = ("user_id", "rank", "item_id", "title", "prediction")

_STRIDE_GROWTH_FACTOR = 16

# Large batches are split into chunks of this many positions and distributed across tasks.
_CHUNK_SIZE = 4096


@dataclass(frozen=True)
class TopNSelector:
    """Select the top ``n`` members per owner by ``prediction``; ties go to the smaller member id."""

    owner: str
    member: str
    n: int

    def select(self, scored: DataFrame, *extra_group_cols: str) -> DataFrame:
        """Keep each owner's top ``n`` rows and add their ``rank``."""
        order_by = [desc("prediction"), self.member]
        return top_per_group(scored, [self.owner, *extra_group_cols], order_by, self.n)

    def merge(self, top_n: DataFrame, scored: DataFrame) -> DataFrame:
        """Merge newly scored rows into ``top_n``, deduplicating by owner and member."""
        aggregates = [
            F.max(name).alias(name)
            for name in scored.drop(self.owner, self.member).columns
        ]
        combined = top_n.drop("rank").unionByName(scored)
        return self.select(combined.groupBy(self.owner, self.member).agg(*aggregates))


def top_items_selector(n: int) -> TopNSelector:
    return TopNSelector("user_id", "item_id", n)


class RankedLists:
    """Concatenated candidate lists, each sorted by descending ``level`` and then ascending id."""

    def __init__(
        self, entries: DataFrame, list_keys: Sequence[str], selector: TopNSelector
    ):
        self._keys = list(list_keys)
        self._wanted = selector
        order_by = [*list_keys, desc("level"), selector.member]
        self._entries = materialize(
            add_row_index(entries, order_by, "position"), "ranked-lists"
        )
        self._levels = materialize(self._find_levels(), "levels")

    def _find_levels(self) -> DataFrame:
        """Return the position range ``[start, stop)`` and the next level, per list and level."""
        levels = self._entries.groupBy(*self._keys, "level").agg(
            expr("min(position) AS start"), expr("max(position) + 1 AS stop")
        )
        next_levels = levels.selectExpr(
            *self._keys, "start AS stop", "level AS next_level"
        )
        return levels.join(next_levels, [*self._keys, "stop"], "left")

    def read_best(
        self,
        cursors: DataFrame,
        upper_bound: Callable[[Column], Column],
        score: Callable[[DataFrame], DataFrame],
        top_n: DataFrame | None = None,
    ) -> DataFrame:
        """Compute each owner's top n, starting from the partial results ``top_n`` if given.

        ``cursors`` has one row per owner and list to scan, with the initial batch size in
        ``stride``. ``upper_bound`` gives the highest possible prediction for a cursor at a given
        level, and must not increase as the level decreases. ``score`` maps rows of a cursor, a
        member and its ``level`` to one row per owner and eligible member with its ``prediction``.
        """
        list_ranges = self._levels.groupBy(self._keys).agg(
            F.min("start").alias("start"), F.max("stop").alias("stop")
        )
        cursors = skew_safe_join(cursors, list_ranges, self._keys)
        cursor_table = IterationScratchTable("readers")
        top_n_table = IterationScratchTable("top-lists")
        while True:
            if top_n is not None:
                cursors = cursor_table.replace(
                    self._unfinished(cursors, upper_bound, top_n)
                )
                if cursors.isEmpty():
                    return top_n
            scored = score(self._next_stride(cursors))
            top_n = (
                self._wanted.select(scored)
                if top_n is None
                else self._wanted.merge(top_n, scored)
            )
            top_n = top_n_table.replace(top_n)
            cursors = cursors.withColumns(
                {
                    "start": expr("start + stride"),
                    "stride": expr(f"stride * {_STRIDE_GROWTH_FACTOR}L"),
                }
            ).filter("start < stop")

    def _next_stride(self, cursors: DataFrame) -> DataFrame:
        last_position = "least(start + stride, stop) - 1"
        chunks = cursors.selectExpr(
            "*", f"explode(sequence(start, {last_position}, {_CHUNK_SIZE}L)) AS piece"
        )
        positions = spread(chunks, self._wanted.owner, "piece").selectExpr(
            "*",
            f"explode(sequence(piece, least(piece + {_CHUNK_SIZE - 1}, {last_position}))) AS position",
        )
        # Spark underestimates the exploded positions' size; a left join prevents broadcasting them.
        return skew_safe_join(
            positions, self._entries.drop(*self._keys), "position", "left"
        )

    def _unfinished(
        self,
        cursors: DataFrame,
        upper_bound: Callable[[Column], Column],
        top_n: DataFrame,
    ) -> DataFrame:
        """Return the cursors with unscanned members that could still enter the top n."""
        owner = self._wanted.owner
        member = self._wanted.member
        thresholds = top_n.filter(f"rank = {self._wanted.n}")
        thresholds = thresholds.selectExpr(
            owner, "prediction AS bar", f"{member} AS last_member"
        )
        next_entries = self._entries.selectExpr(
            "position AS start", f"{member} AS unread", "level"
        )
        next_levels = self._levels.drop("start", "stop")
        lookahead = skew_safe_join(cursors, next_entries, "start").join(
            next_levels, [*self._keys, "level"]
        )
        current_bound = upper_bound(col("level"))
        next_bound = upper_bound(col("next_level"))
        return (
            skew_safe_join(lookahead, thresholds, owner, "left")
            .withColumns({"here": current_bound, "below": next_bound})
            .filter("""
                bar IS NULL OR here > bar OR below >= bar
                OR (here = bar AND unread < last_member)""")
            .select(cursors.columns)
        )
