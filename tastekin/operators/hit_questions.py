"""Evaluate queries for a hot item without joining against all of its raters.

A user who rated no hot item has similarity 0 to everyone with whom they share no regular item. Each
rater's hot item deviations are therefore attached to their regular item rows, and queries are
matched through those rows.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from tastekin.operators.hubs import (
    attach_hub_weights,
    get_hot_item_weights,
    get_hub_columns,
)
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.overlap import Overlap
from tastekin.operators.strips import SELECT_ALL, Selection, Strip
from tastekin.sources.scratch import materialize


class HotItemQueries:
    """Queries (``user_id, item_id``), split by whether ``overlap`` can evaluate them.

    ``answered`` holds the hot item queries of users who rated no hot item, and ``others`` the rest.
    The overlap includes the ``per_user`` columns of the vectors and is read through
    :class:`HotItemMatches`.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        hits: Sequence[int],
        *per_user: str
    ):
        is_hot = col("item_id").isin(*hits)
        deviations = get_hot_item_weights(vectors, hits, "deviation")
        hot_item_raters = deviations.selectExpr("user_id", "true AS has_hit")
        flagged = materialize(
            skew_safe_join(queries, hot_item_raters, "user_id", "left"), "questions"
        )
        is_eligible = is_hot & isnull("has_hit")
        self.answered = flagged.filter(is_eligible).drop("has_hit")
        self.others = flagged.filter(~is_eligible).drop("has_hit")

        columns = ("user_id", "item_id AS link", "unit_deviation AS weight", *per_user)
        entries = vectors.filter(~is_hot).selectExpr(*columns)
        query_entries = skew_safe_join(
            entries, self.answered.select("user_id"), "user_id", "left_semi"
        )
        rater_entries = attach_hub_weights(
            skew_safe_join(entries, hot_item_raters, "user_id", "left_semi"), deviations
        )
        self.overlap = Overlap(
            query_entries.withColumnRenamed("user_id", "subject"),
            materialize(
                rater_entries.withColumnRenamed("user_id", "partner"), "hit-raters"
            ),
        )


class HotItemMatches:
    """Hot item counterpart of :class:`~tastekin.operators.strips.QueryMatches`.

    Contains a query for every subject and hot item rated by one of its partners in the strip,
    whether or not that query was requested.
    """

    def __init__(self, strip: Strip, hits: Sequence[int]):
        deviations = np.stack(
            [strip.of_partner(name) for name in get_hub_columns(strip.tile.right)]
        )
        item_index, self._pair = np.nonzero(~np.isnan(deviations))
        is_query_start = (np.diff(item_index, prepend=-1) != 0) | (
            np.diff(strip.row[self._pair], prepend=-1) != 0
        )
        self.question = is_query_start.cumsum() - 1
        self._users = strip.of_subject("subject", self._pair[is_query_start])
        self._items = np.array(hits)[item_index[is_query_start]]
        self._raters = {
            "partner": strip.of_partner("partner", self._pair),
            "deviation": deviations[item_index, self._pair],
        }

    def asked(self, queries: Selection = SELECT_ALL) -> tuple[np.ndarray, np.ndarray]:
        return self._users[queries], self._items[queries]

    def of_partner(self, name: str, matches: Selection = SELECT_ALL) -> np.ndarray:
        return self._raters[name][matches]

    def of_pair(self, values: np.ndarray) -> np.ndarray:
        return values[self._pair]

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.question, values, len(self._users)).astype(
            float, copy=False
        )
