"""Alternative layouts of the ratings, for tools that need a matrix or a list per key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, sort_array

from tastekin.functions.ratings import round_score
from tastekin.operators.cleaning import USER_ITEM_KEY, get_rated_pairs
from tastekin.operators.deviations import L2_NORM_SQL, compute_unit_deviations
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.ranking import add_row_index
from tastekin.sources.scratch import materialize, write_table


def collect_rater_lists(ratings: DataFrame) -> DataFrame:
    """Return ``item_id, n_raters, raters``, with each item's raters in one ascending array.

    All of an item's raters are collected into one row, so Spark's row size limit applies. Pairs are
    deduplicated across partitions first, and only the ids are collected. :func:`paginate_ids`
    returns the same data without this limit.
    """
    return (
        get_rated_pairs(ratings)
        .groupBy("item_id")
        .agg(
            count("*").alias("n_raters"),
            sort_array(collect_list("user_id")).alias("raters"),
        )
    )


def collect_item_sets(ratings: DataFrame) -> DataFrame:
    """Collect each user's items like :func:`collect_rater_lists`, with deviation norm and sum."""
    return (
        compute_unit_deviations(ratings)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_items"),
            sort_array(collect_list("item_id")).alias("item_ids"),
            round_score(expr(L2_NORM_SQL)).alias("norm"),
            round_score(F.sum("deviation")).alias("sum_deviation"),
        )
    )


def paginate_ids(
    ratings: DataFrame, key: str, member: str, page_size: int = 1000
) -> DataFrame:
    """Return ``key, page_no, ids``: each key's distinct members, ascending, in zero-based pages."""
    entries = materialize(
        add_row_index(get_rated_pairs(ratings), [key, member], "position"), "entries"
    )
    offsets = entries.groupBy(key).agg(F.min("position").alias("start"))
    return (
        skew_safe_join(entries, offsets, key)
        .groupBy(key, expr(f"(position - start) div {page_size} AS page_no"))
        .agg(sort_array(collect_list(member)).alias("ids"))
    )


@dataclass(frozen=True)
class RatingMatrix:
    """A stored sparse user-item matrix with zero-based indexes assigned in id order."""

    entries: DataFrame
    users: DataFrame
    items: DataFrame
    dimensions: DataFrame

    @classmethod
    def write(cls, ratings: DataFrame, path: str) -> "RatingMatrix":
        """Index the ratings (one per user and item) and write the four tables under ``path``."""
        ratings = materialize(ratings, "matrix-ratings")

        def build_index(key: str, index_column: str) -> DataFrame:
            return add_row_index(ratings.select(key).distinct(), [key], index_column)

        users = write_table(build_index("user_id", "row_index"), f"{path}/users")
        items = write_table(build_index("item_id", "col_index"), f"{path}/items")
        indexed = skew_safe_join(
            skew_safe_join(ratings, users, "user_id"), items, "item_id"
        )
        entries = write_table(
            indexed.select(*USER_ITEM_KEY, "row_index", "col_index", "rating"),
            f"{path}/entries",
        )
        dimensions = entries.selectExpr(
            "coalesce(max(row_index) + 1, 0) AS n_rows",
            "coalesce(max(col_index) + 1, 0) AS n_cols",
            "count(*) AS n_entries",
        )
        return cls(entries, users, items, write_table(dimensions, f"{path}/dimensions"))
