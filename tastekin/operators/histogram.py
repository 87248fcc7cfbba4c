"""Histogram of user pairs by number of co-rated items, without enumerating most pairs.

Pairs with no overlap are counted by subtraction from the total, U * (U - 1) / 2. For pairs that
share only one hot item, the cosine is the product of two weights, so their stats follow from
aggregates over that item's raters. All other pairs are enumerated, and their contributions to these
two counts are subtracted.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from tastekin.functions.ratings import DECIMALS
from tastekin.operators.census import Census
from tastekin.operators.hubs import (
    get_hot_item_weights,
    get_hub_columns,
    iter_hub_products,
    add_cell_links,
    dot_products_and_overlap,
)
from tastekin.operators.overlap import Overlap
from tastekin.operators.similarity import cosine, build_user_overlap
from tastekin.operators.strips import Strip, round_scores
from tastekin.sources.scratch import materialize

BYTES_PER_SIMILARITY = 8

PAIR_STATS_SCHEMA = "n_common bigint, n_pairs bigint, n_positive bigint, n_negative bigint, strength double"

# A product of two weights can only be rounded to 0 if one of them is below this.
_NEAR_ZERO_THRESHOLD = 10 ** (-DECIMALS / 2)


def _aggregate_pair_stats(
    n_common: np.ndarray, similarity: np.ndarray
) -> list[np.ndarray]:
    n_pairs = np.bincount(n_common)
    bins = np.flatnonzero(n_pairs)
    metrics = (similarity > 0, similarity < 0, np.abs(similarity))
    return [
        bins,
        n_pairs[bins],
        *(np.bincount(n_common, metric)[bins] for metric in metrics),
    ]


def tally_by_overlap(strip: Strip) -> list[np.ndarray]:
    """Aggregate a strip's pairs by overlap size into the ``PAIR_STATS_SCHEMA`` columns."""
    return _aggregate_pair_stats(strip.n_common, cosine(strip))


def _pair_stats_excluding_hot_items(strip: Strip) -> list[np.ndarray]:
    """Return a strip's pair stats, minus what was already counted for each shared hot item."""
    products, n_common = dot_products_and_overlap(strip)
    hot_products = np.concatenate(
        [product[~np.isnan(product)] for product in iter_hub_products(strip)]
    )
    hot_bins, *hot_stats = _aggregate_pair_stats(
        np.ones(len(hot_products), int), hot_products
    )
    corrections = [hot_bins, *map(np.negative, hot_stats)]
    return list(
        map(
            np.append,
            _aggregate_pair_stats(n_common, round_scores(products)),
            corrections,
        )
    )


def _hot_item_pair_stats(hot_entries: DataFrame) -> DataFrame:
    """Compute stats for all pairs of each hot item's raters, assuming they share no other item."""
    return (
        hot_entries.groupBy("link")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(weight > 0) AS fans"),
            expr("count_if(weight < 0) AS critics"),
            expr("(pow(sum(abs(weight)), 2) - sum(weight * weight)) / 2 AS strength"),
        )
        .selectExpr(
            "1L AS n_common",
            "n * (n - 1) div 2 AS n_pairs",
            "(fans * (fans - 1) + critics * (critics - 1)) div 2 AS n_positive",
            "fans * critics AS n_negative",
            "strength",
        )
    )


def _add_hot_item_links(
    entries: DataFrame, weights: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Add synthetic links to one side to match the pairs that the hot item stats would miscount.

    Users who share several hot items match on the less popular ones, so no user needs a link for
    their most popular one. A rater with a near-zero weight is paired with all the item's other
    raters, because rounding determines the sign of each of those similarities.
    """
    cells, has_hotter_item = [], lit(False)
    for name in get_hub_columns(weights.columns):
        is_rated = col(name).isNotNull()
        magnitude = F.abs(name)
        cells += [
            when(is_rated & has_hotter_item, f"{name} and a bigger hit"),
            when(
                (magnitude > 0) & (magnitude < _NEAR_ZERO_THRESHOLD),
                f"{name} with a faint {side}",
            ),
            when(is_rated, f"{name} with a faint {other_side}"),
        ]
        has_hotter_item |= is_rated
    user_cells = weights.select("user_id", explode(array_compact(array(*cells))))
    linked = add_cell_links(entries, user_cells, weights)
    return materialize(linked.withColumnRenamed("user_id", side), side)


def _compute_pair_stats(vectors: DataFrame, census: Census) -> DataFrame:
    """Return partial stats that sum to the totals for all unordered pairs with a co-rated item."""
    weight_expr = "unit_deviation AS weight"
    if not census.hits:
        overlap = build_user_overlap(
            vectors, weight_expr, pair_rule=np.less, work=census.work
        )
        return overlap.reduce(tally_by_overlap, PAIR_STATS_SCHEMA)
    entries = vectors.selectExpr("user_id", "item_id AS link", weight_expr)
    is_hot = col("link").isin(*census.hits)
    weights = get_hot_item_weights(vectors, census.hits)
    subjects = _add_hot_item_links(
        entries.filter(~is_hot), weights, "subject", "partner"
    )
    partners = _add_hot_item_links(
        entries.filter(~is_hot), weights, "partner", "subject"
    )
    pair_stats = Overlap(subjects, partners, np.less).reduce(
        _pair_stats_excluding_hot_items, PAIR_STATS_SCHEMA
    )
    return pair_stats.unionByName(_hot_item_pair_stats(entries.filter(is_hot)))


def build_histogram(
    pair_stats: DataFrame, n_users: int, times_met: int = 1
) -> DataFrame:
    """Build the histogram from pair stats that count each overlapping pair ``times_met`` times."""
    bin_deltas = pair_stats.selectExpr(
        "stack(2, n_common, n_pairs, n_positive, n_negative, strength, 0L, -n_pairs, 0L, 0L, 0D)"
    )
    total_pairs = times_met * n_users * (n_users - 1) // 2
    one_row = pair_stats.sparkSession.range(0, 1, 1, 1)
    count_columns = ("n_pairs", "n_positive", "n_negative")
    return (
        bin_deltas.union(one_row.selectExpr("0L", f"{total_pairs}L", "0L", "0L", "0D"))
        .toDF(*pair_stats.columns)
        .groupBy("n_common")
        .agg(
            *(expr(f"sum({name}) div {times_met} AS {name}") for name in count_columns),
            expr(
                "try_divide(greatest(sum(strength), 0), sum(n_pairs)) AS mean_abs_similarity"
            ),
        )
        .filter("n_pairs > 0")
    )


def compute_overlap_histogram(
    vectors: DataFrame, census: Census | None = None
) -> DataFrame:
    """Count unordered user pairs by number of co-rated items, with cosine sign and magnitude stats.

    All counts are exact. Cosines of pairs that share only one hot item are not rounded, which can
    shift the mean absolute similarity by half a unit in the ninth decimal place.
    """
    census = census or Census.of(vectors)
    return build_histogram(_compute_pair_stats(vectors, census), census.n_users)


def compute_similarity_workload(histogram: DataFrame) -> DataFrame:
    """Summarize an overlap histogram in one row: products per ordered pair and bytes to store."""
    mean = "sum(double(n_pairs) * n_common) / sum(n_pairs)"
    mean_square = "sum(double(n_pairs) * n_common * n_common) / sum(n_pairs)"
    return histogram.selectExpr(
        "2 * coalesce(sum(n_pairs), 0) AS n_pairs",
        "min(n_common) AS min_common",
        "max(n_common) AS max_common",
        f"{mean} AS mean_common",
        f"sqrt(abs({mean_square} - pow({mean}, 2))) AS std_common",
        f"2 * {BYTES_PER_SIMILARITY} * coalesce(sum(n_positive + n_negative), 0) AS nonzero_bytes",
    )
