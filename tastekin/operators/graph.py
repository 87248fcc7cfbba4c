"""Graph algorithms over the user neighbour table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit

from tastekin.operators.joins import skew_safe_join
from tastekin.operators.neighbours import count_users
from tastekin.sources.scratch import IterationScratchTable, materialize

# Number of passes chained in one Spark plan before the result is materialized.
_PASSES_PER_PLAN = 7


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map ``column`` through the ``node, label`` lookup table, leaving unmatched values unchanged."""
    labelled = skew_safe_join(df, labels.toDF(column, "new_label"), column, "left")
    return labelled.withColumn(column, coalesce("new_label", column)).drop("new_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for the endpoints of edges ``a, b``, with one label per component.

    Each pass merges every node into the lowest-hash node in its neighbourhood, then continues on the
    contracted graph. That shrinks any component by a constant factor, so even a long chain takes
    only O(log n) passes (randomised contraction, Boegeholz et al. 2020).
    """
    mappings = []
    edges_table = IterationScratchTable("edges")
    edges = edges_table.replace(edges.toDF("a", "b"))
    while not (mappings and edges.isEmpty()):
        parents = (
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(expr(f"min_by(near, xxhash64(near, {len(mappings)})) AS label"))
        )
        ancestors = _relabel(_relabel(parents, "label", parents), "label", parents)
        mappings.append(materialize(ancestors, "merges"))
        edges = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1]).filter(
            "a != b"
        )
        edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        edges = edges_table.replace(edges)
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "label", labels)
    return labels


def detect_communities(neighbours: DataFrame, users: DataFrame) -> DataFrame:
    """Group ``users`` into connected components of mutual neighbours with positive similarity.

    Each community is identified by its smallest user id.
    """
    mutual_edges = (
        neighbours.filter("similarity > 0")
        .groupBy(least("user_id", "neighbour_id"), greatest("user_id", "neighbour_id"))
        .count()
        .filter("count = 2")
        .drop("count")
    )
    members = users.selectExpr("user_id", "user_id AS label")
    members = materialize(
        _relabel(members, "label", connected_components(mutual_edges)), "members"
    )
    communities = members.groupBy("label").agg(
        F.min("user_id").alias("community_id"), count("*").alias("community_size")
    )
    return skew_safe_join(members, communities, "label").drop("label")


def compute_pagerank(
    neighbours: DataFrame,
    users: DataFrame,
    passes: int = 20,
    damping_factor: float = 0.85,
) -> DataFrame:
    """Compute PageRank for ``users`` on the similarity-weighted neighbour graph, scaled to mean 1.

    Similarity is symmetric, so a user with no outgoing edge of positive similarity has no incoming
    edge either. These dangling nodes all have the same ``base_score``, so the rank they redistribute
    can be derived from that scalar instead of aggregating the table in every pass.
    """
    edge_weight = col("similarity") / F.sum("similarity").over(
        Window.partitionBy("user_id")
    )
    edges = neighbours.filter("similarity > 0").withColumn("share", edge_weight)
    edges = materialize(edges.select("user_id", "neighbour_id", "share"), "edges")
    dangling_fraction = 1 - count_users(edges) / max(users.count(), 1)

    base_score = 1.0
    scored_edges = edges.withColumn("gain", lit(0.0))
    contributions_table = IterationScratchTable("received")
    for iteration in range(1, passes + 1):
        contributions = scored_edges.groupBy(expr("neighbour_id AS user_id")).agg(
            expr("count(*) AS n_followers"),
            expr(
                f"{damping_factor}D * sum(share * ({base_score}D + coalesce(gain, 0))) AS gain"
            ),
        )
        base_score = (
            1 - damping_factor + damping_factor * base_score * dangling_fraction
        )
        if iteration % _PASSES_PER_PLAN == 0 and iteration < passes:
            contributions = contributions_table.replace(contributions)
        # Out-degree is at most k, so all passes in a plan can reuse one shuffle of the edges.
        scored_edges = edges.join(contributions.hint("shuffle_hash"), "user_id", "left")
    return users.join(contributions, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(n_followers, 0) AS n_followers",
        f"{base_score}D + coalesce(gain, 0) AS influence",
    )
