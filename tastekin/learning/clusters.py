"""Cluster users with similar taste using spherical k-means on their sparse unit vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from tastekin.functions.hashing import hash_bucket
from tastekin.operators.joins import skew_safe_join
from tastekin.sources.scratch import materialize


def cluster_users(
    vectors: DataFrame, n_clusters: int = 8, n_iterations: int = 4
) -> DataFrame:
    """Cluster users and return ``user_id, n_items, cluster_id``.

    ``cluster_id`` is null for users whose deviations are all 0.

    Users are initially assigned by hash, then reassigned to the centroid with the highest cosine
    similarity. Centroids are stored as a table with one row per movie, so neither users nor movies
    need to fit on a single node. Each user's own vector is subtracted from their centroid when
    scoring; otherwise self-similarity would keep them in their arbitrary initial cluster.
    """
    entries = vectors.filter("unit_deviation != 0").select(
        "user_id", "item_id", "unit_deviation"
    )
    n_users, n_items = entries.agg(
        count_distinct("user_id"), count_distinct("item_id")
    ).first()
    cluster_ids = range(n_clusters)
    assignments = entries.select("user_id").distinct()
    assignments = assignments.withColumn(
        "cluster_id", hash_bucket("user_id", n_clusters)
    )
    nearest_cluster_expr = (
        "int(array_position(cosines, array_max(cosines)) - 1) AS cluster_id"
    )
    for _ in range(n_iterations):
        assigned_entries = skew_safe_join(
            entries, assignments, "user_id", table_rows=n_users
        )
        sum_exprs = (
            f"sum(if(cluster_id = {c}, unit_deviation, 0)) AS centre_{c}"
            for c in cluster_ids
        )
        centroids = materialize(
            assigned_entries.groupBy("item_id").agg(*map(expr, sum_exprs)), "centres"
        )
        norms = centroids.selectExpr(
            *(f"sqrt(sum(pow(centre_{c}, 2)))" for c in cluster_ids)
        ).first()
        cosine_exprs = ", ".join(
            f"(sum(unit_deviation * centre_{c}) - int(cluster_id = {c})) / {norms[c] or 1.0}D"
            for c in cluster_ids
        )
        assignments = (
            skew_safe_join(assigned_entries, centroids, "item_id", table_rows=n_items)
            .groupBy("user_id", "cluster_id")
            .agg(expr(f"array({cosine_exprs}) AS cosines"))
            .selectExpr("user_id", nearest_cluster_expr)
        )
        assignments = materialize(assignments, "members")
    item_counts = vectors.groupBy("user_id").agg(count("*").alias("n_items"))
    return item_counts.join(assignments, "user_id", "left")
