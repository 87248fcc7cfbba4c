"""Order subjects for data locality, so that subjects with the same links are adjacent.

A link's data must be shuffled to every block of subjects that uses it. When blocks are contiguous
ranges of this ordering, most links are used by only one or two, regardless of the number of blocks.

Each subject is represented by a few *anchors*: its longest link in each hash bucket. Label
propagation between subjects and anchors then assigns *communities*. A globally popular link is
outvoted by the other anchors, so it does not cluster unrelated subjects. The ordering affects only
shuffle volume, never results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, mode

from tastekin.functions.hashing import hash_bucket, uniform
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.ranking import add_running_totals
from tastekin.sources.scratch import materialize

_NUM_ANCHORS = 8
_VOTING_ROUNDS = 2


def assign_communities(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each subject to a community, returning ``subject, community, load, longest``.

    ``entries`` has ``subject, link`` and ``links`` has ``link, length``. ``load`` is the total
    length of the subject's links, and ``longest`` is the maximum.
    """
    anchors = (
        skew_safe_join(
            entries.select("subject", "link"), links.select("link", "length"), "link"
        )
        .groupBy("subject", hash_bucket("link", _NUM_ANCHORS).alias("kind"))
        .agg(
            expr("max_by(link, length) AS anchor"),
            expr("sum(length) AS load"),
            expr("max(length) AS longest"),
        )
    )
    anchors = materialize(anchors.drop("kind"), "anchors")
    subjects = _assign_majority_community(
        anchors.withColumn("community", uniform("seed", "anchor"))
    )
    for _ in range(_VOTING_ROUNDS):
        anchor_communities = (
            subjects.selectExpr("explode(anchors) AS anchor", "community")
            .groupBy("anchor", "community")
            .count()
            .groupBy("anchor")
            .agg(expr("max_by(community, count - community) AS community"))
        )
        subjects = _assign_majority_community(
            skew_safe_join(anchors, anchor_communities, "anchor")
        )
    return subjects.drop("anchors")


def _assign_majority_community(anchors: DataFrame) -> DataFrame:
    """Assign each subject its anchors' most common community label, a number from 0 to 1."""
    return (
        anchors.repartition("subject")
        .groupBy("subject")
        .agg(
            mode("community", deterministic=True).alias("community"),
            expr("sum(load) AS load"),
            expr("max(longest) AS longest"),
            expr("collect_list(anchor) AS anchors"),
        )
    )


def add_load_offsets(subjects: DataFrame, *group_keys: str) -> DataFrame:
    """Add ``load_before`` to the output of :func:`assign_communities`.

    This is the exclusive running total of ``load`` within each ``group_keys`` group.
    """
    totals = add_running_totals(
        subjects, ["community", "subject"], group_keys, load_before=col("load")
    )
    return totals.withColumn("load_before", expr("load_before - load"))
