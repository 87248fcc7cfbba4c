"""Near-duplicate user detection with MinHash LSH, which avoids comparing every overlapping pair."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, expr

from tastekin.functions.hashing import hash_bucket
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.overlap import Overlap
from tastekin.operators.partitioning import spread
from tastekin.operators.similarity import rated_sets
from tastekin.operators.strips import Strip
from tastekin.sources.scratch import materialize

# Users with identical movie sets are grouped into chunks of about this size.
_CHUNK_SIZE = 1000

# Spark's code generation handles an aggregation of this many bands well, but not of all bands.
_BANDS_PER_BATCH = 8

# Columns that together identify a movie set, and the 64-bit words of its 256-bit bitmap.
_FINGERPRINT_COLUMNS = ["set_size", "low_hash", "high_hash"]
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]


def _compute_signatures(sets: DataFrame) -> DataFrame:
    """Compute each user's set fingerprint and a bitmap in which each movie toggles one bit."""
    word = f"pmod(hash(item_id), {len(_BITMAP_COLUMNS)})"
    bit = "shiftleft(1L, pmod(hash(item_id, 1), 64))"
    bitmap_exprs = [
        f"bit_xor(if({word} = {i}, {bit}, 0)) AS {name}"
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    return sets.groupBy("user_id", "set_size").agg(
        expr("bit_xor(xxhash64(item_id, 'low')) AS low_hash"),
        expr("bit_xor(xxhash64(item_id, 'high')) AS high_hash"),
        *map(expr, bitmap_exprs),
    )


def _assign_minhash_buckets(
    sets: DataFrame, bands: int, rows_per_band: int
) -> DataFrame:
    """Return ``user_id, link`` per band, where ``link`` is the LSH bucket of the band's min-hashes."""
    minhash_exprs = (
        ", ".join(f"min(xxhash64(seed, {band}, {row}))" for row in range(rows_per_band))
        for band in range(_BANDS_PER_BATCH)
    )
    buckets_sql = ", ".join(f"xxhash64({band_hashes})" for band_hashes in minhash_exprs)
    grouped = (
        sets.selectExpr(
            "*", f"explode(sequence({bands}, 1, -{_BANDS_PER_BATCH})) AS bands_left"
        )
        .selectExpr("*", "xxhash64(item_id, bands_left) AS seed")
        .groupBy("user_id", "bands_left")
        .agg(expr(f"slice(array({buckets_sql}), 1, bands_left) AS buckets"))
    )
    return materialize(grouped, "buckets").selectExpr(
        "user_id", "explode(buckets) AS link"
    )


def _prune_candidate_pairs(strip: Strip, threshold: float) -> list[np.ndarray]:
    """Return the pairs that pass the size and bitmap filters, with the smaller set's user first."""
    (a, b), size_a, size_b = (
        strip.ids(),
        strip.of_subject("set_size"),
        strip.of_partner("set_size"),
    )
    bitmap_xor = [
        np.uint64(strip.of_subject(name) ^ strip.of_partner(name))
        for name in _BITMAP_COLUMNS
    ]
    min_mismatches = np.maximum(
        np.bitwise_count(bitmap_xor).sum(axis=0), np.abs(size_a - size_b)
    )
    total_sizes = size_a + size_b
    mask = (total_sizes - min_mismatches) / (total_sizes + min_mismatches) >= threshold
    smaller, larger = np.where(size_a <= size_b, (a, b), (b, a))
    return [smaller[mask], larger[mask], total_sizes[mask]]


def _generate_candidates(
    representatives: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return ``user_id, other_id, sizes`` for representatives that share a bucket and pass pruning."""
    shared_buckets = materialize(
        buckets.groupBy("link").count().filter("count > 1"), "shared-buckets"
    )
    entries = skew_safe_join(buckets, shared_buckets, "link", "left_semi").join(
        representatives, "user_id"
    )
    entries = entries.selectExpr(
        "user_id AS subject", "link", "set_size", *_BITMAP_COLUMNS
    )
    entries = materialize(entries, "bucket-entries")
    return Overlap(
        entries, entries.withColumnRenamed("subject", "partner"), np.less
    ).reduce(
        partial(_prune_candidate_pairs, threshold=threshold),
        "user_id bigint, other_id bigint, sizes bigint",
    )


def _expand_to_member_pairs(similar_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of representatives into member pairs, exploding one pair of chunks per row."""
    chunk_id = hash_bucket("user_id", expr(f"ceil(group_size / {_CHUNK_SIZE})"))
    chunks = members.groupBy("leader", chunk_id).agg(collect_list("user_id"))
    chunk_pairs = skew_safe_join(
        chunks.toDF("user_id", "pack", "ones"), similar_pairs, "user_id"
    )
    chunk_pairs = skew_safe_join(
        chunk_pairs, chunks.toDF("other_id", "other_pack", "others"), "other_id"
    )
    return (
        spread(chunk_pairs, "user_id", "pack", "other_id", "other_pack")
        .withColumn("a", explode("ones"))
        .withColumn("b", explode("others"))
        .filter("user_id != other_id OR a < b")
        .selectExpr(
            "least(a, b) AS user_a",
            "greatest(a, b) AS user_b",
            "n_common",
            "similarity",
        )
    )


def find_near_duplicate_users(
    ratings: DataFrame, threshold: float = 0.5, bands: int = 48, rows_per_band: int = 3
) -> DataFrame:
    """Find pairs ``user_a < user_b`` whose movie sets have Jaccard similarity of at least ``threshold``.

    Users with identical sets are deduplicated to one representative (``leader``) before the search.
    MinHash LSH generates candidate pairs of representatives, which are then verified exactly. The
    default false negative rate is 1 in 600 at similarity 0.5, and lower above that.
    """
    sets = rated_sets(ratings)
    signatures = materialize(_compute_signatures(sets), "signatures")
    groups = signatures.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min("user_id").alias("leader"), count("*").alias("group_size")
    )
    members = skew_safe_join(
        signatures, materialize(groups, "equal-sets"), _FINGERPRINT_COLUMNS
    )
    representatives = members.filter("user_id = leader")

    candidates = _generate_candidates(
        representatives, _assign_minhash_buckets(sets, bands, rows_per_band), threshold
    )
    probes = skew_safe_join(sets, materialize(candidates, "candidates"), "user_id")
    other_sets = sets.selectExpr("user_id AS other_id", "item_id")
    similar_pairs = (
        skew_safe_join(probes, other_sets, ["other_id", "item_id"], "left_semi")
        .groupBy("user_id", "other_id", "sizes")
        .agg(
            expr("count(*) AS n_common"),
            expr("count(*) / (sizes - count(*)) AS similarity"),
        )
        .filter(col("similarity") >= threshold)
        .drop("sizes")
    )
    self_pairs = representatives.filter("group_size > 1").selectExpr(
        "user_id", "user_id", "set_size", "1D"
    )
    return _expand_to_member_pairs(similar_pairs.union(self_pairs), members)
