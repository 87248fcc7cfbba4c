"""Near-duplicate detection using SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints within Hamming distance r share a variant that each reaches by flipping at most
ceil(r / 2) bits. Every distinct fingerprint is therefore exploded into all variants within that
radius, and shuffling by variant co-locates near duplicates. The number of fingerprints per variant
is bounded by the ball size (65 for r = 2), however many exact or near duplicates the corpus has.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, explode, expr, first
from xxhash import xxh64_intdigest

from tastekin.llm.documents import (
    document_key,
    pack_columns,
    text_column,
    unpack_columns,
)
from tastekin.llm.words import as_bytes, make_text_udf
from tastekin.operators.graph import connected_components
from tastekin.operators.joins import skew_safe_join
from tastekin.operators.partitioning import partition_count, task_count
from tastekin.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_VARIANTS_PER_TASK = 2**22


def _compute_fingerprint(text: bytes, shingle_size: int) -> np.int64:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_size, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    counts = [
        np.bincount(byte, minlength=256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(np.array(counts) @ _BITS_OF_BYTE > len(hashes) / 2).view(
        np.int64
    )[0]


def simhash(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute a non-null text's SimHash: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. Repeated shingles count each
    time. A text shorter than a shingle forms one shingle; a text without words has fingerprint 0.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text_bytes, shingle_size)
                for text_bytes in as_bytes(texts)
            ],
            pa.int64(),
        )

    return make_text_udf(simhash_batch, "bigint")(text)


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array of all 64-bit masks with at most ``radius`` bits set."""
    bit_sets = (bits for n in range(radius + 1) for bits in combinations(range(64), n))
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
    return expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct edges ``a, b`` connecting all ``fingerprint`` values within ``max_distance``.

    Fingerprints sharing a variant are paired only with the one closest to that variant. This
    preserves connectivity: if the variant is the midpoint of two near duplicates, the closest
    fingerprint is within ``max_distance`` of both.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError(
            "max_distance must be from 0 to 4; wider balls are too large to emit"
        )
    radius = (max_distance + 1) // 2
    spark = fingerprints.sparkSession
    n_partitions = partition_count(
        spark, fingerprints.count() * 64**radius, _VARIANTS_PER_TASK
    )
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(task_count(spark, n_partitions), "fingerprint")
        .select("fingerprint", explode(_hamming_ball_masks(radius)).alias("flips"))
        .selectExpr("fingerprint ^ flips AS variant", "flips")
    )
    distance_window = Window.partitionBy("variant").orderBy(bit_count("flips"), "flips")
    return (
        variants.withColumn("closest", first("flips").over(distance_window))
        .filter(f"bit_count(flips ^ closest) BETWEEN 1 AND {max_distance}")
        .selectExpr("variant ^ flips AS one", "variant ^ closest AS other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
        .distinct()
    )


def _label_components(
    documents: DataFrame, shingle_size: int, max_distance: int
) -> DataFrame:
    """Return ``document, fingerprint, label`` per row, with one label per connected component."""
    fingerprint = simhash(text_column(), shingle_size).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key(), fingerprint), "fingerprints"
    )
    labels = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    labelled_df = skew_safe_join(fingerprints, labels, "fingerprint", "left")
    return materialize(
        labelled_df.withColumn("label", coalesce("label", "fingerprint")), "groups"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts have
    fingerprint 0 and are linked as usual. Null ids are returned but ignored when choosing the
    component id. Long texts are hashed in full, duplicate rows are preserved, other columns are
    ignored, and empty input gives no rows.
    """
    labelled_df = _label_components(documents, shingle_size, max_distance)
    component_ids = labelled_df.groupBy("label").agg(
        F.min("document.id").alias("component_id")
    )
    joined_df = skew_safe_join(labelled_df, component_ids, "label")
    return joined_df.selectExpr("document.id AS doc_id", "fingerprint", "component_id")


def deduplicate_documents(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per near-duplicate group, choosing the smallest id with nulls last."""
    min_document = expr(
        "min_by(document, struct(document.id IS NULL, document)) AS document"
    )
    canonical_keys = (
        _label_components(documents, shingle_size, max_distance)
        .groupBy("label")
        .agg(min_document)
    )
    # Duplicate rows are dropped map-side, before the shuffle that the join reuses.
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy("document.id")
    )
    distinct_df = (
        pack_columns(documents, document_key())
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return unpack_columns(distinct_df.join(canonical_keys, "document", "left_semi"))
