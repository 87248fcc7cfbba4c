"""Score documents with a stupid-backoff language model (Brants et al. 2007).

For each order, the n-grams of all documents are hash-partitioned. Within each partition, counts are
aggregated and joined back to the n-grams in a single sorted pass. Each word is then scored using
the longest observed n-gram, and the log scores are summed per document. No table is broadcast,
sampled or pruned.

A corpus has as many n-grams as words, so three optimizations limit shuffle size:

* Documents are grouped into blocks, and n-grams are deduplicated within each block, so even the
  most frequent n-gram does not become a hot key.
* A block's n-grams are packed into one row per partition. Counts are shuffled back by their slot
  index in the block, without the n-gram itself.
* Orders are processed sequentially, and shuffle files are cleaned up after each one.

N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tastekin.llm.documents import text_column
from tastekin.llm.words import (
    as_lists,
    hash_ngrams,
    map_blocks,
    segment_ids,
    segment_positions,
    split_words,
)
from tastekin.operators.joins import union_all
from tastekin.operators.partitioning import partition_count, task_count
from tastekin.sources.scratch import shuffle_cleanup, materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NGRAMS_PER_PARTITION = 2**20
# Pseudocount for out-of-vocabulary words.
_UNSEEN_COUNT = 0.5


def _encode_blocks(
    documents: DataFrame, counted: bool, scored: bool, block_bytes: int
) -> DataFrame:
    """Return one row per block of documents, with words dictionary-encoded as indices into hashes."""

    def encode_block(block: pa.RecordBatch) -> Iterator[dict]:
        words = split_words(block["text"], _SEPARATORS)
        yield {
            "doc_ids": as_lists(block["doc_id"], np.array([len(block)])),
            "n_words": [len(words.codes)],
            "lengths": [words.lengths.tobytes()],
            "hashes": [words.hashes().tobytes()],
            "codes": [words.codes.tobytes()],
        }

    texts = documents.select(col("doc_id").cast("bigint"), text_column().alias("text"))
    schema = "doc_ids array<bigint>, n_words bigint, lengths binary, hashes binary, codes binary"
    flag_columns = {"counted": lit(counted), "scored": lit(scored)}
    return map_blocks(texts, encode_block, schema, block_bytes).withColumns(
        flag_columns
    )


def _decode(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its word hashes and per-document word counts."""
    hashes = np.frombuffer(block["hashes"], np.uint64)[
        np.frombuffer(block["codes"], np.int32)
    ]
    return hashes, np.frombuffer(block["lengths"], np.int64)


def _partition_ngrams(blocks: DataFrame, n: int, n_partitions: int) -> DataFrame:
    """Hash-partition each block's distinct n-grams into ``part, block, first_slot, grams, times``.

    A slot is an n-gram's index among the distinct n-grams of its block, sorted by hash.
    """

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            grams, counts = np.unique(
                hash_ngrams(*_decode(block), n)[1], return_counts=True
            )
            partition_ids, sizes = np.unique(
                ((grams >> 32) + 2**31) * n_partitions >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "part": partition_ids.astype(np.int32),
                    "block": np.full(len(partition_ids), block["block"]),
                    "first_slot": np.cumsum(sizes) - sizes,
                    "grams": as_lists(grams, sizes),
                    "times": as_lists(
                        (counts * block["counted"]).astype(np.int32), sizes
                    ),
                }
            )

    schema = "part int, block bigint, first_slot bigint, grams array<bigint>, times array<int>"
    return blocks.drop("doc_ids").mapInArrow(partition_batches, schema)


def _sum_counts_by_ngram(grams: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Sum ``times`` by n-gram and return the group total for each input entry."""
    sort_indices = _argsort_hashes(grams)
    grams = grams[sort_indices]
    group_starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.add.reduceat(times[sort_indices], group_starts, dtype=np.int64)
    totals = np.empty(len(grams), np.int64)
    totals[sort_indices] = np.repeat(counts, np.diff(group_starts, append=len(grams)))
    return totals


def _count_partition_ngrams(rows: pa.Table) -> pa.Table:
    """For each block in a partition, return counts from other blocks with delta-encoded slots."""
    grams, block_counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("grams", "times")
    )
    other_block_counts = _sum_counts_by_ngram(grams, block_counts) - block_counts
    shared_indices = np.flatnonzero(other_block_counts)
    row_offsets = np.append(
        0, np.cumsum(pc.list_value_length(rows["grams"]).to_numpy())
    )
    shared_offsets = np.searchsorted(shared_indices, row_offsets)
    sizes = np.diff(shared_offsets)
    slots = shared_indices + np.repeat(
        rows["first_slot"].to_numpy() - row_offsets[:-1], sizes
    )
    slot_deltas = np.diff(slots, prepend=0)
    starts = shared_offsets[:-1][sizes > 0]
    slot_deltas[starts] = slots[starts]
    columns = {
        "block": rows["block"],
        "steps": as_lists(slot_deltas.astype(np.int32), sizes),
        "counts": as_lists(other_block_counts[shared_indices], sizes),
    }
    return pa.table(columns).filter(sizes > 0)


def _count_shared_ngrams(blocks: DataFrame, n: int, n_words: int) -> DataFrame:
    """Count each block's shared n-grams in other blocks, returning ``n, block, steps, counts``."""
    spark = blocks.sparkSession
    n_partitions = partition_count(spark, n_words, _NGRAMS_PER_PARTITION)
    shared_counts = (
        _partition_ngrams(blocks, n, n_partitions)
        .repartitionById(task_count(spark, n_partitions), "part")
        .groupBy("part")
        .applyInArrow(
            _count_partition_ngrams,
            "block bigint, steps array<int>, counts array<bigint>",
        )
    )
    with shuffle_cleanup(spark):
        return materialize(shared_counts, f"counts-{n}").withColumn("n", lit(n))


def _leave_one_out_counts(block: dict, shared_counts: pa.Table, n: int) -> np.ndarray:
    """For the n-gram ending at each word of a block, count its occurrences in other documents."""
    word_hashes, lengths = _decode(block)
    starts, grams = hash_ngrams(word_hashes, lengths, n)
    sort_indices = _argsort_hashes(grams)
    starts = starts[sort_indices]
    grams = grams[sort_indices]
    is_new_ngram = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    block_counts = np.diff(np.flatnonzero(is_new_ngram), append=len(grams))
    totals = block_counts * block["counted"]

    shared_counts = shared_counts.filter(pc.field("n") == n)
    sizes = pc.list_value_length(shared_counts["steps"]).to_numpy()
    delta_cumsum = np.append(
        0, np.cumsum(pc.list_flatten(shared_counts["steps"]).to_numpy(), dtype=np.int64)
    )
    shared_slots = delta_cumsum[1:] - np.repeat(
        delta_cumsum[np.cumsum(sizes) - sizes], sizes
    )
    totals[shared_slots] += pc.list_flatten(shared_counts["counts"]).to_numpy()

    is_new_ngram_or_doc = is_new_ngram | (
        np.diff(segment_ids(lengths)[starts], prepend=-1) != 0
    )
    in_doc_counts = np.diff(np.flatnonzero(is_new_ngram_or_doc), append=len(grams))
    counts = np.zeros(len(word_hashes))
    counts[starts + n - 1] = np.repeat(totals, block_counts) - np.repeat(
        in_doc_counts * block["counted"], in_doc_counts
    )
    return counts


def _argsort_hashes(grams: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of hashes. Presorting by the high bits does most of the work."""
    index_mask = 2 ** len(grams).bit_length() - 1
    sort_indices = np.sort(grams & ~index_mask | np.arange(len(grams))) & index_mask
    return sort_indices[np.argsort(grams[sort_indices], kind="stable")]


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return ``doc_id, n_words, n_unseen, log_score, perplexity`` for each input row.

    N-gram counts come from ``corpus``. If it is omitted, documents are scored with leave-one-out
    counts, since including a document's own counts would mark all of its n-grams as seen.
    Duplicate rows are treated as separate documents.

    A word's score is its n-gram count divided by the count of the n-gram's history. For an unseen
    n-gram, it is ``backoff`` times the score at the next lower order. ``log_score`` is the sum of
    the log10 scores. Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased.
    Null texts and texts without words have a ``log_score`` of 0 and a null ``perplexity``.
    Long texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    blocks = _encode_blocks(documents, corpus is None, True, block_bytes)
    if corpus is not None:
        blocks = blocks.union(_encode_blocks(corpus, True, False, block_bytes))
    # Materialize the blocks: recomputation could change their boundaries and invalidate the slots.
    blocks = materialize(
        blocks.withColumn("block", monotonically_increasing_id()), "word-blocks"
    )
    n_words, n_corpus_words = blocks.selectExpr(
        "zeroifnull(sum(n_words))", "zeroifnull(sum(n_words) FILTER (WHERE counted))"
    ).first()
    counts = union_all(
        _count_shared_ngrams(blocks, n, n_words) for n in range(order, 0, -1)
    )

    def score_block(rows: pa.Table, shared_counts: pa.Table) -> pa.Table:
        (block,) = rows.to_pylist()
        lengths = _decode(block)[1]
        doc_indices = segment_ids(lengths)
        word_positions = segment_positions(lengths)
        lower_order_counts = _leave_one_out_counts(block, shared_counts, 1)
        n_unseen = np.bincount(
            doc_indices[lower_order_counts == 0], minlength=len(lengths)
        )
        n_other_words = np.maximum(n_corpus_words - lengths * block["counted"], 1)
        scores = (
            np.maximum(lower_order_counts, _UNSEEN_COUNT) / n_other_words[doc_indices]
        )
        for n in range(2, order + 1):
            ngram_counts = _leave_one_out_counts(block, shared_counts, n)
            scores[word_positions >= n - 1] *= backoff
            seen = np.flatnonzero(ngram_counts)
            scores[seen], lower_order_counts = (
                ngram_counts[seen] / lower_order_counts[seen - 1],
                ngram_counts,
            )
        log_scores = [
            logs.sum() for logs in np.split(np.log10(scores), np.cumsum(lengths)[:-1])
        ]
        columns = [
            pa.array(block["doc_ids"], pa.int64()),
            lengths,
            n_unseen,
            log_scores,
        ]
        return pa.table(columns, ["doc_id", "n_words", "n_unseen", "log_score"])

    blocks_to_score = blocks.filter("scored")
    if corpus is not None:
        counts = counts.join(blocks_to_score.select("block"), "block", "left_semi")
    schema = "doc_id bigint, n_words bigint, n_unseen bigint, log_score double"
    scored = (
        blocks_to_score.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return scored.withColumn(
        "perplexity", expr("pow(10, -try_divide(log_score, n_words))")
    )
