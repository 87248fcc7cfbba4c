"""Detect benchmark contamination in a corpus using a set-similarity join with prefix filtering.

Each item is split into sliding word windows, represented as sets of (shingle, offset) pairs. A
passage containing t of a window's n shingles must contain at least one of any n - t + 1 of them, so
only the n - t + 1 rarest in the corpus are used as join keys. Candidates are kept if the window
fits within the document, then verified word by word. Hashes are only used for candidate generation.

The search scans the corpus twice and never shuffles it. A size-capped Bloom filter discards nearly
all shingles map-side; a benchmark that exceeds its capacity only raises the false positive rate.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from tastekin.llm.documents import (
    document_key,
    pack_columns,
    text_column,
    unpack_columns,
)
from tastekin.llm.words import (
    TokenisedTexts,
    as_lists,
    hash_ngrams,
    map_blocks,
    segment_ids,
    segment_positions,
    split_words,
    make_text_udf,
)
from tastekin.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_FILTER_BITS_PER_SHINGLE = 256
_MAX_FILTER_BITS = 2**28


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct ``item_id, window`` rows, with each window as space-separated words."""
    lowercase_text = translate(
        text_column(), string.ascii_uppercase, string.ascii_lowercase
    )
    start_expr = (
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start"
    )
    return (
        benchmark.select(
            "item_id", regexp_extract_all(lowercase_text, lit(_WORD), 0).alias("words")
        )
        .filter("size(words) > 0")
        .selectExpr("cast(item_id AS string)", "words", start_expr)
        .selectExpr(
            "item_id", f"array_join(slice(words, start, {window_words}), ' ') AS window"
        )
        .distinct()
    )


def _extract_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``window, length, width, offset, shingle`` for each shingle of each distinct window.

    A window shorter than ``shingle_words`` is treated as a single shingle.
    """

    def shingle_block(block: pa.RecordBatch) -> Iterator[dict]:
        words = split_words(block["text"])
        hashes = words.hashes()[words.codes]
        window_indices = segment_ids(words.lengths)
        for width in range(1, shingle_words + 1):
            starts, shingles = hash_ngrams(hashes, words.lengths, width)
            matches_width = (
                np.minimum(words.lengths[window_indices[starts]], shingle_words)
                == width
            )
            starts = starts[matches_width]
            yield {
                "window": block["text"].take(window_indices[starts]),
                "length": words.lengths[window_indices[starts]],
                "width": np.full(len(starts), width),
                "offset": segment_positions(words.lengths)[starts],
                "shingle": shingles[matches_width],
            }

    schema = "window string, length bigint, width bigint, offset bigint, shingle bigint"
    return map_blocks(
        windows.selectExpr("window AS text").distinct(), shingle_block, schema
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of up to 32 MB. Each half of a ``shingle`` hash sets a bit."""
    target_bits = max(shingles.count(), 1) * _FILTER_BITS_PER_SHINGLE
    n_bits = min(1 << (target_bits - 1).bit_length(), _MAX_FILTER_BITS)
    cells = (
        shingles.selectExpr("explode(array(shingle, shiftright(shingle, 32))) AS half")
        .groupBy(expr(f"shiftright(half & {n_bits - 1}, 6) AS cell"))
        .agg(expr("bit_or(shiftleft(1L, cast(half & 63 AS int))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, np.int64)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bits)


def _probe_bloom_filter(
    words: TokenisedTexts, widths: list[int], bits: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width with the start indices and hashes of shingles that pass the Bloom filter."""
    hashes = words.hashes()[words.codes]
    for width in widths:
        starts, shingles = hash_ngrams(hashes, words.lengths, width)
        for shift in (0, 32):
            bit_indices = (shingles >> shift) & (64 * len(bits) - 1)
            is_set = (bits[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            starts = starts[is_set]
            shingles = shingles[is_set]
        yield width, starts, shingles


def _count_corpus_shingles(
    texts: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the given shingles across all texts, returning ``shingle, frequency``.

    The result may include Bloom filter false positives.
    """
    bloom_filter = _build_bloom_filter(shingles)

    def count_shingles(block: pa.RecordBatch) -> Iterator[dict]:
        for _, _, hashes in _probe_bloom_filter(
            split_words(block["text"], _SEPARATORS), widths, bloom_filter.value
        ):
            unique_hashes, counts = np.unique(hashes, return_counts=True)
            yield {"shingle": unique_hashes, "times": counts}

    partial_counts = map_blocks(
        texts.select("text"), count_shingles, "shingle bigint, times bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("times").alias("frequency"))


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that any matching passage must contain one."""
    n_shingles = col("length") - col("width") + 1
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("needed", ceil(F.round(n_shingles * min_containment, 9)))
        .withColumn("rarity", row_number().over(by_frequency))
        .filter(col("rarity") <= n_shingles - col("needed") + 1)
        .filter("frequency IS NOT NULL")
        .drop("rarity", "frequency")
    )


def _find_candidate_matches(
    texts: DataFrame, prefixes: DataFrame, context_sizes: dict[int, int]
) -> DataFrame:
    """Find candidate occurrences of prefix shingles, with the context needed to verify them.

    ``context_sizes`` maps each shingle width to the maximum number of context words per side.
    """
    bloom_filter = _build_bloom_filter(prefixes)

    def find_candidates(block: pa.RecordBatch) -> Iterator[dict]:
        words = split_words(block["text"], _SEPARATORS)
        doc_indices = segment_ids(words.lengths)
        word_positions = segment_positions(words.lengths)
        for width, starts, shingles in _probe_bloom_filter(
            words, list(context_sizes), bloom_filter.value
        ):
            positions = word_positions[starts]
            n_words = words.lengths[doc_indices[starts]]
            n_preceding = np.minimum(positions, context_sizes[width])
            sizes = n_preceding + np.minimum(
                n_words - positions, width + context_sizes[width]
            )
            context_indices = np.repeat(
                starts - n_preceding, sizes
            ) + segment_positions(sizes)
            yield {
                "id": block["id"].take(doc_indices[starts]),
                "digest": block["digest"].take(doc_indices[starts]),
                "n_words": n_words,
                "position": positions,
                "width": np.full(len(starts), width),
                "shingle": shingles,
                "before": n_preceding,
                "context": as_lists(
                    words.vocabulary.take(words.codes[context_indices]), sizes
                ),
            }

    schema = (
        "id bigint, digest bigint, n_words bigint, position bigint, width bigint, "
        "shingle bigint, before bigint, context array<string>"
    )
    return map_blocks(texts, find_candidates, schema)


def _contains_window() -> Column:
    """Check that the aligned passage exactly matches at least ``needed`` of the window's shingles."""
    return expr("""
        size(filter(
            sequence(1, length - width + 1),
            at -> slice(context, before - offset + at, width) = slice(words, at, width)
        )) >= needed
    """)


def _find_window_occurrences(
    documents: DataFrame, windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return ``document, window, start, end`` for every window occurrence, possibly with duplicates."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    texts = documents.select(document_key(), text_column().alias("text")).select(
        "document.*", "text"
    )
    shingles = materialize(
        _extract_shingles(windows, shingle_words), "benchmark-shingles"
    )
    context_sizes = dict(
        shingles.groupBy("width").agg(expr("max(length - width)")).collect()
    )
    frequencies = _count_corpus_shingles(texts, shingles, list(context_sizes))
    prefixes = materialize(
        _select_prefix_shingles(shingles, frequencies, min_containment), "prefixes"
    )
    occurrences = (
        _find_candidate_matches(texts, prefixes, context_sizes)
        .join(prefixes.withColumn("words", split("window", " ")), ["shingle", "width"])
        .filter(
            "length <= n_words AND position - offset BETWEEN 0 AND n_words - length"
        )
        .filter(when(expr("offset <= before"), _contains_window()))
        .selectExpr(
            "struct(id, digest) AS document",
            "window",
            "position - offset AS start",
            "position - offset + length AS end",
        )
    )
    return materialize(occurrences, "occurrences")


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent occurrences, returning ``document, spans, n_hit``."""
    by_start = Window.partitionBy("document").orderBy("start")
    previous_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", col("start") > previous_max_end)
        .withColumn("span", count_if("opens").over(by_start))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_hit"),
        )
    )


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Compute each row's benchmark overlap as ``doc_id, n_words, n_hit, spans, item_ids``.

    ``benchmark`` has columns ``item_id, text``. A window is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter. A passage of the same length matches if it contains
    at least a ``min_containment`` fraction of the window's shingles at the same offsets; 1 requires
    an exact word match. Matching ignores ASCII case and ASCII punctuation.

    ``spans`` holds the matched words as zero-based, half-open ``start, end`` ranges, and ``n_hit``
    is the matched word count. ``item_ids`` are distinct and sorted as strings. Null and blank texts
    in either input have no words. Items with a null id still match but are omitted from
    ``item_ids``. Long texts are not truncated, duplicate items count once, duplicate documents are
    each reported, and other columns are ignored. Empty ``documents`` gives an empty result, and an
    empty ``benchmark`` gives no matches.
    """
    windows = materialize(_extract_windows(benchmark, window_words), "windows")
    occurrences = _find_window_occurrences(
        documents, windows, shingle_words, min_containment
    )
    matched_items = (
        occurrences.select("document", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("document")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    word_count_udf = make_text_udf(
        lambda texts: pa.array(split_words(texts, _SEPARATORS).lengths), "bigint"
    )
    word_counts = documents.select(
        document_key(), word_count_udf(text_column()).alias("n_words")
    )
    matches = _merge_spans(occurrences).join(matched_items, "document")
    return word_counts.join(matches, "document", "left").select(
        col("document.id").alias("doc_id"),
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop rows in which ``benchmark_overlap`` would find a match, preserving all columns."""
    windows = _extract_windows(benchmark, window_words)
    contaminated_keys = _find_window_occurrences(
        documents, windows, shingle_words, min_containment
    ).select("document")
    contaminated_keys = materialize(contaminated_keys.distinct(), "leaks")
    return unpack_columns(
        pack_columns(documents, document_key()).join(
            contaminated_keys, "document", "left_anti"
        )
    )
