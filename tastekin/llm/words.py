"""Vectorised tokenisation and word-level helpers for steps that run on Arrow batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit
from xxhash import xxh3_64_intdigest

from tastekin.llm.documents import text_column

# Texts are processed in blocks of about this size to bound per-task memory.
BLOCK_BYTES = 2**22

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenisedTexts:
    """The words of a batch of texts, in order, encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return np.fromiter(map(xxh3_64_intdigest, as_bytes(self.vocabulary)), np.uint64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return np.bincount(
            segment_ids(self.lengths), values[self.codes], len(self.lengths)
        )


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset in its segment, given the lengths of consecutive segments."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def as_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> np.ndarray:
    """Convert each text to a Python string."""
    return texts.to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenisedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace and the ASCII ``separators``."""
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalised = [
        text.translate(translation_table).strip() or None for text in as_bytes(texts)
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalised, pa.binary()).view(pa.string())
    )
    encoded = tokens.flatten().dictionary_encode()
    lengths = tokens.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return TokenisedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_ngrams(
    word_hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each word n-gram that lies within a single text."""
    starts = np.flatnonzero(segment_positions(lengths) >= n - 1) - (n - 1)
    hashes = word_hashes[starts]
    for offset in range(1, n):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _GOLDEN_RATIO + word_hashes[
            starts + offset
        ]
    return starts, hashes.view(np.int64)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``block_bytes`` bytes, keeping each text intact."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // block_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to one block of non-null texts at a time."""

    def apply_by_block(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[block]) for block in blocks(texts)])

    return arrow_udf(apply_by_block, return_type)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func``, which yields dicts of output columns, to each block of non-null ``text``."""

    def apply_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], block_bytes):
                yield from map(pa.record_batch, func(batch[block]))

    return df.mapInArrow(apply_by_block, schema)


def count_words(
    documents: DataFrame,
    tokenise: Callable[[pa.Array], TokenisedTexts],
    group: Column | None = None,
) -> DataFrame:
    """Count word occurrences in each non-null group, returning ``group, word, times``."""

    def count_block_words(block: pa.RecordBatch) -> Iterator[dict]:
        words = tokenise(block["text"])
        groups = block["group"].dictionary_encode()
        vocab_size = max(len(words.vocabulary), 1)
        keys = (
            np.repeat(groups.indices.to_numpy().astype(np.int64), words.lengths)
            * vocab_size
        )
        keys, counts = np.unique(keys + words.codes, return_counts=True)
        yield {
            "group": groups.dictionary.take(keys // vocab_size),
            "word": words.vocabulary.take(keys % vocab_size),
            "times": counts,
        }

    group = lit("") if group is None else group.cast("string")
    texts = documents.select(group.alias("group"), text_column().alias("text"))
    partial_counts = map_blocks(
        texts, count_block_words, "group string, word string, times bigint"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("times").alias("times"))


def count_character_ngrams(word_counts: DataFrame, max_n: int) -> DataFrame:
    """Count character n-grams in space-padded words, returning ``group, gram, times``."""
    # Slice a character array: substring scans from the start, which is too slow on very long words.
    return (
        word_counts.selectExpr(
            "group", "times", "split(concat(' ', word, ' '), '') AS characters"
        )
        .selectExpr("*", f"explode(sequence(1, least(size(characters), {max_n}))) AS n")
        .selectExpr("*", "explode(sequence(1, size(characters) - n + 1)) AS start")
        .groupBy("group", expr("concat_ws('', slice(characters, start, n)) AS gram"))
        .agg(F.sum("times").alias("times"))
    )
