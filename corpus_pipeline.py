"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. All stages but the last preserve the input columns, including
extra ones. Every stage processes the full text and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tastekin.llm.decontamination import drop_contaminated
from tastekin.llm.language import fit_language_model, filter_known_languages
from tastekin.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_share,
    explode_copies,
    word_count,
)
from tastekin.llm.near_duplicates import deduplicate_documents
from tastekin.llm.queries import (
    MAX_EPOCHS,
    MIX_SHARE,
    N_SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from tastekin.llm.sharding import assign_shards, assign_slots, build_regular_tree
from tastekin.sources.scratch import IterationScratchTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop unrecognised documents.

    Drops texts that are null, contain no letters, tie between languages or consist mostly of
    unknown words. Documents with a null ``lang`` are classified like any other, but if every
    ``lang`` is null, no document is recognised.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash fingerprints.

    Null and blank texts form one group, null ids sort last, and identical rows are deduplicated.
    """
    return deduplicate_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    Null and blank texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to give each source its target share of the word count.

    A null source is treated as a separate source, and null text counts as zero words. Duplicate
    rows are sampled the same number of times.
    """
    packed_docs = docs.select("doc_id", "source", "text", struct("*").alias("kept"))
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    mixed = mix_sources(
        packed_docs, weights, word_count(), prose_share(), MIX_SHARE, MAX_EPOCHS
    )
    return explode_copies(mixed).select("kept.*")


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a region, rack, shard and slot to each row.

    Existing columns with those names are overwritten. Rows with the same id, including null, go
    to the same shard and get distinct slots.
    """
    return assign_slots(assign_shards(docs, build_regular_tree(N_SHARDS)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_table = IterationScratchTable("corpus")
    for _, stage in STAGES:
        docs = scratch_table.replace(stage(spark, docs, sf_dir))
    return docs
