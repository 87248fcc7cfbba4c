"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). Models score all rows, and ``held_out`` flags the rows excluded
from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length

from tastekin.llm.backoff_model import compute_backoff_scores
from tastekin.llm.decontamination import benchmark_overlap
from tastekin.llm.impact_search import quantise, top_inner_products
from tastekin.llm.language import fit_language_model, identify_languages
from tastekin.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    prose_share,
    word_count,
)
from tastekin.llm.near_duplicates import find_near_duplicate_groups
from tastekin.llm.quality import fit_quality, score_quality
from tastekin.llm.sharding import assign_shards, assign_slots, build_regular_tree
from tastekin.llm.site_templates import extract_main_text
from tastekin.llm.toxicity import fit_toxicity, score_toxicity
from tastekin.sources.scratch import materialize
from tastekin.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
N_SHARDS = 40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the items matched, per document."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    return benchmark_overlap(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    metric_cols = word_count().alias("size"), prose_share().alias("quality")
    doc_metrics = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", *metric_cols
    )
    doc_metrics = materialize(doc_metrics, "sizes")
    weights = assign_round_robin_weights(doc_metrics, SOURCE_WEIGHTS)
    mixed = mix_sources(
        doc_metrics, weights, col("size"), col("quality"), MIX_SHARE, MAX_EPOCHS
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "cast(length(text) AS bigint) AS n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on two thirds of the documents and positive labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    positives = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .filter("quality = 1")
    )
    model = fit_quality(documents.filter(~held_out), positives)
    return _select_predictions(score_quality(documents, model), held_out, 0.5)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each id divisible by 100."""
    vector = quantise(col("embedding")).alias("vector")
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return top_inner_products(vectors, queries)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    Record size is the UTF-8 text length plus 16 bytes. Null text has length 0 and checksum 0.
    """
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("bigint") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    scaled_out = assign_shards(records, build_regular_tree(N_SHARDS + 1))
    sharded = assign_shards(
        scaled_out.withColumnRenamed("shard", "grown_shard"),
        build_regular_tree(N_SHARDS),
    )
    return assign_slots(materialize(sharded, "placed")).selectExpr(
        *records.columns,
        "'key' AS law",
        "shard",
        "slot",
        "grown_shard",
        "region",
        "rack"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, training on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(documents, model), held_out, 0.7)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document using trigram counts from all other documents (leave-one-out)."""
    return compute_backoff_scores(read_corpus_table(spark, data_dir, "documents"))
