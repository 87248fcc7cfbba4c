"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget. All its documents are included for as many full epochs as fit. The
remainder is sampled in order of exponential keys divided by document quality (Efraimidis and
Spirakis 2006), up to the key at which the cumulative size is closest to the budget.

Only keys and sizes are sorted, using range partitioning, so no source has to fit in one task. The
result is one cutoff key per source, found without shuffling any text. All steps are DataFrame
operations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    octet_length,
    regexp_count,
    regexp_replace,
    sequence,
    try_divide,
)

from tastekin.functions.hashing import uniform
from tastekin.llm.documents import pack_columns, text_column, unpack_columns
from tastekin.operators.ranking import add_row_index, add_running_totals
from tastekin.sources.scratch import materialize

_MIN_QUALITY = 1e-300


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_column(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def prose_share() -> Column:
    """Return the fraction of ``text`` bytes that are not uppercase letters, digits or symbols.

    This serves as a cheap quality weight.
    """
    text = text_column()
    prose = regexp_replace(text, r"[^a-z \p{Ll}\p{Lo}\p{M}]+", "")
    return try_divide(octet_length(prose), octet_length(text))


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, assigned round-robin to sources in code point order, null last."""
    sources = documents.select(col("source").cast("string")).distinct()
    sources = add_row_index(sources, [asc_nulls_last("source")], "place")
    weight = get(
        lit(list(map(float, weights))), (col("place") % len(weights)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on ``source`` using null-safe equality."""
    lookup_df = lookup_df.withColumnRenamed("source", "listed")
    return df.join(lookup_df, expr("source <=> listed"), "left").drop("listed")


def compute_source_targets(
    sources: DataFrame, total_fraction: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` size to each row of ``source, source_size, weight``.

    A budget of ``total_fraction`` times the combined size is allocated by weight. Each source is
    capped at ``max_epochs`` times its own size, and any excess is redistributed to the others.

    This is water-filling to a common level of words per unit weight. Capping any prefix of the
    sources in saturation order gives a lower bound on the true level, and the largest is exact.
    """
    sources = materialize(sources, "sources")
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = col("source_size") * float(max_epochs)
    active = sources.filter("weight > 0").withColumn("full_at", cap / col("weight"))
    active = add_running_totals(
        active, ["full_at", "source"], caps=cap, weights=col("weight")
    )
    remaining_words = (total_size or 0) * total_fraction - col("caps") + cap
    remaining_weight = greatest((total_weight or 0) - col("weights"), lit(0)) + col(
        "weight"
    )
    level = active.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.withColumn("target", least(cap, level * col("weight")))


def _build_sampling_plan(
    keyed_df: DataFrame, weights: DataFrame, total_fraction: float, max_epochs: int
) -> DataFrame:
    """Return ``source, source_size, target, epochs, cut``; keys up to ``cut`` get an extra copy."""
    key_sizes = keyed_df.groupBy("source", "key").agg(F.sum("size").alias("size"))
    key_sizes = materialize(key_sizes, "keys")
    weight = greatest(nanvl(F.sum("weight").cast("double"), lit(0.0)), lit(0.0))
    weights = weights.groupBy(col("source").cast("string")).agg(weight.alias("weight"))
    sources = _join_on_source(
        key_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    budgets = compute_source_targets(
        sources.fillna({"weight": 0.0}), total_fraction, max_epochs
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "zeroifnull(floor(try_divide(target, source_size))) AS epochs",
    )
    cutoffs = (
        _join_on_source(
            add_running_totals(key_sizes, ["key"], ["source"], so_far=col("size")),
            budgets,
        )
        .filter("so_far - size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("key").alias("cut"))
    )
    return materialize(_join_on_source(budgets, cutoffs), "mix-plan")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    total_fraction: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size, source_size, target, copies`` to rows that have a ``doc_id`` and a ``source``.

    ``weights`` has ``source, weight``; sources without a positive weight are not sampled. Each
    source's sampled size is within half a document of its target, and no document gets more than
    ``max_epochs`` copies. The result is deterministic for a ``seed``, regardless of partitioning.

    Null is treated as a separate source. A null size counts as 0, and a source of size 0 gets no
    copies. Documents with null, NaN or non-positive quality are sampled last. Rows with the same id
    and quality are sampled together as one document. Long documents are never truncated. Other
    columns are preserved unless they clash with an output name; empty input gives no rows.
    """
    quality = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    keyed_df = pack_columns(
        documents,
        col("source").cast("string"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        (-log1p(-uniform(f"mix {seed}", "doc_id")) / quality).alias("key"),
    )
    planned_df = _join_on_source(
        keyed_df, _build_sampling_plan(keyed_df, weights, total_fraction, max_epochs)
    )
    copies = expr("cast(epochs + if(key <= cut, 1, 0) AS int)")
    return unpack_columns(
        planned_df.withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = explode(sequence(lit(0), col("copies") - 1))
    return mixed_df.filter("copies > 0").withColumn("epoch", epochs)
