"""Document-level toxicity scoring on deobfuscated text.

There is no built-in word list. Spark counts the labelled texts containing each deobfuscated word
and stem, and selects the terms that are significantly overrepresented in toxic texts. A logistic
regression then fits their weights. Weights are non-negative, so a long non-toxic text cannot
dilute an insult.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tastekin.llm.deobfuscation import fit_character_model, restore_text_column
from tastekin.llm.descent import minimise, sigmoid
from tastekin.llm.documents import (
    pack_columns,
    sample_texts,
    text_column,
    unpack_columns,
)
from tastekin.llm.words import as_lists, segment_ids, split_words, make_text_udf
from tastekin.sources.scratch import materialize

# A stem is a prefix of a longer word, written with a trailing hyphen.
_STEM_LENGTHS = range(3, 9)
# Minimum log-likelihood ratio, in nats, of a term's observed toxic rate against the base rate.
_MIN_EVIDENCE = 6.0
_MIN_TOXIC_TEXTS = 3
_WEIGHT_DECAY = 0.05
# A word is decisive if at least this fraction of the texts containing it are toxic. Its weight is
# then raised so that the word alone reaches the log-odds margin below.
_DECISIVE_PURITY = 0.98
_DECISIVE_MARGIN = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, with per-term log-odds weights and a bias."""

    characters: dict[str, int]
    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float


def _match_terms(
    texts: pa.Array, terms: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired text and term indices, sorted by text, one per distinct word and its term."""
    words = split_words(texts)
    term_array = pa.array(terms, pa.string())
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    text_idx = segment_ids(words.lengths)
    term_lookup = [pc.index_in(words.vocabulary, term_array).fill_null(-1).to_numpy()]
    for length in sorted({len(term) - 1 for term in terms if term.endswith("-")}):
        stems = pc.utf8_replace_slice(
            words.vocabulary, length, np.iinfo(np.int32).max, "-"
        )
        term_lookup.append(
            np.where(lengths > length, pc.index_in(stems, term_array).fill_null(-1), -1)
        )
    term_lookup = np.array(term_lookup)
    match_positions = np.flatnonzero((term_lookup >= 0).any(axis=0)[words.codes])
    text_idx, codes = np.unique(
        np.stack([text_idx[match_positions], words.codes[match_positions]]), axis=1
    )
    match_idx, lookup_row = np.nonzero(term_lookup.T[codes] >= 0)
    return text_idx[match_idx], term_lookup[lookup_row, codes[match_idx]]


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> tuple[str, ...]:
    """Select the words and stems that occur mostly in toxic examples (``restored, toxic``)."""
    word_counts = (
        examples.selectExpr(
            "toxic", "explode(array_distinct(split(restored, ' '))) AS word"
        )
        .filter("word != ''")
        .groupBy("word")
        .agg(expr("count_if(toxic) AS hits"), expr("count(*) AS uses"))
    )
    word_counts = materialize(word_counts, "labelled-words")
    base_rate = word_counts.agg(expr("sum(hits) / sum(uses)")).first()[0]
    if base_rate in (None, 0, 1):
        return ()
    stems = (
        f"if(length(word) > {n}, concat(left(word, {n}), '-'), null)"
        for n in _STEM_LENGTHS
    )
    log_likelihood_ratio = f"""
        hits * ln(hits / uses / {base_rate}D)
        + zeroifnull((uses - hits) * ln((1 - hits / uses) / {1 - base_rate}D))
    """
    terms = (
        word_counts.selectExpr(
            "hits", "uses", f"explode(array(word, {', '.join(stems)})) AS term"
        )
        .filter("term IS NOT NULL")
        .groupBy("term")
        .agg(F.sum("hits").alias("hits"), F.sum("uses").alias("uses"))
        .filter(f"hits >= {_MIN_TOXIC_TEXTS} AND hits / uses >= {(1 + base_rate) / 2}D")
        .withColumn("evidence", expr(log_likelihood_ratio))
        .filter(f"evidence >= {_MIN_EVIDENCE}")
        .orderBy(desc("evidence"), "term")
    )
    return tuple(row["term"] for row in terms.take(max_terms))


def _fit_logistic_regression(
    text_idx: np.ndarray, term_idx: np.ndarray, is_toxic: np.ndarray, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias on the output of :func:`_match_terms`."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = weights[0] + np.bincount(
            text_idx, weights[1:][term_idx], len(is_toxic)
        )
        errors = sigmoid(logits) - is_toxic
        loss_gradient = np.append(
            errors.sum(), np.bincount(term_idx, errors[text_idx], n_terms)
        )
        return loss_gradient + _WEIGHT_DECAY * weights

    lower_bounds = np.append(-np.inf, np.zeros(n_terms))
    coefficients = minimise(gradient, np.zeros(n_terms + 1), lower_bounds, rate=0.3)
    return coefficients[1:], float(coefficients[0])


def _fit_term_weights(
    matched_terms: pa.ListArray, is_toxic: np.ndarray, terms: tuple[str, ...]
) -> tuple[np.ndarray, float]:
    """Fit the term weights and bias from each text's ``matched_terms``.

    Insults that always co-occur split the weight that each would need on its own. To compensate, a
    word that is almost absent from non-toxic texts and already has substantial weight is boosted
    until it alone flags a text. A word that merely appears in many duplicates of one toxic text
    gets too little weight to qualify.
    """
    text_idx = segment_ids(matched_terms.value_lengths().to_numpy())
    term_idx = matched_terms.flatten().to_numpy()
    weights, bias = _fit_logistic_regression(text_idx, term_idx, is_toxic, len(terms))
    n_toxic, n_total = (
        np.bincount(term_idx, count, len(terms)) for count in (is_toxic[text_idx], None)
    )
    words = pa.array(
        ["" if term.endswith("-") else term for term in terms], pa.string()
    )
    word_idx, word_term_idx = _match_terms(words, terms)
    word_weights = np.bincount(word_idx, weights[word_term_idx], len(terms))
    target_weight = _DECISIVE_MARGIN - bias
    is_decisive = ((n_toxic + 1) / (n_total + 2) >= _DECISIVE_PURITY) & (
        word_weights >= target_weight / 4
    )
    return weights + is_decisive * np.maximum(target_weight - word_weights, 0), bias


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents with a ``toxic`` label in ``labels``.

    The character model is unsupervised and is fitted on all documents. Null labels are ignored. If
    only one class is present, every text gets the same score, close to that label. With no labels,
    every text scores 0.5.
    """
    valid_labels = (
        labels.selectExpr("doc_id", "cast(toxic AS boolean)").dropna().distinct()
    )
    sample = sample_texts(documents, valid_labels, max_examples)
    char_model = fit_character_model(documents)
    restored = restore_text_column(
        documents.sparkSession, text_column(), char_model
    ).alias("restored")
    examples = materialize(sample.select("doc_id", "toxic", restored), "restored-texts")
    terms = _select_toxic_terms(examples, max_terms)

    def find_term_indices(texts: pa.Array) -> pa.Array:
        text_idx, term_idx = _match_terms(texts, terms)
        return as_lists(
            term_idx.astype(np.int32), np.bincount(text_idx, minlength=len(texts))
        )

    matched_terms = make_text_udf(find_term_indices, "array<int>")("restored").alias(
        "found"
    )
    table = examples.select("doc_id", "toxic", matched_terms).distinct().toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    weights, bias = _fit_term_weights(
        table["found"].combine_chunks(), table["toxic"].to_numpy(), terms
    )
    return ToxicityModel(char_model, terms, weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the deobfuscated text as ``restored`` and its toxicity ``score`` from 0 to 1.

    Both are computed from the row's full text alone, so identical texts get identical scores. Text
    with no learned terms, including null or empty text, gets the minimum score. Other columns are
    preserved unless their names collide with an output column. Empty input produces empty output.
    """
    terms = model.terms
    weights = model.weights
    bias = model.bias

    def score_texts(texts: pa.Array) -> pa.Array:
        text_idx, term_idx = _match_terms(texts, terms)
        return pa.array(
            sigmoid(bias + np.bincount(text_idx, weights[term_idx], len(texts)))
        )

    restored = restore_text_column(
        documents.sparkSession, text_column(), model.characters
    )
    score_col = make_text_udf(score_texts, "double")(restored)
    scored = pack_columns(
        documents, restored.alias("restored"), score_col.alias("score")
    )
    return unpack_columns(scored, "restored", "score")
