"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled texts only.

Unlabelled text is a mixture of positives and negatives. The loss on negatives is estimated as the
unlabelled loss minus the prior-weighted loss on trusted texts. This estimate is clamped at zero,
since the model starts to overfit once it goes negative (Kiryo et al. 2017). The class prior is
itself estimated from the two sets (Garg et al. 2021).

Features are computed in Spark from full texts and describe form, not language or topic. The prior
and the risk are evaluated on the entire unlabelled corpus. A bounded pilot sample only guides the
optimisation steps between full passes, so that few passes are needed (Jordan et al. 2019).
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tastekin.llm.descent import minimise, sigmoid
from tastekin.llm.documents import bounded_sample, text_column
from tastekin.llm.words import (
    TokenisedTexts,
    as_bytes,
    as_lists,
    hash_ngrams,
    segment_ids,
    split_words,
    make_text_udf,
    count_words,
)
from tastekin.sources.scratch import materialize

FEATURES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capitals",
    "digits",
    "signs",
    "plain_words",
    "short_words",
    "common_words",
    "sentence_ends",
    "variety",
    "top_word",
    "echoes",
    "repeated_phrases",
)

_COMMON_WORDS = 200
_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_CHARACTER_CLASSES = tuple(
    map(str.encode, (string.ascii_uppercase, string.digits, _SYMBOLS, "\n"))
)
_MIN_SPREAD = 0.02
_WEIGHT_DECAY = 1e-3
_CONFIDENCE_WIDTH = 3
_PASSES = 6

# Takes a function that sums statistics over a batch of rows, and returns their corpus-wide means.
type CorpusMean = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each feature's positive and negative deviation from trusted text."""

    common_words: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            _deviation_features(features, self.centre, self.spread) @ self.weights
        )


def _repetition_features(words: TokenisedTexts) -> tuple[np.ndarray, ...]:
    """Count distinct words, top-word uses, consecutive repeats and duplicate trigrams per text."""
    n_texts = len(words.lengths)
    text_ids = segment_ids(words.lengths)
    stride = len(words.vocabulary) + 1
    text_word_keys = text_ids * stride + words.codes
    unique_keys, counts = np.unique(text_word_keys, return_counts=True)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, unique_keys // stride, counts)
    word_repeats = text_ids[1:][text_word_keys[1:] == text_word_keys[:-1]]
    starts, trigrams = hash_ngrams(words.hashes()[words.codes], words.lengths, 3)
    trigrams = np.sort(text_ids[starts] << 40 | trigrams & (2**40 - 1))
    trigram_repeats = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40
    n_unique, word_repeats, trigram_repeats = (
        np.bincount(ids, minlength=n_texts)
        for ids in (unique_keys // stride, word_repeats, trigram_repeats)
    )
    return n_unique, top_word_counts, word_repeats, trigram_repeats


def extract_text_features(texts: pa.Array, common_words: tuple[str, ...]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Texts without words get all zeros."""
    words = split_words(texts)
    n_words = np.maximum(words.lengths, 1)
    trimmed_words = pc.ascii_trim(words.vocabulary, _PUNCTUATION)
    n_chars = np.maximum(words.sums(pc.utf8_length(words.vocabulary).to_numpy()), 1)
    *char_class_counts, n_newlines = (
        np.array(
            [
                len(text) - len(text.translate(None, char_class))
                for text in as_bytes(texts)
            ]
        )
        for char_class in _CHARACTER_CLASSES
    )
    word_masks = (
        pc.utf8_is_alpha(trimmed_words),
        pc.less_equal(pc.utf8_length(trimmed_words), 3),
        pc.is_in(trimmed_words, pa.array(common_words, pa.string())),
        pc.ends_with(words.vocabulary, "."),
    )
    n_unique, *repetition_counts = _repetition_features(words)
    return np.column_stack(
        [
            np.log1p(words.lengths),
            np.log(n_chars / n_words),
            np.log1p(words.lengths / (n_newlines + 1)),
            *(count / n_chars for count in char_class_counts),
            *(words.sums(np.array(mask)) / n_words for mask in word_masks),
            np.log1p(n_unique) / np.log1p(n_words),
            *(count / n_words for count in repetition_counts),
        ]
    )


def _deviation_features(
    features: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Return an intercept and each z-score's log-scaled excess above 1 and below -1."""
    z_scores = (features - centre) / spread
    log_excess = np.log1p(np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0))
    return np.column_stack([np.ones(len(features)), log_excess])


def _fit_pu_classifier(positive: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of positive versus unlabelled rows and return its weights."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_term = (
            sigmoid(unlabelled @ weights) @ unlabelled / max(len(unlabelled), 1)
        )
        positive_term = sigmoid(-positive @ weights) @ positive / max(len(positive), 1)
        return unlabelled_term - positive_term + weights / np.sqrt(len(positive) + 1)

    return minimise(gradient, np.zeros(positive.shape[1]))


def _hash_split_mask(rows: np.ndarray) -> np.ndarray:
    """Split rows into two folds by hashing their values, so that duplicates share a fold."""
    return np.rint(rows.sum(axis=1) * 1e6) % 2 == 1


def estimate_prior(
    positive: np.ndarray, pilot: np.ndarray, corpus_mean: CorpusMean | None = None
) -> float:
    """Estimate the fraction of positives in the unlabelled corpus, which defaults to ``pilot``.

    Rows are scored by two-fold cross-fitting of a positive-versus-unlabelled classifier. Only
    positives score above a high enough threshold, so the prior is the fraction of unlabelled rows
    above it divided by the fraction of positive rows above it. The threshold is chosen to minimise
    the upper confidence bound on this ratio.
    """
    weights_a, weights_b = (
        _fit_pu_classifier(
            *(rows[_hash_split_mask(rows) == fold] for rows in (positive, pilot))
        )
        for fold in (False, True)
    )

    def sorted_scores(rows: np.ndarray) -> np.ndarray:
        return np.sort(
            np.where(_hash_split_mask(rows), rows @ weights_a, rows @ weights_b).round(
                9
            )
        )

    thresholds = sorted_scores(positive)

    def count_above(rows: np.ndarray) -> np.ndarray:
        return len(rows) - np.searchsorted(sorted_scores(rows), thresholds)

    positive_tail = count_above(positive) / len(positive)
    unlabelled_tail = (
        corpus_mean(count_above) if corpus_mean else count_above(pilot) / len(pilot)
    )
    error_margin = _CONFIDENCE_WIDTH * (
        1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(pilot))
    )
    best_index = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.01, 0.99)
    )


def _score_sum_and_gradient(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the sum of the row scores, followed by its gradient with respect to the weights."""
    scores = sigmoid(rows @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ rows)


def minimise_risk(
    positive: np.ndarray,
    pilot: np.ndarray,
    prior: float,
    corpus_mean: CorpusMean | None = None,
) -> np.ndarray:
    """Return the linear weights that minimise the non-negative PU risk under the sigmoid loss.

    The weights are first fitted on ``pilot``. Each corpus pass then measures the pilot's error in
    the risk and its gradient, followed by a short gradient descent corrected for that error. If the
    next pass shows no improvement, the update is reverted and the learning rate reduced.
    """

    def risk_and_gradient(
        weights: np.ndarray, unlabelled_stats: np.ndarray
    ) -> np.ndarray:
        pos_stats = prior * _score_sum_and_gradient(positive, weights) / len(positive)
        neg_stats = unlabelled_stats - pos_stats
        decay = _WEIGHT_DECAY * np.append(0, weights[1:])
        return (
            np.append(prior + decay @ weights / 2, decay)
            - pos_stats
            + neg_stats * (neg_stats[0] > 0)
        )

    def run_descent(
        initial_weights: np.ndarray, correction: np.ndarray, **kwargs
    ) -> np.ndarray:
        def gradient(weights: np.ndarray) -> np.ndarray:
            unlabelled_stats = (
                _score_sum_and_gradient(pilot, weights) / len(pilot) + correction
            )
            unlabelled_stats[0] += correction[1:] @ (weights - initial_weights)
            return risk_and_gradient(weights, unlabelled_stats)[1:]

        return minimise(gradient, initial_weights, **kwargs)

    best = candidate = run_descent(
        np.zeros(pilot.shape[1]), np.zeros(pilot.shape[1] + 1)
    )
    best_risk, learning_rate = np.inf, 0.02
    for _ in range(_PASSES if corpus_mean else 0):
        corpus_stats = corpus_mean(partial(_score_sum_and_gradient, weights=candidate))
        if (risk := risk_and_gradient(candidate, corpus_stats)[0]) < best_risk:
            best, best_risk, correction = (
                candidate,
                risk,
                corpus_stats - _score_sum_and_gradient(pilot, candidate) / len(pilot),
            )
        else:
            learning_rate /= 4
        candidate = run_descent(best, correction, steps=50, rate=learning_rate)
    return best


def _build_feature_table(
    documents: DataFrame, common_words: tuple[str, ...]
) -> DataFrame:
    """Return ``doc_id, features`` for every text with at least one word."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts, common_words)
        return as_lists(features.ravel(), np.full(len(texts), len(FEATURES)))

    features = make_text_udf(extract_batch, "array<double>")(text_column()).alias(
        "features"
    )
    return materialize(documents.select("doc_id", features), "features").filter(
        "features[0] > 0"
    )


def _to_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))


def _collect_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Collect up to ``limit`` rows of ``features``, sorted by value for a deterministic order."""
    features = _to_matrix(sample.select("features").limit(limit).toArrow()[0])
    return features[np.lexsort(features.T)]


def _make_corpus_mean(
    corpus: DataFrame, centre: np.ndarray, spread: np.ndarray
) -> CorpusMean:
    """Build a ``CorpusMean`` over the deviation features. Each task emits only its partial sums."""

    def corpus_mean(sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(1)
            for batch in batches:
                rows = _deviation_features(
                    _to_matrix(batch["features"]), centre, spread
                )
                totals = totals + np.append(len(rows), sum_fn(rows))
            yield pa.record_batch({"at": np.arange(len(totals)), "total": totals})

        partial_sums = corpus.select("features").mapInArrow(
            sum_partition, "at bigint, total double"
        )
        # Sum as decimals so that the result does not depend on task completion order.
        exact_sum = expr("double(sum(cast(total AS decimal(28, 9))))")
        n_rows, *totals = (
            partial_sums.groupBy("at")
            .agg(exact_sum)
            .toArrow()
            .sort_by("at")[1]
            .to_numpy()
        )
        return np.array(totals) / n_rows

    return corpus_mean


def fit_quality(
    documents: DataFrame, trusted: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit a model with the ``doc_id`` values in ``trusted`` as positives and all as unlabelled.

    The trusted sample and the pilot sample are each limited to ``max_examples`` texts. If no
    trusted text contains words, the model scores every text 0.5.
    """
    trusted_ids = broadcast(
        bounded_sample(trusted.select("doc_id").distinct(), max_examples)
    )
    counts = count_words(
        documents.join(trusted_ids, "doc_id", "left_semi"), split_words
    )
    top_words = counts.orderBy(desc("times"), "word").take(_COMMON_WORDS)
    common_words = tuple(row["word"] for row in top_words)
    corpus = _build_feature_table(documents, common_words)
    positive = _collect_features(
        corpus.join(trusted_ids, "doc_id", "left_semi"), max_examples
    )
    pilot = _collect_features(bounded_sample(corpus, max_examples), max_examples)
    if not len(positive) or not len(pilot):
        ones = np.ones(len(FEATURES))
        return QualityModel((), ones, ones, np.zeros(2 * len(FEATURES) + 1), 0.5)
    low, centre, high = np.quantile(positive, [0.16, 0.5, 0.84], axis=0)
    spread = np.maximum((high - low) / 2, _MIN_SPREAD)
    positive, pilot = (
        _deviation_features(rows, centre, spread) for rows in (positive, pilot)
    )
    corpus_mean = _make_corpus_mean(corpus, centre, spread)
    prior = estimate_prior(positive, pilot, corpus_mean)
    weights = minimise_risk(positive, pilot, prior, corpus_mean)
    return QualityModel(common_words, centre, spread, weights, prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, based only on the full text.

    Null texts and texts without words score 0, and identical texts get the same score. An existing
    ``score`` column is overwritten, other columns are preserved, and empty input gives no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts, model.common_words)
        return pa.array(model.score(features) * (features[:, 0] > 0))

    return documents.withColumn(
        "score", make_text_udf(score_batch, "double")(text_column())
    )
