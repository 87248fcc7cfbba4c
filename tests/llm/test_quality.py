"""Tests for the positive-unlabelled quality classifier. The low-quality texts are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from tastekin.llm import queries
from tastekin.llm.descent import sigmoid
from tastekin.llm.documents import bounded_sample
from tastekin.llm.quality import (
    FEATURES,
    estimate_prior,
    fit_quality,
    minimise_risk,
    score_quality,
    extract_text_features,
)
from tests.folders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    to_pandas,
    generate_text,
    read_pandas_table,
    to_string_array,
    create_texts_df,
    vocabulary,
    with_clashing_columns,
)


def test_features_match_hand_computed_values():
    empty_features, features = extract_text_features(
        to_string_array(["", "Go go go go\n#1 today."]), ("go",)
    )
    assert not empty_features.any()
    expected = {
        "log_words": np.log(7),
        "log_word_length": np.log(16 / 6),
        "log_words_per_line": np.log(4),
        "capitals": 1 / 16,
        "digits": 1 / 16,
        "signs": 1 / 16,
        "plain_words": 5 / 6,
        "short_words": 5 / 6,
        "common_words": 4 / 6,
        "sentence_ends": 1 / 6,
        "variety": np.log(4) / np.log(7),
        "top_word": 4 / 6,
        "echoes": 3 / 6,
        "repeated_phrases": 1 / 6,
    }
    assert dict(zip(FEATURES, features, strict=True)) == pytest.approx(expected)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(6)
    is_positive = rng.random(6000) < prior

    def sample_features(labels):
        return np.column_stack(
            [np.ones(len(labels)), rng.normal(np.where(labels, 0, 5))]
        )

    positive = sample_features(np.ones(3000, bool))
    unlabelled = sample_features(is_positive)
    estimate = estimate_prior(positive, unlabelled)
    assert estimate == pytest.approx(prior, abs=0.03)
    predicted = unlabelled @ minimise_risk(positive, unlabelled, estimate) > 0
    assert (predicted == is_positive).mean() > 0.97


def test_full_corpus_corrects_biased_pilot_sample():
    rng = np.random.default_rng(12)

    def sample_features(n_positive, n_negative):
        features = rng.normal(np.repeat([0, 3], [n_positive, n_negative]))
        return np.column_stack([np.ones(len(features)), features])

    positive = sample_features(3000, 0)
    pilot = sample_features(700, 300)
    corpus = sample_features(10_000, 10_000)

    def corpus_mean(sum_batch):
        return sum(map(sum_batch, np.array_split(corpus, 7))) / len(corpus)

    assert estimate_prior(positive, pilot) > 0.65
    assert estimate_prior(positive, pilot, corpus_mean) == pytest.approx(0.5, abs=0.03)

    def compute_risk(weights):
        positive_term = 0.5 * sigmoid(positive @ weights).mean()
        corpus_term = sigmoid(corpus @ weights).mean()
        return (
            0.5
            - positive_term
            + max(corpus_term - positive_term, 0)
            + 1e-3 * weights[1] ** 2 / 2
        )

    grid = product(np.arange(1.3, 1.8, 0.01), np.arange(3, 7, 0.1))
    min_risk = min(
        compute_risk(np.array([boundary * slope, -slope])) for boundary, slope in grid
    )
    excess_risk = (
        compute_risk(minimise_risk(positive, pilot, 0.5, corpus_mean)) - min_risk
    )
    assert (
        excess_risk
        < 1e-4
        < compute_risk(minimise_risk(positive, pilot, 0.5)) - min_risk
    )


def test_prior_estimate_includes_texts_outside_pilot_sample(spark):
    rng, words = random.Random(13), vocabulary(500)
    ids = spark.range(1000).toDF("doc_id")
    pilot_ids = {doc_id for (doc_id,) in bounded_sample(ids, 300).collect()}
    is_spam = [
        doc_id % 10 < (2 if doc_id in pilot_ids else 7) for doc_id in range(1000)
    ]
    texts = [
        "BUY NOW!! " * 30 if spam else generate_text(rng, words, 80) for spam in is_spam
    ]
    model = fit_quality(
        create_texts_df(spark, texts), ids.where("doc_id % 10 >= 7"), max_examples=300
    )
    assert model.prior == pytest.approx(1 - np.mean(is_spam), abs=0.05)


def test_separates_spam_from_prose_even_after_clean_prefix(spark):
    rng, words = random.Random(7), vocabulary(500)
    prose = [generate_text(rng, words, rng.randint(30, 200)) + "." for _ in range(330)]
    spam = [text.upper().replace(" ", "!! ") for text in prose[:40]] + [
        "buy now " * 50
    ] * 30
    train_df = with_clashing_columns(
        create_texts_df(spark, prose[:300] + spam + EDGE_CASE_TEXTS)
    )
    model = fit_quality(train_df, spark.range(150).selectExpr("id div 2 * 2 AS doc_id"))
    assert model.prior == pytest.approx(300 / 373, abs=0.1)

    prefixed_spam = prose[0] + " " + spam[0] * 5000
    test_df = with_clashing_columns(
        create_texts_df(
            spark, [*EDGE_CASE_TEXTS, prefixed_spam, spam[-1], *prose[300:]]
        )
    )
    scored = score_quality(test_df, model).drop("text")
    scores = np.array(collect_sorted_rows(scored.select("doc_id", "score")))[:, 1]
    assert not scores[:3].any() and ((scores >= 0) & (scores <= 1)).all()
    assert (scores[6:8] < 0.5).all() and (scores[8:] >= 0.5).mean() >= 0.9
    assert_clashing_columns_kept(scored)


def test_model_is_neutral_without_trusted_texts(spark):
    documents = create_texts_df(spark, ["some words", None])
    model = fit_quality(documents, documents.where("text IS NULL"))
    assert collect_sorted_rows(score_quality(documents, model).select("score")) == [
        (0.0,),
        (0.5,),
    ]


def test_accuracy_on_held_out_labels(spark, medium_data):
    result = to_pandas(queries.document_quality(spark, medium_data))
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in result.doc_id
    ]
    assert (result.predicted == (result.score >= 0.5)).all()
    labelled = result[result.held_out].merge(read_pandas_table(medium_data, "labels"))
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() >= 0.9
