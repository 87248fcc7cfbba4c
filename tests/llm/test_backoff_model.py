"""Tests for backoff scores against a pure-Python n-gram reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from tastekin.llm.backoff_model import compute_backoff_scores
from tests.folders import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_text,
    create_texts_df,
    vocabulary,
    with_clashing_columns,
)


def words_of(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_log_score(text, corpus, order):
    counts = Counter()
    for words in map(words_of, corpus):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(words[i : i + n] for i in range(len(words) - n + 1))

    def score(ngram):
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * score(ngram[1:]) if ngram[1:] else 0.5 / max(counts[()], 1)

    words = words_of(text)
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    return sum(math.log10(score(ngram)) for ngram in ngrams)


@pytest.fixture(scope="module")
def texts():
    rng, words = random.Random(10), vocabulary(60)
    samples = [generate_text(rng, words, rng.randint(1, 80)) for _ in range(40)]
    return [
        *samples[:20],
        *EDGE_CASE_TEXTS,
        "echo " * 2000,
        *samples[20:],
        samples[0],
        samples[1].upper(),
    ]


def test_score_matches_hand_computed_value(spark):
    corpus = create_texts_df(spark, ["a b c", "a b d", "c a"])
    input_rows = [(None, "A b, c a z"), (1, None)]
    expected = math.log10(3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.16 * 0.5 / 8))
    assert collect_sorted_rows(
        compute_backoff_scores(create_df(spark, input_rows, TEXTS_SCHEMA), corpus)
    ) == [
        (None, 5, 1, pytest.approx(expected), pytest.approx(10 ** (-expected / 5))),
        (1, 0, 0, 0.0, None),
    ]


@pytest.mark.parametrize("order, block_bytes", [(1, 2**23), (3, 300), (4, 2**23)])
def test_leave_one_out_scores_match_reference(spark, texts, order, block_bytes):
    documents = with_clashing_columns(create_texts_df(spark, texts)).repartition(3)
    result = compute_backoff_scores(documents, order=order, block_bytes=block_bytes)
    expected = [
        reference_log_score(text, texts[:i] + texts[i + 1 :], order)
        for i, text in enumerate(texts)
    ]
    assert [row[3] for row in collect_sorted_rows(result)] == pytest.approx(expected)
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


@pytest.mark.parametrize("n_counted", [0, 25])
def test_scores_documents_against_separate_corpus(spark, texts, n_counted):
    corpus = texts[:n_counted]
    result = compute_backoff_scores(
        create_texts_df(spark, texts), create_texts_df(spark, corpus), block_bytes=900
    )
    expected = [reference_log_score(text, corpus, 3) for text in texts]
    assert [row[3] for row in collect_sorted_rows(result)] == pytest.approx(expected)
