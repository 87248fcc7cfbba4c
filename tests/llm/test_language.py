"""Tests for language identification against a reference implementation and held-out documents."""

import math
import random
import zlib
from collections import Counter

import pytest
import regex

from tastekin.llm import queries
from tastekin.llm.language import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.folders import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    to_pandas,
    generate_text,
    read_pandas_table,
    create_texts_df,
    vocabulary,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
WORDS = {
    "north": vocabulary(300, 1, "abdeiklnßöz"),
    "south": vocabulary(300, 2, "abceilnoéñ"),
}


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(5)
    langs = ["north"] * 12 + ["south"] * 8
    rows = [(generate_text(rng, WORDS[lang], 40), lang) for lang in langs]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, ("qqq", None), (None, "north")])
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_language_model(
        with_clashing_columns(create_df(spark, examples, LABELLED_SCHEMA))
    )


def extract_ngrams(word, order):
    padded = f" {word} "
    ngrams = [padded[i : i + order] for i in range(len(padded) - order + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def reference_language_prediction(text, examples):
    counts = {(lang, order): Counter() for lang in WORDS for order in range(6)}
    for (lang, order), counter in counts.items():
        lang_text = " ".join(
            example or "" for _, example, label in examples if label == lang
        )
        counter.update(
            ngram for word in lang_text.split() for ngram in extract_ngrams(word, order)
        )
    words = regex.findall(r"[\pL\pM]+", text.lower())
    scores = dict.fromkeys(WORDS, 0.0)
    for word in words:
        for order in (0, 5, 4, 3, 2, 1):
            known_ngrams = [
                g
                for g in extract_ngrams(word, order)
                if any(counts[lang, order][g] for lang in WORDS)
            ]
            for lang in WORDS:
                freqs = [
                    counts[lang, order][g] / counts[lang, order].total()
                    for g in known_ngrams
                ]
                scores[lang] += sum(
                    math.log(f / 1e-6) / len(known_ngrams) for f in freqs if f
                )
            if known_ngrams:
                break
    margin = abs(scores["north"] - scores["south"]) / math.sqrt(len(words))
    return max(scores, key=scores.get), pytest.approx(
        1 / (1 + math.exp(-margin)), abs=1e-4
    )


def test_scores_known_words_directly_and_backs_off_for_unseen_words(
    spark, model, examples
):
    texts = [
        *WORDS["north"][::30],
        *WORDS["south"][::30],
        "QÑQ",
        "qößq—12 ab,il",
        "ñ" * 50_000,
    ]
    result = identify_languages(create_texts_df(spark, texts), model)
    assert [row[2:] for row in collect_sorted_rows(result)] == [
        reference_language_prediction(text, examples) for text in texts
    ]


def test_handles_texts_without_letters_or_known_ngrams(spark, model):
    result = identify_languages(
        create_texts_df(spark, [*EDGE_CASE_TEXTS[:4], "42 😀", "ヌムュ"]), model
    )
    assert [row[2:] for row in collect_sorted_rows(result)] == [("und", 0.0)] * 5 + [
        ("north", 0.5)
    ]


def test_classifies_full_text_and_drops_unidentified_rows(spark, model):
    long_text = "ößö " * 1000 + "ñéñ " * 1_500_000
    documents = with_clashing_columns(
        create_texts_df(spark, [long_text, None, "123", "ヌムュ", "zöß"])
    )
    filtered = filter_known_languages(documents, model)
    assert filtered.columns == documents.columns
    identified = identify_languages(filtered, model).drop("text")
    assert collect_sorted_rows(identified.select("doc_id", "lang_pred")) == [
        (0, "south"),
        (4, "north"),
    ]
    assert_clashing_columns_kept(identified)


def test_rejects_unknown_language_with_known_alphabet(spark, model):
    rng = random.Random(14)
    unknown_words = vocabulary(300, 3, "abdeiklnßöz")
    unknown_texts = [generate_text(rng, unknown_words, 400) for _ in range(5)]
    inconclusive_texts = [
        generate_text(rng, unknown_words, 5),
        f"{unknown_words[0]}ßö " * 400,
    ]
    known_texts = [
        generate_text(rng, words, n) for words in WORDS.values() for n in (3, 40, 4000)
    ]
    documents = create_texts_df(spark, unknown_texts + inconclusive_texts + known_texts)
    assert (
        filter_known_languages(documents, model, min_familiarity=0).count()
        == documents.count()
    )
    filtered_rows = collect_sorted_rows(filter_known_languages(documents, model))
    assert [text for _, text in filtered_rows] == inconclusive_texts + known_texts


def test_model_without_labelled_examples_predicts_undetermined(spark):
    model = fit_language_model(create_df(spark, [(1, "text", None)], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(create_texts_df(spark, ["a"]), model)
    ) == [(0, "a", "und", 0.0)]


def test_model_respects_max_entries(spark, examples):
    assert (
        0
        < len(
            fit_language_model(
                create_df(spark, examples, LABELLED_SCHEMA), max_entries=500
            ).features
        )
        <= 500
    )


def test_accuracy_on_held_out_documents(spark, medium_data):
    result = to_pandas(queries.document_languages(spark, medium_data))
    result = result.merge(
        read_pandas_table(medium_data, "documents"), "outer", validate="one_to_one"
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in result.doc_id
    ]
    assert result.score.between(0, 1).all()
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.99
