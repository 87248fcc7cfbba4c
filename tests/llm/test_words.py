"""Tests for the helpers shared by all corpus operators."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastekin.llm.documents import bounded_sample
from tastekin.llm.words import blocks, hash_ngrams, split_words
from tests.folders import collect_sorted_rows
from tests.llm.corpus import to_string_array

TEXT_LISTS = st.lists(
    st.text("abAÉ,. \t\n\x0b\x1c\u00a0", max_size=12), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 3))
def test_words_and_ngrams_match_python_reference(texts, n):
    expected = [
        re.findall(r"[^ ,\x09-\x0D]+", text.replace("A", "a")) for text in texts
    ]
    words = split_words(to_string_array(texts), b",")
    assert words.lengths.tolist() == list(map(len, expected))
    assert words.vocabulary.take(words.codes).to_pylist() == sum(expected, [])

    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in expected
        for i in range(len(tokens) - n + 1)
    ]
    _, hashes = hash_ngrams(words.hashes()[words.codes], words.lengths, n)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXT_LISTS)
def test_blocks_cover_each_text_exactly_once(texts):
    assert (
        sum((texts[block] for block in blocks(to_string_array(texts), 10)), []) == texts
    )


def test_sample_respects_size_limit_and_is_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 40 THEN 'rare' WHEN id > 99 THEN 'hot' END AS lang",
    )
    sample = collect_sorted_rows(bounded_sample(df, 500, per="lang"))
    languages, sizes = np.unique([lang for _, lang in sample], return_counts=True)
    assert (
        languages.tolist() == ["hot", "rare"]
        and 480 <= sizes[0] <= 500
        and sizes[1] == 40
    )
    assert (
        collect_sorted_rows(bounded_sample(df.repartition(7), 500, per="lang"))
        == sample
    )


def test_sample_rejects_too_many_strata(spark):
    with pytest.raises(ValueError, match="different values"):
        bounded_sample(spark.range(2000).toDF("doc_id"), 5, per="doc_id")
