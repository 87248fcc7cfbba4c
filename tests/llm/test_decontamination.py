"""Tests for benchmark overlap against a brute-force sliding-window reference."""

import math
import random
import re

import pytest

from tastekin.llm import decontamination
from tastekin.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.folders import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_clashing_columns_kept,
    generate_text,
    create_texts_df,
    vocabulary,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def overlap(text, items, min_containment):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        for window in (item[i : i + 10] for i in range(max(len(item) - 9, bool(item)))):
            width = min(3, len(window))
            offsets = range(len(window) - width + 1)
            for start in range(len(words) - len(window) + 1):
                candidate = words[start : start + len(window)]
                n_shared = sum(
                    candidate[i : i + width] == window[i : i + width] for i in offsets
                )
                if n_shared >= math.ceil(min_containment * len(offsets)):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        hit_positions,
        sorted(map(str, matched_ids - {None})),
    )


@pytest.fixture(scope="module")
def items():
    rng, words = random.Random(2), vocabulary(40)
    base_items = [
        (item_id, generate_text(rng, words, 7 + item_id)) for item_id in range(1, 13)
    ]
    extra_items = [(100, base_items[8][1]), base_items[9], (None, "a nameless item")]
    return [
        *base_items,
        *extra_items,
        (20, "Éclair"),
        (21, "two, WORDS"),
        (22, None),
        (23, "?!"),
    ]


@pytest.fixture(scope="module")
def texts(items):
    rng, words = random.Random(3), vocabulary(40)
    samples = [
        *EDGE_CASE_TEXTS,
        "two",
        "words",
        "an Éclair, an éclair: Two-words",
        "A nameless item.",
    ]
    for _, item in items[:12]:
        edited = item.split()
        edited[rng.randrange(len(edited))] = "other"
        prefix = generate_text(rng, words, 5)
        suffix = generate_text(rng, words, 5)
        samples += [
            item.upper().replace(" ", ",\n"),
            f"{prefix} {' '.join(edited)} {suffix}",
        ]
        samples += [
            f"{item} {item} {suffix} {item}",
            item.partition(" ")[2],
            item.rpartition(" ")[0],
        ]
    return samples


@pytest.mark.parametrize(
    "min_containment, filter_bits", [(1.0, 2**28), (1.0, 64), (0.5, 2**28)]
)
def test_hit_counts_spans_and_item_ids_match_reference(
    spark, monkeypatch, items, texts, min_containment, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    documents = with_clashing_columns(create_texts_df(spark, texts))
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    result = benchmark_overlap(documents, benchmark, min_containment=min_containment)
    for (_, n_words, n_hit, spans, item_ids), text in zip(
        collect_sorted_rows(result), texts, strict=True
    ):
        hit_positions = {
            position for start, end in spans for position in range(start, end)
        }
        assert (n_words, n_hit, hit_positions, item_ids) == overlap(
            text, items, min_containment
        )
        assert all(
            span.end < next_span.start for span, next_span in zip(spans, spans[1:])
        )


def test_drops_only_contaminated_rows_including_match_at_end_of_long_text(spark, items):
    leaked_text = items[5][1]
    filler = "filler " * 800_000
    clean_rows = [(None, "clean"), (1, None), (2, "clean"), (2, "clean")]
    rows = [
        *clean_rows,
        (None, leaked_text),
        (2, leaked_text),
        (3, filler + leaked_text),
    ]
    documents = with_clashing_columns(create_df(spark, rows, TEXTS_SCHEMA))
    result = drop_contaminated(documents, create_df(spark, items, ITEMS_SCHEMA))
    assert collect_sorted_rows(result.select("doc_id", "text")) == clean_rows
    assert_clashing_columns_kept(result)


def test_empty_benchmark_has_no_overlap(spark):
    result = benchmark_overlap(
        create_df(spark, [(1, "a b")] * 2, TEXTS_SCHEMA),
        create_df(spark, [], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(result) == [(1, 2, 0, [], [])] * 2
