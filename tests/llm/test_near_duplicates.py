"""Tests for SimHash near-duplicate groups against an all-pairs fingerprint comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tastekin.llm import queries
from tastekin.llm.near_duplicates import (
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    deduplicate_documents,
)
from tests.folders import create_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_clashing_columns_kept,
    generate_text,
    read_pandas_table,
    create_texts_df,
    vocabulary,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def expected_groups(texts: dict):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in fingerprints
    )


def test_groups_match_reference_for_edited_copies_and_edge_cases(spark):
    rng, words = random.Random(1), vocabulary(3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "a b c d",
        "a b c a b c",
        "word " * 30_000,
    ]
    for _ in range(3):
        tokens = generate_text(rng, words, 600).split()
        for _ in range(8):
            tokens[rng.randrange(600)] = rng.choice(words)
            texts.append(" ".join(tokens))
    expected = expected_groups(dict(enumerate(texts)))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    actual = collect_sorted_rows(
        find_near_duplicate_groups(with_clashing_columns(create_texts_df(spark, texts)))
    )
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == expected


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edges_are_within_max_distance_and_preserve_components(spark, max_distance):
    rng = random.Random(max_distance)
    bits = [-(2**63), *(1 << bit for bit in range(0, 63, 5))]
    fingerprints = {sum(rng.sample(bits, rng.randrange(len(bits)))) for _ in range(80)}
    duplicated_df = create_df(spark, zip([*fingerprints] * 3), "fingerprint bigint")
    edges = collect_sorted_rows(find_near_duplicate_edges(duplicated_df, max_distance))
    near_pairs = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert len(set(edges)) == len(edges) and set(edges) <= set(near_pairs)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [(doc_id, "the same few words") for doc_id in range(10, 3000)]
    rows = [
        *duplicates,
        *duplicates[:2],
        (None, "the same few words"),
        (None, "no id"),
        (5, None),
        (4, ""),
    ]
    result = deduplicate_documents(
        with_clashing_columns(create_df(spark, rows, TEXTS_SCHEMA))
    )
    assert collect_sorted_rows(result.select("doc_id", "text")) == [
        (None, "no id"),
        (4, ""),
        duplicates[0],
    ]
    assert_clashing_columns_kept(result)


def test_simhash_groups_query_matches_reference(spark, small_data):
    documents = read_pandas_table(small_data, "documents")
    expected = expected_groups(dict(zip(documents.doc_id, documents.text)))
    actual = collect_sorted_rows(queries.simhash_groups(spark, small_data))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
