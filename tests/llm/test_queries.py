"""Tests for the built-in queries and the corpus pipeline on sample, edge-case and empty tables."""

import math
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tastekin.llm import queries, queries_sql
from tastekin.sources.scratch import materialize
from tastekin.sources.tables import table_path
from tests.compare import assert_matches_sql
from tests.folders import collect_sorted_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    to_pandas,
    read_pandas_table,
)

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
FIRST_EDGE_CASE_ID = 10**6

REFERENCE_SQL = {
    queries.contamination: queries_sql.CONTAMINATION_SQL,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS_SQL,
    queries.document_perplexity: queries_sql.BACKOFF_SCORES_SQL,
}
QUERIES_WITHOUT_SQL = (
    queries.simhash_groups,
    queries.source_mix,
    queries.page_texts,
    queries.document_languages,
    queries.document_quality,
    queries.document_shards,
    queries.document_toxicity,
)

# Synthetic rows appended to the sample tables. Omitted columns are null.
EDGE_CASE_ROWS = {
    "documents": [{"text": text} for text in [*EDGE_CASE_TEXTS, "long text " * 20_000]],
    "labels": [{}, {"quality": 1, "toxic": 1}, {"quality": 0}],
    "benchmark": [{}, {"text": ""}, {"text": "Émile"}],
    "pages": [{}, {"url": "http://a.example"}, {"html": "<p>no address"}],
    "embeddings": [
        {"embedding": [x] * 64} for x in (0.0, None, math.nan, math.inf, -0.3)
    ]
    + [{}],
}


def parametrize_queries(functions):
    return pytest.mark.parametrize("query", functions, ids=lambda query: query.__name__)


def write_transformed_tables(source_dir: str, output_dir, transform) -> str:
    for name in TABLES:
        table = transform(name, pq.read_table(table_path(source_dir, name)))
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_corpus(small_data, tmp_path_factory):
    def add_edge_cases(name, table):
        key = table.column_names[0]
        rows = [
            {key: FIRST_EDGE_CASE_ID + 100 * i, **row}
            for i, row in enumerate(EDGE_CASE_ROWS[name])
        ]
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        for column in {*CLASHING_COLUMNS, "score", "size", "shard"} - set(
            table.column_names
        ):
            table = table.append_column(column, pa.array(["mine"] * len(table)))
        return table

    return write_transformed_tables(
        small_data, tmp_path_factory.mktemp("odd"), add_edge_cases
    )


@pytest.fixture(scope="module")
def empty_corpus(small_data, tmp_path_factory):
    return write_transformed_tables(
        small_data, tmp_path_factory.mktemp("none"), lambda name, table: table[:0]
    )


@parametrize_queries(REFERENCE_SQL)
def test_query_matches_reference_sql(spark, odd_corpus, query):
    assert_matches_sql(query(spark, odd_corpus), odd_corpus, REFERENCE_SQL[query])


@parametrize_queries(QUERIES_WITHOUT_SQL)
def test_edge_case_rows_produce_non_null_results(spark, odd_corpus, query):
    result = to_pandas(query(spark, odd_corpus).drop("url", "source"))
    table = read_pandas_table(
        odd_corpus, "pages" if query is queries.page_texts else "documents"
    )
    assert sorted(result.iloc[:, 0]) == sorted(table.iloc[:, 0])
    assert not result.isna().any().any() and not result.isin(["mine"]).any().any()


@pytest.fixture(scope="module")
def unruly_corpus(small_data, tmp_path_factory):
    """Write a corpus with duplicates, null IDs, all-null rows and one very long training token."""

    def add_dirty_rows(name, table):
        rows, key = table.to_pylist(), table.column_names[0]
        if name in ("documents", "labels"):
            rows = [row for row in rows if row[key] != 1]
            rows.append(
                {
                    key: 1,
                    "text": "ébo" * 150_000,
                    "lang": "fr",
                    "quality": 1,
                    "toxic": 0,
                }
            )
        null_id_rows = [{**row, key: None} for row in rows[:2]]
        return pa.Table.from_pylist([*rows, *rows[:3], *null_id_rows, {}], table.schema)

    return write_transformed_tables(
        small_data, tmp_path_factory.mktemp("unruly"), add_dirty_rows
    )


@parametrize_queries(
    [*QUERIES_WITHOUT_SQL, queries.contamination, queries.document_perplexity]
)
def test_duplicate_and_null_id_rows_each_produce_one_result(
    spark, unruly_corpus, query
):
    table = read_pandas_table(
        unruly_corpus, "pages" if query is queries.page_texts else "documents"
    )
    result = to_pandas(query(spark, unruly_corpus))
    assert sorted(result.iloc[:, 0].fillna(-1)) == sorted(table.iloc[:, 0].fillna(-1))


def test_each_stage_handles_dirty_rows_in_isolation(spark, unruly_corpus):
    docs = queries.read_corpus_table(spark, unruly_corpus, "documents")
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, unruly_corpus).select(docs.columns)
        assert (
            set() < set(collect_sorted_rows(result)) <= set(collect_sorted_rows(docs))
        )


@parametrize_queries([*REFERENCE_SQL, *QUERIES_WITHOUT_SQL, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_record_size_and_checksum_use_utf8_bytes(spark, odd_corpus):
    documents = read_pandas_table(odd_corpus, "documents")
    contents = zip(
        documents.doc_id, (text.encode() for text in documents.text.fillna(""))
    )
    expected = sorted(
        (key, len(content) + 16, zlib.crc32(content)) for key, content in contents
    )
    result = queries.document_shards(spark, odd_corpus).select(
        "doc_id", "size", "text_crc32"
    )
    assert collect_sorted_rows(result) == expected


@parametrize_queries(
    [queries.document_languages, queries.document_quality, queries.document_toxicity]
)
def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path, query):
    def corrupt_held_out_labels(name, table):
        rows = table.to_pylist()
        for row in rows:
            id_hash = zlib.crc32(str(row.get("doc_id")).encode())
            if name == "documents" and id_hash % 4 == 2:
                row.update(lang="other", source="other")
            if name == "labels" and id_hash % 3 == 1:
                row.update(quality=1 - row["quality"], toxic=1 - row["toxic"])
        return pa.Table.from_pylist(rows, table.schema)

    corrupted_dir = write_transformed_tables(
        small_data, tmp_path, corrupt_held_out_labels
    )
    assert collect_sorted_rows(query(spark, corrupted_dir)) == collect_sorted_rows(
        query(spark, small_data)
    )


def test_each_pipeline_stage_produces_expected_output(spark, odd_corpus):
    docs = queries.read_corpus_table(spark, odd_corpus, "documents")
    stage_inputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_inputs.append(to_pandas(docs))
        docs = materialize(stage(spark, docs, odd_corpus), name)
    raw, lang_filtered, deduplicated, decontaminated, mix = stage_inputs
    assert all(
        list(stage_input.columns) == list(raw.columns) for stage_input in stage_inputs
    )

    rejected_ids = set(raw.doc_id) - set(lang_filtered.doc_id)
    assert len(rejected_ids) >= 4 and min(rejected_ids) == FIRST_EDGE_CASE_ID
    groups = to_pandas(queries.simhash_groups(spark, odd_corpus))
    assert sorted(deduplicated.doc_id) == sorted(
        set(groups.component_id) & set(lang_filtered.doc_id)
    )
    contaminated_ids = set(
        to_pandas(queries.contamination(spark, odd_corpus).where("contaminated")).doc_id
    )
    assert sorted(decontaminated.doc_id) == sorted(
        set(deduplicated.doc_id) - contaminated_ids
    )
    assert len(lang_filtered) > len(deduplicated) > len(decontaminated)
    assert (
        set(mix.doc_id) <= set(decontaminated.doc_id)
        and mix.doc_id.value_counts().max() == 2
    )

    shards = docs.select("doc_id", "shard", "slot")
    assert sorted(to_pandas(shards).doc_id) == sorted(mix.doc_id)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, odd_corpus).select(shards.columns)
    ) == collect_sorted_rows(shards)
