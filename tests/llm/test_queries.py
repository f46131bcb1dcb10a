"""Test the queries with production parameters on sample tables with added edge-case rows and on empty tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from maltlake.llm import queries, queries_sql
from tests.llm.support import collect_by_doc_id
from tests.support import to_multiset, run_duckdb_query


@pytest.fixture(scope="module")
def texts(corpus):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(corpus / "documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.mix_sources, queries_sql.MIX_TARGETS, id="mix"),
        pytest.param(
            queries.group_near_duplicates,
            queries_sql.NEAR_DUPLICATE_COMPONENTS,
            id="near duplicates",
        ),
        pytest.param(queries.scan_licenses, queries_sql.NAMED_LICENSES, id="licences"),
        pytest.param(
            queries.top_inner_products,
            queries_sql.TOP_INNER_PRODUCTS,
            id="inner products",
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    expected = run_duckdb_query(statement, corpus)
    result = query(spark, corpus)
    assert result.columns[: expected.num_columns] == expected.column_names
    assert to_multiset(result, *expected.column_names) == to_multiset(expected)


def test_nearest_neighbours_have_high_recall_against_exact_search(spark, corpus):
    exact = to_multiset(
        run_duckdb_query(queries_sql.EXACT_NEAREST_NEIGHBOURS, corpus).drop_columns(
            "rank"
        )
    )
    approximate = to_multiset(queries.nearest_neighbours(spark, corpus).drop("rank"))
    assert approximate.total() == exact.total()
    assert (approximate & exact).total() >= 0.98 * exact.total()


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, corpus):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.register("documents", pq.read_table(corpus / "documents.parquet"))
        expected = (
            connection.sql(queries_sql.UNIGRAM_SCORES).to_arrow_table().to_pylist()
        )
    scores = collect_by_doc_id(queries.score_fluency(spark, corpus))
    held_out = [row for row in scores.values() if row["held_out"]]
    assert sum(row["score"] - row["base_score"] for row in held_out) > 0.2 * sum(
        row["n_tokens"] for row in held_out
    )
    assert len(scores) == len(expected)
    assert all(
        {column: scores[row["doc_id"]][column] for column in row} == pytest.approx(row)
        for row in expected
    )


def test_token_counts_match_sentencepiece(spark, corpus, texts):
    processor = SentencePieceProcessor(model_file=str(queries.get_piece_model_path()))
    token_counts = {
        doc_id: len(processor.encode(text)) for doc_id, text in texts.items()
    }
    expected = Counter(
        (doc_id, len(texts[doc_id].encode()), n_tokens, n_tokens > 4096)
        for doc_id, n_tokens in token_counts.items()
    )
    assert to_multiset(queries.count_tokens(spark, corpus)) == expected


def test_every_document_gets_a_toxicity_grade(spark, corpus, texts):
    graded = collect_by_doc_id(queries.grade_toxicity(spark, corpus))
    assert graded.keys() == texts.keys()
    assert {(row["toxic"], row["grade"] > 0) for row in graded.values()} == {
        (True, True),
        (False, False),
    }


def test_piece_encoding_round_trips_every_document(spark, corpus, texts):
    assert to_multiset(
        queries.encode_pieces(spark, corpus), "doc_id", "round_trip"
    ) == {(doc_id, True): 1 for doc_id in texts}


def test_every_document_is_in_exactly_one_shard(spark, corpus, texts):
    sharded = queries.shard_documents(spark, corpus)
    assert to_multiset(sharded, "doc_id", "n_bytes") == {
        (doc_id, len(text.encode())): 1 for doc_id, text in texts.items()
    }
    assert len(to_multiset(sharded, "shard")) == queries.NUM_SHARDS


@pytest.mark.parametrize(
    "query",
    [
        queries.mix_sources,
        queries.group_near_duplicates,
        queries.score_fluency,
        queries.nearest_neighbours,
        queries.count_tokens,
        queries.grade_toxicity,
        queries.scan_licenses,
        queries.encode_pieces,
        queries.top_inner_products,
        queries.shard_documents,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
