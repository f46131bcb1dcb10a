import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from maltlake.llm import queries
from maltlake.sources.tables import read_table
from maltlake.storage.scratch import materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, table


def test_each_stage_processes_previous_stage_output(spark, corpus):
    stage_dfs = [read_table(spark, corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(corpus))))
    *document_dfs, encoded_df = stage_dfs
    assert all(df.dtypes == document_dfs[0].dtypes for df in document_dfs)
    original, filtered, deduped, mixed = (
        to_multiset(df, "doc_id", "text") for df in document_dfs
    )

    toxic_ids = {
        row["doc_id"]
        for row in queries.grade_toxicity(spark, corpus).filter("toxic").collect()
    }
    assert toxic_ids and filtered == Counter(
        row for row in original if row[0] not in toxic_ids
    )

    assert deduped < filtered
    normalized_text_counts = Counter(
        tuple(words_of(text)) for _, text in deduped if words_of(text)
    )
    assert max(normalized_text_counts.values()) == 1
    assert len(normalized_text_counts) < len(
        {tuple(words_of(text)) for _, text in filtered if words_of(text)}
    )

    assert mixed.keys() < deduped.keys() and 1 < max(mixed.values()) <= 3
    word_counts = [
        sum(len(words_of(text)) for _, text in rows.elements())
        for rows in (deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.02)

    tokenizer = SentencePieceProcessor(model_file=str(queries.get_piece_model_path()))
    decoded = Counter(
        (doc_id, tokenizer.decode(ids))
        for doc_id, ids in encoded_df.select("doc_id", "ids").collect()
    )
    assert decoded == Counter((doc_id, text or "") for doc_id, text in mixed.elements())


def test_stages_handle_null_ids_duplicates_long_texts_and_conflicting_columns(
    spark, corpus
):
    long_text = generate_random_text(random.Random(1), 100_000)
    rows = [(1, "calm words", None)] * 2 + [
        (None, None, None),
        (2, "", None),
        (3, long_text, None),
        (4, long_text, None),
    ]
    conflicting_columns = [
        "toxic",
        "id",
        "kept",
        "plan",
        "copies",
        "size",
        "ids",
        "score",
    ]
    docs_df = input_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), *conflicting_columns
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(corpus)))
    actual = to_multiset(docs_df, "doc_id", "copies", docs_df["n_tokens"] > 0)
    assert actual == {
        (doc_id, "clash", doc_id in (1, 3)): 1 for doc_id in (None, 1, 2, 3)
    }


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, str(empty_corpus)).collect() == []
