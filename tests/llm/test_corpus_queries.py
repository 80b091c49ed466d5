"""Test the named corpus queries against reference SQL and held-out labels on the shared data, and on empty input."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starlayer.llm import queries
from starlayer.llm.vocabularies import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    get_tokenizer_path,
)
from starlayer.plain_sql import load_plain_sql
from tests.support import assert_same_table, row_multiset

TABLES = ("documents", "labels", "benchmark")
QUERIES_WITH_SQL = [
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.near_duplicate_documents,
]
QUERIES_WITHOUT_SQL = [
    queries.quality_scores,
    queries.quality_rule_verdicts,
    queries.document_languages,
    queries.sentence_piece_ids,
    queries.stored_token_ids,
]


@pytest.fixture(scope="module")
def texts(medium_extracts):
    table = pq.read_table(f"{medium_extracts}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_extracts, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{medium_extracts}/{name}.parquet'"
            )
        expected = connection.sql(load_plain_sql(query.__name__)).to_arrow_table()
    assert_same_table(query(spark, medium_extracts).toArrow(), expected)


def test_empty_tables_return_empty_results(spark, small_extracts, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{small_extracts}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark, str(tmp_path)).collect(),
                QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL,
            )
        )


def test_quality_classifier_predicts_held_out_labels(spark, large_extracts):
    labels_df = queries.read_table(spark, large_extracts, "labels")
    scored_df = queries.quality_scores(spark, large_extracts).join(labels_df, "doc_id")
    assert (
        scored_df.filter("held_out")
        .selectExpr("avg(int(predicted = quality))")
        .first()[0]
        > 0.98
    )


def test_quality_rules_agree_with_unseen_labels(spark, medium_extracts):
    predictions_df = queries.quality_rule_verdicts(spark, medium_extracts).filter(
        "n_words >= 50"
    )
    labelled_df = predictions_df.join(
        queries.read_table(spark, medium_extracts, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_detects_language_of_held_out_documents(spark, medium_extracts):
    predictions_df = queries.document_languages(spark, medium_extracts).filter(
        "held_out"
    )
    labelled_df = predictions_df.join(
        queries.read_table(spark, medium_extracts, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_sentence_piece_ids_match_reference_tokenizer(spark, medium_extracts, texts):
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert (
        sorted(map(tuple, queries.sentence_piece_ids(spark, medium_extracts).collect()))
        == expected
    )


def test_stored_token_ids_match_reference_tokenizer(spark, medium_extracts, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts, [0, *accumulate(map(len, ids))], map(len, ids), map(zlib.crc32, ids)
    )
    assert row_multiset(queries.stored_token_ids(spark, medium_extracts)) == Counter(
        expected
    )
