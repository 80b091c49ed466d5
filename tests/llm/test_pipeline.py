"""Test the pipeline end to end on a synthetic corpus with one injected case per stage."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starlayer.llm.vocabularies import PIECE_MODEL_FILE, get_tokenizer_path
from starlayer.session import create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset

RNG = random.Random(0)
CLEAN_TEXTS = {doc_id: prose(RNG, 300) for doc_id in range(100)}
JUNK_TEXTS = {doc_id: junk(RNG, 200) for doc_id in range(100, 150)}
ITEM, OWN_WORDS = prose(RNG, 24), prose(RNG, 240)
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[1],
    201: CLEAN_TEXTS[2] + " And one more sentence.",
    202: " ".join(CLEAN_TEXTS[3].split()[100:160]) + " " + OWN_WORDS,
    203: prose(RNG, 240) + "\n" + ITEM,
}


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    )


def write_corpus(spark, corpus_dir, texts: dict) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in [*CLEAN_TEXTS, *JUNK_TEXTS]
        if doc_id % 4
    ]
    make_corpus_df(spark, texts.items()).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_small_dataframe(spark, labels, "doc_id long, quality int").coalesce(
        1
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    create_small_dataframe(
        spark, [(0, ITEM)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_TEXTS | JUNK_TEXTS | INJECTED_TEXTS,
    )


def test_removes_injected_cases_and_preserves_clean_documents(spark, corpus):
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL_FILE)
    )
    expected = [
        (
            doc_id,
            len(text),
            *CONFLICTING_COLUMNS,
            reference_tokenizer.encode(text),
            len(reference_tokenizer.encode(text)),
        )
        for doc_id, text in (CLEAN_TEXTS | {202: OWN_WORDS}).items()
    ]
    assert sorted(map(tuple, corpus_pipeline.run(spark, corpus).collect())) == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_passes_edge_case_rows_through_unchanged(spark, corpus, stage):
    docs_df = make_corpus_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS, 1000),
            (1003, "word"),
            (None, None),
            (None, "word"),
        ],
    )
    result_df = stage(spark, docs_df, corpus)
    assert result_df.dtypes == docs_df.dtypes and row_multiset(
        result_df
    ) == row_multiset(docs_df)
