"""Test Elias-Fano and token store round trips, and the BPE encoder against the tokenizers library."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starlayer.llm.byte_bpe import ByteBpeEncoder
from starlayer.llm.elias_fano import EliasFano
from starlayer.llm.token_store import read_token_store, write_token_store
from starlayer.llm.vocabularies import BYTE_BPE_FILE, get_tokenizer_path
from starlayer.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "s",
    "T",
    "'",
    "'ll",
    " ",
    "  ",
    "\n",
    "\t",
    "1",
    ".",
    "é",
    "à",
    " ",
    "　",
    "<|endoftext|>",
    "|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpeEncoder(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_elias_fano_select_returns_any_slice(gaps, repeats, data):
    values = list(accumulate(gaps * repeats))
    start = data.draw(st.integers(0, len(values) - 1))
    count = data.draw(st.integers(1, len(values) - start))
    assert (
        EliasFano.encode(values).select(start, count).tolist()
        == values[start : start + count]
    )


def test_elias_fano_size_is_near_theoretical_minimum():
    offsets = np.random.default_rng(0).integers(1, 2000, 10_000).cumsum()
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.low + encoded.high + encoded.samples) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.6
    )


def test_elias_fano_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select(1, 2)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_cached_encoding_matches_tokenizers_library(tokenizer, library, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_token_store_round_trips_documents_with_offsets(spark, tmp_path, library):
    rng = random.Random(0)
    tokenizer = ByteBpeEncoder(get_tokenizer_path(BYTE_BPE_FILE))
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randint(1, 30)) for _ in range(900))]
    rows = [
        (None, "No id."),
        *zip(range(-300, 10**4, 3), texts),
        (2**62, "Twice."),
        (2**62, "Twice."),
    ]
    docs_df = with_conflicting_columns(documents(spark, rng.sample(rows, len(rows))))
    path = str(tmp_path / "store")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_store(
            docs_df, path, tokenizer, end_id=7, segment_bytes=12_000
        )

    ids = [
        [*library.encode(text or "", add_special_tokens=False).ids, 7]
        for _, text in rows
    ]
    starts = [0, *accumulate(map(len, ids))]
    expected = [
        (doc_id, start, token_ids)
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    ]
    assert (
        list(map(tuple, read_token_store(spark, path).orderBy("start").collect()))
        == expected
    )
    assert manifest["tokens"] == starts[-1] and len(manifest["shard_starts"]) > 1

    requested_doc_ids = {-300, 1, 600, 2**62}
    fetched_rows = (
        read_token_store(spark, path, requested_doc_ids).orderBy("start").collect()
    )
    assert list(map(tuple, fetched_rows)) == [
        row for row in expected if row[0] in requested_doc_ids
    ]
    with pytest.raises(AnalysisException, match="exists"):
        write_token_store(docs_df, path, tokenizer, end_id=7)
