"""Tests for batched word processing, checked against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starlayer.llm.tasks import slice_batch
from starlayer.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    WHITESPACE_TABLE,
    WordCache,
    WordBatch,
    split_at_boundaries,
)
from tests.llm.corpora import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.none() | st.text("aAb é\n\t\0.", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_split_and_regex(texts):
    encoded_texts = [(text or "").encode() for text in texts]
    for byte_table, expected_words in [
        (WHITESPACE_TABLE, [text.split() for text in encoded_texts]),
        (
            ALPHANUMERIC_LOWER_TABLE,
            [
                re.findall(rb"[a-z0-9\x80-\xff]+", text.lower())
                for text in encoded_texts
            ],
        ),
    ]:
        words = WordBatch(
            pa.array(["skipped", *texts], pa.string()).slice(1), byte_table
        )
        assert words.counts.tolist() == list(map(len, expected_words))
        assert words.strings().to_pylist() == sum(expected_words, [])


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    words = WordBatch(
        pa.array(texts + ["aaaaaaaabbbbbbbbcccccccc aaaaaaaaccccccccbbbbbbbb a a\0"]),
        WHITESPACE_TABLE,
    )
    tokens, (_, starts) = words.strings().to_pylist(), words.windows(ngram_size)
    ngrams = [tuple(tokens[start : start + ngram_size]) for start in starts]
    hashes = words.gram_hashes(ngram_size)[starts].tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_split_parts_concatenate_to_original_texts():
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, ord(" ")] = True
    parts, offsets = split_at_boundaries(pa.array(EDGE_CASE_TEXTS), is_boundary)
    joined = [
        b"".join(parts[start:end].to_pylist()).decode()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert joined == [text or "" for text in EDGE_CASE_TEXTS]


def test_full_cache_evicts_entries_but_returns_correct_results():
    cache = WordCache(expected_words=2)
    miss_counts = []

    def reverse(words):
        miss_counts.append(len(words))
        return pa.array([word[::-1] for word in words.to_pylist()])

    words = pa.array([f"w{i % 40}".encode() for i in range(100)])
    for _ in range(2):
        assert cache.get_or_compute(words, reverse).to_pylist() == [
            word[::-1] for word in words.to_pylist()
        ]
    assert miss_counts[0] == 40 > miss_counts[1] > 0


def test_slice_batch_limits_size_without_splitting_oversized_rows():
    texts = pa.array(EDGE_CASE_TEXTS)
    parts = list(slice_batch(texts, 100))
    assert pa.concat_arrays(parts) == texts
    assert all(len(part) == 1 or part.nbytes <= 100 for part in parts)
