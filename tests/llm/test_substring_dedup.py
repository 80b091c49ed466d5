"""Test substring deduplication against a brute-force index of all word windows."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from starlayer.llm.substring_dedup import (
    remove_duplicate_spans,
    find_first_occurrences,
    remove_repeated_passages,
    build_super_kmers,
)
from starlayer.llm.words import WHITESPACE_TABLE, WordBatch
from starlayer.session import session_settings
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    NO_BROADCAST_CONF,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import row_multiset


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def brute_force(rows: list[tuple], window: int) -> Counter:
    first_doc_ids, result = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_ids.setdefault(words[start : start + window], doc_id) < doc_id:
                removed_positions.update(range(start, start + window))
        result[
            doc_id,
            len(words),
            len(removed_positions),
            tuple(
                word for pos, word in enumerate(words) if pos not in removed_positions
            ),
        ] += 1
    return result


def corpus(window: int) -> list[tuple]:
    rng = random.Random(window)
    passage = random_words(rng, 3 * window)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(passage * 20)]
    texts += [
        " ".join([*passage[:7] * rng.randint(1, 60), "pause", *passage[:7] * 9])
        for _ in range(20)
    ]
    for _ in range(120):
        start = rng.randrange(2 * window)
        excerpt = passage[
            start : start + rng.choice([window - 1, window, window + 1, 2 * window])
        ]
        prefix = rng.choices("abc", k=rng.randint(0, 2 * window))
        suffix = random_words(rng, rng.randint(0, window))
        words = [*prefix, *excerpt, *suffix]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    return [*rows, *rows[-5:], (None, texts[-1]), (rows[-1][0], texts[-2])]


@pytest.mark.parametrize(
    ("window", "minimiser", "bucket_rows"),
    [(50, 12, 4000), (50, 12, 7), (6, 2, 3), (1, 12, 4000)],
)
def test_remove_duplicate_spans_matches_brute_force(
    spark, window, minimiser, bucket_rows
):
    docs_df = documents(spark, corpus(window))
    with session_settings(spark, NO_BROADCAST_CONF):
        result_rows = remove_duplicate_spans(
            docs_df, window, minimiser, bucket_rows
        ).collect()
    actual = Counter(
        (r.row.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in result_rows
    )
    assert actual == brute_force(corpus(window), window)
    for row, _, _, text, spans in result_rows:
        removed_positions = {pos for span in spans for pos in range(*span)}
        assert split_words(text) == tuple(
            word
            for pos, word in enumerate(split_words(row.text))
            if pos not in removed_positions
        )
        assert all(
            prev_span.end < next_span.start for prev_span, next_span in pairwise(spans)
        )


def test_preserves_whitespace_and_other_columns_and_drops_fully_duplicated_rows(spark):
    rows = enumerate(
        [
            "a b c",
            " X\ty  a\nb c\n\nZ \n",
            "a  b  c",
            None,
            "",
            "A b c a b c",
            "q r s q r s",
        ],
        1,
    )
    expected = [
        (1, "a b c"),
        (2, " X\ty  Z \n"),
        (4, None),
        (5, ""),
        (6, "A b c "),
        (7, "q r s q r s"),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window=3
    )
    assert row_multiset(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_super_kmers_cover_each_window_once_with_bounded_overhead():
    words = WordBatch(
        pa.array([" ".join(random_words(random.Random(0), 20_000))]), WHITESPACE_TABLE
    )
    super_kmers = build_super_kmers(words, window=50, minimiser=12)
    assert (super_kmers.sizes - 49).sum() == 20_000 - 49
    assert super_kmers.sizes.sum() < 4 * 20_000


@pytest.mark.parametrize("line", ["0 ", "all work and no play\n"])
def test_periodic_text_collapses_to_one_short_super_kmer(line):
    super_kmers = build_super_kmers(
        WordBatch(pa.array([line * 20_000] * 2), WHITESPACE_TABLE),
        window=50,
        minimiser=12,
    )
    assert super_kmers.sizes.tolist() == [49 + len(line.split())] * 2


def test_super_kmer_length_is_bounded_for_recurring_minimiser():
    words = WordBatch(
        pa.array([" ".join(random.Random(0).choices("01", k=20_000))]), WHITESPACE_TABLE
    )
    super_kmers = build_super_kmers(words, window=50, minimiser=1)
    assert (
        super_kmers.sizes - 49
    ).sum() == 20_000 - 49 and super_kmers.sizes.max() < 100


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        WordBatch,
        "gram_hashes",
        lambda words, width: np.zeros(len(words.starts), np.uint64),
    )
    _, _, first_occurrences = find_first_occurrences(
        WordBatch(pa.array(["a b c a b", "a b"]), WHITESPACE_TABLE), window=2
    )
    assert first_occurrences.tolist() == [0, 1, 2, 0, 5]
