"""Exact substring deduplication by super-k-mer partitioning: remove passages that occur in an earlier document.

A *window* is a fixed number of consecutive words, and its *minimiser* is the smallest hash among its shorter word
n-grams. Equal windows have equal minimisers, and adjacent windows usually share one. A run of such windows, a
*super-k-mer*, is therefore shuffled to its minimiser's bucket as one string, where the windows are sorted by their
words. Hashes only determine the bucket; equality is always checked on the words themselves.

Minimisers are counted first. Text is shuffled only if its minimiser occurs in at least two documents, and a skewed
minimiser is salted by document into several buckets. Windows that a salted bucket cannot resolve on its own go
through another pass, in which every window is its own minimiser.

Only the first occurrence of a window in each document is shuffled, and a super-k-mer is shorter than two windows.
This keeps buckets small even if thousands of documents consist entirely of one repeated line.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    flatten_list_array,
    pack_rows,
    find_runs,
    expand_indices,
)
from starlayer.llm.staging import (
    DOCUMENT_KEY,
    Staging,
    checkpoint_result,
    with_document_key,
    text_hash,
)
from starlayer.llm.tasks import make_arrow_udf, map_slices
from starlayer.llm.words import WHITESPACE_TABLE, WordBatch
from starlayer.operators.joins import join_lookup

# Maximum number of buckets per minimiser in each pass. A bucket forwards a window for only one document, so
# these values also bound the number of documents per window in the next pass.
MAX_BUCKETS = (1 << 24, 1 << 12, 1)

# A passage is a contiguous part of a document that begins at word index ``start``.
_PASSAGE_KEY = [*DOCUMENT_KEY, "start"]


class SuperKmers(NamedTuple):
    """Runs of windows that share a minimiser, with each run's text index, first word index, word count and minimiser."""

    texts: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    minimisers: np.ndarray


def find_first_occurrences(
    words: WordBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's text index, its start word index, and the start of its first occurrence in that text."""
    text_idx, window_starts = words.windows(window)
    codes = pc.dictionary_encode(
        words.gram_hashes(window)[window_starts]
        + GOLDEN_GAMMA * text_idx.astype(np.uint64)
    ).indices
    # Dictionary codes are assigned in order of appearance, so a code first occurs where the running maximum increases.
    first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]
    duplicates = np.flatnonzero(
        (window_starts[first_idx] < window_starts) & (text_idx[first_idx] == text_idx)
    )
    first_occurrences = window_starts.copy()
    if len(duplicates):
        word_codes = pc.dictionary_encode(words.strings()).indices.to_numpy()
        for offset in range(window):
            duplicates = duplicates[
                word_codes[window_starts[duplicates] + offset]
                == word_codes[window_starts[first_idx[duplicates]] + offset]
            ]
        first_occurrences[duplicates] = window_starts[first_idx[duplicates]]
    return text_idx, window_starts, first_occurrences


def build_super_kmers(words: WordBatch, window: int, minimiser: int) -> SuperKmers:
    """Group each text's distinct windows into runs with the same minimum hash over n-grams of ``minimiser`` words."""
    min_hashes = words.gram_hashes(minimiser).view(np.int64)
    covered = 1
    ngrams_per_window = window - minimiser + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    text_idx, window_starts, first_occurrences = find_first_occurrences(words, window)
    text_idx = text_idx[window_starts == first_occurrences]
    window_starts = window_starts[window_starts == first_occurrences]
    min_hashes = min_hashes[window_starts]
    _, run_lengths = find_runs(
        text_idx, min_hashes, window_starts - np.arange(len(window_starts))
    )
    run_idx, positions = expand_indices(run_lengths)
    run_starts, window_counts = find_runs(run_idx, positions // window)
    return SuperKmers(
        text_idx[run_starts],
        window_starts[run_starts],
        window_counts + window - 1,
        min_hashes[run_starts],
    )


def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, minimiser: int = 12, bucket_rows: int = 4000
) -> DataFrame:
    """Remove the words covered by any window that also occurs in a document with a smaller ``doc_id``.

    Returns each input ``row`` as a struct, along with ``n_words``, ``n_removed``, the remaining ``text`` and the
    removed ``spans``. Spans are disjoint, ascending ranges of zero-based word indices, with ``end`` exclusive. Words
    are delimited by ASCII whitespace and compared case-sensitively. The whitespace after a span is removed with it;
    all other whitespace is preserved.

    ``minimiser`` (in words) and ``bucket_rows`` (super-k-mers per bucket) affect only partitioning, not the result.
    Rows with a null id are not deduplicated against any other row, and rows that share an id are not deduplicated
    against each other. A text shorter than one window is unchanged, and a null text stays null.
    """
    duplicate_spans = _find_duplicate_spans(docs, window, minimiser, bucket_rows)
    spans_by_doc = duplicate_spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    result_schema = "n_words long, n_removed long, text string, spans array<struct<start long, end long>>"
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, partial(_remove_spans, window), result_schema
    )
    joined = join_lookup(with_document_key(docs), spans_by_doc, DOCUMENT_KEY)
    return joined.select(
        "row", remove_spans_udf("row.text", "spans").alias("cut")
    ).select("row", "cut.*")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Deduplicate ``text`` with ``remove_duplicate_spans`` and drop rows whose words were all removed."""
    deduplicated = remove_duplicate_spans(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _find_duplicate_spans(
    docs: DataFrame, window: int, minimiser: int, bucket_rows: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of runs of windows found in an earlier document.

    Only the first occurrence of each window within a document is reported.
    """
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    passages = docs_with_id.select(
        F.col("doc_id").cast("long"), text_hash(), F.lit(0).alias("start"), "text"
    )
    width, span_dfs = min(minimiser, window), []
    for max_buckets in MAX_BUCKETS:
        shared_minimisers = _find_shared_minimisers(
            passages, window, width, bucket_rows, max_buckets
        )
        pass_result = checkpoint_result(
            _compare_in_buckets(
                join_lookup(passages, shared_minimisers, _PASSAGE_KEY, "inner"),
                window,
                width,
            )
        )
        span_dfs.append(pass_result.filter(F.isnull("text")).drop("text"))
        passages = pass_result.filter(F.isnotnull("text")).drop("end")
        width = window
        if passages.isEmpty():
            break
    return reduce(DataFrame.union, span_dfs)


def _find_shared_minimisers(
    passages: DataFrame, window: int, width: int, bucket_rows: int, max_buckets: int
) -> DataFrame:
    """Collect into ``wanted`` each passage's minimisers that also occur in another document, with their bucket counts."""

    def list_minimisers(doc_ids, text_hashes, starts, texts):
        kmers = build_super_kmers(WordBatch(texts, WHITESPACE_TABLE), window, width)
        return (
            doc_ids.take(kmers.texts),
            text_hashes.take(kmers.texts),
            starts.take(kmers.texts),
            kmers.minimisers,
        )

    with Staging(passages.sparkSession) as stage:
        minimisers = stage(
            map_slices(
                passages,
                list_minimisers,
                "doc_id long, text_hash long, start int, minimiser long",
            )
        )
        minimiser_stats = minimisers.groupBy("minimiser").agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            F.least(F.ceil(F.count("*") / bucket_rows), F.lit(max_buckets)).alias(
                "buckets"
            ),
        )
        shared = join_lookup(
            minimisers,
            minimiser_stats.filter("shared").drop("shared"),
            ["minimiser"],
            "inner",
        )
        return checkpoint_result(
            shared.groupBy(*_PASSAGE_KEY).agg(
                F.collect_set(F.struct("minimiser", "buckets")).alias("wanted")
            )
        )


def _compare_in_buckets(passages: DataFrame, window: int, width: int) -> DataFrame:
    """Return confirmed duplicate spans with a null ``text``, and unresolved spans with their text for the next pass."""
    kmers = map_slices(
        passages.select(*_PASSAGE_KEY, "text", "wanted"),
        partial(_pack_shared_super_kmers, window, width),
        "minimiser long, buckets long, doc_id long, text_hash long, start int, text string",
    )
    buckets = kmers.groupBy(
        "minimiser", "buckets", F.pmod(F.xxhash64("doc_id"), "buckets")
    ).agg(F.collect_set(F.struct(*_PASSAGE_KEY, "text")).alias("members"))
    return map_slices(
        buckets.select((F.col("buckets") > 1).alias("split"), "members"),
        partial(_sort_windows, window),
        "doc_id long, text_hash long, start int, end int, text string",
    )


def _pack_shared_super_kmers(
    window, width, doc_ids, text_hashes, starts, texts, wanted
):
    words = WordBatch(texts, WHITESPACE_TABLE)
    kmers = build_super_kmers(words, window, width)
    minimisers, bucket_counts = wanted.flatten().flatten()
    match_idx = pc.index_in(kmers.minimisers, minimisers)
    kmers = SuperKmers(
        *(field[match_idx.is_valid().to_numpy(zero_copy_only=False)] for field in kmers)
    )
    return (
        kmers.minimisers,
        bucket_counts.take(match_idx.drop_null()),
        doc_ids.take(kmers.texts),
        text_hashes.take(kmers.texts),
        starts.to_numpy()[kmers.texts] + kmers.firsts - words.offsets[kmers.texts],
        words.passages(kmers.firsts, kmers.sizes),
    )


def _sort_windows(window, split, members):
    members, offsets = flatten_list_array(members)
    doc_ids, text_hashes, starts, texts = members.flatten()
    words = WordBatch(texts, WHITESPACE_TABLE)
    text_idx, window_starts = words.windows(window)
    word_codes = pc.dictionary_encode(words.strings()).indices.to_numpy()
    window_keys = pack_rows(sliding_window_view(word_codes, window)[window_starts])
    ranks = pc.rank(window_keys, tiebreaker="dense").to_numpy().astype(np.int64)

    window_doc_ids = doc_ids.to_numpy()[text_idx]
    min_doc_ids = np.full(len(ranks) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, window_doc_ids)
    is_duplicate = min_doc_ids[ranks] < window_doc_ids

    run_starts, window_counts = find_runs(text_idx, is_duplicate)
    is_salted = np.repeat(split.to_numpy(zero_copy_only=False), np.diff(offsets))
    should_emit = is_duplicate[run_starts] | is_salted[text_idx[run_starts]]
    run_starts = run_starts[should_emit]
    span_lengths = window_counts[should_emit] + window - 1
    text_idx = text_idx[run_starts]
    window_starts = window_starts[run_starts]
    span_starts = starts.to_numpy()[text_idx] + window_starts - words.offsets[text_idx]
    unresolved_texts = pc.if_else(
        is_duplicate[run_starts], None, words.passages(window_starts, span_lengths)
    )
    return (
        doc_ids.take(text_idx),
        text_hashes.take(text_idx),
        span_starts,
        span_starts + span_lengths,
        unresolved_texts,
    )


def _find_all_occurrences(
    window: int, texts: pa.Array, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and in-text word index of every occurrence of a window within one of that text's spans."""
    spans, offsets = flatten_list_array(spans)
    affected_idx = np.flatnonzero(np.diff(offsets))
    words = WordBatch(texts.take(affected_idx), WHITESPACE_TABLE)
    starts, ends = (bound.to_numpy() for bound in spans.flatten())
    span_idx, positions = expand_indices(ends - starts - window + 1)
    is_duplicate = np.zeros(words.offsets[-1], bool)
    is_duplicate[
        (starts + np.repeat(words.offsets[:-1], np.diff(offsets)[affected_idx]))[
            span_idx
        ]
        + positions
    ] = True
    text_idx, window_starts, first_occurrences = find_first_occurrences(words, window)
    text_idx = text_idx[is_duplicate[first_occurrences]]
    window_starts = window_starts[is_duplicate[first_occurrences]]
    return affected_idx[text_idx], window_starts - words.offsets[text_idx]


def _remove_spans(window: int, texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = WordBatch(texts, WHITESPACE_TABLE)
    text_idx, positions = _find_all_occurrences(window, texts, spans)
    run_starts, window_counts = find_runs(
        text_idx, np.cumsum(np.diff(positions, prepend=0) > window)
    )
    text_idx = text_idx[run_starts]
    starts = positions[run_starts]
    ends = positions[run_starts + window_counts - 1] + window
    merged_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    columns = {
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
        ),
        "text": pc.if_else(
            texts.is_null(),
            None,
            words.without(starts + words.offsets[text_idx], ends - starts),
        ),
        "spans": to_list_array(
            merged_spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
