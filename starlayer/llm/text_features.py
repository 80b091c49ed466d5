"""Language- and topic-independent features that measure how closely a text resembles prose."""

import string

import numpy as np
import pyarrow as pa

from starlayer.llm.arrays import find_runs, unpack_binary
from starlayer.llm.words import WHITESPACE_LOWER_TABLE, WordBatch

# Each feature is the fraction of a text's bytes that belong to the given class.
BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "line_break_share": b"\n",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "word_count",
    "mean_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
)
MAX_SHORT_WORD_BYTES = 3

# Number of low bits of a sort key that hold the n-gram hash. The high bits hold the text index.
_HASH_BITS = 44


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed over the whole text. Null and empty texts give all zeros."""
    data, offsets = unpack_binary(texts)
    histograms = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_shares = histograms / np.maximum(np.diff(offsets), 1)[:, None]
    entropy = -(
        byte_shares
        * np.log2(byte_shares, where=byte_shares > 0, out=np.zeros_like(byte_shares))
    ).sum(axis=1)

    words = WordBatch(texts, WHITESPACE_LOWER_TABLE)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    word_lengths = words.ends - words.starts
    word_means = [
        np.bincount(text_idx, values, len(texts)) / np.maximum(words.counts, 1)
        for values in (word_lengths, word_lengths <= MAX_SHORT_WORD_BYTES)
    ]
    class_shares = [
        byte_shares[:, list(class_bytes)].sum(axis=1)
        for class_bytes in BYTE_CLASSES.values()
    ]
    diversity = [
        *_compute_ngram_diversity(words, 1),
        *_compute_ngram_diversity(words, 3),
    ]
    return np.column_stack(
        [*class_shares, entropy, words.counts, *word_means, *diversity]
    )


def _compute_ngram_diversity(words: WordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word n-gram count and top n-gram frequency, as fractions of its total n-grams."""
    text_idx, ngram_starts = words.windows(n)
    keys = np.sort(
        (text_idx.astype(np.uint64) << _HASH_BITS)
        | (words.gram_hashes(n)[ngram_starts] >> (64 - _HASH_BITS))
    )
    run_starts, occurrences = find_runs(keys)
    top_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_counts, text_idx[run_starts], occurrences)
    ngram_totals = np.maximum(words.counts - n + 1, 1)
    return (
        np.bincount(text_idx[run_starts], minlength=len(ngram_totals)) / ngram_totals,
        top_counts / ngram_totals,
    )
