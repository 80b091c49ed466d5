"""Vectorized word tokenization. Words are stored as arrays of offsets and hashes to avoid per-word Python objects."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starlayer.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
    expand_indices,
)

SPACE = 0x20

# Each translation table maps a byte to its normalized form, or to a space if it is a word separator.
WHITESPACE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
ALPHABETIC_LOWER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)
).lower()

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, processing eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    blocks = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    hashes = mix64(
        blocks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_spans] - 1) // 8
    parent_indices, block_indices = expand_indices(tail_block_counts)
    spans = long_spans[parent_indices]
    byte_offsets = 8 * (block_indices + 1)
    tail_blocks = (
        blocks[starts[spans] + byte_offsets]
        & _PREFIX_MASKS[np.minimum(lengths[spans] - byte_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks + GOLDEN_GAMMA * byte_offsets.astype(np.uint64)),
        sizes_to_offsets(tail_block_counts)[:-1],
    )
    return mix64(hashes)


class WordBatch:
    """A tokenized batch of texts, with words indexed across the whole batch. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words starting at index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self._original, self._text_offsets = unpack_binary(padded_texts)
        self.data = np.frombuffer(
            self._original.tobytes().translate(translation_table), np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._edges, self._text_offsets) // 2
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.BinaryArray:
        """Return each word, normalized by the translation table."""
        return pack_binary(
            self.data[self.data != SPACE], sizes_to_offsets(self.ends - self.starts)
        )

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word; invalid where its text has fewer than ``n`` words left."""
        ngram_hashes = self.hashes.copy()
        for step in range(1, min(n, len(ngram_hashes))):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-step] += self.hashes[step:]
        return mix64(ngram_hashes)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``n``-word window that lies within a single text."""
        text_indices, positions = expand_indices(np.maximum(self.counts - n + 1, 0))
        return text_indices, self.offsets[text_indices] + positions

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def passages(
        self, span_starts: np.ndarray, word_counts: np.ndarray
    ) -> pa.StringArray:
        """Return the normalized text of each span of one or more words, with separators replaced by spaces."""
        data = self.data.tobytes()
        bounds = zip(
            self.starts[span_starts].tolist(),
            self.ends[span_starts + word_counts - 1].tolist(),
            strict=True,
        )
        return pa.array([data[start:end] for start, end in bounds], pa.binary()).view(
            pa.string()
        )

    def without(
        self, span_starts: np.ndarray, word_counts: np.ndarray
    ) -> pa.StringArray:
        """Remove sorted, non-overlapping word spans and their trailing separators from the original texts."""
        text_ends = self._text_offsets[1:] - 1
        next_word_starts = np.append(self.starts, len(self.data))[
            span_starts + word_counts
        ]
        bounds = np.column_stack(
            (
                self.starts[span_starts],
                np.minimum(next_word_starts, text_ends[self.text_of(span_starts)]),
            )
        )
        lengths = np.diff(bounds.ravel(), prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        keep_mask[text_ends] = False
        removed_bytes = np.bincount(
            self.text_of(span_starts), lengths[1::2], len(text_ends)
        ).astype(np.int64)
        return pack_binary(
            self._original[keep_mask],
            sizes_to_offsets(np.diff(self._text_offsets) - 1 - removed_bytes),
        ).view(pa.string())


def split_at_boundaries(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts where ``boundary_table[byte, next_byte]`` is true. Return the segments and each text's offset in them."""
    data, text_offsets = unpack_binary(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel().take(
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return pack_binary(data, offsets), np.searchsorted(offsets, text_offsets)


class WordCache:
    """A compact cache from words to binary values. Entries may be evicted, but a lookup never returns a wrong value."""

    MOST_BYTES = 48 << 20

    def __init__(self, expected_words: int = 1 << 20):
        self._slots = np.empty(4 * expected_words + 1, np.int32)
        self._clear()

    def add(self, words: pa.BinaryArray, values: pa.BinaryArray) -> None:
        """Cache a value for each word. On a slot collision, the later word evicts the earlier one."""
        np.maximum.at(
            self._slots,
            self._slot_of(words),
            np.arange(len(words), dtype=np.int32) + len(self._words),
        )
        self._words, self._values = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._values, values])

    def get(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the cached value of each word, or null on a cache miss."""
        indices = self._slots[self._slot_of(words)]
        indices = pa.array(indices, mask=indices < 0)
        return self._values.take(
            pc.if_else(pc.equal(self._words.take(indices), words), indices, None)
        )

    def get_or_compute(
        self, words: pa.BinaryArray, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.BinaryArray:
        """Return the value of each word, calling ``compute`` only on the distinct words that are not cached."""
        if self._words.nbytes + self._values.nbytes > self.MOST_BYTES:
            self._clear()
        encoded = pc.dictionary_encode(words)
        values = self.get(encoded.dictionary)
        if values.null_count:
            misses = encoded.dictionary.filter(values.is_null())
            self.add(misses, computed := compute(misses))
            values = pc.replace_with_mask(values, values.is_null(), computed)
        return values.take(encoded.indices)

    def _clear(self) -> None:
        self._slots.fill(-1)
        self._words = self._values = pa.array([], pa.binary())

    def _slot_of(self, words: pa.BinaryArray) -> np.ndarray:
        data, offsets = unpack_binary(words)
        return (
            hash_spans(data, offsets[:-1], np.diff(offsets)) % len(self._slots)
        ).astype(np.int64)
