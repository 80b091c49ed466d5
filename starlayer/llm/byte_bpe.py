"""Byte-level BPE encoding using the tokenizers library, with a cache to avoid re-encoding frequent words."""

import json
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starlayer.llm.arrays import (
    as_objects,
    sizes_to_offsets,
    pack_binary,
    unpack_binary,
)
from starlayer.llm.tasks import slice_batch
from starlayer.llm.words import WordCache, split_at_boundaries

# The highest whitespace code point in Unicode is the ideographic space (U+3000).
_WHITESPACE = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]


class ByteBpeEncoder:
    """Encodes texts to the same token IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text. Broadcast the instance
    so that each Python worker reuses its word cache across tasks.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        self._cuttable = _build_safe_split_table(config)
        self.vocabulary_size = 1 + max(
            [
                *config["model"]["vocab"].values(),
                *(t["id"] for t in config["added_tokens"]),
            ]
        )
        self.dtype = "<u2" if self.vocabulary_size <= 1 << 16 else "<u4"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets of each text. Null texts produce no tokens."""
        words, text_offsets = split_at_boundaries(texts, self._cuttable)
        token_ids, word_offsets = unpack_binary(
            self._cache.get_or_compute(words, self._encode_words), self.dtype
        )
        return token_ids, word_offsets[text_offsets]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        encoded = []
        for batch in slice_batch(words.view(pa.string()), 1 << 13):
            encoding = self._tokenizer.encode(
                as_objects(batch), is_pretokenized=True, add_special_tokens=False
            )
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            encoded.append(
                pack_binary(
                    np.array(encoding.ids, self.dtype), sizes_to_offsets(token_counts)
                )
            )
        return pa.concat_arrays(encoded)


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Return a mask of the byte pairs the tokenizer always splits between, or all false for non-standard configs."""
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_standard
        or config["normalizer"]
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens)
    ):
        return can_split

    letters = set(string.ascii_letters.encode())
    can_split[np.ix_(list(letters), list(set(range(128)) - letters))] = True
    non_whitespace_end_bytes = set(range(256)) - {
        char.encode()[-1] for char in _WHITESPACE
    }
    can_split[np.ix_(list(non_whitespace_end_bytes), list(b" \n"))] = True
    for token in added_tokens:
        for pair in pairwise(token["content"].encode()):
            can_split[pair] = False
    return can_split
