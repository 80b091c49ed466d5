"""Encode a corpus into SentencePiece token ids and decode ids back to text.

Texts are split into *words* at positions that no piece can span, so tokenising each word separately gives the same
ids as tokenising the whole text. Each distinct word in the corpus is segmented once, in ``piece_lattice``. A bounded
number of the most frequent words is broadcast to the executors, and the remaining words are looked up with a join.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starlayer.llm.arrays import (
    to_list_array,
    as_objects,
    flatten_list_array,
    pack_binary,
    unpack_binary,
)
from starlayer.llm.piece_lattice import segment_words
from starlayer.llm.staging import DOCUMENT_KEY, Staging, checkpoint_result, text_hash
from starlayer.llm.tasks import make_arrow_udf, map_slices
from starlayer.llm.vocabularies import SPACE_MARK, PieceModel, load_piece_model
from starlayer.llm.words import WordCache, split_at_boundaries
from starlayer.operators.joins import join_lookup

WORDS_PER_TASK = 40_000

# Appending these bytes to a serialised model disables the normaliser's leading space (add_dummy_prefix).
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


@dataclass(frozen=True)
class _Cutter:
    """Pre-tokeniser that splits between bytes not adjacent in any piece, but never inside a UTF-8 character."""

    cuttable: np.ndarray
    leading_space: bool

    @classmethod
    def of(cls, model: PieceModel) -> "_Cutter":
        can_split = np.ones((256, 256), bool)
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in model.pieces), np.uint8
        )
        can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        can_split[:, 0x80:0xC0] = False
        return cls(can_split, model.leading_space)

    def __call__(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        prefix = b" " * self.leading_space
        space_mark = SPACE_MARK.encode()
        normalised = [
            prefix + text.replace(space_mark, b" ") if text else b""
            for text in as_objects(texts.cast(pa.binary()))
        ]
        words, offsets = split_at_boundaries(
            pa.array(normalised, pa.binary()), self.cuttable
        )
        return pc.dictionary_encode(words), offsets


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    max_common_words: int = 1 << 20,
    max_word_length: int = 128,
) -> DataFrame:
    """Replace ``text`` with ``ids``, the token ids that the SentencePiece library produces for the whole text.

    A null text gives null and an empty text gives an empty array. Null and duplicate ``doc_id`` values are allowed,
    and an existing ``ids`` column is overwritten. At most ``max_common_words`` words are broadcast. Lattice
    segmentation is quadratic in word length, so the rare words longer than ``max_word_length`` characters, such as
    a long line of dashes, are segmented by the library instead. Neither limit affects the resulting ids.
    """
    spark = docs.sparkSession
    model = load_piece_model(model_path)
    splitter = _Cutter.of(model)
    with Staging(spark) as stage:
        word_counts = stage(_count_words(docs, splitter))
        num_partitions = max(
            math.ceil(word_counts.count() / WORDS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        is_short = F.length("word") <= max_word_length
        segmented = stage(
            segment_words(
                word_counts.filter(is_short).repartition(num_partitions, "word"), model
            )
        )
        long_words = word_counts.filter(~is_short).withColumn(
            "ids", _encode_with_sentencepiece(spark, model_path)
        )
        broadcast_cache = spark.sparkContext.broadcast(
            _build_common_word_cache(segmented, max_common_words)
        )

        word_lookup = segmented.union(long_words).select("word", "ids")
        uncommon_words = join_lookup(
            _extract_uncommon_words(docs, splitter, broadcast_cache),
            word_lookup,
            ["word"],
            "inner",
        )
        doc_lookups = checkpoint_result(
            uncommon_words.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set(F.struct("word", "ids")).alias("glossary")
            )
        )

    # Compress texts before the shuffle, since Spark's own fast codec compresses prose poorly.
    compress_udf = make_arrow_udf(spark, _compress, "binary")
    assemble_udf = make_arrow_udf(
        spark,
        lambda *columns: _assemble_token_ids(splitter, broadcast_cache.value, *columns),
        "array<int>",
    )
    other_columns = F.struct("*").dropFields("text", "ids").alias("row")
    compressed_docs = docs.select(
        "doc_id", text_hash(), other_columns, compress_udf("text").alias("text")
    )
    joined = join_lookup(compressed_docs, doc_lookups, DOCUMENT_KEY, nulls_match=True)
    return joined.select("row.*", assemble_udf("text", "glossary").alias("ids"))


def decode_pieces(
    spark: SparkSession, model_path: str, ids: Column | str = "ids"
) -> Column:
    """Decode an array of token ids to text. A null array gives null.

    Control ids, nulls and out-of-vocabulary ids are skipped, and fallback bytes that are not valid UTF-8 become
    U+FFFD. Encoding and decoding round-trip, except that U+2581, the model's space marker, decodes to a space.
    """
    return make_arrow_udf(spark, _Decoder(load_piece_model(model_path)), "string")(ids)


class _Decoder:
    def __init__(self, model: PieceModel):
        self.spellings = [*model.surfaces, b""]
        self.spaced = [
            token_id
            for piece, (token_id, _) in model.pieces.items()
            if model.leading_space and piece[0] == " "
        ]

    @cached_property
    def surfaces(self) -> pa.BinaryArray:
        """The decoded bytes of every id in mid-text position, followed by those of every id at the start of a text."""
        initial_surfaces = list(self.spellings)
        for token_id in self.spaced:
            initial_surfaces[token_id] = initial_surfaces[token_id][1:]
        return pa.array(self.spellings + initial_surfaces, pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids, offsets = flatten_list_array(id_lists)
        ids = ids.fill_null(-1).to_numpy().astype(np.int64)
        empty_id = len(self.spellings) - 1
        ids[(ids < 0) | (ids > empty_id)] = empty_id
        non_empty_idx = np.append(
            np.flatnonzero(pc.binary_length(self.surfaces).to_numpy()[ids]), len(ids)
        )
        first_idx = non_empty_idx[np.searchsorted(non_empty_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += len(self.spellings)
        data, byte_offsets = unpack_binary(self.surfaces.take(ids))
        texts = [
            text.decode(errors="replace")
            for text in as_objects(pack_binary(data, byte_offsets[offsets]))
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _count_words(docs: DataFrame, splitter: _Cutter) -> DataFrame:
    def count_slice(texts):
        words, _ = splitter(texts)
        return words.dictionary.view(pa.string()), np.bincount(words.indices.to_numpy())

    partial_counts = map_slices(
        docs.select("text"),
        count_slice,
        "word string, occurrences long",
        most_bytes=4 << 20,
    )
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def _encode_with_sentencepiece(spark: SparkSession, model_path: str) -> Column:
    model_bytes = Path(model_path).read_bytes() + _NO_LEADING_SPACE

    def encode(words):
        return SentencePieceProcessor(model_proto=model_bytes).encode(
            as_objects(words), num_threads=1
        )

    return make_arrow_udf(spark, encode, "array<int>")("word")


def _build_common_word_cache(segmented: DataFrame, max_words: int) -> WordCache:
    """Cache the ids of up to ``max_words`` of the most frequent words. Words seen once are not worth broadcasting."""
    binned = segmented.filter("occurrences > 1").withColumn(
        "level", F.floor(4 * F.log2("occurrences"))
    )
    level_counts = sorted(binned.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = np.cumsum([count for _, count in level_counts])
    cached_levels = [
        level
        for (level, _), total in zip(level_counts, cumulative_counts, strict=True)
        if total <= max_words
    ]
    table = (
        binned.filter(F.col("level").isin(cached_levels))
        .select("level", "word", "ids")
        .toArrow()
        .sort_by("level")
    )
    ids, offsets = flatten_list_array(table["ids"].combine_chunks())
    cache = WordCache(2 * len(table))
    cache.add(
        table["word"].combine_chunks().cast(pa.binary()),
        pack_binary(ids.to_numpy(), offsets),
    )
    return cache


def _extract_uncommon_words(
    docs: DataFrame, splitter: _Cutter, broadcast_cache: Broadcast
) -> DataFrame:
    def find_cache_misses(doc_ids, text_hashes, texts):
        words, offsets = splitter(texts)
        is_uncached = (
            broadcast_cache.value.get(words.dictionary)
            .is_null()
            .to_numpy(zero_copy_only=False)
        )
        word_codes = words.indices.to_numpy()
        positions = np.flatnonzero(is_uncached[word_codes])
        doc_idx = np.searchsorted(offsets, positions, "right") - 1
        doc_idx, word_codes = np.divmod(
            np.unique(doc_idx * len(is_uncached) + word_codes[positions]),
            max(len(is_uncached), 1),
        )
        return (
            doc_ids.take(doc_idx),
            text_hashes.take(doc_idx),
            words.dictionary.take(word_codes).view(pa.string()),
        )

    keyed_docs = docs.select(F.col("doc_id").cast("long"), text_hash(), "text")
    return map_slices(
        keyed_docs, find_cache_misses, "doc_id long, text_hash long, word string"
    )


def _compress(texts: pa.Array) -> list[bytes | None]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [text and compress(text) for text in as_objects(texts.cast(pa.binary()))]


def _assemble_token_ids(
    splitter: _Cutter, cache: WordCache, compressed: pa.Array, doc_lookups: pa.ListArray
) -> pa.ListArray:
    decompress = zstandard.ZstdDecompressor().decompress
    words, offsets = splitter(
        pa.array(
            [text and decompress(text) for text in as_objects(compressed)], pa.binary()
        )
    )
    lookup_words, lookup_ids = doc_lookups.flatten().flatten()
    ids, id_offsets = flatten_list_array(lookup_ids)
    uncommon_ids = pack_binary(ids.to_numpy(), id_offsets).take(
        pc.index_in(words.dictionary, lookup_words.cast(pa.binary()))
    )
    packed_ids = pc.coalesce(cache.get(words.dictionary), uncommon_ids)
    if packed_ids.null_count:
        raise ValueError("The texts changed while they were encoded; store them first")
    ids, id_offsets = unpack_binary(packed_ids.take(words.indices), np.int32)
    return to_list_array(ids, id_offsets[offsets], compressed.is_null())
