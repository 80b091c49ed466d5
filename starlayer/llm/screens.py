"""Bitmap filters that prune non-matching rows before a shuffle. They affect a join's cost, never its result."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.tasks import make_arrow_udf
from starlayer.operators.joins import can_broadcast, semi_join, anti_join

# Caps the bitmap at 32 MB regardless of the number of hashes. A fuller bitmap has a higher false positive rate.
MOST_BITS = 1 << 28


def build_bitmap_filter(hashes: DataFrame, bits_per_hash: int = 1024) -> Broadcast:
    """Build and broadcast a bitmap from a single column of hashes. Each hash sets the bit indexed by its low bits."""
    num_bits = min(MOST_BITS, bits_per_hash << hashes.count().bit_length())
    blocks = hashes.toDF("hash").groupBy(
        F.expr(f"shiftright(hash & {num_bits - 1}, 6) AS block")
    )
    block_masks = blocks.agg(
        F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each signed 64-bit hash for membership in the bitmap. False positives are possible."""
    return ((bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63)) & 1).astype(
        bool
    )


def semi_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents that match a row of the materialised ``keys``. Few non-matching rows are shuffled."""
    if can_broadcast(keys):
        # Without the hint, AQE may re-estimate the keys from their uncompressed size and shuffle every text.
        return docs.join(F.broadcast(keys), keys.columns, "left_semi")
    return semi_join(docs.filter(_might_match_keys(keys)), keys)


def anti_join_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents with no null-safe match in the materialised ``keys``. Few of them are shuffled."""
    if can_broadcast(keys) or keys.count() > MOST_BITS:
        return anti_join(docs, keys, nulls_match=True)
    might_match = _might_match_keys(keys)
    return docs.filter(~might_match).union(
        anti_join(docs.filter(might_match), keys, nulls_match=True)
    )


def _might_match_keys(keys: DataFrame) -> Column:
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    bitmap = build_bitmap_filter(keys.select(id_hash), bits_per_hash=64)
    might_contain_udf = make_arrow_udf(
        keys.sparkSession,
        lambda hashes: might_contain(bitmap.value, hashes.to_numpy()),
        "boolean",
    )
    return might_contain_udf(id_hash)
