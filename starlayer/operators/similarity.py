"""Find all string pairs within Levenshtein distance 2 without an all-pairs comparison.

Each string is split into ``NUM_SEGMENTS`` segments. Two edits affect at most two segments, so the prefix before them,
the middle between them and the suffix after them all appear in the other string: the prefix and suffix at its ends,
the middle shifted by at most two positions. Strings are joined on a hash signature of these three parts, which is
selective because it covers two thirds of the string. Edit distance is computed only for these candidate pairs.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import join_lookup, semi_join
from starlayer.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 6

# (first omitted segment, second omitted segment, length difference between the strings, shift of the middle)
_SIGNATURE_SPECS = [
    (first, second, length_diff, shift)
    for first, second in combinations(range(NUM_SEGMENTS), 2)
    for length_diff in range(MAX_EDIT_DISTANCE + 1)
    for shift in (
        range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1) if second > first + 1 else [0]
    )
    if abs(shift) + abs(length_diff - shift) <= MAX_EDIT_DISTANCE
]
_UNSHIFTED_SIGNATURE_SPECS = [spec for spec in _SIGNATURE_SPECS if spec[2:] == (0, 0)]


def is_fuzzy_match(left: Column, right: Column) -> Column:
    """Return whether two distinct strings are within edit distance 2, or null if they are equal or either is null."""
    return F.when(left != right, F.levenshtein(left, right, MAX_EDIT_DISTANCE) > 0)


def find_similar_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Find pairs of strings that have the same ``blocking_keys`` values and an edit distance of 1 or 2.

    Returns one row per pair, with the blocking keys, ``text_a``, ``text_b`` and ``distance``.
    """
    texts_df = df.select(*blocking_keys, F.col(text_col).alias("text"))
    multi_value_blocks_df = (
        texts_df.groupBy(*blocking_keys)
        .agg((F.min("text") != F.max("text")).alias("varied"))
        .filter("varied")
    )
    distinct_texts_df = materialize(
        semi_join(texts_df, multi_value_blocks_df.select(*blocking_keys)).distinct()
    )

    shorter_df = _build_signatures(
        distinct_texts_df, _UNSHIFTED_SIGNATURE_SPECS
    ).withColumnRenamed("text", "text_a")
    longer_df = _build_signatures(
        distinct_texts_df, _SIGNATURE_SPECS
    ).withColumnRenamed("text", "text_b")
    is_ordered_pair = (F.length("text_a") < F.length("text_b")) | (
        F.col("text_a") < F.col("text_b")
    )
    candidate_pairs_df = join_lookup(
        longer_df,
        shorter_df,
        [*blocking_keys, "signature"],
        "inner",
        conditions=[is_ordered_pair],
    )
    distances_df = candidate_pairs_df.select(
        *blocking_keys,
        "text_a",
        "text_b",
        F.levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE).alias("distance"),
    )
    return distances_df.filter("distance > 0").distinct()


def _build_signatures(
    texts_df: DataFrame, specs: Sequence[tuple[int, int, int, int]]
) -> DataFrame:
    """Compute one ``signature`` per string and spec, segmenting as if the string were ``extra`` characters shorter."""
    specs_sql = ", ".join(
        f"({a} AS first, {b} AS second, {c} AS extra, {d} AS shift)"
        for a, b, c, d in specs
    )
    base_length = F.length("text") - F.col("cut.extra")

    def segment_start(segment_index: Column) -> Column:
        return (base_length * segment_index / NUM_SEGMENTS).cast("int")

    first = F.col("cut.first")
    second = F.col("cut.second")
    prefix = F.left("text", segment_start(first))
    middle = F.substr(
        "text",
        segment_start(first + 1) + F.col("cut.shift") + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right("text", base_length - segment_start(second + 1))
    signature = F.xxhash64(base_length, first, second, prefix, middle, suffix)
    # explode produces far more rows than Spark estimates, so hint a sort-merge join to prevent a broadcast.
    exploded_df = texts_df.withColumn(
        "cut", F.explode(F.expr(f"array({specs_sql})"))
    ).hint("merge")
    return exploded_df.select(*texts_df.columns, signature.alias("signature"))
