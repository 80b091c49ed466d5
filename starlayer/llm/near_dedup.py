"""Cluster near-duplicate documents by word-shingle similarity, using LSH banding over SetSketch registers.

1. Documents with identical shingle sets are deduplicated, with the smallest id representing them.
2. Sets whose registers all match within a band share a bucket. Each is paired only with the bucket's representative,
   so a bucket of size n yields n - 1 pairs. Pairs are prefiltered on their sketches and verified on the full sets.
3. Buckets whose members are now all connected are resolved. Members of the remaining buckets go through an exact
   prefix-filter join, which only pairs sets that are not yet connected and could reach the threshold.

This avoids a quadratic pair explosion, even for a million near duplicates or a passage found in a third of the corpus.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.arrays import (
    to_list_array,
    as_objects,
    sizes_to_offsets,
    pack_rows,
    find_runs,
    unpack_binary,
)
from starlayer.llm.linking import find_components
from starlayer.llm.screens import semi_join_documents, anti_join_documents
from starlayer.llm.set_sketch import REGISTER_DTYPE, JointEstimate, sketch
from starlayer.llm.staging import Staging, checkpoint_result, text_hash
from starlayer.llm.tasks import make_arrow_udf, map_slices
from starlayer.llm.words import WHITESPACE_LOWER_TABLE, WordBatch
from starlayer.operators.joins import join_lookup, semi_join

# Probability that the sketch estimate rejects a pair that meets the similarity threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of ``shingle``-word shingles have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words forms a single shingle.
    A pair with similarity s shares no band with probability at most (1 - s**band_registers)**bands, which is
    about one in ten million for the defaults. A lower threshold needs shorter or more bands.
    """

    shingle: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_registers: int = 5

    def __post_init__(self):
        if (
            min(self.shingle, self.bands, self.band_registers) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A text that is null or has no words matches nothing. Rows that share an id are treated as one document with the
    union of their matches. A row with a null id matches nothing and has a null component.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with Staging(docs.sparkSession) as stage:
        schema = "doc_id long, size long, fingerprint binary, registers binary"
        sketches = stage(map_slices(texts, partial(_sketch_texts, likeness), schema))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND size > 0")
        canonical_ids = valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("parent")
        )
        with_parent = stage(
            join_lookup(valid_sketches, canonical_ids, ["fingerprint"], "inner")
            .drop("fingerprint")
            .distinct()
        )
        duplicate_edges = with_parent.filter("doc_id != parent").select(
            F.col("doc_id").alias("node"), "parent"
        )

        components = _SimilarityLinker(
            texts, with_parent.filter("doc_id = parent").drop("parent"), likeness, stage
        ).connect(duplicate_edges)
        labelled = _with_component_id(
            sketches.select("doc_id", F.col("size").alias("n_shingles")), components
        )
        return checkpoint_result(
            labelled.withColumnRenamed("component", "component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and rows with a null id, unchanged."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, likeness)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return anti_join_documents(
        docs.select("doc_id", F.struct("*").alias("row")),
        checkpoint_result(duplicate_ids),
    ).select("row.*")


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = WordBatch(texts, WHITESPACE_LOWER_TABLE)
    ngram_hashes = words.gram_hashes(shingle_size)
    for short_length in np.intersect1d(words.counts, np.arange(1, shingle_size)):
        starts = words.offsets[:-1][words.counts == short_length]
        ngram_hashes[starts] = words.gram_hashes(short_length)[starts]
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_hashes = np.concatenate(
        [
            np.sort(ngram_hashes[start : start + count])
            for start, count in zip(words.offsets, counts)
        ]
    )
    unique_indices, _ = find_runs(
        np.repeat(np.arange(len(counts)), counts), sorted_hashes
    )
    return sorted_hashes[unique_indices], np.searchsorted(
        unique_indices, sizes_to_offsets(counts)
    )


class _SimilarityLinker:
    """Finds similarity edges between distinct shingle sets. Pairs and edges have columns ``node`` and ``parent``."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        likeness: SimilarityConfig,
        stage: Staging,
    ):
        self.likeness = likeness
        self.stage = stage
        self.sketches = sketches
        self.members = stage(self._shared_buckets())
        self.texts = stage(
            semi_join_documents(
                texts, stage(self.members.select("doc_id").distinct())
            ).distinct()
        )

    def connect(self, known_edges: DataFrame) -> DataFrame:
        """Return the connected components of the similarity edges combined with ``known_edges``."""
        components = find_components(
            known_edges.union(
                self._confirm(_pair_with_bucket_representative(self.members))
            )
        )
        members = _with_component_id(self.members.filter("sets > 2"), components)
        mixed_buckets = (
            members.groupBy("bucket")
            .agg(F.expr("min(component) < max(component) AS mixed"))
            .filter("mixed")
        )
        unresolved_ids = self.stage(
            semi_join(self.members, mixed_buckets.select("bucket"))
            .select("doc_id")
            .distinct()
        )
        if unresolved_ids.isEmpty():
            return components

        prefixes = self.stage(
            self._prefixes(
                _with_component_id(semi_join(self.texts, unresolved_ids), components)
            )
        )
        new_edges = self._confirm(_generate_candidate_pairs(prefixes))
        return (
            components
            if new_edges.isEmpty()
            else find_components(components.union(new_edges))
        )

    def _shared_buckets(self) -> DataFrame:
        """Return one row per set and shared LSH ``bucket``, with the bucket size in ``sets``.

        ``company`` is the sum of a set's bucket sizes. It is highest for the set that is most similar to many others.
        """
        band_bytes = np.dtype(REGISTER_DTYPE).itemsize * self.likeness.band_registers
        bands = self.sketches.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(self.likeness.bands - 1)))
        )
        bucket = F.expr(
            f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket"
        )
        bucketed = bands.select(bucket, "doc_id", "size")
        shared_buckets = (
            bucketed.groupBy("bucket")
            .agg(F.count("*").alias("sets"))
            .filter("sets > 1")
        )
        total_bucket_size = F.sum("sets").over(Window.partitionBy("doc_id"))
        return join_lookup(bucketed, shared_buckets, ["bucket"], "inner").withColumn(
            "company", total_bucket_size
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return one row per set and prefix shingle (``bucket``): one that could be the rarest shared with a match.

        The overlap is then limited to that shingle and the set's more frequent ones, which bounds the size of a
        matching set (``largest_partner``). A set with too many unshared shingles produces no rows.
        """
        shingle_size, (numerator, denominator) = (
            self.likeness.shingle,
            self.likeness.ratio,
        )

        def list_shingles(doc_ids, text_hashes, components, texts):
            hashes, offsets = compute_shingle_sets(texts, shingle_size)
            return (
                doc_ids,
                text_hashes,
                components,
                np.diff(offsets),
                to_list_array(hashes.view(np.int64), offsets),
            )

        schema = "doc_id long, text_hash long, component long, size long, shingles array<long>"
        shingle_sets = self.stage(
            map_slices(
                texts.select("doc_id", text_hash(), "component", "text"),
                list_shingles,
                schema,
            )
        )
        postings = shingle_sets.withColumn("bucket", F.explode("shingles")).drop(
            "shingles"
        )
        shared_shingles = (
            postings.groupBy("bucket")
            .agg(F.count("*").alias("sets"))
            .filter("sets > 1")
        )
        max_overlap = F.row_number().over(
            Window.partitionBy("doc_id", "text_hash").orderBy(F.desc("sets"), "bucket")
        )
        ranked = join_lookup(postings, shared_shingles, ["bucket"], "inner").withColumn(
            "overlap", max_overlap
        )
        max_match_size = F.expr(
            f"overlap * {numerator + denominator}L div {numerator} - size AS largest_partner"
        )
        bounded = ranked.select("bucket", "doc_id", "component", "size", max_match_size)
        return bounded.filter(f"largest_partner * {denominator} >= size * {numerator}")

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold. Texts are joined only for pairs that pass the sketch filter."""
        pairs = self.stage(pairs.select("node", "parent").distinct())
        if pairs.isEmpty():
            return pairs
        for table, predicate in (
            (self.sketches, _may_be_similar),
            (self.texts, _verify_similarity),
        ):
            for join_key in ("node", "parent"):
                lookup = table.select(
                    F.col("doc_id").alias(join_key),
                    F.struct("*").alias(f"of_{join_key}"),
                )
                pairs = join_lookup(pairs, lookup, [join_key], "inner")
            predicate_udf = make_arrow_udf(
                pairs.sparkSession, partial(predicate, self.likeness), "boolean"
            )
            pairs = pairs.filter(predicate_udf("of_node", "of_parent")).select(
                "node", "parent"
            )
        return self.stage(pairs)


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = join_lookup(df, components.toDF("doc_id", "component"), ["doc_id"])
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _pair_with_bucket_representative(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the member that has the highest ``company`` score, its most likely match."""
    representatives = members.groupBy("bucket").agg(
        F.max(F.struct("company", "doc_id"))["doc_id"].alias("parent")
    )
    paired = join_lookup(members, representatives, ["bucket"], "inner")
    return paired.selectExpr("doc_id AS node", "parent").filter("node != parent")


def _passes_prefix_bounds(other: str) -> Column:
    """Check whether a prefix row could match, through its shingle, a set that is no larger and in another component."""
    size_condition = f"{other}.size <= least(size, largest_partner) AND size <= {other}.largest_partner"
    return F.expr(f"component != {other}.component AND {size_condition}")


def _generate_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Return all pairs within the size bounds, pruning on per-component summaries before joining to their members."""
    smaller_side = prefixes.filter("largest_partner >= size")
    loosest_bounds = F.struct(
        "component",
        F.min("size").alias("size"),
        F.max("largest_partner").alias("largest_partner"),
    )
    summaries = (
        smaller_side.groupBy("bucket", "component")
        .agg(loosest_bounds.alias("best"))
        .withColumnRenamed("component", "target")
    )
    candidates = join_lookup(
        prefixes,
        summaries,
        ["bucket"],
        "inner",
        conditions=[_passes_prefix_bounds("best")],
    )
    target_members = smaller_side.select(
        "bucket", F.col("component").alias("target"), F.struct("*").alias("other")
    )
    paired = join_lookup(
        candidates,
        target_members,
        ["bucket", "target"],
        "inner",
        conditions=[_passes_prefix_bounds("other")],
    )
    return paired.selectExpr(
        "greatest(doc_id, other.doc_id) AS node",
        "least(doc_id, other.doc_id) AS parent",
    )


def _sketch_texts(
    likeness: SimilarityConfig, doc_ids: pa.Array, texts: pa.Array
) -> tuple:
    hashes, offsets = compute_shingle_sets(texts, likeness.shingle)
    fingerprints = [
        xxhash.xxh3_128_digest(doc_hashes)
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    registers = sketch(hashes, offsets, likeness.bands * likeness.band_registers)
    return doc_ids, np.diff(offsets), fingerprints, pack_rows(registers)


def _may_be_similar(likeness: SimilarityConfig, *ends: pa.StructArray) -> np.ndarray:
    registers = [
        unpack_binary(side.field("registers"), REGISTER_DTYPE)[0].reshape(len(side), -1)
        for side in ends
    ]
    sizes = [side.field("size").to_numpy() for side in ends]
    return JointEstimate(*registers, *sizes).may_reach(
        likeness.threshold, MAX_FALSE_NEGATIVE_RATE
    )


def _verify_similarity(likeness: SimilarityConfig, *ends: pa.StructArray) -> list[bool]:
    numerator, denominator = likeness.ratio

    @lru_cache(maxsize=8)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[offset:] for offset in range(min(likeness.shingle, len(words))))
            )
        )

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return denominator * overlap >= numerator * (len(left) + len(right) - overlap)

    return list(
        map(
            meets_threshold,
            *(
                map(get_shingles, as_objects(side.field("text").cast(pa.binary())))
                for side in ends
            ),
        )
    )
