"""Detect benchmark contamination in a corpus using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A passage missing at most k
of them must contain one of the k + 1 rarest, so only that *prefix* is joined to the corpus (Xiao, Wang, Lin and Yu,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). The shingle's offset in the window then aligns the
window with the document, and the candidate is verified word by word.

The corpus is scanned twice and never shuffled: a bounded-size bitmap filter drops shingles that cannot match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.arrays import to_list_array, expand_indices
from starlayer.llm.screens import (
    build_bitmap_filter,
    anti_join_documents,
    might_contain,
)
from starlayer.llm.staging import (
    DOCUMENT_KEY,
    Staging,
    checkpoint_result,
    with_document_key,
    text_hash,
)
from starlayer.llm.tasks import map_slices
from starlayer.llm.words import ALPHANUMERIC_LOWER_TABLE, WordBatch
from starlayer.operators.joins import join_lookup


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length when at least the fraction ``containment`` of its shingles appear at the same offsets;
    1 requires an exact match. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    window: int = 10
    shingle: int = 5
    containment: Fraction = Fraction(1)

    def __post_init__(self):
        if min(self.window, self.shingle) < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "Windows and shingles need a word, and containment must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_words``, ``hit_words`` and ``item_ids`` for each row of ``docs``.

    ``hit_words`` holds the sorted, zero-based indices of the words covered by any matching window. ``item_ids``
    holds the ids of the matching items as sorted strings. Null texts have no words, in either input. An item with a
    null id contributes to ``hit_words`` but not to ``item_ids``. Each row is evaluated on its own text, even if its
    id is null or duplicated.
    """
    with Staging(docs.sparkSession) as stage:
        shingles = stage(_explode_window_shingles(benchmark, config))
        widths = [row.width for row in shingles.select("width").distinct().collect()]
        counts = _count_corpus_shingles(
            docs, build_bitmap_filter(shingles.select("shingle")), widths
        )
        prefixes = stage(_prefixes(shingles, counts, config))
        probed_docs = checkpoint_result(
            _probe_documents(
                docs,
                build_bitmap_filter(prefixes.select("shingle")),
                widths,
                config.window,
            )
        )
        span_indices = F.transform(
            F.collect_set("span"), lambda span: F.sequence(span["first"], span["last"])
        )
        hits = checkpoint_result(
            _find_window_matches(probed_docs, prefixes)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.array_distinct(F.flatten(span_indices)).alias("hit_words"),
                F.collect_set("item_id").alias("item_ids"),
            )
        )
    sorted_arrays = {
        name: F.sort_array(F.coalesce(name, F.array()))
        for name in ("hit_words", "item_ids")
    }
    return join_lookup(
        probed_docs.drop("probes"), hits, DOCUMENT_KEY, nulls_match=True
    ).withColumns(sorted_arrays)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose text matches any benchmark window, leaving the other rows unchanged."""
    contaminated_keys = checkpoint_result(
        find_contamination(docs, benchmark, config)
        .filter(F.size("hit_words") > 0)
        .select(*DOCUMENT_KEY)
    )
    return anti_join_documents(with_document_key(docs), contaminated_keys).select(
        "row.*"
    )


def _explode_window_shingles(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per shingle per window, with the window's words and the shingle's offset in the window."""

    def extract_shingles(item_ids, texts):
        words = WordBatch(texts, ALPHANUMERIC_LOWER_TABLE)
        sizes = np.minimum(words.counts, config.window)
        item_indices, positions = expand_indices(
            np.where(sizes > 0, words.counts - sizes + 1, 0)
        )
        starts = words.offsets[item_indices] + positions
        sizes = sizes[item_indices]
        widths = np.minimum(sizes, config.shingle)
        window_indices, offsets = expand_indices(sizes - widths + 1)
        ngram_hashes = np.stack(
            [words.gram_hashes(width) for width in range(1, config.shingle + 1)]
        )
        hashes = ngram_hashes[
            widths[window_indices] - 1, starts[window_indices] + offsets
        ].view(np.int64)
        window_texts = words.passages(starts, sizes).take(window_indices)
        return (
            item_ids.take(item_indices[window_indices]),
            window_texts,
            sizes[window_indices],
            widths[window_indices],
            offsets,
            hashes,
        )

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    schema = (
        "item_id string, words string, size int, width int, offset int, shingle long"
    )
    return map_slices(items, extract_shingles, schema, most_bytes=1 << 18).distinct()


def _prefilter_shingles(
    words: WordBatch, bitmap: np.ndarray, widths: Sequence[int]
) -> np.ndarray:
    """Return the start indices and hashes of shingles passing the bitmap filter, as a two-row array in text order."""

    def iter_candidates_by_width() -> Iterator[np.ndarray]:
        for width in widths:
            hashes = words.gram_hashes(width).view(np.int64)
            starts = np.flatnonzero(might_contain(bitmap, hashes))
            starts = starts[starts + width <= words.offsets[words.text_of(starts) + 1]]
            yield np.stack([starts, hashes[starts]])

    candidates = np.hstack([np.empty((2, 0), np.int64), *iter_candidates_by_width()])
    return candidates[:, candidates[0].argsort()]


def _count_corpus_shingles(
    docs: DataFrame, bitmap: Broadcast, widths: Sequence[int]
) -> DataFrame:
    def count_shingles(texts):
        _, hashes = _prefilter_shingles(
            WordBatch(texts, ALPHANUMERIC_LOWER_TABLE), bitmap.value, widths
        )
        return np.unique(hashes, return_counts=True)

    partial_counts = map_slices(
        docs.select("text"), count_shingles, "shingle long, occurrences long"
    )
    return partial_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _prefixes(shingles: DataFrame, counts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each window's rarest shingles, minus those absent from the corpus, and its mismatch limit ``spare``."""
    mismatch_ratio = 1 - Fraction(config.containment).limit_denominator(1_000_000)
    max_mismatches = F.expr(
        f"(size - width + 1L) * {mismatch_ratio.numerator} div {mismatch_ratio.denominator}"
    )
    by_frequency = Window.partitionBy("item_id", "words").orderBy(
        F.asc_nulls_first("occurrences"), "offset"
    )
    ranked = join_lookup(shingles, counts, ["shingle"]).withColumns(
        {"spare": max_mismatches, "rank": F.row_number().over(by_frequency)}
    )
    return ranked.filter("rank <= spare + 1 AND occurrences > 0").drop(
        "rank", "occurrences"
    )


def _probe_documents(
    docs: DataFrame, bitmap: Broadcast, widths: Sequence[int], window_size: int
) -> DataFrame:
    """Return each document's ``n_words`` and ``probes``: its candidate prefix shingles with surrounding context."""

    def build_probes(doc_ids, text_hashes, texts):
        words = WordBatch(texts, ALPHANUMERIC_LOWER_TABLE)
        shingle_starts, hashes = _prefilter_shingles(words, bitmap.value, widths)
        doc_indices = words.text_of(shingle_starts)
        doc_starts = words.offsets[doc_indices]
        starts = np.maximum(shingle_starts - window_size + 1, doc_starts)
        ends = np.minimum(shingle_starts + window_size, words.offsets[doc_indices + 1])
        columns = [
            hashes,
            shingle_starts - doc_starts,
            starts - doc_starts,
            words.passages(starts, ends - starts),
        ]
        probes = pa.StructArray.from_arrays(
            columns, ["shingle", "position", "context_start", "context"]
        )
        return (
            doc_ids,
            text_hashes,
            words.counts,
            to_list_array(probes, np.searchsorted(shingle_starts, words.offsets)),
        )

    probes_type = (
        "array<struct<shingle long, position long, context_start long, context string>>"
    )
    keyed_docs = docs.select(F.col("doc_id").cast("long"), text_hash(), "text")
    return map_slices(
        keyed_docs,
        build_probes,
        f"doc_id long, text_hash long, n_words long, probes {probes_type}",
    )


def _find_window_matches(probed_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each document ``span`` that matches a window of ``item_id``."""
    probes = probed_docs.select(*DOCUMENT_KEY, "n_words", F.inline("probes"))
    window_start = F.col("position") - F.col("offset")
    long_enough = F.col("n_words") >= F.col("size")
    in_bounds = window_start.between(0, F.col("n_words") - F.col("size"))
    candidates = join_lookup(
        probes, prefixes, ["shingle"], "inner", conditions=[long_enough, in_bounds]
    )

    window_words = F.split("words", " +")
    # Spark may evaluate the word comparison before the bounds checks, so the slice must be valid for any probe.
    context_offset = F.greatest(window_start - F.col("context_start"), F.lit(0)).cast(
        "int"
    )
    doc_words = F.slice(F.split("context", " +"), context_offset + 1, F.col("size"))
    is_match = F.exists(
        F.array(F.zip_with(doc_words, window_words, lambda a, b: a == b)),
        _has_enough_matching_shingles,
    )
    span = F.struct(
        window_start.alias("first"), (window_start + F.col("size") - 1).alias("last")
    )
    return candidates.filter(is_match).select(
        *DOCUMENT_KEY, "item_id", span.alias("span")
    )


def _has_enough_matching_shingles(words_agree: Column) -> Column:
    starts = F.sequence(F.lit(1), F.col("size") - F.col("width") + 1)
    mismatches = F.filter(
        starts,
        lambda start: F.array_contains(
            F.slice(words_agree, start, F.col("width")), False
        ),
    )
    return F.size(mismatches) <= F.col("spare")
