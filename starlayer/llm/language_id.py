"""Identify the language of a text using per-language probabilities over a fixed, public subword vocabulary.

Each language is a unigram model over subword pieces. A word's likelihood is the sum over all of its segmentations,
computed with the forward algorithm. Piece probabilities are learned by expectation-maximisation over all
segmentations (Kudo, "Subword Regularization", 2018), so no single segmentation is ever chosen.

Words are runs of ASCII letters and non-ASCII characters, lowercased and prefixed with a space.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.arrays import pack_rows, find_runs, unpack_binary, expand_indices
from starlayer.llm.staging import Staging
from starlayer.llm.tasks import make_arrow_udf, map_slices, slice_batch
from starlayer.llm.vocabularies import load_piece_model
from starlayer.llm.words import ALPHABETIC_LOWER_TABLE, WordCache, WordBatch

UNDETERMINED = "und"
# The model stores a weight per piece and language, so a label column with higher cardinality is treated as an error.
MAX_LANGUAGES = 1000
# Additive smoothing for the expected counts, so that no piece has zero probability in any language.
SMOOTHING = 0.1

_LATTICE_BYTES = 1 << 17


class PieceTrie:
    """A byte-level trie of vocabulary pieces. Every single byte is also a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(1, len(piece) + 1)
            }
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)} | {
            b"": -1
        }
        self._steps = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def matches(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the start, end and id, as three rows, of each piece in ``data`` with ``end <= limits[start]``."""
        results = []
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        length = 0
        while len(starts):
            nodes = self._steps.get_indexer(256 * nodes + data[starts + length])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            piece_ids = self._piece_at[nodes]
            match_starts = starts[piece_ids >= 0]
            results.append(
                np.stack(
                    [match_starts, match_starts + length, piece_ids[piece_ids >= 0]]
                )
            )
            can_extend = starts + length < limits[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return np.hstack(results)


class Lattice:
    """The segmentation lattice of a batch of words. Nodes are byte boundaries, including word ends; edges are pieces."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = unpack_binary(
            pc.binary_join_element_wise("", pc.utf8_lower(words.cast(pa.string())), " ")
        )
        lengths = np.diff(offsets)
        word_indices = np.repeat(np.arange(len(lengths)), lengths)
        starts, ends, self.pieces = trie.matches(data, offsets[word_indices + 1])
        self.words = word_indices[starts]
        self._sources, self._targets = starts + self.words, ends + self.words
        self._depths = expand_indices(lengths + 1)[1]
        self._last_nodes = offsets[1:] + np.arange(len(lengths))

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood. ``weights`` has one row of log-probabilities per piece."""
        return self._sweep(
            self._sources, self._targets, self._depths, weights, self.pieces
        )[self._last_nodes]

    def edge_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior using forward-backward. ``weights`` has one log-probability per edge."""
        edges = np.arange(len(weights))
        forward = self._sweep(
            self._sources, self._targets, self._depths, weights, edges
        )
        backward = self._sweep(
            self._targets, self._sources, -self._depths, weights, edges
        )
        edge_scores = forward[self._sources] + weights + backward[self._targets]
        return np.exp(edge_scores - forward[self._last_nodes][self.words])

    @staticmethod
    def _sweep(sources, targets, depths, weights, weight_rows) -> np.ndarray:
        """Return the log-sum-exp over all paths into each node. Nodes at the same depth are processed together."""
        log_sums = np.zeros((len(depths), *weights.shape[1:]))
        order = np.argsort(depths[targets] * len(depths) + targets)
        for start, count in zip(*find_runs(depths[targets[order]]), strict=True):
            edges = order[start : start + count]
            run_starts, _ = find_runs(targets[edges])
            path_scores = log_sums[sources[edges]] + weights[weight_rows[edges]]
            log_sums[targets[edges[run_starts]]] = np.logaddexp.reduceat(
                path_scores, run_starts
            )
        return log_sums


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models.

    ``log_probabilities`` has one row per piece in ``trie`` and one column per entry in the sorted ``languages``.
    """

    languages: list[str]
    log_priors: np.ndarray
    trie: PieceTrie
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language for each text as a whole."""
        words = WordBatch(texts, ALPHABETIC_LOWER_TABLE)
        scores, _ = unpack_binary(
            self._cache.get_or_compute(words.strings(), self._score_words), np.float32
        )
        log_joint = np.tile(self.log_priors, (len(texts), 1))
        has_words = words.counts > 0
        word_scores = scores.reshape(-1, len(self.languages))
        log_joint[has_words] += np.add.reduceat(
            word_scores, words.offsets[:-1][has_words], dtype=np.float64
        )
        unnormalised = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return unnormalised / unnormalised.sum(axis=1, keepdims=True)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()

    def _score_words(self, words: pa.Array) -> pa.BinaryArray:
        lattices = (
            Lattice(chunk, self.trie) for chunk in slice_batch(words, _LATTICE_BYTES)
        )
        scores = [
            lattice.log_likelihoods(self.log_probabilities) for lattice in lattices
        ]
        return pack_rows(np.concatenate(scores, dtype=np.float32))


def fit_language_model(
    docs: DataFrame, vocabulary_path: str, iterations: int = 3
) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` columns, using the vocabulary of a SentencePiece model file.

    The corpus is scanned once to count words per language; each iteration then runs on the distinct words. Rows
    with a null language or no words are ignored, and duplicate rows are counted each time. A language's prior is
    its fraction of the total word count.
    """
    trie = PieceTrie(
        piece.lower().encode() for piece in load_piece_model(vocabulary_path).pieces
    )
    labelled_docs = docs.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), "text"
    )
    partial_counts = map_slices(
        labelled_docs,
        _count_words,
        "lang string, word string, occurrences long",
        most_bytes=4 << 20,
    )
    with Staging(docs.sparkSession) as stage:
        word_counts = stage(
            partial_counts.groupBy("lang", "word").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )
        lang_totals = dict(
            word_counts.groupBy("lang")
            .sum("occurrences")
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(lang_totals) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        log_priors = np.log(
            np.array(list(lang_totals.values())) / max(sum(lang_totals.values()), 1)
        )
        model = LanguageModel(
            list(lang_totals),
            log_priors,
            trie,
            _smoothed_log_probabilities(np.zeros((len(trie.pieces), len(lang_totals)))),
        )
        for _ in range(iterations if lang_totals else 0):
            model = LanguageModel(
                list(lang_totals),
                log_priors,
                trie,
                _smoothed_log_probabilities(
                    _compute_expected_counts(word_counts, model)
                ),
            )
    return model


def detect_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with the most likely language, ``lang``, and its probability, ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the first language in alphabetical order.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    def detect(texts: pa.Array) -> pa.StructArray:
        languages = broadcast_model.value.languages
        posteriors = (
            broadcast_model.value.posteriors(texts)
            if languages
            else np.zeros((len(texts), 1))
        )
        predictions = pa.array(languages or [UNDETERMINED]).take(
            posteriors.argmax(axis=1)
        )
        has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        columns = [
            pc.if_else(has_letters, predictions, UNDETERMINED),
            pc.if_else(has_letters, posteriors.max(axis=1), 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    return make_arrow_udf(spark, detect, "lang string, score double")(text)


def _count_words(langs: pa.Array, texts: pa.Array) -> tuple:
    words = WordBatch(texts, ALPHABETIC_LOWER_TABLE)
    langs = pc.dictionary_encode(langs)
    encoded_words = pc.dictionary_encode(words.strings())
    keys = np.sort(
        encoded_words.indices.to_numpy().astype(np.int64) * len(langs)
        + np.repeat(langs.indices, words.counts)
    )
    run_starts, occurrences = find_runs(keys)
    word_ids, lang_ids = np.divmod(keys[run_starts], len(langs))
    return (
        langs.dictionary.take(lang_ids),
        encoded_words.dictionary.take(word_ids).view(pa.string()),
        occurrences,
    )


def _smoothed_log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=0))


def _compute_expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language, given the words and the current model (the E-step)."""
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        languages = pa.array(broadcast_model.value.languages)
        weights = broadcast_model.value.log_probabilities.ravel()
        partial_counts = np.zeros(len(weights))
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, 2 * _LATTICE_BYTES)
        ):
            lattice = Lattice(chunk["word"], broadcast_model.value.trie)
            flat_indices = (
                lattice.pieces * len(languages)
                + pc.index_in(chunk["lang"], languages).to_numpy()[lattice.words]
            )
            occurrences = chunk["occurrences"].to_numpy()[lattice.words]
            np.add.at(
                partial_counts,
                flat_indices,
                lattice.edge_probabilities(weights[flat_indices]) * occurrences,
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_counts),
                "uses": partial_counts[partial_counts != 0],
            }
        )

    totals = (
        words.mapInArrow(accumulate_counts, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return counts
