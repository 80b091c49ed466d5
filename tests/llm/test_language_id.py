"""Test the lattice against exhaustive segmentation, and the language ID model on synthetic languages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starlayer.llm.language_id import (
    Lattice,
    PieceTrie,
    detect_language,
    fit_language_model,
)
from starlayer.llm.vocabularies import PIECE_MODEL_FILE, get_tokenizer_path
from starlayer.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

TRIE = PieceTrie([b" a", b"ab", b"aba", b"ba", b" abab", "é".encode(), b"bbbb"])
WORDS = ["abab", "A", "baÉab", "bbb", "ababababa"]

# The first two languages have identical letter frequencies, so only multi-character pieces distinguish them.
SYLLABLES = {
    "xx": ["ing", "ter", "sal"],
    "yy": ["gin", "ret", "las"],
    "zz": ["да", "ни", "ко"],
}


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TRIE.pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word[len(piece) :])
    ]


def test_forward_backward_matches_exhaustive_segmentation():
    weights = np.log(np.random.default_rng(0).random((len(TRIE.pieces), 3)))
    lattice = Lattice(pa.array(WORDS), TRIE)
    log_likelihoods = lattice.log_likelihoods(weights)
    edge_probs = lattice.edge_probabilities(weights[lattice.pieces, 0])
    for word_idx, word in enumerate(WORDS):
        paths = segmentations(f" {word.lower()}".encode())
        path_probs = np.exp([weights[path].sum(axis=0) for path in paths])
        assert log_likelihoods[word_idx] == pytest.approx(
            np.log(path_probs.sum(axis=0))
        )

        weighted_counts = sum(
            prob * np.bincount(path, minlength=len(weights))
            for path, prob in zip(paths, path_probs[:, 0])
        )
        word_mask = lattice.words == word_idx
        assert np.bincount(
            lattice.pieces[word_mask], edge_probs[word_mask], len(weights)
        ) == pytest.approx(weighted_counts / path_probs[:, 0].sum())


def generate_text(rng: random.Random, lang: str) -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(rng.randint(3, 30))
    ]
    return " ".join(words).title()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, lang))
        for lang in rng.choices(list(SYLLABLES), [8, 1, 1], k=300)
    ]
    rows += [rows[0], (None, generate_text(rng, "yy")), ("mute", None), ("mute", "123")]
    rows += [("xx", text) for text in EDGE_CASE_TEXTS[:10]]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "lang string, text string").coalesce(2)
    )
    return fit_language_model(docs_df, get_tokenizer_path(PIECE_MODEL_FILE))


def detect_languages(spark, model, texts: list) -> list[tuple]:
    predictions_df = documents(spark, enumerate(texts)).select(
        detect_language(spark, model)
    )
    return [tuple(prediction) for (prediction,) in predictions_df.collect()]


def test_detects_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    langs = list(SYLLABLES) * 40
    predictions = detect_languages(
        spark, model, [generate_text(rng, lang) for lang in langs]
    )
    assert model.languages == list(SYLLABLES)
    assert [lang for lang, _ in predictions] == langs and min(
        score for _, score in predictions
    ) > 0.9


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "🙂 — ½ €"]
    for text, (lang, score) in zip(
        texts, detect_languages(spark, model, texts), strict=True
    ):
        has_letters = any(map(str.isalpha, text or ""))
        assert (
            (lang in SYLLABLES and 0 < score <= 1)
            if has_letters
            else (lang, score) == ("und", 0)
        )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(
        create_small_dataframe(spark, [], "lang string, text string"),
        get_tokenizer_path(PIECE_MODEL_FILE),
    )
    assert Counter(detect_languages(spark, model, ["some text", None])) == {
        ("und", 0): 2
    }
