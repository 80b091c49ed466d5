"""Test text statistics against a Python reference, and the label model on labelling functions of known accuracy."""

import random
import re
from collections import Counter

import pytest

from starlayer.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from starlayer.llm.quality_rules import (
    WORD_PATTERN,
    classify_quality,
    compute_text_statistics,
)
from starlayer.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import row_multiset, final_plan


def expected_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "#\n", "c\r\n", "\n", "<é> "], k=rng.randint(0, 90)
            )
        )
        for _ in range(200)
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *noisy_texts, "a a a", "a a a a", prose(rng, 30_000)]
        ),
        (None, "no id"),
        (3, "word"),
    ]
    stats_df = compute_text_statistics(with_conflicting_columns(documents(spark, rows)))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert row_multiset(stats_df.select(*columns)) == Counter(
        (doc_id, *expected_counts(text or "")) for doc_id, text in rows
    )


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark, small_extracts):
    plan = final_plan(
        compute_text_statistics(
            spark.read.parquet(f"{small_extracts}/documents.parquet")
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(1)
    accuracies = {"keen": 0.95, "fair": 0.8, "poor": 0.65, "blind": 0.5, "sound": 0.9}
    true_labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=20_000)
    votes = [
        (
            [
                rng.choices([ABSTAIN, label, -label], [0.5, accuracy, 1 - accuracy])[0]
                for accuracy in accuracies.values()
            ],
        )
        for label in true_labels
    ]
    model = fit_label_model(
        create_small_dataframe(spark, votes, "votes array<int>"), list(accuracies)
    )
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.shares[GOOD] == pytest.approx(0.7, abs=0.02)


def test_tolerates_single_bad_vote_but_rejects_junk(spark):
    rng = random.Random(2)
    repeated_line_text = "\n".join(prose(rng, 12) + "\nRefrain." for _ in range(10))
    texts = [
        repeated_line_text,
        *(prose(rng, 200) for _ in range(299)),
        *(junk(rng, 200) for _ in range(60)),
        prose(rng, 49),
    ]
    classified_df, _ = classify_quality(documents(spark, enumerate(texts)))
    rows_by_id = {row.doc_id: row for row in classified_df.collect()}
    assert BAD in rows_by_id[0].votes
    assert sorted(doc_id for doc_id, row in rows_by_id.items() if row.kept) == list(
        range(300)
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(3)
    classified_df, _ = classify_quality(
        documents(
            spark, enumerate(prose(rng, rng.randint(50, 400)) for _ in range(300))
        )
    )
    assert classified_df.where("kept").count() == 300


def test_label_model_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        fit_label_model(
            create_small_dataframe(spark, [], "votes array<int>"), list("abcdefghijklm")
        )
