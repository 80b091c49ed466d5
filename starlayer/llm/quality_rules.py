"""Classify text quality with weak supervision: rules vote or abstain, and a label model weights them by agreement.

Failing a single weak rule does not drop a document. Instead, each document gets a probability of being good, given
all votes. Documents are processed using only built-in Spark functions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions import let_bind
from starlayer.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from starlayer.llm.staging import checkpoint_result

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50


class LabelingRule(NamedTuple):
    """SQL conditions on ``compute_text_statistics`` output. Votes ``bad`` first, then ``good``, or else abstains."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    LabelingRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.01 * n_words"
    ),
    LabelingRule(
        "letters",
        bad="n_non_letters > 0.1 * word_chars",
        good="n_non_letters <= 0.06 * word_chars",
    ),
    LabelingRule("lower_case", bad="n_non_letters + n_capitals > 0.12 * word_chars"),
    LabelingRule("shouting", bad="n_capitals > 0.3 * word_chars"),
    LabelingRule(
        "short_words",
        bad="n_short_words < 0.12 * n_words",
        good="n_short_words >= 0.2 * n_words",
    ),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 8 * n_words"
    ),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule(
        "repeated_phrases",
        bad="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words <= 0.1 * n_words",
    ),
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and counts over its full text, without a shuffle. Null text gives all zeros.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, of which ``n_symbols`` are in
    ``#*$%&|<>``, ``n_capitals`` are uppercase and ``n_non_letters`` are not letters. ``n_short_words`` counts words of
    two or three characters. ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once. ``base_failed`` flags texts that
    are too short to classify or are more than half repetition.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        "doc_id",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.array_join(
            F.regexp_extract_all(text, F.lit(r"[^a-z\x20\x09-\x0D]+"), 0), ""
        ).alias("unusual"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_non_letters": F.length("unusual") - _count_characters(r"\p{L}\p{M}"),
        "n_short_words": F.size(
            F.filter("words", lambda word: F.length(word).isin(2, 3))
        ),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": let_bind(F.col("words"), _count_repeated_trigram_words),
    }
    statistics = tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )
    return statistics.withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words")
    )


def votes(rules: Sequence[LabelingRule] = RULES) -> Column:
    """Return an array column with each rule's vote on a row from ``compute_text_statistics``."""
    return F.array(
        *(
            F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN)
            for _, bad, good in rules
        )
    )


def classify_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Return the text statistics with ``votes``, ``p_good`` and ``kept`` columns added, and the fitted label model.

    A row is kept if it is not ``base_failed`` and ``p_good`` is at least ``threshold``. The model is fitted on the
    votes of all rows that are not ``base_failed``; if there are none, it keeps its prior for every rule. Ids are not
    used, so they may be null or duplicated, and duplicate rows are each counted.
    """
    with_votes = checkpoint_result(compute_text_statistics(docs)).withColumn(
        "votes", votes(rules)
    )
    model = fit_label_model(
        with_votes.filter(~F.col("base_failed")), [rule.name for rule in rules]
    )
    scored = with_votes.withColumn("p_good", model.probability_of_good(F.col("votes")))
    return (
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
        ),
        model,
    )


def _count_characters(char_class: str) -> Column:
    return F.length(F.regexp_replace("unusual", f"[^{char_class}]+", ""))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting keeps this O(n log n), even for very long texts.

    Trigrams are first sorted as packed longs, with the hash in the high bits and the position in the low bits. Only
    those with a duplicate hash are then sorted by their words, which rules out collisions and makes the count exact.
    """

    def trigram_at(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def unpack_position(packed: Column) -> Column:
        return packed.bitwiseAND(2**31 - 1).cast("int")

    positions = F.sequence(F.lit(0), F.size(words) - 3)
    packed_hashes = F.transform(
        positions,
        lambda pos: F.shiftleft(F.hash(*trigram_at(pos)).cast("long"), 32) + pos,
    )
    candidates = _find_duplicate_positions(
        packed_hashes, lambda packed: F.shiftright(packed, 32), unpack_position
    )
    trigrams = F.transform(
        candidates,
        lambda pos: F.struct(
            F.array(*trigram_at(pos)).alias("words"), pos.alias("place")
        ),
    )
    repeated = _find_duplicate_positions(
        trigrams, lambda entry: entry["words"], lambda entry: entry["place"]
    )
    covered = F.array_distinct(
        F.flatten(F.transform(repeated, lambda pos: F.array(pos, pos + 1, pos + 2)))
    )
    return F.when(F.size(words) > 3, F.size(covered)).otherwise(0)


def _find_duplicate_positions(
    entries: Column,
    key: Callable[[Column], Column],
    get_position: Callable[[Column], Column],
) -> Column:
    """Return the positions of all entries whose key occurs more than once."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        repeat_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_entries) - 1),
            lambda i: key(sorted_entries[i]) == key(sorted_entries[i - 1]),
        )
        duplicate_indices = F.array_distinct(
            F.flatten(F.transform(repeat_indices, lambda i: F.array(i - 1, i)))
        )
        return F.when(
            F.size(sorted_entries) > 1,
            F.transform(duplicate_indices, lambda i: get_position(sorted_entries[i])),
        ).otherwise(F.array())

    return let_bind(F.sort_array(entries), find_adjacent_duplicates)
