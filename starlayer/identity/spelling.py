"""Distinguish last name typos from unrelated last names.

The model in ``matching`` only compares names for equality. Near misses (fuzzy matches) are rare among non-matching
pairs and common among matching pairs. This module estimates both rates, also without labels.
"""

from collections.abc import Iterable
from math import log2
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.identity.matching import EM_ITERATIONS
from starlayer.operators.joins import join_lookup
from starlayer.operators.similarity import find_similar_pairs
from starlayer.sources.scratch import materialize, scratch_scope


class SpellingModel(NamedTuple):
    """Near-miss rates of differing last names for matches (``in_matches``) and non-matches (``by_chance``)."""

    in_matches: float
    by_chance: float

    def weight(self, is_similar: bool) -> float:
        """Return the match weight, in bits, of two differing names, given whether they are a near miss."""
        return log2(
            self.in_matches / self.by_chance
            if is_similar
            else (1 - self.in_matches) / (1 - self.by_chance)
        )


def estimate_random_near_miss_rate(profiles: DataFrame) -> float:
    """Estimate the near-miss rate among all pairs with different last names, using name frequencies."""
    with scratch_scope(profiles.sparkSession):
        named_profiles = profiles.filter(F.isnotnull("last_name"))
        name_counts = materialize(
            named_profiles.groupBy("last_name").agg(
                F.count("*").cast("double").alias("bearers")
            )
        )
        similar_pairs = find_similar_pairs(
            name_counts.withColumn("everyone", F.lit(0)), ["everyone"], "last_name"
        )
        for side in "ab":
            similar_pairs = join_lookup(
                similar_pairs,
                name_counts.toDF(f"text_{side}", f"bearers_{side}"),
                [f"text_{side}"],
                "inner",
            )
        similar_count = (
            similar_pairs.selectExpr("sum(bearers_a * bearers_b)").first()[0] or 0
        )
        different_count = (
            name_counts.selectExpr(
                "(sum(bearers) * sum(bearers) - sum(bearers * bearers)) / 2"
            ).first()[0]
            or 0
        )
    return (similar_count + 0.5) / (different_count + 1)


def fit_spelling_model(
    pair_counts: Iterable[tuple[bool, float, int]], baseline_rate: float
) -> SpellingModel:
    """Fit the model by EM to counts of pairs with different names, grouped by near-miss flag and current log2 odds.

    The near-miss rate for matches is floored at ``baseline_rate``. Otherwise, many records sharing a placeholder
    value could cause a completely different name to get a positive match weight.
    """
    pair_counts, model = list(pair_counts), SpellingModel(0.5, baseline_rate)
    for _ in range(EM_ITERATIONS):
        matches = [
            (is_similar, count / (1 + 2 ** -(log_odds + model.weight(is_similar))))
            for is_similar, log_odds, count in pair_counts
        ]
        near_miss_rate = (sum(n for is_similar, n in matches if is_similar) + 0.5) / (
            sum(n for _, n in matches) + 1
        )
        model = SpellingModel(max(near_miss_rate, baseline_rate), baseline_rate)
    return model
