"""Unsupervised estimation of per-field match weights for customer record linkage.

Implements the Fellegi-Sunter (1969) model, fitted by expectation maximisation (EM). It only needs the number
of pairs with each agreement pattern. A group of n customers with equal values contains n(n-1)/2 pairs, so
exact counts over all pairs can be derived from group sizes without generating the pairs.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from math import log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions.text import UNKNOWN, null_if_blank
from starlayer.operators.versions import latest_per_key
from starlayer.session import create_small_dataframe
from starlayer.sources.scratch import materialize

AgreementPattern = frozenset[str]

MATCH_FIELDS = ("first_name", "last_name", "birthdate", "gender", "country")
AGREEMENT_PATTERNS = [
    AgreementPattern(fields)
    for size in range(len(MATCH_FIELDS) + 1)
    for fields in combinations(MATCH_FIELDS, size)
]

# A match must agree on at least two of these fields. Without this constraint, the model could fit
# ordinary correlations, such as between first name and gender, by classifying those pairs as matches.
IDENTIFYING_FIELDS = {"first_name", "last_name", "birthdate"}

EM_ITERATIONS = 200


@dataclass(frozen=True)
class MatchModel:
    """Per-field agreement probabilities for matches (``m``) and non-matches (``u``), plus the prior match odds."""

    m: Mapping[str, float]
    u: Mapping[str, float]
    prior_odds: float

    def weight(self, field: str, agrees: bool) -> float:
        """Return the match weight (log2 likelihood ratio) of agreement or disagreement on a field."""
        m, u = self.m[field], self.u[field]
        return log2(m / u if agrees else (1 - m) / (1 - u))

    def evidence(self, pattern: AgreementPattern) -> float:
        """Return the total match weight, in bits, of a pair that agrees on exactly these fields."""
        return sum(self.weight(field, field in pattern) for field in MATCH_FIELDS)

    def probability(self, pattern: AgreementPattern) -> float:
        """Return the match probability of a pair that agrees on exactly these fields."""
        if len(pattern & IDENTIFYING_FIELDS) < 2:
            return 0.0
        odds = self.prior_odds * 2 ** self.evidence(pattern)
        return odds / (1 + odds)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per field with its m and u probabilities and its agreement and disagreement weights."""
        rows = [
            (f, self.m[f], self.u[f], self.weight(f, True), self.weight(f, False))
            for f in MATCH_FIELDS
        ]
        schema = "field string, m double, u double, agreement_weight double, disagreement_weight double"
        return create_small_dataframe(spark, rows, schema)


def build_customer_profiles(customers: DataFrame) -> DataFrame:
    """Return the normalized match fields for each customer id. Unknown values become null and never agree."""
    deduplicated = latest_per_key(
        customers, ["customer_id"], "birthdate", ["country", "gender"]
    )
    string_fields = [field for field in MATCH_FIELDS if field != "birthdate"]
    normalized_cols = {
        field: F.nullif(F.upper(null_if_blank(field)), F.lit(UNKNOWN.upper()))
        for field in string_fields
    }
    return materialize(
        deduplicated.withColumns(normalized_cols).select("customer_id", *MATCH_FIELDS)
    )


def count_agreement_patterns(profiles: DataFrame) -> dict[AgreementPattern, int]:
    """For each agreement pattern, count the profile pairs that agree on exactly those fields."""
    pattern_by_grouping_id = {
        sum(
            1 << bit
            for bit, field in enumerate(reversed(MATCH_FIELDS))
            if field not in pattern
        ): pattern
        for pattern in AGREEMENT_PATTERNS
    }
    profile_counts = profiles.groupBy(*MATCH_FIELDS).count()
    groups = profile_counts.cube(*MATCH_FIELDS).agg(
        F.grouping_id().alias("left_out"), F.sum("count").alias("size")
    )
    has_no_null_keys = sum(
        F.isnull(field).cast("int") for field in MATCH_FIELDS
    ) == F.bit_count("left_out")
    size = F.col("size").cast("decimal(18, 0)")
    totals = (
        groups.filter(has_no_null_keys)
        .groupBy("left_out")
        .agg(F.sum(size * (size - 1)))
        .collect()
    )
    inclusive_counts = {
        pattern_by_grouping_id[grouping_id]: int(ordered_pairs) // 2
        for grouping_id, ordered_pairs in totals
    }
    # Apply inclusion-exclusion to convert "agree on at least these fields" counts to "exactly these fields".
    return {
        pattern: sum(
            (-1) ** len(other - pattern) * count
            for other, count in inclusive_counts.items()
            if other >= pattern
        )
        for pattern in AGREEMENT_PATTERNS
    }


def fit_match_model(pattern_counts: Mapping[AgreementPattern, int]) -> MatchModel:
    """Fit the match model to the output of ``count_agreement_patterns`` using EM."""

    def estimate_agreement_rates(
        counts: Mapping[AgreementPattern, float],
    ) -> dict[str, float]:
        # Additive smoothing: a pseudocount of 0.5 per outcome keeps every rate strictly between 0 and 1.
        total_pairs = sum(counts.values()) + 1
        return {
            f: (sum(n for pattern, n in counts.items() if f in pattern) + 0.5)
            / total_pairs
            for f in MATCH_FIELDS
        }

    matches = {
        pattern: n / 2 if len(pattern & IDENTIFYING_FIELDS) >= 2 else 0.0
        for pattern, n in pattern_counts.items()
    }
    for _ in range(EM_ITERATIONS):
        non_matches = {
            pattern: n - matches[pattern] for pattern, n in pattern_counts.items()
        }
        prior_odds = sum(matches.values()) / (sum(non_matches.values()) + 1)
        model = MatchModel(
            estimate_agreement_rates(matches),
            estimate_agreement_rates(non_matches),
            prior_odds,
        )
        matches = {
            pattern: n * model.probability(pattern)
            for pattern, n in pattern_counts.items()
        }
    return model
