"""Score pairs of customer ids with a fitted match model and return the likely matches.

Agreement on a rare name is stronger evidence than on a common one, so identifying fields get a term frequency
adjustment. This also limits the candidate pairs: two profiles are compared only if they agree on two identifying
fields whose values are rare enough to reach the threshold in the best case. Placeholders such as 1900-01-01 are too
common to qualify, so they create no oversized blocks. Blocking never drops a pair that could reach the threshold.
"""

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.identity.matching import MATCH_FIELDS, IDENTIFYING_FIELDS, MatchModel
from starlayer.identity.spelling import (
    fit_spelling_model,
    estimate_random_near_miss_rate,
)
from starlayer.operators.joins import join_lookup
from starlayer.operators.pairs import expand_group_pairs
from starlayer.operators.similarity import is_fuzzy_match
from starlayer.session import run_concurrently
from starlayer.sources.scratch import materialize

_SORTED_IDENTIFYING_FIELDS = sorted(IDENTIFYING_FIELDS)


def find_likely_matches(
    profiles: DataFrame, model: MatchModel, min_probability: float = 0.1
) -> DataFrame:
    """Return id pairs with a match probability of at least ``min_probability``, with agreement flags and weights.

    ``match_weight`` is the total weight in bits. It includes ``spelling_weight``, the fuzzy match adjustment for
    differing last names. The threshold is applied last. Ids with identical profiles are scored together.
    """
    if not 0 < min_probability < 1:
        raise ValueError("min_probability must lie between 0 and 1")
    prior_log_odds = log2(max(model.prior_odds, 1e-200))
    min_weight = log2(min_probability / (1 - min_probability)) - prior_log_odds
    jobs = [
        lambda: materialize(_build_weighted_profiles(profiles, model)),
        lambda: estimate_random_near_miss_rate(profiles),
    ]
    weighted_profiles, baseline_rate = run_concurrently(profiles.sparkSession, jobs)
    max_spelling_weight = -log2(min(baseline_rate, 1 - baseline_rate))
    pairs = materialize(
        _compare_pairs(
            _generate_candidate_pairs(
                weighted_profiles, model, min_weight, max_spelling_weight
            ),
            model,
        )
    )

    # Rounding the log odds to the nearest 0.25 bits leaves at most a few hundred distinct values to collect.
    log_odds = (F.round((F.col("match_weight") + prior_log_odds) * 4) / 4).alias("odds")
    spelling_model = fit_spelling_model(
        pairs.groupBy("similar_last_name", log_odds).count().dropna().collect(),
        baseline_rate,
    )
    is_similar = F.col("similar_last_name")
    spelling_weight = (
        F.when(is_similar, spelling_model.weight(True))
        .when(~is_similar, spelling_model.weight(False))
        .otherwise(0.0)
    )
    scored = pairs.withColumns(
        {
            "match_weight": F.col("match_weight") + spelling_weight,
            "spelling_weight": spelling_weight,
        }
    )
    probability = 1 / (1 + F.pow(F.lit(2), -(F.col("match_weight") + prior_log_odds)))
    matches = scored.filter(F.col("match_weight") >= min_weight).withColumn(
        "match_probability", probability
    )

    members = profiles.select(
        F.struct(*MATCH_FIELDS).alias("group"), F.col("customer_id").alias("member")
    )
    return expand_group_pairs(matches, members).withColumnsRenamed(
        {"member_a": "customer_id_a", "member_b": "customer_id_b"}
    )


def _build_weighted_profiles(profiles: DataFrame, model: MatchModel) -> DataFrame:
    """Return distinct profiles with their id count (``ids``) and a frequency-adjusted weight per identifying field."""
    total_count = profiles.count()
    weighted_profiles = profiles.groupBy(*MATCH_FIELDS).agg(F.count("*").alias("ids"))
    for field in _SORTED_IDENTIFYING_FIELDS:
        agreement_weight = F.log2(model.m[field] * total_count / F.count("*")).alias(
            f"{field}_weight"
        )
        weighted_profiles = join_lookup(
            weighted_profiles, profiles.groupBy(field).agg(agreement_weight), [field]
        )
    return weighted_profiles


def _generate_candidate_pairs(
    weighted_profiles: DataFrame,
    model: MatchModel,
    min_weight: float,
    max_spelling_weight: float,
) -> DataFrame:
    """Return the unique pairs of profiles ``a`` and ``b`` that could reach ``min_weight``.

    Each block is keyed on all identifying fields, or on all but ``odd_field``, on which its pairs must then disagree.
    """
    max_other_weight = sum(
        max(model.weight(f, True), model.weight(f, False))
        for f in MATCH_FIELDS
        if f not in IDENTIFYING_FIELDS
    )

    def blocking_key(excluded_field: str) -> Column:
        key_fields = [
            field for field in _SORTED_IDENTIFYING_FIELDS if field != excluded_field
        ]
        upper_bound = (
            sum(F.col(f"{field}_weight") for field in key_fields) + max_other_weight
        )
        if excluded_field:
            upper_bound += model.weight(excluded_field, False) + max_spelling_weight * (
                excluded_field == "last_name"
            )
        key_cols = [
            F.when(F.lit(field in key_fields), F.col(field)).alias(field)
            for field in _SORTED_IDENTIFYING_FIELDS
        ]
        return F.when(
            upper_bound >= min_weight,
            F.struct(F.lit(excluded_field).alias("odd_field"), *key_cols),
        )

    blocking_keys = F.explode(
        F.array_compact(F.array(*map(blocking_key, ["", *_SORTED_IDENTIFYING_FIELDS])))
    )
    members = weighted_profiles.select(
        blocking_keys.alias("group"), F.struct("*").alias("member")
    )
    shared_blocks = members.groupBy("group").count().filter("count > 1")
    pairs = expand_group_pairs(
        shared_blocks.selectExpr(
            "`group` AS group_a", "`group` AS group_b", "`group`.odd_field"
        ),
        members,
    )
    for field in _SORTED_IDENTIFYING_FIELDS:
        pairs = pairs.filter(
            f"odd_field != '{field}' OR (member_a.{field} = member_b.{field}) IS NOT TRUE"
        )

    exact_duplicates = weighted_profiles.filter(
        (F.col("ids") > 1)
        & (
            sum(F.isnotnull(field).cast("int") for field in _SORTED_IDENTIFYING_FIELDS)
            >= 2
        )
    )
    return (
        pairs.select("member_a", "member_b")
        .union(exact_duplicates.select(F.struct("*"), F.struct("*")))
        .toDF("a", "b")
    )


def _compare_pairs(pairs: DataFrame, model: MatchModel) -> DataFrame:
    agreement_flags = {
        field: F.expr(f"coalesce(a.{field} = b.{field}, false)")
        for field in MATCH_FIELDS
    }

    def field_weight(field: str) -> Column:
        agreement_weight = (
            F.col(f"a.{field}_weight")
            if field in IDENTIFYING_FIELDS
            else model.weight(field, True)
        )
        return F.when(agreement_flags[field], agreement_weight).otherwise(
            model.weight(field, False)
        )

    return pairs.select(
        *[
            F.struct(*[f"{side}.{field}" for field in MATCH_FIELDS]).alias(
                f"group_{side}"
            )
            for side in "ab"
        ],
        *[agrees.alias(f"same_{field}") for field, agrees in agreement_flags.items()],
        is_fuzzy_match(F.col("a.last_name"), F.col("b.last_name")).alias(
            "similar_last_name"
        ),
        sum(map(field_weight, MATCH_FIELDS)).alias("match_weight"),
    )
