"""Named queries for customer identity resolution over a directory of Parquet extracts."""

from pyspark.sql import DataFrame, SparkSession

from starlayer.identity import matching, people, scoring
from starlayer.plans.from_extracts import build_silver_from_extracts, read_order_lines
from starlayer.plans.gold import dim_customers


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate pairs of customer ids, allowing for typos in the last name."""
    return people.find_near_duplicates(
        dim_customers(build_silver_from_extracts(spark, data_dir), people.PERSON_KEY)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids linked transitively by customer number, or by name and birth date."""
    return people.build_identity_clusters(
        dim_customers(
            build_silver_from_extracts(spark, data_dir),
            ["customer_number", *people.PERSON_KEY],
        )
    )


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record, with total sales, for each identity cluster."""
    return people.build_golden_records(
        dim_customers(build_silver_from_extracts(spark, data_dir)),
        read_order_lines(spark, data_dir),
    )


def learned_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matching id pairs using an unsupervised model, with match weights and probabilities."""
    profiles = _load_profiles(spark, data_dir)
    model = matching.fit_match_model(matching.count_agreement_patterns(profiles))
    return scoring.find_likely_matches(profiles, model)


def customer_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the agreement and disagreement weights of each match field."""
    return matching.fit_match_model(
        matching.count_agreement_patterns(_load_profiles(spark, data_dir))
    ).to_frame(spark)


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.build_customer_profiles(
        dim_customers(
            build_silver_from_extracts(spark, data_dir), matching.MATCH_FIELDS
        )
    )
