"""Rule-based identity resolution for the customer dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import (
    UNKNOWN,
    normalize_key,
    null_if_blank,
    get_string_columns,
)
from starlayer.operators.components import connected_components, link_by_shared_values
from starlayer.operators.joins import join_lookup
from starlayer.operators.pairs import expand_group_pairs
from starlayer.operators.relational import drop_null_keys
from starlayer.operators.similarity import find_similar_pairs

PERSON_KEY = ["first_name", "last_name", "birthdate"]
GOLDEN_COLUMNS = [
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
]


def find_near_duplicates(customers: DataFrame) -> DataFrame:
    """Return all id pairs with the same birth date and first name, and last names within edit distance 2.

    Distinct names are compared rather than individual customers, and matches are expanded to id pairs at the end.
    """
    blocking_keys = ["birthdate", "first_name"]
    name_cols = [
        F.nullif(F.upper(name), F.lit("")).alias(name)
        for name in ("first_name", "last_name")
    ]
    people = drop_null_keys(
        customers.select("customer_id", "birthdate", *name_cols),
        [*blocking_keys, "last_name"],
    )

    has_multiple_ids = (F.min("customer_id") < F.max("customer_id")).alias("several")
    duplicate_names = (
        people.groupBy(*blocking_keys, "last_name")
        .agg(has_multiple_ids)
        .filter("several")
    )
    exact_matches = duplicate_names.selectExpr(
        *blocking_keys, "last_name AS text_a", "last_name AS text_b", "0 AS distance"
    )
    name_matches = find_similar_pairs(people, blocking_keys, "last_name").unionByName(
        exact_matches
    )

    def group_key(last_name_col: str) -> Column:
        return F.struct(*blocking_keys, F.col(last_name_col).alias("last_name"))

    group_pairs = name_matches.select(
        group_key("text_a").alias("group_a"),
        group_key("text_b").alias("group_b"),
        "distance",
    )
    members = people.select(
        group_key("last_name").alias("group"), F.col("customer_id").alias("member")
    ).distinct()
    pairs = expand_group_pairs(group_pairs, members).toDF(
        "customer_id_a", "customer_id_b", "distance"
    )
    return pairs.groupBy("customer_id_a", "customer_id_b").agg(
        F.min("distance").alias("name_distance")
    )


def _get_cluster_assignments(customers: DataFrame) -> DataFrame:
    """Map each id that is connected to a smaller one to ``cluster_id``, the smallest id in its connected component.

    Ids are linked transitively by a shared customer number, or by a shared full name and birth date.
    """
    match_keys = customers.select(
        "customer_id",
        null_if_blank(normalize_key("customer_number")).alias("number"),
        *[
            F.upper(null_if_blank(name)).alias(name)
            for name in ("first_name", "last_name")
        ],
        "birthdate",
    )
    edges = link_by_shared_values(match_keys, "customer_id", ["number"]).union(
        link_by_shared_values(match_keys, "customer_id", PERSON_KEY)
    )
    return connected_components(edges).selectExpr(
        "node AS customer_id", "parent AS cluster_id"
    )


def _with_cluster_id(df: DataFrame, assignments: DataFrame) -> DataFrame:
    return join_lookup(df, assignments, ["customer_id"]).withColumn(
        "cluster_id", F.coalesce("cluster_id", "customer_id")
    )


def _with_cluster_size(df: DataFrame, assignments: DataFrame) -> DataFrame:
    sizes = assignments.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return join_lookup(df, sizes, ["cluster_id"]).fillna(1, ["cluster_size"])


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Return one row per customer id with its cluster id (the smallest id in the cluster) and cluster size."""
    assignments = _get_cluster_assignments(customers)
    return _with_cluster_size(
        _with_cluster_id(customers.select("customer_id").distinct(), assignments),
        assignments,
    )


def build_golden_records(customers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one record per cluster with the latest known value of each attribute and total sales across its ids.

    Ties on creation date go to the lowest surrogate key.
    """
    newest_first = F.struct(
        F.isnull("create_date"), -F.unix_date("create_date"), "customer_key"
    )

    def latest_known_value(column: str) -> Column:
        is_known = (
            ~F.col(column).isin("", UNKNOWN)
            if column in get_string_columns(customers)
            else F.isnotnull(column)
        )
        return F.min_by(column, F.when(is_known, newest_first)).alias(column)

    assignments = _get_cluster_assignments(customers)
    records = (
        _with_cluster_id(customers, assignments)
        .groupBy("cluster_id")
        .agg(*map(latest_known_value, GOLDEN_COLUMNS))
    )
    # Assign sales to clusters without joining the dimension, whose duplicate rows would cause join fan-out.
    customer_sales = order_lines.groupBy("customer_id").agg(
        F.sum("sales_amount").alias("spent")
    )
    cluster_sales = (
        _with_cluster_id(customer_sales, assignments)
        .groupBy("cluster_id")
        .agg(F.sum("spent").alias("sales_amount"))
    )
    clusters = _with_cluster_size(
        records.join(cluster_sales, "cluster_id", "left"), assignments
    )
    return clusters.select(
        "cluster_id", "cluster_size", *GOLDEN_COLUMNS, "sales_amount"
    ).fillna(0, ["sales_amount"])
