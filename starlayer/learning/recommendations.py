"""Next-product recommendations based on customers' purchase sequences.

A *visit* is a day on which a customer bought at least one product for the first time, and its *lead* is the most
popular of those products. The model is a Markov chain from one visit's lead to the products of the next visit,
smoothed with a popularity prior. Each lead therefore ranks all products through two sorted lists: the products
observed after it, and all products by popularity. A customer's top recommendations come from the first unpurchased
entries of those two lists, which gives an exact top-k without scoring every customer-product pair.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.operators.joins import join_dimension, join_lookup
from starlayer.operators.ordering import assign_surrogate_key, rank_within_groups
from starlayer.operators.relational import drop_null_keys
from starlayer.plans.gold import filter_dated_purchases
from starlayer.sources.scratch import materialize

# Strength of the popularity prior, as a pseudo-count of transitions from each lead.
PRIOR_TRANSITIONS = 300

PAGE_PLACES = 1000

# Product IDs start at 1 in popularity order and each lead's list uses its ID, leaving 0 for the popularity list.
_POPULAR_LIST_ID = 0


def recommend_products(
    order_lines: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Return each customer's ``top_k`` products not bought before ``cutoff``, scored by next-purchase probability."""
    prior_purchases = drop_null_keys(
        filter_dated_purchases(order_lines, before=cutoff), ["product_number"]
    )
    first_purchases = materialize(
        prior_purchases.groupBy("customer_id", "product_number").agg(
            F.min("order_date").alias("day")
        )
    )
    prior = F.count("*") * (PRIOR_TRANSITIONS / max(first_purchases.count(), 1))
    popularity = first_purchases.groupBy("product_number").agg(prior.alias("prior"))
    products = assign_surrogate_key(
        popularity, "product", [F.desc("prior"), "product_number"]
    )
    keyed_purchases = join_dimension(
        first_purchases,
        products.drop("prior"),
        ["product_number"],
        source=first_purchases,
    )
    purchases = materialize(keyed_purchases.drop("product_number"))

    visits = materialize(_aggregate_visits(purchases))
    rankings = materialize(_build_rankings(purchases, visits, products))
    customers = visits.filter("is_latest").select(
        "customer_id", "lead", (F.col("owned") + top_k).alias("depth")
    )
    top_rankings = materialize(_truncate_rankings(rankings, customers))
    transition_totals = rankings.groupBy(F.col("list").alias("lead")).agg(
        F.sum("steps").alias("all_steps")
    )
    ranks = materialize(
        _find_unpurchased_ranks(
            customers, purchases, top_rankings, transition_totals, top_k
        )
    )
    candidates = join_dimension(
        ranks, top_rankings, ["list", "place"], source=ranks
    ).filter(F.isnotnull("product"))

    # Each customer has only a few candidates, so one shuffle serves both the aggregation and the window.
    by_customer = candidates.repartition("customer_id")
    deduplicated = by_customer.groupBy("customer_id", "all_steps", "product").agg(
        F.max("weight").alias("weight")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("weight"), "product")
    top_candidates = deduplicated.withColumn(
        "offer_rank", F.row_number().over(rank_window)
    ).filter(F.col("offer_rank") <= top_k)
    score = F.col("weight") / (F.coalesce("all_steps", F.lit(0)) + PRIOR_TRANSITIONS)
    recommendations = join_lookup(
        top_candidates.withColumn("score", score), products.drop("prior"), ["product"]
    )
    return recommendations.select(
        "customer_id", "offer_rank", "product_number", "score"
    )


def _aggregate_visits(purchases: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and day, which bounds each window partition by the number of days."""
    visits = purchases.groupBy("customer_id", "day").agg(
        F.min("product").alias("lead"), F.count("*").alias("new")
    )
    visit_window = Window.partitionBy("customer_id").orderBy("day")
    return visits.withColumns(
        {
            "previous_lead": F.lag("lead").over(visit_window),
            "is_latest": F.lead("day").over(visit_window).isNull(),
            "owned": F.sum("new").over(visit_window),
        }
    )


def _build_rankings(
    purchases: DataFrame, visits: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each ``list``'s products with their rank (``place``), transition count (``steps``) and smoothed ``weight``."""
    repeat_visits = drop_null_keys(visits, ["previous_lead"]).select(
        "customer_id", "day", "previous_lead"
    )
    transitions = join_lookup(purchases, repeat_visits, ["customer_id", "day"], "inner")
    transition_counts = transitions.groupBy(
        F.col("previous_lead").alias("list"), "product"
    ).agg(F.count("*").alias("steps"))
    popularity_list = products.select(
        F.lit(_POPULAR_LIST_ID).alias("list"), "product", F.lit(0).alias("steps")
    )
    entries = join_lookup(
        transition_counts.unionByName(popularity_list), products, ["product"], "inner"
    )
    weighted = entries.select(
        "list", "product", "steps", (F.col("steps") + F.col("prior")).alias("weight")
    )
    return rank_within_groups(
        weighted, "place", ["list"], [F.desc("weight"), "product"]
    )


def _truncate_rankings(rankings: DataFrame, customers: DataFrame) -> DataFrame:
    """Truncate each list to the maximum ``depth`` of its customers. Entries beyond that are never recommended."""
    customer_lists = customers.withColumn(
        "list", F.explode(F.array("lead", F.lit(_POPULAR_LIST_ID)))
    )
    max_depths = materialize(
        customer_lists.groupBy("list").agg(F.max("depth").alias("depth"))
    )
    return join_lookup(
        rankings.drop("steps"),
        max_depths,
        ["list"],
        "left_semi",
        conditions=[F.expr("place <= depth")],
    )


def _find_unpurchased_ranks(
    customers: DataFrame,
    purchases: DataFrame,
    rankings: DataFrame,
    transition_totals: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return candidate ranks in each customer's two lists, including the first ``top_k`` they have not purchased.

    Those ranks lie within ``depth``. Lists are paginated so that no task collects a very large customer's entire
    purchase history. Each row includes ``all_steps``, the total transition count of the customer's lead.
    """
    customer_lists = join_lookup(customers, transition_totals, ["lead"]).withColumn(
        "list", F.explode(F.array("lead", F.lit(_POPULAR_LIST_ID)))
    )
    pages = customer_lists.withColumn(
        "top", F.expr(f"explode(sequence(1, depth, {PAGE_PLACES}))")
    )
    customer_purchases = join_lookup(purchases, customers, ["customer_id"], "inner")
    ranked_purchases = join_lookup(
        customer_purchases,
        rankings.withColumnRenamed("list", "lead"),
        ["lead", "product"],
    )
    # A product's rank in the popularity list equals its ID.
    stack_expr = f"stack(2, lead, place, {_POPULAR_LIST_ID}L, product) AS (list, place)"
    purchased_ranks = ranked_purchases.selectExpr(
        "customer_id", "depth", stack_expr
    ).filter("place <= depth")
    paged_ranks = purchased_ranks.withColumn(
        "top", F.col("place") - (F.col("place") - 1) % PAGE_PLACES
    )

    by_page = pages.unionByName(paged_ranks, allowMissingColumns=True).groupBy(
        "customer_id", "list", "top"
    )
    scan_length = F.least(F.size("taken") + top_k, F.lit(PAGE_PLACES))
    unpurchased_ranks = F.slice(
        F.array_except(F.sequence("top", F.col("top") + scan_length - 1), "taken"),
        1,
        top_k,
    )
    return by_page.agg(
        F.collect_list("place").alias("taken"), F.max("all_steps").alias("all_steps")
    ).select(
        "customer_id", "all_steps", "list", F.explode(unpurchased_ranks).alias("place")
    )
