"""Frequent itemset mining for market basket analysis.

Itemsets are extended one item at a time, and only if they are frequent themselves. MLlib's FP-growth has no limit
on itemset size, so a few copies of one large basket would make it enumerate exponentially many itemsets.

Regardless of input size, at most (lines per basket / minimum support) items have enough lines to be frequent.
This bounds the size of every array here, because baskets are filtered to those items before they are collected.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import join_lookup
from starlayer.operators.relational import drop_null_keys, union_all
from starlayer.sources.scratch import materialize


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    min_share: Fraction,
    max_size: int,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` and ``min_share`` of all baskets.

    Each row has the sorted ``items``, their ``basket_count`` and their ``lift`` relative to independent items.
    """
    lines = drop_null_keys(df, [basket_col, item_col]).select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    )
    num_baskets = lines.select("basket").distinct().count()
    min_count = max(min_baskets, ceil(min_share * num_baskets))

    def find_frequent_extensions(projections: DataFrame) -> DataFrame:
        grouped = projections.select(
            "prefix", "weight", F.explode("tail").alias("item")
        ).groupBy("prefix", "item")
        return materialize(
            grouped.agg(F.sum("weight").alias("basket_count")).filter(
                F.col("basket_count") >= min_count
            )
        )

    # An item's line count is an upper bound on its basket count, and can be computed without a large shuffle.
    candidates = materialize(
        lines.groupBy("item").count().filter(F.col("count") >= min_count).select("item")
    )
    projections = materialize(
        _build_weighted_baskets(join_lookup(lines, candidates, ["item"], "left_semi"))
    )
    frequent_items = find_frequent_extensions(projections)
    levels = []
    for _ in range(max_size - 1):
        projections = _extend_prefixes(projections)
        levels.append(find_frequent_extensions(projections))
        projections = _prune_infrequent_items(projections, levels[-1])

    itemsets = union_all(levels).select(
        F.array_append("prefix", F.col("item")).alias("items"), "basket_count"
    )
    item_support = frequent_items.select(
        "item", (F.col("basket_count") / num_baskets).alias("share")
    )
    exploded_itemsets = join_lookup(
        itemsets.withColumn("item", F.explode("items")), item_support, ["item"], "inner"
    )
    lift = F.col("basket_count") / num_baskets / F.product("share")
    return exploded_itemsets.groupBy("items", "basket_count").agg(lift.alias("lift"))


def _build_weighted_baskets(lines: DataFrame) -> DataFrame:
    """Build the initial projections. Each represents ``weight`` baskets that contain ``prefix`` followed by ``tail``."""
    baskets = lines.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("tail")
    )
    weighted_baskets = baskets.groupBy("tail").agg(F.count("*").alias("weight"))
    return weighted_baskets.withColumn("prefix", F.slice("tail", 1, 0))


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item in turn, keeping the items after it as the new tail."""
    exploded = projections.select("*", F.posexplode("tail").alias("position", "item"))
    return exploded.filter(F.col("position") + 1 < F.size("tail")).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("tail", F.col("position") + 2, F.size("tail")).alias("tail"),
        "weight",
    )


def _prune_infrequent_items(
    projections: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Filter each tail to the items that form a frequent itemset with its prefix."""
    extensions = frequent_itemsets.groupBy("prefix").agg(
        F.collect_list("item").alias("extensions")
    )
    extendable = join_lookup(
        projections.filter(F.size("tail") > 1), extensions, ["prefix"], "inner"
    )
    return extendable.select(
        "prefix", F.array_intersect("tail", "extensions").alias("tail"), "weight"
    )
