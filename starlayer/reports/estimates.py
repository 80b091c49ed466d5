"""Sketch-based approximate metrics, for when an exact result does not justify a full shuffle of the sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starlayer.functions.dates import month_start
from starlayer.operators.lanes import PARTITION_SALT, with_partition_salt
from starlayer.operators.relational import drop_null_keys
from starlayer.plans.gold import filter_dated_purchases
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BIGINT, DATE, columns
from starlayer.sources.tables import Table

# 2 ** 14 registers take 8 KB and give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def get_buyer_sketch_table(warehouse: Warehouse) -> Table:
    """Return the table that stores one HyperLogLog sketch of buyers per month."""
    return warehouse.table(
        "summaries",
        "monthly_buyers",
        columns(month=DATE, line_count=BIGINT, buyers=BinaryType()),
    )


def write_buyer_sketches(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite the monthly sketches, merging by salt first so no task receives a sketch from every partition."""
    purchases = with_partition_salt(filter_dated_purchases(lines))
    partial_sketches = purchases.groupBy(
        month_start("order_date").alias("month"), PARTITION_SALT
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("buyers"),
    )
    get_buyer_sketch_table(warehouse).replace(
        _merge_sketches(partial_sketches, "month")
    )


def _merge_sketches(sketches: DataFrame, group_col: str) -> DataFrame:
    return sketches.groupBy(group_col).agg(
        F.sum("line_count").alias("line_count"),
        F.hll_union_agg("buyers").alias("buyers"),
    )


def estimate_buyers_per_period(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall, using only the stored sketches."""
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    merged = _merge_sketches(
        get_buyer_sketch_table(warehouse)
        .read()
        .withColumn("period", F.explode(periods)),
        "period",
    )
    return merged.withColumn("buyers", F.hll_sketch_estimate("buyers"))


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate yearly order value percentiles from ``roll_up_orders`` output, excluding orders without a date."""
    quantiles = F.percentile_approx(
        "sales_amount",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    by_year = drop_null_keys(orders, ["order_date"]).groupBy(
        F.year("order_date").alias("order_year")
    )
    summaries = by_year.agg(
        F.count("*").alias("order_count"), quantiles.alias("order_value")
    )
    percentile_cols = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "order_value")
    )
    exploded = summaries.select("order_year", "order_count", percentile_cols)
    return exploded.select("order_year", "percent", "order_count", "order_value")
