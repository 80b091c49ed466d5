"""Persist the star schema as snapshots.

Surrogate keys are not stable across builds, so a fact table is only valid with the dimensions it was built
from. All three tables are therefore written to one new directory and committed with a single metadata log entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.measures import total
from starlayer.operators.joins import Lookup, flag_dimension_matches
from starlayer.plans.gold import StarSchema, StoredStarSchema
from starlayer.plans.warehouse import Warehouse
from starlayer.sources.snapshots import SnapshotStore


def get_star_snapshots(warehouse: Warehouse) -> SnapshotStore:
    """Return the snapshot store for the star schema."""
    # There are only a few distinct years, so every task can write to each partition without a shuffle.
    return SnapshotStore(
        warehouse.root / "gold/snapshots", {"fact_sales": "order_year"}
    )


def with_order_year(fact_df: DataFrame) -> DataFrame:
    """Add ``order_year``, the partition column of the stored fact table."""
    return fact_df.withColumn("order_year", F.year("order_date"))


def store_star(warehouse: Warehouse, star: StarSchema) -> None:
    """Write a new snapshot with the fact table partitioned by ``order_year``.

    Readers see the previous snapshot until the new one is committed.
    """
    get_star_snapshots(warehouse).replace(
        vars(star) | {"fact_sales": with_order_year(star.fact_sales)}
    )


def read_latest_star(warehouse: Warehouse) -> StoredStarSchema:
    """Read the latest committed snapshot. Filtering the fact table on ``order_year`` enables partition pruning."""
    return StoredStarSchema(**get_star_snapshots(warehouse).read())


def compute_yearly_totals(star: StarSchema) -> DataFrame:
    """Aggregate a stored star schema by order year: row count, rows matching both dimensions, and measure totals."""
    dimensions = {"product_key": star.dim_products, "customer_key": star.dim_customers}
    flagged_df = flag_dimension_matches(
        star.fact_sales,
        {key: Lookup(dim_df, key, []) for key, dim_df in dimensions.items()},
    )
    return flagged_df.groupBy("order_year").agg(
        F.count("*").alias("fact_rows"),
        F.count_if(F.col("_has_product_key") & F.col("_has_customer_key")).alias(
            "linked_rows"
        ),
        total("sales_amount").alias("sales_amount"),
        total("quantity").alias("quantity"),
    )
