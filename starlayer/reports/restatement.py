"""Maintain a monthly sales summary and attribute changes in its metrics between loads.

A past month can change because of late-arriving or corrected orders, or because customers change country and
products are recategorized. To separate these effects, the summary is stored with a snapshot of the master data used
to build it. A single scan of current sales then weights each line by both the old and the current master data.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.dates import month_start
from starlayer.functions.measures import total
from starlayer.functions.text import normalize_key
from starlayer.operators.joins import join_skewed_lookup, anti_join
from starlayer.operators.relational import drop_null_keys, union_with_label, union_all
from starlayer.plans import gold
from starlayer.plans.merges import merge_deltas
from starlayer.plans.warehouse import Warehouse
from starlayer.schemas import BIGINT, DATE, INT, SALES, TEXT, columns
from starlayer.sources.scratch import materialize, scratch_scope
from starlayer.sources.snapshots import SnapshotStore, Tables
from starlayer.sources.tables import Table

GROUP = ["order_month", "country", "category"]
RESTATEMENT_METRICS = [
    "old_rows",
    "new_rows",
    "old_amount",
    "new_amount",
    "order_effect",
    "master_effect",
]

# Maps each master data attribute in the summary to its business key. Products are joined first to keep the long
# product numbers out of later shuffles.
_BUSINESS_KEY_BY_ATTRIBUTE = {"category": "product_number", "country": "customer_id"}


def write_summary(warehouse: Warehouse) -> None:
    """Aggregate the sales facts from the current silver tables by ``GROUP`` and store the result as the summary."""
    with scratch_scope(warehouse.spark):
        master_data = _count_dimension_attributes(warehouse)
        row_count, amount = _weighted_sums("copies")
        summary = (
            _join_sales_to_master_data(warehouse, master_data)
            .groupBy(*GROUP)
            .agg(row_count.alias("rows"), amount.alias("amount"))
        )
        snapshots = _get_snapshots(warehouse)
        snapshots.replace({"summary": summary, **master_data}, **snapshots.notes())


def has_summary(warehouse: Warehouse) -> bool:
    """Return whether a stored summary exists."""
    return _get_snapshots(warehouse).exists()


def read_summary(warehouse: Warehouse) -> DataFrame:
    """Read the stored fact row count (``rows``) and ``amount`` for each non-empty ``GROUP``."""
    return _get_snapshots(warehouse).read()["summary"]


def restatements(warehouse: Warehouse) -> Table:
    """Return the history table of ``RESTATEMENT_METRICS`` per group and restatement, numbered from 1."""
    key_types = {
        "restatement_no": INT,
        "order_month": DATE,
        "country": TEXT,
        "category": TEXT,
    }
    return warehouse.table(
        "reports",
        "restatements",
        columns(**key_types, **dict.fromkeys(RESTATEMENT_METRICS, BIGINT)),
    )


def restate(
    warehouse: Warehouse, deltas: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Merge raw deltas into silver, refresh the summary, and return the recorded restatement.

    ``order_effect`` is the change from applying current sales to the old master data, and ``master_effect`` is
    the remainder. All merges since the last restatement are included, so an interrupted run is safe to retry.
    """
    snapshots = _get_snapshots(warehouse)
    history_table = restatements(warehouse)
    previous = snapshots.read()
    restatement_no = snapshots.notes().get("restatements", 0) + 1
    with scratch_scope(warehouse.spark):
        merge_deltas(warehouse, deltas, run_time)
        master_data = _count_dimension_attributes(warehouse)
        weights = {
            name: materialize(
                _join_old_and_new_counts(previous[name], master_data[name], name)
            )
            for name in _BUSINESS_KEY_BY_ATTRIBUTE
        }
        metrics = materialize(
            _compute_restatement_metrics(
                previous["summary"], _join_sales_to_master_data(warehouse, weights)
            )
        )
        history_table.append(
            metrics.withColumn("restatement_no", F.lit(restatement_no)),
            batch_id=restatement_no,
        )
        summary = metrics.filter("new_rows > 0").selectExpr(
            *GROUP, "new_rows AS rows", "new_amount AS amount"
        )
        snapshots.replace(
            {"summary": summary, **master_data}, restatements=restatement_no
        )
    return (
        history_table.read()
        .filter(F.col("restatement_no") == restatement_no)
        .drop("restatement_no")
    )


def _get_snapshots(warehouse: Warehouse) -> SnapshotStore:
    return SnapshotStore(warehouse.root / "gold/monthly_summary")


def _count_dimension_attributes(warehouse: Warehouse) -> Tables:
    """For each attribute, count the dimension rows per business key and attribute value."""
    customers, products = gold.build_dimensions(
        warehouse.read_silver, list(_BUSINESS_KEY_BY_ATTRIBUTE)
    )
    attribute_dfs = {
        "country": customers.select("customer_id", F.upper("country").alias("country")),
        "category": products.select(
            normalize_key("product_number").alias("product_number"), "category"
        ),
    }
    groups = {
        name: drop_null_keys(df, [_BUSINESS_KEY_BY_ATTRIBUTE[name]]).groupBy(
            *df.columns
        )
        for name, df in attribute_dfs.items()
    }
    return {
        name: materialize(grouped.agg(F.count("*").alias(f"{name}_copies")))
        for name, grouped in groups.items()
    }


def _join_old_and_new_counts(
    old_df: DataFrame, new_df: DataFrame, attribute: str
) -> DataFrame:
    """Combine old and new counts. A key missing from one side gets one null-valued row there, as in a left join."""
    key = _BUSINESS_KEY_BY_ATTRIBUTE[attribute]
    count_col = f"{attribute}_copies"

    def add_missing_keys(df: DataFrame, other_df: DataFrame) -> DataFrame:
        missing_keys = anti_join(
            other_df.select(key).distinct(), df.select(key)
        ).withColumn(count_col, F.lit(1))
        return df.unionByName(missing_keys, allowMissingColumns=True)

    sides = {
        "old": add_missing_keys(old_df, new_df),
        "new": add_missing_keys(new_df, old_df),
    }
    count_aggs = [
        total(F.when(F.col("side") == side, F.col(count_col))).alias(
            f"{attribute}_{side}"
        )
        for side in sides
    ]
    return union_with_label("side", sides).groupBy(key, attribute).agg(*count_aggs)


def _join_sales_to_master_data(warehouse: Warehouse, master_data: Tables) -> DataFrame:
    sales = gold.to_order_lines(warehouse.read_silver(SALES))
    lines = sales.withColumn("order_month", month_start("order_date"))
    for attribute, key in _BUSINESS_KEY_BY_ATTRIBUTE.items():
        lines = join_skewed_lookup(lines, master_data[attribute], [key], source=sales)
    return lines


def _weighted_sums(suffix: str) -> tuple[Column, Column]:
    weight = F.coalesce(f"country_{suffix}", F.lit(1)) * F.coalesce(
        f"category_{suffix}", F.lit(1)
    )
    return F.sum(weight), total(weight * F.col("sales_amount"))


def _compute_restatement_metrics(summary: DataFrame, lines: DataFrame) -> DataFrame:
    sum_cols = [
        "old_rows",
        "old_amount",
        "middle_rows",
        "middle_amount",
        "new_rows",
        "new_amount",
    ]
    zero = F.lit(0)
    current_totals = lines.groupBy(*GROUP).agg(
        zero, zero, *_weighted_sums("old"), *_weighted_sums("new")
    )
    dfs = [
        summary.select(*GROUP, "rows", "amount", zero, zero, zero, zero),
        current_totals,
    ]
    grouped = union_all(df.toDF(*GROUP, *sum_cols) for df in dfs).groupBy(*GROUP)
    totals = grouped.agg(*(F.sum(name).alias(name) for name in sum_cols)).filter(
        "old_rows + middle_rows + new_rows > 0"
    )
    effects = {
        "order_effect": F.expr("middle_amount - old_amount"),
        "master_effect": F.expr("new_amount - middle_amount"),
    }
    return totals.withColumns(effects).select(*GROUP, *RESTATEMENT_METRICS)
