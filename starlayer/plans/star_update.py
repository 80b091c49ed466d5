"""Incrementally update the stored star schema from delta extracts, writing only what changed.

Each dimension is diffed against the current silver data. A changed customer or product reuses its surrogate keys,
so its existing fact rows need no rewrite. Fact rows are rebuilt only for orders that appear in the delta, or that
reference a customer or product whose dimension row count changed. All three tables are committed atomically.

The diff is against the stored tables rather than the rows merged by one run, so an interrupted run can be retried.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.operators.joins import join_lookup, semi_join
from starlayer.operators.ordering import assign_surrogate_key, rank_within_groups
from starlayer.operators.relational import union_with_label
from starlayer.plans import gold
from starlayer.plans.merges import merge_deltas
from starlayer.plans.snapshots import (
    get_star_snapshots,
    read_latest_star,
    with_order_year,
)
from starlayer.plans.warehouse import Warehouse
from starlayer.quality.suites import CheckResult, build_gold_checks, run_checks
from starlayer.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starlayer.session import run_concurrently
from starlayer.sources.scratch import materialize, scratch_scope
from starlayer.sources.snapshots import Change


class DimensionSpec(NamedTuple):
    """A dimension's table name, surrogate key, identifier column and business key.

    ``business_key`` and ``key_in_sales`` are SQL expressions for the business key in the dimension and in silver sales.
    """

    name: str
    key: str
    identifier: str
    business_key: str
    key_in_sales: str


class DimensionUpdate(NamedTuple):
    """The result of diffing a dimension.

    Holds the change to apply, the full updated dimension, the business keys whose row count changed (their fact
    rows must be rebuilt), and the highest surrogate key assigned so far.
    """

    change: Change
    rows: DataFrame
    resized: DataFrame
    last_key: int


DIMENSIONS = (
    DimensionSpec(
        "dim_customers", "customer_key", "customer_id", "customer_id", "sls_cust_id"
    ),
    DimensionSpec(
        "dim_products",
        "product_key",
        "product_number",
        "upper(rtrim(product_number))",
        "upper(rtrim(sls_prd_key))",
    ),
)


def apply_deltas(
    warehouse: Warehouse, deltas: Mapping[str, DataFrame], run_time: datetime
) -> Sequence[CheckResult]:
    """Merge raw deltas, keyed by table name, into silver and the stored star schema, then run the gold checks."""
    snapshots = get_star_snapshots(warehouse)
    read_silver = warehouse.read_silver
    stored = snapshots.read()
    metadata = snapshots.notes()
    with scratch_scope(warehouse.spark):
        merge_deltas(warehouse, deltas, run_time)
        desired_dfs = (
            gold.integrate_customers(
                read_silver(CUSTOMERS),
                read_silver(DEMOGRAPHICS),
                read_silver(LOCATIONS),
            ),
            gold.current_products(read_silver(PRODUCTS), read_silver(CATEGORIES)),
        )
        jobs = [
            partial(
                _compute_dimension_update,
                dimension,
                stored[dimension.name],
                df,
                metadata.get(dimension.key, 0),
            )
            for dimension, df in zip(DIMENSIONS, desired_dfs, strict=True)
        ]
        updates = dict(
            zip(DIMENSIONS, run_concurrently(warehouse.spark, jobs), strict=True)
        )

        orders_df = materialize(
            _find_affected_orders(read_silver(SALES), deltas.get(SALES), updates)
        )
        order_lines_df = materialize(
            semi_join(read_silver(SALES), orders_df, nulls_match=True, few=True)
        )
        fact_df = with_order_year(
            gold.fact_sales(
                order_lines_df, *(update.rows for update in updates.values())
            )
        )
        changes = {
            dimension.name: update.change for dimension, update in updates.items()
        }
        changes["fact_sales"] = Change(
            "order_number", orders_df.toDF("order_number"), fact_df
        )
        snapshots.patch(
            changes,
            **{dimension.key: update.last_key for dimension, update in updates.items()}
        )
        return run_checks(warehouse, build_gold_checks(read_latest_star(warehouse)))


def _compute_dimension_update(
    dimension: DimensionSpec, stored: DataFrame, wanted: DataFrame, last_key: int
) -> DimensionUpdate:
    """Diff ``wanted`` against ``stored`` and assign surrogate keys to the rows of each changed business key.

    The business key's existing surrogate keys are reused first, and any additional rows get new ones.
    """
    key_col = dimension.key
    value_cols = wanted.columns
    unkeyed_df = wanted.withColumn(key_col, F.lit(None).cast("long"))
    signed_df = union_with_label("sign", {-1: stored, 1: materialize(unkeyed_df)})
    combined_df = signed_df.withColumn("id", F.expr(dimension.business_key))
    diff_df = (
        combined_df.groupBy("id", *value_cols)
        .agg(F.sum("sign").alias("growth"))
        .filter("growth != 0")
    )
    changed_keys_df = materialize(
        diff_df.groupBy("id").agg(F.sum("growth").alias("growth"))
    )

    affected_df = materialize(
        semi_join(combined_df, changed_keys_df.select("id"), nulls_match=True, few=True)
    )
    ranked_df = materialize(
        rank_within_groups(affected_df, "place", ["id", "sign"], [*value_cols, key_col])
    )
    old_df = ranked_df.filter("sign = -1")
    new_df = ranked_df.filter("sign = 1").drop(key_col)
    joined_df = materialize(
        join_lookup(
            new_df,
            old_df.select("id", "place", key_col),
            ["id", "place"],
            nulls_match=True,
        )
    )
    last_key = max(last_key, stored.agg(F.max(key_col)).first()[0] or 0)
    inserts_df = assign_surrogate_key(
        joined_df.filter(F.isnull(key_col)).drop(key_col),
        key_col,
        ["id", "place"],
        start=last_key + 1,
    )
    upserts_df = (
        joined_df.filter(F.isnotnull(key_col))
        .unionByName(inserts_df)
        .select(*stored.columns)
    )

    unchanged_df = join_lookup(
        combined_df.filter("sign = -1"),
        changed_keys_df.select("id"),
        ["id"],
        "left_anti",
        nulls_match=True,
    )
    return DimensionUpdate(
        Change(
            dimension.business_key, ranked_df.select(dimension.identifier), upserts_df
        ),
        unchanged_df.select(*stored.columns).union(upserts_df),
        materialize(changed_keys_df.filter("growth != 0").select("id")),
        last_key + inserts_df.count(),
    )


def _find_affected_orders(
    sales_df: DataFrame,
    delta_df: DataFrame | None,
    updates: Mapping[DimensionSpec, DimensionUpdate],
) -> DataFrame:
    """Return the numbers of orders that are in the delta or reference a business key whose row count changed.

    Scans the sales table once and reads only three columns.
    """
    for dimension, update in updates.items():
        flagged_keys_df = update.resized.withColumn(dimension.name, F.lit(True))
        sales_df = join_lookup(
            sales_df.withColumn("id", F.expr(dimension.key_in_sales)),
            flagged_keys_df,
            ["id"],
        )
    orders_df = sales_df.filter(
        " OR ".join(dimension.name for dimension in updates)
    ).select("sls_ord_num")
    return (
        orders_df
        if delta_df is None
        else orders_df.union(delta_df.select("sls_ord_num").dropna())
    ).distinct()
