"""Quality gate that publishes the star schema and quarantines invalid rows and the sales that reference them.

Published and quarantined tables share one snapshot, so together they always contain each sales line exactly once.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_if_string, has_stray_space
from starlayer.operators.joins import Lookup, join_lookup, resolve_keys
from starlayer.operators.relational import find_duplicate_keys, project_rename
from starlayer.plans.gold import FACT_COLUMNS, StarSchema, build_dimensions
from starlayer.plans.silver import build_silver_layer
from starlayer.plans.warehouse import Warehouse
from starlayer.quality.checks import (
    EARLIEST_BIRTHDATE,
    SALES_ERROR_FLAGS,
    find_duplicate_or_null_ids,
    flag_sales_errors,
)
from starlayer.quality.suites import (
    build_gold_checks,
    raise_on_check_errors,
    run_checks,
)
from starlayer.schemas import PRODUCTS, SALES
from starlayer.session import run_concurrently
from starlayer.sources.extracts import Layer
from starlayer.sources.scratch import materialize, scratch_scope
from starlayer.sources.snapshots import SnapshotStore, Tables

PUBLISHED = "published"


class GateClosed(Exception):
    """Raised when the new star schema fails a gold check and is not published."""


def validate_and_publish(
    warehouse: Warehouse, run_time: datetime, bronze: Layer | None = None
) -> None:
    """Clean the bronze tables (the warehouse's by default), quarantine invalid rows and publish the rest.

    The gold checks run on the written tables before they become visible to readers. If a check fails or the run
    is interrupted, the previous snapshot stays in place.
    """
    read_bronze = bronze or warehouse.read_bronze
    silver = build_silver_layer(read_bronze, run_time)

    def validate_snapshot(staged_tables: Tables) -> None:
        star = StarSchema(
            staged_tables["dim_customers"],
            staged_tables["dim_products"],
            staged_tables["fact_sales"],
        )
        if failed_checks := [
            r.check_name
            for r in raise_on_check_errors(
                run_checks(warehouse, build_gold_checks(star))
            )
            if not r.passed
        ]:
            raise GateClosed(f"The new star fails {', '.join(failed_checks)}")

    with scratch_scope(warehouse.spark):
        all_customers, all_products = build_dimensions(silver)
        validation_tasks = [
            lambda: materialize(_validate_customers(all_customers)),
            lambda: materialize(_validate_products(all_products, silver(PRODUCTS))),
        ]
        customers, products = run_concurrently(warehouse.spark, validation_tasks)
        sales = materialize(_judge_sales(read_bronze(SALES), customers, products))
        is_valid = F.size("reasons") == 0
        is_published = F.col("outcome") == PUBLISHED
        tables = {
            "dim_customers": customers.filter(is_valid).drop("reasons"),
            "dim_products": products.filter(is_valid).drop("reasons"),
            "fact_sales": sales.filter(is_published).select(*FACT_COLUMNS.values()),
            "held_customers": customers.filter(~is_valid),
            "held_products": products.filter(~is_valid),
            "held_sales": sales.filter(~is_published),
        }
        _get_snapshots(warehouse).replace(tables, validate_snapshot)


def read_gated_tables(warehouse: Warehouse) -> Tables:
    """Read the published star schema and the ``held_customers``, ``held_products`` and ``held_sales`` tables.

    Quarantined dimension rows list all their failures in ``reasons``. Quarantined sales lines record their first
    failure in ``outcome`` and keep their business keys.
    """
    return _get_snapshots(warehouse).read()


def _get_snapshots(warehouse: Warehouse) -> SnapshotStore:
    return SnapshotStore(warehouse.root / "gold/gated")


def _validate_customers(customers: DataFrame) -> DataFrame:
    failure_conditions = {
        "repeated_id": F.col("repeated"),
        "stray_space": has_stray_space("customer_number"),
        "implausible_birthdate": F.col("birthdate") < EARLIEST_BIRTHDATE,
    }
    return _flag_duplicates(customers, "customer_id").select(
        *customers.columns, _collect_failure_reasons(failure_conditions)
    )


def _validate_products(products: DataFrame, versions: DataFrame) -> DataFrame:
    invalid_ids_df = materialize(
        find_duplicate_or_null_ids(versions, "prd_id").selectExpr(
            "prd_id AS product_id", "true AS faulty_id"
        )
    )
    flagged_df = join_lookup(
        _flag_duplicates(products, "product_number"),
        invalid_ids_df,
        ["product_id"],
        nulls_match=True,
    )
    failure_conditions = {
        "repeated_number": F.col("repeated"),
        "bad_version_id": F.col("faulty_id"),
        "negative_cost": F.col("product_cost") < 0,
        "stray_space": F.greatest(
            *map(
                has_stray_space,
                ["product_name", "category", "subcategory", "maintenance"],
            )
        ),
    }
    return flagged_df.select(
        *products.columns, _collect_failure_reasons(failure_conditions)
    )


def _flag_duplicates(dimension: DataFrame, business_key: str) -> DataFrame:
    duplicates_df = find_duplicate_keys(dimension, [business_key]).selectExpr(
        f"{business_key} AS match", "true AS repeated"
    )
    keyed_df = dimension.withColumn(
        "match", normalize_if_string(dimension, business_key)
    )
    return join_lookup(
        keyed_df, materialize(duplicates_df), ["match"], nulls_match=True
    )


def _collect_failure_reasons(failure_conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(
            *(
                F.when(condition, reason)
                for reason, condition in failure_conditions.items()
            )
        )
    ).alias("reasons")


def _judge_sales(
    raw_sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    lookups = {
        "sls_prd_key": _build_unique_key_lookup(
            products, "product_number", "product_key", "product_known"
        ),
        "sls_cust_id": _build_unique_key_lookup(
            customers, "customer_id", "customer_key", "customer_known"
        ),
    }
    failure_conditions = {flag: F.col(flag) for flag in SALES_ERROR_FLAGS} | {
        "no_product": F.isnull("product_known"),
        "no_customer": F.isnull("customer_known"),
        "held_product": F.isnull("product_key"),
        "held_customer": F.isnull("customer_key"),
    }
    outcome = F.coalesce(
        *(
            F.when(condition, reason)
            for reason, condition in failure_conditions.items()
        ),
        F.lit(PUBLISHED),
    )
    business_keys = {
        "product_number": F.col("sls_prd_key"),
        "customer_id": F.col("sls_cust_id"),
    }
    resolved_df = resolve_keys(
        flag_sales_errors(raw_sales).withColumns(business_keys), lookups
    )
    validated_df = resolved_df.withColumn("outcome", outcome)
    return project_rename(
        validated_df,
        FACT_COLUMNS | {name: name for name in ("outcome", *business_keys)},
    )


def _build_unique_key_lookup(
    dimension: DataFrame, business_key: str, key: str, match_flag_col: str
) -> Lookup:
    """Build a lookup with one row per business key to avoid join fan-out.

    The surrogate key is null if all rows for the business key are quarantined.
    """
    grouped = dimension.groupBy(
        normalize_if_string(dimension, business_key).alias(business_key)
    )
    published_key = F.min(F.when(F.size("reasons") == 0, F.col(key))).alias(key)
    return Lookup(
        materialize(grouped.agg(published_key, F.lit(True).alias(match_flag_col))),
        business_key,
        [key, match_flag_col],
    )
