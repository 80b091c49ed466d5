"""Streaming jobs that process raw sales lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StructType

from starlayer.functions.dates import month_start
from starlayer.functions.measures import total
from starlayer.plans.gold import prepare_fact_join, to_order_lines
from starlayer.plans.silver import clean_sales
from starlayer.plans.warehouse import Warehouse
from starlayer.quality.checks import SALES_ERROR_FLAGS, flag_sales_errors
from starlayer.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    CLEANED_SCHEMAS,
    DATE,
    FACT_SALES_SCHEMA,
    INT,
    SALES,
    TEXT,
    columns,
)
from starlayer.session import ROCKSDB_STATE_STORE_CONF
from starlayer.sources.tables import Table, partition_by_month
from starlayer.streaming.running import for_each_batch

QUALITY_COUNTS = ["line_count", *SALES_ERROR_FLAGS, "offending_lines"]


def streamed_fact_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``append_facts``."""
    return warehouse.table("gold", "streamed_fact_sales", FACT_SALES_SCHEMA)


def append_facts(
    warehouse: Warehouse, customers: DataFrame, products: DataFrame, lines: DataFrame
) -> DataStreamWriter:
    """Clean incoming lines, look up their keys in two static dimensions, and append them to the fact table."""
    join_dimension_keys = prepare_fact_join(customers, products)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Large batches are scanned several times. Cleaning here means each line is cleaned only in the scan that keeps it.
        streamed_fact_table(warehouse).append(
            join_dimension_keys(clean_sales(batch_df)), batch_id
        )

    return for_each_batch(lines, warehouse, "fact_sales", process_batch)


def distinct_sales(warehouse: Warehouse) -> Table:
    """Return the output table of ``drop_resent_lines``."""
    return warehouse.table("bronze", "distinct_sales", BRONZE_SCHEMAS[SALES])


def drop_resent_lines(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Deduplicate raw sales lines across micro-batches, appending only the first occurrence of each.

    ``dropDuplicates`` would shuffle all duplicates of a line to one task, whereas an aggregation combines them
    map-side. It tracks each line's first and latest batch timestamps, which are equal only for a new line.
    The state is unbounded, so this switches the whole session to the RocksDB state store.
    """
    for conf_key, value in ROCKSDB_STATE_STORE_CONF.items():
        lines.sparkSession.conf.set(conf_key, value)
    grouped_lines = lines.withColumn("batch_time", F.current_timestamp()).groupBy(
        *lines.columns
    )
    flagged_df = grouped_lines.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = distinct_sales(warehouse)
        if table.has_batch(batch_id):
            # Force evaluation: Spark commits a micro-batch's state only when its output is consumed.
            batch_df.count()
        table.append(batch_df, batch_id)

    return for_each_batch(
        flagged_df.filter("is_new"), warehouse, "distinct_sales", process_batch
    ).outputMode("update")


def daily_sales(warehouse: Warehouse) -> Table:
    """Return the output table of ``keep_daily_totals``."""
    schema = columns(
        order_date=DATE,
        product_number=TEXT,
        line_count=BIGINT,
        quantity=BIGINT,
        sales_amount=BIGINT,
    )
    return warehouse.table(
        "gold", "daily_sales", schema, partition_by_month("order_date")
    )


def keep_daily_totals(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Maintain totals per order date and product. Each micro-batch rewrites only the affected month partitions.

    Days are never finalized, so a stateful aggregation would duplicate the whole table in the state store.
    The table itself serves as the state instead.
    """
    group_keys = ["order_date", "product_number"]
    measures_df = to_order_lines(clean_sales(lines)).selectExpr(
        *group_keys, "1 AS line_count", "quantity", "sales_amount"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = daily_sales(warehouse)
        months = table.partitions_of(batch_df)
        table.replace_partitions(
            months,
            _merge_totals(table.read(months), batch_df, group_keys),
            batch_id=batch_id,
        )

    return for_each_batch(measures_df, warehouse, "daily_sales", process_batch)


def _merge_totals(
    existing_df: DataFrame, delta_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    agg_exprs = [
        total(measure).alias(measure)
        for measure in existing_df.columns
        if measure not in group_keys
    ]
    return existing_df.unionByName(delta_df).groupBy(*group_keys).agg(*agg_exprs)


def offending_sales(warehouse: Warehouse) -> Table:
    """Return the table of cleaned lines that failed ``watch_quality``, with their raw due date and error flags."""
    error_fields = columns(
        raw_due_dt=INT, **dict.fromkeys(SALES_ERROR_FLAGS, BooleanType())
    )
    return warehouse.table(
        "checks",
        "offending_sales",
        StructType([*CLEANED_SCHEMAS[SALES], *error_fields]),
    )


def quality_counts_table(warehouse: Warehouse) -> Table:
    """Return the table of running counts per order month maintained by ``watch_quality``."""
    schema = columns(order_month=DATE, **dict.fromkeys(QUALITY_COUNTS, BIGINT))
    return warehouse.table("checks", "sales_quality", schema)


def watch_quality(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Run the three sales quality checks on incoming lines, store the failures, and update counts per order month."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_error = F.greatest(*SALES_ERROR_FLAGS)
        offending_sales(warehouse).append(batch_df.filter(has_error), batch_id)
        flags = [F.lit(True), *map(F.col, SALES_ERROR_FLAGS), has_error]
        indicators = [
            flag.cast("int").alias(name)
            for flag, name in zip(flags, QUALITY_COUNTS, strict=True)
        ]
        delta_df = batch_df.select(
            month_start("sls_order_dt").alias("order_month"), *indicators
        )
        counts_table = quality_counts_table(warehouse)
        counts_table.replace(
            _merge_totals(counts_table.read(), delta_df, ["order_month"]), batch_id
        )

    return for_each_batch(
        flag_sales_errors(lines), warehouse, "sales_quality", process_batch
    )
