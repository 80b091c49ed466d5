"""Sales volume checks: reconciliation across layers and daily anomaly detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.dates import month_start
from starlayer.functions.measures import total
from starlayer.functions.text import normalize_key
from starlayer.operators.joins import join_lookup
from starlayer.operators.relational import (
    find_duplicate_keys,
    union_with_label,
    filter_without_pushdown,
)
from starlayer.plans.silver import is_amount_repaired, clean_sales, with_raw_row

# Poisson noise gives a count a standard deviation of about its square root. Days within this many standard
# deviations of the baseline are not flagged as low or high.
NOISE_THRESHOLD_STDDEVS = 5


def reconcile_layers(
    raw_sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile sales row counts and amounts across bronze, silver and gold per order month, in a single scan.

    Silver differs from bronze by the repaired amounts, and gold from silver by join fan-out. Only duplicate
    business keys cause fan-out, so lines are joined to just those keys and weighted by their duplicate counts.
    """
    lines = clean_sales(with_raw_row(raw_sales)).select(
        month_start("sls_order_dt").alias("order_month"),
        normalize_key("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("raw.sls_sales").alias("raw_amount"),
        "sls_sales",
        is_amount_repaired().alias("repaired"),
    )
    fanout = F.lit(1)
    for key, dimension in {
        "product_number": products,
        "customer_id": customers,
    }.items():
        lines = join_lookup(
            lines,
            find_duplicate_keys(dimension, [key]).toDF(key, f"{key}_copies"),
            [key],
        )
        fanout *= F.coalesce(f"{key}_copies", F.lit(1))
    return lines.groupBy("order_month").agg(
        F.count("*").alias("bronze_lines"),
        F.count("*").alias("silver_lines"),
        F.sum(fanout).alias("gold_rows"),
        F.count_if("repaired").alias("repaired_lines"),
        total("raw_amount").alias("bronze_amount"),
        total("sls_sales").alias("silver_amount"),
        total(fanout * F.col("sls_sales")).alias("gold_amount"),
    )


def find_fanout_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return duplicate business keys that have sales, with the rows and amount each adds to the fact table.

    When both of a line's keys are duplicated, the compounded fan-out is attributed to the customer key. The
    surpluses therefore sum to the full difference between gold and silver in ``reconcile_layers``.
    """
    dimensions = {"product_number": products, "customer_id": customers}
    duplicate_keys = {
        key: find_duplicate_keys(dimension, [key])
        for key, dimension in dimensions.items()
    }

    def compute_surplus(df: DataFrame, key: str, prior_fanout: Column) -> DataFrame:
        extra_rows = prior_fanout * (F.col("duplicate_count") - 1)
        grouped = join_lookup(df, duplicate_keys[key], [key], "inner").groupBy(
            F.col(key).cast("string").alias("key_value"),
            F.col("duplicate_count").alias("dimension_rows"),
        )
        return grouped.agg(
            F.count("*").alias("sales_lines"),
            F.sum(extra_rows).alias("surplus_rows"),
            total(extra_rows * F.col("sales_amount")).alias("surplus_amount"),
        )

    product_fanout = duplicate_keys["product_number"].withColumnRenamed(
        "duplicate_count", "copies"
    )
    lines_with_fanout = join_lookup(lines, product_fanout, ["product_number"])
    surplus_by_key = {
        "product_number": compute_surplus(lines, "product_number", F.lit(1)),
        "customer_id": compute_surplus(
            lines_with_fanout, "customer_id", F.coalesce("copies", F.lit(1))
        ),
    }
    return union_with_label("key_column", surplus_by_key)


def detect_daily_volume_anomalies(
    lines: DataFrame,
    today: date,
    weeks: int = 8,
    factor: float = 1.75,
    min_lines: int = 20,
) -> DataFrame:
    """Compare each past day's line count with a rolling baseline and assign a ``verdict``.

    The baseline is the median of the previous ``weeks`` non-empty days that fall on the same weekday, so missing
    days never lower it. A lost or double-loaded batch passes all row-level checks but is flagged here as
    ``missing``, ``low`` or ``high``, as is a sudden seasonal shift. The verdict is ``unknown`` when the baseline
    is below ``min_lines``.
    """
    daily_counts = (
        filter_without_pushdown(lines, F.col("order_date") < today)
        .groupBy("order_date")
        .count()
    )
    # The window size is bounded by the number of dates, regardless of the number of lines.
    weekday_window = Window.partitionBy(F.weekday("order_date")).orderBy("order_date")
    recent_counts = F.sort_array(
        F.collect_list("count").over(weekday_window.rowsBetween(1 - weeks, 0)),
        asc=False,
    )
    baselines = daily_counts.withColumn(
        "usual_after", F.coalesce(F.get(recent_counts, weeks // 2), F.lit(0))
    ).withColumns(
        {
            "usual_before": F.lag("usual_after", default=0).over(weekday_window),
            "gap_end": F.coalesce(
                F.lead("order_date").over(weekday_window), F.lit(today)
            ),
        }
    )
    # Fill gaps by carrying each day's baseline forward to subsequent empty days on the same weekday.
    gap_filled = baselines.withColumn(
        "lag", F.expr("explode(sequence(0, datediff(gap_end, order_date) - 1, 7))")
    )
    daily_volumes = gap_filled.selectExpr(
        "date_add(order_date, lag) AS order_date",
        "if(lag = 0, `count`, 0) AS line_count",
        "if(lag = 0, usual_before, usual_after) AS usual_lines",
    )
    actual = F.col("line_count")
    baseline = F.col("usual_lines")
    verdict = (
        F.when(baseline < min_lines, "unknown")
        .when(actual == 0, "missing")
        .when(
            F.abs(actual - baseline) <= NOISE_THRESHOLD_STDDEVS * F.sqrt(baseline),
            "usual",
        )
        .when(actual * factor < baseline, "low")
        .when(actual > baseline * factor, "high")
        .otherwise("usual")
    )
    return daily_volumes.filter(actual + baseline > 0).withColumn("verdict", verdict)
