"""Customer reports: purchase activity, cohort retention and RFM scoring."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.dates import age_in_years, month_number, month_start
from starlayer.functions.measures import total
from starlayer.operators.grouping import aggregate_with_distinct_counts
from starlayer.operators.ordering import exact_quantiles
from starlayer.plans.gold import StarSchema, filter_dated_purchases
from starlayer.sources.scratch import materialize

RFM_MEASURES = ["recency_days", "frequency", "monetary"]
SCORE_LEVELS = 5


def summarize_customer_activity(star: StarSchema, today: date) -> DataFrame:
    """Return age, order counts, spending and first and last order dates for each customer dimension row."""
    distinct_counts = {"order_count": "order_number", "product_count": "product_key"}
    sum_aggs = {name: (F.sum, F.col(name)) for name in ("quantity", "sales_amount")}
    date_aggs = {
        "first_order_date": (F.min, F.col("order_date")),
        "last_order_date": (F.max, F.col("order_date")),
    }
    activity = aggregate_with_distinct_counts(
        star.fact_sales, "customer_key", distinct_counts, sum_aggs | date_aggs
    )
    age = age_in_years("birthdate", today).alias("age")
    customers = star.dim_customers.select("customer_key", "customer_id", age)
    report = customers.join(activity, "customer_key", "left").fillna(
        0, [*distinct_counts, *sum_aggs]
    )
    return report.withColumn(
        "average_order_value", F.try_divide("sales_amount", "order_count")
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for each first-purchase-month cohort."""
    grouped = filter_dated_purchases(lines).groupBy(
        "customer_id", month_start("order_date").alias("month")
    )
    monthly_activity = grouped.agg(F.sum("sales_amount").alias("amount"))
    # There is now one row per customer and month, so both windows are bounded by the number of months.
    with_cohort = monthly_activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = with_cohort.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), total("amount").alias("sales_amount")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "sales_amount",
    )


def compute_rfm_measures(lines: DataFrame, today: date) -> DataFrame:
    """Compute each buyer's days since last order, order count and total spend as of ``today``."""
    purchases = filter_dated_purchases(lines, before=today + timedelta(days=1))
    return purchases.groupBy("customer_id").agg(
        F.datediff(F.lit(today), F.max("order_date")).alias("recency_days"),
        F.count_distinct("order_number").alias("frequency"),
        total("sales_amount").alias("monetary"),
    )


def score_rfm(measures: DataFrame) -> DataFrame:
    """Score each measure from ``compute_rfm_measures`` from 1 to 5 by the share of buyers who rank strictly lower.

    A buyer outranks a given share of buyers if and only if their value exceeds that quantile. Twelve exact
    quintile cutoffs therefore determine all scores, which avoids a global sort of the buyers.
    """
    ranking_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    probabilities = {
        f"cut_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    buyers = materialize(measures)
    unpivoted = buyers.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "score", "merit"
    )
    quantiles = exact_quantiles(unpivoted, ["score"], "merit", probabilities).collect()
    cutoffs = {
        row["score"]: [row[cutoff_col] for cutoff_col in probabilities]
        for row in quantiles
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (ranking_exprs[name] > cutoff).cast("int")
                for cutoff in cutoffs.get(name, [])
            ),
            F.lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in ranking_exprs})
