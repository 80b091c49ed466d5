"""Forecast monthly demand per category using classical decomposition into trend and seasonality.

The fact table is first aggregated to one row per category and month, so the month count bounds every window partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.dates import month_number
from starlayer.functions.text import normalize_code
from starlayer.operators.relational import filter_without_pushdown

# Half-life of the exponential decay that weights past months in the trend fit.
HALF_LIFE_MONTHS = 9
# Shrinks each seasonal index toward 1, equivalent to this many extra years with no seasonality.
SEASON_PRIOR_YEARS = 0.25
# Ridge penalty, in squared months, added to the variance of time to flatten the trend of a short history.
SLOPE_DAMPING = 10


def aggregate_monthly_demand(facts: DataFrame, cutoff: date) -> DataFrame:
    """Sum units sold per ``category`` and month. ``step`` is the offset in months from the cutoff month (step 0)."""
    valid_sales = filter_without_pushdown(
        facts.filter("category IS NOT NULL AND quantity > 0"), F.isnotnull("order_date")
    )
    step = month_number("order_date") - month_number(F.lit(cutoff))
    grouped = valid_sales.groupBy(
        normalize_code("category").alias("category"), step.alias("step")
    )
    return grouped.agg(F.sum("quantity").alias("quantity"))


def forecast_demand(
    demand: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Fit on months before the cutoff, and return forecast and actual demand for ``horizon_months`` from the cutoff."""
    series = _with_seasonal_index(_fill_missing_months(demand, horizon_months))
    weight = F.when(F.col("step") < 0, F.pow(0.5, -F.col("step") / HALF_LIFE_MONTHS))
    category_window = Window.partitionBy("category")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(category_window) / F.sum(weight).over(
            category_window
        )

    time = F.col("step").cast("double")
    level = F.col("history") / F.col("season")
    slope = (
        weighted_mean(time * level) - weighted_mean(time) * weighted_mean(level)
    ) / (weighted_mean(time * time) - weighted_mean(time) ** 2 + SLOPE_DAMPING)
    fitted = series.withColumn(
        "trend", weighted_mean(level) + slope * (time - weighted_mean(time))
    )
    return fitted.filter("step >= 0").select(
        "category",
        F.add_months(F.lit(cutoff.replace(day=1)), "step").alias("forecast_month"),
        F.col("quantity").alias("actual_quantity"),
        F.greatest(F.col("trend") * F.col("season"), F.lit(0.0)).alias(
            "forecast_quantity"
        ),
    )


def _fill_missing_months(demand: DataFrame, horizon_months: int) -> DataFrame:
    """Zero-fill months from a category's first sale through the horizon. ``history`` is null from the cutoff on."""
    ordered_window = Window.partitionBy("category").orderBy("step")
    spans = demand.filter(F.col("step") < horizon_months).withColumns(
        {
            "next_step": F.lead("step", default=horizon_months).over(ordered_window),
            "first_step": F.min("step").over(ordered_window),
        }
    )
    filled = spans.filter("first_step < 0").withColumn(
        "month", F.expr("explode(sequence(step, next_step - 1))")
    )
    series = filled.selectExpr(
        "category", "month AS step", "if(month = step, quantity, 0) AS quantity"
    )
    return series.withColumn("history", F.when(F.col("step") < 0, F.col("quantity")))


def _with_seasonal_index(series: DataFrame) -> DataFrame:
    """Add the seasonal index ``season``: each calendar month's demand relative to a centred 12-month moving average."""
    centred_window = Window.partitionBy("category").orderBy("step").rowsBetween(-6, 5)
    moving_average = F.when(
        F.count("history").over(centred_window) == 12,
        F.avg("history").over(centred_window),
    )
    ratios = series.withColumn("ratio", F.try_divide("history", moving_average))
    month_window = Window.partitionBy("category", F.pmod("step", F.lit(12)))
    ratio_sum = F.coalesce(F.sum("ratio").over(month_window), F.lit(0.0))
    return ratios.withColumn(
        "season",
        (ratio_sum + SEASON_PRIOR_YEARS)
        / (F.count("ratio").over(month_window) + SEASON_PRIOR_YEARS),
    )
