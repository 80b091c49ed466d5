"""Fulfilment reports: shipping times and order backlog."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions.dates import month_start
from starlayer.operators.ordering import quantile_columns
from starlayer.operators.relational import filter_without_pushdown
from starlayer.reports.sales import country

SHIPPING_QUANTILES = {"median_days": Fraction(1, 2), "p95_days": Fraction(95, 100)}
BACKLOG_METRICS = ["open_lines", "open_amount", "overdue_lines"]


def compute_shipping_times(facts: DataFrame) -> DataFrame:
    """Compute days from order to shipment and late shipment counts per ``country`` and order month.

    Exact quantiles come from a histogram with one row per distinct duration, regardless of a country's volume.
    """
    shipped = filter_without_pushdown(
        facts, F.expr("shipping_date >= order_date AND due_date IS NOT NULL")
    )
    month = month_start("order_date")
    days_to_ship = F.datediff("shipping_date", "order_date")
    histogram = shipped.groupBy(
        country(), month.alias("order_month"), days_to_ship.alias("days")
    ).agg(
        F.count("*").alias("rows"),
        F.expr("count_if(shipping_date > due_date)").alias("late"),
    )
    group_cols = ["country", "order_month"]
    group_window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("rows").over(group_window.orderBy("days")),
            "all_rows": F.sum("rows").over(group_window),
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("rows").alias("fact_rows"),
        F.sum("late").alias("late_rows"),
        (F.sum(F.col("rows") * F.col("days")) / F.sum("rows")).alias("mean_days"),
        *quantile_columns(
            "days", F.col("so_far"), F.col("all_rows"), SHIPPING_QUANTILES
        ),
    )


def compute_daily_backlog(lines: DataFrame) -> DataFrame:
    """Compute the open (ordered but unshipped) lines, open amount and overdue lines for each day with a backlog.

    Each line emits three change events, regardless of how long it stays open. Only the net change per day is
    shuffled, so the unpartitioned running-total window holds at most one row per date.
    """

    def build_event(
        day: Column, open_lines: int, open_amount: Column, overdue_lines: Column
    ) -> Column:
        deltas = zip(
            BACKLOG_METRICS,
            (F.lit(open_lines), open_amount, overdue_lines),
            strict=True,
        )
        return F.struct(
            day.alias("day"),
            *[value.cast("long").alias(name) for name, value in deltas],
        )

    order_date = F.col("order_date")
    shipping_date = F.col("shipping_date")
    amount = F.coalesce("sales_amount", F.lit(0))
    overdue_from = F.greatest(F.date_add("due_date", 1), order_date)
    overdue_flag = (F.isnotnull("due_date") & (overdue_from < shipping_date)).cast(
        "int"
    )
    events = F.array(
        build_event(order_date, 1, amount, F.lit(0)),
        build_event(overdue_from, 0, F.lit(0), overdue_flag),
        build_event(shipping_date, -1, -amount, -overdue_flag),
    )
    changes = filter_without_pushdown(lines, shipping_date > order_date).select(
        F.inline(events)
    )
    net_changes = changes.groupBy("day").agg(
        *[F.sum(metric).alias(metric) for metric in BACKLOG_METRICS]
    )

    date_window = Window.orderBy("day")
    running_totals = net_changes.select(
        "day",
        F.date_sub(F.lead("day").over(date_window), 1).alias("last_day"),
        *[F.sum(metric).over(date_window).alias(metric) for metric in BACKLOG_METRICS],
    )
    days = F.explode(F.sequence(F.unix_date("day"), F.unix_date("last_day")))
    daily_backlog = running_totals.filter("open_lines > 0").withColumn("day", days)
    return daily_backlog.select(
        F.date_from_unix_date("day").alias("backlog_date"), *BACKLOG_METRICS
    )
