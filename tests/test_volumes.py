"""Tests for row count reconciliation and daily volume anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from starlayer.quality.queries import fact_inflation_causes, layer_reconciliation
from starlayer.quality.volumes import detect_daily_volume_anomalies
from starlayer.session import create_small_dataframe


def test_inflation_causes_sum_to_gold_silver_difference(spark, awkward_extracts):
    cause_totals_df = fact_inflation_causes(spark, awkward_extracts).agg(
        F.sum("surplus_rows"), F.sum("surplus_amount")
    )
    reconciliation_df = layer_reconciliation(spark, awkward_extracts)
    gold_surplus = reconciliation_df.selectExpr(
        "sum(gold_rows - silver_lines)", "sum(gold_amount - silver_amount)"
    ).first()
    assert gold_surplus[0] > 0
    assert cause_totals_df.first() == gold_surplus


def test_flags_missing_high_and_low_volumes_but_not_weekly_seasonality(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(91)]
    daily_counts = {day: 30 if day.isoweekday() == 7 else 100 for day in days}
    daily_counts |= {
        date(2024, 3, 5): 0,
        date(2024, 3, 6): 200,
        date(2024, 3, 12): 40,
        date(2024, 3, 17): 15,
    }
    sales_df = create_small_dataframe(
        spark,
        [(day,) for day, count in daily_counts.items() for _ in range(count)],
        "order_date date",
    )

    verdicts = dict(
        detect_daily_volume_anomalies(sales_df, today=days[-1])
        .select("order_date", "verdict")
        .collect()
    )
    baseline_verdicts = {
        day: "unknown" if day < days[35] else "usual" for day in days[:-1]
    }
    assert verdicts == baseline_verdicts | {
        date(2024, 3, 5): "missing",
        date(2024, 3, 6): "high",
        date(2024, 3, 12): "low",
    }


def test_flags_every_day_of_long_outage_as_missing(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(300)]
    outage_days = days[70:160] + days[-80:]
    sales_df = create_small_dataframe(
        spark,
        [(day,) for day in days if day not in outage_days for _ in range(25)],
        "order_date date",
    )
    verdicts = dict(
        detect_daily_volume_anomalies(sales_df, today=days[-1] + timedelta(1))
        .select("order_date", "verdict")
        .collect()
    )
    assert [verdicts[day] for day in days[35:]] == [
        "missing" if day in outage_days else "usual" for day in days[35:]
    ]
