"""Predict each customer's probability of a repeat purchase."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.plans.gold import filter_dated_purchases
from starlayer.sources.scratch import materialize

# Model features, as SQL expressions over the fields returned by ``_aggregate_order_history``.
FEATURES = {
    "log_recency": "log1p(recency_days)",
    "log_tenure": "log1p(tenure_days)",
    "log_visits": "log1p(visits)",
    "log_visits_last_year": "log1p(visits_last_year)",
    "log_visits_last_half_year": "log1p(visits_last_half_year)",
    "log_missed_visits": "log1p(visits * recency_days / tenure_days)",
}


def score_repeat_buyers(
    order_lines: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict each existing customer's ``probability`` of ordering within ``horizon_months`` from ``cutoff``.

    A logistic regression is trained on a snapshot taken ``horizon_months`` earlier, so all training labels are known
    by the cutoff. Later orders only populate ``bought_again``, the ground truth for evaluating the scores.
    """
    visits = (
        filter_dated_purchases(order_lines)
        .select("customer_id", "order_date")
        .distinct()
    )
    training_history = _aggregate_order_history(
        F.add_months(F.lit(cutoff), -horizon_months), horizon_months
    )
    scoring_history = _aggregate_order_history(F.lit(cutoff), horizon_months)
    histories = materialize(
        visits.groupBy("customer_id").agg(
            training_history.alias("then"), scoring_history.alias("now")
        )
    )

    def build_features(snapshot: str) -> DataFrame:
        buyers = histories.select("customer_id", f"{snapshot}.*").filter("visits > 0")
        features_df = buyers.withColumns(
            {name: F.expr(sql) for name, sql in FEATURES.items()}
        )
        return VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(features_df)

    training_df = build_features("then").withColumn(
        "label", F.col("bought_again").cast("double")
    )
    buyer_count, repeat_count = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < repeat_count < buyer_count:
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
            training_df
        )
        scored_df = model.transform(build_features("now")).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        scored_df = build_features("now").withColumn(
            "probability", F.lit((repeat_count + 1) / (buyer_count + 2))
        )
    return scored_df.select(
        "customer_id", "recency_days", "bought_again", "probability"
    )


def _aggregate_order_history(cutoff: Column, horizon_months: int) -> Column:
    """Aggregate a customer's order dates into a struct of features as of ``cutoff`` and the repeat-purchase label."""
    order_date = F.col("order_date")
    days_ago = F.when(order_date < cutoff, F.datediff(cutoff, order_date))
    return F.struct(
        F.min(days_ago).alias("recency_days"),
        F.max(days_ago).alias("tenure_days"),
        F.count(days_ago).alias("visits"),
        F.count_if(days_ago <= 365).alias("visits_last_year"),
        F.count_if(days_ago <= 182).alias("visits_last_half_year"),
        F.bool_or(
            (order_date >= cutoff) & (order_date < F.add_months(cutoff, horizon_months))
        ).alias("bought_again"),
    )
