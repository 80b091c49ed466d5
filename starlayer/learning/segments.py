"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.reports.customers import RFM_MEASURES
from starlayer.session import run_concurrently
from starlayer.sources.scratch import materialize, staged


def segment_customers(
    rfm_df: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add a ``segment`` number to each row of the ``compute_rfm_measures`` output.

    The measures are long-tailed, so they are log-transformed and standardised. K-means is fitted on the distinct
    points, weighted by buyer count. It can converge to a poor local optimum, so the lowest-cost model is selected
    from ``num_runs`` runs with different seeds. Each buyer is then assigned to the nearest centroid.
    """
    buyers = materialize(rfm_df)
    features = _standardise_log_features(buyers)
    if not features:
        return buyers.withColumn("segment", F.lit(0))

    points = buyers.withColumns(features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    kmeans = partial(
        KMeans,
        k=num_segments,
        maxIter=40,
        tol=1e-6,
        weightCol="buyers",
        predictionCol="segment",
    )
    with staged(
        points.groupBy(*features).agg(F.count("*").alias("buyers"))
    ) as distinct_points:
        runs = [
            partial(kmeans(seed=seed).fit, assembler.transform(distinct_points))
            for seed in range(num_runs)
        ]
        best_model = min(
            run_concurrently(buyers.sparkSession, runs),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(assembler.transform(points)).select(
        *buyers.columns, "segment"
    )


def _standardise_log_features(buyers: DataFrame) -> dict[str, Column]:
    """Return a z-score expression for each log-transformed measure with non-zero variance."""
    log_features = {
        f"_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in RFM_MEASURES
    }
    moments = buyers.agg(
        *[
            F.struct(F.avg(expr), F.stddev_pop(expr)).alias(name)
            for name, expr in log_features.items()
        ]
    ).first()
    return {
        name: (log_features[name] - mean) / stddev
        for name, (mean, stddev) in moments.asDict().items()
        if stddev
    }
