"""Train a text quality classifier on labelled documents and score a corpus in one pass without a shuffle."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from starlayer.llm.arrays import pack_rows, unpack_binary
from starlayer.llm.tasks import make_arrow_udf, map_slices
from starlayer.llm.text_features import FEATURES, extract_text_features
from starlayer.operators.joins import semi_join

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit an additive model on ``FEATURES`` using ``labels``, which map each ``doc_id`` to a ``quality`` of 0 or 1.

    At most ``sample_rows`` labelled documents are sampled by id hash, so the model does not depend on row order.
    Only their features are collected to the driver, not their text. Null labels and labels with no matching document
    are ignored, and duplicate rows count once. If there are no valid labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    sampled_labels = (
        semi_join(valid_labels, docs.select("doc_id"))
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(sample_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_df = map_slices(
        labelled_docs.select(F.xxhash64("doc_id").alias("draw"), "quality", "text"),
        lambda id_hashes, qualities, texts: (
            id_hashes,
            qualities,
            pack_rows(extract_text_features(texts)),
        ),
        "draw long, quality int, features binary",
    )
    sample = (
        features_df.distinct()
        .orderBy(*features_df.columns)
        .limit(sample_rows)
        .toArrow()
    )
    features, _ = unpack_binary(sample["features"].combine_chunks(), np.float64)
    return fit_additive_model(
        features.reshape(-1, len(FEATURES)), sample["quality"].to_numpy(), boosting
    )


def quality_score(
    spark: SparkSession, model: AdditiveModel, text: Column | str = "text"
) -> Column:
    """Return the probability that the full text is high quality. Null text is scored as an empty string."""
    return make_arrow_udf(
        spark, lambda texts: model.probabilities(extract_text_features(texts)), "double"
    )(text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores at least ``threshold``, unchanged. Each row is scored independently."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)
