"""Suggest a product's category from its name."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions.text import normalize_code

# Words are hashed to this many features, so the model's size does not grow with the vocabulary.
NUM_WORD_FEATURES = 2**16


def suggest_categories(products: DataFrame, trained_before: date) -> DataFrame:
    """Train on categorised products that started before ``trained_before``, and predict a category for the rest.

    The model is naive Bayes over the words in the product name, ignoring sizes and other numbers. Newer products
    keep their ``known_category`` alongside the prediction, so its accuracy can be evaluated.
    """
    tokenized = products.filter(F.isnotnull("product_name")).withColumns(
        {
            "known_category": normalize_code("category"),
            "words": F.regexp_extract_all(F.upper("product_name"), F.lit(r"\p{L}+"), 0),
        }
    )
    is_training_row = F.isnotnull("known_category") & (
        F.col("product_start_date") < trained_before
    ).eqNullSafe(True)
    train_df = tokenized.filter(is_training_row)
    inference_df = tokenized.filter(~is_training_row)
    if train_df.isEmpty():
        predictions = inference_df.selectExpr(
            "*", "string(NULL) AS suggested_category", "double(NULL) AS confidence"
        )
    else:
        predictions = _classify(train_df, inference_df)
    return predictions.select(
        "product_key",
        "product_name",
        "known_category",
        "suggested_category",
        "confidence",
    )


def _classify(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    stages = [
        StringIndexer(
            inputCol="known_category", outputCol="label", handleInvalid="skip"
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_WORD_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.001),
    ]
    label_indexer, hashing_tf, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="suggested_category",
        labels=label_indexer.labels,
    )
    predictions = label_converter.transform(
        classifier.transform(hashing_tf.transform(inference_df))
    )
    return predictions.withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )
