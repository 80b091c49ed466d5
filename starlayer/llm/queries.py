"""Corpus jobs exposed as named queries over a directory of ``documents``, ``labels`` and ``benchmark`` Parquet tables."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.additive_model import AdditiveModel
from starlayer.llm.arrays import flatten_list_array
from starlayer.llm.byte_bpe import ByteBpeEncoder
from starlayer.llm.decontamination import find_contamination
from starlayer.llm.language_id import detect_language, fit_language_model
from starlayer.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from starlayer.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    quality_score,
)
from starlayer.llm.quality_rules import classify_quality
from starlayer.llm.sentence_pieces import decode_pieces, encode_pieces
from starlayer.llm.substring_dedup import remove_duplicate_spans
from starlayer.llm.tasks import make_arrow_udf
from starlayer.llm.token_store import read_token_store, write_token_store
from starlayer.llm.vocabularies import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    get_tokenizer_path,
)
from starlayer.sources.scratch import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    """Train a quality model on the corpus labels, holding out one fifth for evaluation."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(spark, train_quality_model(spark, docs, data_dir))
    scored = docs.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL_FILE)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.xxhash64("text").alias("original")
    )
    round_trip = F.xxhash64(decode_pieces(spark, model_path)) == F.col("original")
    n_tokens = F.array_size("ids").cast("long").alias("n_tokens")
    return encode_pieces(docs, model_path).select(
        "doc_id", "ids", n_tokens, round_trip.alias("round_trip")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted vote of the quality rules."""
    classified, _ = classify_quality(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select("doc_id", *count_columns, "base_failed", "kept", "p_good")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's start offset, token count and checksum."""
    store_path = create_scratch_folder(spark, "tokens").path
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        ByteBpeEncoder(get_tokenizer_path(BYTE_BPE_FILE)),
        end_id=0,
    )
    checksum = make_arrow_udf(spark, _crc32_of_ids, "long")("ids").alias("ids_crc32")
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return read_token_store(spark, store_path).select(
        "doc_id", "start", n_tokens, checksum
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(
        docs.filter(_assign_fold(3) != 1), get_tokenizer_path(PIECE_MODEL_FILE)
    )
    detected = docs.select(
        "doc_id",
        (_assign_fold(3) == 1).alias("held_out"),
        detect_language(spark, model).alias("found"),
    )
    return detected.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return the removed word counts and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return remove_duplicate_spans(docs).select(
        "row.doc_id", "n_words", "n_removed", digest
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on 4-word shingles, and whether the document is kept."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle=4)
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _crc32_of_ids(lists: pa.ListArray) -> list[int]:
    ids, offsets = flatten_list_array(lists)
    return [
        zlib.crc32(token_ids)
        for token_ids in np.split(ids.to_numpy().astype("<u4"), offsets[1:-1])
    ]
