"""Turn raw documents into training token ids: filter by quality, deduplicate, decontaminate and tokenise.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents``, ``labels`` and
``benchmark``, and processes the full output of the previous stage. All but the last return their input columns,
including any extra ones. Empty input yields empty output. Null texts are treated as empty, and rows with a null id are
never treated as duplicates. Rows that share an id are not duplicates of each other: each is kept or dropped based on
its own text, except that near-duplicate removal keeps or drops them together.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.decontamination import drop_contaminated
from starlayer.llm.near_dedup import drop_near_duplicates
from starlayer.llm.quality_classifier import drop_low_quality
from starlayer.llm.queries import train_quality_model, read_table
from starlayer.llm.sentence_pieces import encode_pieces
from starlayer.llm.staging import LOW_DISK_CONF
from starlayer.llm.substring_dedup import remove_repeated_passages
from starlayer.llm.vocabularies import PIECE_MODEL_FILE, get_tokenizer_path
from starlayer.session import session_settings
from starlayer.sources.scratch import IterationMaterializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and recompute ``n_chars``."""
    deduplicated = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``ids`` and their count, ``n_tokens``; both are null for null text."""
    encoded = encode_pieces(docs, get_tokenizer_path(PIECE_MODEL_FILE))
    return encoded.withColumn("n_tokens", F.array_size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with session_settings(spark, LOW_DISK_CONF):
            docs = materializer.store(result)
    return docs
