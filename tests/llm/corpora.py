"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "  Two  WORDS ",
    "one\ntwo\r\nthree",
    "1234 ... !!! 5678",
    "no break spaces 　 and\u0085more\x1c\x1f",
    "ÄÖÜ äöü İi ß Ελληνικά 漢字かな交じり文 🙂🙃 é \U0002a6d6",
    "nul\0inside \0 \0\0",
    "it's they'll 'tis ''s <|endoftext|> <s> </s> a<|endoftext|>b",
    "la " * 3000,
    "x" * 5000,
    "=" * 700 + " " * 300 + "end",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row text_hash start spans cut n_words n_removed size bucket word glossary a.b".split()

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate ``count`` random words of two to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate prose-like text of ``count`` words, split into sentences and lines, with stop words mixed in."""
    stop_words = ["the", "of", "and", "to"]
    words = [
        rng.choice(stop_words) if rng.random() < 0.3 else word
        for word in random_words(rng, count)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text of ``count`` words using one of three noise patterns."""
    words = random_words(rng, count)
    return rng.choice(
        [" | ".join(words), "$$$ ".join(words), "!! ".join(words).upper()]
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame coalesced to three partitions."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )
