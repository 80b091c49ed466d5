"""Test the DataFrame-based lattice tokenizer against the SentencePiece library."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starlayer.llm.piece_lattice import segment_words
from starlayer.llm.sentence_pieces import decode_pieces, encode_pieces
from starlayer.llm.vocabularies import (
    PIECE_MODEL_FILE,
    load_piece_model,
    get_tokenizer_path,
)
from starlayer.session import session_settings, create_small_dataframe
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    NO_BROADCAST_CONF,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import column, final_plan

# Protobuf fragments that, when appended to a model file, override the model type and one normaliser option.
UNIGRAM_MODEL_SPEC = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_SPEC = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def variant(path: str, output_dir: Path, override: bytes) -> str:
    (output_dir / "variant.model").write_bytes(Path(path).read_bytes() + override)
    return str(output_dir / "variant.model")


@pytest.mark.parametrize("common_words", [0, 500, 1 << 20])
def test_token_ids_match_sentencepiece_and_round_trip(
    spark, path, library, common_words
):
    rng = random.Random(common_words)
    pieces = list(load_piece_model(path).pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(pieces, k=30)) for _ in range(300)),
    ]
    texts += [
        f"a{fragment * count}b"
        for fragment in (" ", "-", "=", "ab", ".", "*", "o")
        for count in range(1, 50)
    ]
    texts += ["".join(rng.choices("aeinst -", k=80)) for _ in range(200)]
    rows = [*enumerate(texts), (None, "No id here."), (3, "word"), (3, "Another text.")]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "ids", F.lit("replaced")
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        encoded_rows = (
            encode_pieces(docs_df, path, common_words)
            .withColumn("decoded", decode_pieces(spark, path))
            .collect()
        )
    actual = Counter(
        (*row[:-2], None if row.ids is None else tuple(row.ids), row.decoded)
        for row in encoded_rows
    )
    expected = [
        (
            doc_id,
            *CONFLICTING_COLUMNS,
            None if text is None else tuple(library.encode(text)),
            text,
        )
        for doc_id, text in rows
    ]
    assert actual == Counter(expected)


def test_unigram_model_selects_highest_scoring_segmentation(spark, path, tmp_path):
    unigram_path = variant(path, tmp_path, UNIGRAM_MODEL_SPEC)
    reference_tokenizer = SentencePieceProcessor(model_file=unigram_path)
    words = random_words(random.Random(0), 600, "aeinrstlo")
    texts = [first + second for first, second in zip(words[::2], words[1::2])]
    for doc_id, ids in encode_pieces(
        documents(spark, enumerate(texts)), unigram_path
    ).collect():
        assert reference_tokenizer.decode(ids) == texts[doc_id]
        assert sum(map(reference_tokenizer.get_score, ids)) == sum(
            map(
                reference_tokenizer.get_score, reference_tokenizer.encode(texts[doc_id])
            )
        )


def test_lattice_plan_has_one_shuffle_and_no_python_udf(spark, path):
    words_df = create_small_dataframe(
        spark, [(" hello",), ("worlds",)], "word string"
    ).repartition(2, "word")
    plan = final_plan(segment_words(words_df, load_piece_model(path)))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "BroadcastHashJoin" in plan
        and "Python" not in plan
    )


def test_decode_handles_special_and_invalid_ids(spark, path, library):
    hello_ids = library.encode("Hello there")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    valid_inputs = [
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [utf8_lead_byte_id],
        [1, 2],
        [],
        library.encode("a▁b"),
    ]
    invalid_inputs = [[-5, None, *hello_ids, 10**6], None]
    ids_df = create_small_dataframe(
        spark, [(ids,) for ids in valid_inputs + invalid_inputs], "ids array<int>"
    ).coalesce(1)
    decoded = column(ids_df.select(decode_pieces(spark, path).alias("text")), "text")
    assert decoded == [
        *(library.decode(ids) or "" for ids in valid_inputs),
        "Hello there",
        None,
    ]


def test_rejects_model_with_lossy_normalisation(path, tmp_path):
    with pytest.raises(ValueError, match="lossless"):
        load_piece_model(variant(path, tmp_path, REMOVE_EXTRA_WHITESPACE_SPEC))
