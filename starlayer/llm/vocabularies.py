"""Locate and load public tokenizer files. They are read on the driver, so executors do not need a copy."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

# Protobuf field numbers and model type enum values in a SentencePiece model file.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _LEADING_SPACE, _SQUEEZE_SPACES = 2, 3, 4
_USER_SYMBOLS_FIELD = 31
_MODEL_TYPES = {1: "unigram", 2: "bpe"}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with space markers replaced by plain spaces.

    ``pieces`` maps each normal piece to its id and score, ``byte_ids`` holds the ids of the 256 fallback bytes, and
    ``surfaces`` holds the decoded bytes of every id. If ``leading_space`` is set, a space is prepended to each text.
    """

    kind: str
    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]
    leading_space: bool


def load_piece_model(path: str) -> PieceModel:
    """Load a lossless unigram or BPE model: one with byte fallback, no normalisation and no user-defined symbols."""
    model_bytes = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_bytes)
    fields = list(_parse_protobuf_fields(model_bytes))
    trainer, normalizer = (
        dict(
            _parse_protobuf_fields(
                b"".join(
                    value for field_number, value in fields if field_number == section
                )
            )
        )
        for section in (_TRAINER, _NORMALIZER)
    )
    model_type = _MODEL_TYPES.get(trainer.get(_MODEL_TYPE, 1))
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    alters_text = (
        normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_SPACES, 1)
        or trainer.get(_SPACE_AS_SUFFIX)
    )
    if (
        not model_type
        or alters_text
        or _USER_SYMBOLS_FIELD in trainer
        or not all(map(processor.is_byte, byte_ids))
    ):
        raise ValueError(f"{path} is not a lossless unigram or BPE model")

    pieces, surfaces = {}, []
    for token_id in range(len(processor)):
        if processor.is_byte(token_id):
            surfaces.append(bytes([byte_ids.index(token_id)]))
        elif processor.is_control(token_id) or processor.is_unknown(token_id):
            surfaces.append(processor.decode([token_id]).encode())
        else:
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            surfaces.append(piece.encode())
            if not processor.is_unused(token_id):
                pieces[piece] = token_id, processor.get_score(token_id)
    return PieceModel(
        model_type, pieces, byte_ids, surfaces, bool(normalizer.get(_LEADING_SPACE, 1))
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialised protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
