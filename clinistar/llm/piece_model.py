"""Reader for SentencePiece model files.

A model file is one protocol-buffer message. Only the fields that encoding and
decoding need are read: the pieces with score and kind, the model type and the
normaliser settings.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

# Kinds of pieces and model types as the file format numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
SPACE = "▁"


@dataclass
class PieceModel:
    """The parts of a model file that encoding and decoding need."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    space_after: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    trim_blanks: bool = True
    escape_blanks: bool = True

    @property
    def unknown_id(self) -> int:
        return next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        if byte < 128:
            return value, at
        shift += 7


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of every field of a message."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        wire = tag & 7
        if wire == 0:
            value, at = _varint(data, at)
        else:
            size = {1: 8, 5: 4}.get(wire)
            if size is None:
                size, at = _varint(data, at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def parse_model(data: bytes) -> PieceModel:
    """Read the content of a model file."""
    from struct import unpack

    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.model_type = trainer.get(3, UNIGRAM)
            model.space_after = bool(trainer.get(24, 0))
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix = bool(rules.get(3, 1))
            model.trim_blanks = bool(rules.get(4, 1))
            model.escape_blanks = bool(rules.get(5, 1))
    return model


def load_model(path: str) -> PieceModel:
    """Read a model file on the driver."""
    with open(path, "rb") as file:
        return parse_model(file.read())
