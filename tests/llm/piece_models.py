"""A hand-built SentencePiece model for testing tie-breaking between equal-score segmentations."""

from __future__ import annotations

import struct
from pathlib import Path
from random import Random

import sentencepiece

_UNKNOWN_TYPE = b"\x18\x02"
_KEEP_REPEATED_SPACES = b"\x20\x00"


def _encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The payload must be under 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(
    path: Path, scores: dict[str, float]
) -> sentencepiece.SentencePieceProcessor:
    """Write and load a unigram model with the given piece scores and no normalisation."""
    pieces = [_encode_protobuf_field(1, b"<unk>") + _UNKNOWN_TYPE]
    pieces += [
        _encode_protobuf_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    path.write_bytes(
        b"".join(_encode_protobuf_field(1, piece) for piece in pieces)
        + _encode_protobuf_field(3, _KEEP_REPEATED_SPACES)
    )
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


def generate_tie_break_texts() -> list[str]:
    """Generate random texts from a small alphabet that includes out-of-vocabulary characters."""
    rng = Random(0)
    return [
        "".join(rng.choices("aaabbb  cx", k=rng.randint(1, 30))) for _ in range(500)
    ]
