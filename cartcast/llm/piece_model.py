"""Load the vocabulary from a SentencePiece BPE model file."""

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
MODEL_PIECE, MODEL_TRAINER, MODEL_NORMALIZER, MODEL_DENORMALIZER = 1, 2, 3, 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_TYPE, TRAINER_SPACE_AS_SUFFIX, TRAINER_UNKNOWN_SURFACE = 3, 24, 44
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """SentencePiece vocabulary: each piece's text, merge score and kind, indexed by token id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    add_dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "

    def ids_of_kind(self, kind: int) -> list[int]:
        return [
            token_id
            for token_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the token id of its byte-fallback piece, e.g. `<0x0A>`."""
        return {
            int(self.pieces[token_id][1:-1], 16): token_id
            for token_id in self.ids_of_kind(BYTE)
        }


def load_piece_model(file_name: str, folder: str | None = None) -> PieceModel:
    """Load a model from a local `folder`, defaulting to the `TOKENIZER_DIR` environment variable.

    Raises:
        ValueError: If the model uses a feature that the encoder cannot reproduce exactly.
    """
    fields = list(
        _fields(Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes())
    )
    entries = [
        dict(_fields(value)) for field_num, value in fields if field_num == MODEL_PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_fields(dict(fields).get(field_num, b"")))
        for field_num in (MODEL_TRAINER, MODEL_NORMALIZER, MODEL_DENORMALIZER)
    )
    model = PieceModel(
        [entry[PIECE_TEXT].decode() for entry in entries],
        [struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0] for entry in entries],
        [entry.get(PIECE_KIND, NORMAL) for entry in entries],
        bool(normalizer.get(ADD_DUMMY_PREFIX, True)),
        trainer.get(
            TRAINER_UNKNOWN_SURFACE, PieceModel.unknown_surface.encode()
        ).decode(),
    )
    normal_pieces = {model.pieces[token_id] for token_id in model.ids_of_kind(NORMAL)}
    features = {
        "another type than BPE": trainer.get(TRAINER_TYPE) != BPE,
        "no byte fallback": len(model.byte_ids()) < 256,
        "a character map": normalizer.get(CHARACTER_MAP)
        or denormalizer.get(CHARACTER_MAP),
        "removal of extra spaces": normalizer.get(REMOVE_EXTRA_SPACES, True),
        "unescaped spaces": not normalizer.get(ESCAPE_SPACES, True),
        "spaces as suffixes": trainer.get(TRAINER_SPACE_AS_SUFFIX),
        "user-defined or unused pieces": set(model.kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "pieces across words": any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", p) for p in normal_pieces
        ),
        "characters that occur only inside pieces": set("".join(normal_pieces))
        - normal_pieces,
    }
    if unsupported := [name for name, used in features.items() if used]:
        raise ValueError(f"{file_name} has {', '.join(unsupported)}")
    return model


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, with varints as ints and the rest as bytes."""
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
        field_num, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_num, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += length
            yield field_num, message[offset - length : offset]
