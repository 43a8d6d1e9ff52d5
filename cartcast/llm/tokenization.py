"""SentencePiece encoding and decoding for DataFrames. Neither requires a shuffle."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.piece_model import CONTROL, NORMAL, SPACE_MARKER, UNKNOWN, PieceModel
from cartcast.llm.prefix_table import PrefixTableEncoder
from cartcast.llm.texts import TextMapper, map_texts, slice_batches

UNDECODED_BYTE = re.compile(r"[\udc80-\udcff]")


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full text into `ids`, without BOS or EOS. See `prefix_table` for the algorithm.

    Null or empty text yields no IDs, and duplicate rows get identical IDs. Out-of-vocabulary
    characters use byte fallback, and control token strings are treated as ordinary text. Runtime
    is linear in text length, even for text without spaces.
    """
    return map_texts(docs, partial(_make_text_encoder, model), "ids array<int>")


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` into a `decoded` text column.

    An array that is null or contains a null decodes to null. Control tokens produce no output, and
    each invalid UTF-8 byte becomes U+FFFD. An out-of-vocabulary ID fails the job.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, slice_batches(batches))

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


class Decoder:
    """Decodes lists of token IDs into text."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [piece.replace(SPACE_MARKER, " ").encode() for piece in model.pieces]
        for byte_value, token_id in model.byte_ids().items():
            surfaces[token_id] = bytes([byte_value])
        for kind, surface in ((CONTROL, ""), (UNKNOWN, model.unknown_surface)):
            for token_id in model.ids_of_kind(kind):
                surfaces[token_id] = surface.encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self._kinds = np.array(model.kinds, np.int8)
        self._has_dummy_prefix = model.add_dummy_prefix

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs into a string."""
        texts = [
            None if data is None else self._text(ids.values.to_numpy(), data)
            for ids, data in zip(id_lists, self._joined(id_lists), strict=True)
        ]
        return pa.array(texts, pa.string())

    def _joined(self, id_lists: pa.ListArray) -> list[bytes | None]:
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        surfaces = self._surfaces.take(id_lists.flatten())
        pieces = pa.ListArray.from_arrays(offsets, surfaces, mask=id_lists.is_null())
        return pc.binary_join(pieces, b"").to_pylist()

    def _text(self, ids: np.ndarray, data: bytes) -> str:
        kinds, segments = self._kinds.take(ids), [data]
        if len(control_indices := np.flatnonzero(kinds == CONTROL)):
            # Bytes on either side of a control token must not combine into one character.
            segments = self._joined(pa.array(np.split(ids, control_indices)))
            kinds = np.delete(kinds, control_indices)
        text = "".join(map(_decode_utf8, segments))
        return (
            text.removeprefix(" ")
            if self._has_dummy_prefix and NORMAL in kinds[:1]
            else text
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        escaped = data.decode(errors="surrogateescape")
        return UNDECODED_BYTE.sub("\N{REPLACEMENT CHARACTER}", escaped)


def _make_text_encoder(model: PieceModel) -> TextMapper:
    encoder = PrefixTableEncoder(model)
    return lambda text: (encoder.encode(text.decode(errors="replace")),)
