"""SentencePiece encoding and decoding of a text column, without a shuffle."""

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronage.llm.arrays import (
    MIB,
    batch_udf,
    to_byte_buffers,
    to_code_points,
    from_byte_buffers,
    make_list_array,
    lengths_to_offsets,
    release_memory,
    slice_by_bytes,
    make_struct_array,
)
from patronage.llm.piece_lattice import Lattice
from patronage.llm.piece_model import SPACE_MARK, PieceModel
from patronage.llm.text import text_or_empty

_BATCH_BYTES = 32 * MIB
_SLICE_BYTES = 2 * MIB
_INDEX_BYTES = MIB // 2

_UNKNOWN_SURFACE = " ⁇ "


def with_token_ids(
    docs: DataFrame, model: PieceModel, text_col: str = "text", name: str = "token_ids"
) -> DataFrame:
    """Add or replace column ``name`` with the token ids of the full text in ``text_col``.

    Null and empty texts produce empty arrays. Control strings such as ``</s>`` are treated as
    ordinary text. Each row is encoded independently of its id and other columns.
    """
    encode_udf = batch_udf(_Encoder(model).encode, "array<int>", _BATCH_BYTES)
    return docs.withColumn(name, encode_udf(text_or_empty(text_col)))


def with_decoded_text(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "token_ids",
    name: str = "decoded_text",
) -> DataFrame:
    """Add or replace column ``name`` with the text decoded from ``ids_col``.

    The result is the normalised text, with the model's space marks replaced by spaces. Null arrays,
    null ids and control ids decode to empty strings, out-of-vocabulary ids decode as the unknown
    piece, and invalid UTF-8 bytes become U+FFFD.
    """
    decode_udf = batch_udf(_Decoder(model).decode, "string", _SLICE_BYTES)
    return df.withColumn(name, decode_udf(ids_col))


def with_round_trip(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Compute ``with_token_ids`` and ``with_decoded_text`` in a single pass over each batch."""
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    def encode_and_decode(texts: pa.Array) -> Iterator[pa.Array]:
        for ids in encoder.encode(texts):
            yield make_struct_array(token_ids=ids, decoded_text=decoder.decode(ids))

    schema = "token_ids array<int>, decoded_text string"
    result = batch_udf(encode_and_decode, schema, _BATCH_BYTES)(text_or_empty(text_col))
    return docs.withColumns(
        {name: result[name] for name in ("token_ids", "decoded_text")}
    )


class _Encoder:
    """Encodes texts, indexing only a batch's distinct words when no piece spans a word boundary."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._lattice = Lattice(model)
        self._splits_at_words = not any(
            " " in s.lstrip(" ") for s in model.spellings.values()
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        words, text_offsets = self._numbered_words(texts)
        release_memory()
        encoded_chunks = [
            self._encode_distinct(chunk)
            for chunk in slice_by_bytes(words.dictionary, _INDEX_BYTES)
        ]
        ids_by_word = pa.chunked_array(
            encoded_chunks, pa.list_(pa.int32())
        ).combine_chunks()
        release_memory()
        word_indices = words.indices
        for offsets in text_offsets:
            ids = ids_by_word.take(word_indices[: offsets[-1]])
            word_indices = word_indices[offsets[-1] :]
            yield make_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _numbered_words(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
        """Return the dictionary-encoded words and, for each slice, each text's offset in words.

        Words are normalised and keep their leading spaces.
        """
        normalize = self._model.processor().normalize
        words, text_offsets = [], []
        for chunk in slice_by_bytes(texts, _SLICE_BYTES):
            normalized = [
                normalize(text).replace(SPACE_MARK, " ") for text in chunk.to_pylist()
            ]
            data, offsets = to_byte_buffers(pa.array(normalized, pa.string()))
            is_word_start = np.zeros(len(data) + 1, bool)
            is_word_start[1:-1] = (
                (data[1:] == ord(" ")) & (data[:-1] != ord(" ")) & self._splits_at_words
            )
            is_word_start[offsets] = True
            word_offsets = np.flatnonzero(is_word_start)
            words.append(from_byte_buffers(data, word_offsets))
            text_offsets.append(np.searchsorted(word_offsets, offsets))
        return (
            pa.chunked_array(words).dictionary_encode().combine_chunks(),
            text_offsets,
        )

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        code_points = to_code_points(" ".join(words.to_pylist()) + " ")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, starts = self._lattice.split(code_points, offsets[1:] - 1)
        is_unknown = ids == self._model.unknown_id
        repeats = np.ones(len(ids), np.int64)
        if len(self._model.byte_ids):
            unknown_chars = pa.array(
                map(chr, code_points[starts[is_unknown]]), pa.string()
            )
            data, byte_offsets = to_byte_buffers(unknown_chars)
            repeats[is_unknown] = np.diff(byte_offsets)
            ids = np.repeat(ids, repeats)
            ids[np.repeat(is_unknown, repeats)] = self._model.byte_ids[data]
        else:
            repeats[1:] = ~(is_unknown[1:] & is_unknown[:-1] & (np.diff(starts) == 1))
            ids = np.repeat(ids, repeats)
        return make_list_array(
            ids.astype(np.int32),
            lengths_to_offsets(repeats)[np.searchsorted(starts, offsets)],
        )


class _Decoder:
    def __init__(self, model: PieceModel):
        surfaces = [b""] * (model.size + 1)
        surfaces[model.unknown_id] = _UNKNOWN_SURFACE.encode()
        for byte, piece_id in enumerate(model.byte_ids):
            surfaces[piece_id] = bytes([byte])
        initial_surfaces = list(surfaces)
        for piece_id, piece in model.spellings.items():
            surfaces[piece_id] = piece.encode()
            initial_surfaces[piece_id] = surfaces[piece_id].removeprefix(
                b" " * model.drops_leading_space
            )
        self._size = model.size
        self._unknown_id = model.unknown_id
        self._visible = np.array([bool(surface) for surface in surfaces])
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        flat_ids = id_lists.flatten()
        ids = flat_ids.fill_null(0).to_numpy()
        ids = np.where((ids < 0) | (ids >= self._size), self._unknown_id, ids)
        ids[np.asarray(flat_ids.is_null())] = self._size

        # Strip the leading space added during encoding from each text's first visible piece.
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += len(self._visible)

        data, byte_offsets = to_byte_buffers(self._surfaces.take(ids))
        texts = from_byte_buffers(data, byte_offsets[offsets], pa.binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                codecs.decode(text, errors="surrogateescape")
                for text in texts.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])
