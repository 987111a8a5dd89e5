"""Load the pieces, scores and encoding settings from a SentencePiece model file."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX_FIELD = 24
_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 3, 4


class PieceModel:
    """A unigram or BPE model. Other model types and user-defined or unused pieces are rejected.

    ``spellings`` maps the ids of normal pieces to their text, with space marks replaced by spaces.
    ``byte_ids`` holds the fallback id of each byte, and is empty if byte fallback is disabled.
    """

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        fields = list(_iter_protobuf_fields(serialized))
        trainer_spec = dict(
            _iter_protobuf_fields(
                b"".join(value for field, value in fields if field == _TRAINER)
            )
        )
        normalizer_spec = dict(
            _iter_protobuf_fields(
                b"".join(value for field, value in fields if field == _NORMALIZER)
            )
        )
        piece_types = {
            dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE)
            for field, value in fields
            if field == _PIECE
        }
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(
            _SPACE_AS_SUFFIX_FIELD
        ):
            raise ValueError(
                "Only unigram and BPE models with leading spaces are supported."
            )
        if piece_types & {_USER_DEFINED, _UNUSED}:
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        self.is_bpe = model_type == _BPE
        self.drops_leading_space = any(
            normalizer_spec.get(field, True)
            for field in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES)
        )

        processor = self.processor()
        ids = list(range(len(processor)))
        self.size = len(ids)
        self.unknown_id = processor.unk_id()
        self.scores = np.array(processor.get_score(ids))
        self.byte_ids = np.array(
            sorted(filter(processor.is_byte, ids), key=processor.id_to_piece), int
        )
        special_ids = {
            self.unknown_id,
            *self.byte_ids.tolist(),
            *filter(processor.is_control, ids),
        }
        self.spellings = {
            piece_id: piece.replace(SPACE_MARK, " ")
            for piece_id, piece in enumerate(processor.id_to_piece(ids))
            if piece_id not in special_ids
        }

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def processor(self) -> SentencePieceProcessor:
        """Create a SentencePiece processor, which also applies the model's text normalisation."""
        return SentencePieceProcessor(model_proto=self.serialized)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs, to read settings the processor does not expose."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += length
            yield field, message[pos - length : pos]
