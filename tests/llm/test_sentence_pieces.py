"""Tests for SentencePiece encoding and decoding against the ``sentencepiece`` package."""

import random
import struct

import numpy as np
import pytest

from patronage.llm.arrays import lengths_to_offsets
from patronage.llm.piece_model import PieceModel
from patronage.llm.sentence_pieces import (
    with_decoded_text,
    with_round_trip,
    with_token_ids,
)
from patronage.llm.suffix_arrays import SuffixArray
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.made_up_corpus import documents


def _random_texts(alphabets, count, max_length):
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(max_length)))
        for alphabet in alphabets
        for _ in range(count)
    ]


def _model(scores: dict[str, float], model_type: int) -> PieceModel:
    """Build a synthetic model with the given piece scores and no byte fallback."""

    def encode_message(field: int, content: bytes) -> bytes:
        return bytes([field << 3 | 2, len(content)]) + content

    def encode_piece(piece: str, score: float, piece_type: int) -> bytes:
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_message(1, encode_message(1, piece.encode()) + score_and_type)

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(*item, 1) for item in scores.items()),
    ]
    return PieceModel(
        b"".join(pieces)
        + encode_message(2, bytes([0x18, model_type]))
        + encode_message(3, b"")
    )


def _assert_matches_sentencepiece(df, model):
    processor = model.processor()
    rows = with_round_trip(df, model).collect()
    assert len(rows) == df.count()
    for row in rows:
        assert row.token_ids == processor.encode(row.text or "")
        assert row.decoded_text == processor.decode(row.token_ids)


def test_document_token_ids_match_sentencepiece(spark, small_dir, piece_model):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    _assert_matches_sentencepiece(docs, piece_model)


def test_adversarial_text_token_ids_match_sentencepiece(spark, piece_model):
    alphabets = [
        " a",
        "  \n-=",
        "ab",
        "abcdefghijklmnopqrstuvwxyz",
        "中文日本😀é ß𝔘",
        "01. ,*#",
    ]
    texts = _random_texts([*alphabets, list(piece_model.spellings.values())], 150, 300)
    _assert_matches_sentencepiece(documents(spark, enumerate(texts)), piece_model)


def test_edge_case_rows_are_encoded_independently(odd_docs, no_docs, piece_model):
    _assert_matches_sentencepiece(odd_docs, piece_model)
    _assert_matches_sentencepiece(
        odd_docs.filter("coalesce(text, '') = ''"), piece_model
    )
    _assert_matches_sentencepiece(no_docs, piece_model)
    encoded_df = with_token_ids(odd_docs, piece_model)
    assert (
        encoded_df.columns == odd_docs.columns
        and "Exchange" not in get_physical_plan(encoded_df)
    )
    decoded_df = with_decoded_text(encoded_df, piece_model)
    assert_same_rows(decoded_df, with_round_trip(odd_docs, piece_model))


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize("across_words", [[], ["a▁b"]])
def test_synthetic_model_token_ids_match_sentencepiece(spark, kind, across_words):
    rng = random.Random(kind)
    pieces = {
        *"abc▁",
        "▁a",
        "▁ab",
        *across_words,
        *filter(None, _random_texts(["abc"], 40, 6)),
    }
    scores = {piece: -rng.randint(4, 40) / 4 for piece in sorted(pieces)}
    texts = _random_texts(["abc", "aabbc ", "abcxy "], 100, 200)
    _assert_matches_sentencepiece(
        documents(spark, enumerate(texts)), _model(scores, kind)
    )


def test_rejects_word_models():
    with pytest.raises(ValueError, match="unigram and BPE"):
        _model({"a": -1.0}, 3)


def test_decoding_handles_null_and_invalid_token_ids(spark, piece_model):
    processor = piece_model.processor()
    word_ids = processor.encode("word")
    truncated_utf8_ids = piece_model.byte_ids[[0xE4, 0xB8]].tolist()
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [None, *word_ids],
        [*word_ids, 10**6, -1],
        [*truncated_utf8_ids, *word_ids],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    assert [
        row.decoded_text for row in with_decoded_text(df, piece_model).collect()
    ] == [
        "",
        "",
        "word",
        "word",
        processor.decode([*word_ids, 0, 0]),
        processor.decode([*truncated_utf8_ids, *word_ids]),
    ]


def test_suffix_array_finds_occurrences_and_common_prefixes():
    symbols = np.random.default_rng(0).choice([1, 2, 3], 2000, p=[0.9, 0.07, 0.03])
    text = symbols.tolist()
    index = SuffixArray(symbols, 70)
    patterns = [text[5:45], [2, 1], [4], text[-3:], [3] * 9]
    low, high = index.occurrences(
        np.concatenate(patterns), lengths_to_offsets(list(map(len, patterns)))
    )
    for pattern, match_range in zip(patterns, map(slice, low, high)):
        expected = [
            start
            for start in range(len(text))
            if text[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.order[match_range]) == expected

    first, second = index.order[:-1], index.order[1:]
    for a, b, prefix_len in zip(first, second, index.common_prefixes(first, second)):
        assert text[a : a + prefix_len] == text[b : b + prefix_len]
        assert (
            prefix_len == 70
            or text[a : a + prefix_len + 1] < text[b : b + prefix_len + 1]
        )
