"""Tests for WordPiece token counts against a greedy longest-match reference tokenizer."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from patronage.llm.token_counts import COUNT_COLUMNS, WordPieces, with_token_counts
from tests.llm.made_up_corpus import documents, split_words

_WORD_STRATEGY = st.text("abé", min_size=1, max_size=5)


def _count_greedy_tokens(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    pos = count = 0
    while pos < len(word):
        pieces = continuation_pieces if pos else initial_pieces
        match_lengths = [n for n in range(1, 17) if word[pos : pos + n] in pieces]
        if not match_lengths:
            return 0
        pos, count = pos + match_lengths[-1], count + 1
    return count


@settings(deadline=None, database=None)
@given(
    st.sets(_WORD_STRATEGY, max_size=20),
    st.sets(_WORD_STRATEGY, max_size=20),
    st.lists(st.text("abé", min_size=1, max_size=14), max_size=12),
    st.sampled_from([1, 8]),
)
def test_lengths_match_greedy_tokenizer(
    initial_pieces, continuation_pieces, words, copies
):
    lengths = WordPieces(initial_pieces, continuation_pieces).lengths(
        pa.array(words * copies, pa.string())
    )
    assert (
        lengths.tolist()
        == [
            _count_greedy_tokens(word, initial_pieces, continuation_pieces)
            for word in words
        ]
        * copies
    )


def test_token_counts_match_tokenizers_package(spark, small_dir, piece_model, tmp_path):
    pieces = [s for s in piece_model.spellings.values() if len(split_words(s)) == 1]
    vocabulary = sorted(
        {s[1:] if s[0] == " " else f"##{s}" for s in pieces if "#" not in s}
    )
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), "utf-8")
    piece_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = WordPiece(
        piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6
    )

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = with_token_counts(
        docs, WordPieces.from_file(tmp_path / "vocab.txt")
    ).collect()
    for row in rows:
        words = split_words(row.text)
        token_ids = [token.id for word in words for token in tokenizer.tokenize(word)]
        assert [row[name] for name in COUNT_COLUMNS] == [
            len(words),
            len(token_ids),
            token_ids.count(0),
        ]
    assert any(row.n_unknown for row in rows)


def test_edge_case_rows_are_counted_independently(odd_docs, no_docs):
    initial_pieces = {"a", "aaa", "la", "an", "one"}
    continuation_pieces = {"a", "aaaaaaa", "be", "da", "to"}
    pieces = WordPieces(initial_pieces, continuation_pieces)
    counts_df = with_token_counts(odd_docs, pieces)
    assert counts_df.columns == [*odd_docs.columns, "n_unknown"]
    for row in counts_df.collect():
        lengths = [
            _count_greedy_tokens(word, initial_pieces, continuation_pieces)
            for word in split_words(row.text)
        ]
        n_unknown = lengths.count(0)
        assert [row[name] for name in COUNT_COLUMNS] == [
            len(lengths),
            sum(lengths) + n_unknown,
            n_unknown,
        ]
    assert with_token_counts(no_docs, pieces).collect() == []


def test_optionally_splits_on_punctuation(spark):
    pieces = WordPieces.from_vocabulary(["walk", "##ing", ",", "!"])
    docs = documents(spark, [(1, "walking,walk!")])
    assert with_token_counts(docs, pieces).select(*COUNT_COLUMNS).first() == (1, 1, 1)
    assert with_token_counts(docs, pieces, True).select(*COUNT_COLUMNS).first() == (
        4,
        5,
        0,
    )
