"""WordPiece token counts in a single pass over each word, without materializing the tokens.

Greedy longest-match tokenization normally backtracks after every piece. Here each node of the
vocabulary trie stores a failure link, followed when the next byte has no edge, and the number of
tokens emitted by following it (Song et al. 2021). Counting therefore never rereads a byte.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import MIB, batch_udf, to_byte_buffers, make_struct_array
from patronage.llm.piece_model import PieceModel
from patronage.llm.text import text_or_empty
from patronage.llm.words import Words

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

# Trie roots for initial and continuation pieces, and the dead state for untokenizable words.
_FIRST, _LATER, _STUCK = 0, 1, 2

# With fewer active words than this, a scalar loop is faster than vectorized steps.
_SMALL_BATCH_WORDS = 16


class WordPieces:
    """Longest-match automaton over a vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        children: list[dict[int, int]] = [{}, {}, {}]
        terminal_nodes = set()
        for root, pieces in ((_FIRST, initial_pieces), (_LATER, continuation_pieces)):
            for piece in filter(None, pieces):
                node = root
                for byte in piece.encode():
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                    node = children[node][byte]
                terminal_nodes.add(node)

        failure_links = [_STUCK] * len(children)
        pop_counts = [0] * len(children)
        queue = deque([_FIRST, _LATER])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = _LATER, 1
                    continue
                fallback = failure_links[parent]
                n_tokens = pop_counts[parent]
                while fallback != _STUCK and byte not in children[fallback]:
                    fallback, n_tokens = (
                        failure_links[fallback],
                        n_tokens + pop_counts[fallback],
                    )
                failure_links[node], pop_counts[node] = (
                    children[fallback].get(byte, _STUCK),
                    n_tokens,
                )

        children[_STUCK] = dict.fromkeys(range(256), _STUCK)
        edges = [
            (src << 8 | byte, dst)
            for src, out_edges in enumerate(children)
            for byte, dst in out_edges.items()
        ]
        self._edges, self._targets = np.array(sorted(edges)).T.copy()
        self._failure = np.array(failure_links)
        self._popped = np.array(pop_counts)

    @classmethod
    def from_vocabulary(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> "WordPieces":
        """Build from pieces in standard WordPiece notation, where ``##ing`` continues a word."""
        pieces = list(pieces)
        continuations = [
            piece.removeprefix(continuation_prefix)
            for piece in pieces
            if piece.startswith(continuation_prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(continuation_prefix)],
            continuations,
        )

    @classmethod
    def from_file(cls, path: str) -> "WordPieces":
        """Load a local ``vocab.txt`` with one piece per line."""
        return cls.from_vocabulary(Path(path).read_text("utf-8").split("\n"))

    @classmethod
    def from_piece_model(cls, model: PieceModel) -> "WordPieces":
        """Build from a ``PieceModel``.

        Pieces with a leading space start a word, and pieces without a space continue one. Single
        characters can do both.
        """
        continuations = [
            piece for piece in model.spellings.values() if " " not in piece
        ]
        initial_pieces = [
            piece[1:] for piece in model.spellings.values() if piece.rfind(" ") == 0
        ]
        return cls(
            [*initial_pieces, *(piece for piece in continuations if len(piece) == 1)],
            continuations,
        )

    def lengths(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each non-empty word, or 0 if greedy matching fails."""
        data, offsets = to_byte_buffers(words)
        positions, ends = offsets[:-1].copy(), offsets[1:]
        nodes = np.full(len(words), _FIRST)
        n_tokens = np.zeros(len(words), np.int64)

        active = np.arange(len(words))
        while len(active) >= _SMALL_BATCH_WORDS:
            current_nodes = nodes[active]
            edge_keys = current_nodes << 8 | data[positions[active]]
            edge_idx = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[edge_idx] == edge_keys
            nodes[active] = np.where(
                has_edge, self._targets[edge_idx], self._failure[current_nodes]
            )
            n_tokens[active] += np.where(has_edge, 0, self._popped[current_nodes])
            positions[active] += has_edge
            active = active[positions[active] < ends[active]]
        edges = (
            dict(zip(self._edges.tolist(), self._targets.tolist()))
            if len(active)
            else {}
        )
        for word_idx in active:
            node = int(nodes[word_idx])
            for byte in data[positions[word_idx] : ends[word_idx]].tobytes():
                while node << 8 | byte not in edges:
                    n_tokens[word_idx] += self._popped[node]
                    node = int(self._failure[node])
                node = edges[node << 8 | byte]
            nodes[word_idx] = node

        while (nodes > _STUCK).any():
            n_tokens += self._popped[nodes]
            nodes = np.where(nodes > _STUCK, self._failure[nodes], nodes)
        return np.where(nodes == _LATER, n_tokens, 0)


def with_token_counts(
    docs: DataFrame, tokenizer: WordPieces, split_punctuation: bool = False
) -> DataFrame:
    """Add or replace the ``n_words``, ``n_tokens`` and ``n_unknown`` columns of ``docs``.

    Words are tokenized greedily, with no length limit. A word that cannot be tokenized counts as
    one unknown token. With ``split_punctuation``, each punctuation mark is a separate word. Null
    and empty texts count as 0. Rows are processed independently of their ids, without a shuffle.
    """

    def count_tokens(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        piece_counts = tokenizer.lengths(words.distinct)[words.codes]
        return make_struct_array(
            n_words=words.counts,
            n_tokens=words.sum_by_text(np.maximum(piece_counts, 1)),
            n_unknown=words.sum_by_text(piece_counts == 0),
        )

    text = text_or_empty()
    if split_punctuation:
        text = F.regexp_replace(text, r"[\p{P}\p{Punct}]", " $0 ")
    counts = batch_udf(
        count_tokens, ", ".join(f"{name} long" for name in COUNT_COLUMNS), 8 * MIB
    )(text)
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})
