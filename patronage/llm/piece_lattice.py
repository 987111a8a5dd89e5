"""Segment texts into a model's pieces by matching all pieces at once and relaxing the lattice.

The texts are concatenated and indexed with a suffix array, and binary search finds each piece's
occurrences. These form the lattice edges, which are sorted by position and relaxed left to right.
In a unigram model, an edge's weight is its piece's score. A BPE encoding is the unique path on which
every adjacent pair of pieces is the BPE encoding of its concatenated text (Berglund and van der
Merwe 2023), so a BPE edge is simply valid or invalid given the previous piece.
"""

from functools import cache

import numpy as np

from patronage.llm.arrays import (
    run_start_mask,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from patronage.llm.piece_model import PieceModel
from patronage.llm.suffix_arrays import SuffixArray

_SEPARATOR, _UNKNOWN, _FIRST_LETTER = 1, 2, 3

# Relaxation is vectorized across chains up to this length. The few longer ones finish sequentially.
_MAX_VECTORIZED_STEPS = 64


class Lattice:
    """Segments normalised texts into a model's pieces."""

    def __init__(self, model: PieceModel):
        spellings = model.spellings
        self._unknown_id = model.unknown_id
        self._alphabet = np.sort(
            to_code_points("".join(s for s in spellings.values() if len(s) == 1))
        )
        self._gains = _BpeScorer(model) if model.is_bpe else _UnigramScorer(model)
        self._lengths = np.ones(model.size, np.int64)
        self._lengths[list(spellings)] = list(map(len, spellings.values()))

        # Sort shortest first so that the longest edge is written last and wins ties.
        usable_ids = sorted(self._gains.usable_ids, key=self._lengths.__getitem__)
        self._ids = np.array([model.unknown_id, *usable_ids])
        symbols = self._symbols(
            to_code_points("".join(spellings[piece_id] for piece_id in usable_ids))
        )
        if (symbols == _UNKNOWN).any():
            raise ValueError("Every character of a piece must be a piece itself.")
        self._patterns = np.append(_UNKNOWN, symbols)

    def split(
        self, code_points: np.ndarray, separators: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment ``code_points`` between ``separators``; return piece ids and start positions."""
        symbols = self._symbols(code_points)
        symbols[separators] = _SEPARATOR
        lengths = self._lengths[self._ids]
        suffix_array = SuffixArray(symbols, lengths.max())
        low, high = suffix_array.occurrences(
            self._patterns, lengths_to_offsets(lengths)
        )
        pattern_ids = np.repeat(np.arange(len(low)), high - low)
        starts = suffix_array.order[concat_ranges(low, high - low)]
        ends = starts + lengths[pattern_ids]

        # Positions that no edge spans split the lattice into independent chains.
        positions = np.arange(len(symbols) + 1)
        start_counts = np.bincount(starts + 1, minlength=len(positions))
        is_boundary = (
            np.cumsum(start_counts - np.bincount(ends, minlength=len(positions))) == 0
        )
        chain_starts = np.maximum.accumulate(positions * is_boundary)
        steps = np.minimum(ends - chain_starts[starts], _MAX_VECTORIZED_STEPS)
        last_piece = self._relaxed(
            np.sort(steps << 56 | ends << 24 | pattern_ids), is_boundary
        )

        on_path = np.zeros(len(positions), bool)
        ends = np.flatnonzero(is_boundary & (last_piece >= 0))
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[~is_boundary[ends]]
        ids = last_piece[on_path]
        return ids, positions[on_path] - self._lengths[ids]

    def _relaxed(self, edges: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path to each position.

        Each edge is a bit-packed step, end position and pattern index.
        """
        best_score = np.full(len(is_boundary), -np.inf)
        last_piece = np.full(len(is_boundary), -1)
        step_offsets = run_offsets(run_start_mask(edges >> 56))
        for first, stop in zip(step_offsets[:-1], step_offsets[1:]):
            ends = edges[first:stop] >> 24 & 0xFFFFFFFF
            piece_ids = self._ids[edges[first:stop] & 0xFFFFFF]
            starts = ends - self._lengths[piece_ids]
            chain_start_mask = is_boundary[starts]
            if edges[first] >> 56 < _MAX_VECTORIZED_STEPS:
                prev = np.where(chain_start_mask, self._unknown_id, last_piece[starts])
                scores = np.where(
                    chain_start_mask, 0, best_score[starts]
                ) + self._gains.of(prev, piece_ids)
                np.maximum.at(best_score, ends, scores)
                is_best = scores == best_score[ends]
                last_piece[ends[is_best]] = piece_ids[is_best]
                continue
            score_edge = cache(
                lambda prev, piece_id: self._gains.of(*np.array([[prev], [piece_id]]))[
                    0
                ]
            )
            for start, end, piece_id, is_chain_start in zip(
                starts, ends, piece_ids.tolist(), chain_start_mask
            ):
                prefix_score, prev = (
                    (0, self._unknown_id)
                    if is_chain_start
                    else (best_score[start], last_piece[start])
                )
                if (
                    score := prefix_score + score_edge(int(prev), piece_id)
                ) >= best_score[end]:
                    best_score[end], last_piece[end] = score, piece_id
        return last_piece

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._alphabet[:-1], code_points)
        return np.where(
            self._alphabet[indices] == code_points, indices + _FIRST_LETTER, _UNKNOWN
        )


class _UnigramScorer:
    """Scores unigram edges by each piece's log probability."""

    _UNKNOWN_PENALTY = 10

    def __init__(self, model: PieceModel):
        self.usable_ids = list(model.spellings)
        self._scores = model.scores.copy()
        self._scores[model.unknown_id] = (
            model.scores[self.usable_ids].min() - self._UNKNOWN_PENALTY
        )

    def of(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return self._scores[piece_ids]


class _BpeScorer:
    """Scores BPE edges: 0 if a piece may follow the previous piece, otherwise negative infinity.

    Each piece's merge sequence is stored as states of its leftmost part, its rightmost part and the
    score of the next merge. Two pieces may be adjacent unless replaying both sequences in score
    order would first merge the parts on either side of their boundary.
    """

    def __init__(self, model: PieceModel):
        ids = {piece: piece_id for piece_id, piece in model.spellings.items()}
        scores = {
            piece: float(model.scores[piece_id]) for piece, piece_id in ids.items()
        }
        states = [(model.unknown_id, model.unknown_id, -np.inf)]
        self._size = model.size
        self._first_states = np.zeros(model.size, np.int64)
        self.usable_ids, pair_scores = [], {-1: -np.inf}
        for piece, piece_id in ids.items():
            self._first_states[piece_id], parts = len(states), list(piece)
            while True:
                merge_scores = [
                    scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])
                ]
                best_score = max(merge_scores, default=-np.inf)
                states.append((ids.get(parts[0], 0), ids.get(parts[-1], 0), best_score))
                if best_score == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                self.usable_ids.append(piece_id)
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair_scores[
                        ids[piece[:split]] * model.size + ids[piece[split:]]
                    ] = scores[piece]
        self._leftmost, self._rightmost, self._next_scores = map(np.array, zip(*states))
        self._joins, self._join_scores = map(
            np.array, zip(*sorted(pair_scores.items()))
        )

    def of(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        pairs, edge_to_pair = np.unique(
            prev_ids * self._size + piece_ids, return_inverse=True
        )
        scores = np.zeros(len(pairs))
        pending = np.arange(len(pairs))
        left, right = (self._first_states[ids] for ids in np.divmod(pairs, self._size))
        while len(pending):
            boundary_keys = self._rightmost[left] * self._size + self._leftmost[right]
            idx = np.searchsorted(self._joins[:-1], boundary_keys)
            boundary_scores = np.where(
                self._joins[idx] == boundary_keys, self._join_scores[idx], -np.inf
            )
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            # Break score ties in favour of the leftmost merge.
            is_merged = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            scores[pending[is_merged]] = -np.inf
            is_active = ~is_merged & (np.maximum(left_scores, right_scores) > -np.inf)
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return scores[edge_to_pair]
