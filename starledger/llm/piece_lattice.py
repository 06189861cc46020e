"""Lattice tokenization: find vocabulary pieces with a suffix array, then select the best path.

Each occurrence of a piece is an edge from its start to its end. Positions that no edge spans split
the text into independent segments, which stay short even in scripts without spaces. Edges are
relaxed in position order, across all segments at once, to select the last piece of each prefix:

* Unigram models select the piece that gives the highest total score (Viterbi).
* BPE models select the only piece compatible with its predecessor, meaning no merge crosses their
  boundary. A sequence is a text's BPE encoding if and only if all adjacent pairs are compatible
  (van Antwerpen and Neubeck, "So Many Tokens, So Little Time", 2024), so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Size (a prime) of the hash table that caches BPE compatibility for pairs of pieces.
PAIR_SLOTS = 2_000_003
_MAX_SYMBOL = 0xFFFF

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array of 16-bit ``symbols``, sorted on at least ``depth`` leading symbols."""
    padded = np.pad(symbols, (0, 3)).astype(">u2")
    keys = sliding_window_view(padded, 4).copy().view(">u8").ravel().astype(np.uint64)
    order, sorted_depth = np.argsort(keys), 4
    while sorted_depth < depth:
        ranks = np.zeros(len(keys) + sorted_depth, np.int64)
        ranks[order] = np.cumsum(np.r_[True, np.diff(keys[order]) != 0])
        keys = ranks[:-sorted_depth] << 32 | ranks[sorted_depth:]
        order = np.argsort(keys)
        sorted_depth = 2 * sorted_depth
    return order


class PieceLattice:
    """Segments text using ``pieces`` (id to ``(text, score)``), falling back to ``unk_id``."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], unk_id: int, is_bpe: bool
    ) -> None:
        alphabet = {text for text, _ in pieces.values() if len(text) == 1}
        if len(alphabet) >= _MAX_SYMBOL:
            raise ValueError(
                f"A vocabulary must have fewer than {_MAX_SYMBOL} characters."
            )
        self._symbols = np.zeros(0x110000, np.uint16)
        self._symbols[sorted(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        by_length = sorted(pieces.items(), key=lambda entry: len(entry[1][0]))
        self._texts = {
            piece: text for piece, (text, _) in by_length if alphabet.issuperset(text)
        }
        self._scores = dict(pieces.values())
        self._unknown = unk_id
        self._ids = np.array(list(self._texts), np.int32)
        self._lengths = np.ones(max(*pieces, unk_id) + 1, np.int32)
        self._lengths[self._ids] = [len(text) for text in self._texts.values()]
        self._depth = int(self._lengths.max())

        # Suffixes starting with a piece sort between its zero-padded and max-symbol-padded keys.
        piece_symbols = np.zeros((len(self._ids), self._depth), np.uint16)
        in_piece = np.arange(self._depth) < self._lengths[self._ids, None]
        piece_symbols[in_piece] = self._symbols[
            code_points("".join(self._texts.values()))
        ]
        self._lowest = _to_sort_keys(piece_symbols)
        self._highest = _to_sort_keys(np.where(in_piece, piece_symbols, _MAX_SYMBOL))

        self._relax = self._relax_by_merges if is_bpe else self._relax_by_scores
        self._merge_steps = cache(self._merge_steps)
        self._verdicts = np.full(PAIR_SLOTS, -1)

    def best_paths(
        self, text: str, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece end offsets and ids. One separator must follow each word in ``text``."""
        symbols = self._symbols[code_points(text)]
        symbols[word_ends] = 0
        in_word = np.ones(len(text), bool)
        in_word[word_ends] = False
        edges = self._edges(symbols, in_word)
        cuts = _find_boundaries(edges, len(text))
        last = np.full(len(text), self._unknown)
        self._relax(_by_position(edges, cuts), last)

        on_path = cuts & np.r_[False, in_word[:-1]]
        ends = np.flatnonzero(on_path)
        while len(ends):
            starts = ends - self._lengths[last[ends]]
            ends = starts[~cuts[starts]]
            on_path[ends] = True
        return np.flatnonzero(on_path), last[on_path].astype(np.int32)

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece occurrence, shortest pieces first."""
        suffixes = suffix_array(symbols, self._depth).astype(np.int32)
        windows = sliding_window_view(np.pad(symbols, (0, self._depth)), self._depth)
        suffix_keys = _to_sort_keys(windows[suffixes])
        lower = np.searchsorted(suffix_keys, self._lowest)
        counts = np.searchsorted(suffix_keys, self._highest, side="right") - lower
        ranks = np.arange(counts.sum()) + np.repeat(
            lower - (np.cumsum(counts) - counts), counts
        )
        return suffixes[ranks], np.repeat(self._ids, counts)

    def _edges(self, symbols: np.ndarray, in_word: np.ndarray) -> Edges:
        """Return the starts, ends and ids of all piece occurrences and unknown characters."""
        starts, pieces = self.occurrences(symbols)
        unknown = np.flatnonzero((symbols == 0) & in_word).astype(np.int32)
        starts = np.r_[starts, unknown]
        pieces = np.r_[pieces, np.full_like(unknown, self._unknown)]
        return starts, starts + self._lengths[pieces], pieces

    def _relax_by_scores(self, edge_batches: Iterable[Edges], last: np.ndarray) -> None:
        scores = np.zeros(len(self._lengths))
        best_scores = np.zeros(len(last))
        scores[self._ids] = [self._scores[text] for text in self._texts.values()]
        for starts, ends, pieces in edge_batches:
            path_scores, best_scores[ends] = (
                best_scores[starts] + scores[pieces],
                -math.inf,
            )
            np.maximum.at(best_scores, ends, path_scores)
            is_best = path_scores == best_scores[ends]
            last[ends[is_best]] = pieces[is_best]

    def _relax_by_merges(self, edge_batches: Iterable[Edges], last: np.ndarray) -> None:
        n_ids = len(self._lengths)
        for starts, ends, pieces in edge_batches:
            # A cache entry packs the pair key with a compatibility flag in the lowest bit.
            pair_keys = last[starts] * n_ids + pieces
            entries = self._verdicts[pair_keys % PAIR_SLOTS]
            if (is_miss := entries >> 1 != pair_keys).any():
                new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
                computed = new_keys << 1 | [
                    self._stay_apart(*divmod(p, n_ids)) for p in new_keys.tolist()
                ]
                self._verdicts[new_keys % PAIR_SLOTS], entries[is_miss] = (
                    computed,
                    computed[inverse],
                )
            compatible = np.flatnonzero(entries & 1)
            last[ends[compatible]] = pieces[compatible]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Replay two adjacent pieces' BPE merges and check that no merge crosses their boundary."""
        left_steps = self._merge_steps(left)
        right_steps = self._merge_steps(right)
        i = j = 0
        while right_steps:
            (_, tail, left_score), (head, _, right_score) = (
                left_steps[i],
                right_steps[j],
            )
            cross_score = (
                self._scores.get(tail + head, -math.inf) if tail and head else -math.inf
            )
            if cross_score > left_score and cross_score >= right_score:
                break
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1
        return False

    def _merge_steps(self, piece: int) -> list[tuple[str, str, float]]:
        """Return ``(first part, last part, next merge score)`` for each BPE merge step of a piece.

        The list is empty if merging the piece's characters does not produce the piece.
        """
        parts = list(self._texts.get(piece, [""]))
        steps = []
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                return []
            steps.append((parts[0], parts[-1], scores[best_idx]))
            parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
        return [*steps, (parts[0], parts[0], -math.inf)]


def _find_boundaries(edges: Edges, n_positions: int) -> np.ndarray:
    """Return a mask of segment boundaries: positions that are not strictly inside any edge."""
    starts, ends, _ = edges
    max_ends = np.zeros(n_positions, np.int32)
    np.maximum.at(max_ends[1:], starts, ends)
    return np.maximum.accumulate(max_ends) <= np.arange(n_positions)


def _by_position(edges: Edges, cuts: np.ndarray) -> Iterator[Edges]:
    """Yield edges grouped by their end offset within a segment, in ascending order.

    Edges that begin a segment get start 0, where no edge ends, to keep segments independent.
    """
    starts, ends, pieces = edges
    positions = np.arange(len(cuts), dtype=np.int32)
    remapped_starts = np.where(cuts, 0, positions)
    end_offsets = ends - np.maximum.accumulate(np.where(cuts, positions, 0))[starts]
    end_offsets = end_offsets.astype(np.min_scalar_type(end_offsets.max()))
    order = np.argsort(end_offsets, kind="stable")
    for batch_start, batch_end in pairwise(np.cumsum(np.bincount(end_offsets))):
        indices = order[batch_start:batch_end]
        yield remapped_starts[starts[indices]], ends[indices], pieces[indices]


def _to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode rows of symbols as byte strings that preserve lexicographic order."""
    return rows.astype(">u2").view(f"S{2 * rows.shape[1]}").ravel()
