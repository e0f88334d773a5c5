"""Vectorized byte-pair merges over many words, with their symbols stored in one flat array."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of ``(left id, right id, merged id)`` merges, supplied in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        keys = _pair_keys(left, right)
        sort_order = np.argsort(keys)
        # Append a sentinel key so that every search returns a valid index.
        self._keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the non-empty words delimited by ``offsets``. Return token ids and new offsets.

        In each round, every word merges all occurrences of its lowest-ranked pair. Only pairs
        adjacent to a merge are looked up again, and finished words are dropped from the arrays. A
        word takes one round per distinct merge, so words with thousands of characters are slow.
        """
        result = np.full(len(symbols), -1, np.int32)
        symbols, source_idx = symbols.astype(np.int32), np.arange(
            len(symbols), dtype=np.int32
        )
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[offsets[1:] - 1] = True
        ranks = np.full(len(symbols), _NO_MERGE, np.int32)
        stale = ~is_word_end

        while len(symbols):
            pair_idx = np.flatnonzero(stale & ~is_word_end)
            ranks[pair_idx] = self._rank_of(symbols[pair_idx], symbols[pair_idx + 1])
            ends = np.flatnonzero(is_word_end) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - lengths).repeat(lengths)

            active = min_ranks != _NO_MERGE
            done_idx = np.flatnonzero(~active)
            result[source_idx[done_idx]] = symbols[done_idx]

            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[merge_idx], is_word_end[merge_idx] = (
                self._merged[ranks[merge_idx]],
                is_word_end[merge_idx + 1],
            )
            ranks[merge_idx], active[merge_idx + 1] = _NO_MERGE, False
            stale = np.zeros(len(symbols), bool)
            stale[merge_idx] = stale[merge_idx - 1] = True

            active_idx = np.flatnonzero(active)
            symbols, source_idx, is_word_end, ranks, stale = (
                values.take(active_idx)
                for values in (symbols, source_idx, is_word_end, ranks, stale)
            )

        token_starts = np.flatnonzero(result >= 0)
        return result[token_starts], np.searchsorted(token_starts, offsets)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair, with one binary search per distinct pair."""
        pairs = pa.array(_pair_keys(left, right)).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self._keys, keys)
        ranks = np.where(
            self._keys[positions] == keys, self._ranks[positions], _NO_MERGE
        )
        return ranks.take(pairs.indices.to_numpy())


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (e.g. ``aaaa``), from the first."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) & 1 == 0]
