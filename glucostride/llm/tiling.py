"""Greedy string tiling of two token sequences, with running Karp-Rabin matching."""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import numpy as np

from glucostride.llm.arrays import RollingHash, lengths_to_offsets, concat_ranges

Tile = tuple[int, int, int]


def tile_patterns(
    patterns: Iterable[np.ndarray], text: np.ndarray, min_match: int
) -> Iterator[list[Tile]]:
    """Yield the `greedy_tiles` of each pattern against `text`.

    The text is indexed once, and each pattern is compared only with regions that have a seed match.
    """
    seeds = RollingHash(text.view(np.uint64)).windows(min_match)
    order = np.argsort(seeds)
    sorted_seeds = seeds[order]
    for pattern in patterns:
        hashes = np.unique(RollingHash(pattern.view(np.uint64)).windows(min_match))
        lo = np.searchsorted(sorted_seeds, hashes)
        hi = np.searchsorted(sorted_seeds, hashes, "right")
        positions, excerpt = select_covered_tokens(
            text, order[concat_ranges(lo, hi - lo)], min_match
        )
        tiles = greedy_tiles(pattern, excerpt, min_match)
        yield [
            (start, int(positions[text_start]), length)
            for start, text_start, length in tiles
        ]


def select_covered_tokens(
    tokens: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and values of tokens covered by the windows, with 0 separating regions."""
    covered = np.unique(starts[:, None] + np.arange(length))
    positions = np.union1d(covered, np.minimum(starts + length, len(tokens) - 1))
    return positions, np.where(np.isin(positions, covered), tokens[positions], 0)


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to `min_match` tokens.

    Tokens are 64-bit hashes. Returns non-overlapping tiles as (pattern start, text start, length)
    tuples. Ties are broken by the earliest position in the pattern, then in the text.
    """
    pattern_seq = _Sequence(pattern)
    text_seq = _Sequence(text)
    tiles = []
    max_length = min(len(pattern), len(text))
    while length := _longest_match(pattern_seq, text_seq, min_match, max_length):
        starts, hashes = pattern_seq.unmarked_windows(length)
        candidates = text_seq.starts_by_hash(length, hashes)
        for start, window_hash in zip(starts.tolist(), hashes.tolist()):
            while candidates[window_hash] and pattern_seq.is_unmarked(start, length):
                text_start = candidates[window_hash].popleft()
                is_match = (
                    pattern[start : start + length]
                    == text[text_start : text_start + length]
                ).all()
                if is_match and text_seq.is_unmarked(text_start, length):
                    pattern_seq.marked[start : start + length] = True
                    text_seq.marked[text_start : text_start + length] = True
                    tiles.append((start, text_start, length))
        max_length = length - 1
    return tiles


class _Sequence:
    def __init__(self, tokens: np.ndarray):
        self.hashes = RollingHash(tokens.view(np.uint64))
        self.marked = np.zeros(len(tokens), bool)

    def is_unmarked(self, start: int, length: int) -> bool:
        return not self.marked[start : start + length].any()

    def unmarked_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows of `length` unmarked tokens."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self.hashes.at(starts, length)

    def starts_by_hash(
        self, length: int, query_hashes: np.ndarray
    ) -> dict[int, deque[int]]:
        starts, hashes = self.unmarked_windows(length)
        is_match = np.isin(hashes, query_hashes)
        hash_index = defaultdict(deque)
        for start, window_hash in zip(
            starts[is_match].tolist(), hashes[is_match].tolist()
        ):
            hash_index[window_hash].append(start)
        return hash_index


def _longest_match(
    pattern_seq: _Sequence, text_seq: _Sequence, lo: int, hi: int
) -> int:
    """Return the largest length in [`lo`, `hi`] at which unmarked windows share a hash, or 0."""

    def has_match(length: int) -> bool:
        pattern_hashes = set(pattern_seq.unmarked_windows(length)[1].tolist())
        return not pattern_hashes.isdisjoint(
            text_seq.unmarked_windows(length)[1].tolist()
        )

    if hi < lo or not has_match(lo):
        return 0
    while lo < hi:
        mid = (lo + hi + 1) // 2
        lo, hi = (mid, hi) if has_match(mid) else (lo, mid - 1)
    return lo
