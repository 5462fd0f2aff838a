"""Suffix array construction by prefix doubling, and detection of substrings shared across rows."""

import numpy as np

from glucostride.llm.arrays import unique_counts, offsets_to_row_indices, run_starts


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` symbols and return their start positions and ranks.

    Adjacent suffixes have equal ranks if and only if they share a prefix of length `depth`. Symbols
    must be in the range [0, 2**31 - 1].
    """
    keys, prefix_length = symbols.astype(np.int64), 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        next_keys = np.zeros_like(keys)
        next_keys[: max(len(keys) - step, 0)] = keys[step:] + 1
        keys = keys << 32 | next_keys
        order = np.argsort(keys)
        ranks = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
        prefix_length += step
        if prefix_length >= depth:
            return order, ranks
        keys[order] = ranks


def shared_substrings(
    symbols: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the row count for each distinct substring of `length` symbols.

    Substrings that cross a row boundary are excluded.
    """
    order, ranks = suffix_array(symbols, length)
    rows = offsets_to_row_indices(offsets)[order]
    fits_in_row = order + length <= offsets[rows + 1]
    order = order[fits_in_row]
    ranks = ranks[fits_in_row]
    rows = rows[fits_in_row]
    pair_keys, _ = unique_counts(ranks << 32 | rows)
    return order[run_starts(ranks)], np.diff(
        run_starts(pair_keys >> 32), append=len(pair_keys)
    )
