"""Suffix subtree construction and repeat detection for a group of suffixes that fits in memory."""

import numpy as np


class Subtree:
    """A suffix tree represented by its sorted leaves and their branch depths (LCP array).

    Suffixes span `starts` to `ends` in `symbols` and are truncated to `max_depth`. Each is treated
    as having a unique terminator. `branch_depths[i]` is the string depth of the lowest common
    ancestor of leaves `i - 1` and `i`, so an internal node is a contiguous range of leaves.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_depth: int
    ):
        positions = starts[:, None] + np.arange(max_depth + 1)
        in_bounds = positions < np.minimum(ends, starts + max_depth)[:, None]
        paths = np.where(in_bounds, symbols.take(positions, mode="clip") + 1, 0).astype(
            ">u4"
        )
        self.leaves = np.argsort(paths.view(f"S{4 * (max_depth + 1)}")[:, 0])
        paths = paths.view(np.uint32)[self.leaves]
        is_mismatch = (paths[1:] != paths[:-1]) | (paths[1:] == 0)
        self.branch_depths = np.concatenate([[0], is_mismatch.argmax(axis=1)])

    def prune(self, depth: int) -> None:
        """Keep only the leaves below an internal node at least `depth` symbols deep."""
        matches_previous = self.branch_depths >= depth
        keep_mask = matches_previous | np.append(matches_previous[1:], False)
        self.leaves, self.branch_depths = (
            self.leaves[keep_mask],
            self.branch_depths[keep_mask],
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the ID of each leaf's highest ancestor with string depth at least `depth`."""
        return np.cumsum(self.branch_depths < depth)


def maximal_repeats(
    symbols: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    length: int,
    max_lead: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find repeats of at least `length` symbols shared between text segments.

    Each segment is a row of `symbols` with one suffix, starting at the offset given by `anchors`
    (at most `max_lead`). Leaves below a node of depth `length - n` match for that many symbols to
    the right. If they also match for `n` symbols to the left, they share a repeat. Returns the rows
    containing repeats, and the row-relative start and end of the union of each row's repeats.
    """
    suffixes = offsets[:-1] + anchors
    tree = Subtree(symbols, suffixes, offsets[1:], length)
    tree.prune(length - max_lead)
    rows = tree.leaves
    suffixes = suffixes[tree.leaves]
    anchors = anchors[tree.leaves]

    starts = np.zeros(len(rows), np.int64)
    ends = np.zeros(len(rows), np.int64)
    active = np.arange(len(rows))
    left_context = np.zeros(len(rows), np.int64)
    for lead in range(max_lead + 1):
        group_keys = tree.nodes_at(length - lead)[active] << 32 | left_context
        _, group_ids, counts = np.unique(
            group_keys, return_inverse=True, return_counts=True
        )
        repeated = active[counts[group_ids] > 1]
        starts[repeated] = anchors[repeated] - lead
        ends[repeated] = np.maximum(ends[repeated], starts[repeated] + length)

        can_extend_left = anchors[active] > lead
        active = active[can_extend_left]
        context_keys = (
            left_context[can_extend_left] << 32 | symbols[suffixes[active] - lead - 1]
        )
        left_context = np.unique(context_keys, return_inverse=True)[1]
    has_repeat = ends > 0
    return rows[has_repeat], starts[has_repeat], ends[has_repeat]
