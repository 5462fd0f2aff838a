"""Document fingerprinting with closed syncmers as anchors.

A k-mer (a substring of `k` bytes) is a closed syncmer if its minimum s-mer is at the first or last
position. Selection depends only on the k-mer itself, so an edit affects only the anchors it
overlaps, and any two texts with a common substring of `2k - s - 1` bytes share an anchor.

A fingerprint stores the anchors in order, each encoded as a one-byte gap from the previous anchor
followed by a four-byte little-endian hash.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.llm import arrays
from glucostride.llm.texts import binary_array, byte_lengths, flat_bytes, make_text_udf

ANCHOR = np.dtype([("gap", "u1"), ("hash", "<u4")])

# Anchor selection is context-independent, so texts are scanned in chunks that fit in the CPU cache.
_SCAN_BYTES = 32_768
_MATCH_CHUNK_BYTES = 128 * 1024


def fingerprint(text: Column, k: int = 24, s: int = 6) -> Column:
    """Compute a text's binary fingerprint. About `2 / (k - s + 1)` of its k-mers are anchors.

    A text too short to contain a syncmer gets a single anchor; null or empty text gets none. If
    several s-mers tie for the minimum, the k-mer is selected when any of them is at either end.
    """
    if not 0 < s < k <= s + 255:
        raise ValueError("s must be positive, and from 1 to 255 less than k")
    return make_text_udf(lambda texts: _compute_fingerprints(texts, k, s), "binary")(
        text
    )


def fingerprint_documents(docs: DataFrame, k: int = 24, s: int = 6) -> DataFrame:
    """Return each row's `doc_id` and the deterministic `fingerprint` of its `text`.

    Null IDs and duplicate rows are preserved. Empty input returns no rows, and other columns are
    ignored.
    """
    return docs.select("doc_id", fingerprint(F.col("text"), k, s).alias("fingerprint"))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction (0 to 1) of anchors in two fingerprints that match by position.

    The n-th occurrence of a hash is paired with its n-th occurrence in the other fingerprint. A
    pair matches if both positions are equal or if it has the same shift as an adjacent pair. This
    counts moved passages but ignores isolated k-mer matches. Null is treated as empty, and two
    empty fingerprints have similarity 1.
    """
    return F.arrow_udf(_compute_similarities, "double")(first, second)


def _compute_fingerprints(texts: pa.Array, k: int, s: int) -> pa.Array:
    data, offsets = flat_bytes(texts)
    positions, hashes = _find_closed_syncmers(data, k, s)
    rows = np.searchsorted(offsets, positions, "right") - 1
    fits_in_row = positions + k <= offsets[rows + 1]
    positions = positions[fits_in_row]
    hashes = hashes[fits_in_row]
    rows = rows[fits_in_row]
    anchors = np.zeros(len(positions), ANCHOR)
    anchors["hash"] = hashes
    anchors["gap"] = np.minimum(
        np.diff(positions, prepend=0), positions - offsets[rows]
    )

    bounds = np.searchsorted(positions, offsets)
    unanchored = np.flatnonzero((np.diff(bounds) == 0) & (np.diff(offsets) > 0))
    fallbacks = np.array(
        [(0, zlib.crc32(data[offsets[n] : offsets[n + 1]])) for n in unanchored], ANCHOR
    )
    shifts = np.searchsorted(unanchored, np.arange(len(bounds)))
    return binary_array(
        np.insert(anchors, bounds[unanchored], fallbacks), bounds + shifts
    )


def _find_closed_syncmers(
    data: np.ndarray, k: int, s: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each closed syncmer in `data`."""
    byte_hashes = arrays.mix64(np.arange(1, 257, dtype=np.uint64))
    positions = [np.zeros(0, np.int64)]
    hashes = [np.zeros(0, np.uint32)]
    for start in range(0, len(data) - k + 1, _SCAN_BYTES):
        hasher = arrays.RollingHash(
            byte_hashes.take(data[start : start + _SCAN_BYTES + k - 1])
        )
        smers = hasher.windows(s)
        minima = arrays.sliding_minimum(smers, k - s + 1)
        syncmers = np.flatnonzero(
            (smers[: len(minima)] == minima) | (smers[k - s :] == minima)
        )
        positions.append(syncmers + start)
        hashes.append(arrays.mix64(hasher.at(syncmers, k)).astype(np.uint32))
    return np.concatenate(positions), np.concatenate(hashes)


def _compute_similarities(first: pa.Array, second: pa.Array) -> pa.Array:
    similarities = np.ones(len(first))
    for rows in arrays.slices_of_size(
        byte_lengths(first) + byte_lengths(second), _MATCH_CHUNK_BYTES
    ):
        left = _Anchors(first[rows])
        right = _Anchors(second[rows])
        n_anchors = np.diff(left.offsets) + np.diff(right.offsets)
        np.divide(
            2 * left.matches(right),
            n_anchors,
            out=similarities[rows],
            where=n_anchors > 0,
        )
    return pa.array(similarities)


class _Anchors:
    """Decoded anchors for a batch of fingerprints, indexed by row and hash."""

    def __init__(self, fingerprints: pa.Array):
        data, offsets = flat_bytes(fingerprints.fill_null(b""))
        anchors = data.view(ANCHOR)
        self.offsets = offsets // ANCHOR.itemsize
        self.rows = arrays.offsets_to_row_indices(self.offsets)
        cumulative_gaps = arrays.lengths_to_offsets(anchors["gap"])
        self.positions = cumulative_gaps[1:] - cumulative_gaps[self.offsets[self.rows]]
        keys = self.rows << 32 | anchors["hash"]
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def matches(self, other: "_Anchors") -> np.ndarray:
        """Count the anchors in each row that match an anchor in the same row of `other`."""
        occurrence = np.arange(len(self.keys)) - np.searchsorted(self.keys, self.keys)
        lookup_indices = np.searchsorted(other.keys, self.keys) + occurrence
        has_pair = (
            np.append(other.keys, -1).take(lookup_indices, mode="clip") == self.keys
        )
        other_indices = np.full(len(self.keys), -1)
        other_indices[self.order[has_pair]] = other.order[lookup_indices[has_pair]]

        paired = np.flatnonzero(other_indices >= 0)
        rows = self.rows[paired]
        shifts = self.positions[paired] - other.positions[other_indices[paired]]
        same_shift = (rows[1:] == rows[:-1]) & (shifts[1:] == shifts[:-1])
        is_match = shifts == 0
        is_match[1:] |= same_shift
        is_match[:-1] |= same_shift
        return np.bincount(rows[is_match], minlength=len(self.offsets) - 1)
