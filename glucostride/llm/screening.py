"""Prefilter query-document pairs at a fraction of the cost of exact scoring.

Terms are assigned to a small number of buckets. A document's weight in a bucket with no query terms
cannot contribute to its score, so the remaining weight is an upper bound on the score. More buckets
give a tighter bound but take longer. Pairs that meet the score threshold are never pruned.
"""

from copy import copy

import numpy as np

from glucostride.llm.arrays import offsets_to_row_indices, row_sums, slices_of_size
from glucostride.llm.texts import binary_array, flat_bytes

# Each width is half the previous one, so its buckets are pairwise sums of the previous level's.
_BUCKET_WIDTHS = (768, 384, 192, 96)
# Terms in more than this fraction of documents have low weight and would saturate query buckets.
_COMMON_SHARE = 0.4
# Margin for documents with below-average unmatched weight. Only affects which width is tried first.
_MARGIN = 0.17
# With fewer queries, exact scoring is faster than building the document buckets.
_MIN_QUERIES_FOR_PREFILTER = 128
# A full scan is cheaper for a query if more than this fraction of documents remain candidates.
_INDIVIDUAL_SCORING_FRACTION = 0.02
# Two documents share a float32, each using 12 of its 24 exact bits: 11 for a sum and 1 for a carry.
_MAX_STEPS = 2**11 - 1
_LANES = np.array([1, 2**12], np.int32)
_CARRY_BITS = _LANES * (_MAX_STEPS + 1)
_TERMS_PER_BATCH = 100_000


class Screen:
    """Upper-bound prefilter for a batch of queries.

    `terms` holds the flattened distinct terms of each query. `share` and `idf` give each term's
    relative and inverse document frequency.
    """

    def __init__(
        self, terms: np.ndarray, offsets: np.ndarray, share: np.ndarray, idf: np.ndarray
    ):
        n_queries = len(offsets) - 1
        query_idx = offsets_to_row_indices(offsets)
        max_width = _BUCKET_WIDTHS[0]
        selective_terms = np.flatnonzero((share > 0) & (share <= _COMMON_SHARE))
        # Common and unseen terms go into an extra last bucket, which is ignored.
        self._bucket = np.full(len(share), max_width)
        self._bucket[selective_terms[np.argsort(share[selective_terms])]] = (
            np.arange(len(selective_terms)) % max_width
        )
        empty_mask = np.ones((n_queries, max_width + 1), np.uint8)
        empty_mask[query_idx, self._bucket.take(terms)] = 0
        self._lacks = _fold_buckets(empty_mask, np.minimum)
        # Also store each query as a bitmap. Terms that appear in no query all map to bit 0.
        is_query_term = np.bincount(terms, minlength=len(share)) > 0
        self._place = (np.cumsum(is_query_term) * is_query_term).astype(
            np.min_scalar_type(is_query_term.sum())
        )
        self._has = np.zeros((n_queries, is_query_term.sum() // 8 + 1), np.uint8)
        bit_positions = self._place.take(terms)
        bit_masks = (0x80 >> (bit_positions & 7)).astype(np.uint8)
        np.add.at(
            self._has.reshape(-1),
            query_idx * self._has.shape[1] + (bit_positions >> 3),
            bit_masks,
        )
        self._expect(np.arange(len(share)), share * idf)

    def suited_to(self, terms: np.ndarray, weights: np.ndarray | None) -> "Screen":
        """Return a copy tuned for faster pruning of documents with similar weighted terms."""
        tuned = copy(self)
        tuned._expect(terms, weights)
        return tuned

    def sift(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the query-document pairs whose scores could meet `thresholds`.

        Return a mask of the queries that must be scored against every document, followed by the
        query indices and document indices of the remaining candidate pairs, grouped by query.
        """
        totals = row_sums(weights, offsets)
        upper_bound = max(int(totals.max()), 1)
        step = -(-upper_bound // _MAX_STEPS)
        slack = upper_bound - thresholds.astype(np.float64)
        query_levels = (self._expected >= slack / upper_bound).sum(axis=0) - 1
        is_feasible = slack >= 0
        if (
            np.count_nonzero(is_feasible & (query_levels >= 0))
            < _MIN_QUERIES_FOR_PREFILTER
        ):
            return is_feasible, *np.zeros((2, 0), int)
        buckets = _fold_buckets(self._buckets(terms, weights // step, offsets), np.add)
        weight_gaps = np.append(
            (upper_bound - totals) // step, np.full(len(totals) % 2, _MAX_STEPS)
        )
        weight_gaps = (weight_gaps.reshape(-1, 2) @ _LANES).astype(np.int32)
        pairs = []
        # Retry queries with too many candidates using more buckets. Level -1 means a full scan.
        for level in reversed(range(len(_BUCKET_WIDTHS))):
            query_idx = np.flatnonzero(is_feasible & (query_levels == level))
            deficits = (
                self._lacks[level][query_idx].astype(np.float32) @ buckets[level].T
            ).astype(np.int32)
            deficits += weight_gaps
            # Bias each lane so that it carries exactly when its score deficit exceeds the slack.
            deficits += ((_MAX_STEPS - slack[query_idx] // step) * _LANES.sum()).astype(
                np.int32
            )[:, None]
            deficits &= int(_CARRY_BITS.sum())
            is_dense, rows, doc_idx = _find_lanes_without_carry(deficits, len(totals))
            query_levels[query_idx] -= is_dense
            pairs.append([query_idx[rows], doc_idx])
        return is_feasible & (query_levels < 0), *np.hstack(pairs)

    def pair_scores(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        query_idx: np.ndarray,
        doc_idx: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact score of each `(query_idx[i], doc_idx[i])` pair."""
        bit_positions = binary_array(self._place.take(terms), offsets)
        doc_weights = binary_array(weights, offsets)
        sizes = np.diff(offsets).take(doc_idx)
        scores = np.empty(len(query_idx), np.float32)
        for chunk in slices_of_size(sizes, _TERMS_PER_BATCH):
            unique_queries, rows = np.unique(query_idx[chunk], return_inverse=True)
            has_term = np.unpackbits(self._has[unique_queries], axis=1)
            flat_idx = np.repeat(rows * has_term.shape[1], sizes[chunk])
            flat_idx += flat_bytes(bit_positions.take(doc_idx[chunk]))[0].view(
                self._place.dtype
            )
            weight_bytes, byte_offsets = flat_bytes(doc_weights.take(doc_idx[chunk]))
            scores[chunk] = row_sums(
                weight_bytes.view(np.uint16) * has_term.take(flat_idx),
                byte_offsets // 2,
            )
        return scores

    def _expect(self, terms: np.ndarray, weights: np.ndarray | None) -> None:
        """Store a conservative estimate of the unmatched weight fraction per width and query."""
        weights = np.bincount(self._bucket.take(terms), weights, _BUCKET_WIDTHS[0] + 1)
        fractions_by_level = _fold_buckets(
            (weights / (weights.sum() or 1)).astype(np.float32)[None], np.add
        )
        mean = np.array(
            [
                np.einsum("qb,b->q", empty_mask, fractions[0])
                for empty_mask, fractions in zip(self._lacks, fractions_by_level)
            ]
        )
        self._expected = mean - _MARGIN * np.sqrt(np.abs(mean * (1 - mean)))

    def _buckets(
        self, terms: np.ndarray, quantized_weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Sum each document's `quantized_weights` by bucket, packing two documents per row."""
        sizes = np.diff(offsets)
        doc_idx = np.arange(len(offsets) - 1)
        buckets = np.zeros((len(offsets) // 2, _BUCKET_WIDTHS[0] + 1), np.float32)
        flat_idx = np.repeat(doc_idx // 2 * buckets.shape[1], sizes)
        flat_idx += self._bucket.take(terms)
        shifted_weights = np.repeat(_LANES.astype(np.float32)[doc_idx % 2], sizes)
        shifted_weights *= quantized_weights
        np.add.at(buckets.reshape(-1), flat_idx, shifted_weights)
        return buckets


def _fold_buckets(buckets: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    """Return the bucket matrix at each width by repeatedly merging its halves with `combine`."""
    levels = [buckets[:, : _BUCKET_WIDTHS[0]]]
    for width in _BUCKET_WIDTHS[1:]:
        levels.append(combine(levels[-1][:, :width], levels[-1][:, width:]))
    return levels


def _find_lanes_without_carry(
    carries: np.ndarray, n_documents: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find candidate pairs, which are the lanes whose carry bit is unset.

    Return a mask of the rows with too many candidates, followed by the row indices and document
    indices of the candidates in all other rows.
    """
    flat_idx = np.flatnonzero(carries != int(_CARRY_BITS.sum()))
    counts = np.diff(
        np.searchsorted(flat_idx, np.arange(len(carries) + 1) * carries.shape[1])
    )
    is_dense = counts > _INDIVIDUAL_SCORING_FRACTION * n_documents
    flat_idx = flat_idx[np.repeat(~is_dense, counts)]
    positions, lanes = np.nonzero(carries.take(flat_idx)[:, None] & _CARRY_BITS == 0)
    rows, doc_idx = np.divmod(2 * flat_idx[positions] + lanes, 2 * carries.shape[1])
    in_bounds = doc_idx < n_documents
    return is_dense, rows[in_bounds], doc_idx[in_bounds]


def _query_bit_masks(query_idx: np.ndarray) -> np.ndarray:
    return np.uint8(1) << (query_idx & 7).astype(np.uint8)
