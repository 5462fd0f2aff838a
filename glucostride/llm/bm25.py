"""Per-shard inverted index with BM25 weights, and batched query scoring."""

from copy import copy
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from glucostride.llm.arrays import (
    unique_counts,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
    slices_of_size,
)
from glucostride.llm.screening import Screen

# Standard BM25 parameters: term frequency saturation and document length normalization.
_K1 = 1.2
_B = 0.75
# Weights are stored as fixed-point integers so that sums don't depend on the order of addition.
_WEIGHT_SCALE = 1024
# A term shared by at least this fraction of query-document pairs is cheaper in a matrix product.
_DENSE_FRACTION = 0.002
_MAX_DENSE_TERMS = 2048
# Up to this many queries, selecting terms for each matrix costs more than multiplying by all terms.
_QUERIES_PER_MATRIX = 64
_POSTINGS_PER_BATCH = 250_000
# Texts are clustered by their highest-weighted terms. This saves time without affecting scores.
_MAX_CLUSTERS = 8
_QUERIES_PER_CLUSTER = 128
_N_CLUSTERING_TERMS = 512
_KMEANS_ITERATIONS = 20


@dataclass(frozen=True)
class CorpusStatistics:
    """BM25 statistics computed over the whole corpus, so scores are independent of sharding."""

    n_documents: int
    mean_length: float
    document_frequency: np.ndarray

    def idf(self) -> np.ndarray:
        doc_freq = self.document_frequency
        return np.log1p((self.n_documents - doc_freq + 0.5) / (doc_freq + 0.5))


def term_frequencies(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (document, term) pairs and their counts, sorted by document."""
    n_documents = len(offsets) - 1
    term_bits = int(terms.max(initial=0)).bit_length()
    pair_dtype = np.int32 if n_documents << term_bits < 2**31 else np.int64
    pairs = np.repeat(
        np.arange(n_documents, dtype=pair_dtype) << term_bits, np.diff(offsets)
    )
    pairs |= terms
    pairs, counts = unique_counts(pairs)
    return (
        (pairs >> term_bits).astype(np.int64),
        (pairs & 2**term_bits - 1).astype(terms.dtype),
        counts,
    )


def count_terms(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct terms, their term frequencies, and the document offsets."""
    doc_indices, distinct_terms, counts = term_frequencies(terms, offsets)
    return distinct_terms, counts, np.searchsorted(doc_indices, np.arange(len(offsets)))


class InvertedIndex:
    """Posting lists for documents given as a flat array of integer `terms` and their `offsets`.

    If `counts` is given, it holds the term frequencies, and each document's terms must already be
    distinct and in ascending order.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        statistics: CorpusStatistics,
        counts: np.ndarray | None = None,
    ):
        if counts is None:
            terms, counts, offsets = count_terms(terms, offsets)
        self._terms = terms
        self._term_offsets = offsets
        self.lengths = row_sums(counts, offsets)
        length_norm = _K1 * (1 - _B + _B * self.lengths / statistics.mean_length)
        saturated_tf = (
            counts * (_K1 + 1) / (counts + np.repeat(length_norm, np.diff(offsets)))
        )
        self._weights = (statistics.idf().take(terms) * saturated_tf).astype(np.float32)

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document indices and weights sorted by term, and the offsets of the posting lists."""
        by_term = np.argsort(self._terms, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self._terms))
        return (
            offsets_to_row_indices(self._term_offsets)[by_term],
            self._weights[by_term],
            offsets,
        )

    def weighted_terms(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's distinct terms, their uint16 weights, and the document offsets."""
        weights = np.rint(self._weights * _WEIGHT_SCALE).astype(np.uint16)
        return self._terms, weights, self._term_offsets

    def key_terms(self, doc_index: int, count: int | None) -> np.ndarray:
        """Return a document's top `count` terms by weight, or all its terms if `count` is None."""
        doc_slice = slice(*self._term_offsets[doc_index : doc_index + 2])
        top_indices = np.argsort(-self._weights[doc_slice], kind="stable")[:count]
        return self._terms[doc_slice][top_indices].astype(np.int64)

    def scores(self, query: np.ndarray) -> np.ndarray:
        """Return every document's BM25 score. Query terms must be distinct and in the index."""
        doc_indices, weights, offsets = self._postings
        postings = concat_ranges(offsets[query], offsets[query + 1] - offsets[query])
        return np.bincount(doc_indices[postings], weights[postings], len(self.lengths))


class TextClusters:
    """K-means clusters of texts with similar vocabulary (e.g. by language), fitted on queries."""

    def __init__(self, queries: list[np.ndarray], statistics: CorpusStatistics):
        terms = np.concatenate(queries)
        offsets = lengths_to_offsets([*map(len, queries)])
        query_freq = np.bincount(terms, minlength=len(statistics.document_frequency))
        feature_terms = np.argsort(-query_freq * statistics.idf())[:_N_CLUSTERING_TERMS]
        self._column = np.full(len(query_freq), _N_CLUSTERING_TERMS, np.int32)
        self._column[feature_terms] = np.arange(len(feature_terms))
        vectors = self._points(terms, offsets)
        n_clusters = min(-(-len(queries) // _QUERIES_PER_CLUSTER), _MAX_CLUSTERS)
        labels = np.arange(len(queries)) * n_clusters // len(queries)
        for _ in range(_KMEANS_ITERATIONS):
            sums = (labels == np.unique(labels)[:, None]).astype(np.float32) @ vectors
            self._centres = sums / np.maximum(
                np.linalg.norm(sums, axis=1, keepdims=True), 1
            )
            labels = np.argmax(vectors @ self._centres.T, axis=1)
        self.of_queries: np.ndarray = labels

    def of(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the cluster label of each text from its distinct terms."""
        return np.argmax(self._points(terms, offsets) @ self._centres.T, axis=1)

    def _points(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(offsets) - 1, _N_CLUSTERING_TERMS + 1), np.float32)
        flat_indices = np.repeat(
            np.arange(0, vectors.size, vectors.shape[1]), np.diff(offsets)
        )
        flat_indices += self._column.take(terms)
        vectors.reshape(-1)[flat_indices] = 1
        return vectors[:, :-1]


class QueryBatch:
    """A batch of queries, each an array of distinct terms.

    Frequent terms are scored by dense matrix multiplication and the rest through posting lists.
    Each run of consecutive queries with the same cluster label in `kinds` has its own matrix of the
    terms frequent in that run. The batch's `screen` identifies scores that can be skipped.
    """

    def __init__(
        self,
        queries: list[np.ndarray],
        statistics: CorpusStatistics,
        kinds: np.ndarray | None = None,
    ):
        terms = np.concatenate(queries)
        offsets = lengths_to_offsets([*map(len, queries)])
        self._queries = queries
        self._runs = np.append(
            [0] if kinds is None else run_starts(kinds), len(queries)
        )
        doc_freq = statistics.document_frequency
        runs = np.split(terms, offsets[self._runs[1:-1]])
        query_freq = np.array(
            [np.bincount(run, minlength=len(doc_freq)) for run in runs]
        )
        # Only terms that occur in a query have a posting list; `_list` maps each term to its list.
        is_query_term = query_freq.any(axis=0)
        self._terms = np.flatnonzero(is_query_term)
        self._list = np.cumsum(is_query_term) - 1
        self._n_terms, self._asked = len(doc_freq), query_freq.take(self._terms, axis=1)
        # Sort query ids by term. The stable sort keeps them in run order within each term.
        query_ids = np.arange(len(queries), dtype=np.min_scalar_type(len(queries)))
        self._askers = np.repeat(query_ids, np.diff(offsets)).take(
            np.argsort(terms, kind="stable")
        )
        doc_fraction = doc_freq / statistics.n_documents
        self._lay_out(doc_fraction[self._terms])
        self.screen: Screen | None = Screen(
            terms, offsets, doc_fraction, statistics.idf()
        )

    def suited_to(
        self, terms: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None = None
    ) -> "QueryBatch":
        """Return a copy of the batch tuned for documents with a similar term distribution."""
        tuned = copy(self)
        doc_freq = np.bincount(terms, minlength=self._n_terms)
        tuned._lay_out(doc_freq[self._terms] / (len(offsets) - 1))
        tuned.screen = self.screen.suited_to(terms, weights)
        return tuned

    def among(self, query_mask: np.ndarray) -> "QueryBatch":
        """Return the queries selected by `query_mask` as a scoring-only batch with no screen."""
        subset = copy(self)
        new_positions = lengths_to_offsets(query_mask)
        subset.screen = None
        subset._queries = [
            self._queries[i] for i in np.flatnonzero(query_mask).tolist()
        ]
        if 0 < new_positions[-1] <= _QUERIES_PER_MATRIX:
            terms = np.flatnonzero(np.bincount(np.concatenate(subset._queries)) > 0)
            if len(terms) <= _MAX_DENSE_TERMS:
                subset._lay_out_whole(terms)
                return subset
        run_masks = np.split(query_mask, self._runs[1:-1])
        subset._runs = new_positions[self._runs]
        subset._matrices = [
            matrix if mask.all() else matrix[mask]
            for matrix, mask in zip(self._matrices, run_masks)
        ]
        id_map = np.where(query_mask, new_positions[:-1], len(query_mask)).astype(
            self._askers.dtype
        )
        remapped_ids = id_map.take(self._posted_queries)
        selected_postings = np.flatnonzero(remapped_ids < len(query_mask))
        subset._posted_queries = remapped_ids.take(selected_postings)
        subset._posting_offsets = np.searchsorted(
            selected_postings, self._posting_offsets
        )
        return subset

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the (query, document) score matrix for documents given as weighted terms."""
        terms = terms.astype(int, copy=False)
        weights = weights.astype(np.float32)
        n_documents = len(offsets) - 1
        n_queries = self._runs[-1]
        width = self._n_columns + 1
        # The last column is a placeholder for terms that are not in any query matrix.
        dense = np.zeros((n_documents, width), np.float32)
        flat_indices = np.repeat(np.arange(0, dense.size, width), np.diff(offsets))
        flat_indices += self._column.take(terms)
        dense.reshape(-1)[flat_indices] = weights
        # Keep each document's scores contiguous, because postings are added in document order.
        scores = np.empty((n_documents, n_queries), np.float32)
        for run, matrix, columns in zip(
            pairwise(self._runs), self._matrices, self._columns
        ):
            if len(matrix):
                is_prefix = columns.max(initial=-1) < len(columns)
                run_weights = (
                    dense[:, : len(columns)]
                    if is_prefix
                    else dense.take(columns, axis=1)
                )
                np.matmul(
                    run_weights, matrix.astype(np.float32).T, out=scores[:, slice(*run)]
                )
        if len(self._posted_queries):
            sparse = np.flatnonzero(self._is_posted().take(terms))
            self._add_postings(
                scores, flat_indices[sparse] // width, terms[sparse], weights[sparse]
            )
        return scores.T

    def _is_posted(self) -> np.ndarray:
        has_postings = np.zeros(self._n_terms, bool)
        has_postings[self._terms] = np.diff(self._posting_offsets) > 0
        return has_postings

    def _add_postings(
        self,
        scores: np.ndarray,
        documents: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each weight to its document's score for every query in the term's posting list."""
        list_ids = self._list.take(terms)
        row_starts = documents * scores.shape[1]
        starts = self._posting_offsets.take(list_ids)
        sizes = self._posting_offsets.take(list_ids + 1) - starts
        for batch in slices_of_size(sizes, _POSTINGS_PER_BATCH):
            flat_indices = np.repeat(row_starts[batch], sizes[batch])
            flat_indices += self._posted_queries.take(
                concat_ranges(starts[batch], sizes[batch])
            )
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                np.repeat(weights[batch], sizes[batch]),
            )

    def _lay_out_whole(self, terms: np.ndarray) -> None:
        """Build a single dense matrix covering all queries and all of their `terms`."""
        self._n_columns, self._column = len(terms), np.full(
            self._n_terms, len(terms), np.int32
        )
        self._runs, self._columns = np.array([0, len(self._queries)]), [
            np.arange(len(terms))
        ]
        self._column[terms] = self._columns[0]
        self._matrices = [np.zeros((len(self._queries), len(terms)), np.uint8)]
        for row, query in zip(self._matrices[0], self._queries):
            row[self._column.take(query)] = 1
        self._posting_offsets = np.zeros_like(self._posting_offsets)
        self._posted_queries = self._posted_queries[:0]

    def _lay_out(self, doc_fraction: np.ndarray) -> None:
        """Build each run's matrix, given the fraction of documents containing each query term."""
        list_sizes = self._asked.sum(axis=0)
        starts = lengths_to_offsets(list_sizes)[:-1]
        is_sparse = np.ones(len(self._askers), bool)
        self._matrices, frequent_by_run = [], []
        for (begin, end), query_freq in zip(pairwise(self._runs), self._asked):
            density = query_freq / (end - begin) * doc_fraction
            frequent = np.flatnonzero(density >= _DENSE_FRACTION)
            frequent = np.sort(
                frequent[np.argsort(-density[frequent])[:_MAX_DENSE_TERMS]]
            )
            postings = concat_ranges(starts[frequent], query_freq[frequent])
            flat_indices = np.repeat(
                np.arange(len(frequent)) * (end - begin) - begin, query_freq[frequent]
            )
            flat_indices += self._askers.take(postings)
            term_query_matrix = np.zeros((len(frequent), end - begin), np.uint8)
            term_query_matrix.reshape(-1)[flat_indices] = 1
            self._matrices.append(term_query_matrix.T.copy())
            is_sparse[postings] = False
            list_sizes[frequent] -= query_freq[frequent]
            starts += query_freq
            frequent_by_run.append(frequent)
        # Put the widest matrix's terms first so that its columns can be sliced without a copy.
        widest = max(frequent_by_run, key=len)
        dense = self._terms[
            np.append(widest, np.setdiff1d(np.concatenate(frequent_by_run), widest))
        ]
        self._n_columns, self._column = len(dense), np.full(
            self._n_terms, len(dense), np.int32
        )
        self._column[dense] = np.arange(len(dense))
        self._columns = [
            self._column[self._terms[frequent]] for frequent in frequent_by_run
        ]
        self._posting_offsets, self._posted_queries = (
            lengths_to_offsets(list_sizes),
            self._askers[is_sparse],
        )
