"""Distributed BM25 nearest-neighbour search for packing a multi-shard corpus into context windows.

Each window is filled with the top-ranked unused neighbours of its seed document. The seed is known
only once the previous window is full, so many chains of windows are built in parallel. Each pass
ranks all unused documents for the seeds of all chains. The chains are then filled in order, and a
chain whose candidates were assigned to other chains retries in the next pass.

A document's total term weight is an upper bound on its score, so it is skipped for seeds that
already have enough hits above that bound. A prefilter prunes most other pairs with a tighter bound.
Seeds and documents are also clustered, because those in different clusters share few terms. The
rankings remain exact, and their cost remains quadratic in the corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
)
from glucostride.llm.bm25 import CorpusStatistics, TextClusters, QueryBatch
from glucostride.llm.frames import stored
from glucostride.llm.texts import binary_array, chunks, flat_bytes, settle_worker
from glucostride.operators.joins import union_all
from glucostride.workspace import cached

_WINDOWS_PER_CHAIN = 16
# These limit memory usage per pass. Work that doesn't fit is deferred to the next pass.
_CHAINS_AT_ONCE = 4096
_HITS_AT_ONCE = 4_000_000
_BYTES_PER_BATCH = 12_000_000
_DOCUMENTS_AT_ONCE = 512
_CLUSTERING_SAMPLE_SIZE = 1024
# Minimum number of documents needed to estimate which terms are common in a cluster.
_DOCUMENTS_TO_SUIT = 200
# Filtering scores by threshold only pays off if at most this fraction of them passes.
_SHARE_WORTH_PICKING = 0.2
# A hit packs a 31-bit score above the inverted document number, so larger values rank higher.
_NUMBER_BITS = 33
_MAX_DOC_NUMBER = 2**_NUMBER_BITS - 1
# Sums above this may be rounded up in float32.
_MAX_EXACT_SCORE = 2**24
_NARROWED_SCHEMA = (
    "number bigint, terms binary, weights binary, kind bigint, total bigint"
)


@dataclass
class _Chain:
    shard: int
    seed: int = 0
    filled: int = 0
    numbers: list[int] = field(default_factory=list)

    def add(self, number: int, length: int, window: int) -> bool:
        """Append a document and return whether it completes a window."""
        self.numbers.append(number)
        end = self.filled + length
        if self.filled == 0 or end > window:
            self.seed = number
        self.filled = end % window
        return end >= window


@dataclass(frozen=True)
class CorpusIndex:
    """Materialized `documents` with `number`, `doc_tokens`, unique `terms` and 16-bit `weights`."""

    documents: DataFrame
    statistics: CorpusStatistics
    id_type: np.dtype
    kinds: TextClusters | None = None

    def lengths(self) -> np.ndarray:
        """Return token counts indexed by document number, with 0 for gaps in the numbering."""
        doc_numbers, token_counts = (
            self.documents.select("number", "doc_tokens").toArrow().columns
        )
        return np.bincount(doc_numbers.to_numpy(), token_counts.to_numpy()).astype(
            np.int64
        )

    @contextmanager
    def narrowed(self, unused: np.ndarray) -> Iterator["CorpusIndex"]:
        """Yield an index of the `unused` documents, cached on the executors for the `with` block.

        Partitions are sorted by descending total weight so that each task finds most hits early.
        Clusters are fitted on a sample of the documents and do not affect the rankings.
        """
        bitmap = np.packbits(unused)
        id_type = self.id_type
        sample = self.documents.select("terms").head(_CLUSTERING_SAMPLE_SIZE)
        clusters = TextClusters(
            [np.frombuffer(row.terms, id_type) for row in sample], self.statistics
        )

        def filter_and_cluster(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _filter_by_bitmap(batches, bitmap):
                clustered = chunk.append_column(
                    "kind", pa.array(clusters.of(*_terms(chunk, id_type)))
                )
                yield clustered.append_column("total", pa.array(_total_weights(chunk)))

        n_tasks = self.documents.sparkSession.sparkContext.defaultParallelism
        terms_df = self.documents.select("number", "terms", "weights").coalesce(n_tasks)
        sorted_df = terms_df.mapInArrow(
            filter_and_cluster, _NARROWED_SCHEMA
        ).sortWithinPartitions(F.desc("total"))
        with cached(sorted_df.drop("total")) as unused_df:
            yield replace(self, documents=unused_df, kinds=clusters)

    def queries(self, seeds: list[int], query_terms: int | None) -> list[np.ndarray]:
        """Return each seed's terms, limited to the top `query_terms` by weight if set."""
        seeds_df = self.documents.filter(f"number IN ({','.join(map(str, seeds))})")
        terms_by_seed = {}
        for number, terms, weights in seeds_df.select(
            "number", "terms", "weights"
        ).collect():
            terms_by_seed[number] = np.frombuffer(terms, self.id_type)
            if query_terms is not None:
                weight_order = np.argsort(
                    ~np.frombuffer(weights, np.uint16), kind="stable"
                )
                terms_by_seed[number] = terms_by_seed[number][
                    weight_order[:query_terms]
                ]
        return [terms_by_seed[seed] for seed in seeds]

    def rankings(
        self, queries: list[np.ndarray], unused: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the exact top-ranked `unused` document numbers per query on a narrowed index."""
        sc = self.documents.sparkSession.sparkContext
        n_tasks = sc.defaultParallelism
        statistics = self.statistics
        id_type = self.id_type
        depth = max(_HITS_AT_ONCE // (n_tasks * len(queries)), 1)
        unique_queries, inverse_indices = _deduplicate_queries(queries)
        terms = np.concatenate(unique_queries)
        offsets = lengths_to_offsets([*map(len, unique_queries)])
        search_broadcast = sc.broadcast(
            (terms, offsets, self.kinds, np.packbits(unused))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settle_worker()
            terms, offsets, clusters, bitmap = search_broadcast.value
            task_queries = [
                terms[start:end] for start, end in pairwise(offsets.tolist())
            ]
            best, n_ranked = _search_clusters(
                _group_by_cluster(batches, bitmap),
                task_queries,
                clusters.of(terms, offsets),
                depth,
                statistics,
                id_type,
            )
            # If a task's results are truncated, the ranking may be incomplete below its lowest hit.
            cutoff = (
                best.min(axis=1)
                if n_ranked > depth
                else np.zeros(len(task_queries), np.uint64)
            )
            hits = binary_array(
                best.flatten(), np.arange(len(task_queries) + 1) * best.shape[1]
            )
            yield pa.record_batch({"hits": hits, "floor": cutoff.view(np.int64)})

        postings_df = self.documents.coalesce(n_tasks)
        # One row per task and unique query, ordered by task.
        hits, cutoffs = (
            postings_df.mapInArrow(search_partition, "hits binary, floor bigint")
            .toArrow()
            .columns
        )
        search_broadcast.destroy()
        cutoffs = (
            cutoffs.to_numpy()
            .view(np.uint64)
            .reshape(-1, len(unique_queries))
            .max(axis=0)
        )
        rows = []
        for data, bounds in map(flat_bytes, hits.chunks):
            rows += [data[start:end] for start, end in pairwise(bounds.tolist())]
        for query_idx in inverse_indices:
            merged = np.concatenate(rows[query_idx :: len(unique_queries)]).view(
                np.uint64
            )
            merged.sort()
            exact_hits = merged[merged.searchsorted(cutoffs[query_idx]) :]
            yield (~exact_hits & _MAX_DOC_NUMBER).view(np.int64)[::-1]


def build_document_chains(
    index: CorpusIndex, n_shards: int, window: int, query_terms: int | None
) -> DataFrame:
    """Assign each document `number` a `shard`, a `chain` and a sort position (`turn`)."""
    spark = index.documents.sparkSession
    lengths = index.lengths()
    unused = lengths > 0
    tokens_per_shard = -(-int(lengths.sum()) // n_shards)
    remaining_capacity = [tokens_per_shard] * n_shards
    chains_per_shard = min(
        -(-tokens_per_shard // (_WINDOWS_PER_CHAIN * window)), _CHAINS_AT_ONCE
    )

    def assign_document(chain: _Chain, number: int) -> bool:
        unused[number], length = False, int(lengths[number])
        remaining_capacity[chain.shard] -= length
        return chain.add(int(number), length, window)

    def seed_chains(chains: list[_Chain]) -> list[_Chain]:
        """Seed empty windows and return the active chains. New seeds are not reserved."""
        eligible = (
            [chain for chain in chains if remaining_capacity[chain.shard] > 0]
            if unused.any()
            else []
        )
        new_seeds = list(
            zip((c for c in eligible if not c.filled), np.flatnonzero(unused))
        )
        for chain, number in new_seeds:
            chain.seed = int(number)
        return [chain for chain in eligible if chain.filled] + [
            chain for chain, _ in new_seeds
        ]

    def fill_window(chain: _Chain, ranking: np.ndarray) -> None:
        if not chain.filled:
            if not unused[chain.seed]:
                return
            ranking = np.append(chain.seed, ranking[ranking != chain.seed])
        for number in ranking[unused[ranking]]:
            if remaining_capacity[chain.shard] <= 0 or assign_document(chain, number):
                return

    assignment_dfs = []
    shards_per_batch = _CHAINS_AT_ONCE // chains_per_shard
    for first_shard in range(0, n_shards, shards_per_batch):
        shards = range(first_shard, min(first_shard + shards_per_batch, n_shards))
        chains = [_Chain(shard) for _ in range(chains_per_shard) for shard in shards]
        with index.narrowed(unused) as remaining_index:
            while active_chains := seed_chains(chains):
                queries = remaining_index.queries(
                    [chain.seed for chain in active_chains], query_terms
                )
                for chain, ranking in zip(
                    active_chains, remaining_index.rankings(queries, unused)
                ):
                    fill_window(chain, ranking)
                pa.default_memory_pool().release_unused()
        if any(chain.numbers for chain in chains):
            assignment_dfs.append(
                stored(spark.createDataFrame(_build_assignment_table(chains)))
            )
    return union_all(assignment_dfs)


def _deduplicate_queries(
    queries: list[np.ndarray],
) -> tuple[list[np.ndarray], list[int]]:
    """Return the unique queries and each input query's index into them."""
    unique_queries = {query.tobytes(): query for query in queries}
    index_by_key = {key: i for i, key in enumerate(unique_queries)}
    return list(unique_queries.values()), [
        index_by_key[query.tobytes()] for query in queries
    ]


def _filter_by_bitmap(
    batches: Iterator[pa.RecordBatch], bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of the documents whose numbers are set in the packed `bitmap`."""
    is_set = np.unpackbits(bitmap).view(bool)
    for chunk in chunks(batches, "terms"):
        yield chunk.filter(is_set[chunk["number"].to_numpy()])


def _group_by_cluster(
    batches: Iterator[pa.RecordBatch], bitmap: np.ndarray
) -> Iterator[dict[int, pa.RecordBatch]]:
    """Yield the documents set in `bitmap` grouped by cluster, buffering to avoid small groups."""
    is_set = np.unpackbits(bitmap).view(bool)
    buffers = defaultdict(list)
    buffered_bytes = 0
    for chunk in chunks(batches, "terms"):
        cluster_ids = np.where(
            is_set[chunk["number"].to_numpy()], chunk["kind"].to_numpy(), -1
        )
        for cluster in np.unique(cluster_ids[cluster_ids >= 0]).tolist():
            buffers[cluster].append(chunk.filter(cluster_ids == cluster))
            buffered_bytes += buffers[cluster][-1].nbytes
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield {
                cluster: pa.concat_batches(buffers.pop(cluster))
                for cluster in list(buffers)
            }
            buffered_bytes = 0
    yield {
        cluster: pa.concat_batches(buffers.pop(cluster)) for cluster in list(buffers)
    }


def _search_clusters(
    documents: Iterator[dict[int, pa.RecordBatch]],
    queries: list[np.ndarray],
    kinds: np.ndarray,
    depth: int,
    statistics: CorpusStatistics,
    id_type: np.dtype,
) -> tuple[np.ndarray, int]:
    """Search each cluster and return the top `depth` hits per query and the document count."""
    cluster_order = np.argsort(kinds)
    batch = QueryBatch(
        [queries[i] for i in cluster_order], statistics, kinds[cluster_order]
    )
    best = np.zeros((len(queries), 0), np.uint64)
    n_ranked = 0
    tuned_batches = {}
    for groups in documents:
        # Search each query's own cluster first, so its hits prune most documents in other clusters.
        phases = [[True, False]] if n_ranked else [[True], [False]]
        n_ranked += sum(map(len, groups.values()))
        for phase, (cluster, cluster_docs) in product(phases, groups.items()):
            if cluster not in tuned_batches and len(cluster_docs) >= _DOCUMENTS_TO_SUIT:
                sample = cluster_docs.take(
                    np.arange(
                        0,
                        len(cluster_docs),
                        -(-len(cluster_docs) // _CLUSTERING_SAMPLE_SIZE),
                    )
                )
                terms, weights, offsets = _decode_weighted_terms(sample, id_type)
                tuned_batches[cluster] = batch.suited_to(terms, offsets, weights)
            cluster_batch = tuned_batches.get(cluster, batch)
            query_mask = np.isin(kinds[cluster_order] == cluster, phase)
            best = _update_top_hits(
                best,
                min(depth, n_ranked),
                cluster_batch,
                cluster_docs,
                id_type,
                query_mask,
            )
    return best[np.argsort(cluster_order)], n_ranked


def _update_top_hits(
    best: np.ndarray,
    depth: int,
    batch: QueryBatch,
    documents: pa.RecordBatch,
    id_type: np.dtype,
    query_mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Update each query's top `depth` hits with `documents`, keeping the lowest hit first.

    Missing hits are padded with sentinels. Queries outside `query_mask` keep their existing hits.
    """
    if best.shape[1] < depth:
        best = np.hstack([_make_sentinel_hits(len(best), depth - best.shape[1]), best])
    sub_batch = batch
    in_sub_batch = np.ones(len(best), bool)
    for block, upper_bound in _iter_blocks_by_weight_desc(documents):
        min_scores = (best[:, 0] >> _NUMBER_BITS).astype(np.uint32).view(np.float32)
        thresholds = np.where(query_mask, min_scores, np.inf)
        needs_full_scan = query_mask & (min_scores <= upper_bound)
        if not needs_full_scan.any():
            break
        doc_numbers = block["number"].to_numpy()
        weighted_terms = _decode_weighted_terms(block, id_type)
        if upper_bound <= _MAX_EXACT_SCORE:
            needs_full_scan, query_idx, doc_idx = batch.screen.sift(
                *weighted_terms, thresholds
            )
            if len(query_idx):
                scores = batch.screen.pair_scores(*weighted_terms, query_idx, doc_idx)
                is_hit = scores >= thresholds[query_idx]
                _merge_hits(
                    best,
                    *_group_hits_by_query(
                        query_idx[is_hit],
                        _encode_hits(scores, doc_numbers[doc_idx])[is_hit],
                    ),
                )
        if needs_full_scan.any():
            if (needs_full_scan & ~in_sub_batch).any():
                sub_batch = batch
                in_sub_batch = np.ones(len(best), bool)
            if (in_sub_batch & ~needs_full_scan).any():
                sub_batch = sub_batch.among(needs_full_scan[in_sub_batch])
                in_sub_batch = needs_full_scan
            hit_rows, hits = _find_candidate_hits(
                sub_batch.scores(*weighted_terms), doc_numbers, thresholds[in_sub_batch]
            )
            _merge_hits(best, np.flatnonzero(in_sub_batch)[hit_rows], hits)
    return best


def _iter_blocks_by_weight_desc(
    documents: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, float]]:
    """Yield document blocks by descending total weight, each with an upper bound on its scores."""
    totals = _total_weights(documents)
    order = np.argsort(-totals)
    for start in range(0, len(order), _DOCUMENTS_AT_ONCE):
        max_weight = int(totals[order[start]])
        upper_bound = max_weight if max_weight <= _MAX_EXACT_SCORE else np.inf
        yield documents.take(order[start : start + _DOCUMENTS_AT_ONCE]), upper_bound


def _total_weights(documents: pa.RecordBatch) -> np.ndarray:
    weights, offsets = flat_bytes(documents["weights"])
    return row_sums(weights.view(np.uint16), offsets // 2)


def _terms(
    documents: pa.RecordBatch, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    terms, offsets = flat_bytes(documents["terms"])
    return terms.view(id_type), offsets // id_type.itemsize


def _decode_weighted_terms(
    documents: pa.RecordBatch, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, offsets = _terms(documents, id_type)
    weights, _ = flat_bytes(documents["weights"])
    return terms.astype(int), weights.view(np.uint16), offsets


def _encode_hits(scores: np.ndarray, doc_numbers: np.ndarray) -> np.ndarray:
    hits = scores.view(np.uint32).astype(np.uint64, order="C")
    hits <<= _NUMBER_BITS
    hits |= (_MAX_DOC_NUMBER - doc_numbers).astype(np.uint64)
    return hits


def _find_candidate_hits(
    scores: np.ndarray, doc_numbers: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query indices and their rows of hits, a superset of those meeting `thresholds`."""
    candidates = scores.T >= thresholds
    if np.count_nonzero(candidates) > _SHARE_WORTH_PICKING * candidates.size:
        return np.arange(len(scores)), _encode_hits(scores, doc_numbers)
    candidates = np.flatnonzero(candidates)
    doc_idx = candidates // len(scores)
    query_idx = (candidates - doc_idx * len(scores)).astype(
        np.min_scalar_type(len(scores))
    )
    hits = _encode_hits(scores.T.take(candidates), doc_numbers.take(doc_idx))
    query_order = np.argsort(query_idx, kind="stable")
    return _group_hits_by_query(query_idx.take(query_order), hits.take(query_order))


def _group_hits_by_query(
    query_idx: np.ndarray, flat_hits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query index and a sentinel-padded row of hits for each run in `query_idx`."""
    starts = run_starts(query_idx)
    counts = np.diff(starts, append=len(query_idx))
    hits = _make_sentinel_hits(len(starts), counts.max(initial=0))
    hits.reshape(-1)[
        concat_ranges(np.arange(len(starts)) * hits.shape[1], counts)
    ] = flat_hits
    return query_idx[starts], hits


def _make_sentinel_hits(n_rows: int, width: int) -> np.ndarray:
    """Return rows of sentinels below any real hit. Values differ because ties partition slowly."""
    return np.tile(np.arange(width, dtype=np.uint64), (n_rows, 1))


def _merge_hits(best: np.ndarray, query_idx: np.ndarray, hits: np.ndarray) -> None:
    """Merge `hits` in place into the top-k rows `best[query_idx]`, keeping the lowest hit first."""
    merged = np.hstack([best[query_idx], hits])
    merged.partition(hits.shape[1])
    best[query_idx] = merged[:, hits.shape[1] :]


def _build_assignment_table(chains: list[_Chain]) -> pa.Table:
    sizes = [len(chain.numbers) for chain in chains]
    return pa.table(
        {
            "number": [number for chain in chains for number in chain.numbers],
            "shard": np.repeat([chain.shard for chain in chains], sizes),
            "chain": np.repeat(np.arange(len(chains)), sizes),
            "turn": np.arange(sum(sizes)),
        }
    )
