"""Pack documents into training sequences so that related documents share a context window.

The first document in a window is the seed. All unused documents in the corpus are ranked against it
with BM25, and the top results fill the window. A single-shard corpus is ordered in one task. For
larger corpora, the seed queries are broadcast to all shards.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from glucostride.llm.arrays import lengths_to_offsets, run_starts
from glucostride.llm.bm25 import CorpusStatistics, InvertedIndex, count_terms
from glucostride.llm.frames import SMALL_ARROW_BATCHES, stored
from glucostride.llm.neighbours import CorpusIndex, build_document_chains
from glucostride.llm.texts import (
    LARGE_CHUNK_BYTES,
    binary_array,
    chunks,
    flat_bytes,
    settle_worker,
)
from glucostride.llm.tokenizing import TextEncoder, worker_encoder
from glucostride.operators.joins import join_to
from glucostride.session import temporary_defaults

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
_ENCODED_SCHEMA = (
    "doc_id bigint, doc_tokens bigint, ids binary, terms binary, counts binary"
)
_INDEXED_SCHEMA = (
    "number bigint, row bigint, doc_tokens bigint, terms binary, weights binary"
)
_SEQUENCES_PER_SHARD = 2**32
# Computing term weights for one shard, or splitting it, takes less time than launching a task.
_SHARDS_PER_TASK = 4
# A duplicated doc_id is salted once its tokens exceed this fraction of a shard.
_MAX_FRACTION_PER_ID = 0.1


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    eod_id: int,
    window: int = 4096,
    shard_tokens: int = 1_500_000,
    query_terms: int | None = None,
) -> DataFrame:
    """Split documents (`doc_id`, `text`) into pieces packed into sequences of `window` tokens.

    Each document is tokenized and terminated with `eod_id`. Every token belongs to exactly one
    piece. A piece holds `length` tokens from position `start` of its document and is placed at
    `offset` in its sequence. Its token IDs are stored in `ids` as little-endian uint32. Only the
    last sequence of a shard can be partial. A seed's query is all its distinct tokens, or the top
    `query_terms` by weight if set.

    Null or empty text produces only `eod_id`, and long text spans multiple sequences. Every row is
    packed, including duplicates and rows with a null `doc_id`. Score ties are broken by position
    within the shard, which is sorted by `doc_id`. Empty input produces no pieces, and other columns
    are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    n_terms = max(TextEncoder(tokenizer_json).vocabulary_size, eod_id + 1)
    id_type = np.min_scalar_type(n_terms - 1)
    encoded_df = stored(_encode_documents(docs_df, tokenizer_json, eod_id, id_type))
    n_documents, n_tokens = encoded_df.agg(
        F.count("*"), F.zeroifnull(F.sum("doc_tokens"))
    ).first()
    n_shards = -(-n_tokens // shard_tokens)
    doc_frequency = _compute_document_frequency(encoded_df, n_terms, id_type)
    statistics = CorpusStatistics(
        n_documents, n_tokens / max(n_documents, 1), doc_frequency
    )

    def index_shard(shard: pa.Table) -> tuple[pa.Table, InvertedIndex]:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        terms, offsets = flat_bytes(shard["terms"].combine_chunks())
        counts, _ = flat_bytes(shard["counts"].combine_chunks())
        offsets = offsets // id_type.itemsize
        return shard, InvertedIndex(
            terms.view(id_type), offsets, statistics, counts.view("<u4")
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard, index = index_shard(shard)
        return _split_into_pieces(
            shard.take(compute_retrieval_order(index, window, query_terms)),
            window,
            id_type,
        )

    def compute_term_weights(shard: pa.Table) -> pa.Table:
        shard, index = index_shard(shard)
        terms, weights, offsets = index.weighted_terms()
        return pa.table(
            {
                "number": np.arange(len(shard)) * n_shards + shard["shard"][0].as_py(),
                **{name: shard[name] for name in ("row", "doc_tokens")},
                "terms": binary_array(terms, offsets),
                "weights": binary_array(weights, offsets),
            }
        )

    def split_shard(shard: pa.Table) -> pa.Table:
        return _split_into_pieces(shard.sort_by("turn"), window, id_type)

    def group_by_shard(df: DataFrame) -> GroupedData:
        n_cores = docs_df.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(-(-n_shards // _SHARDS_PER_TASK), min(n_shards, n_cores))
        keyed_df = df.withColumn("shard", F.col("shard").cast("int"))
        return keyed_df.repartitionById(n_tasks, "shard").groupBy("shard")

    if n_shards <= 1:
        single_shard_df = encoded_df.withColumns({"shard": F.lit(0), "chain": F.lit(0)})
        return single_shard_df.groupBy("shard").applyInArrow(pack_shard, PIECES_SCHEMA)
    sharded_df = _with_shard_hash(encoded_df, shard_tokens).withColumn(
        "shard", F.pmod("draw", F.lit(n_shards))
    )
    weighted_df = stored(
        group_by_shard(sharded_df.drop("crowded", "draw")).applyInArrow(
            compute_term_weights, _INDEXED_SCHEMA
        )
    )
    with temporary_defaults(docs_df.sparkSession, SMALL_ARROW_BATCHES):
        chains_df = build_document_chains(
            CorpusIndex(weighted_df, statistics, id_type), n_shards, window, query_terms
        )
    assignments_df = stored(
        weighted_df.select("number", "row").join(chains_df, "number").drop("number")
    )
    assigned_docs_df = join_to(
        encoded_df.select("row", "doc_id", "ids"), assignments_df, ["row"]
    )
    return group_by_shard(assigned_docs_df).applyInArrow(split_shard, PIECES_SCHEMA)


def build_training_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `n_tokens`, and `ids` padded to `window`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    ids = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def compute_retrieval_order(
    index: InvertedIndex, window: int, query_terms: int | None
) -> list[int]:
    """Return a shard's packing order, greedily filling each window by BM25 score.

    A document that overflows a window seeds the next one. After an exact fit, the first unused
    document becomes the seed.
    """
    lengths = index.lengths.tolist()
    used_penalty = np.zeros(len(lengths))
    order: list[int] = []
    scores, filled = used_penalty, 0
    while len(order) < len(lengths):
        doc_idx = int(np.argmax(scores + used_penalty if filled else used_penalty))
        used_penalty[doc_idx] = -np.inf
        order.append(doc_idx)
        if filled == 0 or filled + lengths[doc_idx] > window:
            scores = index.scores(index.key_terms(doc_idx, query_terms))
        filled = (filled + lengths[doc_idx]) % window
    return order


def _encode_documents(
    docs_df: DataFrame, tokenizer_json: str, eod_id: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize documents into `ids`, distinct `terms` and `counts`, and add a unique `row` ID."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        encoder = worker_encoder(tokenizer_json)
        for chunk in chunks(batches, limit=LARGE_CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids.astype(id_type), offsets[1:], eod_id)
            offsets = offsets + np.arange(len(offsets))
            terms, counts, term_offsets = count_terms(ids, offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "ids": binary_array(ids, offsets),
                    "terms": binary_array(terms, term_offsets),
                    "counts": binary_array(counts.astype("<u4"), term_offsets),
                }
            )

    encoded_df = docs_df.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        encode_partition, _ENCODED_SCHEMA
    )
    return encoded_df.withColumn("row", F.monotonically_increasing_id())


def _with_shard_hash(encoded_df: DataFrame, shard_tokens: int) -> DataFrame:
    """Add `draw`, a hash of `doc_id` that makes sharding reproducible on any cluster.

    Skewed IDs, including null, are salted with the materialized `row` so that their rows don't all
    land in one shard. `ids` is kept only for duplicated IDs, which need it as a sort tiebreaker.
    """
    is_skewed = F.sum("doc_tokens") > _MAX_FRACTION_PER_ID * shard_tokens
    skew_df = encoded_df.groupBy("doc_id").agg(
        F.when(F.count("*") > 1, is_skewed).alias("crowded")
    )
    is_duplicate = F.col("crowded").isNotNull()
    duplicates_df = stored(skew_df.filter(is_duplicate))
    ids = (
        F.lit(None).cast("binary")
        if duplicates_df.isEmpty()
        else F.when(is_duplicate, F.col("ids"))
    )
    shard_hash = F.xxhash64("doc_id", F.when(F.col("crowded"), F.col("row")))
    return join_to(encoded_df, duplicates_df, ["doc_id"]).withColumns(
        {"ids": ids, "draw": shard_hash}
    )


def _compute_document_frequency(
    encoded_df: DataFrame, n_terms: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for chunk in chunks(batches, "terms"):
            counts += np.bincount(
                flat_bytes(chunk["terms"])[0].view(id_type), minlength=n_terms
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    n_tasks = encoded_df.sparkSession.sparkContext.defaultParallelism
    partial_counts_df = (
        encoded_df.select("terms")
        .coalesce(n_tasks)
        .mapInArrow(count_partition_terms, "term bigint, count bigint")
    )
    terms, counts = (
        partial_counts_df.groupBy("term").agg(F.sum("count")).toArrow().columns
    )
    return np.bincount(terms.to_numpy(), counts.to_numpy(), n_terms)


def _split_into_pieces(shard: pa.Table, window: int, id_type: np.dtype) -> pa.Table:
    """Concatenate the documents and split them at every document and window boundary.

    The full windows of all chains come first. Partial windows follow, merged to reduce padding.
    """
    data, offsets = flat_bytes(shard["ids"].combine_chunks())
    offsets = offsets // id_type.itemsize
    chain_starts = offsets[run_starts(shard["chain"].to_numpy())]
    chain_sizes = np.diff(chain_starts, append=offsets[-1])
    aligned_sizes = chain_sizes - chain_sizes % window
    source = np.append(chain_starts, chain_starts + aligned_sizes)
    target = lengths_to_offsets(np.append(aligned_sizes, chain_sizes - aligned_sizes))
    has_tokens = np.diff(target) > 0
    source = source[has_tokens]
    target = target[:-1][has_tokens]
    window_starts = _remap_positions(np.arange(0, offsets[-1], window), target, source)
    boundaries = np.unique(
        np.concatenate([offsets, chain_starts + aligned_sizes, window_starts])
    )
    starts = boundaries[:-1]
    packed_starts = _remap_positions(starts, source, target)
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    first_sequence_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_idx),
            "start": starts - offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[doc_idx],
            "sequence_id": first_sequence_id + packed_starts // window,
            "offset": packed_starts % window,
            "ids": binary_array(data.view(id_type).astype("<u4"), boundaries),
        }
    )


def _remap_positions(
    positions: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the new `positions` after moving segments from `source` to `target` start offsets."""
    order = np.argsort(source)
    segment_idx = order[np.searchsorted(source, positions, "right", order) - 1]
    return positions - source[segment_idx] + target[segment_idx]
