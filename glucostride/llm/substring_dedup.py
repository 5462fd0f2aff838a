"""Exact substring deduplication using a prefix-partitioned suffix tree.

A corpus-wide suffix tree does not fit on one machine, so suffixes are partitioned by prefix.
Prefixes are extended until each group fits in memory, and each subtree is built independently.

Only a subset of suffixes is indexed. Each window of words has an anchor (minimizer): the position
of its n-gram with the lowest hash. Identical windows have the same anchor offset, so the anchored
suffixes of duplicate windows share a path in the tree. Each suffix is shuffled with its segment:
the words of all windows it anchors. Words are compared exactly; hashes are only used for routing.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.functions.measures import total
from glucostride.llm import arrays
from glucostride.llm.frames import stored, text_checksum
from glucostride.llm.suffix_tree import maximal_repeats
from glucostride.llm.texts import Words, chunks, list_array, list_offsets
from glucostride.operators.joins import shuffle_join_to, union_all

DEDUPLICATED_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed array<struct<start: bigint, end: bigint>>"
)
_DOCUMENT_KEY = ["doc_id", "checksum"]
_SPAN_SCHEMA = "doc_id bigint, checksum bigint, start bigint, end bigint"
_SUFFIX_SCHEMA = f"{_SPAN_SCHEMA}, prefix int, route bigint, anchor bigint, text string"

# Only the hottest prefixes are broadcast. Other oversized groups are split within their task.
_MAX_EXTENDED_PREFIXES = 1_000_000
_SAMPLES_PER_FULL_GROUP = 32
_MIN_GROUP_SIZE = 256
_BYTES_PER_SUFFIX = 100


@dataclass(frozen=True)
class _WindowLengths:
    """Lengths, in words, derived from the window size."""

    window: int

    @property
    def core(self) -> int:
        """Number of words a window is guaranteed to contain, starting at its anchor."""
        return max(1, self.window // 4)

    @property
    def max_lead(self) -> int:
        return self.window - self.core

    @property
    def prefix_lengths(self) -> list[int]:
        return sorted({min(2**n, self.core) for n in range(self.core.bit_length() + 1)})


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, group_suffixes: int = 20_000, passes: int = 2
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the input.

    All occurrences are removed, including those within a single document. Returns each row's
    `doc_id`, `n_words`, `n_removed`, `kept_text` (words joined by single spaces), and the `removed`
    spans of word positions. Each subtree holds about `group_suffixes` suffixes. Segments are about
    three times the size of the text, so they are shuffled in multiple `passes`, each scanning the
    corpus for a subset of the prefixes. Neither setting affects the result.

    Null texts have no words, and texts shorter than a window keep all their words. Duplicate rows
    count as repeats of each other and are all returned, as are rows with null IDs. Empty input
    returns no rows, and other columns are ignored.
    """
    if window < 1 or passes < 1:
        raise ValueError("the window and the number of passes must be positive")
    sizes = _WindowLengths(window)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_checksum().alias("checksum"), "text"
    )
    hot_prefixes = _find_hot_prefixes(texts, sizes, group_suffixes, passes)
    spans = [
        stored(
            _find_repeated_spans(
                texts, sizes, hot_prefixes, group_suffixes, pass_index, passes
            )
        )
        for pass_index in range(passes)
    ]
    distinct_spans = F.collect_set(F.struct("start", "end")).alias("spans")
    spans_by_doc = stored(union_all(spans).groupBy(*_DOCUMENT_KEY).agg(distinct_spans))
    texts_with_spans = shuffle_join_to(texts, spans_by_doc, _DOCUMENT_KEY).drop(
        "checksum"
    )
    return texts_with_spans.mapInArrow(_remove_spans, DEDUPLICATED_SCHEMA)


class _AnchorSegments:
    """Anchors and segments for a batch of texts. Positions are word offsets into the batch."""

    def __init__(self, texts: pa.Array, sizes: _WindowLengths):
        self.words = Words(texts)
        self.hashes = arrays.RollingHash(self.words.hashes())
        core_hashes = arrays.mix64(self.hashes.windows(sizes.core))
        # Pack the position into the low bits so hash ties resolve to the leftmost core.
        sort_keys = core_hashes >> 32 << 32 | np.arange(
            len(core_hashes), dtype=np.uint64
        )
        windows = arrays.window_starts(self.words.offsets, sizes.window)
        minimizers = arrays.sliding_minimum(sort_keys, sizes.max_lead + 1)[windows]
        run_starts = arrays.run_starts(minimizers)
        self.anchors = minimizers[run_starts].astype(np.uint32).astype(np.int64)
        self.starts = windows[run_starts]
        self.lengths = np.diff(run_starts, append=len(windows)) + sizes.window - 1

    def spelled(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return self.words.joined(
            arrays.concat_ranges(starts, lengths), arrays.lengths_to_offsets(lengths)
        )


def _find_hot_prefixes(
    texts: DataFrame, sizes: _WindowLengths, group_suffixes: int, passes: int
) -> np.ndarray:
    """Return hashes of prefixes with enough suffixes to exceed the group size or skew a pass.

    Counts are estimated from a sample, which is sufficient because they only affect partitioning.
    """
    n_suffixes = (
        texts.agg(total(F.octet_length("text"))).first()[0] // _BYTES_PER_SUFFIX
    )
    skew_threshold = n_suffixes // (
        2 * passes * settings.shuffle_partitions(texts.sparkSession)
    )
    limit = min(group_suffixes, max(_MIN_GROUP_SIZE, skew_threshold))
    fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / limit)

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            segments = _AnchorSegments(chunk["text"], sizes)
            hashes = [
                segments.hashes.at(segments.anchors, length)
                for length in sizes.prefix_lengths
            ]
            values, counts = arrays.unique_counts(np.concatenate(hashes))
            yield pa.record_batch({"prefix": values.view(np.int64), "count": counts})

    hot_prefixes = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(count_prefixes, "prefix bigint, count bigint")
        .groupBy("prefix")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > limit * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_EXTENDED_PREFIXES)
    )
    return hot_prefixes.toArrow()["prefix"].to_numpy().view(np.uint64)


def _find_repeated_spans(
    texts: DataFrame,
    sizes: _WindowLengths,
    hot_prefixes: np.ndarray,
    group_suffixes: int,
    pass_index: int,
    passes: int,
) -> DataFrame:
    """Return the spans of repeated words found in a single pass."""

    def emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_prefix_index = pd.Index(hot_prefixes)
        for chunk in chunks(batches):
            yield _build_suffix_rows(chunk, sizes, hot_prefix_index, pass_index, passes)

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        n_added = 0
        for batch in batches:
            yield batch.filter(batch["text"].is_null()).select(
                [*_DOCUMENT_KEY, "start", "end"]
            )
            buffer.append(batch.filter(batch["text"].is_valid()))
            n_added += len(buffer[-1])
            if n_added >= group_suffixes:
                suffixes = pa.concat_batches(buffer)
                yield _spans_in_subtree(suffixes, sizes)
                buffer = [_last_route_carryover(suffixes)]
                n_added = 0
        if n_added:
            yield _spans_in_subtree(pa.concat_batches(buffer), sizes)

    return (
        texts.mapInArrow(emit_suffixes, _SUFFIX_SCHEMA)
        .repartition(settings.shuffle_partitions(texts.sparkSession), "prefix")
        .sortWithinPartitions("prefix", "route")
        .mapInArrow(find_spans, _SPAN_SCHEMA)
    )


def _build_suffix_rows(
    chunk: pa.RecordBatch,
    sizes: _WindowLengths,
    hot_prefixes: pd.Index,
    pass_index: int,
    passes: int,
) -> pa.RecordBatch:
    """Build a chunk's suffix rows for the current pass, each with its segment as `text`.

    A segment that occurs more than once in the chunk is a known duplicate. Its spans are emitted
    with null text and salted across all tasks, and only one copy is sent to the suffix tree.
    """
    segments = _AnchorSegments(chunk["text"], sizes)
    routed = _route_segments(segments, sizes, hot_prefixes)
    in_pass = (routed[0] >> 32) % passes == pass_index
    prefixes, routes, starts, lengths, anchors = (column[in_pass] for column in routed)
    encoded = segments.spelled(starts, lengths).dictionary_encode()
    segment_ids = encoded.indices.to_numpy()
    _, distinct_rows, counts = np.unique(
        segment_ids, return_index=True, return_counts=True
    )
    duplicates = np.flatnonzero(counts[segment_ids] > 1)
    rows = np.concatenate([distinct_rows, duplicates])
    salted_keys = arrays.mix64(routes[duplicates] + starts[duplicates].view(np.uint64))
    doc_indices = np.searchsorted(segments.words.offsets, starts[rows], "right") - 1
    starts_in_doc = starts[rows] - segments.words.offsets[doc_indices]
    return pa.record_batch(
        {
            **{name: chunk[name].take(doc_indices) for name in _DOCUMENT_KEY},
            "start": starts_in_doc,
            "end": starts_in_doc + lengths[rows],
            "prefix": np.concatenate([prefixes[distinct_rows], salted_keys]).astype(
                np.int32
            ),
            "route": routes[rows].view(np.int64),
            "anchor": (anchors - starts)[rows],
            "text": pa.concat_arrays(
                [encoded.dictionary, pa.nulls(len(duplicates), pa.string())]
            ),
        }
    )


def _route_segments(
    segments: _AnchorSegments, sizes: _WindowLengths, hot_prefixes: pd.Index
) -> list[np.ndarray]:
    """Return the prefix, route, start, length and anchor of each segment.

    The prefix (partition key) is the shortest one that is not hot. The route (sort key) is the
    core: the longest prefix shared by all suffixes that must be compared. If the core is also hot,
    the segment is split into one suffix per window, with the whole window as its prefix.
    """
    prefixes = np.zeros(len(segments.anchors), np.uint64)
    is_hot = np.ones(len(segments.anchors), bool)
    for length in sizes.prefix_lengths:
        prefixes[is_hot] = segments.hashes.at(segments.anchors[is_hot], length)
        is_hot[is_hot] = hot_prefixes.get_indexer(prefixes[is_hot]) >= 0
    core_hashes = segments.hashes.at(segments.anchors, sizes.core)
    segment_cols = (
        prefixes,
        core_hashes,
        segments.starts,
        segments.lengths,
        segments.anchors,
    )
    windows = arrays.concat_ranges(
        segments.starts[is_hot], segments.lengths[is_hot] - sizes.window + 1
    )
    window_hashes = segments.hashes.at(windows, sizes.window)
    window_cols = (
        window_hashes,
        window_hashes,
        windows,
        np.full(len(windows), sizes.window),
        windows,
    )
    return [
        np.concatenate([col[~is_hot], hot_col])
        for col, hot_col in zip(segment_cols, window_cols)
    ]


def _spans_in_subtree(
    suffixes: pa.RecordBatch, sizes: _WindowLengths
) -> pa.RecordBatch:
    words = Words(suffixes["text"])
    rows, starts, ends = maximal_repeats(
        words.ids,
        words.offsets,
        suffixes["anchor"].to_numpy(),
        sizes.window,
        sizes.max_lead,
    )
    base = suffixes["start"].to_numpy()[rows]
    doc_keys = {name: suffixes[name].take(rows) for name in _DOCUMENT_KEY}
    return pa.record_batch({**doc_keys, "start": base + starts, "end": base + ends})


def _last_route_carryover(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct segments of the last route, which may continue in the next batch."""
    last_route_rows = suffixes.filter(
        pc.equal(suffixes["route"], suffixes["route"][-1])
    )
    segment_ids = last_route_rows["text"].dictionary_encode().indices.to_numpy()
    return last_route_rows.take(np.unique(segment_ids, return_index=True)[1])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = Words(chunk["text"])
        offsets = words.offsets
        base = offsets[arrays.offsets_to_row_indices(list_offsets(chunk["spans"]))]
        starts, ends = (
            base + bound.to_numpy() for bound in chunk["spans"].flatten().flatten()
        )
        is_removed = arrays.span_mask(starts, ends, len(words.ids))
        kept_positions = np.flatnonzero(~is_removed)
        kept_offsets = np.searchsorted(kept_positions, offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - kept_offsets),
                "kept_text": words.joined(kept_positions, kept_offsets),
                "removed": _runs(is_removed, offsets),
            }
        )


def _runs(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the spans of consecutive true values in `mask` for each row."""
    bounds = np.union1d(arrays.run_starts(mask), offsets)
    is_true_run = mask[bounds[:-1]]
    starts = bounds[:-1][is_true_run]
    ends = bounds[1:][is_true_run]
    base = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return list_array(spans, np.searchsorted(starts, offsets))
