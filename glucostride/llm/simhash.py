"""Near-duplicate document clustering by Hamming distance between 64-bit SimHash fingerprints.

Distinct fingerprints are bucketed by popcount into tiles, and tile pairs are compared exactly using
XOR and bit counts. The popcount difference is a lower bound on the Hamming distance, so tile pairs
whose popcounts differ by more than the radius are skipped.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.llm.arrays import slices_of_size
from glucostride.llm.components import spanning_edges, with_components
from glucostride.llm.frames import among, ascii_lower, stored, text_checksum, anti_join
from glucostride.llm.texts import list_offsets
from glucostride.operators.joins import join_to, repartition_evenly

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BITS = 64
# At radius 3, this keeps zones at their target size for over ten trillion fingerprints.
_MAX_FIELDS_PER_MASK = 3
# Arrays of this many 64-bit values fit in the CPU cache.
_CACHED_VALUES = 32_768


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_rows: int = 1024,
    zone_rows: int = 16_384,
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its `text`, and its `component_id`.

    Fingerprints within Hamming distance `radius` are linked, and each connected component is
    labeled with its minimum document ID. Tiles hold about `tile_rows` fingerprints and are paired
    within zones of about `zone_rows`; neither setting affects the result.

    A text shorter than `shingle_words` is treated as one shingle. Null texts and texts with no
    words get fingerprint 0, which is linked like any other. A tied majority vote yields a 0 bit.
    Duplicate rows and null IDs are preserved; a component with only null IDs has a null
    `component_id`. Empty input returns no rows, and other columns are ignored.
    """
    clustered = _assign_components(docs, shingle_words, radius, tile_rows, zone_rows)
    return clustered.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tile_rows: int = 1024,
    zone_rows: int = 16_384,
) -> DataFrame:
    """Deduplicate to one row per group from `near_duplicate_groups`, preserving all columns.

    Keeps the row with the lowest ID, with nulls last. If that row is duplicated, one copy is kept.
    """
    clustered = _assign_components(docs, shingle_words, radius, tile_rows, zone_rows)
    is_canonical = (F.col("keeper") == _dedup_sort_key()).alias("stays")
    counts = clustered.groupBy("doc_id", "checksum", is_canonical).count()
    duplicates = stored(counts.filter(~F.col("stays") | (F.col("count") > 1)))
    join_keys = {"doc_id": F.col("doc_id"), "checksum": text_checksum()}
    unique_docs = anti_join(docs, duplicates, join_keys)
    keys_to_dedup = duplicates.filter("stays")
    if keys_to_dedup.isEmpty():
        return unique_docs
    copies = among(docs, keys_to_dedup, join_keys).groupBy(*join_keys.values())
    return unique_docs.union(
        copies.agg(F.first(F.struct("*")).alias("row")).select("row.*")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's `doc_id`, `checksum` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in a majority of the XXH64 hashes of the text's word
    shingles, after ASCII lowercasing.
    """
    lowercase_text = ascii_lower(F.coalesce("text", F.lit("")))
    tokenized = docs.select(
        "doc_id",
        text_checksum().alias("checksum"),
        F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias("words"),
    )

    def hash_shingle(start: Column) -> Column:
        words = (F.get("words", start + offset) for offset in range(shingle_words))
        return F.xxhash64(F.concat_ws(" ", *words))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.when(F.size("words") > 0, F.transform(starts, hash_shingle))
    hashed = tokenized.select("doc_id", "checksum", hashes.alias("hashes"))
    simhash_udf = F.arrow_udf(_majority_bits, "bigint")
    return hashed.select(
        "doc_id", "checksum", simhash_udf("hashes").alias("fingerprint")
    )


def build_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int, zone_rows: int
) -> DataFrame:
    """Build edges (`a`, `b`) between distinct `fingerprint` values.

    The edges yield the same connected components as linking every pair within `radius`.
    """
    masks = np.array(
        build_blocking_masks(fingerprints.count(), radius, zone_rows), np.uint64
    ).view(np.int64)
    fields = (F.col("fingerprint").bitwiseAND(mask) for mask in masks.tolist())
    zones = F.array(*(F.xxhash64(F.lit(n), field) for n, field in enumerate(fields)))
    blocked = fingerprints.select(
        F.explode(zones).alias("zone"),
        F.bit_count("fingerprint").alias("ones"),
        "fingerprint",
    )
    n_tiles = F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    tile_counts = stored(blocked.groupBy("zone", "ones").agg(n_tiles))
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles")).alias("tile")
    tiles = stored(
        join_to(blocked, tile_counts, ["zone", "ones"])
        .groupBy("zone", "ones", tile)
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    # Pair each tile with itself and with later tiles whose popcount is at most `radius` higher.
    left_tiles = tiles.select(
        "zone",
        F.struct("ones", "tile").alias("home"),
        F.col("members").alias("visitors"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    candidates = (
        join_to(left_tiles, tile_counts, ["zone", "ones"])
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .filter(F.col("home") <= F.struct("ones", "tile"))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.zeros((2, 0), np.int64)]
            for left, right in zip(batch["visitors"], batch["members"]):
                matches = _find_near_pairs(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                edges.append(np.stack(spanning_edges(*matches)))
            yield pa.record_batch(list(spanning_edges(*np.hstack(edges))), ["a", "b"])

    tile_pairs = candidates.join(tiles, ["zone", "ones", "tile"]).select(
        "visitors", "members"
    )
    return repartition_evenly(tile_pairs).mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def build_blocking_masks(n_fingerprints: int, radius: int, zone_rows: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` match under at least one.

    Comparing all tiles is quadratic in the corpus size, so tiles are only paired within a zone: a
    block of fingerprints with the same value under one mask. With `radius` differing bits, at least
    `k` of `radius + k` disjoint bit fields are identical, so one mask is built per combination of
    `k` fields. A larger `k` needs more masks but allows wider ones; `k` is chosen to minimize the
    number of comparisons.
    """
    mask_width = math.ceil(math.log2(max(1, n_fingerprints / zone_rows)))

    def field_bits(k: int) -> int:
        return _BITS // max(1, radius + k)

    def estimate_cost(k: int) -> float:
        return math.comb(radius + k, k) / 2 ** min(mask_width, k * field_bits(k))

    k = min(range(min(_MAX_FIELDS_PER_MASK, _BITS - radius) + 1), key=estimate_cost)
    fields = [
        range(n * field_bits(k), (n + 1) * field_bits(k)) for n in range(radius + k)
    ]
    mask_bits = (
        [bit for field in subset for bit in field] for subset in combinations(fields, k)
    )
    return sorted({sum(1 << bit for bit in bits[:mask_width]) for bits in mask_bits})


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, tile_rows: int, zone_rows: int
) -> DataFrame:
    """Fingerprint each row and add `keeper`, the sort key of its component's canonical row.

    Fingerprints are deduplicated before comparison.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1} bits")
    fingerprinted_docs = stored(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = stored(
        fingerprinted_docs.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("keeper"), F.count("*").alias("n_rows")
        )
    )
    edges = build_near_duplicate_edges(
        distinct_fingerprints, radius, tile_rows, zone_rows
    )
    labeled = stored(with_components(distinct_fingerprints, "fingerprint", edges))
    duplicate_groups = stored(
        labeled.groupBy("component")
        .agg(F.min("keeper").alias("keeper"), F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select("component", "keeper.*")
    )
    members = join_to(
        labeled.select("fingerprint", "component"), duplicate_groups, ["component"]
    )
    canonical_keys = members.filter(F.col("checksum").isNotNull()).select(
        "fingerprint", _dedup_sort_key().alias("keeper")
    )
    joined = join_to(fingerprinted_docs, canonical_keys, ["fingerprint"])
    return joined.withColumn("keeper", F.coalesce("keeper", _dedup_sort_key()))


def _dedup_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "checksum")


def _majority_bits(hashes: pa.Array) -> pa.Array:
    offsets = list_offsets(hashes)
    flat = hashes.flatten().to_numpy().view(np.uint64)
    nonempty = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty]
    ends = offsets[nonempty + 1]
    result = np.zeros(len(hashes), np.int64)
    for rows in slices_of_size(ends - starts, _CACHED_VALUES):
        values, bounds = (
            flat[starts[rows][0] : ends[rows][-1]],
            starts[rows] - starts[rows][0],
        )
        votes = np.stack(
            [np.add.reduceat(values >> bit & 1, bounds) for bit in range(_BITS)], axis=1
        )
        majority = 2 * votes.view(np.int64) > (ends[rows] - starts[rows])[:, None]
        result[nonempty[rows]] = np.packbits(majority, axis=1, bitorder="little").view(
            "<i8"
        )[:, 0]
    return pa.array(result)


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    chunk_size = max(1, _CACHED_VALUES // len(right))
    matches = []
    for start in range(0, len(left), chunk_size):
        diff_bits = (left[start : start + chunk_size, None] ^ right).view(np.uint64)
        matches.append(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius) + start * len(right)
        )
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    return left[left_indices], right[right_indices]
