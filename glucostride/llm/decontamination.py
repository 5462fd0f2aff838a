"""Detect documents that contain benchmark test items, including fragmented or reordered copies.

Texts are tokenized into lowercase runs of letters and digits. A seed is an n-gram of `min_match`
tokens. Documents are joined to items on their seeds, and each candidate pair that could reach the
threshold is aligned by greedy string tiling. Coverage is the fraction of the item's tokens that
the tiles cover.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glucostride.llm import arrays
from glucostride.llm.frames import stored, anti_join
from glucostride.llm.texts import (
    Words,
    binary_array,
    chunks,
    flat_bytes,
    list_array,
    make_text_udf,
)
from glucostride.llm.tiling import tile_patterns, select_covered_tokens
from glucostride.operators.joins import join_to, repartition_evenly

_TILES_SCHEMA = "array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
_TILE_FIELDS = [("item_start", "int64"), ("doc_start", "int64"), ("length", "int64")]
_EXCERPTS_SCHEMA = (
    "digest binary, seeds array<bigint>, tokens array<bigint>, positions array<bigint>"
)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]"
_TOKEN_BYTES = bytes(
    (
        byte
        if byte >= 128 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in range(256)
)
# The seed filter is sent to every task, so it is capped at 16 MiB regardless of benchmark size.
_FILTER_WORDS_PER_SEED = 64
_MAX_FILTER_WORDS = 2**21
_ITEMS_PER_BLOCK = 1024


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Check documents (`doc_id`, `text`) for overlap with benchmark items (`item_id`, `text`).

    For each document, `matches` lists the items with coverage of at least `min_coverage`, sorted by
    descending coverage and then by id, with tiles given as token positions. `contaminated` is true
    if there are any matches, and `coverage` is that of the best match, or 0 if there is none.

    Documents and items whose text is null or shorter than `min_match` tokens never match. Items are
    deduplicated, while duplicate documents and null ids are preserved. An empty benchmark leaves
    all documents clean, empty `docs` gives an empty result, and extra columns are ignored.
    """
    matches = _find_matches_by_text(docs, benchmark, min_match, min_coverage)
    empty_array = F.array().cast(matches.schema["matches"].dataType)
    return join_to(docs.select("doc_id", _text_digest()), matches, ["digest"]).select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.zeroifnull(F.get("matches", 0)["coverage"]).alias("coverage"),
        F.coalesce("matches", empty_array).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, preserving all columns."""
    matches = _find_matches_by_text(docs, benchmark, min_match, min_coverage)
    return anti_join(docs, matches, {"digest": _text_digest()})


def _text_digest() -> Column:
    """Return a content hash to use as the join key, so duplicate texts are tiled only once."""
    return F.unhex(F.md5("text")).alias("digest")


def _find_matches_by_text(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = stored(_prepare_benchmark_items(benchmark, min_match, min_coverage))
    item_seeds = items.select(
        "item", "needed", F.posexplode("seeds").alias("position", "seed")
    )
    seed_counts = stored(item_seeds.groupBy("seed").count())
    excerpts = stored(_extract_excerpts(docs, _SeedFilter(seed_counts), min_match))
    seed_index = stored(
        _build_seed_index(join_to(item_seeds, seed_counts, ["seed"]), min_match)
    )
    doc_seeds = excerpts.select("digest", F.explode("seeds").alias("seed"))
    candidates = (
        join_to(doc_seeds, seed_index, ["seed"])
        .select("digest", F.inline("items"))
        .groupBy("digest", "item", "shortfall")
        .count()
        .filter(F.col("count") * min_match >= F.col("shortfall"))
    )
    tiled = stored(
        _compute_tiles(
            stored(candidates.select("digest", "item")), excerpts, items, min_match
        )
    )
    n_covered = F.aggregate(
        "tiles.length", F.lit(0).cast("bigint"), lambda acc, length: acc + length
    )
    match = F.struct("item_id", (n_covered / F.col("size")).alias("coverage"), "tiles")
    ranked = F.struct((-n_covered / F.col("size")).alias("rank"), match.alias("match"))
    sorted_matches = F.sort_array(F.collect_list(ranked))["match"].alias("matches")
    return stored(
        tiled.filter(n_covered >= F.col("needed")).groupBy("digest").agg(sorted_matches)
    )


def _compute_tiles(
    candidates: DataFrame, excerpts: DataFrame, items: DataFrame, min_match: int
) -> DataFrame:
    """Compute `tiles` for each candidate (text, item) pair.

    Each text's items are grouped into blocks. This avoids both copying the text once per item and
    skewing a single task when a text quotes an entire benchmark.
    """
    n_blocks = F.ceil(F.count("*") / _ITEMS_PER_BLOCK).alias("n_blocks")
    skewed_keys = (
        candidates.groupBy("digest").agg(n_blocks).filter(F.col("n_blocks") > 1)
    )
    block_id = F.pmod(F.xxhash64("item"), F.coalesce("n_blocks", F.lit(1))).alias(
        "block"
    )
    blocks = (
        join_to(
            join_to(candidates, skewed_keys, ["digest"]), items.drop("seeds"), ["item"]
        )
        .groupBy("digest", block_id)
        .agg(F.collect_list(F.struct("item_id", "needed", "tokens")).alias("item"))
    )

    def tile_batch(
        patterns: pa.Array, tokens: pa.Array, positions: pa.Array
    ) -> pa.Array:
        results = []
        for block, excerpt, row_positions in zip(patterns, tokens, positions):
            item_tokens, doc_positions = (
                pattern.values.to_numpy() for pattern in block
            ), row_positions.values.to_numpy()
            tilings = tile_patterns(item_tokens, excerpt.values.to_numpy(), min_match)
            results.append(
                [[(i, doc_positions[j], n) for i, j, n in tiles] for tiles in tilings]
            )
        return pa.array(results, pa.list_(pa.list_(pa.struct(_TILE_FIELDS))))

    tiles = F.arrow_udf(tile_batch, f"array<{_TILES_SCHEMA}>")(
        "item.tokens", "tokens", "positions"
    )
    item_size = F.size("item.tokens").alias("size")
    return (
        repartition_evenly(blocks.join(excerpts.drop("seeds"), "digest"))
        .withColumn("tiles", tiles)
        .select("digest", F.inline(F.arrays_zip("item", "tiles")))
        .select("digest", "item.item_id", "item.needed", item_size, "tiles")
    )


def _tokens(texts: pa.Array) -> Words:
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    data, offsets = flat_bytes(lowercased)
    normalized = np.frombuffer(data.tobytes().translate(_TOKEN_BYTES), np.uint8)
    return Words(binary_array(normalized, offsets).view(pa.string()))


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Deduplicate and tokenize benchmark items, adding a surrogate key and their seeds.

    `needed` is the number of tokens that must be covered for the item to match.
    """

    def tokenize(texts: pa.Array) -> pa.Array:
        words = _tokens(texts)
        tokens = words.hashes()
        starts = arrays.window_starts(words.offsets, min_match)
        seeds = arrays.RollingHash(tokens).at(starts, min_match)
        columns = [
            list_array(tokens.view(np.int64), words.offsets),
            list_array(seeds.view(np.int64), np.searchsorted(starts, words.offsets)),
        ]
        return pa.StructArray.from_arrays(columns, ["tokens", "seeds"])

    tokenized = make_text_udf(tokenize, "tokens array<bigint>, seeds array<bigint>")(
        F.col("text")
    )
    distinct_items = benchmark.select("item_id", "text").distinct()
    return distinct_items.select("item_id", tokenized.alias("t")).select(
        F.monotonically_increasing_id().alias("item"),
        "item_id",
        F.ceil(F.round(F.size("t.tokens") * min_coverage, 9))
        .cast("int")
        .alias("needed"),
        "t.*",
    )


def _build_seed_index(item_seeds: DataFrame, min_match: int) -> DataFrame:
    """Build an inverted index from seed to `items`, excluding each item's most frequent seeds.

    A phrase shared by many items would join all of them to every document that contains it, so such
    seeds are excluded from the join but still used for tiling. No match is lost: they cover too few
    tokens to match alone, so the remaining seeds must cover at least `shortfall` tokens.
    """
    sorted_seeds = F.sort_array(
        F.collect_list(F.struct("position", "seed", "count"))
    ).alias("seeds")
    items = item_seeds.groupBy("item", "needed").agg(sorted_seeds)

    def get_max_seed_count(position: Column) -> Column:
        seed_counts = (
            F.get("seeds", position - offset)["count"] for offset in range(min_match)
        )
        return F.array_max(F.array(*seed_counts))

    max_counts = F.transform(
        F.sequence(F.lit(0), F.size("seeds") + min_match - 2), get_max_seed_count
    )
    items = items.withColumn("levels", F.sort_array(max_counts, asc=False))
    cutoff = F.element_at("levels", F.col("needed"))
    selective_seeds = items.select(
        "item",
        (F.col("needed") + 1 - F.array_position("levels", cutoff)).alias("shortfall"),
        F.explode(
            F.filter("seeds", lambda seed: seed["count"] <= cutoff)["seed"]
        ).alias("seed"),
    )
    return selective_seeds.groupBy("seed").agg(
        F.collect_list(F.struct("item", "shortfall")).alias("items")
    )


class _SeedFilter:
    """Single-hash Bloom filter of benchmark seeds: no false negatives and few false positives."""

    def __init__(self, seeds: DataFrame):
        n_words = min(
            _MAX_FILTER_WORDS, _FILTER_WORDS_PER_SEED << seeds.count().bit_length()
        )
        self._shift = 64 - (64 * n_words - 1).bit_length()
        bit = F.shiftrightunsigned("seed", self._shift)
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int")
        )
        indices, words = (
            seeds.groupBy(F.shiftright(bit, 6)).agg(F.bit_or(mask)).toArrow().columns
        )
        self._words = np.zeros(n_words, np.uint64)
        self._words[indices.to_numpy()] = words.to_numpy().view(np.uint64)

    def may_hold(self, seeds: np.ndarray) -> np.ndarray:
        bits = seeds >> self._shift
        return (self._words.take((bits >> 6).view(np.int64)) >> (bits & 63) & 1).astype(
            bool
        )


def _extract_excerpts(
    docs: DataFrame, seed_filter: _SeedFilter, min_match: int
) -> DataFrame:
    """For each distinct text, extract the seeds that pass the filter and the tokens they cover.

    Tiles can only occur within these tokens, so the rest of the corpus is never shuffled. A 0
    separates tokens that are not adjacent in the original text.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = _tokens(chunk["text"])
            tokens, starts = words.hashes(), arrays.window_starts(
                words.offsets, min_match
            )
            seeds = arrays.RollingHash(tokens).windows(min_match)[starts]
            is_candidate = seed_filter.may_hold(seeds)
            seeds, starts = seeds[is_candidate].view(np.int64), starts[is_candidate]
            token_indices, excerpt = select_covered_tokens(
                tokens.view(np.int64), starts, min_match
            )
            offsets, seed_offsets = (
                np.searchsorted(idx, words.offsets) for idx in (token_indices, starts)
            )
            positions = (
                token_indices - words.offsets[arrays.offsets_to_row_indices(offsets)]
            )
            yield pa.record_batch(
                {
                    "digest": chunk["digest"],
                    "seeds": list_array(seeds, seed_offsets),
                    "tokens": list_array(excerpt, offsets),
                    "positions": list_array(positions, offsets),
                }
            ).filter(np.diff(seed_offsets) > 0)

    excerpts = docs.select(_text_digest(), "text").mapInArrow(
        extract_partition, _EXCERPTS_SCHEMA
    )
    return excerpts.withColumn("seeds", F.array_distinct("seeds")).dropDuplicates(
        ["digest"]
    )
