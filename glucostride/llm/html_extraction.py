"""Extract the main text of web pages by removing content repeated across a host's pages.

Each page is tokenized into block tags and words. A suffix array over a host's concatenated token
streams finds long substrings shared by many pages. Blocks covered by those substrings are dropped
as boilerplate, and the unique blocks between them are kept. A final markup-based filter removes
boilerplate whose text varies between pages, such as ads and comments.

Large hosts are split into parts. A substring that is frequent in a host must be frequent in at
least one part, so per-part suffix arrays generate candidates, which are then counted across the
whole host. Outside articles the threshold is only a few pages, each possibly in a different part,
so every substring outside an article is counted across parts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glucostride import settings
from glucostride.functions.measures import total
from glucostride.llm import arrays
from glucostride.llm.frames import stored
from glucostride.llm.html_blocks import MAIN, UNMARKED, Page
from glucostride.llm.suffix_array import shared_substrings
from glucostride.llm.texts import Words, chunks, flat_bytes, list_array
from glucostride.llm.urls import host_of
from glucostride.operators.joins import join_to, union_all

EXTRACTED_SCHEMA = (
    "page_id bigint, url string, text string, "
    "n_blocks bigint, n_repeated_blocks bigint, n_kept_blocks bigint"
)
_HOST_COLUMNS = ["host", "host_pages", "n_parts"]
_HOST_SCHEMA = "host bigint, host_pages bigint, n_parts bigint"
_PARSED_SCHEMA = (
    f"bucket bigint, {_HOST_SCHEMA}, page_id bigint, url string, "
    "texts string, tags string, roles string"
)
_SUBSTRINGS_SCHEMA = f"{_HOST_SCHEMA}, substring bigint, n_pages bigint"
_OCCURRENCES_SCHEMA = "bucket bigint, substring bigint, page bigint"
# Added to each page's HTML size so that hosts with many empty pages are also split into parts.
_PAGE_OVERHEAD_BYTES = 200


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A block is boilerplate if frequent substrings of length `tokens` cover at least `coverage` of
    its words. Outside a marked article, a substring is frequent if it occurs on `min_pages`
    distinct pages, regardless of host size. Pages whose blocks eligible for extraction all match
    are duplicates and count once.

    Articles quote each other and share licence lines, so inside one a substring must occur on at
    least `min_pages_in_article` pages and `min_share_in_article` of the host's pages. A page with
    the substring only in its article counts towards `min_pages` if at least `min_share` of the
    host's pages contain it.
    """

    tokens: int = 8
    coverage: float = 0.5
    min_pages: int = 3
    min_share: float = 0.1
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.8


def extract_main_text(
    pages: DataFrame,
    config: BoilerplateConfig = BoilerplateConfig(),
    part_bytes: int = 1024 * 1024,
) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text`, with one retained block per line.

    The output also has total, repeated (host boilerplate) and kept block counts. If a page marks
    an article, or failing that a main section, everything outside it is dropped. If every eligible
    block is boilerplate, the page is treated as a duplicate rather than a template and those blocks
    are kept. Each suffix array covers about `part_bytes` of HTML; this doesn't affect the result.

    Null or empty `html` yields empty text, and long or malformed HTML is parsed to the end. Pages
    whose `url` is null or has no host are grouped as one host. Duplicate rows and null ids are
    preserved. Empty input yields empty output, and other columns are ignored.
    """
    parsed, n_buckets = _parse_and_bucket_pages(pages, part_bytes)

    def replicate_to_parts(substrings: DataFrame) -> DataFrame:
        replicated = substrings.withColumn(
            "part", F.explode(F.sequence(F.lit(1), "n_parts"))
        )
        return replicated.withColumn("bucket", _bucket(n_buckets)).drop("part")

    def find_candidates(bucket: pa.Table) -> pa.Table:
        return _TokenStreams(bucket, config).frequent()

    def count_candidates(bucket: pa.Table, candidates: pa.Table) -> pa.Table:
        return _TokenStreams(bucket, config).recounted(candidates)

    def find_occurrences(bucket: pa.Table, substring_counts: pa.Table) -> pa.Table:
        return _TokenStreams(bucket, config).sightings(substring_counts)

    def remove_boilerplate(bucket: pa.Table, substrings: pa.Table) -> pa.Table:
        return _TokenStreams(bucket, config).stripped(substrings)

    # All four steps reuse the same shuffle of the parsed pages.
    buckets = parsed.groupBy("bucket")
    candidates = (
        buckets.applyInArrow(find_candidates, _SUBSTRINGS_SCHEMA)
        .drop("n_pages")
        .distinct()
    )
    substring_counts = (
        buckets.cogroup(replicate_to_parts(candidates).groupBy("bucket"))
        .applyInArrow(count_candidates, _SUBSTRINGS_SCHEMA)
        .groupBy(*_HOST_COLUMNS, "substring")
        .agg(F.sum("n_pages").alias("n_pages"))
    )
    frequent = replicate_to_parts(substring_counts)
    occurrences = buckets.cogroup(frequent.groupBy("bucket")).applyInArrow(
        find_occurrences, _OCCURRENCES_SCHEMA
    )
    substring_stats = union_all(
        [frequent, _find_repeated_substrings(occurrences, config.min_pages)]
    )
    return buckets.cogroup(substring_stats.groupBy("bucket")).applyInArrow(
        remove_boilerplate, EXTRACTED_SCHEMA
    )


def _find_repeated_substrings(occurrences: DataFrame, min_pages: int) -> DataFrame:
    """Return substrings on at least `min_pages` distinct pages, once per bucket they occur in."""
    substring_window = Window.partitionBy("substring")
    ranked = occurrences.withColumn(
        "rank", F.dense_rank().over(substring_window.orderBy("page"))
    )
    flagged = ranked.withColumn(
        "repeated", F.max("rank").over(substring_window) >= min_pages
    )
    return (
        flagged.where("repeated").select("bucket", "substring", "repeated").distinct()
    )


def _parse_and_bucket_pages(pages: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """Return parsed pages partitioned by bucket, and the bucket count. Parts never span buckets."""
    pages_with_host = pages.select(
        F.xxhash64(host_of(F.col("url"))).alias("host"),
        F.col("page_id").cast("bigint"),
        "url",
        "html",
    )
    size = (
        F.sum(F.zeroifnull(F.octet_length("html")) + _PAGE_OVERHEAD_BYTES) / part_bytes
    )
    host_stats = stored(
        pages_with_host.groupBy("host").agg(
            F.count("*").alias("host_pages"), size.alias("size")
        )
    )
    n_buckets = 1 + int(host_stats.agg(total("size")).first()[0])
    # The partition id spreads out exact duplicate rows and, unlike rand(), is stable on retry.
    salt = F.xxhash64("url", "page_id", F.spark_partition_id())
    bucketed = (
        join_to(pages_with_host, host_stats, ["host"])
        .withColumn("n_parts", F.ceil("size"))
        .withColumn("part", F.pmod(salt, F.col("n_parts")) + 1)
        .select(
            _bucket(n_buckets).alias("bucket"), *_HOST_COLUMNS, "page_id", "url", "html"
        )
    )
    n_partitions = settings.shuffle_partitions(pages.sparkSession)
    return (
        bucketed.mapInArrow(_parse_batches, _PARSED_SCHEMA).repartition(
            n_partitions, "bucket"
        ),
        n_buckets,
    )


def _bucket(n_buckets: int) -> Column:
    """Assign a host's parts to consecutive buckets. Small hosts share buckets."""
    return (F.pmod("host", F.lit(n_buckets)) + F.col("part")) % n_buckets


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "html"):
        pages = [Page(html or "") for html in chunk["html"].to_pylist()]
        parsed = chunk.drop_columns("html")
        for name, separator in (("texts", "\n"), ("tags", "\n"), ("roles", "")):
            joined = [separator.join(getattr(page, name)) for page in pages]
            parsed = parsed.append_column(name, pa.array(joined, pa.string()))
        yield parsed


class _TokenStreams:
    """One bucket's pages, sorted by host and concatenated into a single token sequence.

    The bucket may be empty, since a host with a few large pages can have more parts than pages.
    """

    def __init__(self, bucket: pa.Table, config: BoilerplateConfig):
        self._rule = config
        columns = [column.combine_chunks() for column in bucket.sort_by("host").columns]
        self._pages = pa.record_batch(columns, bucket.column_names)
        self._roles, self._block_offsets = flat_bytes(self._pages["roles"])
        has_blocks = np.diff(self._block_offsets) > 0
        tags, self._texts = (
            pc.split_pattern(self._pages[name].filter(has_blocks), "\n").flatten()
            for name in ("tags", "texts")
        )
        interleaved_indices = np.arange(2 * len(tags)).reshape(2, -1).T.ravel()
        self._tokens = Words(
            pa.concat_arrays([tags, self._texts]).take(interleaved_indices)
        )
        self._offsets = self._tokens.offsets[2 * self._block_offsets]
        self._page_at = arrays.offsets_to_row_indices(self._offsets)
        # Mix the host into each token's hash so that substrings never match across hosts.
        token_hosts = self._pages["host"].to_numpy().view(np.uint64)[self._page_at]
        self._hashes = arrays.RollingHash(
            arrays.mix64(self._tokens.hashes() ^ token_hosts)
        )
        self._page_of_block = arrays.offsets_to_row_indices(self._block_offsets)
        max_roles = np.full(len(self._pages), ord(UNMARKED), np.uint8)
        np.maximum.at(max_roles, self._page_of_block, self._roles)
        self._eligible = self._roles == max_roles[self._page_of_block]

    def frequent(self) -> pa.Table:
        """Return the substrings that are frequent among each host's pages in this bucket."""
        config = self._rule
        starts, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        host_bounds = [
            *arrays.run_starts(self._pages["host"].to_numpy()),
            len(self._pages),
        ]
        for host_start, host_end in pairwise(host_bounds):
            host_pages = self._pages["host_pages"][host_start].as_py()
            threshold = min(
                self._needed(host_pages, in_article) for in_article in (False, True)
            )
            if threshold <= host_pages:
                offsets = self._offsets[host_start : host_end + 1]
                token_ids = self._tokens.ids[offsets[0] : offsets[-1]]
                positions, n_pages = shared_substrings(
                    token_ids, offsets - offsets[0], config.tokens
                )
                is_frequent = n_pages * host_pages >= threshold * (
                    host_end - host_start
                )
                starts.append(positions[is_frequent] + offsets[0])
                counts.append(n_pages[is_frequent])
        starts = np.concatenate(starts)
        hosts = {
            name: self._pages[name].take(self._page_at[starts])
            for name in _HOST_COLUMNS
        }
        substrings = self._hashes.at(starts, config.tokens).view(np.int64)
        return pa.table(
            {**hosts, "substring": substrings, "n_pages": np.concatenate(counts)}
        )

    def recounted(self, substrings: pa.Table) -> pa.Table:
        """Return each given substring with the number of pages in this bucket that contain it."""
        starts, substring_indices = self._occurrences(substrings)
        substring_page_keys, _ = arrays.unique_counts(
            substring_indices << 32 | self._page_at[starts]
        )
        n_pages = np.bincount(substring_page_keys >> 32, minlength=len(substrings))
        return substrings.select([*_HOST_COLUMNS, "substring"]).append_column(
            "n_pages", [n_pages]
        )

    def sightings(self, frequent: pa.Table) -> pa.Table:
        """Return page occurrences of substrings that extend outside articles or are `frequent`.

        Pages are identified by content digest. At most `min_pages` are emitted per substring,
        since that is enough to mark it as repeated.
        """
        config = self._rule
        starts = arrays.window_starts(self._offsets, config.tokens)
        is_outside = np.repeat(
            self._roles < ord(MAIN), np.diff(self._tokens.offsets[::2])
        )
        outside_cumsum = arrays.lengths_to_offsets(is_outside)
        starts = starts[outside_cumsum[starts + config.tokens] > outside_cumsum[starts]]
        starts = np.append(starts, self._frequent_starts(frequent, in_article=False))
        page_indices = self._page_at[starts]
        occurrences = pd.DataFrame(
            {
                "bucket": self._pages["bucket"].to_numpy()[page_indices],
                "substring": self._hashes.at(starts, config.tokens).view(np.int64),
                "page": self._digests()[page_indices],
                "is_split": self._pages["n_parts"].to_numpy()[page_indices] > 1,
            }
        ).drop_duplicates(["substring", "page"])
        page_groups = occurrences.groupby("substring", sort=False)["page"]
        may_repeat = occurrences["is_split"] | (
            page_groups.transform("size") >= config.min_pages
        )
        capped = occurrences[
            may_repeat & (page_groups.cumcount() < config.min_pages)
        ].drop(columns="is_split")
        return pa.table({name: column.to_numpy() for name, column in capped.items()})

    def stripped(self, substrings: pa.Table) -> pa.Table:
        """Extract each page's main text using `repeated` flags and frequent substring counts."""
        is_repeated = substrings["repeated"].is_valid()
        frequent = substrings.filter(pc.invert(is_repeated))
        covered_by_frequent = self._covered_blocks(
            self._frequent_starts(frequent, in_article=True)
        )
        covered_by_repeated = self._covered_blocks(
            self._occurrences(substrings.filter(is_repeated))[0]
        )
        is_boilerplate = np.where(
            self._roles >= ord(MAIN), covered_by_frequent, covered_by_repeated
        )

        page_indices = self._page_of_block
        is_eligible = self._eligible

        def count_per_page(block_mask: np.ndarray) -> np.ndarray:
            return np.bincount(page_indices[block_mask], minlength=len(self._pages))

        is_unique = is_eligible & ~is_boilerplate
        keep_mask = np.where(
            count_per_page(is_unique)[page_indices], is_unique, is_eligible
        )
        lines = list_array(
            self._texts.filter(keep_mask),
            arrays.lengths_to_offsets(count_per_page(keep_mask)),
        )
        return pa.table(
            {
                "page_id": self._pages["page_id"],
                "url": self._pages["url"],
                "text": pc.binary_join(lines, "\n"),
                "n_blocks": np.diff(self._block_offsets),
                "n_repeated_blocks": count_per_page(is_boilerplate),
                "n_kept_blocks": count_per_page(keep_mask),
            }
        )

    def _digests(self) -> np.ndarray:
        """Return a hash of the words in each page's eligible blocks."""
        starts, ends = (self._tokens.offsets[n::2][self._eligible] for n in (1, 2))
        has_words = ends > starts
        hashes = arrays.mix64(
            self._hashes.at(starts[has_words], (ends - starts)[has_words])
        )
        digests = np.zeros(len(self._pages), np.uint64)
        np.add.at(digests, self._page_of_block[self._eligible][has_words], hashes)
        return digests.view(np.int64)

    def _frequent_starts(
        self, substring_counts: pa.Table, in_article: bool
    ) -> np.ndarray:
        """Return the start positions of substrings that meet their host's page count threshold."""
        starts, substring_indices = self._occurrences(substring_counts)
        n_pages, host_pages = (
            substring_counts[name].to_numpy()[substring_indices]
            for name in ("n_pages", "host_pages")
        )
        return starts[n_pages >= self._needed(host_pages, in_article)]

    def _needed(self, host_pages: int | np.ndarray, in_article: bool) -> np.ndarray:
        """Return the minimum page count for a substring to be frequent in a host."""
        config = self._rule
        min_pages = config.min_pages_in_article if in_article else config.min_pages
        min_share = config.min_share_in_article if in_article else config.min_share
        return np.maximum(
            min_pages, np.ceil(np.round(min_share * host_pages, 6)).astype(np.int64)
        )

    def _occurrences(self, substrings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start position and its row index in `substrings`."""
        starts = arrays.window_starts(self._offsets, self._rule.tokens)
        hashes = self._hashes.windows(self._rule.tokens)[starts].view(np.int64)
        substring_indices = pd.Index(substrings["substring"].to_numpy()).get_indexer(
            hashes
        )
        return starts[substring_indices >= 0], substring_indices[substring_indices >= 0]

    def _covered_blocks(self, starts: np.ndarray) -> np.ndarray:
        is_covered = arrays.span_mask(
            starts, starts + self._rule.tokens, len(self._tokens.ids)
        )
        covered_cumsum = arrays.lengths_to_offsets(is_covered)
        text_starts = self._tokens.offsets[1::2]
        text_ends = self._tokens.offsets[2::2]
        return covered_cumsum[text_ends] - covered_cumsum[
            text_starts
        ] >= self._rule.coverage * (text_ends - text_starts)
