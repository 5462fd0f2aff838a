"""Test SimHash grouping against reference fingerprints and all-pairs comparison in plain Python."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from glucostride import settings
from glucostride.llm import queries
from glucostride.llm.components import with_components
from glucostride.llm.simhash import (
    drop_near_duplicates,
    build_near_duplicate_edges,
    near_duplicate_groups,
    build_blocking_masks,
)
from tests.llm.building import (
    documents,
    find_hash_collision,
    normalize_rows,
    edge_case_rows,
    random_text,
    table,
)


def reference_simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes(fingerprints, radius):
    """Map each unsigned fingerprint to its connected component.

    Two fingerprints share an edge if their Hamming distance is at most `radius`.
    """
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= radius and b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = classes(fingerprints, 3)
    docs_with_id = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in docs_with_id if other in components[value]),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def duplicate_and_edge_case_rows():
    near_duplicates = [(n, f"{random_text(1, 900)} tail{n}") for n in range(10, 16)]
    return [
        *edge_case_rows(),
        *near_duplicates,
        (1, "One"),
        (2, "oNE"),
        (3, "É"),
        (4, "é"),
        (None, "one"),
    ]


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("n_points", [0, 10**4, 10**6, 10**9, 10**11, 10**13])
def test_blocking_masks_bound_block_size_and_cover_all_pairs_within_radius(
    n_points, radius
):
    masks = build_blocking_masks(n_points, radius, zone_rows=16_384)
    assert sum(n_points >> mask.bit_count() for mask in masks) <= 20 * 16_384
    for bits in combinations(range(64), radius):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(diff_mask & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("radius", "tile_rows", "zone_rows"), [(3, 8, 10**6), (2, 3, 20), (3, 8, 2**-14)]
)
def test_tiling_and_blocking_preserve_connected_components(
    spark, radius, tile_rows, zone_rows
):
    rng = Random(radius)
    fingerprints = {0, 2**64 - 1, 2**63}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]
    points_df = table(spark, signed_rows, fingerprint="int64").select("fingerprint")
    components_df = with_components(
        points_df,
        "fingerprint",
        build_near_duplicate_edges(points_df, radius, tile_rows, zone_rows),
    )
    actual = {}
    for value, component in components_df.collect():
        actual.setdefault(component, set()).add(value % 2**64)
    assert set(map(frozenset, actual.values())) == set(
        classes(fingerprints, radius).values()
    )


def test_groups_edge_case_rows_with_broadcast_disabled(spark, configure):
    configure({settings.BROADCAST_BYTES: 0, settings.GROUP_ROWS: 2})
    rows = duplicate_and_edge_case_rows()
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    unsigned_rows = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert normalize_rows(unsigned_rows) == normalize_rows(expected_groups(rows))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = duplicate_and_edge_case_rows()
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    groups = expected_groups(rows)
    expected = {
        row for row, (doc_id, _, component) in zip(rows, groups) if doc_id == component
    }
    assert deduplicated_df.columns == docs_df.columns
    assert normalize_rows(deduplicated_df.select("doc_id", "text")) == normalize_rows(
        expected
    )


def test_null_id_document_is_not_dropped_on_short_hash_collision(spark):
    duplicate_text, unique_text = find_hash_collision(spark)
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [(1, duplicate_text), (None, duplicate_text), (None, unique_text)]
        )
    )
    assert normalize_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, duplicate_text),
        (None, unique_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_groups_match_all_pairs_reference(spark, sample, sample_dir):
    groups = expected_groups(
        sample.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    expected = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in groups
    ]
    assert normalize_rows(queries.simhash_groups(spark, sample_dir)) == normalize_rows(
        expected
    )
