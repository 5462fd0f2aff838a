"""Test decontamination against brute-force greedy string tiling of every document-item pair."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from glucostride import settings
from glucostride.llm import queries
from glucostride.llm.arrays import mix64
from glucostride.llm.decontamination import drop_contaminated, find_contamination
from glucostride.llm.tiling import greedy_tiles, tile_patterns
from tests.llm.building import (
    documents,
    normalize_rows,
    edge_case_rows,
    random_text,
    table,
)

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def common_prefix_length(pattern_start, text_start):
        pairs = zip([*pattern[pattern_start:], "end"], [*text[text_start:], "stop"])
        return next(
            n
            for n, (pattern_token, text_token) in enumerate(pairs)
            if pattern_token != text_token
        )

    while True:
        matches = [
            (i, j, common_prefix_length(i, j))
            for i in range(len(pattern))
            for j in range(len(text))
        ]
        pattern_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        pattern[pattern_start : pattern_start + length] = ["marked"] * length
        text[text_start : text_start + length] = ["taken"] * length
        tiles.append((pattern_start, text_start, length))


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_rolling_hash_tiling_matches_reference(pattern, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert greedy_tiles(*hashed, min_match) == reference_greedy_tiling(
        pattern, text, min_match
    )


@given(st.lists(TOKENS, max_size=3), TOKENS, st.integers(1, 4))
def test_indexed_tiling_matches_reference(patterns, text, min_match):
    *hashed_patterns, hashed_text = (
        mix64(np.array(tokens, np.uint64)) for tokens in (*patterns, text)
    )
    expected = [
        reference_greedy_tiling(pattern, text, min_match) for pattern in patterns
    ]
    assert list(tile_patterns(hashed_patterns, hashed_text, min_match)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_seed_join_finds_all_pairs_despite_common_phrase(
    spark, configure, broadcast_bytes
):
    configure({settings.BROADCAST_BYTES: broadcast_bytes})
    items = [
        (n, f"w0 w1 w2 w3 {random_text(n, Random(n).randint(1, 9), 5)}")
        for n in range(12)
    ]
    rows = [
        (n, random_text(n + 50, 30, 5) + " w0 w1 w2 w3" * (n % 2)) for n in range(30)
    ]
    expected = [
        (doc_id, item_id, tiles)
        for doc_id, text in rows
        for item_id, item in items
        for tiles in [reference_greedy_tiling(item.split(), text.split(), 3)]
        if 10 * sum(tile[2] for tile in tiles) >= 6 * len(item.split())
    ]
    actual = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), 3, 0.6
    ).collect()
    assert 10 < len(expected) < 200
    assert normalize_rows(
        (row.doc_id, match.item_id, list(map(tuple, match.tiles)))
        for row in actual
        for match in row.matches
    ) == normalize_rows(expected)


def test_detects_reordered_and_reformatted_passages_among_edge_cases(spark):
    passages = [random_text(seed, 5) for seed in range(4)]
    items = [(7, " ".join(passages))] * 2 + [
        (None, random_text(910, 50)),
        (8, None),
        (9, "w1 w2"),
    ]
    rows = [
        (1, f"Before. {' — filler — '.join(reversed(passages)).upper()}!"),
        (2, f"{random_text(5, 100_000)} {passages[0]}, “{passages[3]}”"),
        (3, f"{passages[0]} and {passages[0]} and {passages[0]}"),
        *edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    actual = find_contamination(docs_df, benchmark_df).collect()
    flagged = [(r.doc_id, r.coverage, len(r.matches)) for r in actual if r.contaminated]
    assert len(actual) == len(rows)
    assert sorted(flagged) == [(1, 1, 1), (2, 0.5, 1), (910, 1, 1), (910, 1, 1)]
    clean_rows = [row for row in docs_df.collect() if row.doc_id not in (1, 2, 910)]
    assert normalize_rows(drop_contaminated(docs_df, benchmark_df)) == normalize_rows(
        clean_rows
    )


def test_locates_all_items_in_document_containing_entire_benchmark(spark):
    items = [(n, random_text(n, 12)) for n in range(2500)]
    docs_df = documents(spark, [(1, "\n".join(text for _, text in items))])
    matches = (
        find_contamination(docs_df, make_benchmark_df(spark, items)).first().matches
    )
    locations = [(match.item_id, *map(tuple, match.tiles)) for match in matches]
    assert locations == [(n, (0, 12 * n, 12)) for n, _ in items]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, random_text(1, 20))]
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, rows)
    ).isEmpty()
    result_df = find_contamination(documents(spark, rows), make_benchmark_df(spark, []))
    assert normalize_rows(result_df) == [(1, False, 0, [])]


def test_flags_sample_documents_containing_benchmark_items(spark, sample, sample_dir):
    def normalize_text(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize_text(text)
        for (text,) in sample.sql("SELECT text FROM benchmark").fetchall()
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in sample.sql("SELECT doc_id, text FROM documents").fetchall()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert (
        expected_ids
        and {row.doc_id for row in actual if row.contaminated} == expected_ids
    )
