"""Test closed syncmer selection against a reference, and the resulting fingerprint similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from glucostride.llm.arrays import RollingHash, mix64
from glucostride.llm.syncmers import (
    ANCHOR,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.building import (
    documents,
    normalize_rows,
    edge_case_rows,
    random_text,
    table,
)


def reference_closed_syncmers(text, k, s):
    data = np.frombuffer((text or "").encode(), np.uint8)
    smer_hashes = RollingHash(mix64(data.astype(np.uint64) + 1)).windows(s).tolist()
    windows = (
        smer_hashes[start : start + k - s + 1] for start in range(len(data) - k + 1)
    )
    positions = [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    return positions or [0] * bool(text)


@pytest.mark.parametrize(("k", "s"), [(24, 6), (5, 4)])
def test_anchors_match_reference_closed_syncmers_on_edge_case_rows(spark, k, s):
    rows = edge_case_rows() + [(n, random_text(n, n)) for n in range(20)]
    actual = fingerprint_documents(documents(spark, rows), k, s).collect()
    positions = [
        (n, np.frombuffer(data, ANCHOR)["gap"].cumsum().tolist()) for n, data in actual
    ]
    assert normalize_rows(positions) == normalize_rows(
        (n, reference_closed_syncmers(t, k, s)) for n, t in rows
    )
    assert len({row.fingerprint for row in actual if row.doc_id == 910}) == 1


def test_similarity_reflects_overlap_regardless_of_position(spark):
    first, second, third = (random_text(seed, 1000) for seed in range(3))
    cases = [
        (first, first, 1),
        (None, "", 1),
        ("short", "short", 1),
        ("short", "other", 0),
        (first, None, 0),
        (first, second, 0),
        (first + second, first + third, 0.5),
        (first + second, f"{second} moved {first}", 1),
        ("a" * 3000, "a" * 1000, 0.5),
    ]
    pairs_df = table(spark, cases, one="string", other="string", expected="float64")
    similarity = fingerprint_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    for actual, expected in pairs_df.select(similarity, "expected").collect():
        assert 0 <= actual <= 1 and actual == pytest.approx(expected, abs=0.03)


def test_equal_anchors_with_different_spacing_do_not_match(spark):
    def make_fingerprint(*gaps):
        return F.lit(
            np.array([(gap, n) for n, gap in enumerate(gaps)], ANCHOR).tobytes()
        )

    similarities = [
        fingerprint_similarity(make_fingerprint(1, 5, 5), other)
        for other in (make_fingerprint(9, 5, 5), make_fingerprint(2, 6, 7))
    ]
    assert tuple(spark.range(1).select(similarities).first()) == (1, 0)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
