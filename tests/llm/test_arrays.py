"""Test the array and word helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from glucostride.llm import arrays
from glucostride.llm.texts import Words, chunks, flat_bytes

SMALL_INT_LISTS = st.lists(st.integers(0, 3), max_size=30)


@given(
    st.lists(
        st.none() | st.text("ab é\t\n\x0b\x0c\r\x1c\u00a0", max_size=12), max_size=6
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    joined = words.joined(np.arange(len(words.ids)), words.offsets)
    assert joined.to_pylist() == [
        " ".join(re.findall(r"[^ \t-\r]+", text or "")) for text in texts
    ]


def test_word_hashes_are_consistent_across_chunks():
    first = Words(pa.array(["a b"])).hashes()
    second = Words(pa.array(["b c"])).hashes()
    assert first[1] == second[0] and len({*first, *second}) == 3


def test_chunking_preserves_row_boundaries_and_order():
    texts = ["a" * size for size in (3, 0, 50, 4, 4, 4, 1)]
    text_chunks = list(chunks([pa.record_batch({"text": texts})], limit=8))
    assert len(text_chunks) > 2
    assert (
        b"".join(flat_bytes(chunk["text"])[0] for chunk in text_chunks)
        == "".join(texts).encode()
    )
    assert [
        text for chunk in text_chunks for text in chunk["text"].to_pylist()
    ] == texts


@given(SMALL_INT_LISTS, st.integers(1, 8))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert arrays.sliding_minimum(np.array(values), width).tolist() == expected


@given(SMALL_INT_LISTS, st.integers(1, 5))
def test_rolling_hashes_match_iff_windows_match(values, length):
    hashes = arrays.RollingHash(arrays.mix64(np.array(values, np.uint64) + 1)).windows(
        length
    )
    windows = [tuple(values[i : i + length]) for i in range(len(values) - length + 1)]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))
