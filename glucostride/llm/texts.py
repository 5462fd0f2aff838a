"""Executor-side text utilities: size-bounded Arrow batch chunking and vectorized tokenization."""

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from glucostride.llm.arrays import lengths_to_offsets, slices_of_size

# Bounds worker memory, since intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 * 1024 * 1024
# For work done per distinct word: larger chunks have fewer distinct words per byte.
LARGE_CHUNK_BYTES = 4 * CHUNK_BYTES


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `limit` bytes of `column`."""
    for batch in batches:
        for rows in slices_of_size(byte_lengths(batch[column]), limit):
            yield batch[rows]
    # Spark reuses the worker, and Arrow's pool would otherwise retain the memory this task freed.
    pa.default_memory_pool().release_unused()


@cache
def settle_worker() -> None:
    """Freeze existing objects so Spark's post-task garbage collection skips loaded modules.

    Scanning them takes longer than a short task. Objects created later are collected normally.
    """
    gc.collect()
    gc.freeze()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to texts in chunks, treating null as empty."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        slices = list(slices_of_size(byte_lengths(texts), CHUNK_BYTES)) or [slice(0, 0)]
        return pa.concat_arrays([func(texts[rows].fill_null("")) for rows in slices])

    return F.arrow_udf(apply_in_chunks, return_type)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their offsets. Values must not be null."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat `values` and row `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and row `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


class Words:
    """Dictionary-encoded words for a batch of texts, split on ASCII whitespace.

    `ids` holds the `vocabulary` index of every word in the batch, and `offsets` marks where each
    text's words start. Null texts have no words.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary.cast(pa.string())
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.offsets: np.ndarray = list_offsets(tokens)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike word IDs, hashes are stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(vocab_bytes, categorize=False)[self.ids]

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words at `positions` with single spaces, producing one text per row."""
        return pc.binary_join(
            list_array(self.vocabulary.take(self.ids[positions]), offsets), " "
        )
