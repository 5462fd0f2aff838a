"""Decompress gzip objects and parse them into validated readings.

Spark's text reader can't distinguish a corrupt file from a short one without failing the job, and
doesn't provide line numbers. Decompression therefore runs in Python, while parsing and validation
stay in the JVM.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from glucostride.operators.joins import repartition_evenly
from glucostride.operators.parsing import parse_lines

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSED_CHUNK_BYTES = 16 * 1024
_LINES_PER_BLOCK = 128
_BYTES_PER_ARROW_BATCH = 8 * 1024 * 1024

_BLOCK_SCHEMA = pa.schema(
    [
        ("file_status", pa.string()),
        ("n_bytes", pa.int64()),
        ("first_line_no", pa.int64()),
        ("lines", pa.list_(pa.binary())),
    ]
)


def read_files(objects: DataFrame, deal_out: bool = True) -> DataFrame:
    """Decompress each row's `gz_bytes` into one row per line, parsed as a reading.

    `file_status` is 'ok', 'no_content' or 'damaged', and `n_bytes` is the decompressed size. An
    empty or unreadable file produces one row with a null `line_no`. A row is a valid reading if
    its `reason` is null; otherwise `raw_text` holds the rejected line, if any.

    Gzip is not splittable, so lines are repartitioned in small blocks before parsing. This avoids
    skew from large files or accounts with many files. Set `deal_out=False` to skip the shuffle
    when files are known to be small and evenly distributed.
    """
    passthrough_fields = [field for field in objects.schema if field.name != "gz_bytes"]
    schema = StructType(passthrough_fields + from_arrow_schema(_BLOCK_SCHEMA).fields)
    blocks = objects.mapInArrow(_unpack, schema)
    lines = (
        (repartition_evenly(blocks) if deal_out else blocks)
        .select("*", F.posexplode_outer("lines").alias("position", "line"))
        .select(
            *(field.name for field in passthrough_fields),
            "file_status",
            "n_bytes",
            (F.col("first_line_no") + F.col("position")).alias("line_no"),
            F.col("line").cast("string").alias("raw_line"),
        )
    )
    rejection_columns = {
        "raw_text": F.when(F.col("reason").isNotNull(), F.make_valid_utf8("raw_line")),
        "reason": F.when(F.col("file_status") != "ok", F.col("file_status"))
        .when(F.col("line_no").isNull(), "no_lines")
        .otherwise(F.col("reason")),
    }
    return parse_lines(lines).withColumns(rejection_columns).drop("raw_line")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded batches with one row per block of lines, including the object metadata."""
    for batch in batches:
        metadata = batch.drop_columns(["gz_bytes"])
        row_indices, blocks, buffered_bytes = [], [], 0
        for row_index, content in enumerate(batch["gz_bytes"]):
            for block in _iter_blocks(content.as_py()):
                row_indices.append(row_index)
                blocks.append(block)
                buffered_bytes += len(block[-1]) + sum(map(len, block[-1]))
                if buffered_bytes >= _BYTES_PER_ARROW_BATCH:
                    yield _with_blocks(metadata.take(row_indices), blocks)
                    row_indices, blocks, buffered_bytes = [], [], 0
        if blocks:
            yield _with_blocks(metadata.take(row_indices), blocks)


def _with_blocks(batch: pa.RecordBatch, blocks: list[tuple]) -> pa.RecordBatch:
    for field, values in zip(_BLOCK_SCHEMA, zip(*blocks)):
        batch = batch.append_column(field, pa.array(values, field.type))
    return batch


def _iter_blocks(content: bytes | None) -> Iterator[tuple[str, int, int, list[bytes]]]:
    """Yield one file's contents as rows matching `_BLOCK_SCHEMA`.

    The entire file is validated before any line is emitted. Large files are decompressed a second
    time to stream their lines, so the full text never has to fit in memory.
    """
    if not content:
        yield "no_content", 0, 1, []
        return
    is_small = len(content) <= _COMPRESSED_CHUNK_BYTES
    try:
        chunks = list(_inflate(content)) if is_small else _inflate(content)
        size = sum(map(len, chunks))
    except zlib.error:
        yield "damaged", 0, 1, []
        return
    if size == 0:
        yield "ok", 0, 1, []
    lines = _iter_lines(chunks if is_small else _inflate(content))
    line_no = 1
    while block := list(islice(lines, _LINES_PER_BLOCK)):
        yield "ok", size, line_no, block
        line_no += len(block)


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    line_buffer = []
    for chunk in chunks:
        first, *rest = chunk.split(b"\n")
        line_buffer.append(first)
        if rest:
            yield b"".join(line_buffer)
            yield from rest[:-1]
            line_buffer = rest[-1:]
    if last_line := b"".join(line_buffer):
        yield last_line


def _inflate(content: bytes) -> Iterator[bytes]:
    """Decompress in chunks. Raise `zlib.error` on anything but complete members, even padding."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for start in range(0, len(content), _COMPRESSED_CHUNK_BYTES):
        compressed = content[start : start + _COMPRESSED_CHUNK_BYTES]
        while compressed:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
            yield decompressor.decompress(compressed)
            compressed = decompressor.unused_data
    if not decompressor.eof:
        raise zlib.error("the last gzip member is cut short")
