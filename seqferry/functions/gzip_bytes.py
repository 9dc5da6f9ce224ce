"""Strict, streaming gzip helpers. Spark has no built-in function to compress or decompress column values."""

import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from seqferry.storage import CHUNK_BYTES, iter_source_chunks

GZIP_WBITS = 16 + zlib.MAX_WBITS
# Higher levels are several times slower on bases and quality scores and save little space.
GZIP_LEVEL = 1


def decompress_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress in bounded memory. Raise ``zlib.error`` unless the input is one or more complete gzip members."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for pending in chunks:
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(pending, CHUNK_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if not decompressor.eof:
        raise zlib.error("gzip data is cut off")


def deflate(data: bytes) -> bytes:
    """Compress data into one gzip member. The timestamp is omitted, so the output is deterministic."""
    return zlib.compress(data, GZIP_LEVEL, GZIP_WBITS)


def _map_binary_values(
    column: Column, convert: Callable[[bytes], bytes | None]
) -> Column:
    """Apply ``convert`` to each non-null value, yielding results in chunks to limit memory use on large batches."""

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results, buffered_bytes = [], 0
            for row_no, value in enumerate(batch, 1):
                results.append(convert(value.as_py()) if value.is_valid else None)
                buffered_bytes += len(results[-1] or b"")
                if buffered_bytes >= CHUNK_BYTES or row_no == len(batch):
                    yield pa.array(results, pa.binary())
                    results, buffered_bytes = [], 0

    return arrow_udf(convert_batches, "binary")(column)


def gzip(text: Column) -> Column:
    """Compress each value into one gzip member."""
    return _map_binary_values(text.cast("binary"), deflate)


def try_gunzip(content: Column) -> Column:
    """Decompress each value, returning null unless it is one or more complete gzip members."""

    def try_decompress(content: bytes) -> bytes | None:
        try:
            return b"".join(decompress_chunks(iter_source_chunks(content)))
        except zlib.error:
            return None

    return _map_binary_values(content, try_decompress)
