"""Iterate over Arrow batches without holding a second full copy in memory."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

from seqferry.storage import CHUNK_BYTES


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as Python dicts, converting roughly ``CHUNK_BYTES`` of data at a time."""
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()
