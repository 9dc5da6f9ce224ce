"""Read BAM files into DataFrames of alignment records, following the SAM/BAM format specification.

Record boundaries can only be found by a sequential scan, so one task decompresses each file and uses the record
sizes to split it into blocks of whole records. Each block is then validated or decoded column by column, and the
blocks of large files are decoded in parallel across the cluster. CIGAR strings and tags are skipped.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seqferry.functions.gzip_bytes import decompress_chunks
from seqferry.functions.sequences import QUALITY_OFFSET
from seqferry.sources.folders import (
    FILE_ACCESS_ERRORS,
    split_files_into_blocks,
    scan_files,
)
from seqferry.storage import CHUNK_BYTES

BAM_SUFFIX = ".bam"

# Format constants: the magic bytes, the EOF marker (an empty gzip member) and the base lookup table by 4-bit code.
_MAGIC = b"BAM\x01"
BGZF_EOF_MARKER = bytes.fromhex(
    "1f8b08040000000000ff0600424302001b0003000000000000000000"
)
_BASES = np.frombuffer(b"=ACMGRSVTWYHKDBN", np.uint8)
# Fixed-length fields at the start of every record.
_FIXED_FIELDS_DTYPE = np.dtype(
    [
        ("size", "<i4"),
        ("ref_id", "<i4"),
        ("position", "<i4"),
        ("name_bytes", "u1"),
        ("mapq", "u1"),
        ("bin", "<u2"),
        ("n_operations", "<u2"),
        ("flag", "<u2"),
        ("n_bases", "<i4"),
        ("mate", "<i4", 3),
    ]
)
_NO_QUALITY, _MAX_QUALITY = 0xFF, 93
_BLOCK_SCHEMA = (
    "before bigint, content binary, starts array<bigint>, ref_names array<string>"
)
_RECORD_SCHEMA = "record_no bigint, qname string, flag int, ref_name string, ref_pos int, mapq int, seq string, qual string"


class _InvalidBamError(Exception):
    """Raised when a BAM file is invalid. The argument is the ``state`` to report."""


class _LazyGzipReader:
    """Buffered gzip reader that decompresses on demand. ``tail`` holds the last compressed bytes read."""

    def __init__(self, chunks: Iterator[bytes]):
        self.data, self.tail = bytearray(), b""
        self.pieces = decompress_chunks(map(self._note_tail, chunks))

    def _note_tail(self, chunk: bytes) -> bytes:
        self.tail = (self.tail + chunk[-len(BGZF_EOF_MARKER) :])[
            -len(BGZF_EOF_MARKER) :
        ]
        return chunk

    def has(self, n_bytes: int) -> bool:
        while (
            len(self.data) < n_bytes and (chunk := next(self.pieces, None)) is not None
        ):
            self.data += chunk
        return len(self.data) >= n_bytes

    def number_at(self, offset: int) -> int:
        return int.from_bytes(self.data[offset : offset + 4], "little", signed=True)

    def take(self, n_bytes: int) -> bytes:
        result = bytes(self.data[:n_bytes])
        del self.data[:n_bytes]
        return result


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _build_string_array(
    characters: np.ndarray, lengths: np.ndarray, is_valid: np.ndarray
) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    validity = np.packbits(is_valid, bitorder="little")
    return pa.Array.from_buffers(
        pa.string(), len(lengths), [*map(pa.py_buffer, (validity, offsets, characters))]
    )


class _RecordBlock:
    """A block of complete records and their start offsets. Each record must be at least as long as the fixed fields."""

    def __init__(self, content: bytes, starts: np.ndarray):
        self.content = content
        self.data = np.frombuffer(content, np.uint8)
        self.starts = starts
        self.fixed = (
            self.data[starts[:, None] + np.arange(_FIXED_FIELDS_DTYPE.itemsize)]
            .view(_FIXED_FIELDS_DTYPE)
            .ravel()
        )
        self.n_bases, self.name_bytes = (
            self.fixed[name].astype(np.int64) for name in ("n_bases", "name_bytes")
        )
        self.name_at = starts + _FIXED_FIELDS_DTYPE.itemsize
        self.bases_at = (
            self.name_at
            + self.name_bytes
            + 4 * self.fixed["n_operations"].astype(np.int64)
        )
        self.qualities_at = self.bases_at + (self.n_bases + 1) // 2

    def is_sound(self, n_references: int) -> bool:
        in_bounds = (self.n_bases >= 0) & (
            self.qualities_at + self.n_bases <= self.starts + 4 + self.fixed["size"]
        )
        has_valid_ref_id = (self.fixed["ref_id"] >= -1) & (
            self.fixed["ref_id"] < n_references
        )
        if not (in_bounds & has_valid_ref_id & (self.name_bytes > 0)).all():
            return False
        name_chars = self.data[_expand_ranges(self.name_at, self.name_bytes - 1)]
        return ((name_chars > 0) & (name_chars < 128)).all() and not self.data[
            self.name_at + self.name_bytes - 1
        ].any()

    def columns(self, record_offset: int, ref_names: pa.Array) -> list[pa.Array]:
        """Decode the records into Arrow columns. ``ref_names`` corresponds to the block's sorted distinct reference IDs."""
        nibble_indices = _expand_ranges(2 * self.bases_at, self.n_bases)
        packed = self.data[nibble_indices >> 1]
        qualities = (
            np.minimum(
                self.data[_expand_ranges(self.qualities_at, self.n_bases)], _MAX_QUALITY
            )
            + QUALITY_OFFSET
        )
        has_bases = self.n_bases > 0
        position = self.fixed["position"]
        name_lengths = self.name_bytes - 1
        has_qualities = has_bases & (
            self.data.take(self.qualities_at, mode="clip") != _NO_QUALITY
        )
        return [
            pa.array(record_offset + 1 + np.arange(len(self.starts))),
            _build_string_array(
                self.data[_expand_ranges(self.name_at, name_lengths)],
                name_lengths,
                name_lengths >= 0,
            ),
            pa.array(self.fixed["flag"].astype(np.int32)),
            ref_names.take(np.unique(self.fixed["ref_id"], return_inverse=True)[1]),
            pa.array(position + 1, mask=position + 1 <= 0),
            pa.array(self.fixed["mapq"].astype(np.int32)),
            _build_string_array(
                _BASES[np.where(nibble_indices & 1, packed & 15, packed >> 4)],
                self.n_bases,
                has_bases,
            ),
            _build_string_array(qualities, self.n_bases, has_qualities),
        ]


def _read_header(reader: _LazyGzipReader) -> list[str]:
    """Parse the BAM header and return its reference names."""

    def read_exact(n_bytes: int) -> bytes:
        if not reader.has(n_bytes):
            raise _InvalidBamError("bad_header")
        return reader.take(n_bytes)

    def read_length() -> int:
        if (length := int.from_bytes(read_exact(4), "little", signed=True)) < 0:
            raise _InvalidBamError("bad_header")
        return length

    def read_reference_name() -> str:
        name = read_exact(read_length() + 4)[:-4]
        if not re.fullmatch(rb"[\x01-\x7f]*\0", name):
            raise _InvalidBamError("bad_header")
        return name[:-1].decode()

    if read_exact(len(_MAGIC)) != _MAGIC:
        raise _InvalidBamError("bad_header")
    read_exact(read_length())
    return [read_reference_name() for _ in range(read_length())]


def _iter_valid_blocks(
    reader: _LazyGzipReader, n_references: int
) -> Iterator[_RecordBlock]:
    """Yield blocks of the records after the header, raising ``_InvalidBamError`` on the first invalid record."""
    while reader.has(1):
        starts, offset, error_state = [], 0, None
        while not error_state and offset < CHUNK_BYTES and reader.has(offset + 1):
            if not (
                reader.has(offset + 4)
                and reader.has(end := offset + 4 + reader.number_at(offset))
            ):
                error_state = "cut_record"
            elif end - offset < _FIXED_FIELDS_DTYPE.itemsize:
                error_state = "bad_record"
            else:
                starts.append(offset)
                offset = end
        block = _RecordBlock(reader.take(offset), np.array(starts, np.int64))
        if not block.is_sound(n_references):
            raise _InvalidBamError("bad_record")
        if error_state:
            raise _InvalidBamError(error_state)
        yield block


def _validate_bam(chunks: Iterator[bytes]) -> Iterator[dict]:
    reader = _LazyGzipReader(chunks)
    state = "ok"
    n_records = 0
    n_bases = 0
    try:
        try:
            for block in _iter_valid_blocks(reader, len(_read_header(reader))):
                n_records, n_bases = n_records + len(block.starts), n_bases + int(
                    block.n_bases.sum()
                )
        except _InvalidBamError as error:
            (state,) = error.args
            # Drain the stream: gzip corruption detected later is the more likely root cause, so it takes precedence.
            for _ in reader.pieces:
                pass
    except zlib.error:
        state = "bad_gzip"
    except FILE_ACCESS_ERRORS:
        state = "no_access"
    if state == "ok" and reader.tail != BGZF_EOF_MARKER:
        state = "no_end_mark"
    yield (
        {"state": state, "n_records": n_records, "n_bases": n_bases}
        if state == "ok"
        else {"state": state}
    )


def bam_health(files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each file's validation ``state``, plus record and base counts for valid files, without decoding records.

    The state is the first that applies of ``no_access``, ``bad_gzip``, ``bad_header``, ``cut_record`` or
    ``bad_record`` (depending on the first invalid record), ``no_end_mark`` and ``ok``. A file without an EOF marker
    may have been truncated at a record boundary.
    """
    return scan_files(
        files, key, _validate_bam, "state string, n_records bigint, n_bases bigint"
    )


def _split_into_blocks(chunks: Iterator[bytes]) -> Iterator[dict]:
    reader, record_offset = _LazyGzipReader(chunks), 0
    ref_names_by_id = dict(enumerate(_read_header(reader)))
    for block in _iter_valid_blocks(reader, len(ref_names_by_id)):
        ref_names = [
            ref_names_by_id.get(ref_id)
            for ref_id in np.unique(block.fixed["ref_id"]).tolist()
        ]
        yield {
            "before": record_offset,
            "content": block.content,
            "starts": block.starts,
            "ref_names": ref_names,
        }
        record_offset += len(block.starts)


def bam_records(files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Decode the records of files that passed ``bam_health``, using the schema of the bam_records table.

    Records are numbered in file order and positions are 1-based. Missing values are null.
    """
    schema = StructType(
        [*(files.schema[name] for name in key), *StructType.fromDDL(_RECORD_SCHEMA)]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            block = _RecordBlock(
                row["content"].as_py(), row["starts"].values.to_numpy()
            )
            key_arrays = [pa.repeat(row[name], len(block.starts)) for name in key]
            yield pa.record_batch(
                key_arrays
                + block.columns(row["before"].as_py(), row["ref_names"].values),
                schema.names,
            )

    return split_files_into_blocks(
        files, key, _split_into_blocks, _BLOCK_SCHEMA, then=(decode, schema)
    )
