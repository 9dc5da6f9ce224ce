"""Vectorized encoding of k-mers as 64-bit codes over Arrow batches of sequences.

A code uses two bits per base (A 0, C 1, G 2, T 3), with the first base most significant, so codes sort in the same
order as their k-mers. The canonical code is the smaller of the codes of a k-mer and its reverse complement.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    conv,
    lpad,
    translate,
)

MAX_K = 31
NO_KMER = -1
# Bases per chunk, small enough for the intermediate arrays to fit in the CPU cache.
CHUNK_BASES = 1 << 16

_INVALID_BASE = 4
_BASE_ENCODING = dict(zip(b"ACGTacgt", [0, 1, 2, 3] * 2))
_BASE_LOOKUP_TABLE = bytes(
    _BASE_ENCODING.get(byte, _INVALID_BASE) for byte in range(256)
)


def reduce_sliding_windows(
    values: np.ndarray, width: int, merge: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values in log(width) passes by merging windows ``step`` apart."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = merge(values[:-step], values[step:], step)
        span += step
    return values


def _encode_kmers(values: np.ndarray, k: int) -> np.ndarray:
    """Encode every window of ``k`` base values, using the narrowest possible dtype for intermediate results."""

    def concat_codes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        return (
            np.multiply(
                left,
                4**step,
                dtype=np.result_type(left, np.min_scalar_type(16**step - 1)),
            )
            | right
        )

    pow2_width = 1 << (k.bit_length() - 1)
    codes = reduce_sliding_windows(values, pow2_width, concat_codes).astype(np.int64)
    remainder = k - pow2_width
    return codes[: len(codes) - remainder] << 2 * remainder | codes[remainder:]


class SequenceChunk:
    """Consecutive sequences concatenated into one array, each followed by a separator that no k-mer can span."""

    def __init__(self, seqs: list[bytes]):
        self.offsets = np.append(
            0, np.cumsum(np.fromiter(map(len, seqs), np.int64, len(seqs)) + 1)
        )
        self.size = self.offsets[-1]
        self.bases = np.frombuffer(
            b" ".join([*seqs, b" " * MAX_K]).translate(_BASE_LOOKUP_TABLE), np.uint8
        )

    def is_broken(self, k: int) -> np.ndarray:
        """Return a mask of the positions whose ``k``-character window contains anything other than A, C, G or T."""
        return reduce_sliding_windows(
            self.bases[: self.size + k - 1] == _INVALID_BASE,
            k,
            lambda left, right, _: left | right,
        )

    def codes(self, k: int, canonical: bool = True) -> np.ndarray:
        """Return the k-mer code at each position, or ``NO_KMER`` where there is no valid k-mer."""
        values = self.bases[: self.size + k - 1] & 3
        codes = _encode_kmers(values, k)
        if canonical:
            np.minimum(codes, _encode_kmers(3 - values[::-1], k)[::-1], out=codes)
        np.putmask(codes, self.is_broken(k), NO_KMER)
        return codes

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def lists(self, values: np.ndarray) -> pa.Array:
        """Group per-position values into one list per sequence."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def coverage(self, hits: np.ndarray, k: int) -> pa.Array:
        """Return each sequence's number of positions covered by k-mer hits and its longest covered run."""
        is_covered = reduce_sliding_windows(
            np.concatenate([np.zeros(k, bool), hits]),
            k,
            lambda left, right, _: left | right,
        )
        run_bounds = np.flatnonzero(is_covered[1:] != is_covered[:-1])
        rows = self.row_of(run_bounds[::2])
        run_lengths = (run_bounds[1::2] - run_bounds[::2]).astype(np.int32)
        n_covered, longest_run = np.zeros((2, len(self.offsets) - 1), np.int32)
        np.add.at(n_covered, rows, run_lengths)
        np.maximum.at(longest_run, rows, run_lengths)
        return pa.StructArray.from_arrays(
            [n_covered, longest_run], ["covered", "longest_run"]
        )


def iter_sequence_chunks(seqs: pa.Array) -> Iterator[SequenceChunk]:
    """Split a batch into chunks at sequence boundaries. Nulls are treated as empty sequences."""
    seqs = seqs.fill_null("").cast(pa.large_binary())
    chunk_ids = np.cumsum(pc.binary_length(seqs).to_numpy()) // CHUNK_BASES
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(seqs)]
    seq_bytes = seqs.to_numpy(zero_copy_only=False)
    return (
        SequenceChunk(seq_bytes[start:stop].tolist())
        for start, stop in zip(boundaries, boundaries[1:])
    )


def map_sequence_chunks(
    seq: Column, compute: Callable[[SequenceChunk], pa.Array], return_type: str
) -> Column:
    """Apply ``compute`` to a sequence column as an Arrow UDF. It takes a chunk and returns one value per sequence."""

    def process_batch(seqs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(chunk) for chunk in iter_sequence_chunks(seqs)]
        )

    return arrow_udf(process_batch, return_type)(seq)


def validate_k(k: int) -> None:
    if not 1 <= k <= MAX_K:
        raise ValueError(f"k must lie between 1 and {MAX_K}, not {k}")


def kmer_codes(seq: Column, k: int, canonical: bool = True) -> Column:
    """Return a sequence's k-mer codes by start position, with ``NO_KMER`` where there is no valid k-mer."""
    validate_k(k)
    return map_sequence_chunks(
        seq, lambda chunk: chunk.lists(chunk.codes(k, canonical)), "array<bigint>"
    )


def distinct_kmer_codes(seq: Column, k: int) -> Column:
    """Return the distinct canonical k-mer codes of a sequence."""
    return array_remove(array_distinct(kmer_codes(seq, k)), NO_KMER)


def kmer_count(seq: Column, k: int) -> Column:
    """Count the valid k-mers in a sequence."""
    validate_k(k)

    def count_kmers(chunk: SequenceChunk) -> pa.Array:
        return pa.array(
            np.add.reduceat(~chunk.is_broken(k), chunk.offsets[:-1], dtype=np.int32)
        )

    return map_sequence_chunks(seq, count_kmers, "int")


def decode_kmer(code: Column, k: Column | int) -> Column:
    """Decode a code into its k-mer string."""
    return translate(lpad(conv(code.cast("string"), 10, 4), k, "0"), "0123", "ACGT")
