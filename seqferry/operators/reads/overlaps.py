"""Trimming of reads to the segments where a dropped read overlaps another read from the same library.

One row per k-mer would be many times the size of the reads, so runs of k-mers are shuffled as sequence segments.
A small library goes to one bin. A large one is sharded across many bins by minimizer, which identical k-mers
always share and adjacent k-mers usually do. In both cases, all copies of a k-mer land in one bin of bounded size.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, concat_ws

from seqferry.functions.code_sets import hash_codes
from seqferry.functions.kmers import NO_KMER, SequenceChunk, iter_sequence_chunks
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.sieve import compute_minimizers
from seqferry.operators.reads.target_filter import READ_KEY
from seqferry.session import task_count

# Shorter minimizers give longer segments; this length still has enough distinct values for 100,000 shards.
MINIMIZER_BASES = 11
BINS_PER_TASK = 32
# Sorting this many k-mers takes about 200 MB. Larger bins, e.g. from a very common k-mer, pass through untrimmed.
MAX_BIN_KMERS = 6_000_000

_BASE_BYTES = np.frombuffer(b"ACGT", np.uint8)


def _iter_batch_strips(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, SequenceChunk]]:
    for batch in filter(len, batches):
        start = 0
        for chunk in iter_sequence_chunks(batch["seq"]):
            yield batch.slice(start, len(chunk.offsets) - 1), chunk
            start += len(chunk.offsets) - 1


def _split_by_bin(
    batch: pa.RecordBatch, chunk: SequenceChunk, bins: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return a row with ``seq`` and ``bin`` for each run of k-mers in the same bin. ``NO_KMER`` means no bin."""
    boundaries = np.flatnonzero(np.diff(bins, prepend=NO_KMER))
    has_bin = bins[boundaries[:-1]] != NO_KMER
    starts = boundaries[:-1][has_bin]
    lengths = np.diff(boundaries)[has_bin] + k - 1
    offsets = np.append(0, np.cumsum(lengths))
    seq_bytes = _BASE_BYTES.take(
        chunk.bases.take(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        )
    )
    seqs = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(seq_bytes)
    )
    reads = batch.select([*READ_KEY, "kept"]).take(chunk.row_of(starts))
    return reads.append_column("seq", seqs).append_column("bin", pa.array(bins[starts]))


def _repeat_per_position(values: np.ndarray, chunk: SequenceChunk) -> np.ndarray:
    return np.repeat(values, np.diff(chunk.offsets))


def _hash_library_ids(batch: pa.RecordBatch) -> np.ndarray:
    return (
        hash_codes(batch["library_id"].cast(pa.int64()).to_numpy()) >> np.uint64(2)
    ).view(np.int64)


def _bin_read_segments(
    classified_reads: DataFrame, ignored_genome: Genome, k: int, n_bins: int
) -> DataFrame:
    # A large genome's prefilter has false positives, so it cannot be used to exclude k-mers.
    is_ignored = ignored_genome.prefilter(k) if ignored_genome.is_small else None

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in _iter_batch_strips(batches):
            bins = _repeat_per_position(_hash_library_ids(batch) % n_bins, chunk)
            n_shards = batch["n_shares"].to_numpy()
            if n_shards.max() > 1:
                shards = compute_minimizers(chunk, k, MINIMIZER_BASES).view(
                    np.int64
                ) % _repeat_per_position(n_shards, chunk)
                bins = (bins + shards) % n_bins
            np.putmask(
                bins,
                chunk.is_broken(k) | (is_ignored(chunk) if is_ignored else False),
                NO_KMER,
            )
            yield _split_by_bin(batch, chunk, bins, k)

    reads = classified_reads.dropna(subset="library_id").select(
        *READ_KEY, "kept", "seq", "n_shares"
    )
    return reads.mapInArrow(
        assign_bins, reads.withColumnRenamed("n_shares", "bin").schema
    )


def _shared_kmer_mask(keys: np.ndarray, library_ids: np.ndarray) -> np.ndarray:
    """Flag k-mers that occur at least twice, including once in a dropped read. Copies in kept reads are deduplicated.

    Each key is a k-mer code XORed with its library's hash, followed by a low bit that is set for kept reads. A key
    collision between libraries only causes extra k-mers to be retained.
    """
    order = np.argsort(keys)
    keys = keys[order]
    library_ids = library_ids[order]
    is_kept = (keys & 1).astype(bool)
    is_first = np.append(True, keys[1:] ^ keys[:-1] > 1)
    follows_kept = np.append(False, is_kept[:-1]) & ~is_first
    is_duplicate = follows_kept & np.append(False, library_ids[1:] == library_ids[:-1])
    is_shared = np.empty(len(keys), bool)
    is_shared[order] = np.where(
        is_kept, ~is_first & ~is_duplicate, ~(is_first & np.append(is_first[1:], True))
    )
    return is_shared


def trim_to_overlaps(
    classified_reads: DataFrame, ignored_genome: Genome, k: int, n_bins: int
) -> DataFrame:
    """Trim each read's ``seq`` to its overlapping segments, joined by N. Requires ``kept`` and ``n_shares`` columns.

    A dropped read retains every k-mer it shares with another read from the same library, as does at least one of
    the kept reads containing that k-mer. Other k-mers, and those in ``ignored_genome``, may be removed.
    """
    max_kmers = MAX_BIN_KMERS

    def trim_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_kmers = [], 0
        for batch in batches:
            buffered.append(batch)
            n_kmers += pc.sum(pc.binary_length(batch["seq"]), min_count=0).as_py() - (
                k - 1
            ) * len(batch)
            if n_kmers > max_kmers:
                yield from chain(buffered, batches)
                return
        (keys, library_ids), parts, offset = np.empty((2, n_kmers), np.int64), [], 0
        for rows, chunk in _iter_batch_strips(buffered):
            codes = chunk.codes(k)
            counts = np.diff(chunk.offsets) - k
            is_valid, span = codes != NO_KMER, slice(
                offset, offset := offset + counts.sum()
            )
            row_tags = _hash_library_ids(rows) << 1 | rows["kept"].to_numpy(
                zero_copy_only=False
            )
            keys[span] = codes[is_valid] << 1 ^ np.repeat(row_tags, counts)
            library_ids[span] = np.repeat(rows["library_id"].to_numpy(), counts)
            parts.append((rows, chunk, is_valid, span))
        is_shared = _shared_kmer_mask(keys, library_ids)
        for rows, chunk, is_valid, span in parts:
            bins = np.full(chunk.size, NO_KMER)
            bins[np.flatnonzero(is_valid)[is_shared[span]]] = rows["bin"][0].as_py()
            yield _split_by_bin(rows, chunk, bins, k)

    segments = _bin_read_segments(classified_reads, ignored_genome, k, n_bins)
    n_partitions = max(
        task_count(classified_reads.sparkSession), n_bins // BINS_PER_TASK
    )
    trimmed = (
        segments.repartition(n_partitions, "bin")
        .groupBy("bin")
        .applyInArrow(trim_bin, segments.schema)
    )
    return trimmed.groupBy(*READ_KEY, "kept").agg(
        concat_ws("N", collect_list("seq")).alias("seq")
    )
