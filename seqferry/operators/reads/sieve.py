"""A Bloom filter that rejects most k-mers absent from a genome that is too large to broadcast.

The filter stores minimizers (Roberts et al., 2004) instead of k-mers. A k-mer's minimizer is its fixed-length
substring with the smallest hash. Adjacent k-mers usually share a minimizer, so only a sixth as many keys are needed,
and a 3 Gbp genome fits the size limit with a false positive rate of a few percent. There are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_construct_agg, col, expr

from seqferry.functions.code_sets import hash_codes
from seqferry.functions.kmers import (
    NO_KMER,
    SequenceChunk,
    reduce_sliding_windows,
    iter_sequence_chunks,
)

MAX_SIEVE_BYTES = 512 << 20
BITS_PER_KEY = 32
HASHES_PER_KEY = 3
MINIMIZER_BASES = 21

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096
_PAGE_BITS = 8 * _PAGE_BYTES


def compute_minimizers(
    chunk: SequenceChunk, k: int, n_bases: int = MINIMIZER_BASES
) -> np.ndarray:
    """Return the hashed minimizer of the k-mer at each position. Minimizers are strand-independent."""
    minimizer_length = min(k, n_bases)
    hashes = np.pad(
        hash_codes(chunk.codes(minimizer_length)), (0, k - minimizer_length)
    )
    return reduce_sliding_windows(
        hashes, k - minimizer_length + 1, lambda left, right, _: np.minimum(left, right)
    )


def _bit_indices(keys: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the bit indices of the keys, with one row per hash function."""
    return np.stack(
        [hash_codes(keys, seed) % np.uint64(n_bits) for seed in range(HASHES_PER_KEY)]
    ).view(np.int64)


@dataclass
class MinimizerBloomFilter:
    k: int
    bitmap: Broadcast

    def passes(self, chunk: SequenceChunk) -> np.ndarray:
        """Return whether the k-mer at each position might be in the genome."""
        keys = compute_minimizers(chunk, self.k)
        bitmap = self.bitmap.value
        is_run_start = np.append(True, keys[1:] != keys[:-1])
        bit_indices = _bit_indices(keys[is_run_start], 8 * len(bitmap))
        return (bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1).all(axis=0)[
            np.cumsum(is_run_start) - 1
        ]


def build_bloom_filter(
    segments: DataFrame, k: int, n_bases: int
) -> MinimizerBloomFilter:
    """Build a Bloom filter from a genome's segments on the cluster. Its size is capped at ``MAX_SIEVE_BYTES``."""
    n_keys = 2 * n_bases // (max(k - MINIMIZER_BASES, 0) + 2)
    n_pages = min(
        n_keys * BITS_PER_KEY // _PAGE_BITS + 1, MAX_SIEVE_BYTES // _PAGE_BYTES
    )

    def iter_bit_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_sequence_chunks(batch["seq"])
        ):
            keys = np.unique(
                compute_minimizers(chunk, k)[chunk.codes(k, canonical=False) != NO_KMER]
            )
            yield pa.record_batch(
                {"bit": _bit_indices(keys, n_pages * _PAGE_BITS).ravel()}
            )

    pages = (
        segments.select("seq")
        .mapInArrow(iter_bit_indices, "bit bigint")
        .groupBy(expr(f"bit DIV {_PAGE_BITS}").alias("page_no"))
        .agg(bitmap_construct_agg(col("bit") % _PAGE_BITS).alias("page"))
        .toArrow()
    )
    bitmap = np.zeros((n_pages, _PAGE_BYTES), np.uint8)
    page_data = np.frombuffer(b"".join(pages["page"].to_pylist()), np.uint8)
    bitmap[pages["page_no"].to_numpy()] = page_data.reshape(-1, _PAGE_BYTES)
    return MinimizerBloomFilter(
        k, segments.sparkSession.sparkContext.broadcast(bitmap.ravel())
    )
