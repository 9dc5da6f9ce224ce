"""K-mer statistics for cases where counting every k-mer would be too expensive.

There is roughly one k-mer per base, so the full set is never shuffled. Each task aggregates or filters its k-mers
locally, and only sketches and candidates are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    pmod,
    xxhash64,
)

from seqferry.functions.kmers import (
    NO_KMER,
    distinct_kmer_codes,
    kmer_codes,
    kmer_count,
    decode_kmer,
)
from seqferry.operators.reads.shares import with_shard_counts
from seqferry.operators.reads.target_filter import READ_KEY
from seqferry.operators.skew import filter_by_ids
from seqferry.session import materialize

SKETCH_K = 21
# A HyperLogLog sketch with 2 ** REGISTER_BITS registers has a standard error of 1.15%.
REGISTER_BITS = 13
# Size partitions so a frequent k-mer occurs in this many reads per task. With fewer, most would qualify by chance.
MIN_TASK_SUPPORT = 10
# The k-mers of this many shards fit in any task, so inputs up to this size are sketched without repartitioning.
MAX_SHARDS_PER_TASK = 4


def estimate_library_complexity(reads: DataFrame, k: int = SKETCH_K) -> DataFrame:
    """Compute each library's exact total k-mer count and a HyperLogLog estimate of its distinct k-mer count.

    A task with more than a few libraries falls back to sort-based aggregation, so reads are repartitioned to about
    one shard of bases per task, whose k-mers fit in memory. Duplicate rows do not affect a sketch.
    """
    read_kmer_counts = reads.select(
        *READ_KEY, kmer_count(col("seq"), k).alias("n")
    ).distinct()
    totals = read_kmer_counts.groupBy("library_id").agg(F.sum("n").alias("n_kmers"))
    reads_with_shard_counts, n_partitions = with_shard_counts(reads)
    sharded_reads = reads_with_shard_counts.select(
        "library_id",
        pmod(xxhash64("mate", "read_no"), "n_shares").alias("share"),
        "seq",
    )
    partitioned_reads = (
        sharded_reads.repartition(n_partitions, "library_id", "share")
        if n_partitions > MAX_SHARDS_PER_TASK
        else reads
    )
    codes = partitioned_reads.select(
        "library_id", explode(kmer_codes(col("seq"), k)).alias("code")
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("code", REGISTER_BITS))
    estimates = (
        codes.filter(col("code") != NO_KMER)
        .groupBy("library_id")
        .agg(estimate.alias("estimate"))
    )
    distinct_kmers = least("estimate", "n_kmers").alias("distinct_kmers")
    return totals.join(estimates, "library_id", "left").select(
        "library_id", "n_kmers", distinct_kmers
    )


def candidate_kmers(read_kmers: DataFrame, min_fraction: float) -> DataFrame:
    """Return every ``code`` in the ``codes`` of at least ``min_fraction`` of a partition's reads, with few extras.

    Uses lossy counting: all counts are decremented once per ``1 / min_fraction`` reads and evicted on reaching zero.
    """

    def run_lossy_counting(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        n_reads = 0
        total_decrement = 0
        for batch in batches:
            codes, merged_counts = np.unique(
                np.append(candidates, batch["codes"].flatten()), return_counts=True
            )
            merged_counts[np.searchsorted(codes, candidates)] += counts - 1
            n_reads += len(batch)
            decrement = max(
                math.ceil(round(min_fraction * n_reads, 6)) - 1 - total_decrement, 0
            )
            candidates = codes[merged_counts > decrement]
            counts = merged_counts[merged_counts > decrement] - decrement
            total_decrement = total_decrement + decrement
        yield pa.record_batch({"code": candidates})

    return read_kmers.mapInArrow(run_lossy_counting, "code bigint")


def find_frequent_kmers(
    reads: DataFrame, min_fraction: float = 0.01, k: int = SKETCH_K
) -> DataFrame:
    """Find exactly the canonical k-mers present in at least ``min_fraction`` of the reads, with exact ``n_reads``.

    A globally frequent k-mer must be frequent in at least one partition. The first pass finds these candidates,
    and the second pass counts only them.
    """
    sequences = materialize(reads.select("seq"))
    min_support = round(sequences.count() * min_fraction, 6)
    read_kmers = sequences.select(distinct_kmer_codes(col("seq"), k).alias("codes"))
    candidates = candidate_kmers(
        read_kmers.coalesce(max(1, int(min_support / MIN_TASK_SUPPORT))), min_fraction
    )
    occurrences = filter_by_ids(
        read_kmers.select(explode("codes").alias("code")),
        materialize(candidates.distinct()),
    )
    frequent_kmers = (
        occurrences.groupBy("code")
        .agg(count("*").alias("n_reads"))
        .filter(col("n_reads") >= min_support)
    )
    return frequent_kmers.select(decode_kmer(col("code"), k).alias("kmer"), "n_reads")
