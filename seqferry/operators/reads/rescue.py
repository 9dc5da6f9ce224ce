"""Rescue dropped reads that overlap kept reads, recovering target sequence where the strain differs from the genome.

Overlaps are detected through shared k-mers, never by pairwise comparison. There is one k-mer per base and few of
them link a dropped read to another read, so reads are trimmed to their overlaps before being exploded to one row
per k-mer. A single aggregation then finds the linking k-mers. Partial aggregation combines duplicates before the
shuffle, so even a k-mer present in every read causes no skew. The remaining steps are semi-joins on those k-mers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    shiftright,
)

from seqferry.functions.kmers import distinct_kmer_codes
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.overlaps import trim_to_overlaps
from seqferry.operators.reads.shares import with_shard_counts
from seqferry.operators.reads.target_filter import READ_KEY, classify_reads
from seqferry.operators.skew import filter_by_ids
from seqferry.session import run_concurrently, materialize

RESCUE_K = 31
MIN_SHARED_KMERS = 20
RESCUE_ITERATIONS = 3

_READ = list(READ_KEY)
_WORD = ["library_id", "code"]


def _has_three_distinct_bases(code: Column) -> Column:
    """Check whether a k-mer contains at least three distinct bases.

    It has at most two if and only if the low bit, the high bit or their XOR is constant across all its bases.
    """
    low_bit_mask = int("01" * RESCUE_K, 2)
    high_bits = shiftright(code, 1)

    def has_mixed_bits(bits: Column) -> Column:
        return ~bits.bitwiseAND(low_bit_mask).isin(0, low_bit_mask)

    return (
        has_mixed_bits(code)
        & has_mixed_bits(high_bits)
        & has_mixed_bits(code.bitwiseXOR(high_bits))
    )


def _extract_complex_kmers(reads: DataFrame) -> DataFrame:
    """Return each read's distinct k-mers, excluding low-complexity ones, which are not evidence of an overlap."""
    kmers = reads.select(
        *_READ, "kept", explode(distinct_kmer_codes(col("seq"), RESCUE_K)).alias("code")
    )
    return kmers.filter(_has_three_distinct_bases(col("code")))


def linking_words(classified_reads: DataFrame, host: Genome) -> DataFrame:
    """Return non-host k-mers that a dropped read shares with another read; ``in_kept`` flags those in a kept read."""
    in_kept = bool_or("kept").alias("in_kept")
    n_dropped = count_if(~col("kept")).alias("n_dropped")
    kmer_counts = (
        _extract_complex_kmers(classified_reads).groupBy(*_WORD).agg(in_kept, n_dropped)
    )
    shared_kmers = kmer_counts.filter(
        "n_dropped > 1 OR n_dropped = 1 AND in_kept"
    ).drop("n_dropped")
    return shared_kmers.join(host.codes(RESCUE_K), "code", "left_anti")


def _find_rescued_reads(shared_kmers: DataFrame, iteration: int) -> DataFrame:
    counts = shared_kmers.groupBy(*_READ).agg(
        lit(iteration).alias("round_no"), count("*").cast("int").alias("n_shared")
    )
    return counts.filter(col("n_shared") >= MIN_SHARED_KMERS)


def rescue_reads(
    reads: DataFrame,
    target: Genome,
    host: Genome,
    n_iterations: int = RESCUE_ITERATIONS,
) -> DataFrame:
    """Iteratively rescue dropped reads that are linked to their library's kept reads by non-host k-mers.

    A dropped read is rescued in the first iteration (``round_no``) in which it shares enough distinct k-mers
    (``n_shared``) with the reads kept or rescued so far.
    """

    def classify_and_trim() -> DataFrame:
        reads_with_shard_counts, n_shards = with_shard_counts(reads)
        classified_reads = classify_reads(
            reads_with_shard_counts, target, carry=["seq", "n_shares"]
        )
        return materialize(trim_to_overlaps(classified_reads, host, RESCUE_K, n_shards))

    trimmed_reads, _ = run_concurrently(
        reads.sparkSession, classify_and_trim, lambda: host.codes(RESCUE_K)
    )
    linking_kmers = materialize(linking_words(trimmed_reads, host))
    dropped_reads = trimmed_reads.filter("NOT kept")
    shared_with_kept = materialize(
        filter_by_ids(
            _extract_complex_kmers(dropped_reads),
            linking_kmers.filter("in_kept").select(*_WORD),
        )
    )
    dropped_only_kmers = linking_kmers.filter("NOT in_kept").select(*_WORD)
    rescued = materialize(_find_rescued_reads(shared_with_kept, 1))
    for iteration in range(2, n_iterations + 1):
        rescued_kmers = (
            _extract_complex_kmers(filter_by_ids(dropped_reads, rescued.select(*_READ)))
            .select(*_WORD)
            .distinct()
        )
        added_kmers = materialize(filter_by_ids(rescued_kmers, dropped_only_kmers))
        matches = _find_rescued_reads(
            shared_with_kept.unionByName(
                filter_by_ids(_extract_complex_kmers(dropped_reads), added_kmers)
            ),
            iteration,
        )
        rescued = materialize(
            rescued.unionByName(matches.join(rescued, _READ, "left_anti"))
        )
    return rescued
