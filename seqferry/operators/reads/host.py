"""Detection of host sequence, which is personal data, in reads."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    shiftright,
    size,
    when,
    xxhash64,
)

from seqferry.functions.evaluation import once
from seqferry.functions.kmers import NO_KMER
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.target_filter import READ_KEY, classify_reads

HOST_K = 31


def host_leaks(reads: DataFrame, target: Genome, host: Genome) -> DataFrame:
    """Return kept reads containing k-mers found in the host but not the target, with their host coverage."""
    host_only = replace(host, without=target)
    kept_reads = classify_reads(reads, target, carry=["seq"]).filter("kept")
    coverage = host_only.with_coverage(kept_reads, "host", col("seq"), HOST_K)
    leaks = coverage.withColumn("host", once(col("host"))).filter("host.covered > 0")
    return leaks.selectExpr(
        *READ_KEY, "n_bases", "host.covered AS host_bases", "host.longest_run"
    )


def _with_host_match(probes: DataFrame, host: Genome, name: str) -> DataFrame:
    """Flag rows whose ``probe`` k-mer is in the host. Null probes get salted, non-matching keys to avoid skew."""
    salted_key = xxhash64(*READ_KEY).bitwiseOR(lit(-(2**63)))
    host_codes = host.codes(HOST_K).withColumn(name, lit(True))
    joined = probes.withColumn("code", coalesce("probe", salted_key)).join(
        host_codes, "code", "left"
    )
    return joined.withColumn(name, col(name).isNotNull()).drop("code", "probe")


def screen_for_host(reads: DataFrame, host: Genome) -> DataFrame:
    """Flag each distinct read as ``suspect`` if it shares a k-mer with the host genome, which can be any size.

    A small genome is broadcast. For a large one, the Bloom filter rules out most non-host reads map-side. A
    single k-mer from each remaining read is joined to the genome first, which confirms nearly all host reads;
    only unconfirmed reads have all their candidate k-mers joined. The result is exact in both cases, and only
    about one k-mer per read is shuffled instead of one per base.
    """
    if host.is_small:
        coverage = host.with_coverage(reads, "host", col("seq"), HOST_K)
        return coverage.select(
            *READ_KEY, (col("host.covered") > 0).alias("suspect")
        ).distinct()

    def candidate_codes(seq: Column) -> Column:
        return array_remove(host.candidates(seq, HOST_K), NO_KMER)

    first_probes = reads.withColumn("passed", candidate_codes(col("seq"))).select(
        *READ_KEY,
        when(size("passed") > 1, col("seq")).alias("seq"),
        get("passed", shiftright(size("passed"), 1)).alias("probe"),
    )
    unconfirmed_seq = when(~col("confirmed"), col("seq"))
    remaining_probes = _with_host_match(first_probes, host, "confirmed").select(
        *READ_KEY,
        "confirmed",
        explode_outer(candidate_codes(unconfirmed_seq)).alias("probe"),
    )
    is_suspect = bool_or(col("confirmed") | col("found"))
    return (
        _with_host_match(remaining_probes, host, "found")
        .groupBy(*READ_KEY)
        .agg(is_suspect.alias("suspect"))
    )
