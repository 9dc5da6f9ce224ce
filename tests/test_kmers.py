"""Test the vectorized k-mer kernels against string operations, and that broadcast and join-based matching agree."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seqferry.functions.code_sets import build_code_set, is_in_code_set
from seqferry.functions.kmers import NO_KMER, kmer_codes, iter_sequence_chunks
from seqferry.jobs.ingest import index_genomes
from seqferry.operators.reads import sieve
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.host import host_leaks, screen_for_host
from seqferry.operators.reads.reports import target_coverage
from seqferry.operators.reads.rescue import rescue_reads
from seqferry.operators.reads.target_filter import classify_reads, kept_reads
from seqferry.sources.tables import read_table
from tests.builders import (
    HOST,
    TARGET,
    bases,
    make_genome,
    other_strand,
    make_unpaired_reads,
    add_sequencing_errors,
)
from tests.checks import (
    assert_matches_reference,
    coverage,
    get_executed_plan,
    canonical_kmers,
)

property_test = hypothesis_settings(deadline=None, database=None)
sequences_strategy = st.lists(st.text("ACGT" * 12 + "acgtNé", max_size=90), max_size=5)


def code_of(kmer: str) -> int:
    return int(kmer.translate(str.maketrans("ACGT", "0123")), 4)


@property_test
@given(sequences_strategy, st.integers(1, 31))
def test_codes_encode_canonical_kmers(seqs, k):
    seqs = [*seqs, TARGET[:70]]
    (chunk,) = iter_sequence_chunks(pa.array(seqs, pa.string()))
    actual = [
        [code for code in codes if code != NO_KMER]
        for codes in chunk.lists(chunk.codes(k)).to_pylist()
    ]
    assert actual == [
        list(map(code_of, canonical_kmers(seq, k).values())) for seq in seqs
    ]


@property_test
@given(sequences_strategy, st.integers(1, 6))
def test_coverage_counts_positions_covered_by_matching_kmers(seqs, k):
    target_kmers = set(canonical_kmers(TARGET[: 4**k // 4 + k], k).values())
    (chunk,) = iter_sequence_chunks(pa.array(seqs, pa.string()))
    actual = chunk.coverage(
        np.isin(chunk.codes(k), list(map(code_of, target_kmers))), k
    ).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        coverage(seq, target_kmers, k) for seq in seqs
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 100_000])
def test_code_set_membership_is_exact(size):
    codes = np.random.default_rng(size).integers(0, 4**15, 2 * size + 5) << 20
    members = np.tile(codes[:size], 2)
    query_codes = np.append(codes, NO_KMER)
    assert (
        is_in_code_set(query_codes, build_code_set(members))
        == np.isin(query_codes, members)
    ).all()


def test_kmer_codes_rejects_k_above_maximum():
    with pytest.raises(ValueError, match="k must"):
        kmer_codes(None, 32)


def make_mixed_reads() -> list[str]:
    noisy_reads = [
        add_sequencing_errors(HOST[start : start + 300], 0.06, start)
        for start in range(0, 39_000, 600)
    ]
    boundary_reads = [
        HOST[32_768 - 40 + shift : 32_768 - 9 + shift] for shift in range(50)
    ]
    near_misses = [
        "N".join(HOST[start : start + 30] for start in range(0, 3100, 31)),
        HOST[-15:] + TARGET[:16],
    ]
    return [
        *noisy_reads,
        *map(other_strand, noisy_reads),
        *boundary_reads,
        *near_misses,
        bases(70_000, 1) + HOST[:31].lower(),
        "",
    ]


@pytest.mark.parametrize("broadcast_limit", [10**6, 0], ids=["broadcast", "joined"])
def test_matching_is_exact_with_and_without_broadcast(spark, broadcast_limit):
    seqs = make_mixed_reads()
    host = make_genome(spark, HOST, TARGET, broadcast_limit=broadcast_limit)
    actual_df = host.with_coverage(
        make_unpaired_reads(spark, seqs), "found", col("seq"), 31
    ).orderBy("read_no")
    genome_kmers = {
        *canonical_kmers(HOST, 31).values(),
        *canonical_kmers(TARGET, 31).values(),
    }
    assert host.is_small == bool(broadcast_limit)
    assert [tuple(row.found) for row in actual_df.collect()] == [
        coverage(seq, genome_kmers, 31) for seq in seqs
    ]


def test_host_screen_is_exact_with_undersized_prefilter(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_SIEVE_BYTES", 4096)
    seqs = make_mixed_reads() + [bases(200, seed) for seed in range(200)]
    host_kmers = set(canonical_kmers(HOST, 31).values())
    actual_df = screen_for_host(
        make_unpaired_reads(spark, seqs), make_genome(spark, HOST, broadcast_limit=0)
    ).orderBy("read_no")
    assert [row.suspect for row in actual_df.collect()] == [
        coverage(seq, host_kmers, 31)[0] > 0 for seq in seqs
    ]


@pytest.mark.parametrize(
    ("name", "run"),
    [
        ("host_leak_audit", host_leaks),
        ("divergent_read_rescue", rescue_reads),
        (
            "target_coverage",
            lambda reads_df, target, host: target_coverage(reads_df, target),
        ),
    ],
)
def test_reports_match_reference_for_genomes_too_large_to_broadcast(
    spark, data_dir, name, run
):
    genomes_df = read_table(spark, data_dir, "genomes")
    target, host = (
        Genome.of_kind(genomes_df, kind, broadcast_limit=0)
        for kind in ("target", "host")
    )
    assert_matches_reference(
        run(read_table(spark, data_dir, "fastq_reads"), target, host), data_dir, name
    )


def test_stored_index_is_used_only_for_indexed_k(spark, tmp_path):
    index = index_genomes({31: [make_genome(spark, HOST[:100])]}, tmp_path)
    extended_genome = make_genome(spark, HOST[:200], stored_index=index)
    assert (extended_genome.codes(31).count(), extended_genome.codes(21).count()) == (
        70,
        180,
    )


def test_classify_reads_shuffles_once_and_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(
        classify_reads(
            read_table(spark, data_dir, "fastq_reads"), make_genome(spark, TARGET)
        )
    )
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "qual#" not in plan and "read_name#" not in plan


def test_numbering_kept_reads_evaluates_matching_udf_once(spark, data_dir):
    plan = get_executed_plan(
        kept_reads(
            read_table(spark, data_dir, "fastq_reads"), make_genome(spark, TARGET)
        )
    )
    assert plan.count("ArrowEvalPython") == 1
