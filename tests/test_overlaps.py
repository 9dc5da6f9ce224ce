"""Test that read rescue explodes only overlapping regions into k-mers and is independent of library partitioning."""

import random

import pytest

from seqferry.operators.reads import rescue
from tests.builders import (
    HOST,
    TARGET,
    bases,
    make_genome,
    other_strand,
    table,
    make_unpaired_reads,
)
from tests.checks import to_multiset, coverage, canonical_kmers


def test_non_overlapping_reads_are_not_exploded_into_kmers(spark, monkeypatch):
    divergent_seq = bases(200, "divergent")
    exploded_seqs = []
    other_seqs = [
        *(bases(150, seed) for seed in range(200)),
        *[HOST[:150], TARGET[500:650]] * 50,
    ]

    def spy_linking_words(classified_df, host, original=rescue.linking_words):
        exploded_seqs.extend(row.seq for row in classified_df.collect())
        return original(classified_df, host)

    monkeypatch.setattr(rescue, "linking_words", spy_linking_words)
    reads_df = make_unpaired_reads(
        spark, [TARGET[:100] + divergent_seq[:100], divergent_seq[40:], *other_seqs]
    )
    assert to_multiset(
        rescue.rescue_reads(
            reads_df, make_genome(spark, TARGET), make_genome(spark, HOST), 1
        )
    ) == to_multiset([(1, 0, 1, 1, 30)])
    assert exploded_seqs == [divergent_seq[40:100]] * 2


def reference_rescued_reads(library_id: int, seqs: list[str]) -> list[tuple]:
    target_kmers = set(canonical_kmers(TARGET, 15).values())
    host_kmers = set(canonical_kmers(HOST, 31).values())
    kmers_by_read = [
        {kmer for kmer in canonical_kmers(seq, 31).values() if len(set(kmer)) > 2}
        - host_kmers
        for seq in seqs
    ]
    covered_bases = [coverage(seq, target_kmers, 15)[0] for seq in seqs]
    kept_read_nos, rescued_rows = {
        read_no
        for read_no, n in enumerate(covered_bases)
        if n and n >= min(50, len(seqs[read_no]) / 2)
    }, []
    for step in (1, 2, 3):
        kept_kmers = set().union(*(kmers_by_read[read_no] for read_no in kept_read_nos))
        newly_rescued = {
            read_no: n
            for read_no, kmers in enumerate(kmers_by_read)
            if read_no not in kept_read_nos and (n := len(kmers & kept_kmers)) >= 20
        }
        rescued_rows += [
            (library_id, 0, read_no, step, n) for read_no, n in newly_rescued.items()
        ]
        kept_read_nos |= set(newly_rescued)
    return rescued_rows


@pytest.mark.parametrize(("bin_kmers", "host_limit"), [(10**6, 10**6), (1500, 0)])
def test_rescue_is_exact_across_partitions_with_full_bins_and_large_host(
    spark, monkeypatch, bin_kmers, host_limit
):
    monkeypatch.setattr("seqferry.operators.reads.shares.SHARE_BASES", 2000)
    monkeypatch.setattr("seqferry.operators.reads.overlaps.MAX_BIN_KMERS", bin_kmers)
    strain = TARGET[:200] + bases(150, "new") * 2 + HOST[:50] + bases(500, "newer")
    rng = random.Random(5)

    def make_random_read() -> str:
        seq = strain[rng.randrange(len(strain)) :][: rng.randrange(60, 220)]
        return rng.choice(
            [seq, seq.lower(), other_strand(seq), seq[:40] + "é" + seq[41:]]
        )

    libraries = {
        library_id: ["", *(make_random_read() for _ in range(n_reads))]
        for library_id, n_reads in {-1: 90, 0: 40, 2**40: 12}.items()
    }
    rows = [
        (library_id, 0, read_no, "r", seq, None)
        for library_id, seqs in libraries.items()
        for read_no, seq in enumerate(seqs)
    ]
    expected = [
        row
        for library_id, seqs in libraries.items()
        for row in reference_rescued_reads(library_id, seqs)
    ]
    assert {row[3] for row in expected} == {1, 2, 3}
    target = make_genome(spark, TARGET)
    host = make_genome(spark, HOST, broadcast_limit=host_limit)
    assert to_multiset(
        rescue.rescue_reads(table(spark, "fastq_reads", rows + rows[:9]), target, host)
    ) == to_multiset(expected)
