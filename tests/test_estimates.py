"""Check sketches against exact counts, and models and alignment against ground truth."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from seqferry.operators.models import predict_read_origins
from seqferry.operators.reads import sketches
from seqferry.operators.reads.aligned_filter import classify_by_alignment
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.rescue import linking_words, rescue_reads
from seqferry.operators.reads.similarity import find_similar_libraries
from seqferry.operators.reads.sketches import estimate_library_complexity
from seqferry.operators.reads.target_filter import classify_reads
from seqferry.plans import reads, submissions
from seqferry.sources.tables import read_table
from tests.builders import (
    HOST,
    TARGET,
    bases,
    make_genome,
    other_strand,
    table,
    make_unpaired_reads,
    add_sequencing_errors,
)
from tests.checks import (
    to_multiset,
    run_reference_query,
    get_executed_plan,
    canonical_kmers,
)


@pytest.fixture(scope="module")
def medium(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def judged(medium) -> list[dict]:
    return [
        read
        for read in run_reference_query(medium, "judged_reads")
        if not read["from_bam"]
    ]


def roc_auc(labeled_scores) -> float:
    """Compute ROC AUC from (label, score) pairs: the probability that a positive outscores a negative."""
    positive, negative = (
        np.array([score for label, score in labeled_scores if label is class_label])
        for class_label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def test_complexity_estimate_is_close_to_exact_distinct_count(spark, medium, judged):
    kmers_by_library = defaultdict(list)
    for read in judged:
        kmers_by_library[read["library_id"]] += canonical_kmers(
            read["seq"], 21
        ).values()
    estimates = reads.library_complexity(spark, medium).collect()
    assert {row.library_id: row.n_kmers for row in estimates} == {
        library_id: len(kmers) for library_id, kmers in kmers_by_library.items()
    }
    for row in estimates:
        assert row.distinct_kmers == pytest.approx(
            len(set(kmers_by_library[row.library_id])), rel=0.05, abs=3
        )


def test_complexity_of_empty_tiny_and_interleaved_libraries(spark):
    rows = [
        (1, 0, 1, "r", "ACGTN" * 9, None),
        (2, 7, 1, "r", "a" * 30, None),
        (2, 7, 2, "r", "T" * 30, None),
    ]
    rows += [
        (3 + read_no % 2, 0, read_no, "r", bases(1020, read_no % 1000), None)
        for read_no in range(2000)
    ]
    actual = {
        library_id: counts
        for library_id, *counts in estimate_library_complexity(
            table(spark, "fastq_reads", rows * 2)
        ).collect()
    }
    assert (actual[1], actual[2]) == ([0, 0], [20, 1])
    assert actual[3] == [1_000_000, pytest.approx(500_000, rel=0.04)]


def test_frequent_kmer_counts_are_exact_regardless_of_batch_size(
    spark, settings, medium, judged
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    dropped_seqs = [read["seq"] for read in judged if not read["kept"]]
    exact_counts = Counter(
        kmer for seq in dropped_seqs for kmer in set(canonical_kmers(seq, 21).values())
    )
    actual = dict(reads.frequent_dropped_kmers(spark, medium).collect())
    assert actual and actual == {
        kmer: count
        for kmer, count in exact_counts.items()
        if 100 * count >= len(dropped_seqs)
    }


def test_long_reads_produce_few_frequent_kmer_candidates(spark, monkeypatch):
    adapter = bases(30, "adapter")
    candidate_counts = []
    seqs = [bases(2000, i) + "N" + adapter * (i % 100 == 0) for i in range(800)]

    def spy_candidate_kmers(*args, original=sketches.candidate_kmers):
        candidate_counts.append(original(*args).count())
        return original(*args)

    monkeypatch.setattr(sketches, "candidate_kmers", spy_candidate_kmers)
    actual = dict(
        sketches.find_frequent_kmers(make_unpaired_reads(spark, seqs)).collect()
    )
    assert actual == dict.fromkeys(canonical_kmers(adapter, 21).values(), 8)
    assert candidate_counts == [10]


def test_repeat_in_half_of_reads_adds_no_linking_kmers(spark):
    divergent_seq = bases(300, "divergent")
    seqs = [
        TARGET[:100] + divergent_seq[:100],
        divergent_seq[40:200],
        divergent_seq[150:],
        *["G" * 150] * 500,
    ]
    reads_df = make_unpaired_reads(spark, seqs + [bases(150, i) for i in range(500)])
    target = make_genome(spark, TARGET)
    host = make_genome(spark, HOST)
    linking_df = linking_words(classify_reads(reads_df, target, carry=["seq"]), host)
    assert (
        "partial_" in get_executed_plan(linking_df)
        and "InArrow" not in get_executed_plan(linking_df)
        and linking_df.count() == 50
    )
    assert to_multiset(rescue_reads(reads_df, target, host)) == to_multiset(
        [(1, 0, 1, 1, 30), (1, 0, 2, 2, 20)]
    )


def test_length_quantile_rank_error_is_within_half_a_percentile(spark, medium, judged):
    rows = reads.read_length_quantiles(spark, medium).collect()
    assert len(rows) == 24
    for row in rows:
        group = [
            read
            for read in judged
            if (read["mate"] == 0, read["kept"]) == (row.tech == "long", row.kept)
        ]
        lengths = np.array([read["n_bases"] for read in group])
        assert row.n_reads == len(lengths) and row.n_bases in lengths
        assert (lengths <= row.n_bases).sum() >= math.floor(
            (row.pct - 0.5) / 100 * len(lengths)
        )
        assert (lengths < row.n_bases).sum() <= math.ceil(
            (row.pct + 0.5) / 100 * len(lengths)
        )


def assert_matches_exact_similarity(actual_df, library_seqs) -> None:
    seq_sets = defaultdict(set)
    for library_id, seq in library_seqs:
        seq_sets[library_id] |= {seq.upper()} if len(seq) >= 50 else set()
    exact_pairs = {
        (
            a,
            b,
            len(seq_sets[a] & seq_sets[b]),
            len(seq_sets[a] & seq_sets[b]) / len(seq_sets[a] | seq_sets[b]),
        )
        for a, b in combinations(
            sorted(key for key in seq_sets if len(seq_sets[key]) >= 10), 2
        )
    }
    rows = list(map(tuple, actual_df.collect()))
    assert rows and len(rows) == len(set(rows))
    assert (
        {pair for pair in exact_pairs if pair[3] >= 0.6}
        <= set(rows)
        <= {pair for pair in exact_pairs if pair[3] >= 0.5}
    )


def test_similar_libraries_match_exact_jaccard_similarity(spark, medium, judged):
    library_seqs = [(read["library_id"], read["seq"]) for read in judged]
    assert_matches_exact_similarity(
        reads.similar_libraries(spark, medium), library_seqs
    )


def test_similar_libraries_with_sharding_duplicates_and_sequence_common_to_all(
    spark, monkeypatch
):
    monkeypatch.setattr("seqferry.operators.reads.similarity.MEMBERS_PER_SHARE", 7)
    spans = {
        1: (0, 20),
        9: (0, 20),
        5: (0, 20),
        2: (3, 23),
        7: (3, 23),
        3: (12, 32),
        4: (50, 58),
        6: (50, 58),
    }
    library_seqs = [
        (library_id, HOST[start : start + 50])
        for library_id, span in spans.items()
        for start in range(*span)
    ]
    library_seqs += [
        (library_id, seq)
        for library_id in spans
        for seq in (TARGET[:60], TARGET[:60].lower(), bases(49, library_id))
    ]
    rows = [
        (library_id, 1, read_no, "r", seq, None)
        for read_no, (library_id, seq) in enumerate(library_seqs)
    ]
    assert_matches_exact_similarity(
        find_similar_libraries(table(spark, "fastq_reads", rows)), library_seqs
    )


def test_alignment_keeps_noisier_reads_than_exact_matching_and_drops_host_reads(spark):
    noisy_seqs = [
        add_sequencing_errors(TARGET[start : start + 250], 0.18, start)
        for start in range(0, 2700, 27)
    ]
    off_target_seqs = [HOST[start : start + 250] for start in range(0, 39_000, 250)] + [
        bases(200_000, "long"),
        "N" * 90,
        "ACGT",
        "",
    ]
    reads_df = make_unpaired_reads(
        spark, [*noisy_seqs, *map(other_strand, noisy_seqs), *off_target_seqs]
    )
    target = make_genome(spark, TARGET)
    kept_by_alignment = {
        row.read_no
        for row in classify_by_alignment(reads_df, target).filter("kept").collect()
    }
    kept_by_exact_match = {
        row.read_no for row in classify_reads(reads_df, target).filter("kept").collect()
    }
    assert kept_by_alignment <= set(range(200))
    assert len(kept_by_alignment) >= 194 and len(kept_by_exact_match) < 150


def test_alignment_filter_is_superset_of_exact_filter_and_independent_of_execution_plan(
    spark, settings, data_dir
):
    classified_reads = reads.target_filter_aligned(spark, data_dir).collect()
    kept_by_exact_match = [
        read
        for read in run_reference_query(data_dir, "judged_reads")
        if read["kept"] and not read["from_bam"]
    ]
    kept_keys = {row[:3] for row in classified_reads if row.kept}
    assert {
        (read["library_id"], read["mate"], read["read_no"])
        for read in kept_by_exact_match
    } <= kept_keys

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "61"})
    unknown_bases_df = table(
        spark, "genomes", [(99, "target", "", ">n\n" + "N" * 99_999)]
    )
    padded_df = read_table(spark, data_dir, "genomes").union(unknown_bases_df)
    reordered_df = (
        read_table(spark, data_dir, "fastq_reads")
        .repartition(5)
        .sortWithinPartitions(xxhash64("seq"))
    )
    assert to_multiset(
        classify_by_alignment(
            reordered_df, Genome.of_kind(padded_df, "target", broadcast_limit=0)
        )
    ) == to_multiset(classified_reads)


def test_alignment_counts_bases_aligned_to_target(spark):
    seqs = {
        (0, 1): TARGET[:137].lower(),
        (0, 2): other_strand(TARGET[-26:]),
        (0, 3): TARGET[100:200] + TARGET[230:330],
        (0, 4): HOST[:300] + TARGET[500:600] + HOST[300:600],
        (0, 5): TARGET[700:719],
        (1, 1): HOST[:100],
        (2, 1): TARGET[900:1000],
    }
    reads_df = table(
        spark,
        "fastq_reads",
        [(1, *key, "r", seq, None) for key, seq in seqs.items()] * 2,
    )
    actual = {
        (row.mate, row.read_no): row
        for row in classify_by_alignment(reads_df, make_genome(spark, TARGET)).collect()
    }
    assert [actual[key].aligned for key in seqs] == [137, 26, 200, 100, 19, 0, 100]
    assert actual[1, 1].kept and not actual[1, 1].matched


def test_origin_model_separates_host_from_target_in_held_out_libraries(
    spark, test_data, tmp_path
):
    rows = reads.read_origin_model(
        spark, str(test_data / "sf0.1"), str(tmp_path / "model")
    ).collect()
    assert all(
        0 <= row.p_host <= 1 and row.held_out == (row.library_id % 5 == 0)
        for row in rows
    )
    assert (
        roc_auc(
            [
                (row.label == "host", row.p_host)
                for row in rows
                if row.held_out and row.label
            ]
        )
        >= 0.95
    )
    assert (tmp_path / "model/metadata").exists()


def test_failure_model_auc_is_comparable_to_kept_fraction_baseline(spark, test_data):
    large_data_dir = str(test_data / "sf0.1")
    held_out_rows = (
        submissions.sample_error_model(spark, large_data_dir)
        .filter("held_out")
        .collect()
    )
    kept_fractions = dict(
        reads.filter_yield(spark, large_data_dir)
        .select("library_id", "kept_share")
        .collect()
    )
    baseline_auc = roc_auc(
        [(row.failed, -kept_fractions[row.library_id]) for row in held_out_rows]
    )
    assert (
        roc_auc([(row.failed, row.p_failed) for row in held_out_rows])
        >= baseline_auc - 0.07
    )


def test_failure_model_scores_every_assigned_sample_with_reads(spark, data_dir):
    library_by_sample = {
        (r["upload_id"], r["row_no"]): r["library_id"]
        for r in run_reference_query(data_dir, "valid_samples")
    }
    libraries_with_reads = {
        row["library_id"] for row in run_reference_query(data_dir, "filter_yield")
    }
    periods = sorted(
        run_reference_query(data_dir, "status_history"),
        key=lambda period: -period["period_no"],
    )
    failed_by_guid = {
        p["sample_guid"]: p["status"] == "Error"
        for p in periods
        if p["status"] != "Uploaded"
    }
    expected = [
        (
            *key,
            library_by_sample[key],
            failed_by_guid.get(row["sample_guid"]),
            library_by_sample[key] % 4 == 0,
        )
        for row in run_reference_query(data_dir, "server_sample_ids")
        if row["state"] == "assigned"
        and library_by_sample[key := (row["upload_id"], row["row_no"])]
        in libraries_with_reads
    ]
    scored_df = submissions.sample_error_model(spark, data_dir).filter(
        "p_failed BETWEEN 0 AND 1"
    )
    assert to_multiset(scored_df.drop("p_failed")) == to_multiset(expected)


@pytest.mark.parametrize("ref_name", [None, "chr_a"])
def test_origin_model_scores_reads_when_training_data_lacks_a_class(
    spark, tmp_path, ref_name
):
    seqs = [HOST[:60], HOST[:60].lower(), "N" * 60, HOST[:49], None]
    records_df = table(
        spark,
        "bam_records",
        [
            (1, record_no, "r", 0, ref_name, 1, 0, seq, None)
            for record_no, seq in enumerate(seqs)
        ],
    )
    ref_names_df = spark.createDataFrame(
        [("host", "chr_a")], "kind string, record_name string"
    )
    scored_df = predict_read_origins(
        records_df, ref_names_df, lit(False), tmp_path / "model"
    ).orderBy("record_no")
    p_uppercase, p_lowercase, p_all_n = (row.p_host for row in scored_df.collect())
    assert (
        p_uppercase == p_lowercase and 0.5 <= p_uppercase <= 1 and 0.4 < p_all_n < 0.6
    )
