"""Test FASTQ, BAM and FASTA file I/O. The corrupt files are synthetic test data."""

import gzip
import hashlib
import os
from itertools import batched

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from seqferry.jobs.filter_reads import export_clean_fastq, filter_fastq_folder
from seqferry.jobs.ingest import ingest_bam, ingest_fastq
from seqferry.operators import ordering
from seqferry.operators.submissions.identity import compute_file_digests
from seqferry.plans import reads
from seqferry.session import task_count
from seqferry.sinks import fastq as fastq_sink
from seqferry.sinks.tables import StoredTable
from seqferry.sources import folders
from seqferry.sources.fasta import read_fasta
from seqferry.sources.folders import list_files
from tests.builders import (
    HOST,
    TARGET,
    make_bam_file,
    make_bam_record,
    make_gzipped_fastq,
    make_genome,
    table,
    make_unpaired_reads,
    write_tree,
)
from tests.checks import (
    to_multiset,
    run_reference_query,
    coverage,
    get_file_mtimes,
    canonical_kmers,
    read_lines,
    parse_fastq,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def held(data_dir) -> dict[tuple[int, str], tuple[str, list]]:
    return {
        (file["upload_id"], file["path"]): parse_fastq(file["content"])
        for file in read_parquet_rows(data_dir, "folder_files")
        if file["content"] is not None and file["path"].endswith(".fastq.gz")
    }


def test_fastq_file_health_matches_reference(spark, data_dir, held):
    expected = [
        (
            *key,
            state,
            *(
                (len(records), sum(len(record[1]) for record in records))
                if state == "ok"
                else (None, None)
            ),
        )
        for key, (state, records) in held.items()
    ]
    assert {state for state, _ in held.values()} == {
        "ok",
        "bad_gzip",
        "cut_record",
        "bad_record",
    }
    assert to_multiset(reads.fastq_file_health(spark, data_dir)) == to_multiset(
        expected
    )


def test_fastq_ingest_matches_reference(spark, data_dir, held):
    expected = [
        (*key, read_no, name[1:], seq, qual)
        for key, (_, records) in held.items()
        for read_no, (name, seq, _, qual) in enumerate(records, 1)
    ]
    assert to_multiset(reads.fastq_ingest(spark, data_dir)) == to_multiset(expected)


def test_decontaminate_fastq_files_matches_reference(spark, data_dir, held):
    target_ids = {
        row["genome_id"]
        for row in read_parquet_rows(data_dir, "genomes")
        if row["kind"] == "target"
    }
    target = "N".join(
        row["bases"]
        for row in run_reference_query(data_dir, "fasta_records")
        if row["genome_id"] in target_ids
    )
    target_kmers = {k: set(canonical_kmers(target, k).values()) for k in (15, 21)}
    valid_files = {
        key: records for key, (state, records) in held.items() if state == "ok"
    }

    def get_matching_indices(key, k) -> set[int]:
        counts = (
            (coverage(seq, target_kmers[k], k)[0], len(seq))
            for _, seq, _, _ in valid_files[key]
        )
        return {
            i
            for i, (covered, length) in enumerate(counts)
            if covered and covered >= min(50, length / 2)
        }

    expected = []
    for key, records in valid_files.items():
        pair_keys = [(key[0], f"{key[1][:-11]}_{mate}.fastq.gz") for mate in (1, 2)]
        mate = (
            pair_keys.index(key) + 1
            if key in pair_keys
            and all(file_key in valid_files for file_key in pair_keys)
            else 0
        )
        kept_indices = sorted(
            get_matching_indices(pair_keys[0], 21)
            | get_matching_indices(pair_keys[1], 21)
            if mate
            else get_matching_indices(key, 15)
        )
        output_records = [
            f"@{read_no}{f'/{mate}' if mate else ''}\n{records[i][1]}\n+\n{records[i][3]}\n"
            for read_no, i in enumerate(kept_indices, 1)
            if i < len(records)
        ]
        content = "".join(output_records).encode()
        expected.append(
            (
                *key,
                mate,
                len(records),
                len(output_records),
                hashlib.md5(content).hexdigest(),
                len(content) < 100,
            )
        )
    assert to_multiset(reads.decontaminate_fastq_files(spark, data_dir)) == to_multiset(
        expected
    )


def test_large_fastq_preserves_order_and_truncated_file_is_quarantined(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "LARGE_FILE_BYTES", 1000)
    seqs = [HOST[start : start + 100 + start % 7] for start in range(15_000)] + [
        HOST * 40,
        "",
    ]
    content = make_gzipped_fastq(*seqs)
    input_dir = write_tree(
        tmp_path / "in",
        {"a/b/c/big.fastq.gz": content, "cut.fastq.gz": content[:-9], "x.txt": b"x"},
    )
    actual = (
        ingest_fastq(list_files(spark, input_dir), tmp_path / "out")
        .orderBy("read_no")
        .collect()
    )
    assert [(row.path, row.read_no, row.seq) for row in actual] == [
        ("a/b/c/big.fastq.gz", read_no, seq) for read_no, seq in enumerate(seqs, 1)
    ]
    assert to_multiset(
        StoredTable(spark, tmp_path / "out/quarantine").read()
    ) == to_multiset([("cut.fastq.gz", "bad_gzip")])


def test_export_preserves_order_across_blocks_and_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 6)
    monkeypatch.setattr(fastq_sink, "PIECE_BYTES", 1000)
    seqs = {
        read_no: (TARGET if read_no % 3 else HOST)[read_no : read_no + 70]
        for read_no in range(600, 0, -1)
    }
    rows = [(7, 1, read_no, "secret", seq, None) for read_no, seq in seqs.items()]
    rows += [(7, 2, read_no, "secret", "N", "#") for read_no in seqs] + [
        (8, 0, 1, "secret", HOST[:99], None)
    ]
    export_args = (
        table(spark, "fastq_reads", rows),
        make_genome(spark, TARGET),
        tmp_path,
    )
    files = export_clean_fastq(*export_args).collect()

    kept_seqs = [seqs[read_no] for read_no in sorted(seqs) if read_no % 3]
    records = list(batched(read_lines(tmp_path / "7.reads_1.fastq.gz"), 4))
    assert records == [
        (f"@{read_no}/1", seq, "+", '"' * 70)
        for read_no, seq in enumerate(kept_seqs, 1)
    ]
    assert read_lines(tmp_path / "8.reads.fastq.gz") == []
    for file in files:
        content = (tmp_path / file.file_path).read_bytes()
        assert (file.md5, file.sha256) == (
            hashlib.md5(content).hexdigest(),
            hashlib.sha256(content).hexdigest(),
        )
        assert file.text_md5 == hashlib.md5(gzip.decompress(content)).hexdigest()
    assert to_multiset(export_clean_fastq(*export_args)) == to_multiset(files)
    assert set(get_file_mtimes(tmp_path)) == {
        "7.reads_1.fastq.gz",
        "7.reads_2.fastq.gz",
        "8.reads.fastq.gz",
    }


def test_task_crash_mid_write_publishes_no_partial_file(spark, tmp_path, monkeypatch):
    def crash_on_first_attempt(chunks, stream, original=fastq_sink._join_pieces):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a file")
            os._exit(1)
        return original(chunks, stream)

    monkeypatch.setattr(fastq_sink, "_join_pieces", crash_on_first_attempt)
    export_clean_fastq(
        make_unpaired_reads(spark, [TARGET[:60]]), make_genome(spark, TARGET), tmp_path
    )
    assert [
        path
        for path in get_file_mtimes(tmp_path)
        if not path.startswith("_incomplete/")
    ] == ["1.reads.fastq.gz"]
    assert read_lines(tmp_path / "1.reads.fastq.gz")[:2] == ["@1", TARGET[:60]]


def test_rerun_reprocesses_only_file_with_newly_arrived_mate(spark, tmp_path):
    inputs = {
        "run/a_1.fastq.gz": make_gzipped_fastq(HOST[:80], TARGET[:80]),
        "b.fastq.gz": make_gzipped_fastq(TARGET[:80]),
        "plain.fastq.gz": b"@not gzip\n",
        "target.fa": f">t\n{TARGET}\n".encode(),
    }
    input_dir = write_tree(tmp_path / "in", inputs)
    cleaned_dir = tmp_path / "out/cleaned"
    filter_fastq_folder(spark, input_dir, f"{input_dir}/target.fa", tmp_path / "out")
    initial_mtimes = get_file_mtimes(cleaned_dir)
    assert read_lines(cleaned_dir / "run/a_1.fastq.gz") == [
        "@1",
        TARGET[:80],
        "+",
        "F" * 80,
    ]

    write_tree(
        tmp_path / "in", {"run/a_2.fastq.gz": make_gzipped_fastq(TARGET[100:180])}
    )
    files_df = filter_fastq_folder(
        spark, input_dir, f"{input_dir}/target.fa", tmp_path / "out"
    )
    assert to_multiset(files_df.select("path", "mate", "reads_kept")) == to_multiset(
        [("run/a_1.fastq.gz", 1, 2), ("run/a_2.fastq.gz", 2, 1), ("b.fastq.gz", 0, 1)]
    )
    assert read_lines(cleaned_dir / "run/a_1.fastq.gz")[::4] == ["@1/1", "@2/1"]
    assert get_file_mtimes(cleaned_dir)["b.fastq.gz"] == initial_mtimes["b.fastq.gz"]
    assert to_multiset(
        StoredTable(spark, tmp_path / "out/quarantine").read()
    ) == to_multiset([("plain.fastq.gz", "bad_gzip")])


def test_bam_files_are_ingested_or_quarantined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "LARGE_FILE_BYTES", 1000)
    mapped_record = make_bam_record("one", 99, "ACGTN", "!#5I~", ref_id=1, pos=41)
    seqs = [HOST[start : start + 151] for start in range(9000)]
    inputs = {
        "small.bam": make_bam_file(
            mapped_record,
            make_bam_record("two", 4, "RY"),
            make_bam_record("three", 256, ""),
        ),
        "large.bam": make_bam_file(
            *(make_bam_record("r", 4, seq) for seq in seqs),
            names=[f"c{n:030d}" for n in range(40_000)],
        ),
        "no_records.bam": make_bam_file(),
        "cut.bam": make_bam_file(mapped_record)[:-30],
        "short.bam": make_bam_file(mapped_record, mapped_record[:-3]),
        "lying.bam": make_bam_file(
            mapped_record[:20] + b"\xff\xff" + mapped_record[22:]
        ),
        "other.bam": make_gzipped_fastq("ACGT"),
    }
    records_df = ingest_bam(
        list_files(spark, write_tree(tmp_path / "in", inputs)), tmp_path / "out"
    )
    assert to_multiset(records_df.filter("path != 'large.bam'")) == to_multiset(
        [
            ("small.bam", 1, "one", 99, "chr_b", 42, 37, "ACGTN", "!#5I~"),
            ("small.bam", 2, "two", 4, None, None, 37, "RY", None),
            ("small.bam", 3, "three", 256, None, None, 37, None, None),
        ]
    )
    assert to_multiset(
        records_df.filter("path = 'large.bam'").select("record_no", "seq")
    ) == to_multiset(list(enumerate(seqs, 1)))
    assert dict(StoredTable(spark, tmp_path / "out/quarantine").read().collect()) == {
        "cut.bam": "bad_gzip",
        "short.bam": "cut_record",
        "lying.bam": "bad_record",
        "other.bam": "bad_header",
    }


def test_fasta_record_order_is_preserved_across_input_splits(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    fasta_text = "".join(
        f">r{i}\n{HOST[i : i + 60]}\n{HOST[i + 60 : i + 90]}\n" for i in range(1, 301)
    )
    inputs = {
        "many.fa": fasta_text.encode(),
        "odd.fa.gz": gzip.compress(b"lead-in\r\n>a\tb  c \r\nac g\r\n\r\nT\r\n>\r\n>a"),
    }
    records_df = read_fasta(spark, write_tree(tmp_path, inputs)).drop("genome_id")
    expected = [("many.fa", i, f"r{i}", None, HOST[i : i + 90]) for i in range(1, 301)]
    expected += [
        ("odd.fa.gz", 1, "a", "b  c", "acgT"),
        ("odd.fa.gz", 2, "", None, ""),
        ("odd.fa.gz", 3, "a", None, ""),
    ]
    assert to_multiset(records_df) == to_multiset(expected)


def test_file_listing_is_spread_across_partitions_despite_small_rows(
    spark, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": str(task_count(spark))})
    listing_df = list_files(
        spark, write_tree(tmp_path, {f"{i}.bam": b"" for i in range(500)})
    )
    partition_ids_df = (
        folders.get_available_files(listing_df, ["path"])
        .select(spark_partition_id().alias("task"))
        .distinct()
    )
    assert partition_ids_df.count() > task_count(spark) / 2


def test_file_digests_are_computed_from_raw_bytes(spark, tmp_path):
    inputs = {
        "empty": b"",
        "_a/big.gz": HOST.encode() * 70,
        "b/c/d/copy %20.gz": HOST.encode() * 70,
    }
    expected = [
        (
            path,
            hashlib.md5(content).hexdigest(),
            hashlib.sha256(content).hexdigest(),
            2 if content else 1,
        )
        for path, content in inputs.items()
    ]
    assert to_multiset(
        compute_file_digests(list_files(spark, write_tree(tmp_path, inputs)), ["path"])
    ) == to_multiset(expected)
