"""Test processing of incoming BAM and FASTQ files against a record-by-record reference implementation."""

import gzip
import hashlib
import json
import re
import struct
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from seqferry.jobs.incoming import clean_incoming_folders
from seqferry.operators.reads import sifting
from seqferry.plans import reads, submissions
from seqferry.sinks.tables import StoredTable
from seqferry.sources.bam import BGZF_EOF_MARKER, bam_health
from seqferry.sources.fastq import fastq_health
from seqferry.sources.folders import file_content
from seqferry.sources.tables import read_table
from tests.builders import (
    HOST,
    TARGET,
    make_bam_file,
    make_bam_record,
    make_gzipped_fastq,
    make_genome,
    write_tree,
)
from tests.checks import (
    to_multiset,
    run_reference_query,
    coverage,
    get_file_mtimes,
    get_executed_plan,
    try_gunzip,
    canonical_kmers,
    parse_fastq,
    read_parquet_rows,
)

NAME = re.compile(rb"[\x01-\x7f]*\0")


def parse_bam_header(data: bytes) -> tuple[list[str], int]:
    magic, text_length = struct.unpack_from("<4si", data)
    assert magic == b"BAM\1" and text_length >= 0
    (n_refs,), offset, ref_names = (
        struct.unpack_from("<i", data, 8 + text_length),
        12 + text_length,
        [],
    )
    assert n_refs >= 0
    for _ in range(n_refs):
        (length,) = struct.unpack_from("<i", data, offset)
        name, _ = struct.unpack_from(f"<{length}si", data, offset + 4)
        assert NAME.fullmatch(name)
        ref_names.append(name[:-1].decode())
        offset += length + 8
    return ref_names, offset


def parse_bam_record(body: bytes, ref_names: list[str]) -> tuple:
    ref_id, position, name_length, mapq, n_cigar_ops, flag, n_bases = (
        struct.unpack_from("<iiBB2xHHi12x", body)
    )
    name, packed_seq, qual = struct.unpack_from(
        f"{name_length}s{4 * n_cigar_ops}x{(n_bases + 1) // 2}s{n_bases}s", body, 32
    )
    assert NAME.fullmatch(name) and -1 <= ref_id < len(ref_names)
    seq = "".join(
        "=ACMGRSVTWYHKDBN"[int(digit, 16)] for digit in packed_seq.hex()[:n_bases]
    )
    quality = (
        "".join(chr(min(value, 93) + 33) for value in qual)
        if qual[:1] not in (b"", b"\xff")
        else None
    )
    locus = [*ref_names, None][ref_id], position + 1 if position >= 0 else None
    return name[:-1].decode(), flag, *locus, mapq, seq or None, quality


def parse_bam(content: bytes) -> tuple[str, list]:
    data = try_gunzip(content)
    records = []
    error_state = "bad_header"
    if data is None:
        return "bad_gzip", []
    try:
        ref_names, offset = parse_bam_header(data)
        while offset < len(data):
            error_state = "cut_record"
            end = offset + 4 + struct.unpack_from("<i", data, offset)[0]
            assert end <= len(data)
            error_state = "bad_record"
            records.append(parse_bam_record(data[offset + 4 : max(end, 0)], ref_names))
            offset = end
    except (AssertionError, struct.error):
        return error_state, []
    return ("ok", records) if content.endswith(BGZF_EOF_MARKER) else ("no_end_mark", [])


def get_files_with_content(
    data_dir: str, table_name: str, suffix: str
) -> dict[tuple[int, str], dict]:
    rows = read_parquet_rows(data_dir, table_name)
    return {
        (r["upload_id"], r["path"]): r
        for r in rows
        if r["content"] is not None and r["path"].endswith(suffix)
    }


def group_bam_reads_by_mate(records: list, mates: list[int]) -> dict[int, dict]:
    """Return each mate's reads, indexed by sort key: query name if paired, record index otherwise."""
    reads_by_mate = defaultdict(dict)
    for index, (qname, flag, *_, seq, qual) in enumerate(records):
        if seq and not flag & 2304:
            mate, qual = {64: 1, 128: 2}.get(flag & 192, 0), qual or '"' * len(seq)
            reverse_complement = (
                seq[::-1].translate(str.maketrans("ACGTRYKMBVDH", "TGCAYRMKVBHD")),
                qual[::-1],
            )
            reads_by_mate[mate].setdefault(
                qname,
                (
                    qname if mate else index,
                    reverse_complement if flag & 16 else (seq, qual),
                ),
            )
    return {mate: dict(reads_by_mate[mate].values()) for mate in mates}


def reference_samples(data_dir: str) -> dict[tuple[int, str], tuple[list[str], dict]]:
    samples = {}
    fastq_files = get_files_with_content(data_dir, "folder_files", ".fastq.gz")
    for key, file in get_files_with_content(data_dir, "bam_files", ".bam").items():
        state, records = parse_bam(file["content"])
        samples[key] = [state], group_bam_reads_by_mate(
            records, [1, 2] if file["instrument_platform"] == "Illumina" else [0]
        )
    for key in fastq_files:
        pair_keys = {
            mate: (key[0], f"{key[1][:-11]}_{mate}.fastq.gz") for mate in (1, 2)
        }
        file_keys = (
            pair_keys
            if key in pair_keys.values()
            and all(file_key in fastq_files for file_key in pair_keys.values())
            else {0: key}
        )
        parsed = {
            mate: parse_fastq(fastq_files[file_key]["content"])
            for mate, file_key in file_keys.items()
        }
        reads_by_mate = {
            mate: dict(enumerate(record[1::2] for record in records))
            for mate, (_, records) in parsed.items()
        }
        samples[min(file_keys.values())] = [
            state for state, _ in parsed.values()
        ], reads_by_mate
    return samples


@pytest.fixture(params=["awkward", "medium"])
def tables(request, data_dir, test_data) -> str:
    return data_dir if request.param == "awkward" else str(test_data / "sf0.01")


def test_bam_health_and_records_match_reference(spark, tables):
    parsed = {
        key: parse_bam(file["content"])
        for key, file in get_files_with_content(tables, "bam_files", ".bam").items()
    }
    expected_health = [
        (
            *key,
            state,
            *(
                (len(records), sum(len(r[5] or "") for r in records))
                if state == "ok"
                else (None, None)
            ),
        )
        for key, (state, records) in parsed.items()
    ]
    expected_records = [
        (*key, record_no, *record)
        for key, (_, records) in parsed.items()
        for record_no, record in enumerate(records, 1)
    ]
    assert len({state for state, _ in parsed.values()}) == 6
    assert to_multiset(reads.bam_file_health(spark, tables)) == to_multiset(
        expected_health
    )
    assert to_multiset(reads.bam_file_ingest(spark, tables)) == to_multiset(
        expected_records
    )


def test_clean_incoming_samples_matches_reference(spark, tables, tmp_path):
    target_ids = {
        row["genome_id"]
        for row in read_parquet_rows(tables, "genomes")
        if row["kind"] == "target"
    }
    target = "N".join(
        row["bases"]
        for row in run_reference_query(tables, "fasta_records")
        if row["genome_id"] in target_ids
    )
    target_kmers = {k: set(canonical_kmers(target, k).values()) for k in (15, 21)}
    expected = {}

    def matches_target(seq: str, k: int) -> bool:
        return coverage(seq, target_kmers[k], k)[0] >= max(min(50, len(seq) / 2), 1)

    def format_record(name, seq: str, qual: str) -> str:
        return f"@{name}\n{seq}\n+\n{qual}\n"

    for key, (states, reads_by_mate) in reference_samples(tables).items():
        if errors := [state for state in states if state != "ok"]:
            expected[key] = "unreadable", errors[0], None, None, None
            continue
        kept_keys = sorted(
            {
                read_key
                for mate, mate_reads in reads_by_mate.items()
                for read_key, (seq, _) in mate_reads.items()
                if matches_target(seq, 21 if mate else 15)
            }
        )
        output_records = [
            [
                format_record(
                    f"{read_no}/{mate}" if mate else read_no, *mate_reads[read_key]
                )
                for read_no, read_key in enumerate(kept_keys, 1)
                if read_key in mate_reads
            ]
            for mate, mate_reads in reads_by_mate.items()
        ]
        contents = ["".join(records).encode() for records in output_records]
        counts = sum(map(len, reads_by_mate.values())), sum(map(len, output_records))
        outcome = "too_small" if min(map(len, contents)) < 100 else "cleaned"
        expected[key] = outcome, None, *counts, hashlib.md5(contents[0]).hexdigest()

    failed_uploads = {
        upload_id for (upload_id, _), row in expected.items() if row[0] != "cleaned"
    }
    actual_df = submissions.clean_incoming_samples(spark, tables, str(tmp_path))
    assert to_multiset(actual_df) == to_multiset(
        [(*key, *row, key[0] not in failed_uploads) for key, row in expected.items()]
    )
    for upload_id in {upload_id for upload_id, _ in expected}:
        document = json.loads((tmp_path / f"documents/{upload_id}.json").read_text())
        assert list(document) == [
            "submission" if upload_id in failed_uploads else "batch"
        ]


def test_rerun_reprocesses_only_changed_inputs(spark, tmp_path):
    valid_bam = make_bam_file(
        make_bam_record("secret", 65, TARGET[:150]),
        make_bam_record("secret", 129, HOST[:150]),
    )
    # The second mate's file is deliberately truncated.
    inputs = {
        "one/a.bam": valid_bam,
        "two/b_1.fastq.gz": make_gzipped_fastq(HOST[:150], TARGET[:150]),
        "two/b_2.fastq.gz": make_gzipped_fastq(HOST[:150], TARGET[:150])[:-5],
        "two/c.fastq.gz": make_gzipped_fastq(HOST[:150]),
    }
    input_dir = write_tree(tmp_path / "in", inputs)
    output_dir = tmp_path / "out"

    def run_job(target: str = TARGET) -> dict:
        folders = [f"{input_dir}/one", f"{input_dir}/two"]
        samples_df = clean_incoming_folders(
            spark,
            folders,
            "Illumina",
            make_genome(spark, target),
            str(output_dir),
            "kim",
            "North",
        )
        return {row.path: row for row in samples_df.collect()}

    def read_document(row) -> dict:
        return json.loads((output_dir / f"documents/{row.upload_id}.json").read_text())

    samples = run_job()
    initial_mtimes = get_file_mtimes(output_dir / "cleaned")
    assert sorted(path.rpartition("/")[2] for path in initial_mtimes) == [
        "a_1.fastq.gz",
        "a_2.fastq.gz",
        "c.fastq.gz",
    ]
    first_file_bytes = (
        output_dir / "cleaned" / samples["a.bam"].files[0].file_path
    ).read_bytes()
    assert gzip.decompress(first_file_bytes).decode().split() == [
        "@1/1",
        TARGET[:150],
        "+",
        '"' * 150,
    ]
    request = read_document(samples["a.bam"])["batch"]
    assert (request["uploadedBy"], request["samples"]) == (
        "kim",
        [hashlib.md5(first_file_bytes).hexdigest()],
    )
    assert read_document(samples["c.fastq.gz"])["submission"]["samples"] == [
        {"sample": "b_1.fastq.gz", "error": "b_2.fastq.gz cannot be read (bad_gzip)"},
        {"sample": "c.fastq.gz", "error": "c.fastq.gz is too small (< 100 bytes)"},
    ]
    quarantined_df = (
        StoredTable(spark, output_dir / "quarantine").read().drop("upload_id")
    )
    assert to_multiset(quarantined_df) == to_multiset([("b_2.fastq.gz", "bad_gzip")])

    write_tree(tmp_path / "in", {"two/b_2.fastq.gz": inputs["two/b_1.fastq.gz"]})
    assert run_job()["b_1.fastq.gz"].reads_kept == 2
    assert initial_mtimes.items() < get_file_mtimes(output_dir / "cleaned").items()
    assert all(row.ready for row in run_job(HOST[:150]).values())


def test_inaccessible_file_does_not_fail_the_job(spark, tmp_path):
    regular_file = write_tree(tmp_path, {"plain": b""}) + "/plain"
    files_df = spark.createDataFrame(
        [(f"file:{regular_file}/reads", 1)], "uri string, size_bytes bigint"
    )
    assert files_df.select(file_content(col("uri"))).first()[0] is None
    assert [
        check_health(files_df, ["uri"]).first().state
        for check_health in (bam_health, fastq_health)
    ] == ["no_access"] * 2


def test_reads_are_scanned_once_and_only_kept_reads_are_sorted(
    spark, data_dir, monkeypatch
):
    plans, sorted_fragments = [], []

    def spy_materialize(df, original=sifting.materialize):
        plans.append(get_executed_plan(df))
        return original(df)

    def spy_with_positions(df, *args, original=sifting.with_positions):
        sorted_fragments.extend(df.collect())
        return original(df, *args)

    monkeypatch.setattr(sifting, "materialize", spy_materialize)
    monkeypatch.setattr(sifting, "with_positions", spy_with_positions)
    fastq_df, bam_df = (
        read_table(spark, data_dir, name).withColumn("kind", lit(name))
        for name in ("fastq_reads", "bam_records")
    )
    filtered = sifting.FilteredLibraries(
        fastq_df,
        bam_df,
        reads.load_target_genome(spark, data_dir),
        ["kind", "library_id"],
    )
    plans += [
        get_executed_plan(filtered.counts()),
        get_executed_plan(filtered.kept_reads()),
    ]
    assert [plan.count("FileScan") for plan in plans] == [2, 0, 0]
    assert sorted_fragments and all(fragment.kept for fragment in sorted_fragments)
    assert filtered.fragments.filter(
        "NOT kept AND (first IS NOT NULL OR second IS NOT NULL)"
    ).isEmpty()
