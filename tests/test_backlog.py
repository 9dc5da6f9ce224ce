"""Scalability tests for backlogs many times larger than the first wave of samples."""

import gzip
import math
from unittest.mock import Mock

from pyspark.sql.functions import lit

from seqferry.jobs import decontaminate
from seqferry.operators.manifests.validation import COMPLETED
from seqferry.operators.reads import sifting
from seqferry.sinks.fastq import build_fastq_chunks
from seqferry.sources.uploads import Uploads
from seqferry.storage import AtomicOutputFolder
from tests.builders import (
    COUNTRIES,
    HOST,
    RECEIVED_AT,
    TARGET,
    make_csv_bytes,
    make_genome,
    sample,
    table,
    make_unpaired_reads,
)
from tests.checks import (
    to_multiset,
    run_reference_query,
    get_file_mtimes,
    get_executed_plan,
)


def test_backlog_is_decontaminated_in_logarithmic_number_of_waves(
    spark, data_dir, tmp_path, monkeypatch
):
    waves = []
    valid_keys = [
        (row["upload_id"], row["row_no"])
        for row in run_reference_query(data_dir, "valid_samples")
    ]

    def fake_clean_wave(uploads, samples, *_):
        waves.append(samples)
        return samples.select(
            "upload_id", "row_no", "folder", lit(COMPLETED).alias("status")
        )

    monkeypatch.setattr(decontaminate, "_clean_wave", fake_clean_wave)
    uploads = Uploads.from_tables(spark, data_dir)
    result_df = decontaminate.decontaminate(
        uploads, make_genome(spark, TARGET), str(tmp_path), wave_samples=1
    )
    assert to_multiset(result_df.select("upload_id", "row_no")) == to_multiset(
        valid_keys
    )
    assert len(valid_keys) > 20 and len(waves) == 1 + math.ceil(
        math.log2(len(valid_keys))
    )


def test_read_tables_are_scanned_once_across_waves(spark, tmp_path):
    # Library n has n target reads and one host read. Uploads share libraries, and every fourth upload has no library.
    library_by_upload = {upload_id: upload_id % 4 or None for upload_id in range(12)}
    seq = TARGET[:60]
    manifests = [
        (
            upload_id,
            None,
            None,
            "submit",
            RECEIVED_AT,
            0,
            make_csv_bytes(sample("a", "single")),
        )
        for upload_id in library_by_upload
    ]
    files = [
        (upload_id, "a.fastq.gz", 5000, RECEIVED_AT, None, library_id, None)
        for upload_id, library_id in library_by_upload.items()
    ]
    reads = [
        (n, 0, read_no, "r", seq if read_no else HOST[:60], "F" * 60)
        for n in (1, 2, 3)
        for read_no in range(n + 1)
    ]
    mock_scan = Mock(
        side_effect=lambda ids_df: table(spark, "fastq_reads", reads).join(
            ids_df, "library_id", "left_semi"
        )
    )
    uploads = Uploads(
        manifests=table(spark, "manifests", manifests),
        files=table(spark, "folder_files", files),
        countries=table(spark, "countries", COUNTRIES),
        organisations=table(spark, "organisations", []),
        fastq_reads=mock_scan,
        bam_records=lambda _: table(spark, "bam_records", []),
    )
    results = decontaminate.decontaminate(
        uploads, make_genome(spark, TARGET), str(tmp_path), wave_samples=6
    ).collect()

    assert len(list(tmp_path.glob("samples/*-changes"))) == 2
    assert sorted(
        (row.upload_id, row.status, row.reads_in, row.reads_kept) for row in results
    ) == [
        (upload_id, COMPLETED, n + 1, n) if n else (upload_id, "failure", 0, 0)
        for upload_id, n in library_by_upload.items()
    ]
    fastq_by_upload = {
        int(path.parts[-3]): gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("*/*/*.gz")
    }
    records = [f"@{read_no}\n{seq}\n+\n{'F' * 60}\n" for read_no in (1, 2, 3)]
    assert fastq_by_upload == {
        upload_id: "".join(records[:n])
        for upload_id, n in library_by_upload.items()
        if n
    }
    assert mock_scan.call_count == 1


def test_reads_are_not_sorted_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sifting, "materialize", lambda df: df)
    reads_df = make_unpaired_reads(spark, [TARGET[:60], HOST[:60]])
    bam_records_df = table(spark, "bam_records", [])
    filtered = sifting.FilteredLibraries(
        reads_df.union(reads_df),
        bam_records_df,
        make_genome(spark, TARGET),
        ["library_id"],
    )
    assert to_multiset(filtered.counts()) == to_multiset([(1, 0, 2)])
    pre_shuffle_plan = get_executed_plan(filtered.fragments).partition(
        "Exchange hashpartitioning"
    )[2]
    assert pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_chunks_are_streamed_and_independent_of_arrow_batch_boundaries(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    # Each read pair is 22 bytes, so the fifth and tenth pairs each start a new chunk.
    monkeypatch.setattr("seqferry.sinks.fastq.PIECE_BYTES", 110)
    pair_exprs = [
        "explode(array(7, NULL)) AS library_id",
        "true AS paired",
        "0 AS block",
        "id AS read_no",
    ]
    read_exprs = [
        "explode(array(2, 1)) AS mate",
        "string(read_no) AS read_name",
        "'AC' AS seq",
        "'FF' AS qual",
    ]
    chunks_df = build_fastq_chunks(
        spark.range(9, -1, -1).selectExpr(*pair_exprs).selectExpr("*", *read_exprs),
        ["library_id"],
    )
    assert to_multiset(
        [
            (*chunk[:-1], gzip.decompress(chunk.member).decode())
            for chunk in chunks_df.collect()
        ]
    ) == to_multiset(
        [
            (
                library_id,
                mate,
                read_nos[0],
                len(read_nos),
                11 * len(read_nos),
                "".join(f"@{read_no}\nAC\n+\nFF\n" for read_no in read_nos),
            )
            for library_id in (7, None)
            for mate in (1, 2)
            for read_nos in (range(4), range(4, 9), range(9, 10))
        ]
    )
    assert "collect_list" not in get_executed_plan(chunks_df)


def test_writers_use_separate_temp_dirs_and_create_each_dir_once(tmp_path):
    created_dirs = []
    for writer_id in range(10):
        folder = AtomicOutputFolder(f"file:{tmp_path}")
        folder.filesystem = Mock(wraps=folder.filesystem)
        for name in "ab":
            with folder.create(f"results/{writer_id}{name}") as stream:
                stream.write(b"text")
        created_dirs += [
            call.args[0] for call in folder.filesystem.create_dir.call_args_list
        ]
    assert set(get_file_mtimes(tmp_path)) == {
        f"results/{writer_id}{name}" for writer_id in range(10) for name in "ab"
    }
    assert len(created_dirs) == len(set(created_dirs)) > 2
