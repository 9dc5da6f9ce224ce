"""Test that streams and stored tables give the same result regardless of input order, batching, replays and failures."""

import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seqferry.jobs.registries import upsert_status_replies, upsert_samples
from seqferry.operators.manifests.validation import ManifestValidation
from seqferry.plans import streams
from seqferry.sinks.tables import StoredTable
from seqferry.sources.tables import SCHEMAS, split_by_arrival_time, read_table
from seqferry.sources.uploads import Uploads
from tests import builders
from tests.checks import assert_matches_reference

STREAMING_QUERY_INPUTS = {
    "stream_validate": ["manifests"],
    "stream_decontaminate": ["fastq_reads"],
    "stream_latest_status": ["status_replies"],
    "stream_service_health": ["status_replies"],
    "stream_pending_downloads": ["status_replies", "output_replies"],
    "stream_upload_state": ["submit_calls"],
    "stream_batch_completion": ["submit_calls"],
    "stream_run_progress": ["progress_lines"],
}


def shuffle_and_split(data_dir: str, table_name: str) -> list[pa.Table]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(table_name).sample(range(len(rows)), len(rows))
    return [rows.take(indices[::2]), rows.take(indices[1::2])]


@pytest.mark.parametrize("name", STREAMING_QUERY_INPUTS)
def test_stream_is_exactly_once_after_mid_batch_failure(
    spark, data_dir, tmp_path, monkeypatch, name
):
    for table in SCHEMAS.keys() - STREAMING_QUERY_INPUTS[name]:
        (tmp_path / f"{table}.parquet").symlink_to(Path(data_dir, f"{table}.parquet"))

    def write_input(half: int) -> None:
        for table in STREAMING_QUERY_INPUTS[name]:
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            file = tmp_path / f"{table}.parquet/{half}.parquet"
            pq.write_table(shuffle_and_split(data_dir, table)[half], file)
            # Backdate the second half by a year to simulate a late-arriving backlog.
            os.utime(file, (0, time.time() - half * 365 * 86_400))

    def run_stream():
        return getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "out"))

    def commit_then_fail(stored_table, *args, original=StoredTable._commit):
        original(stored_table, *args)
        raise RuntimeError("stopped on purpose")

    write_input(0)
    run_stream()
    write_input(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "_commit", commit_then_fail)
        run_stream()
    assert_matches_reference(run_stream(), data_dir, name)
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()


def test_pending_read_is_emitted_once_its_mate_matches(spark, data_dir, tmp_path):
    (tmp_path / "genomes.parquet").symlink_to(Path(data_dir, "genomes.parquet"))

    def process_batch(*reads) -> tuple:
        rows = [(1, mate, read_no, "r", seq, None) for mate, read_no, seq in reads]
        builders.table(spark, "fastq_reads", rows).write.parquet(
            str(tmp_path / "fastq_reads.parquet"), mode="append"
        )
        kept_df = streams.stream_decontaminate(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        pending_df = StoredTable(spark, tmp_path / "out/waiting").read()
        return tuple(
            sorted(map(tuple, df.select("mate", "read_no").collect()))
            for df in (kept_df, pending_df)
        )

    host = builders.HOST[2000:2100]
    target = builders.TARGET[:100]
    assert process_batch((1, 1, host), (1, 2, host), (1, 3, host)) == (
        [],
        [(1, 1), (1, 2), (1, 3)],
    )
    assert process_batch((2, 1, target), (1, 2, host), (2, 2, target)) == (
        [(1, 1), (1, 2), (2, 1), (2, 2)],
        [(1, 3)],
    )


def test_sample_upsert_handles_out_of_order_and_replayed_manifests(
    spark, data_dir, tmp_path
):
    earlier_df, later_df = split_by_arrival_time(
        ManifestValidation(Uploads.from_tables(spark, data_dir)).valid_samples(),
        "received_at",
    )
    for batch_df in (later_df, earlier_df, earlier_df):
        registry_df = upsert_samples(batch_df, tmp_path)
    assert_matches_reference(registry_df, data_dir, "sample_registry_upsert")


def test_status_upsert_handles_late_and_replayed_replies(spark, data_dir, tmp_path):
    replies_df = read_table(spark, data_dir, "status_replies")
    for batch_df in (
        replies_df.sample(0.5, seed=1),
        replies_df,
        replies_df.sample(0.3, seed=2),
    ):
        statuses_df = upsert_status_replies(batch_df, tmp_path)
    assert_matches_reference(statuses_df, data_dir, "latest_status")
