"""Tests that Python workers hold only a few megabytes at a time, even without the recommended session settings."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad

from seqferry.functions.batches import iter_rows
from seqferry.functions.gzip_bytes import deflate, try_gunzip
from seqferry.operators.deliveries.consensus import compute_completeness
from seqferry.session import limit_arrow_batch_size
from seqferry.sinks.fastq import digest_fastq, build_fastq_chunks
from seqferry.sources.fastq import fastq_health
from tests.builders import table

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def plain_session(spark, settings):
    settings({MAX_BATCH_BYTES_KEY: "1m"})
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    return spark


def measure_largest_batch_mb(spark) -> int:
    one_mb_rows_df = spark.range(30, numPartitions=1).select(
        lpad(col("id").cast("string"), 1 << 20, "0")
    )
    batch_sizes_df = one_mb_rows_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    return max(row.n for row in batch_sizes_df.collect())


def measure_peak_memory_mb(values) -> float:
    tracemalloc.start()
    try:
        max_nbytes = max(getattr(value, "nbytes", 0) for value in values)
        return (max_nbytes + tracemalloc.get_traced_memory()[1]) / 2**20
    finally:
        tracemalloc.stop()


def test_fastq_health_limits_arrow_batch_size(plain_session):
    fastq_health(
        plain_session.createDataFrame(
            [], "path string, size_bytes bigint, content binary"
        ),
        ["path"],
    )
    assert measure_largest_batch_mb(plain_session) < 10


def test_existing_arrow_batch_size_limit_is_preserved(spark, settings):
    settings({MAX_BATCH_BYTES_KEY: "20m"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "20m"


def test_iter_rows_does_not_materialize_entire_batch():
    batch = pa.record_batch({"no": range(301), "content": [bytes(100_000)] * 301})
    assert [row["no"] for row in iter_rows([batch.slice(0, 0), batch])] == list(
        range(301)
    )
    assert measure_peak_memory_mb(iter_rows([batch])) < 3


def test_building_many_fastq_files_limits_arrow_batch_size(plain_session, monkeypatch):
    monkeypatch.setattr("seqferry.sinks.fastq.task_count", lambda _: 1)
    read_exprs = [
        "0 AS mate",
        "false AS paired",
        "0 AS block",
        "1 AS read_no",
        "'1' AS read_name",
        "'AC' AS seq",
    ]
    reads = plain_session.range(2500).selectExpr("id", *read_exprs, "'FF' AS qual")
    files = digest_fastq(
        reads.select("id", "mate"), build_fastq_chunks(reads, ["id"]), ["id"]
    ).collect()
    assert sorted((file.id, file.text_bytes) for file in files) == [
        (file_id, 11) for file_id in range(2500)
    ]
    assert measure_largest_batch_mb(plain_session) < 10


def test_compute_completeness_limits_arrow_batch_size(plain_session):
    compute_completeness(table(plain_session, "output_replies", []))
    assert measure_largest_batch_mb(plain_session) < 10


def test_try_gunzip_yields_large_decompressed_output_in_chunks(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda func, _: func)
    compressed = pa.array([None, b"", *[deflate(b"N" * 100_000)] * 500])
    sizes = [
        text and len(text)
        for chunk in try_gunzip([compressed])
        for text in chunk.to_pylist()
    ]
    assert sizes == [None, None, *[100_000] * 500]
    assert measure_peak_memory_mb(try_gunzip([compressed])) < 5
