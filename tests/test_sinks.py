"""Test table and file sinks under reruns and failures."""

import re
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import lit, raise_error

from seqferry import session
from seqferry.sinks import tables
from seqferry.sinks.files import IfExists, write_files
from seqferry.sinks.tables import DELETED_COLUMN, StoredTable, SummaryTable
from seqferry.storage import AtomicOutputFolder
from tests.checks import to_multiset, get_file_mtimes


def make_key_value_df(spark, *pairs):
    return spark.createDataFrame(list(pairs), "key int, value string").coalesce(1)


def test_replace_hides_previous_version_but_retains_its_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "with space")
    assert not table.exists()
    table.replace(make_key_value_df(spark, (1, "old")))
    table.replace(make_key_value_df(spark, (2, "new")))
    assert to_multiset(table.read()) == to_multiset([(2, "new")])
    assert to_multiset(spark.read.parquet(*table.superseded())) == to_multiset(
        [(1, "old")]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, ["key"])
    table.upsert(make_key_value_df(spark, (1, "a")))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.upsert(
            make_key_value_df(spark, (1, "b")).withColumn(
                "value", raise_error("stopped on purpose").cast("string")
            )
        )
    assert to_multiset(table.read()) == to_multiset([(1, "a")])
    table.upsert(make_key_value_df(spark, (2, "c")))
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "c")])


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 3)
    table = StoredTable(spark, tmp_path, ["key"])
    table.upsert(make_key_value_df(spark, (1, "a"), (2, "a"), (None, "a")))
    table.upsert(make_key_value_df(spark, (1, None), (None, "b")))
    table.upsert(
        make_key_value_df(spark, (2, "a")).withColumn(DELETED_COLUMN, lit(True))
    )
    table.upsert(make_key_value_df(spark, (3, "c")))
    assert to_multiset(StoredTable(spark, tmp_path).read()) == to_multiset(
        [(1, None), (None, "b"), (3, "c")]
    )
    assert to_multiset(
        table.read(only=make_key_value_df(spark, (3, ""), (2, "")).select("key"))
    ) == to_multiset([(3, "c")])
    assert len(table.superseded()) == 3


def extract_buckets(paths) -> set[str]:
    return {
        bucket for path in paths for bucket in re.findall(r"_bucket=\d+", str(path))
    }


def test_small_batch_reads_and_compacts_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    scanned_buckets = []

    def count_by_key(facts_df):
        scanned_buckets.append(extract_buckets(facts_df.inputFiles()))
        return facts_df.groupBy("key").count()

    summary = SummaryTable(spark, tmp_path, ["key"], ["key", "value"], count_by_key)
    summary.upsert(make_key_value_df(spark, *((key, "a") for key in range(200))))
    for value in "bc":
        summary.upsert(make_key_value_df(spark, (7, value)))
    assert to_multiset(summary.read()) == to_multiset(
        [(key, 3 if key == 7 else 1) for key in range(200)]
    )
    assert len(scanned_buckets[0]) > 1 == len(scanned_buckets[1])
    assert (
        scanned_buckets[1]
        == scanned_buckets[2]
        == extract_buckets(tmp_path.glob("facts/*-merged/*"))
    )


def test_append_stays_idempotent_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = StoredTable(spark, tmp_path, bucket_by=["key"], n_buckets=4)
    table.append(make_key_value_df(spark), "nothing")
    assert table.read().isEmpty()
    for batch_id in "abca":
        table.append(make_key_value_df(spark, (1, batch_id)), batch_id)
    assert len(table.read().inputFiles()) == 2
    assert to_multiset(table.read(only=spark.range(3).toDF("key"))) == to_multiset(
        [(1, "a"), (1, "b"), (1, "c")]
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for batch_id in (1, 1, 11):
        table.append(make_key_value_df(spark, (batch_id, "x")), batch_id)
    assert to_multiset(table.read()) == to_multiset([(1, "x"), (11, "x")])


@pytest.mark.parametrize(
    ("if_exists", "expected"),
    [
        (IfExists.REPLACE, {"a.csv": "second"}),
        (IfExists.KEEP, {"a.csv": "first"}),
        (IfExists.ADD_NUMBERED, {"a.csv": "first", "a.001.csv": "second"}),
    ],
)
def test_write_files_applies_if_exists_policy(spark, tmp_path, if_exists, expected):
    for content in ("first", "second", "second"):
        write_files(
            spark.createDataFrame(
                [("in/a.csv", content)], "path string, content string"
            ),
            tmp_path,
            if_exists,
        )
    assert {
        path.name: path.read_text() for path in (tmp_path / "in").iterdir()
    } == expected


def test_file_creation_is_atomic(tmp_path):
    folder = AtomicOutputFolder(f"file:{tmp_path}")
    with pytest.raises(KeyError), folder.create("a.txt") as stream:
        stream.write(b"half")
        assert not folder.holds("a.txt")
        raise KeyError
    assert get_file_mtimes(tmp_path) == {}


def test_shared_dir_uses_cluster_checkpoint_config():
    mock_spark = MagicMock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs://shared/checkpoints/"
    assert session.new_scratch_dir(mock_spark, "job").startswith(
        "hdfs://shared/checkpoints/seqferry/job-"
    )
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://shared/checkpoints/"
    )

    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)
