"""Tests for assembling FASTQ files from chunks, which are shuffled once regardless of how many files share them."""

import gzip
import hashlib
import re

import pytest

from seqferry.functions.gzip_bytes import deflate
from seqferry.sinks.fastq import digest_fastq, write_fastq
from tests.checks import to_multiset, get_file_mtimes

FILES_SCHEMA = "library_id bigint, mate int, file_path string"


@pytest.fixture
def pieces(spark):
    chunks = [
        (1, 0, 9, b"late"),
        (1, 0, 2, b"early "),
        (1, 1, 1, b"unwanted"),
        (2, 0, 1, b"two"),
        (None, 0, 1, b"lost"),
    ]
    return spark.createDataFrame(
        [(*key, 1, len(text), deflate(text)) for *key, text in chunks],
        "library_id bigint, mate int, first_read bigint, n_reads bigint, text_bytes int, member binary",
    )


def test_chunks_are_shuffled_once(spark, pieces, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    digest_fastq(
        spark.createDataFrame([(1, 0, "a"), (1, 0, "b")], FILES_SCHEMA),
        pieces,
        ["library_id"],
    ).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*member#", capsys.readouterr().out)) == 1
    )


def test_write_fastq_handles_shared_chunks_empty_files_null_paths_and_duplicates(
    spark, pieces, tmp_path
):
    expected_texts = {
        **{(1, 0, path): b"early late" for path in (None, "a", "b/a", "c")},
        (2, 0, None): b"two",
        (3, 0, "no reads"): b"",
        (None, 0, "no library"): b"",
        (None, 0, "no library either"): b"",
    }
    files_df = spark.createDataFrame(
        [*expected_texts, (3, 0, "no reads")], FILES_SCHEMA
    )
    written_df = write_fastq(files_df, pieces, ["library_id"], str(tmp_path))

    assert written_df.columns == [
        *files_df.columns,
        "n_reads",
        "text_bytes",
        "text_md5",
        "size_bytes",
        "md5",
        "sha256",
    ]
    assert to_multiset(
        written_df.select(*files_df.columns, "n_reads", "text_md5")
    ) == to_multiset(
        [
            (*key, len(text.split()), hashlib.md5(text).hexdigest())
            for key, text in expected_texts.items()
        ]
    )
    assert set(get_file_mtimes(tmp_path)) == {
        path for *_, path in expected_texts if path
    }
    for row in written_df.dropna(subset="file_path").collect():
        content = (tmp_path / row.file_path).read_bytes()
        assert (gzip.decompress(content), hashlib.md5(content).hexdigest()) == (
            expected_texts[row[:3]],
            row.md5,
        )


def test_empty_file_list_writes_nothing(spark, pieces, tmp_path):
    assert write_fastq(
        spark.createDataFrame([], FILES_SCHEMA), pieces, ["library_id"], str(tmp_path)
    ).isEmpty()
    assert not get_file_mtimes(tmp_path)
