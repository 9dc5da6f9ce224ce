"""Tests for the status and download commands and the downloaded consensus files."""

import csv
import gzip
import hashlib
import json
import re

import pytest

from seqferry.cli import main
from seqferry.plans import deliveries
from seqferry.sinks.tables import StoredTable
from tests.builders import write_tree
from tests.checks import (
    to_multiset,
    run_reference_query,
    get_file_mtimes,
    try_gunzip,
    read_lines,
    read_parquet_rows,
)


@pytest.fixture(scope="module")
def consensus(data_dir) -> dict[str, dict]:
    """Return the latest successful consensus FASTA response for each sample GUID."""
    responses = sorted(
        read_parquet_rows(data_dir, "output_replies"),
        key=lambda r: (r["fetched_at"], r["fetch_id"]),
    )
    return {
        r["sample_guid"]: r
        for r in responses
        if r["file_type"] == "fasta" and (r["http_status"] or 999) < 400
    }


def test_consensus_completeness_metrics(spark, data_dir, consensus):
    def compute_metrics(content: bytes | None) -> tuple:
        try:
            lines = try_gunzip(content).decode().split("\n")
        except (AttributeError, UnicodeDecodeError):
            return False, *[None] * 6
        records = []
        for line in lines:
            if line.startswith(">"):
                records.append("")
            elif records:
                records[-1] += "".join(line.split()).upper()
        sequence = "".join(records)
        n_called = sum(map(sequence.count, "ACGT"))
        longest_n_run = max(map(len, re.findall("N+", " ".join(records))), default=0)
        called_fraction = n_called / len(sequence) if sequence else None
        return (
            True,
            len(records),
            len(sequence),
            n_called,
            sequence.count("N"),
            longest_n_run,
            called_fraction,
        )

    expected = [
        (guid, response["fetch_id"], *compute_metrics(response["content"]))
        for guid, response in consensus.items()
    ]
    assert to_multiset(
        deliveries.consensus_completeness(spark, data_dir)
    ) == to_multiset(expected)


def test_consensus_headers_are_rewritten_with_local_names(
    spark, data_dir, consensus, tmp_path
):
    mapping_ids_to_rename = {
        request["mapping_id"]
        for request in read_parquet_rows(data_dir, "mapping_files")
        if request["use_local_names"]
    }
    local_names = {
        (r["mapping_id"], r["row_no"]): r["local_sample_name"]
        for r in run_reference_query(data_dir, "mapping_ingest")
    }
    expected = []
    for row in run_reference_query(data_dir, "download_outputs"):
        key = row["mapping_id"], row["row_no"]
        if (
            row["fasta_downloaded"]
            and row["mapping_id"] in mapping_ids_to_rename
            and local_names[key]
        ):
            response = consensus[row["sample_guid"]]
            header = f">{local_names[key]}|{row['sample_guid']}"
            original = try_gunzip(response["content"])
            rewritten = (
                None
                if original is None
                else header.encode() + b"\n" + original.partition(b"\n")[2]
            )
            size_and_md5 = (
                (len(rewritten), hashlib.md5(rewritten).hexdigest())
                if rewritten
                else (None, None)
            )
            expected.append(
                (
                    *key,
                    response["fetch_id"],
                    f"{local_names[key]}.fasta.gz",
                    header,
                    *size_and_md5,
                )
            )
    assert to_multiset(
        deliveries.rewrite_consensus_headers(spark, data_dir, tmp_path)
    ) == to_multiset(expected)
    assert (
        gzip.decompress((tmp_path / "9000/same.fasta.gz").read_bytes()) == b">same|g2\n"
    )


def test_download_rerun_writes_only_missing_files(spark, data_dir, tmp_path):
    download_dir = tmp_path / "9000"
    deliveries.download_outputs(spark, data_dir, tmp_path, file_types=["fasta"])
    mtimes_before = get_file_mtimes(download_dir, "*.gz")
    assert read_lines(download_dir / "same.fasta.gz") == [">same|g2"]
    assert read_lines(download_dir / "g2.fasta.gz") == [">header alone"]
    assert not list(tmp_path.glob("*.gz")), "a local name led out of its folder"

    deliveries.download_outputs(spark, data_dir, tmp_path)
    assert get_file_mtimes(download_dir, "*.gz") == mtimes_before
    assert (download_dir / "same.vcf").read_bytes() == b""
    first_report, second_report = (
        list(csv.DictReader(read_lines(download_dir / name)))
        for name in ("downloads.csv", "downloads.001.csv")
    )
    assert [row["vcf_downloaded"] for row in first_report] == [""] * 6
    assert [row["vcf_downloaded"] for row in second_report] == [
        "true",
        "false",
        "true",
        "false",
        "false",
        "false",
    ]
    events = [
        json.loads(line)["downloading"]
        for line in read_lines(download_dir / "progress.jsonl")
    ]
    assert events == [{"sample": "g2", "file_type": "vcf", "status": "failure"}] * 2
    all_events = [
        json.loads(line)["downloading"]
        for path in tmp_path.glob("*/progress.jsonl")
        for line in read_lines(path)
    ]
    assert {event["status"] for event in all_events} == {"success", "failure"}
    rejected_df = (
        StoredTable(spark, tmp_path / "rejected").read().filter("mapping_id >= 9000")
    )
    assert dict(rejected_df.select("mapping_id", "reason").collect()) == {
        9001: "unknown_file_type",
        9002: "no_local_names",
        9004: "bad_column_count",
        9005: "bad_header",
    }


def test_status_and_download_read_mapping_files_from_folder(spark, data_dir, tmp_path):
    mappings_dir = write_tree(
        tmp_path / "in",
        {"ours.csv": b"assigned_sample_name\ng2\nnobody\n", "odd.csv": b"a,b\n"},
    )
    for command in ("status", "download"):
        main(
            [
                command,
                mappings_dir,
                "--logs",
                data_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
    (download_dir,) = (
        path for path in (tmp_path / "out").iterdir() if path.name.isdigit()
    )
    assert read_lines(download_dir / "status.csv") == [
        "assigned_sample_name,status",
        "g2,Error",
        "nobody,Unknown",
    ]
    assert json.loads(read_lines(download_dir / "state.jsonl")[0]) == {
        "state": {"sample": "g2", "status": "Error"}
    }
    assert set(get_file_mtimes(download_dir, "*.gz")) == {"g2.fasta.gz"}
    rejected_df = (
        StoredTable(spark, tmp_path / "out/rejected").read().select("path", "reason")
    )
    assert to_multiset(rejected_df) == to_multiset([("odd.csv", "bad_column_count")])
