"""Tests for every state and tie-breaking rule of the tracking queries, using synthetic logs and explicit expected rows."""

import json
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seqferry.plans import deliveries, submissions
from seqferry.sources.tables import SCHEMAS
from tests.builders import COUNTRIES, HOST, RECEIVED_AT, TARGET, make_csv_bytes, sample
from tests.checks import to_multiset

ID_COUNTER = count()


def timestamp_at(hours: float) -> datetime:
    return datetime(2022, 5, 10) + timedelta(hours=hours)


def make_api_call(
    upload_id: int,
    kind: str,
    status: int | None = 200,
    hours: float = 0,
    body: str | None = None,
) -> tuple:
    return (
        next(ID_COUNTER),
        upload_id,
        timestamp_at(hours),
        kind,
        None,
        None,
        None,
        status,
        body,
    )


def make_file_upload_call(
    upload_id: int,
    guid: str,
    mate: int = 0,
    round_no: int = 1,
    status: int | None = 200,
) -> tuple:
    return (
        next(ID_COUNTER),
        upload_id,
        timestamp_at(0),
        "file",
        guid,
        mate,
        round_no,
        status,
        None,
    )


def make_grant_call(upload_id: int, *guids: str, **kwargs) -> tuple:
    """Build an ID grant call in which each sample's GUID is also used as its digest."""
    payload = {
        "guid": f"B{upload_id}",
        "samples": [{"hash": guid, "guid": guid} for guid in guids],
    }
    return make_api_call(
        upload_id, "ids", body=json.dumps({"batch": payload}), **kwargs
    )


def make_status_reply(guid: str, hours: float, status: str | None) -> tuple:
    return (
        next(ID_COUNTER),
        guid,
        timestamp_at(hours),
        timestamp_at(hours),
        200 if status else 500,
        json.dumps([{"status": status}]),
    )


@pytest.fixture
def tables(test_data, tmp_path):
    """Return a function that writes rows as Parquet tables and returns their directory; omitted tables are empty."""

    def write_tables(**rows_by_table) -> str:
        for name in SCHEMAS:
            schema = pq.read_schema(test_data / "sf0.001" / f"{name}.parquet")
            records = [
                dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_retry_states(spark, tables):
    calls = [
        *(make_file_upload_call(1, "single", round_no=round_no) for round_no in (3, 2)),
        *(make_file_upload_call(1, "pair", mate, 1, 399) for mate in (1, 2)),
        *(make_file_upload_call(1, "apart", mate, mate) for mate in (1, 2)),
        make_file_upload_call(1, "silent", status=None),
        make_file_upload_call(1, "late", round_no=3, status=400),
        make_file_upload_call(1, "late", round_no=4),
        make_file_upload_call(1, "only late", round_no=4),
        make_file_upload_call(2, "single", status=500),
    ]
    assert to_multiset(
        submissions.upload_retry_state(spark, tables(submit_calls=calls * 2))
    ) == to_multiset(
        [
            (1, "single", "done", 2, 3, 2, 0),
            (1, "pair", "done", 1, 1, 2, 0),
            (1, "apart", "retry", None, 2, 2, 0),
            (1, "silent", "retry", None, 1, 1, 1),
            (1, "late", "exhausted", None, 3, 1, 1),
            (2, "single", "retry", None, 1, 1, 1),
        ]
    )


def test_batch_completion_and_resume_plan(spark, tables):
    calls = [
        *(make_grant_call(1, "a", status=500), make_api_call(1, "mark")),
        *(
            make_grant_call(2, "a", "b"),
            make_file_upload_call(2, "a", round_no=3, status=500),
        ),
        *(
            make_grant_call(3, "old"),
            make_grant_call(3, "c", "B", "a"),
            make_grant_call(3, "older", hours=-1),
        ),
        *(
            make_file_upload_call(3, "a"),
            make_file_upload_call(3, "c", round_no=2, status=503),
            make_api_call(3, "mark"),
        ),
        *(
            make_grant_call(4, "a"),
            make_file_upload_call(4, "a"),
            make_api_call(4, "metadata", None),
        ),
        *(
            make_grant_call(5, "a"),
            make_file_upload_call(5, "a"),
            make_api_call(5, "metadata"),
            make_api_call(5, "mark", 400),
        ),
        *(
            make_grant_call(6, "a", "a"),
            make_file_upload_call(6, "a"),
            make_api_call(6, "metadata"),
            make_api_call(6, "mark"),
        ),
        make_grant_call(7),
    ]
    data_dir = tables(submit_calls=calls)
    assert to_multiset(submissions.batch_completion(spark, data_dir)) == to_multiset(
        [
            (1, None, 0, 0, 0, "no_ids", True),
            (2, "B2", 2, 0, 1, "files_exhausted", False),
            (3, "B3", 3, 1, 0, "files_pending", True),
            (4, "B4", 1, 1, 0, "metadata_pending", False),
            (5, "B5", 1, 1, 0, "mark_pending", False),
            (6, "B6", 1, 1, 0, "complete", False),
            (7, "B7", 0, 0, 0, "no_ids", False),
        ]
    )
    assert to_multiset(submissions.upload_resume_plan(spark, data_dir)) == to_multiset(
        [
            (3, 1, "file", "B3/B", 1),
            (3, 2, "file", "B3/c", 3),
            (3, 3, "metadata", "B3", None),
            (3, 4, "mark", "B3/upload_done.txt", None),
            (4, 1, "metadata", "B4", None),
            (4, 2, "mark", "B4/upload_done.txt", None),
            (5, 1, "mark", "B5/upload_done.txt", None),
        ]
    )


def test_status_history(spark, tables):
    polls = [
        (0, "Uploaded"),
        (1, None),
        (2, "Uploaded"),
        (3, "Error"),
        (3, "Released"),
        (4, "Uploaded"),
        (5, "Odd"),
    ]
    replies = [make_status_reply("a", *poll) for poll in polls] + [
        make_status_reply("b", 0, None)
    ]
    assert to_multiset(
        deliveries.status_history(spark, tables(status_replies=replies[::-1] * 2))
    ) == to_multiset(
        [
            ("a", 1, "Uploaded", timestamp_at(0), timestamp_at(2), timestamp_at(3), 2),
            ("a", 2, "Error", timestamp_at(3), timestamp_at(3), timestamp_at(3), 1),
            ("a", 3, "Released", timestamp_at(3), timestamp_at(3), timestamp_at(4), 1),
            ("a", 4, "Uploaded", timestamp_at(4), timestamp_at(4), None, 1),
        ]
    )


def test_turnaround_and_stalled_samples(spark, tables):
    calls = [
        *(
            make_file_upload_call(1, guid)
            for guid in ("quick", "slow", "back", "unasked", "unanswered")
        ),
        *(
            make_file_upload_call(1, "unsent", status=500),
            make_api_call(1, "mark", 500, hours=-5),
            make_api_call(1, "mark"),
            make_api_call(1, "mark", hours=30),
        ),
        *(make_file_upload_call(2, "on the dot"), make_api_call(2, "mark", hours=24.5)),
        make_file_upload_call(3, "unmarked"),
    ]
    replies = [
        *(
            make_status_reply("quick", -1, "Released"),
            make_status_reply("quick", 0, "Released"),
        ),
        *(
            make_status_reply("slow", 1, "Uploaded"),
            make_status_reply("slow", 3, "Error"),
        ),
        *(
            make_status_reply("back", 2, "Unreleased"),
            make_status_reply("back", 5, "Uploaded"),
        ),
        make_status_reply("unanswered", 72.5, None),
    ]
    data_dir = tables(submit_calls=calls, status_replies=replies)
    assert to_multiset(
        deliveries.processing_turnaround(spark, data_dir)
    ) == to_multiset(
        [
            (date(2022, 5, 10), 5, 3, 7200, 10_800, 10_800),
            (date(2022, 5, 11), 1, 0, None, None, None),
        ]
    )
    assert to_multiset(deliveries.stalled_samples(spark, data_dir)) == to_multiset(
        [
            (1, "back", timestamp_at(0), "still_uploaded", timestamp_at(5), 72),
            (1, "unasked", timestamp_at(0), "never_polled", None, 72),
            (1, "unanswered", timestamp_at(0), "no_answer", timestamp_at(72.5), 72),
        ]
    )


def make_upload_tables(
    uploads: dict[int, tuple[int | None, list[tuple]]],
) -> dict[str, list]:
    """Build table rows from {upload_id: (org_id, samples)}; each sample is (digest, target read count, cell overrides)."""
    manifests, files, reads = [], [], []
    for upload_id, (org_id, samples) in uploads.items():
        rows = [
            sample(f"s{i}", "single", **overrides)
            for i, (_, _, overrides) in enumerate(samples)
        ]
        manifests.append(
            (upload_id, org_id, "kim", "submit", RECEIVED_AT, 60, make_csv_bytes(*rows))
        )
        for row, (digest, n_target_reads, _) in zip(rows, samples):
            library_id = next(ID_COUNTER)
            files.append(
                (upload_id, row["fastq"], 1000, RECEIVED_AT, digest, library_id)
            )
            reads += [
                (library_id, 0, read_no, "r", (TARGET if read_no else HOST)[:100])
                for read_no in range(n_target_reads + 1)
            ]
    genomes = [(1, "target", "t.fa", f">t\n{TARGET}")]
    return dict(
        manifests=manifests,
        folder_files=files,
        fastq_reads=reads,
        genomes=genomes,
        countries=COUNTRIES,
    )


def test_upload_funnel_server_sample_ids_and_id_requests(spark, tables):
    uploads = {
        1: (7, [("a", 1, {"host": "cat"})]),
        2: (7, [("a", 0, {})]),
        3: (7, [("a", 1, {}), (None, 1, {})]),
        4: (7, [("a", 1, {}), ("a", 1, {})]),
        5: (7, [("released", 1, {})]),
        6: (7, [("released", 1, {}), ("failed", 1, {}), ("waiting", 1, {})]),
        7: (None, [("a", 1, {"host": "cat"})]),
    }
    guids = ("released", "failed", "waiting")
    calls = [
        make_grant_call(3, "a"),
        make_grant_call(4, "a"),
        make_grant_call(5, "released"),
        make_grant_call(6, *guids),
        make_api_call(6, "metadata"),
        make_api_call(6, "mark"),
    ]
    replies = [
        make_status_reply("released", 1, "Released"),
        make_status_reply("released", 2, None),
        make_status_reply("failed", 1, "Error"),
    ]
    data_dir = tables(
        **make_upload_tables(uploads),
        submit_calls=calls + [make_file_upload_call(6, guid) for guid in guids],
        status_replies=replies,
    )
    funnel_df = submissions.upload_funnel(spark, data_dir)
    assert to_multiset(funnel_df) == to_multiset(
        [(7, 10, 9, 8, 4, 3, 2, 1), (None, 1, 0, 0, 0, 0, 0, 0)]
    )
    sample_ids_df = (
        submissions.server_sample_ids(spark, data_dir)
        .filter("upload_id < 5")
        .drop("sample_name")
    )
    assert to_multiset(sample_ids_df) == to_multiset(
        [
            (2, 1, "a", None, None, "no_grant"),
            (3, 1, "a", "B3", "a", "assigned"),
            (3, 2, None, "B3", None, "unmatched"),
            (4, 1, "a", "B4", "a", "shared"),
            (4, 2, "a", "B4", "a", "shared"),
        ]
    )
    expected_request = '{"batch":{"organisation":"","uploadedOn":"2022-05-10T10:30:00.000Z+01:00","uploadedBy":"kim","samples":["a"]}}'
    assert to_multiset(
        submissions.id_requests(spark, data_dir).filter("upload_id < 4")
    ) == to_multiset(
        [(2, 1, expected_request, None), (3, 2, None, "no digest for 1 of 2 samples")]
    )


def test_negative_controls_are_compared_with_samples_in_same_run(spark, tables):
    runs = {
        "even": [("negative", 3), ("", 1), ("", 2), ("positive", 9)],
        "barren": [("negative", 1), ("", 0)],
        "alone": [("negative", 2)],
        "": [("negative", 0), ("", 1), ("", 4), ("", 5)],
    }
    samples = [
        ("a", n, {"run_number": run, "control": control})
        for run, run_samples in runs.items()
        for control, n in run_samples
    ]
    assert to_multiset(
        submissions.negative_control_check(
            spark, tables(**make_upload_tables({1: (7, samples)}))
        )
    ) == to_multiset(
        [
            (1, 1, 3, 2, 1.5, 2.0),
            (1, 5, 1, 1, 0.0, None),
            (1, 7, 2, 0, None, None),
            (1, 8, 0, 3, 4.0, 0.0),
        ]
    )
