"""Tests that status poll replies are parsed strictly and with few JSON parsing calls."""

from unittest.mock import Mock

from seqferry.operators.deliveries.status import NOT_AUTHORISED, UNKNOWN, decode_replies
from seqferry.plans.streams import stream_pending_downloads
from seqferry.streaming import statuses
from tests.builders import RECEIVED_AT, table
from tests.checks import to_multiset, get_executed_plan


def test_decode_replies_parses_body_once_then_status_or_message(spark):
    replies = table(spark, "status_replies", [(1, "g", None, None, 200, "[]")])
    assert get_executed_plan(decode_replies(replies)).count("from_json") == 3


def test_decode_replies_handles_malformed_and_duplicate_replies(spark):
    # These bodies are synthetic, and most are intentionally malformed.
    status_body = '[{"status": "Released"}]'
    error_body = '{"message": "No. Not now."}'
    unknown_bodies = [None, "", " ", "null", "[]", '["end"]']
    invalid_status_bodies = [
        error_body,
        status_body[:-1],
        status_body + ',["end"]]',
        f"[{status_body}]",
        r'["{\" status\": \" Released\"}"]',
    ]
    invalid_error_bodies = [
        status_body,
        error_body[:-1],
        f"{error_body},1",
        f"{error_body}]",
        f"{error_body}],[",
        f"[{error_body}]",
        r'"{\" message\": \" x\"}"',
    ]
    cases = [
        (200, status_body, "Released"),
        (399, '[{"status": " "}, 5, "x", null, []]', " "),
        (500, f" {error_body}\n", "No Not now"),
        *((401, body, NOT_AUTHORISED) for body in (status_body, error_body, None)),
        *((None, body, UNKNOWN) for body in (status_body, error_body, None)),
        *((200, body, UNKNOWN) for body in unknown_bodies + invalid_status_bodies),
        *((400, body, UNKNOWN) for body in unknown_bodies + invalid_error_bodies),
    ]
    indexed_cases = [*enumerate(cases)] * 2
    replies = table(
        spark,
        "status_replies",
        [
            (reply_id, None, None, None, code, body)
            for reply_id, (code, body, _) in indexed_cases
        ],
    )
    assert to_multiset(
        decode_replies(replies).select("reply_id", "status")
    ) == to_multiset([(reply_id, case[-1]) for reply_id, case in indexed_cases])


def test_download_queue_parses_only_potentially_ready_replies(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        statuses, "decode_replies", decode_spy := Mock(wraps=decode_replies)
    )
    bodies = ['[{"status": "Released"}]', '[{"status": "Uploaded", "share": 0.5}]']
    replies = table(
        spark,
        "status_replies",
        [
            (reply_id, "g", None, None, 200, body)
            for reply_id, body in enumerate(bodies)
        ],
    )
    statuses.stream_download_queue(
        replies, table(spark, "output_replies", []), str(tmp_path)
    )
    assert to_multiset(
        decode_spy.call_args.args[0].select("reply_id", "body")
    ) == to_multiset([(0, bodies[0]), (1, None)])


def test_non_literal_statuses_are_queued_and_unparsed_replies_dequeue_samples(
    spark, tmp_path
):
    # These bodies are synthetic. Each is duplicated and follows an earlier reply that queued its sample.
    latest_replies = {
        "escaped": (200, r'[{"status": "\u0052eleased"}]'),
        "dotted": (500, '{"message": "Un.released."}'),
        "message": (500, '{"message": "Error"}'),
        None: (200, '[{"status": "Released"}]'),
        "mentioned": (200, '[{"status": "Uploaded", "was": "Released"}]'),
        "uploaded": (200, '[{"status": "Uploaded"}]'),
        "empty": (200, ""),
        "unanswered": (None, None),
    }
    rows = [
        (reply_id, guid, RECEIVED_AT, None, 200, '[{"status": "Error"}]')
        for reply_id, guid in enumerate(latest_replies)
    ]
    rows += [
        (reply_id, guid, RECEIVED_AT, None, *latest_replies[guid])
        for reply_id, guid in enumerate(latest_replies, len(latest_replies))
    ] * 2
    table(spark, "status_replies", rows).write.parquet(
        str(tmp_path / "status_replies.parquet")
    )
    table(spark, "output_replies", []).write.parquet(
        str(tmp_path / "output_replies.parquet")
    )
    queue = stream_pending_downloads(
        spark, str(tmp_path), str(tmp_path / "out")
    ).select("sample_guid", "status")
    assert to_multiset(queue) == to_multiset(
        [
            ("escaped", "Released"),
            ("dotted", "Unreleased"),
            ("message", "Error"),
            (None, "Released"),
        ]
    )
