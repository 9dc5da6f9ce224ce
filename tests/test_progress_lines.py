"""Test that console progress lines are parsed strictly and without redundant JSON parsing."""

from seqferry.operators.deliveries.progress import parse_progress
from tests.builders import table
from tests.checks import to_multiset, get_executed_plan


def test_each_line_is_parsed_only_twice(spark):
    assert (
        get_executed_plan(
            parse_progress(table(spark, "progress_lines", [(1, 1, None, "{}")]))
        ).count("from_json")
        == 2
    )


def test_handles_malformed_and_duplicate_lines(spark):
    # These lines are synthetic, and most are deliberately malformed.
    payload = '{"sample": "g", "status": "ok"}'
    valid_line = f'{{"state": {payload}}}'
    state_event = ("state", "g", "ok", "", None)
    expected_events = {
        f"\t{valid_line} ": state_event,
        f'{{"state": 1, "st\\u0061te": {payload}}}': state_event,
        '{"state": {"sample": 1, "sample": "g", "status": "ok", "file": "f", "cleaned": {}}}': state_event,
        '{"downloading": {"sample": "", "status": " ", "file_type": 7}}': (
            "downloading",
            "",
            " ",
            "",
            None,
        ),
        r'{"decontamination": {"sample": "\"", "status": "\\", "file": "a\tb", "cleaned": "{}"}}': (
            "decontamination",
            '"',
            "\\",
            "a\tb",
            "{}",
        ),
    }
    invalid_lines = [
        None,
        "{}",
        f"[{valid_line}]",
        *(valid_line[:length] for length in range(len(valid_line))),
    ]
    invalid_lines += [
        valid_line + suffix for suffix in ("x", "}", "]", ",{}", ',{"word":"end"}]')
    ]
    invalid_lines += [
        f'{{"state": {value}}}'
        for value in (f"[{payload}]", f'{payload}, "x": 1', f'{payload}, "state": null')
    ]
    invalid_lines += [
        f'{{"state": {malformed}, "state": {payload}}}'
        for malformed in ('{"a": NaN}', "[1,]", r'"\x"', "{'a': 1}")
    ]
    invalid_lines += [r'{"state": "{\" sample\": \" g\", \" status\": \" ok\"}"}']
    cases = [
        *expected_events.items(),
        *((line, ("other", None, None, None, None)) for line in invalid_lines),
    ] * 2

    parsed_df = parse_progress(
        table(spark, "progress_lines", [(None, 1, None, line) for line, _ in cases])
    )
    actual_df = parsed_df.select(
        "line", "envelope", "sample_guid", "status", "item", "cleaned"
    )
    assert to_multiset(actual_df) == to_multiset(
        [(line, *event) for line, event in cases]
    )
