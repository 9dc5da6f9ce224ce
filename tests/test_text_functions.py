"""Tests for the CSV, JSON, identifier and file name functions, using the standard library as a reference."""

import csv
import hashlib
import io
import json
import random
import uuid
from pathlib import PurePosixPath

from pyspark.sql.functions import col, expr, lit, transform

from seqferry.functions.csv_text import to_csv_line, split_cells, split_records
from seqferry.functions.file_names import sanitize_file_name
from seqferry.functions.identifiers import BATCH_ALPHABET, batch_code, derived_uuid
from seqferry.functions.json_text import get_json_string, with_parsed_json
from seqferry.functions.sql_text import template
from seqferry.operators.deliveries.status import decode_replies
from seqferry.operators.submissions.identity import flag_collisions
from tests.builders import table


def evaluate_expression(spark, texts, expression) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression(col("text"))).collect()]


def make_random_table(rng) -> list[list[str]]:
    def make_cell() -> str:
        return "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", " ", "a", "é", "\\", "$1"], k=rng.randrange(5)
            )
        )

    return [
        [make_cell() for _ in range(rng.randrange(1, 5))]
        for _ in range(rng.randrange(6))
    ]


def test_csv_parser_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    tables = [make_random_table(rng) for _ in range(300)]
    texts = []
    for rows in tables:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerows(rows)
        texts.append(rng.choice(["", "\ufeff", "\n\r\n"]) + buffer.getvalue())
    assert (
        evaluate_expression(
            spark, texts, lambda text: transform(split_records(text), split_cells)
        )
        == tables
    )


def test_csv_parser_handles_mid_cell_quotes_and_large_cells(spark):
    texts = ['5" disk,b\nc,7" disk', '"' + 'x""' * 200_000 + '",' * 2 + "a," * 200_000]
    small_table, large_table = evaluate_expression(
        spark, texts, lambda text: transform(split_records(text), split_cells)
    )
    assert small_table == [['5" disk', "b"], ["c", '7" disk']]
    assert large_table[0][0] == 'x"' * 200_000


def test_to_csv_line_round_trips_through_csv_reader(spark):
    cells = [" padded ", 'say "hi"', "a,b", "two\nlines", "back\\slash", "#hash", None]
    lines = evaluate_expression(spark, cells, lambda text: to_csv_line(text, lit(7)))
    assert [next(csv.reader([line])) for line in lines] == [
        [cell or "", "7"] for cell in cells
    ]


def test_json_parsing_is_strict_and_extracts_only_strings(spark):
    valid_json = '{"a": "x\\u00e9"}'
    rejected = [valid_json + suffix for suffix in ("x", "]", "}", ",1", ",1]", " {}")]
    rejected += [valid_json[:end] for end in range(len(valid_json))]
    rejected += [
        "{'a': 'x'}",
        '{"a": "x",}',
        '{"a": "x", "b": NaN}',
        '{"a": 1}',
        '{"a": ["x"]}',
        '{"A": "x"}',
        None,
    ]
    df = spark.createDataFrame(
        [(text,) for text in [f" {valid_json}\n", *rejected]], "text string"
    )
    extracted_df = with_parsed_json(df, "document", col("text")).select(
        get_json_string(col("document"), "a")
    )
    assert [row[0] for row in extracted_df.collect()] == [
        json.loads(valid_json)["a"],
        *[None] * len(rejected),
    ]


def test_json_parsing_uses_last_duplicate_key_and_accepts_long_values(spark):
    status_by_body = {
        '[{"status":"Released"},{"x":1,"x":2}]': "Released",
        '[{"status":"Uploaded","status":"Released"}]': "Released",
        '[{"status":"Released","status":7}]': "Unknown",
        '[{"note":"LONG","status":"Released"}]': "Released",
        '[{"n":' + "9" * 5000 + ',"status":"say \\"s\\" \\\\"}]': 'say "s" \\',
        '["{\\"status\\":\\"Released\\"}"]': "Unknown",
        '[[{"status":"Released"}]]': "Unknown",
        '{"status":"Released"}': "Unknown",
        '[{"status":""}]': "",
    }
    replies = table(
        spark,
        "status_replies",
        [
            (reply_id, "g", None, None, 200, body)
            for reply_id, body in enumerate(status_by_body)
        ],
    )
    expanded_body = expr(
        "replace(body, 'LONG', repeat('x', int(contains(body, 'LONG')) * 21000000))"
    )
    decoded_df = decode_replies(replies.withColumn("body", expanded_body)).select(
        "reply_id", "status"
    )
    assert dict(decoded_df.collect()) == dict(enumerate(status_by_body.values()))


def test_batch_code_encodes_low_order_digits_of_digest(spark):
    digests = [hashlib.sha256(bytes([byte])).hexdigest() for byte in range(200)] + [
        "0" * 64,
        "f" * 64,
    ]
    expected = [
        "B-"
        + "".join(
            BATCH_ALPHABET[int(d, 16) // 24**position % 24] for position in range(7)
        )
        for d in digests
    ]
    assert evaluate_expression(spark, digests, batch_code) == expected


def test_flag_collisions_flags_only_distinct_digests_sharing_a_batch_code(spark):
    rows = [
        (1, "d1", "B-1"),
        (2, "d2", "B-1"),
        (3, "d1", "B-1"),
        (4, "d3", "B-2"),
        (5, "d3", "B-2"),
    ]
    identities = spark.createDataFrame(
        rows, "upload_id bigint, manifest_digest string, batch_code string"
    )
    assert {
        row.upload_id
        for row in flag_collisions(identities).filter("collides").collect()
    } == {1, 2, 3}


def test_derived_uuid_returns_distinct_version_4_uuids(spark):
    uuids = evaluate_expression(spark, map(str, range(500)), derived_uuid)
    assert len(set(uuids)) == 500
    assert all(
        uuid.UUID(value).version == 4 and str(uuid.UUID(value)) == value
        for value in uuids
    )


def test_sanitize_file_name_prevents_path_traversal(spark):
    safe_names = [
        "a.vcf",
        "Süd 1.json",
        "..a",
        "reads/a_1.fastq.gz",
        "/".join(["long" * 30] * 3),
    ]
    unsafe_names = [
        "../a",
        "/etc/a",
        "a/../../b",
        "..",
        ".",
        "",
        "a//b",
        "a/",
        "a\\b",
        "a\0b",
        "x" * 300,
    ]
    sanitized = evaluate_expression(
        spark,
        safe_names + unsafe_names,
        lambda text: sanitize_file_name(text, nested=True),
    )
    assert sanitized[: len(safe_names)] == safe_names
    assert len(set(sanitized)) == len(sanitized)
    assert all(
        PurePosixPath(name).name == name and len(name) < 255
        for name in sanitized[len(safe_names) :]
    )


def test_template_escapes_quotes_and_interpolates_columns(spark):
    assert evaluate_expression(
        spark, ["x"], lambda _: expr(template(r"it's {text} \s {{}}"))
    ) == [r"it's x \s {}"]
