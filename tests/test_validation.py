"""Tests for the exact text and order of the validation errors reported for each kind of invalid manifest."""

import json

import pytest

from seqferry.operators.manifests.rules import FILES, ManifestRule, RowRule
from seqferry.operators.manifests.validation import ManifestValidation
from seqferry.sources.uploads import Uploads
from tests.builders import COUNTRIES, RECEIVED_AT, make_csv_bytes, sample, table

DATE_FORMAT_ERROR = (
    "collection_date must be in form YYYY-MM-DD and cannot include the time"
)
INVALID_CONTROL_ERROR = (
    "blank in the control field is not valid: "
    "field must be either empty or contain the one of the keywords positive or negative"
)
FILE_SIZES = {
    f"{name}{suffix}": 100
    for name in "abc"
    for suffix in ("_1.fastq.gz", "_2.fastq.gz", ".fastq.gz", ".bam")
}
FILE_SIZES |= {"tiny.bam": 99, "a b_1.fastq.gz": 100}

INVALID_CASES = {
    "header only": (b"sample_name,bam\r\n\r\n", [(None, "no samples in upload CSV")]),
    "retired format": (
        b"name,specimenOrganism,collectionDate,submissionDescription,instrument_model\n1,2,3,4,5\n",
        [(None, "upload CSV in old format; please provide in new format")],
    ),
    "no header": (
        b"b1,a,a.bam\nb1,b,b.bam\n",
        [(None, "no sample_name column in upload CSV")],
    ),
    "unnamed samples hide all else": (
        make_csv_bytes(
            sample("a", sample_name=""),
            sample("b", host="cat"),
            sample("c", sample_name="N/A"),
        ),
        [(None, "sample_name cannot be empty")] * 2,
    ),
    "repeated name": (
        make_csv_bytes(sample("a"), sample("b", sample_name="a")),
        [(None, "sample_name must be unique")],
    ),
    "missing column": (
        make_csv_bytes(sample("a", batch=...)),
        [(None, "column batch missing from upload CSV")],
    ),
    "long row": (
        make_csv_bytes(sample("a")).rstrip() + b",more",
        [("a", "row has more cells than the header")],
    ),
    "many bad cells": (
        make_csv_bytes(
            sample(
                "a",
                sample_name="a?",
                batch="b 1",
                run_number="r#",
                control="blank",
                collection_date="2022-05-11",
                region="Vallee",
                host="Human",
                specimen_organism="flu",
                primer_scheme="v4",
                tags="x:x",
            )
        ),
        [
            ("a?", "sample_name can only contain characters (A-Za-z0-9._-)"),
            ("a?", "batch can only contain characters (A-Za-z0-9._-)"),
            ("a?", "run_number can only contain characters (A-Za-z0-9._-)"),
            ("a?", INVALID_CONTROL_ERROR),
            ("a?", "collection_date cannot be in the future"),
            ("a?", "Vallee is not a valid ISO-3166-2 region"),
            ("a?", "host can only contain the keyword human"),
            ("a?", "specimen_organism can only contain the keyword SARS-CoV-2"),
            ("a?", "primer_scheme can only contain the keyword auto"),
            ("a?", "tags are duplicated"),
            ("a?", "tags do not validate"),
        ],
    ),
    "empty cells go by column and hide file errors": (
        make_csv_bytes(
            sample("a", collection_date="", host="", fastq1=""),
            sample("b", batch="", instrument_platform=""),
            sample("c", country="NA", tags=""),
        ),
        [
            ("b", "batch cannot be empty"),
            ("a", "collection_date cannot be empty"),
            (None, DATE_FORMAT_ERROR),
            ("c", "country cannot be empty"),
            ("c", "tags cannot be empty"),
            ("a", "host cannot be empty"),
            ("b", "instrument_platform cannot be empty"),
            (None, "instrument_platform must be unique"),
            ("c", "tags do not validate"),
        ],
    ),
    "dates": (
        make_csv_bytes(
            sample("a", collection_date="01/04/2022"),
            sample("b", collection_date="2019-01-01"),
        ),
        [
            ("b", "collection_date cannot be before 2019-01-01"),
            ("a", DATE_FORMAT_ERROR),
            (None, DATE_FORMAT_ERROR),
        ],
    ),
    "time of day": (
        make_csv_bytes(sample("a", collection_date="2022-04-01 10:00:00")),
        [(None, DATE_FORMAT_ERROR)],
    ),
    "country by name": (
        make_csv_bytes(sample("a", country="Aland")),
        [("a", "Aland is not a valid ISO-3166-1 country")],
    ),
    "region of another country": (
        make_csv_bytes(sample("a", region="Fenn")),
        [
            (
                None,
                "specified regions are not valid ISO-3166-2 regions for the specified country",
            )
        ],
    ),
    "platform against files": (
        make_csv_bytes(sample("a", "single", instrument_platform="Illumina")),
        [(None, "FASTQ file columns and instrument_platform are inconsistent")],
    ),
    "extra column": (
        make_csv_bytes(sample("a", well="A1")),
        [(None, "unexpected column well found in upload CSV")],
    ),
    "no file column": (
        make_csv_bytes(sample("a", "bam", bam=...)),
        [(None, "no file columns in upload CSV")],
    ),
    "missing and tiny files": (
        make_csv_bytes(sample("gone", "bam"), sample("tiny", "bam")),
        [
            ("gone", "gone.bam does not exist"),
            ("tiny", "tiny.bam is too small (< 100 bytes)"),
        ],
    ),
    "presence comes before names": (
        make_csv_bytes(
            sample("a", fastq1="a b_1.fastq.gz"),
            sample("b", fastq1="", fastq2="b.bam"),
            sample("z"),
        ),
        [
            ("b", "fastq1 not specified"),
            ("z", "z_1.fastq.gz does not exist"),
            ("z", "z_2.fastq.gz does not exist"),
            ("b", "fastq1 cannot be empty"),
            ("a", "fastq1 can only contain characters (A-Za-z0-9/._-)"),
            ("b", "fastq2 must end with _2.fastq.gz"),
        ],
    ),
    "one file twice": (
        make_csv_bytes(sample("a", "bam"), sample("b", "bam", bam="a.bam")),
        [
            ("a", "bam must be unique in the upload CSV"),
            ("b", "bam must be unique in the upload CSV"),
        ],
    ),
}
VALID_CASES = {
    "paired": (
        make_csv_bytes(sample("b"), sample("a", collection_date="2022-05-10")),
        {"b": ["b_1.fastq.gz", "b_2.fastq.gz"], "a": ["a_1.fastq.gz", "a_2.fastq.gz"]},
    ),
    "single": (
        make_csv_bytes(sample("a", "single", region="", district="", run_number="")),
        {"a": ["a.fastq.gz"]},
    ),
    "paired bam": (
        make_csv_bytes(sample("a", "bam")),
        {"a": ["a_1.fastq.gz", "a_2.fastq.gz"]},
    ),
    "single bam": (
        make_csv_bytes(sample("a", "bam", instrument_platform="Nanopore")),
        {"a": ["a.fastq.gz"]},
    ),
}
UNREADABLE_CASES = {
    "absent": (None, "upload CSV does not exist"),
    "utf-16": (
        make_csv_bytes(sample("a")).decode().encode("utf-16"),
        "upload CSV is not UTF-8",
    ),
}


def make_uploads(spark, contents) -> Uploads:
    manifests = [
        (upload_id, 1, "kim", "validate", RECEIVED_AT, 0, content)
        for upload_id, content in enumerate(contents)
    ]
    files = [
        (upload_id, *file, RECEIVED_AT, None, None, None)
        for upload_id in range(len(manifests))
        for file in FILE_SIZES.items()
    ]
    return Uploads(
        manifests=table(spark, "manifests", manifests),
        files=table(spark, "folder_files", files),
        countries=table(spark, "countries", COUNTRIES),
        organisations=table(spark, "organisations", [(1, "Lab", "ward\nscreen\n")]),
        fastq_reads=None,
        bam_records=None,
    )


@pytest.fixture(scope="module")
def documents(spark) -> dict[str, dict]:
    cases = INVALID_CASES | VALID_CASES | UNREADABLE_CASES
    results_df = ManifestValidation(
        make_uploads(spark, [content for content, _ in cases.values()])
    ).verdicts()
    return dict(
        zip(
            cases,
            (
                json.loads(row.document)
                for row in results_df.orderBy("upload_id").collect()
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", INVALID_CASES)
def test_invalid_manifest(documents, case):
    errors = [
        {"sample": name, "error": message} for name, message in INVALID_CASES[case][1]
    ]
    assert documents[case] == {"validation": {"status": "failure", "samples": errors}}


@pytest.mark.parametrize("case", VALID_CASES)
def test_valid_manifest(documents, case):
    samples = [
        {"sample": name, "files": files} for name, files in VALID_CASES[case][1].items()
    ]
    assert documents[case] == {
        "validation": {"status": "completed", "samples": samples}
    }


@pytest.mark.parametrize("case", UNREADABLE_CASES)
def test_unreadable_manifest(documents, case):
    assert documents[case] == {
        "instantiation": {"status": "failure", "message": UNREADABLE_CASES[case][1]}
    }


def test_custom_rules_run_in_their_validation_stage(spark):
    rules = [
        RowRule(
            "home", "country", "country_name != 'Aland'", "{country_name} isn't ours"
        ),
        ManifestRule("too_few", "", "count(*) < 2", "send at least two samples", FILES),
    ]
    contents = [
        make_csv_bytes(sample("a", country="QBB", region="")),
        make_csv_bytes(sample("a")),
        VALID_CASES["paired"][0],
    ]
    results_df = (
        ManifestValidation(make_uploads(spark, contents), rules)
        .verdicts()
        .orderBy("upload_id")
    )
    assert [row.messages for row in results_df.collect()] == [
        ["Beland isn't ours"],
        ["send at least two samples"],
        [],
    ]
