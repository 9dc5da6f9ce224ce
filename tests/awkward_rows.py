"""Edge-case rows appended to the generated tables. All are synthetic, and the malformed ones are intentional."""

import csv
import gzip
import json
from datetime import datetime, timedelta

from tests.builders import (
    COUNTRIES,
    HOST,
    RECEIVED_AT,
    TARGET,
    make_bam_file,
    make_bam_record,
    bases,
    make_csv_bytes,
    make_gzipped_fastq,
    make_fastq_bytes,
    other_strand,
    sample,
)

# This local time does not exist in America/New_York: it falls in the daylight saving gap.
DST_GAP_TIMESTAMP = datetime(2022, 3, 13, 2, 30, 15, 999_999)
HOUR = timedelta(hours=1)

_MANIFESTS = {
    9001: make_csv_bytes(
        sample("p1", run_number="9"),
        sample("p2", run_number="", control="negative"),
        sample(
            "p3",
            run_number="09",
            collection_date="2022-05-10T00:00:00",
            region="Moor, Upper",
        ),
    ),
    9002: b"\xef\xbb\xbf\n\n"
    + make_csv_bytes(
        sample("n1", "single", run_number="NA", district="a\u00a0b\nc\td")
    ),
    9003: make_csv_bytes(
        sample("b1", "bam"),
        sample("b2", "bam", bam="b1.bam.old.bam"),
        quoting=csv.QUOTE_ALL,
    ),
    9004: make_csv_bytes(
        *(
            sample(name, "bam", instrument_platform="Nanopore")
            for name in ("b1", "b3", "b4")
        )
    ),
    9005: make_csv_bytes(
        sample("p1", district="South"), sample("twin", control="negative")
    ),
    9010: b"",
    9011: b"\xef\xbb\xbf\r\n",
    9012: b'sample_name,,sample_name,\n""\n \n,,,,,\n',
    9013: make_csv_bytes(
        *(
            sample(f"d{i}", collection_date=date)
            for i, date in enumerate(
                [
                    "2019-01-01",
                    "2019-01-01 00:00:01",
                    "2022-05-10 00:00:01",
                    "2022-02-30",
                    "2022-4-1",
                    "2022-04-01\n",
                    "2022-03-13 02:30:00",
                    "2022-04-01 24:00:00",
                    "٢٠٢٢-٠٤-٠١",
                    " 2022-04-01",
                    "9999-12-31",
                ]
            )
        )
    ),
    9014: make_csv_bytes(
        sample('q"\\é/\n', tags="ward::ward:", control="Negative", batch="b1\n"),
        sample("r2", region="Vallee", tags=" lead"),
        sample("r3", region="Valle\u0301e", country="qaa", host=" "),
        sample("r4", country="QCC", region="Fenn"),
        sample("r5", country="QDD", region="Twice"),
    ),
    9015: make_csv_bytes(
        *(sample(name, fastq1="same_1.fastq.gz", x="", Y="") for name in ("f1", "f2"))
    ),
    9016: b"sample_name\n\xed\xa0\x80\n",
}
_FILES = {
    9001: {
        "p1_1": ("c1", 9101),
        "p1_2": ("c2", 9101),
        "p2_1": ("c3", 9101),
        "p2_2": (None, None),
        "p3_1": ("c4", 9101),
        "p3_2": ("c5", 9101),
    },
    9002: {"n1": ("c6", 9101)},
    9003: {"b1.bam": ("c7", 9101), "b1.bam.old.bam": (None, 9101)},
    9004: {"b1.bam": ("c7", 9101), "b3.bam": ("c8", None), "b4.bam": ("c10", 9102)},
    9005: {
        "p1_1": ("c1", 9101),
        "p1_2": ("c9", 9101),
        "twin_1": ("c1", 9101),
        "twin_2": ("c6", 9101),
    },
}
_FILE_CONTENTS = {
    "a_1.fastq.gz": make_gzipped_fastq(
        TARGET[:80], HOST[:80], HOST[80:160], TARGET[200:280]
    ),
    "a_2.fastq.gz": gzip.compress(
        make_fastq_bytes(HOST[:80], TARGET[90:170], HOST[:60]).replace(b"\n", b"\r\n")[
            :-2
        ]
    ),
    "b_1.fastq.gz": make_gzipped_fastq(TARGET[:16] + "N" + TARGET[17:33]),
    "b_2.fastq.gz": make_gzipped_fastq(TARGET[:80])[:-3],
    "../members.fastq.gz": gzip.compress(b"@r\nAC")
    + gzip.compress(b"")
    + gzip.compress(b"GT\n+r\n@+@+\n@\n\n+\n\n"),
    "padded.fastq.gz": make_gzipped_fastq("ACGT") + b"\0\0",
    "nothing.fastq.gz": b"",
    "blank_end.fastq.gz": gzip.compress(make_fastq_bytes("ACGT") + b"\n"),
    "latin.fastq.gz": gzip.compress(b"@\xe9\nAC\n+\nFF\n"),
    "wide.fastq.gz": gzip.compress("@é\nAéC\n+\nFFF\n".encode()),
    "uneven.fastq.gz": gzip.compress(b"@r\nACG\n+\nFF\n"),
    "notes.txt": make_gzipped_fastq("ACGT"),
}
_NOVEL_SEQUENCE = bases(400, "novel")
_FASTQ_READS = [
    (9101, 1, 1, "a/1 x", TARGET[:100], "F" * 100),
    (9101, 2, 1, "a/2", HOST[:100], None),
    (9101, 1, -4, "b/1/1", other_strand(TARGET[300:400]).lower(), "é" * 100),
    (9101, 2, -4, "b/2", "", ""),
    (9101, 2, 2**40, "c", TARGET[500:521] + "N" * 21, "F"),
    (9101, 1, 7, "d", TARGET[500:521] + "N" * 22, None),
    (
        9101,
        0,
        1,
        "e",
        "é" + TARGET[700:760] + "😀" + HOST[500:560] + "N" + HOST[600:640],
        None,
    ),
    (9101, 0, 7, "f", TARGET[-70:] + _NOVEL_SEQUENCE[:80], "#" * 150),
    *(
        (
            9101,
            0,
            10 + step,
            "g",
            _NOVEL_SEQUENCE[20 + 60 * step : 140 + 60 * step],
            None,
        )
        for step in range(5)
    ),
    (9101, 0, 20, "h", TARGET[:60] + "AC" * 40, None),
    (9101, 0, 21, "i", "AC" * 40, None),
    (9102, 0, 1, "j", _NOVEL_SEQUENCE[20:140], None),
    (9103, 1, 1, "k", "", None),
]
_BAM_RECORDS = [
    (9101, 1, "é", 65 + 16, other_strand(TARGET[:90]) + "RyN", "ab" + "F" * 91),
    (9101, 2, "Z", 129, TARGET[100:200], None),
    (9101, 3, "é", 129 + 1024, HOST[:90], None),
    (9101, 4, "é", 65, TARGET[900:990], None),
    (9101, 5, "a", 65 + 256, TARGET[:90], None),
    (9101, 6, "a", 65, None, None),
    (9101, 7, "z", 192, TARGET[1000:1100], None),
    (9101, 8, "é", 16, TARGET[1100:1200], None),
    (9101, 9, "z", 4, HOST[:70], None),
]


def _build_grant_body(batch_guid, *entries) -> str:
    samples = [
        {"hash": entry[0], "guid": entry[1]} if isinstance(entry, tuple) else entry
        for entry in entries
    ]
    return json.dumps({"batch": {"guid": batch_guid, "samples": samples}})


_GRANT_ENTRIES = [
    ("c1", "lost"),
    ("c1", "g1"),
    ("c1", 5),
    7,
    None,
    ("c3", "g2"),
    ("c4", "g3"),
]
_API_CALLS = [
    (9001, 0, "ids", None, None, None, 200, _build_grant_body("old", ("c1", "stale"))),
    (9001, 0, "ids", None, None, None, 399, _build_grant_body("G1", *_GRANT_ENTRIES)),
    (9001, 1, "ids", None, None, None, 200, _build_grant_body(17, ("c1", "numeric"))),
    (9001, 2, "ids", None, None, None, 200, _build_grant_body("trailing") + "]"),
    (9001, 3, "ids", None, None, None, 400, _build_grant_body("refused")),
    *(
        (9001, 0, "file", guid, mate, 2, 201, None)
        for guid in ("g1", "g2", "g3")
        for mate in (1, 2)
    ),
    (9001, 0, "metadata", None, None, None, 200, None),
    (9001, 0, "mark", None, None, None, 200, None),
    (9001, 5, "mark", None, None, None, 200, None),
    (9002, 0, "ids", None, None, None, 200, _build_grant_body('../G"2', ("c6", "g/4"))),
    (9002, 0, "file", "g/4", 1, 1, 200, None),
    (9002, 0, "file", "g/4", 2, 2, 200, None),
    (9002, 0, "file", "g/4", None, 2, 200, None),
    (9002, 0, "file", "g/4", 0, 4, 200, None),
    (9002, 0, "mark", None, None, None, 200, None),
    (
        9003,
        0,
        "ids",
        None,
        None,
        None,
        200,
        '{"batch": {"guid": "G3", "samples": {"hash": "c7", "guid": "g5"}}}',
    ),
    (
        9005,
        0,
        "ids",
        None,
        None,
        None,
        200,
        _build_grant_body("G5", ("c1", "g1"), ("zz", "g1")),
    ),
    (9005, 0, "file", "g1", 0, 3, None, None),
]
_STATUS_REPLIES = [
    ("g1", -1, 200, '[{"status": "Released"}]'),
    ("g1", 0, 200, '[{"status": "Uploaded"}]'),
    ("g1", 0, 200, ' [ {"status": "Unre\\u006ceased"} ]\n'),
    ("g2", 1, 200, '[{"status": "Error"}]'),
    ("g3", 1, 404, '{"message": "Released."}'),
    ("g3", 2, 200, '[{"status": "Released"}] and more'),
    ("G1", 1, 200, '[{"status": 3}]'),
    ("G1", 2, 200, '[["status"]]'),
    ("G1", 3, 200, '{"status": "Released"}'),
    ("G1", 4, 200, '[{"Status": "Released"}]'),
    ("G1", 5, 500, '[{"message": "In a list."}]'),
    ("G1", 6, 500, '{"message": {"text": "Nested."}}'),
    ("G1", 7, None, '{"message": "No answer."}'),
    ("G1", 8, 500, '{"message": "..."}'),
]


def _build_wide_mapping_csv(*name_pairs) -> bytes:
    common_fields = {
        "local_batch": " b,1 ",
        "local_run_number": "007",
        "assigned_batch": "G1",
        "assigned_run_number": "",
    }
    return make_csv_bytes(
        *(
            {
                "assigned_sample_name": guid,
                "local_sample_name": local_name,
                **common_fields,
            }
            for local_name, guid in name_pairs
        )
    )


_SAMPLE_NAME_PAIRS = [
    ("same", "g1"),
    ("same", "g2"),
    ("../é", "g1"),
    ("", "g2"),
    ("x", ""),
    ("y", "g3"),
]
_MAPPINGS = [
    (["vcf", "fasta", "vcf"], True, _build_wide_mapping_csv(*_SAMPLE_NAME_PAIRS)),
    (["fasta", None], False, _build_wide_mapping_csv(("a", "g1"))),
    (None, True, b"assigned_sample_name\ng1\n"),
    ([], False, b"\xef\xbb\xbfassigned_sample_name\r\ng1,surplus\r\nNA\r\n"),
    (None, False, b""),
    (None, False, b"assigned_sample_name," * 5 + b"assigned_sample_name\n"),
]
_OUTPUT_REPLIES = [
    ("g1", "fasta", 200, gzip.compress(b">old\nAAAA\n")),
    (
        "g1",
        "fasta",
        200,
        gzip.compress(b">\xc3\xa9 first\r\nACnn\r\nNNRN\r\n")
        + gzip.compress(b">second\nNN gt"),
    ),
    ("g1", "fasta", 500, None),
    ("g1", "vcf", 200, None),
    ("g2", "fasta", 200, gzip.compress(b">header alone")),
    ("g3", "fasta", 200, gzip.compress(b"\xff\xfe\n\xff")),
    ("G1", "fasta", 200, gzip.compress(b"no record at all")),
    ("g5", "fasta", 200, gzip.compress(b">cut\nACGT\n")[:-1]),
]
_PROGRESS_LINES = [
    '{"state": {"sample": "g1", "status": "Error", "file": "ignored", "cleaned": "kept"}}',
    '{"state": {"sample": "g1", "status": "Error"}, "second": null}',
    '{"state": {"sample": "g1", "status": "Error"}} {}',
    '{"State": {"sample": "g1", "status": "Error"}}',
    '{"state": {"sample": 1, "status": "Error"}}',
    '{"state": [{"sample": "g1", "status": "Error"}]}',
    '{"state": null}',
    '"state"',
    "{}",
    '{"decontamination": {"sample": "g1", "status": "completed", "file": 4, "cleaned": true}}',
    '{"downloading": {"sample": "g1", "status": "success", "file_type": "vcf"}}',
    '{"downloading": {"sample": "g1", "status": "failure", "file_type": "vcf"}}',
]
_FASTA = f"lead-in > ACGT\n>t1 \t two  words \r\n{TARGET[:1500].lower()}\r\n\n {TARGET[1500:]}\n>\n>t1\t"

_BAM_RECORD = make_bam_record("r", 65 + 16, other_strand(TARGET[:150]), "F" * 149 + "#")
_VALID_BAM = make_bam_file(
    _BAM_RECORD,
    make_bam_record("r", 129, HOST[:150]),
    make_bam_record("s", 0, TARGET[200:400]),
)
_BAM_FILES = {
    "sound.bam": _VALID_BAM,
    "a/sound.bam.old.bam": _VALID_BAM,
    "upper.BAM": _VALID_BAM,
    "absent.bam": None,
    "empty.bam": b"",
    "header_alone.bam": make_bam_file(),
    "no_mark.bam": _VALID_BAM[:-28],
    "cut.bam": _VALID_BAM[:-30],
    "cut_header.bam": gzip.compress(b"BAM\1\0\0\0\0\1\0\0\0"),
    "negative_text.bam": gzip.compress(b"BAM\1\xff\xff\xff\xff\0\0\0\0"),
    "zero_in_name.bam": make_bam_file(names=["a\0b"]),
    "cut_size.bam": make_bam_file(_BAM_RECORD, b"\1\0"),
    "negative_size.bam": make_bam_file(b"\xf0\xff\xff\xff"),
    "unlisted_reference.bam": make_bam_file(make_bam_record("r", 0, "A", ref_id=2)),
    "unsound_then_cut.bam": make_bam_file(
        make_bam_record("a\0b", 0, "A"), _BAM_RECORD[:-1]
    ),
    "unsound_and_cut_gzip.bam": make_bam_file(make_bam_record("r", 0, "A", ref_id=-2))[
        :-1
    ],
}

EDGE_CASE_ROWS = {
    "bam_files": 2
    * [
        *(
            (9001, path, "Illumina", DST_GAP_TIMESTAMP, content)
            for path, content in _BAM_FILES.items()
        ),
        (9800, "no_manifest.bam", "illumina", DST_GAP_TIMESTAMP, _VALID_BAM),
    ],
    "manifests": [
        *(
            (upload_id, 9900, "kim", "submit", RECEIVED_AT, -210, content)
            for upload_id, content in _MANIFESTS.items()
        ),
        (
            9020,
            9901,
            None,
            "validate",
            DST_GAP_TIMESTAMP,
            0,
            make_csv_bytes(sample("p1", collection_date="2022-03-13")),
        ),
        (
            9021,
            9999,
            None,
            "validate",
            DST_GAP_TIMESTAMP + HOUR / 2,
            -30,
            make_csv_bytes(sample("p1", tags="")),
        ),
    ],
    "folder_files": 2
    * [
        *(
            (
                upload_id,
                name if name.endswith(".bam") else f"{name}.fastq.gz",
                100,
                RECEIVED_AT,
                checksum,
                library_id,
                None,
            )
            for upload_id, files in _FILES.items()
            for name, (checksum, library_id) in files.items()
        ),
        *(
            (9030, path, len(content), RECEIVED_AT, "c1", None, content)
            for path, content in _FILE_CONTENTS.items()
        ),
        (9015, "same_1.fastq.gz", 99, RECEIVED_AT, "c1", None, None),
    ],
    "fastq_reads": 2 * _FASTQ_READS,
    "bam_records": 2
    * [(*record[:4], None, None, 0, *record[4:]) for record in _BAM_RECORDS],
    "submit_calls": 2
    * [
        (90_000 + i, upload_id, DST_GAP_TIMESTAMP + hours * HOUR, *rest)
        for i, (upload_id, hours, *rest) in enumerate(_API_CALLS)
    ],
    "status_replies": 2
    * [
        (
            -70 + 5 * i,
            guid,
            DST_GAP_TIMESTAMP + hours * HOUR,
            DST_GAP_TIMESTAMP + 2 * hours * HOUR,
            *rest,
        )
        for i, (guid, hours, *rest) in enumerate(_STATUS_REPLIES)
    ],
    "mapping_files": [
        (9000 + i, 9900, RECEIVED_AT, *request) for i, request in enumerate(_MAPPINGS)
    ],
    "output_replies": 2
    * [
        (90_000 + i, *reply[:2], DST_GAP_TIMESTAMP, *reply[2:])
        for i, reply in enumerate(_OUTPUT_REPLIES)
    ],
    "progress_lines": 2
    * [
        (9000, 60 + i, DST_GAP_TIMESTAMP, line)
        for i, line in enumerate(_PROGRESS_LINES)
    ],
    "genomes": [
        (91, "target", "t.fa", _FASTA),
        (92, "host", "h.fa", f">h1\n{HOST[:1000]}é{TARGET[:60]}"),
        (93, "adapter", "a.fa", ">a\nACGTNRY"),
        (94, "target", "empty.fa", ""),
    ],
    "countries": [
        *COUNTRIES,
        ("QCC", "QC", "Celand", None),
        (
            "QDD",
            "QD",
            "Deland",
            [
                {"code": code, "name": name}
                for code, name in [
                    (None, "Twice"),
                    ("QD-9", "Twice"),
                    ("QD-10", "Twice"),
                    ("QD-1", None),
                ]
            ],
        ),
    ],
    "organisations": [
        (9900, 'Lab "Q"', "ward\u00a0\rscreen\t\r\n lead\n\nward"),
        (9901, "Lab R", ""),
    ],
}
