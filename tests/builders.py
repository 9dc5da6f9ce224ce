"""Builders for small test inputs: sequences, manifests, read files and tables."""

import csv
import gzip
import io
import random
import struct
from datetime import datetime
from pathlib import Path

from seqferry.operators.reads.genome import Genome
from seqferry.sources.bam import BGZF_EOF_MARKER
from seqferry.sources.tables import SCHEMAS

RECEIVED_AT = datetime(2022, 5, 10, 9, 30)


def bases(length: int, seed: object) -> str:
    return "".join(random.Random(str(seed)).choices("ACGT", k=length))


def other_strand(seq: str) -> str:
    return seq[::-1].translate(str.maketrans("ACGTacgt", "TGCAtgca"))


def add_sequencing_errors(seq: str, error_rate: float, seed: object) -> str:
    """Add random substitutions, insertions and deletions at a combined rate of about ``error_rate``."""
    rng = random.Random(str(seed))

    def mutate_base(base: str) -> str:
        alt_base = rng.choice("ACGT".replace(base, ""))
        return (
            rng.choice([alt_base, base + alt_base, ""])
            if rng.random() < error_rate
            else base
        )

    return "".join(map(mutate_base, seq))


TARGET = bases(3000, "target")
HOST = bases(40_000, "host")
COUNTRIES = [
    (
        "QAA",
        "QA",
        "Aland",
        [{"code": "QA-1", "name": "Vallée"}, {"code": "QA-2", "name": "Moor, Upper"}],
    ),
    ("QBB", "QB", "Beland", [{"code": "QB-1", "name": "Fenn"}]),
]


def table(spark, name: str, rows):
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def make_genome(spark, *records: str, **options) -> Genome:
    fasta = "".join(f">record_{i}\n{record}\n" for i, record in enumerate(records))
    return Genome.of_kind(
        table(spark, "genomes", [(1, "any", "any.fa", fasta)]), "any", **options
    )


def make_unpaired_reads(spark, seqs, library_id: int = 1):
    return table(
        spark,
        "fastq_reads",
        [
            (library_id, 0, read_no, f"r{read_no}", seq, None)
            for read_no, seq in enumerate(seqs)
        ],
    )


def sample(name: str, layout: str = "paired", **overrides) -> dict:
    """Build a valid manifest row and apply any overrides. Set a column to ``...`` to drop it."""
    files_by_layout = {
        "paired": {"fastq1": f"{name}_1.fastq.gz", "fastq2": f"{name}_2.fastq.gz"},
        "single": {"fastq": f"{name}.fastq.gz"},
        "bam": {"bam": f"{name}.bam"},
    }
    row = {
        "batch": "b1",
        "run_number": "flow-a",
        "sample_name": name,
        **files_by_layout[layout],
        "control": "",
        "collection_date": "2022-04-01",
        "tags": "ward:screen",
        "country": "QAA",
        "region": "Vallée",
        "district": "North 4",
        "specimen_organism": "SARS-CoV-2",
        "host": "human",
        "instrument_platform": "Nanopore" if layout == "single" else "Illumina",
        "primer_scheme": "auto",
    }
    return {
        column: value for column, value in (row | overrides).items() if value is not ...
    }


def make_csv_bytes(*rows: dict, **dialect) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(rows[0]), **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def make_fastq_bytes(*seqs: str, name: str = "machine7") -> bytes:
    return "".join(
        f"@{name}:{i}\n{seq}\n+\n{'F' * len(seq)}\n" for i, seq in enumerate(seqs)
    ).encode()


def make_gzipped_fastq(*seqs: str) -> bytes:
    return gzip.compress(make_fastq_bytes(*seqs), mtime=0)


def make_bam_record(
    qname: str,
    flag: int,
    seq: str,
    qual: str | None = None,
    ref_id: int = -1,
    pos: int = -1,
) -> bytes:
    """Build an uncompressed BAM record with one CIGAR operation and one tag."""
    base_codes = ["=ACMGRSVTWYHKDBN".index(base) for base in seq] + [0]
    body = b"".join(
        [
            struct.pack(
                "<iiBBHHHIiii",
                ref_id,
                pos,
                len(qname) + 1,
                37,
                0,
                1,
                flag,
                len(seq),
                -1,
                -1,
                0,
            ),
            qname.encode() + b"\0",
            struct.pack("<I", len(seq) << 4),
            bytes(
                base_codes[i] << 4 | base_codes[i + 1] for i in range(0, len(seq), 2)
            ),
            bytes(ord(char) - 33 for char in qual) if qual else b"\xff" * len(seq),
            b"NMC\x00",
        ]
    )
    return struct.pack("<I", len(body)) + body


def make_bam_file(*records: bytes, names=("chr_a", "chr_b")) -> bytes:
    """Build a BAM file from 64 kB gzip members. As with BGZF blocks, records can span member boundaries."""
    header_text = b"@HD\tVN:1.6\n"
    references = b"".join(
        struct.pack(f"<I{len(name) + 1}sI", len(name) + 1, name.encode(), 5000)
        for name in names
    )
    data = b"".join(
        [
            b"BAM\1",
            struct.pack("<I", len(header_text)),
            header_text,
            struct.pack("<I", len(names)),
            references,
            *records,
        ]
    )
    return (
        b"".join(
            gzip.compress(data[offset : offset + 65_280], 1, mtime=0)
            for offset in range(0, len(data), 65_280)
        )
        + BGZF_EOF_MARKER
    )


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)
