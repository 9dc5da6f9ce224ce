"""Simple, unoptimised reference implementations and helpers for comparing results."""

import gzip
import re
import zlib
from collections import Counter
from itertools import batched
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from seqferry.plans.definitions import build_sql_definition
from seqferry.sources.tables import SCHEMAS
from tests.builders import other_strand


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def read_parquet_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, statement: str):
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(statement)


def run_reference_query(data_dir, query_name: str) -> list[dict]:
    result = run_sql(data_dir, build_sql_definition(query_name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_reference(df, data_dir, query_name: str) -> None:
    expected = run_sql(data_dir, build_sql_definition(query_name))
    assert df.columns == expected.columns
    actual_rows = to_multiset(df)
    expected_rows = to_multiset(expected.fetchall())
    assert expected_rows, "the tables give this query nothing to do"
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def canonical_kmers(seq: str, k: int) -> dict[int, str]:
    """Map each start position to its canonical k-mer, skipping k-mers that contain non-ACGT characters."""
    kmers = {pos: seq[pos : pos + k] for pos in range(len(seq) - k + 1)}
    valid_kmers = {
        pos: kmer.upper()
        for pos, kmer in kmers.items()
        if re.fullmatch("[ACGTacgt]+", kmer)
    }
    return {pos: min(kmer, other_strand(kmer)) for pos, kmer in valid_kmers.items()}


def coverage(seq: str, reference_kmers: set[str], k: int) -> tuple[int, int]:
    """Return the number of positions covered by reference k-mers and the length of the longest covered run."""
    covered = {
        pos + offset
        for pos, kmer in canonical_kmers(seq, k).items()
        if kmer in reference_kmers
        for offset in range(k)
    }
    runs = "".join("x" if pos in covered else " " for pos in range(len(seq))).split()
    return len(covered), max(map(len, runs), default=0)


def try_gunzip(content: bytes | None) -> bytes | None:
    """Decompress one or more complete gzip members. Return None for empty, corrupt, truncated or trailing data."""
    decompressed = None
    while content:
        decompressor = zlib.decompressobj(31)
        try:
            decompressed = (decompressed or b"") + decompressor.decompress(content)
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
        content = decompressor.unused_data
    return decompressed


def parse_fastq(content: bytes) -> tuple[str, list]:
    decompressed = try_gunzip(content)
    if decompressed is None:
        return "bad_gzip", []
    lines = re.split(rb"\r?\n", decompressed)
    lines = lines[:-1] if lines[-1] == b"" else lines
    if len(lines) % 4:
        return "cut_record", []
    try:
        records = list(batched((line.decode() for line in lines), 4))
    except UnicodeDecodeError:
        return "bad_record", []
    is_valid = all(
        name[:1] == "@" and plus[:1] == "+" and len(seq) == len(qual)
        for name, seq, plus, qual in records
    )
    return ("ok", records) if is_valid else ("bad_record", [])


def read_lines(path: Path) -> list[str]:
    content = path.read_bytes()
    return (
        (gzip.decompress(content) if path.suffix == ".gz" else content)
        .decode()
        .splitlines()
    )


def get_file_mtimes(root: Path, pattern: str = "*") -> dict[str, int]:
    """Map each file's relative path to its modification time, so tests can detect rewrites."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob(pattern)
        if path.is_file()
    }


def get_executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
