"""Validate gzipped FASTQ files and parse them into DataFrames of reads.

Gzip is not splittable, so each file is decompressed by a single task. That task only splits the text into
blocks of complete records; validating and parsing the blocks is left to Spark.
"""

import zlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    substr,
    when,
)

from seqferry.functions.gzip_bytes import decompress_chunks
from seqferry.sources.folders import FILE_ACCESS_ERRORS, split_files_into_blocks
from seqferry.storage import CHUNK_BYTES

FASTQ_SUFFIX = ".fastq.gz"
MATE_SUFFIX_PATTERN = r"_([12])\.fastq\.gz\z"


def _split_into_blocks(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Yield blocks of complete four-line records, then the remainder, or a ``problem`` row if reading fails."""
    buffer, record_offset = b"", 0
    try:
        for chunk in decompress_chunks(chunks):
            buffer += chunk
            if len(buffer) >= CHUNK_BYTES and (n_lines := buffer.count(b"\n")) >= 4:
                end = len(buffer.rsplit(b"\n", n_lines % 4 + 1)[0]) + 1
                yield {"before": record_offset, "text": buffer[:end]}
                buffer, record_offset = buffer[end:], record_offset + n_lines // 4
    except zlib.error:
        yield {"before": record_offset, "problem": "bad_gzip"}
    except FILE_ACCESS_ERRORS:
        yield {"before": record_offset, "problem": "no_access"}
    else:
        yield {"before": record_offset, "text": buffer}


def _read_blocks(files: DataFrame, key: Sequence[str]) -> DataFrame:
    return split_files_into_blocks(
        files, key, _split_into_blocks, "before bigint, text binary, problem string"
    )


def _parse_records(blocks: DataFrame, key: Sequence[str]) -> DataFrame:
    """Parse every four lines as a record, by position only. A block without records produces a row of nulls."""
    lines = blocks.withColumn("text", col("text").cast("string")).selectExpr(
        *key,
        "before",
        "problem",
        "is_valid_utf8(text) AS utf8",
        r"split(replace(text, '\r\n', '\n'), '\n') AS lines",
        r"text = '' OR endswith(text, '\n') AS closed",
    )
    record_sql = """struct(
        before + at DIV 4 + 1 AS read_no,
        lines[at] AS title, lines[at + 1] AS seq, lines[at + 2] AS divider, lines[at + 3] AS qual
    )"""
    records_sql = f"inline_outer(transform(if(n_lines >= 4, sequence(0, n_lines - 4, 4), NULL), at -> {record_sql}))"
    with_line_counts = lines.selectExpr(
        "*", "array_size(lines) - int(closed) AS n_lines"
    )
    return with_line_counts.selectExpr(*key, "problem", "utf8", "n_lines", records_sql)


def fastq_health(files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Validate each file and return its ``state``, plus read and base counts if it is valid.

    ``files`` has one row per ``key``, with the file's ``size_bytes`` and its ``content`` or ``uri``. The state is
    the first match among ``no_access``, ``bad_gzip``, ``cut_record``, ``bad_record`` and ``ok``.
    """
    is_malformed = expr(
        "NOT (utf8 AND startswith(title, '@') AND startswith(divider, '+') AND length(seq) = length(qual))"
    )
    state = (
        when(count("problem") > 0, F.max("problem"))
        .when(bool_or(col("n_lines") % 4 != 0), "cut_record")
        .when(bool_or(is_malformed), "bad_record")
        .otherwise("ok")
    )
    return (
        _parse_records(_read_blocks(files, key), key)
        .groupBy(*key)
        .agg(
            state.alias("state"),
            when(state == "ok", count("read_no")).alias("n_reads"),
            when(state == "ok", coalesce(F.sum(length("seq")), lit(0))).alias(
                "n_bases"
            ),
        )
    )


def fastq_reads(files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each file's reads, numbered in file order. The files must have passed ``fastq_health``."""
    records = _parse_records(_read_blocks(files, key), key).dropna(subset="read_no")
    return records.select(
        *key, "read_no", substr("title", lit(2)).alias("read_name"), "seq", "qual"
    )
