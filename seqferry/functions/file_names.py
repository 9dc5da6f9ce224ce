"""Column expressions for output file names and paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    right,
    sha2,
    split,
    substring,
    substring_index,
    when,
)

MAX_NAME_BYTES = 255


def _fastq_suffix(mate: Column) -> Column:
    return when(mate == 0, ".fastq.gz").otherwise(format_string("_%d.fastq.gz", mate))


def cleaned_fastq_name(name: Column, mate: Column) -> Column:
    """``<name>.reads.fastq.gz``, or ``<name>.reads_1.fastq.gz`` and ``<name>.reads_2.fastq.gz`` for mates."""
    return concat(name.cast("string"), lit(".reads"), _fastq_suffix(mate))


def converted_fastq_name(bam_name: Column, mate: Column) -> Column:
    """Return the name of the FASTQ file converted from a BAM file."""
    return concat(substring_index(bam_name, ".bam", 1), _fastq_suffix(mate))


def output_file_name(name: Column, file_type: Column) -> Column:
    """Return the file name of a downloaded output. Consensus files are gzipped."""
    return concat(
        name, lit("."), file_type, when(file_type == "fasta", ".gz").otherwise("")
    )


def sanitize_file_name(name: Column, nested: bool = False) -> Column:
    """Sanitize an untrusted file name for use under an output folder.

    Safe names are unchanged; with ``nested`` they may include subfolders. A name that allows path traversal or
    is invalid on the file system is flattened and prefixed with its hash to avoid collisions.
    """
    unsafe_pattern = r"[\\\p{Cntrl}]|(?:\A|/)\.{0,2}(?:/|\z)" + ("" if nested else "|/")
    safe_suffix = right(regexp_replace(name, "[^A-Za-z0-9._-]", "_"), lit(100))
    flattened = concat(substring(sha2(name, 256), 1, 16), lit("-"), safe_suffix)
    has_long_part = exists(
        split(name, "/"), lambda part: octet_length(part) > MAX_NAME_BYTES
    )
    return when(name.rlike(unsafe_pattern) | has_long_part, flattened).otherwise(name)


def build_relative_path(
    folder_col: str, name: Column | str, nested: bool = False
) -> Column:
    """Build the path ``<folder>/<name>`` from a folder column and a file name given as a column or a literal."""
    name = lit(name) if isinstance(name, str) else sanitize_file_name(name, nested)
    return concat(sanitize_file_name(col(folder_col).cast("string")), lit("/"), name)
