"""Parse FASTA strings and files into one row per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    when,
)

from seqferry.functions.identifiers import path_id
from seqferry.functions.sequences import ascii_upper
from seqferry.operators.ordering import with_row_numbers
from seqferry.session import materialize


def _parse_record_fields(records: DataFrame) -> DataFrame:
    """Parse ``record``, the text after a ``>``, into a name, a description and ``bases``, preserving case."""
    parts = records.withColumn("parts", split("record", r"\r?\n|\r\z", 2))
    header = get("parts", 0)
    body = coalesce(get("parts", 1), lit(""))
    description = btrim(regexp_replace(header, r"\A[^ \t]*", ""), lit(" \t"))
    return parts.withColumns(
        {
            "record_name": regexp_extract(header, r"\A[^ \t]*", 0),
            "description": nullif(description, lit("")),
            "bases": regexp_replace(body, r"\s+", ""),
        }
    ).drop("record", "parts")


def fasta_records(fasta_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parse the ``fasta`` column into records numbered from 1, ignoring any text before the first header.

    With ``keep_empty``, a value without records produces one row with a null ``record_no``.
    """
    raw_records = F.filter(
        split(concat(lit("\n"), "fasta"), "\n>"), lambda _, index: index > 0
    )
    explode = posexplode_outer if keep_empty else posexplode
    records = fasta_df.select(
        "*", explode(raw_records).alias("record_no", "record")
    ).drop("fasta")
    return _parse_record_fields(records.withColumn("record_no", col("record_no") + 1))


def with_base_counts(records: DataFrame) -> DataFrame:
    """Uppercase ``bases`` and add the counts of total and ambiguous (non-ACGT) bases."""
    return records.withColumns(
        {
            "bases": ascii_upper(col("bases")),
            "n_bases": length("bases").cast("bigint"),
            "n_ambiguous": length(regexp_replace("bases", "[ACGTacgt]+", "")).cast(
                "bigint"
            ),
        }
    )


def read_fasta(spark: SparkSession, location: str) -> DataFrame:
    """Read records from the plain or gzipped FASTA files at a location, treating each file as one genome.

    Files are split on record headers, so a genome can be any size as long as each record fits in a column value.
    """
    segments = spark.read.text(
        str(location), lineSep="\n>", recursiveFileLookup=True
    ).select(
        path_id("_metadata.file_path").alias("genome_id"),
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("scan_order"),
        "value",
    )
    segments = with_row_numbers(
        materialize(segments), ["genome_id"], ["scan_order"], "piece_no"
    )
    # The line separator consumes the leading ">" of every record except one at the very start of a file.
    is_first = col("piece_no") == 1
    starts_with_header = col("value").startswith(">")
    record = when(is_first, substr("value", lit(2))).otherwise(col("value"))
    records = segments.filter(~is_first | starts_with_header).withColumn(
        "record", record
    )
    records = with_row_numbers(records, ["genome_id"], ["piece_no"], "record_no")
    return _parse_record_fields(
        records.select("genome_id", "file_name", col("record_no").cast("int"), "record")
    )
