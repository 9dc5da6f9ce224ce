"""Read and parse mapping files: CSV files that map a lab's local names to de-identified names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    convert_timezone,
    lit,
    localtimestamp,
    size,
    sort_array,
    when,
)

from seqferry.functions.identifiers import path_id
from seqferry.sources.csv_files import explode_csv_rows, parse_csv_files
from seqferry.sources.folders import file_content, find_files

WIDE_COLUMNS = (
    "local_batch",
    "local_run_number",
    "local_sample_name",
    "assigned_batch",
    "assigned_run_number",
    "assigned_sample_name",
)
NARROW_COLUMNS = ("assigned_sample_name",)
ACCEPTED_LAYOUTS = ("wide", "narrow")


def read_mapping_files(
    spark: SparkSession,
    location: str,
    file_types: Sequence[str] = ("fasta",),
    use_local_names: bool = False,
) -> DataFrame:
    """Read the CSV files at a location as ``mapping_files`` rows: download requests stamped with the current time."""
    return find_files(spark, location, ".csv").select(
        path_id("uri").alias("mapping_id"),
        "path",
        convert_timezone(None, lit("UTC"), localtimestamp()).alias("requested_at"),
        lit(list(file_types)).cast("array<string>").alias("file_types"),
        lit(use_local_names).alias("use_local_names"),
        file_content(col("uri")).alias("content"),
    )


def _parse(mapping_files: DataFrame) -> DataFrame:
    sorted_header = sort_array("header")
    layout = (
        when(sorted_header == lit(sorted(WIDE_COLUMNS)), "wide")
        .when(sorted_header == lit(sorted(NARROW_COLUMNS)), "narrow")
        .when(size("header").isin(len(WIDE_COLUMNS), len(NARROW_COLUMNS)), "bad_header")
        .otherwise("bad_column_count")
    )
    return parse_csv_files(mapping_files).withColumn(
        "shape", coalesce("unreadable", layout)
    )


def detect_mapping_layouts(mapping_files: DataFrame) -> DataFrame:
    """Return each request with its mapping's layout in ``shape``: ``wide``, ``narrow`` or a rejection reason."""
    counts = {
        "n_columns": array_size("header"),
        "n_rows": array_size("records").cast("bigint"),
    }
    return (
        _parse(mapping_files)
        .withColumns(counts)
        .drop("header", "records", "unreadable")
    )


def parse_mapping_rows(mapping_files: DataFrame) -> DataFrame:
    """Return one row per record in each accepted mapping, along with its request options."""
    accepted_records = when(col("shape").isin(*ACCEPTED_LAYOUTS), col("records"))
    rows = explode_csv_rows(
        _parse(mapping_files).withColumn("records", accepted_records),
        "mapping_id",
        WIDE_COLUMNS,
    )
    return rows.drop("header", "unreadable", "is_first", "is_long", "path")
