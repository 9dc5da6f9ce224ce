"""Read and parse upload manifests: CSV files that describe one sequenced sample per row."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, size, split, transform, when

from seqferry.functions.csv_text import split_cells
from seqferry.functions.identifiers import path_id
from seqferry.functions.sql_text import to_sql_literals
from seqferry.session import materialize
from seqferry.sources.csv_files import explode_csv_rows, parse_csv_files
from seqferry.sources.folders import file_content, find_files

# The columns of the service's manifest format.
CELL_COLUMNS = (
    "batch",
    "run_number",
    "sample_name",
    "fastq",
    "fastq1",
    "fastq2",
    "bam",
    "control",
    "collection_date",
    "tags",
    "country",
    "region",
    "district",
    "specimen_organism",
    "host",
    "instrument_platform",
    "primer_scheme",
)
# Read file path columns by layout. A manifest uses the first layout whose columns are all in its header.
FILE_COLUMNS = {"bam": ("bam",), "single": ("fastq",), "paired": ("fastq1", "fastq2")}
ALL_FILE_COLUMNS = tuple(name for names in FILE_COLUMNS.values() for name in names)
BASE_COLUMNS = tuple(name for name in CELL_COLUMNS if name not in ALL_FILE_COLUMNS)

UNREADABLE_MESSAGES = {
    "missing": "upload CSV does not exist",
    "not_utf8": "upload CSV is not UTF-8",
}

PAIRED_PLATFORM = "Illumina"
SINGLE_PLATFORM = "Nanopore"
# Organisation ID assigned to all manifests read from a folder.
LOCAL_ORG_ID = 0

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def files_to_manifests(
    files: DataFrame,
    received_at: Column,
    utc_offset_min: int = 0,
    uploaded_by: str | None = None,
) -> DataFrame:
    """Convert files to rows of the manifests table, keeping their ``uri``, ``path`` and ``content`` columns."""
    return files.select(
        path_id("uri").alias("upload_id"),
        lit(LOCAL_ORG_ID).cast("bigint").alias("org_id"),
        lit(uploaded_by).cast("string").alias("uploaded_by"),
        received_at.alias("received_at"),
        lit(utc_offset_min).alias("utc_offset_min"),
        "content",
        "uri",
        "path",
    )


def read_manifest_files(
    spark: SparkSession,
    location: str,
    received_at: datetime | None = None,
    uploaded_by: str | None = None,
) -> DataFrame:
    """Read CSV files at or under a location as manifests. ``received_at`` must be timezone-aware; it defaults to now."""
    timestamp = received_at or datetime.now().astimezone()
    timestamp_utc = lit(
        timestamp.astimezone(UTC).replace(tzinfo=None).isoformat()
    ).cast("timestamp_ntz")
    files = find_files(spark, location, ".csv").withColumn(
        "content", file_content(col("uri"))
    )
    return materialize(
        files_to_manifests(
            files,
            timestamp_utc,
            timestamp.utcoffset() // timedelta(minutes=1),
            uploaded_by,
        )
    )


def _parse_collected_at() -> Column:
    """Parse ``collection_date`` as a timestamp; null unless it is a valid ISO date with an optional valid time."""
    raw_date = col("collection_date")
    return when(raw_date.rlike(_DATE_PATTERN), raw_date.try_cast("timestamp_ntz"))


def _parse(manifests: DataFrame) -> DataFrame:
    layout_cases = " ".join(
        f"WHEN size(array_intersect(header, array({to_sql_literals(names)}))) = {len(names)} THEN '{layout}'"
        for layout, names in FILE_COLUMNS.items()
    )
    error_cases = " ".join(
        f"WHEN '{reason}' THEN '{message}'"
        for reason, message in UNREADABLE_MESSAGES.items()
    )
    parsed = parse_csv_files(
        manifests.select("upload_id", "org_id", "received_at", "content")
    )
    return parsed.selectExpr(
        "*",
        f"CASE {layout_cases} WHEN header IS NOT NULL THEN 'none' END AS layout",
        f"CASE unreadable {error_cases} END AS problem",
    )


def get_manifest_summaries(manifests: DataFrame) -> DataFrame:
    """Return each manifest's read error, or its header, layout and counts of total, short and long rows."""
    cell_count_diffs = transform(
        "records", lambda record: size(split_cells(record)) - size("header")
    )
    return (
        _parse(manifests)
        .withColumn("surplus", cell_count_diffs)
        .selectExpr(
            "upload_id",
            "problem",
            "header",
            "layout",
            "bigint(array_size(surplus)) AS n_rows",
            "bigint(array_size(filter(surplus, n -> n < 0))) AS n_short",
            "bigint(array_size(filter(surplus, n -> n > 0))) AS n_long",
        )
    )


def parse_manifest_records(manifests: DataFrame) -> DataFrame:
    """Parse each manifest, in a single pass, into the records needed for validation.

    Returns one row per sample, or one row with a null ``row_no`` for a manifest without samples. Every row
    carries the column bitmask used by ``has_column``; only the first row carries the full ``header``.
    """
    bitmask_sql = " + ".join(
        f"if(array_contains(header, '{name}'), {1 << bit}, 0)"
        for bit, name in enumerate(CELL_COLUMNS)
    )
    parsed = _parse(manifests).selectExpr("*", f"{bitmask_sql} AS column_bits")
    return explode_csv_rows(
        parsed, "upload_id", CELL_COLUMNS, keep_empty=True
    ).withColumn("collected_at", _parse_collected_at())


def has_column(name: str) -> str:
    """Return a SQL predicate testing whether a record's manifest header has ``name``, one of ``CELL_COLUMNS``."""
    return f"getbit(column_bits, {CELL_COLUMNS.index(name)}) = 1"


def filter_sample_records(records: DataFrame) -> DataFrame:
    """Filter the output of ``parse_manifest_records`` to sample rows."""
    return records.filter(col("row_no").isNotNull()).drop(
        "header", "is_first", "unreadable", "problem"
    )


def parse_manifest_rows(manifests: DataFrame) -> DataFrame:
    """Return one row per sample in each readable manifest, with all cells as strings."""
    return filter_sample_records(parse_manifest_records(manifests))


def explode_file_paths(rows: DataFrame) -> DataFrame:
    """Return one row per sample and file column in its layout, with the ``column`` name and its ``path`` value."""

    def build_structs_sql(names: tuple[str, ...]) -> str:
        return ", ".join(
            f"struct('{name}' AS column, {name} AS path)" for name in names
        )

    cases = " ".join(
        f"WHEN '{layout}' THEN array({build_structs_sql(names)})"
        for layout, names in FILE_COLUMNS.items()
    )
    return rows.selectExpr("*", f"inline(CASE layout {cases} END)")


def primary_file_path() -> Column:
    """Return the path of a sample's primary read file: its BAM file, or its first or only FASTQ file."""
    cases = " ".join(
        f"WHEN '{layout}' THEN {names[0]}" for layout, names in FILE_COLUMNS.items()
    )
    return expr(f"CASE layout {cases} END")


def is_paired() -> Column:
    """Return whether a valid sample has paired-end reads."""
    return col("instrument_platform") == PAIRED_PLATFORM


def fastq_mate_numbers() -> Column:
    """Return the mate numbers of a valid sample's FASTQ files: ``[1, 2]`` if paired-end, else ``[0]``."""
    return when(is_paired(), array(lit(1), lit(2))).otherwise(array(lit(0)))


def split_tags() -> Column:
    """Split a sample's colon-separated ``tags`` into an array, keeping empty items."""
    return split("tags", ":")
