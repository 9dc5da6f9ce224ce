"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

SCHEMAS = {
    "manifests": """upload_id bigint, org_id bigint, uploaded_by string, command string,
        received_at timestamp_ntz, utc_offset_min int, content binary""",
    "folder_files": """upload_id bigint, path string, size_bytes bigint, modified_at timestamp_ntz,
        checksum string, library_id bigint, content binary""",
    "fastq_reads": "library_id bigint, mate int, read_no bigint, read_name string, seq string, qual string",
    "bam_records": """library_id bigint, record_no bigint, qname string, flag int, ref_name string,
        ref_pos int, mapq int, seq string, qual string""",
    "bam_files": "upload_id bigint, path string, instrument_platform string, modified_at timestamp_ntz, content binary",
    "submit_calls": """call_id bigint, upload_id bigint, called_at timestamp_ntz, kind string,
        sample_guid string, mate int, round_no int, http_status int, body string""",
    "status_replies": """reply_id bigint, sample_guid string, polled_at timestamp_ntz,
        logged_at timestamp_ntz, http_status int, body string""",
    "mapping_files": """mapping_id bigint, org_id bigint, requested_at timestamp_ntz,
        file_types array<string>, use_local_names boolean, content binary""",
    "output_replies": """fetch_id bigint, sample_guid string, file_type string, fetched_at timestamp_ntz,
        http_status int, content binary""",
    "progress_lines": "run_id bigint, line_no int, written_at timestamp_ntz, line string",
    "genomes": "genome_id bigint, kind string, file_name string, fasta string",
    "countries": """alpha_3 string, alpha_2 string, country_name string,
        subdivisions array<struct<code: string, name: string>>""",
    "organisations": "org_id bigint, org_name string, tags_file string",
}
# By default, a file stream ignores files over a week older than the newest one seen, which would skip backfills.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and new Parquet files, regardless of file age."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    # Use a glob so the path can be either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def split_by_arrival_time(
    df: DataFrame, arrival_column: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into two consecutive loads at the midpoint of their arrival time range."""
    earliest = F.min(arrival_column)
    latest = F.max(arrival_column)
    midpoint = df.agg((earliest + (latest - earliest) / 2).cast("string")).first()[0]
    is_early = col(arrival_column) <= lit(midpoint).cast("timestamp_ntz")
    return df.filter(is_early), df.filter(~is_early)
