"""Queries over submitted samples: processing status, output files and client progress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seqferry.jobs import download
from seqferry.jobs.ingest import ingest_mappings, ingest_progress
from seqferry.jobs.registries import upsert_status_replies
from seqferry.operators.deliveries import (
    consensus,
    downloads,
    progress,
    status,
    tracking,
)
from seqferry.session import new_scratch_dir
from seqferry.sources import mappings
from seqferry.sources.tables import split_by_arrival_time, read_table


def _read_delivery_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("mapping_files", "status_replies", "output_replies")
    ]


def mapping_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapping's layout (wide or narrow), or the reason it was rejected."""
    layouts = mappings.detect_mapping_layouts(
        read_table(spark, data_dir, "mapping_files")
    )
    return layouts.select("mapping_id", "shape", "n_columns", "n_rows")


def mapping_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all accepted mappings into one lookup table from local to assigned names."""
    return ingest_mappings(
        read_table(spark, data_dir, "mapping_files"),
        output or new_scratch_dir(spark, "mappings"),
    )


def mapping_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the labs' mappings with the IDs the service granted and the files it received."""
    mapping_rows = mappings.parse_mapping_rows(
        read_table(spark, data_dir, "mapping_files")
    )
    return tracking.reconcile_mappings(
        mapping_rows, read_table(spark, data_dir, "submit_calls")
    )


def decode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the status reported by each poll reply."""
    return status.decode_replies(
        read_table(spark, data_dir, "status_replies")
    ).distinct()


def latest_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the replies in two chronological batches and return the status table of all polled samples."""
    output_dir = output or new_scratch_dir(spark, "statuses")
    earlier, later = split_by_arrival_time(
        read_table(spark, data_dir, "status_replies"), "logged_at"
    )
    upsert_status_replies(earlier, output_dir)
    return upsert_status_replies(later, output_dir)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each sample's consecutive polls with the same processing state into periods."""
    return status.compute_status_periods(
        status.decode_replies(read_table(spark, data_dir, "status_replies"))
    )


def processing_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time until sample outputs are ready to download, grouped by submission date."""
    statuses = status.decode_replies(read_table(spark, data_dir, "status_replies"))
    return tracking.compute_turnaround(
        read_table(spark, data_dir, "submit_calls"), statuses
    )


def stalled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples uploaded more than two days ago that have not been reported as finished."""
    statuses = status.decode_replies(read_table(spark, data_dir, "status_replies"))
    return tracking.find_stalled_samples(
        read_table(spark, data_dir, "submit_calls"), statuses
    )


def check_sample_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dry-run the download command and return the current status of every mapped sample."""
    mapping_files, status_replies, _ = _read_delivery_tables(spark, data_dir)
    samples = download.check_status(
        mapping_files, status_replies, output or new_scratch_dir(spark, "status")
    )
    return samples.select(
        "mapping_id",
        "row_no",
        "local_sample_name",
        "sample_guid",
        "status",
        "polled_at",
        "ready",
    )


def delivery_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file name and action (fetch, wait or skip) for each mapped sample and requested file type."""
    plan = downloads.flag_name_collisions(
        download.plan_downloads(*_read_delivery_tables(spark, data_dir)).dropna(
            subset="file_type"
        )
    )
    return plan.select(
        "mapping_id",
        "row_no",
        "file_type",
        "sample_guid",
        "file_name",
        "action",
        "name_clash",
    )


def download_outputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_types: Sequence[str] | None = None,
    use_local_names: bool | None = None,
) -> DataFrame:
    """Run the download command: write the output files and report the file types delivered for each sample."""
    output_dir = output or new_scratch_dir(spark, "download")
    return download.download(
        *_read_delivery_tables(spark, data_dir), output_dir, file_types, use_local_names
    )


def rewrite_consensus_headers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write consensus files under local names, with both the local and the assigned name in their header."""
    mapping_files, status_replies, output_replies = _read_delivery_tables(
        spark, data_dir
    )
    plan = download.plan_downloads(mapping_files, status_replies, output_replies)
    return download.rewrite_consensus_files(
        plan, output_replies, output or new_scratch_dir(spark, "consensus")
    )


def consensus_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded consensus is complete and how much of the genome was called."""
    return consensus.compute_completeness(read_table(spark, data_dir, "output_replies"))


def progress_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the clients' mixed console output into a table of typed progress events."""
    return ingest_progress(
        read_table(spark, data_dir, "progress_lines"),
        output or new_scratch_dir(spark, "progress"),
    )


def progress_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest progress of each sample and file across all client runs."""
    return progress.get_latest_progress(
        progress.parse_progress(
            read_table(spark, data_dir, "progress_lines").distinct()
        )
    )
