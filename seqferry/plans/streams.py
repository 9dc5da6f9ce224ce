"""Run the streaming jobs over all data currently available in the input tables.

When rerun with the same ``output``, each job resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from seqferry.plans.genomes import load_target_genome
from seqferry.session import new_scratch_dir
from seqferry.sources.tables import stream_table
from seqferry.sources.uploads import Uploads
from seqferry.streaming.calls import stream_batch_states, stream_retry_states
from seqferry.streaming.manifests import stream_validation_results
from seqferry.streaming.progress import live_run_progress
from seqferry.streaming.reads import stream_target_reads
from seqferry.streaming.statuses import (
    stream_download_queue,
    live_service_health,
    live_statuses,
)


def stream_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate manifests as they arrive and return the results."""
    manifests = stream_table(spark, data_dir, "manifests")
    uploads = Uploads.from_tables(spark, data_dir)
    return stream_validation_results(
        manifests,
        uploads.with_manifests,
        output or new_scratch_dir(spark, "live-verdicts"),
    ).catch_up()


def stream_decontaminate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the target filter to a stream of reads, regardless of the delay between mates."""
    reads = stream_table(spark, data_dir, "fastq_reads")
    target = load_target_genome(spark, data_dir)
    return (
        stream_target_reads(
            reads, target, output or new_scratch_dir(spark, "live-reads")
        )
        .catch_up()
        .drop("seq", "qual")
    )


def stream_latest_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each sample's latest status from the stream of poll replies."""
    replies = stream_table(spark, data_dir, "status_replies")
    return live_statuses(
        replies, output or new_scratch_dir(spark, "live-statuses")
    ).catch_up()


def stream_service_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate status polls by hour to distinguish service outages from expired tokens."""
    replies = stream_table(spark, data_dir, "status_replies")
    return live_service_health(
        replies, output or new_scratch_dir(spark, "live-health")
    ).catch_up()


def stream_pending_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the queue of finished samples whose consensus has not yet been downloaded."""
    status_replies = stream_table(spark, data_dir, "status_replies")
    output_replies = stream_table(spark, data_dir, "output_replies")
    return stream_download_queue(
        status_replies, output_replies, output or new_scratch_dir(spark, "live-queue")
    ).catch_up()


def stream_upload_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each sample's upload retry state from the stream of submit calls."""
    calls = stream_table(spark, data_dir, "submit_calls")
    return stream_retry_states(
        calls, output or new_scratch_dir(spark, "live-uploads")
    ).catch_up()


def stream_batch_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track batch completion from ID grant, file, metadata and completion marker calls arriving in any order."""
    calls = stream_table(spark, data_dir, "submit_calls")
    return (
        stream_batch_states(calls, output or new_scratch_dir(spark, "live-batches"))
        .catch_up()
        .drop("n_exhausted")
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the progress of each client run from its stream of console lines."""
    lines = stream_table(spark, data_dir, "progress_lines")
    return live_run_progress(
        lines, output or new_scratch_dir(spark, "live-progress")
    ).catch_up()
