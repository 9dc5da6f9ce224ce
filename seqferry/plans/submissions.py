"""Queries for the submission pipeline, from validated manifests to upload to the service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqferry.jobs.convert import convert_bams
from seqferry.jobs.decontaminate import decontaminate, write_sample_sheets
from seqferry.jobs.incoming import clean_incoming
from seqferry.jobs.submit import submit, write_submission_documents
from seqferry.operators import models
from seqferry.operators.deliveries.status import decode_replies
from seqferry.operators.manifests.lookups import with_first_file
from seqferry.operators.manifests.validation import ManifestValidation
from seqferry.operators.reads.reports import filter_yield
from seqferry.operators.reads.target_filter import classify_reads
from seqferry.operators.submissions import calls, documents, identity, outcomes
from seqferry.operators.submissions.decontamination import (
    DECONTAMINATION_COMMANDS,
    compare_negative_controls,
    dry_run_decontamination,
)
from seqferry.plans.genomes import load_target_genome
from seqferry.session import new_scratch_dir, materialize
from seqferry.sources.manifests import parse_manifest_rows
from seqferry.sources.tables import read_table
from seqferry.sources.uploads import Uploads

# One in every N libraries is held out of training to evaluate the failure model.
FAILURE_HOLDOUT_MODULUS = 4


def _load_uploads_to_decontaminate(spark: SparkSession, data_dir: str) -> Uploads:
    return Uploads.from_tables(spark, data_dir).for_commands(*DECONTAMINATION_COMMANDS)


def _load_uploads_to_submit(spark: SparkSession, data_dir: str) -> Uploads:
    return Uploads.from_tables(spark, data_dir).for_commands("submit")


def _load_submit_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submit_calls")


def _valid_samples_with_library(validation: ManifestValidation) -> DataFrame:
    return with_first_file(
        validation.valid_samples(), validation.uploads.files, "checksum", "library_id"
    )


def _run_dry_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    uploads = _load_uploads_to_decontaminate(spark, data_dir)
    return dry_run_decontamination(
        uploads,
        materialize(_valid_samples_with_library(ManifestValidation(uploads))),
        load_target_genome(spark, data_dir),
    )


def convert_bam_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the BAM files of valid uploads to gzip FASTQ files and return the output file metadata."""
    files = convert_bams(
        Uploads.from_tables(spark, data_dir),
        output or new_scratch_dir(spark, "convert"),
    )
    return files.select(
        "upload_id", "row_no", "mate", "file_name", "n_reads", "text_md5"
    )


def decontaminate_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_fasta: str | None = None,
) -> DataFrame:
    """Run the decontaminate command on all uploads that request decontamination or submission."""
    target = load_target_genome(spark, data_dir, target_fasta)
    samples = decontaminate(
        _load_uploads_to_decontaminate(spark, data_dir),
        target,
        output or new_scratch_dir(spark, "decontaminate"),
    )
    return samples.select(
        "upload_id",
        "row_no",
        "sample_name",
        "status",
        "too_small",
        "reads_in",
        "reads_kept",
        "files.text_md5",
        "assigned_batch",
        "assigned_run_number",
        "assigned_sample_name",
    )


def clean_incoming_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_fasta: str | None = None,
) -> DataFrame:
    """Clean incoming BAM and FASTQ files, then build each upload's ID request or report why it failed."""
    fastq_files, bam_files, manifests, organisations = (
        read_table(spark, data_dir, name)
        for name in ("folder_files", "bam_files", "manifests", "organisations")
    )
    senders = documents.get_senders(manifests, organisations)
    target = load_target_genome(spark, data_dir, target_fasta)
    samples = clean_incoming(
        fastq_files,
        bam_files,
        senders,
        target,
        output or new_scratch_dir(spark, "incoming"),
    )
    return samples.select(
        "upload_id",
        "path",
        "outcome",
        "reason",
        "reads_in",
        "reads_kept",
        "digest",
        "ready",
    )


def submit_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_fasta: str | None = None,
) -> DataFrame:
    """Run the submit command: stage each batch and derive its outcome from the file, metadata and completion calls."""
    target = load_target_genome(spark, data_dir, target_fasta)
    return submit(
        _load_uploads_to_submit(spark, data_dir),
        target,
        _load_submit_calls(spark, data_dir),
        output or new_scratch_dir(spark, "submit"),
    )


def submission_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a de-identified JSON document for each batch that is eligible for submission."""
    uploads = _load_uploads_to_submit(spark, data_dir)
    target = load_target_genome(spark, data_dir)
    output_dir = output or new_scratch_dir(spark, "documents")
    return write_submission_documents(
        uploads, target, _load_submit_calls(spark, data_dir), output_dir
    )


def decontamination_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that would fail decontamination, each with a document listing its undersized files."""
    return documents.build_failure_documents(_run_dry_decontamination(spark, data_dir))


def negative_control_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each negative control's target reads with those of its run to detect contamination."""
    return compare_negative_controls(_run_dry_decontamination(spark, data_dir))


def batch_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's offline batch code and upload time, flagging code collisions between different files."""
    identities = materialize(
        identity.compute_upload_identities(read_table(spark, data_dir, "manifests"))
    )
    return identity.flag_collisions(identities).select(
        "upload_id", "batch_code", "collides", "uploaded_on"
    )


def run_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each manifest's run labels to sequential numbers from 1, in order of first appearance."""
    manifest_rows = parse_manifest_rows(read_table(spark, data_dir, "manifests"))
    return identity.with_run_numbers(
        manifest_rows.select("upload_id", "row_no", "run_number")
    )


def offline_sample_sheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign de-identified names without calling the service, and write each manifest's mapping from local names."""
    return write_sample_sheets(
        Uploads.from_tables(spark, data_dir), output or new_scratch_dir(spark, "sheets")
    )


def id_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON ID request for each valid upload to be submitted, or the reason it cannot be built."""
    uploads = _load_uploads_to_submit(spark, data_dir)
    senders = documents.get_senders(uploads.manifests, uploads.organisations)
    return documents.build_id_requests(
        _valid_samples_with_library(ManifestValidation(uploads)), senders
    )


def server_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server-assigned ID for each sample's file, and whether it is missing or shared."""
    samples = _valid_samples_with_library(
        ManifestValidation(_load_uploads_to_submit(spark, data_dir))
    )
    return outcomes.with_server_ids(
        samples, _load_submit_calls(spark, data_dir)
    ).selectExpr(
        "upload_id",
        "row_no",
        "sample_name",
        "checksum AS digest",
        "batch_guid",
        "sample_guid",
        "id_state AS state",
    )


def upload_retry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each sample's upload is complete, is due for a retry or has exhausted its retries."""
    return calls.compute_retry_states_with_counts(_load_submit_calls(spark, data_dir))


def batch_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which batches are complete and which were marked complete despite missing files."""
    return calls.batch_states(_load_submit_calls(spark, data_dir))


def upload_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls needed to resume interrupted submissions, skipping those that already succeeded."""
    return calls.build_resume_plan(_load_submit_calls(spark, data_dir))


def upload_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's sample funnel from manifest to release, showing drop-off by stage."""
    uploads = _load_uploads_to_submit(spark, data_dir)
    submit_calls = _load_submit_calls(spark, data_dir)
    validation = ManifestValidation(uploads)
    samples = materialize(
        outcomes.with_server_ids(_valid_samples_with_library(validation), submit_calls)
    )
    first_files = dry_run_decontamination(
        uploads, samples, load_target_genome(spark, data_dir)
    ).filter("mate < 2")
    submission_outcomes = outcomes.compute_submission_outcomes(
        validation.records, first_files, submit_calls
    )
    statuses = decode_replies(read_table(spark, data_dir, "status_replies"))
    return outcomes.compute_funnel(
        uploads.manifests, submission_outcomes, samples, statuses
    )


def sample_error_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model that predicts whether the service will fail on a sample, so labs can resequence early."""
    uploads = _load_uploads_to_submit(spark, data_dir)
    samples_with_ids = outcomes.with_server_ids(
        _valid_samples_with_library(ManifestValidation(uploads)),
        _load_submit_calls(spark, data_dir),
    )
    samples = materialize(
        samples_with_ids.filter("id_state = 'assigned'").select(
            *calls.UPLOAD_SAMPLE_KEY, "row_no", "library_id"
        )
    )
    reads = uploads.fastq_reads(samples.select("library_id"))
    return models.predict_failure_risks(
        samples,
        filter_yield(classify_reads(reads, load_target_genome(spark, data_dir))),
        decode_replies(read_table(spark, data_dir, "status_replies")),
        held_out=col("library_id") % FAILURE_HOLDOUT_MODULUS == 0,
        model_path=output or new_scratch_dir(spark, "failure-model"),
    )
