"""The submit command. A call log replaces calls to the service, so there is no network access."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    col,
    concat,
    get,
    inline,
    lit,
    max_by,
)

from seqferry.functions.aggregates import collect_ordered_list
from seqferry.functions.file_names import cleaned_fastq_name, build_relative_path
from seqferry.jobs.decontaminate import (
    RESULT_KEY,
    SUBMISSION_FILE,
    clean_samples,
    get_named_samples,
    get_samples_to_clean,
)
from seqferry.jobs.validate import write_documents
from seqferry.jobs.waves import SAMPLES_PER_WAVE
from seqferry.operators.manifests.validation import COMPLETED, ManifestValidation
from seqferry.operators.reads.genome import Genome
from seqferry.operators.submissions.calls import COMPLETION_MARKER
from seqferry.operators.submissions.decontamination import (
    SOURCE_KEY,
    with_file_verdicts,
    explode_sample_files,
    filter_sample_libraries,
)
from seqferry.operators.submissions.documents import (
    describe_batches,
    build_id_requests,
    get_senders,
    build_submission_document,
    with_sender,
)
from seqferry.operators.submissions.identity import wide_mapping_columns
from seqferry.operators.submissions.outcomes import (
    EARLY_OUTCOMES,
    SUBMITTED,
    compute_submission_outcomes,
    with_server_ids,
)
from seqferry.session import run_concurrently, materialize, qualify_path
from seqferry.sinks.fastq import digest_fastq, build_fastq_chunks
from seqferry.sinks.files import IfExists, copy_files, write_files
from seqferry.sinks.mappings import MAPPING_FILE, write_mappings
from seqferry.sinks.tables import StoredTable
from seqferry.sources.manifests import BASE_COLUMNS
from seqferry.sources.uploads import Uploads

_SAMPLE_KEY = ["upload_id", "row_no"]


def _stage_batches(
    uploads: Uploads,
    samples: DataFrame,
    output: str,
    mapping_name: str,
    bucket_name: str | None,
) -> None:
    """Stage everything the service needs in each batch's folder, except for the completion marker."""
    files_to_copy = samples.select("batch_guid", "sample_guid", inline("files")).select(
        concat(
            lit(qualify_path(uploads.spark, f"{output}/cleaned") + "/"), "file_path"
        ).alias("uri"),
        build_relative_path(
            "batch_guid", cleaned_fastq_name(col("sample_guid"), col("mate"))
        ).alias("path"),
        "md5",
    )
    batches = describe_batches(samples, "batch_guid", "sample_guid", "files.md5")
    document = build_submission_document(
        col("description")
        .withField("bucket_name", lit(bucket_name).cast("string"))
        .withField("uploaded_by", col("uploaded_by"))
        .withField("organisation", col("organisation"))
    )
    documents = (
        with_sender(batches, get_senders(uploads.manifests, uploads.organisations))
        .groupBy(build_relative_path("batch_guid", SUBMISSION_FILE).alias("path"))
        .agg(max_by(document, "upload_id").alias("content"))
    )
    mappings = samples.select(
        *_SAMPLE_KEY, *wide_mapping_columns("batch_guid", "sample_guid")
    )
    run_concurrently(
        uploads.spark,
        lambda: copy_files(files_to_copy, f"{output}/batches"),
        lambda: write_files(documents, f"{output}/batches"),
        lambda: write_mappings(
            mappings,
            build_relative_path("upload_id", lit(mapping_name)),
            f"{output}/mappings",
        ),
    )


def submit(
    uploads: Uploads,
    target: Genome,
    calls: DataFrame,
    output: str,
    mapping_name: str = MAPPING_FILE,
    bucket_name: str | None = None,
    wave_samples: int = SAMPLES_PER_WAVE,
) -> DataFrame:
    """Validate, decontaminate, request IDs, join the assigned IDs and stage each batch; return each upload's outcome.

    The service identifies a sample by the MD5 of its first cleaned file; the store's ``checksum`` is used instead
    if the uploads provide one. ``requests/<upload_id>.json`` is the ID request for each decontaminated upload.

    The only other output intended for the service is ``batches/<batch_guid>``: cleaned files named by sample GUID,
    ``submission.json`` and the completion marker, which is written last and only for submitted batches. Local
    names stay in ``mappings`` and ``cleaned``. A restart stages only missing or changed files.
    """
    checksum_columns = [] if uploads.has_raw_files else ["checksum"]
    validation, samples = get_samples_to_clean(uploads, target, *checksum_columns)
    cleaned = clean_samples(
        validation, samples, target, f"{output}/cleaned", mapping_name, wave_samples
    )
    files = arrays_zip("files.mate", "files.file_path", "files.md5").alias("files")
    samples = samples.join(
        cleaned.select(*RESULT_KEY, "status", files), RESULT_KEY
    ).select(
        *_SAMPLE_KEY,
        *BASE_COLUMNS,
        *checksum_columns,
        "assigned_run_number",
        "uploaded_on",
        "status",
        "files",
    )
    if not checksum_columns:
        samples = samples.withColumn("checksum", get("files.md5", 0))
    samples = materialize(with_server_ids(samples, calls))

    completed = samples.filter(col("status") == COMPLETED)
    requests = build_id_requests(
        completed, get_senders(uploads.manifests, uploads.organisations)
    )
    outcomes_table = StoredTable(uploads.spark, f"{output}/outcomes")
    outcomes, _ = run_concurrently(
        uploads.spark,
        lambda: outcomes_table.replace(
            compute_submission_outcomes(validation.records, samples, calls)
        ),
        lambda: write_documents(
            requests.dropna(subset="document"), f"{output}/requests"
        ),
    )

    uploads_to_stage = outcomes.filter(~col("outcome").isin(*EARLY_OUTCOMES))
    _stage_batches(
        uploads,
        samples.join(uploads_to_stage, "upload_id", "left_semi"),
        output,
        mapping_name,
        bucket_name,
    )
    markers = (
        uploads_to_stage.groupBy(
            build_relative_path("batch_guid", COMPLETION_MARKER).alias("path")
        )
        .agg(
            bool_and(col("outcome") == SUBMITTED).alias("submitted"),
            lit("").alias("content"),
        )
        .filter("submitted")
    )
    write_files(markers, f"{output}/batches", IfExists.KEEP)
    return outcomes


def write_submission_documents(
    uploads: Uploads, target: Genome, calls: DataFrame, output: str
) -> DataFrame:
    """Write ``<upload_id>.json`` for each upload that is ready to submit, without writing any read files.

    The documents contain digests of the uncompressed cleaned text, which, unlike digests of gzip files, are
    reproducible across environments.
    """
    samples = materialize(
        with_server_ids(
            get_named_samples(ManifestValidation(uploads), "checksum"), calls
        )
    )
    samples = samples.join(
        samples.filter("id_state != 'assigned'").select("upload_id"),
        "upload_id",
        "left_anti",
    )
    samples = uploads.with_faults(samples)
    chunks = build_fastq_chunks(
        filter_sample_libraries(uploads, samples, target).kept_reads(), SOURCE_KEY
    )
    files = explode_sample_files(samples).select(
        *_SAMPLE_KEY, *SOURCE_KEY, "mate", "faults"
    )
    file_key = [*SOURCE_KEY, "mate"]
    text_stats = digest_fastq(
        files.select(*file_key).distinct(), chunks, SOURCE_KEY
    ).select(*file_key, "text_bytes", "text_md5")
    digests = (
        with_file_verdicts(files, text_stats)
        .filter(col("status") == COMPLETED)
        .groupBy(*_SAMPLE_KEY)
        .agg(collect_ordered_list(col("text_md5"), "mate").alias("md5s"))
    )
    batches = describe_batches(
        samples.join(digests, _SAMPLE_KEY), "batch_guid", "sample_guid", "md5s"
    )
    document = build_submission_document(col("description")).alias("document")
    documents = materialize(
        batches.select("upload_id", "batch_guid", "n_samples", document)
    )
    write_documents(documents, output)
    return documents
