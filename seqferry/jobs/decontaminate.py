"""The decontaminate command."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    first,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from seqferry.functions.file_names import (
    cleaned_fastq_name,
    build_relative_path,
    sanitize_file_name,
)
from seqferry.jobs.validate import quarantine_faulty_files, write_violations
from seqferry.jobs.waves import SAMPLES_PER_WAVE, split_into_waves, compute_version_hash
from seqferry.operators.deliveries.progress import DECONTAMINATION, format_progress_line
from seqferry.operators.manifests.lookups import with_first_file
from seqferry.operators.manifests.validation import (
    COMPLETED,
    FAILURE,
    ManifestValidation,
    fastq_name,
)
from seqferry.operators.reads.genome import Genome
from seqferry.operators.skew import filter_by_ids
from seqferry.operators.submissions.decontamination import (
    SOURCE_KEY,
    with_file_verdicts,
    explode_sample_files,
    filter_sample_libraries,
)
from seqferry.operators.submissions.documents import (
    describe_batches,
    build_failure_documents,
    build_submission_document,
)
from seqferry.operators.submissions.identity import (
    wide_mapping_columns,
    with_offline_names,
)
from seqferry.session import run_concurrently, materialize
from seqferry.sinks.fastq import build_fastq_chunks, write_fastq
from seqferry.sinks.files import write_files, write_lines
from seqferry.sinks.mappings import MAPPING_FILE, write_mappings
from seqferry.sinks.tables import StoredTable
from seqferry.sources.manifests import CELL_COLUMNS, explode_file_paths
from seqferry.sources.uploads import Uploads

SUBMISSION_FILE = "submission.json"
PROGRESS_FILE = "progress.jsonl"
# The output of ``clean_samples`` is partitioned by these columns, so joining on them does not shuffle it.
RESULT_KEY = ["folder", "row_no"]

_SAMPLE_KEY = ["upload_id", "row_no"]
_ASSIGNED_COLUMNS = ["assigned_batch", "assigned_run_number", "assigned_sample_name"]
_FILE_FIELDS = ["mate", "file_path", "too_small", "text_md5", "md5", "sha256"]

# Maps a wave's samples to their cleaned files and the compressed chunks of those files.
_WaveFileLoader = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def write_sample_sheets(uploads: Uploads, output: str) -> DataFrame:
    """Name the samples of all valid manifests offline, and write each ``<upload_id>/sample_names.csv``."""
    named_samples = with_offline_names(
        ManifestValidation(uploads).valid_samples(), uploads.manifests
    )
    mappings = materialize(named_samples.select(*_SAMPLE_KEY, *wide_mapping_columns()))
    write_mappings(mappings, build_relative_path("upload_id", MAPPING_FILE), output)
    return mappings


def get_named_samples(validation: ManifestValidation, *file_columns: str) -> DataFrame:
    """Return the valid samples with their offline names and the library and ``file_columns`` of their first file."""
    uploads = validation.uploads
    samples = with_first_file(
        validation.valid_samples(), uploads.files, "library_id", *file_columns
    )
    return with_offline_names(samples, uploads.manifests)


def get_samples_to_clean(
    uploads: Uploads, target: Genome, *file_columns: str
) -> tuple[ManifestValidation, DataFrame]:
    """Validate the uploads and add each manifest's output ``folder`` to the result of ``get_named_samples``.

    The folder changes whenever the manifest, the read files it references or the target changes. Columns used
    only for validation are dropped explicitly, because Spark cannot prune columns from a materialized DataFrame.
    """
    if not uploads.has_raw_files:
        uploads = uploads.with_own_files()
    validation, target_digest = run_concurrently(
        uploads.spark, lambda: ManifestValidation(uploads), lambda: target.digest
    )
    files = uploads.files
    hash_columns = [
        name
        for name in ("path", "size_bytes", "modified_at", "checksum", "library_id")
        if name in files.columns
    ]
    referenced_files = files.join(
        explode_file_paths(validation.valid_samples()),
        ["upload_id", "path"],
        "left_semi",
    )
    fingerprints = referenced_files.groupBy("upload_id").agg(
        xxhash64(sort_array(collect_set(xxhash64(*hash_columns)))).alias("stamp")
    )
    folder = concat_ws(
        "/",
        "upload_id",
        compute_version_hash("manifest_digest", "stamp", lit(target_digest)),
    )
    samples = get_named_samples(validation, *file_columns).join(
        fingerprints, "upload_id", "left"
    )
    output_columns = [
        *_SAMPLE_KEY,
        *CELL_COLUMNS,
        "layout",
        "library_id",
        *file_columns,
        *_ASSIGNED_COLUMNS,
        "uploaded_on",
    ]
    return validation, materialize(
        samples.select(*output_columns, folder.alias("folder"))
    )


def _result_path(name: Column | str) -> Column:
    return concat_ws("/", "folder", lit(name))


def _build_cleaned_files(
    uploads: Uploads, samples: DataFrame, target: Genome
) -> tuple[DataFrame, DataFrame]:
    """Return the samples' cleaned files, each with its verdict and path, and their compressed chunks.

    Sizes are computed before anything is written, so a failed manifest leaves no files behind.
    """
    filtered = filter_sample_libraries(uploads, samples, target)
    file_key = [*SOURCE_KEY, "mate"]
    chunks = materialize(build_fastq_chunks(filtered.kept_reads(), SOURCE_KEY))
    counts = filtered.counts()
    sizes = counts.unionByName(chunks, allowMissingColumns=True).groupBy(*file_key)
    sizes = sizes.agg(
        F.sum("reads_in").alias("reads_in"), F.sum("text_bytes").alias("text_bytes")
    )
    files = explode_sample_files(samples).select(
        *_SAMPLE_KEY, *file_key, "folder", "faults", "assigned_sample_name"
    )
    checked_files = with_file_verdicts(files, sizes)
    path = _result_path(cleaned_fastq_name(col("assigned_sample_name"), col("mate")))
    return (
        checked_files.withColumn(
            "file_path", when(col("status") == COMPLETED, path)
        ).drop("text_bytes"),
        chunks,
    )


def _make_wave_file_loader(
    uploads: Uploads, pending: DataFrame, target: Genome
) -> _WaveFileLoader:
    """Return a function that loads a wave's cleaned files and chunks.

    With raw files, each wave opens only its own. Read tables would need a full scan per wave, so they are
    filtered once up front.
    """
    if uploads.has_raw_files:
        return lambda wave: _build_cleaned_files(uploads, wave, target)
    files, chunks = _build_cleaned_files(uploads, uploads.with_faults(pending), target)
    files = materialize(files)
    return lambda wave: (
        filter_by_ids(files, wave.select("upload_id")),
        filter_by_ids(chunks, wave.select("library_id")),
    )


def _write_cleaned_files(files: DataFrame, chunks: DataFrame, output: str) -> DataFrame:
    return (
        write_fastq(files, chunks, SOURCE_KEY, output)
        # Group by the sample key only, so the later join with the samples needs no extra shuffle.
        .groupBy(*_SAMPLE_KEY).agg(
            first("status").alias("status"),
            bool_or("too_small").alias("too_small"),
            F.sum("reads_in").alias("reads_in"),
            F.sum("n_reads").alias("reads_kept"),
            sort_array(collect_list(struct(*_FILE_FIELDS))).alias("files"),
        )
    )


def _build_progress_lines(samples: DataFrame) -> DataFrame:
    def format_line(status: str, **fields: str) -> Column:
        return format_progress_line(
            DECONTAMINATION,
            sample="assigned_sample_name",
            status=lit(status),
            file="file",
            **fields,
        )

    files = samples.select("*", inline("files")).withColumn(
        "file", fastq_name(col("mate"))
    )
    end_line = when(col("file_path").isNull(), format_line(FAILURE)).otherwise(
        format_line(COMPLETED, cleaned="file_path")
    )
    return files.select(
        "*", posexplode(array(format_line("started"), end_line)).alias("step", "line")
    ).withColumns(
        {
            "path": _result_path(PROGRESS_FILE),
            "position": struct("row_no", "step", "mate"),
        }
    )


def _build_submission_documents(samples: DataFrame) -> DataFrame:
    completed = samples.filter(col("status") == COMPLETED)
    failures = build_failure_documents(
        samples.select(*_SAMPLE_KEY, "sample_name", "faults", inline("files"))
    )
    return (
        describe_batches(
            completed, "assigned_batch", "assigned_sample_name", "files.md5"
        )
        .select(
            "upload_id", build_submission_document(col("description")).alias("document")
        )
        .unionByName(failures.drop("n_errors"))
        .join(samples.filter("row_no = 1").select("upload_id", "folder"), "upload_id")
        .select(
            _result_path(SUBMISSION_FILE).alias("path"),
            col("document").alias("content"),
        )
    )


def _clean_wave(
    uploads: Uploads,
    samples: DataFrame,
    load_wave_files: _WaveFileLoader,
    output: str,
    mapping_name: str,
) -> DataFrame:
    """Write all outputs for the wave's manifests and return one state table row per sample."""
    samples = materialize(uploads.with_faults(samples))
    results = _write_cleaned_files(*load_wave_files(samples), output)
    processed = materialize(samples.join(results, _SAMPLE_KEY))

    is_completed = col("status") == COMPLETED
    mappings = processed.filter(is_completed).select(
        "folder", "row_no", *wide_mapping_columns()
    )
    run_concurrently(
        uploads.spark,
        lambda: write_mappings(
            mappings, _result_path(sanitize_file_name(lit(mapping_name))), output
        ),
        lambda: write_files(_build_submission_documents(processed), output),
        lambda: write_lines(_build_progress_lines(processed), output),
    )
    assigned_columns = [
        when(is_completed, col(name)).alias(name) for name in _ASSIGNED_COLUMNS
    ]
    return processed.select(
        *results.columns, "folder", "faults", "sample_name", *assigned_columns
    )


def clean_samples(
    validation: ManifestValidation,
    samples: DataFrame,
    target: Genome,
    output: str,
    mapping_name: str = MAPPING_FILE,
    wave_samples: int = SAMPLES_PER_WAVE,
) -> DataFrame:
    """Decontaminate the samples of unfinished manifests and return the results for all samples.

    The input comes from ``get_samples_to_clean``. Manifests are processed in waves. A manifest is finished once
    the ``samples`` table marks its folder as completed. All its samples are committed together, after every other
    output of the wave has been written.
    """
    uploads = validation.uploads
    spark = validation.uploads.spark
    state_table = StoredTable(spark, f"{output}/samples", RESULT_KEY)
    pending = samples
    if state_table.exists():
        pending = materialize(
            samples.join(
                state_table.read().filter(col("status") == COMPLETED),
                "folder",
                "left_anti",
            )
        )
    folders = samples.filter("row_no = 1").select("upload_id", "folder")

    def process_waves() -> DataFrame:
        load_wave_files = _make_wave_file_loader(uploads, pending, target)
        for wave in split_into_waves(pending, ["upload_id"], wave_samples):
            state_table.upsert(
                _clean_wave(uploads, wave, load_wave_files, output, mapping_name)
            )
        return state_table.read().join(samples, RESULT_KEY, "left_semi")

    current_table = StoredTable(spark, f"{output}/current", ["upload_id"])
    results, *_ = run_concurrently(
        spark,
        process_waves,
        lambda: write_violations(validation, output),
        lambda: current_table.upsert(folders),
    )
    if uploads.has_raw_files:
        quarantine_faulty_files(results, output)
    return results


def decontaminate(
    uploads: Uploads,
    target: Genome,
    output: str,
    mapping_name: str = MAPPING_FILE,
    wave_samples: int = SAMPLES_PER_WAVE,
) -> DataFrame:
    """Validate, convert BAM, keep only target reads and de-identify; return one row per valid sample.

    Each version of a valid manifest, its read files and the target gets a folder ``<upload_id>/<version>``; the
    ``current`` table points to the most recently requested one. The folder contains ``submission.json`` and
    ``progress.jsonl``, plus the cleaned files and the mapping unless a read file is unreadable or a cleaned file
    would be too small. The ``samples`` table records each sample's counts, files and digests, ``quarantine`` lists
    the unreadable files with their reasons, and ``violations`` records why the other manifests were rejected.
    """
    return clean_samples(
        *get_samples_to_clean(uploads, target),
        target,
        output,
        mapping_name,
        wave_samples,
    )
