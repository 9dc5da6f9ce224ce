"""Clean incoming BAM and FASTQ files that no manifest references yet, and build ID requests for them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    lit,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    when,
)

from seqferry.functions.aggregates import collect_ordered_list
from seqferry.functions.file_names import converted_fastq_name, build_relative_path
from seqferry.functions.identifiers import format_local_time, path_id
from seqferry.jobs.validate import quarantine_faulty_files, write_documents
from seqferry.jobs.waves import SAMPLES_PER_WAVE, split_into_waves, compute_version_hash
from seqferry.operators.manifests.service_rules import MIN_FILE_BYTES
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.sifting import FilteredLibraries
from seqferry.operators.skew import with_group_aggregates
from seqferry.operators.submissions.documents import (
    file_error_message,
    build_id_requests,
    build_error_documents,
)
from seqferry.session import run_concurrently, materialize, task_count
from seqferry.sinks.fastq import build_fastq_chunks, write_fastq
from seqferry.sinks.tables import StoredTable
from seqferry.sources.bam import BAM_SUFFIX, bam_health, bam_records
from seqferry.sources.fastq import (
    FASTQ_SUFFIX,
    MATE_SUFFIX_PATTERN,
    fastq_health,
    fastq_reads,
)
from seqferry.sources.folders import (
    file_fingerprint,
    parent_folder,
    get_available_files,
    list_files,
    filter_by_suffix,
)
from seqferry.sources.manifests import fastq_mate_numbers

CLEANED = "cleaned"
TOO_SMALL = "too_small"
UNREADABLE = "unreadable"

_FILE = ["upload_id", "path"]
_SAMPLE = ["upload_id", "sample"]


def _list_samples(
    fastq_files: DataFrame, bam_files: DataFrame, target: Genome
) -> DataFrame:
    """Return each file with its ``sample``, the ``mates`` it contains and the ``version`` of the sample's inputs."""
    stem_window = Window.partitionBy(
        "upload_id", regexp_replace("path", MATE_SUFFIX_PATTERN, "_")
    )
    mate = when(
        count("*").over(stem_window) == 2,
        regexp_extract("path", MATE_SUFFIX_PATTERN, 1).try_cast("int"),
    ).otherwise(0)
    fastq = fastq_files.select(
        *_FILE, file_fingerprint(fastq_files).alias("stamp")
    ).distinct()
    bam = bam_files.select(
        *_FILE,
        file_fingerprint(bam_files).alias("stamp"),
        fastq_mate_numbers().alias("mates"),
    ).distinct()
    inputs = sort_array(
        collect_list(struct(*_FILE, "stamp", "mates")).over(stem_window)
    )
    sample = F.min("path").over(stem_window)
    version = compute_version_hash(inputs, lit(target.digest))
    files = fastq.withColumn("mates", array(mate)).union(bam)
    return materialize(
        files.select(*_FILE, "mates", sample.alias("sample"), version.alias("version"))
    )


def _clean_wave(
    wave: DataFrame,
    fastq_files: DataFrame,
    bam_files: DataFrame,
    target: Genome,
    output: str,
) -> DataFrame:
    """Write the cleaned files for the wave's samples and return one row per sample."""

    def select_files(files: DataFrame, selection: DataFrame) -> DataFrame:
        return get_available_files(
            files.join(
                selection.select(*_FILE, "version", get("mates", 0).alias("mate")),
                _FILE,
            ),
            _FILE,
        )

    health = fastq_health(select_files(fastq_files, wave), _FILE).select(
        *_FILE, "state"
    )
    health = health.union(
        bam_health(select_files(bam_files, wave), _FILE).select(*_FILE, "state")
    )
    first_fault = min_by("state", when(col("state") != "ok", col("path"))).over(
        Window.partitionBy(*_SAMPLE)
    )
    checked_files = materialize(
        wave.join(health, _FILE).withColumn("reason", first_fault)
    )

    is_readable = col("reason").isNull()
    library_key = ["upload_id", "version"]
    reads = fastq_reads(
        select_files(fastq_files, checked_files.filter(is_readable)),
        [*library_key, "mate"],
    )
    records = bam_records(
        select_files(bam_files, checked_files.filter(is_readable)), library_key
    )
    # Repartition so matching runs in its own stage: the load is balanced and each task needs at most one Python worker.
    num_partitions = task_count(wave.sparkSession)
    reads = reads.repartition(num_partitions, *library_key, "read_no")
    records = records.repartition(num_partitions, *library_key, "record_no")
    filtered = FilteredLibraries(reads, records, target, library_key)

    file_name = substring_index("path", "/", -1)
    mate = col("mate")
    mate_files = checked_files.select("*", explode("mates").alias("mate")).drop("mates")
    file_name = when(
        col("path").endswith(BAM_SUFFIX), converted_fastq_name(file_name, mate)
    ).otherwise(file_name)
    path = concat_ws("/", "upload_id", build_relative_path("version", file_name))
    output_files = mate_files.withColumn("file_path", when(is_readable, path))
    written_files = write_fastq(
        output_files,
        build_fastq_chunks(filtered.kept_reads(), library_key),
        library_key,
        f"{output}/cleaned",
    )

    is_too_small = is_readable & (col("text_bytes") < MIN_FILE_BYTES)
    error = when(
        (col("state") != "ok") | is_too_small,
        file_error_message(col("path"), nullif("state", lit("ok"))),
    )
    aggregates = {
        "reads_in": coalesce(F.sum("reads_in"), lit(0)),
        "reads_kept": F.sum("n_reads"),
        "digest": min_by("text_md5", "mate"),
        "files": collect_ordered_list(
            struct("mate", "file_path", "md5", "sha256"), "mate"
        ),
    }
    return (
        written_files.join(filtered.counts(), [*library_key, "mate"], "left")
        .groupBy(*_SAMPLE, "version", "reason")
        .agg(
            when(~is_readable, UNREADABLE)
            .when(bool_or(is_too_small), TOO_SMALL)
            .otherwise(CLEANED)
            .alias("outcome"),
            *(
                when(is_readable, aggregate).alias(name)
                for name, aggregate in aggregates.items()
            ),
            collect_set(when(col("state") != "ok", struct("path", "state"))).alias(
                "faults"
            ),
            collect_set(error).alias("errors"),
        )
    )


def _build_upload_documents(samples: DataFrame, senders: DataFrame) -> DataFrame:
    digests = samples.filter("ready").select(
        *_SAMPLE, get("files.md5", 0).alias("checksum")
    )
    errors = samples.select(
        "upload_id",
        col("sample").alias("sample_name"),
        explode("errors").alias("error"),
    )
    failures = build_error_documents(errors, struct("sample_name", "error"))
    return (
        build_id_requests(digests, senders, "sample")
        .select("upload_id", "document")
        .union(failures.drop("n_errors"))
    )


def clean_incoming(
    fastq_files: DataFrame,
    bam_files: DataFrame,
    senders: DataFrame,
    target: Genome,
    output: str,
    wave_samples: int = SAMPLES_PER_WAVE,
) -> DataFrame:
    """Clean each sample (a single file or a FASTQ pair) and return its ``outcome``, keyed by its first ``path``.

    A BAM file yields paired or single reads depending on its ``instrument_platform``. A sample with an unreadable
    file is ``unreadable``, has the first such file's state as its ``reason``, and produces no output. An upload is
    ``ready`` if all its samples are ``cleaned``. ``senders`` has the schema returned by ``documents.get_senders``.
    The output folder contains:

    - ``cleaned/<upload_id>/<version>/``: a sample's kept reads, renumbered sequentially;
    - ``documents/<upload_id>.json``: the ID request if the upload is ready, otherwise its failed files and reasons;
    - the ``quarantine`` table of unreadable files, and the ``samples`` table, which lets a restart skip readable
      samples whose files and target are unchanged.
    """
    spark = fastq_files.sparkSession
    fastq_files = filter_by_suffix(fastq_files, FASTQ_SUFFIX)
    bam_files = filter_by_suffix(bam_files, BAM_SUFFIX)
    state_table = StoredTable(spark, f"{output}/samples", [*_SAMPLE, "version"])
    pending = listing = _list_samples(fastq_files, bam_files, target)
    if state_table.exists():
        pending = materialize(
            listing.join(
                state_table.read().filter(col("outcome") != UNREADABLE),
                state_table.key,
                "left_anti",
            )
        )
    for wave in split_into_waves(pending, _SAMPLE, wave_samples):
        state_table.upsert(_clean_wave(wave, fastq_files, bam_files, target, output))

    samples = state_table.read().join(listing, state_table.key, "left_semi")
    is_cleaned = col("outcome") == CLEANED
    samples = materialize(
        with_group_aggregates(
            samples, ["upload_id"], ["sample"], ready=(F.min, is_cleaned)
        )
    )
    run_concurrently(
        spark,
        lambda: quarantine_faulty_files(samples, output),
        lambda: write_documents(
            _build_upload_documents(samples, senders), f"{output}/documents"
        ),
    )
    return samples.withColumnRenamed("sample", "path").drop("faults", "errors")


def clean_incoming_folders(
    spark: SparkSession,
    folders: Sequence[str],
    platform: str,
    target: Genome,
    output: str,
    uploaded_by: str | None = None,
    organisation: str | None = None,
    wave_samples: int = SAMPLES_PER_WAVE,
) -> DataFrame:
    """Run ``clean_incoming`` on all files under ``folders``. Files with the same parent folder form one upload."""
    listing = reduce(DataFrame.union, (list_files(spark, folder) for folder in folders))
    upload_columns = {
        "upload_id": path_id(parent_folder("uri")),
        "instrument_platform": lit(platform),
    }
    files = materialize(listing.withColumns(upload_columns))
    senders = files.groupBy("upload_id").agg(
        lit(uploaded_by).cast("string").alias("uploaded_by"),
        lit(organisation).cast("string").alias("organisation"),
        format_local_time(F.max("modified_at"), lit(0)).alias("uploaded_on"),
    )
    return clean_incoming(files, files, senders, target, output, wave_samples)
