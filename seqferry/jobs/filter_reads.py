"""Jobs that apply the target filter without manifests, to either a table of reads or FASTQ files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    unhex,
    when,
)

from seqferry.functions.file_names import cleaned_fastq_name, sanitize_file_name
from seqferry.jobs.waves import SAMPLES_PER_WAVE, split_into_waves, compute_version_hash
from seqferry.operators.manifests.service_rules import MIN_FILE_BYTES
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.target_filter import LIBRARY_KEY, MATES, kept_reads
from seqferry.session import materialize
from seqferry.sinks.fastq import build_fastq_chunks, write_fastq
from seqferry.sinks.tables import DELETED_COLUMN, StoredTable
from seqferry.sources.fastq import (
    FASTQ_SUFFIX,
    MATE_SUFFIX_PATTERN,
    fastq_health,
    fastq_reads,
)
from seqferry.sources.folders import (
    file_fingerprint,
    get_available_files,
    list_files,
    filter_valid_files,
    filter_by_suffix,
)


def export_clean_fastq(reads: DataFrame, target: Genome, output: str) -> DataFrame:
    """Write one gzip FASTQ file of kept reads per library and mate, even if empty; return per-file stats."""
    files = (
        reads.filter(col("mate").isin(*MATES)).select("library_id", "mate").distinct()
    )
    output_files = files.withColumn(
        "file_path", cleaned_fastq_name(col("library_id"), col("mate"))
    )
    return write_fastq(
        output_files,
        build_fastq_chunks(kept_reads(reads, target), LIBRARY_KEY),
        LIBRARY_KEY,
        output,
    )


def _with_mate_info(health: DataFrame) -> DataFrame:
    """Add ``mate`` and ``library``. Exactly two valid files sharing a ``stem`` form a pair; others are unpaired."""
    is_pair = count_if(col("state") == "ok").over(Window.partitionBy("stem")) == 2
    return health.withColumns(
        {
            "mate": when(
                is_pair, regexp_extract("name", MATE_SUFFIX_PATTERN, 1).try_cast("int")
            ).otherwise(0),
            "library": unhex(md5(when(is_pair, col("stem")).otherwise(col("name")))),
        }
    )


def _filter_wave(
    files: DataFrame, target: Genome, output: str, key: list[str]
) -> DataFrame:
    """Write cleaned copies of the wave's files and return one state table row per file."""
    checked_files = fastq_health(
        files, [*key, "name", "stem", "version"]
    ).withColumnRenamed("n_reads", "reads_in")
    checked_files = materialize(_with_mate_info(checked_files))
    valid_files = checked_files.filter("state = 'ok'").select("name", "library", "mate")
    reads = fastq_reads(
        filter_valid_files(files, checked_files, key, "library", "mate"),
        ["library", "mate"],
    )
    written_files = write_fastq(
        valid_files.withColumn(
            "file_path", sanitize_file_name(col("name"), nested=True)
        ),
        build_fastq_chunks(kept_reads(reads, target, ["library"]), ["library"]),
        ["library"],
        f"{output}/cleaned",
    )
    stats = written_files.select(
        "name",
        "file_path",
        col("n_reads").alias("reads_kept"),
        "text_md5",
        (col("text_bytes") < MIN_FILE_BYTES).alias("too_small"),
    )
    return checked_files.join(stats, "name", "left").drop(
        "name", "stem", "library", "n_bases"
    )


def filter_fastq_files(
    files: DataFrame,
    target: Genome,
    output: str,
    key: Sequence[str] = ("path",),
    wave_samples: int = SAMPLES_PER_WAVE,
) -> DataFrame:
    """Write a cleaned copy of each valid gzip FASTQ file under ``cleaned`` and return per-file stats.

    A file's output name is its ``key`` columns joined by slashes. Unreadable files are listed in the
    ``quarantine`` table. The ``files`` table checkpoints progress after each wave; a finished file is
    reprocessed only if the file, its mate or the target has changed.
    """
    spark = files.sparkSession
    key = list(key)
    files = filter_by_suffix(files, FASTQ_SUFFIX)
    state_table = StoredTable(spark, f"{output}/files", key)
    inputs = sort_array(
        collect_list(struct("name", "stamp")).over(Window.partitionBy("stem"))
    )
    pending = listing = materialize(
        files.select(
            *key,
            concat_ws("/", *key).alias("name"),
            file_fingerprint(files).alias("stamp"),
        )
        .distinct()
        .withColumn("stem", regexp_replace("name", MATE_SUFFIX_PATTERN, "_"))
        .withColumn("inputs", inputs)
        .select(
            *key,
            "name",
            "stem",
            compute_version_hash("inputs", lit(target.digest)).alias("version"),
        )
    )
    if state_table.exists():
        pending = materialize(
            listing.join(
                state_table.read().filter("state != 'no_access'"),
                [*key, "version"],
                "left_anti",
            )
        )
        pending = listing.join(pending.select("stem"), "stem", "left_semi")
        # Delete the state of files about to be overwritten, so an interrupted run cannot leave them marked as finished.
        state_table.upsert(
            state_table.read(only=pending.select(*key)).withColumn(
                DELETED_COLUMN, lit(True)
            )
        )
    for wave in split_into_waves(pending, ["stem"], wave_samples):
        state_table.upsert(
            _filter_wave(
                get_available_files(files.join(wave, key), key), target, output, key
            )
        )

    results = state_table.read().join(listing, key, "left_semi")
    StoredTable(spark, f"{output}/quarantine").replace(
        results.filter("state != 'ok'").select(*key, "state")
    )
    return results.filter("state = 'ok'").drop("state", "version")


def filter_fastq_folder(
    spark: SparkSession,
    folder: str,
    target_fasta: str,
    output: str,
    wave_samples: int = SAMPLES_PER_WAVE,
) -> DataFrame:
    """Run ``filter_fastq_files`` on all gzip FASTQ files under a folder, against the genome in a FASTA file."""
    target = Genome.from_fasta(spark, target_fasta)
    return filter_fastq_files(
        list_files(spark, folder), target, output, wave_samples=wave_samples
    )
