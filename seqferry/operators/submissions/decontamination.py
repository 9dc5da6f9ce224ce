"""Derive the decontaminated read files for valid samples."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    lit,
    median,
    octet_length,
    try_divide,
    when,
)

from seqferry.functions.sequences import fastq_record
from seqferry.operators.manifests.service_rules import MIN_FILE_BYTES
from seqferry.operators.manifests.validation import COMPLETED, FAILURE
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.sifting import FilteredLibraries
from seqferry.operators.skew import look_up
from seqferry.session import run_concurrently
from seqferry.sources.manifests import fastq_mate_numbers
from seqferry.sources.uploads import Uploads

DECONTAMINATION_COMMANDS = ("decontaminate", "submit")
# FASTQ and BAM libraries are numbered independently, so identifying a sample's reads requires a composite key.
# The id comes first because sorting is only fast when the leading column has high cardinality.
SOURCE_KEY = ("library_id", "from_bam")


def explode_sample_files(samples: DataFrame) -> DataFrame:
    """Explode valid samples with a ``library_id`` into one row per output file, adding ``from_bam`` and ``mate``."""
    return samples.select(
        "*",
        (col("layout") == "bam").alias("from_bam"),
        explode(fastq_mate_numbers()).alias("mate"),
    )


def filter_sample_libraries(
    uploads: Uploads, samples: DataFrame, target: Genome
) -> FilteredLibraries:
    """Apply the target filter to the libraries of samples without ``faults``. Shared libraries are read only once."""

    def load_libraries(
        reader: Callable[[DataFrame], DataFrame], from_bam: bool
    ) -> DataFrame:
        selected_samples = samples.filter(
            col("faults").isNull() & ((col("layout") == "bam") == from_bam)
        )
        return reader(selected_samples.select("library_id")).withColumn(
            "from_bam", lit(from_bam)
        )

    fastq_reads, bam_records = run_concurrently(
        uploads.spark,
        lambda: load_libraries(uploads.fastq_reads, False),
        lambda: load_libraries(uploads.bam_records, True),
    )
    return FilteredLibraries(fastq_reads, bam_records, target, SOURCE_KEY)


def with_file_verdicts(files: DataFrame, sizes: DataFrame) -> DataFrame:
    """Join each file to its ``sizes``, and add the ``too_small`` flag and its manifest's ``status``.

    A manifest fails if any file is too small or any sample has ``faults``. Files of such samples have no size.
    """
    join_key = [*SOURCE_KEY, "mate"]
    has_faults = col("faults").isNotNull()
    files_with_sizes = look_up(files, sizes, join_key).fillna(
        0, [name for name in sizes.columns if name not in join_key]
    )
    manifest_failed = bool_or(col("too_small") | has_faults).over(
        Window.partitionBy("upload_id")
    )
    flagged_files = files_with_sizes.withColumn(
        "too_small", ~has_faults & (col("text_bytes") < MIN_FILE_BYTES)
    )
    return flagged_files.withColumn(
        "status", when(manifest_failed, FAILURE).otherwise(COMPLETED)
    )


def dry_run_decontamination(
    uploads: Uploads, samples: DataFrame, target: Genome
) -> DataFrame:
    """Return the result of ``with_file_verdicts``, including ``reads_kept``, without writing any files."""
    samples = uploads.with_faults(samples)
    record_bytes = octet_length(fastq_record(col("read_name"), col("seq"), col("qual")))
    reads_by_file = (
        filter_sample_libraries(uploads, samples, target)
        .kept_reads()
        .groupBy(*SOURCE_KEY, "mate")
    )
    sizes = reads_by_file.agg(
        count("*").alias("reads_kept"), F.sum(record_bytes).alias("text_bytes")
    )
    return with_file_verdicts(explode_sample_files(samples), sizes)


def compare_negative_controls(files: DataFrame) -> DataFrame:
    """Compare each negative control's kept read count with the median of the non-control samples in its run."""
    samples = files.groupBy("upload_id", "row_no", "run_number", "control").agg(
        F.sum("reads_kept").alias("reads_kept")
    )
    run_window = Window.partitionBy("upload_id", "run_number")
    peer_reads_kept = when(col("control").isNull(), col("reads_kept"))
    with_peer_stats = samples.withColumns(
        {
            "n_peers": count(peer_reads_kept).over(run_window),
            "peer_median": median(peer_reads_kept).over(run_window),
        }
    )
    ratio = try_divide("reads_kept", "peer_median").alias("ratio")
    negative_controls = with_peer_stats.filter(col("control") == "negative")
    return negative_controls.select(
        "upload_id", "row_no", "reads_kept", "n_peers", "peer_median", ratio
    )
