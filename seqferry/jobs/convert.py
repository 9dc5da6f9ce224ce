"""Convert the BAM files of valid uploads to FASTQ."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, contains, explode, format_string, lit, when

from seqferry.functions.file_names import converted_fastq_name, build_relative_path
from seqferry.jobs.validate import quarantine_faulty_files
from seqferry.operators.manifests.lookups import with_first_file
from seqferry.operators.manifests.validation import ManifestValidation
from seqferry.operators.reads.alignments import records_to_reads
from seqferry.operators.reads.target_filter import LIBRARY_KEY
from seqferry.session import materialize
from seqferry.sinks.fastq import build_fastq_chunks, write_fastq
from seqferry.sources.manifests import fastq_mate_numbers
from seqferry.sources.uploads import Uploads


def convert_bams(uploads: Uploads, output: str) -> DataFrame:
    """Write ``<upload_id>/<file_name>`` for each mate of each valid BAM sample and return per-file statistics.

    Two BAM names can map to the same FASTQ name. On a collision, the later sample's files are written to a
    ``row-<row_no>`` subfolder so that neither is overwritten. A corrupt BAM file produces no FASTQ file and is
    recorded in the ``quarantine`` table with the reason.
    """
    # Skip validation for manifests that do not contain "bam", since they cannot have a bam column.
    uploads = uploads.with_manifests(
        uploads.manifests.filter(contains("content", lit(b"bam")))
    )
    valid_df = (
        ManifestValidation(uploads).valid_samples().filter(col("layout") == "bam")
    )
    samples_df = uploads.with_faults(
        materialize(with_first_file(valid_df, uploads.files, "library_id"))
    )
    files_df = (
        samples_df.filter("library_id IS NOT NULL AND faults IS NULL")
        .select(
            "upload_id",
            "row_no",
            "library_id",
            "bam",
            explode(fastq_mate_numbers()).alias("mate"),
        )
        .withColumn("file_name", converted_fastq_name(col("bam"), col("mate")))
        .drop("bam")
    )
    is_first = col("row_no") == F.min("row_no").over(
        Window.partitionBy("upload_id", "file_name")
    )
    unique_name = when(is_first, col("file_name")).otherwise(
        format_string("row-%d/%s", "row_no", "file_name")
    )
    paths_df = files_df.withColumn("name", unique_name).withColumn(
        "file_path", build_relative_path("upload_id", col("name"), nested=True)
    )

    if uploads.has_raw_files:
        quarantine_faulty_files(samples_df, output)
    reads_df = records_to_reads(uploads.bam_records(files_df.select("library_id")))
    return write_fastq(
        paths_df.drop("name"),
        build_fastq_chunks(reads_df, LIBRARY_KEY),
        LIBRARY_KEY,
        output,
    )
