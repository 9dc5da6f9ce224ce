"""Streaming validation of incoming manifests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit

from seqferry.operators.manifests.validation import ManifestValidation
from seqferry.session import materialize
from seqferry.sinks.tables import StoredTable
from seqferry.sources.folders import find_files
from seqferry.sources.manifests import files_to_manifests
from seqferry.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS
from seqferry.sources.uploads import Uploads
from seqferry.streaming.runner import StreamingTable


def read_manifest_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the CSV files under a directory as manifests, using each file's modification time as its received time.

    A manifest should be moved into place atomically, after its read files. A zero-byte file triggers a micro-batch
    but produces no row; ``with_empty_manifests`` adds it.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            pathGlobFilter="*.csv",
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
            **NO_FILE_AGE_LIMIT_OPTIONS,
        )
        .load(str(input_dir))
    )
    received_at = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    return files_to_manifests(files.withColumn("uri", col("path")), received_at)


def with_empty_manifests(batch_df: DataFrame, input_dir: str, output: str) -> DataFrame:
    """Add empty CSV files to a ``read_manifest_stream`` micro-batch.

    Files that ``stream_validation_results`` has already validated are skipped.
    """
    empty_files = find_files(batch_df.sparkSession, input_dir, ".csv").filter(
        "size_bytes = 0"
    )
    empty_manifests = files_to_manifests(
        empty_files.withColumn("content", lit(b"")), col("modified_at")
    )
    verdicts_table = StoredTable(batch_df.sparkSession, f"{output}/verdicts")
    if verdicts_table.exists():
        empty_manifests = empty_manifests.join(
            verdicts_table.read(), "upload_id", "left_anti"
        )
    return batch_df.unionByName(materialize(empty_manifests))


def stream_validation_results(
    manifests: DataFrame, build_uploads: Callable[[DataFrame], Uploads], output: str
) -> StreamingTable:
    """Validate each manifest in a stream and append the results to the ``verdicts`` and ``violations`` tables.

    ``build_uploads`` supplies the files and vocabularies for a micro-batch. Each manifest is validated
    independently, so the stream is stateless.
    """
    spark = manifests.sparkSession
    verdicts_table = StoredTable(spark, f"{output}/verdicts")
    violations_table = StoredTable(spark, f"{output}/violations")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validation = ManifestValidation(build_uploads(batch_df))
        # Write the verdict last, because it marks the manifest as validated.
        violations_table.append(validation.violations(), batch_id)
        verdicts_table.append(validation.verdicts().drop("document"), batch_id)

    return StreamingTable(manifests, verdicts_table, output, process_batch)
