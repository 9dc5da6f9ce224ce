"""Assign de-identified batch, run and sample names, and compute file digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, dense_rank, lit, md5, sha2, when

from seqferry.functions.identifiers import batch_code, derived_uuid, format_local_time
from seqferry.operators.skew import with_group_aggregates
from seqferry.session import materialize
from seqferry.sources.folders import get_available_files, scan_files
from seqferry.storage import compute_digests


def compute_upload_identities(manifests: DataFrame) -> DataFrame:
    """Return ``manifest_digest``, ``batch_code`` and ``uploaded_on`` for each manifest with non-null content."""
    hashed_manifests = manifests.filter(col("content").isNotNull()).withColumn(
        "manifest_digest", sha2("content", 256)
    )
    return hashed_manifests.select(
        "upload_id",
        "manifest_digest",
        batch_code(col("manifest_digest")).alias("batch_code"),
        format_local_time(col("received_at"), col("utc_offset_min")).alias(
            "uploaded_on"
        ),
    )


def flag_collisions(identities: DataFrame) -> DataFrame:
    """Add ``collides``, true when different manifests share a batch code.

    Codes have only 32 bits, so hash collisions are expected across many uploads.
    """
    digest = col("manifest_digest")
    digest_ranges = with_group_aggregates(
        identities,
        ["batch_code"],
        ["upload_id"],
        low=(F.min, digest),
        high=(F.max, digest),
    )
    return digest_ranges.withColumn("collides", col("low") != col("high")).drop(
        "low", "high"
    )


def with_run_numbers(rows: DataFrame) -> DataFrame:
    """Add ``assigned_run_number``, numbering each manifest's run labels from 1 in order of first appearance."""
    has_run_label = col("run_number").isNotNull()
    first_row = F.min("row_no").over(Window.partitionBy("upload_id", "run_number"))
    appearance_window = Window.partitionBy("upload_id").orderBy(
        asc_nulls_last("first_row")
    )
    return (
        rows.repartition("upload_id")
        .withColumn("first_row", when(has_run_label, first_row))
        .withColumn(
            "assigned_run_number",
            when(has_run_label, dense_rank().over(appearance_window)),
        )
        .drop("first_row")
    )


def with_offline_names(samples: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add the upload's identity columns and assign batch, run and sample names without calling the service.

    Sample names derive from the digest of the whole manifest, so they cannot be traced without that file. They
    are deterministic: task retries and reruns produce the same names without any stored state.
    """
    identities = compute_upload_identities(manifests).withColumnRenamed(
        "batch_code", "assigned_batch"
    )
    joined = with_run_numbers(samples).join(identities, "upload_id")
    return joined.withColumn(
        "assigned_sample_name", derived_uuid("manifest_digest", "upload_id", "row_no")
    )


def wide_mapping_columns(
    batch_col: str = "assigned_batch", name_col: str = "assigned_sample_name"
) -> list[Column]:
    """Return the six columns of a wide mapping, given the assigned batch and sample name columns."""
    return [
        col("batch").alias("local_batch"),
        col("run_number").alias("local_run_number"),
        col("sample_name").alias("local_sample_name"),
        col(batch_col).alias("assigned_batch"),
        col("assigned_run_number"),
        col(name_col).alias("assigned_sample_name"),
    ]


def compute_file_digests(files: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute ``md5``, ``sha256`` and the number of identical copies for files given by ``content`` or ``uri``.

    Inline content is hashed before the shuffle, so only digests are shuffled. Files given by URI are streamed
    and may be of any size.
    """
    if "content" in files.columns:
        inline_files = files.filter(col("content").isNotNull())
        digests = inline_files.select(
            *key_cols, md5("content").alias("md5"), sha2("content", 256).alias("sha256")
        ).distinct()
    else:
        digests = scan_files(
            get_available_files(files, key_cols),
            key_cols,
            lambda chunks: [compute_digests(chunks, "md5", "sha256")],
            "md5 string, sha256 string",
        )
    with_counts = with_group_aggregates(
        materialize(digests), ["sha256"], key_cols, n_copies=(F.sum, lit(1))
    )
    return with_counts.select(*key_cols, "md5", "sha256", "n_copies")
