"""Reports across all manifests, valid or invalid: tag usage, folder inventory and resubmissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from seqferry.operators.components import connected_components
from seqferry.operators.manifests.service_rules import MIN_FILE_BYTES
from seqferry.operators.ordering import with_running_aggregate, with_range_blocks
from seqferry.operators.skew import with_group_aggregates
from seqferry.sources.bam import BAM_SUFFIX
from seqferry.sources.fastq import FASTQ_SUFFIX
from seqferry.sources.manifests import ALL_FILE_COLUMNS, CELL_COLUMNS, split_tags
from seqferry.sources.vocabularies import get_allowed_tags


def summarize_tag_usage(rows: DataFrame, organisations: DataFrame) -> DataFrame:
    """Return usage counts and an ``allowed`` flag for every tag that an organisation uses or allows."""
    tag_usage = (
        rows.filter(col("org_id").isNotNull())
        .select(
            "org_id",
            "upload_id",
            "received_at",
            explode(array_distinct(split_tags())).alias("tag"),
        )
        .groupBy("org_id", "tag")
        .agg(
            count("*").alias("n_samples"),
            count_distinct("upload_id").alias("n_manifests"),
            F.max("received_at").alias("last_used_at"),
        )
    )
    org_restrictions = organisations.select(
        "org_id", col("tags_file").isNotNull().alias("restricted")
    )
    return (
        tag_usage.join(get_allowed_tags(organisations), ["org_id", "tag"], "full")
        .join(org_restrictions, "org_id", "left")
        .withColumn("allowed", when(col("restricted"), col("n_lines").isNotNull()))
        .fillna(0, ["n_samples", "n_manifests"])
        .select("org_id", "tag", "allowed", "n_samples", "n_manifests", "last_used_at")
    )


def build_folder_inventory(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count each upload's files, bytes, undersized files, and FASTQ or BAM files not referenced by its manifest."""
    referenced_paths = records.select(
        "upload_id",
        explode(array(*ALL_FILE_COLUMNS)).alias("path"),
        lit(True).alias("named"),
    )
    listed_paths = files.select(
        "upload_id", "path", "size_bytes", lit(False).alias("named")
    )
    paths = (
        listed_paths.unionByName(referenced_paths, allowMissingColumns=True)
        .groupBy("upload_id", "path")
        .agg(F.max("size_bytes").alias("size_bytes"), bool_or("named").alias("named"))
    )
    size = col("size_bytes")
    is_reads_file = col("path").endswith(FASTQ_SUFFIX) | col("path").endswith(
        BAM_SUFFIX
    )
    unreferenced_size = when(is_reads_file & ~col("named"), size)
    totals = paths.groupBy("upload_id").agg(
        count(size).alias("n_files"),
        F.sum(size).alias("total_bytes"),
        count_if(size < MIN_FILE_BYTES).alias("n_small"),
        count(unreferenced_size).alias("n_unnamed"),
        F.sum(unreferenced_size).alias("unnamed_bytes"),
    )
    return totals.fillna(0)


def diff_resubmissions(rows: DataFrame) -> DataFrame:
    """Return the cells that changed between consecutive submissions of each sample."""
    sample_key = ["org_id", "batch", "sample_name"]
    order_by = ["received_at", "upload_id"]
    compared_columns = [name for name in CELL_COLUMNS if name not in sample_key]
    submissions = (
        rows.dropna(subset=sample_key)
        .groupBy(*sample_key, *order_by)
        .agg(
            F.min("row_no").alias("row_no"),
            min_by(array(*compared_columns), "row_no").alias("cells"),
        )
    )
    submissions = with_range_blocks(submissions, sample_key, order_by)
    submission_pairs = with_running_aggregate(
        submissions, sample_key, order_by, "previous", struct(*order_by, "cells"), F.max
    )
    cell_pairs = arrays_zip(
        lit(compared_columns).alias("column_name"),
        col("previous.cells").alias("old_value"),
        col("cells").alias("new_value"),
    )
    return (
        submission_pairs.select(
            "upload_id",
            "row_no",
            col("previous.upload_id").alias("previous_upload_id"),
            inline(cell_pairs),
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            "upload_id",
            "row_no",
            "column_name",
            "previous_upload_id",
            "old_value",
            "new_value",
        )
    )


def cluster_resubmissions(manifests: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each manifest to a family: its connected component in the graph of shared file checksums.

    Uploads that share a file are linked to the one with the lowest ID rather than pairwise, so a widely shared
    file adds only one edge per upload.
    """
    uploads = manifests.select("upload_id", "received_at")
    upload_checksums = (
        files.filter(
            (col("size_bytes") >= MIN_FILE_BYTES) & col("checksum").isNotNull()
        )
        .select("upload_id", "checksum")
        .join(uploads, "upload_id", "left_semi")
    )
    links = with_group_aggregates(
        upload_checksums, ["checksum"], ["upload_id"], a=(F.min, col("upload_id"))
    )
    edges = links.select("a", col("upload_id").alias("b")).filter("a != b").distinct()
    upload_components = uploads.join(
        connected_components(edges).toDF("upload_id", "component"), "upload_id", "left"
    )
    arrival_order = struct("received_at", "upload_id")
    families = with_group_aggregates(
        upload_components.withColumn("component", coalesce("component", "upload_id")),
        ["component"],
        ["upload_id"],
        family_id=(F.min, col("upload_id")),
        family_size=(F.sum, lit(1)),
        latest=(F.max, arrival_order),
    )
    return families.select(
        "upload_id",
        "family_id",
        "family_size",
        (arrival_order == col("latest")).alias("is_latest"),
    )
