"""Inventory and checksum jobs for a folder tree."""

from pyspark.sql import DataFrame, SparkSession

from seqferry.operators.manifests.reports import build_folder_inventory
from seqferry.operators.submissions.identity import compute_file_digests
from seqferry.sinks.tables import StoredTable
from seqferry.sources.folders import list_files
from seqferry.sources.manifests import parse_manifest_records, read_manifest_files
from seqferry.sources.uploads import assign_files_to_uploads


def build_inventory(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the ``inventory`` table, summarising the files and unreferenced read files of each manifest in a tree."""
    manifests = read_manifest_files(spark, folder)
    stats = build_folder_inventory(
        parse_manifest_records(manifests),
        assign_files_to_uploads(manifests, list_files(spark, folder)),
    )
    inventory = manifests.select("upload_id", "path").join(stats, "upload_id")
    return StoredTable(spark, f"{output}/inventory").replace(inventory)


def digest_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the MD5, SHA-256 and number of copies of every file, regardless of size, to the ``digests`` table."""
    return StoredTable(spark, f"{output}/digests").replace(
        compute_file_digests(list_files(spark, folder), ["path"])
    )
