"""Load uploads and their related data from tables or from a folder tree."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    substr,
    when,
)

from seqferry.functions.identifiers import path_id
from seqferry.operators.skew import filter_by_ids
from seqferry.session import materialize, qualify_path
from seqferry.sources import bam, fastq
from seqferry.sources.folders import file_status, parent_folder, get_available_files
from seqferry.sources.manifests import (
    LOCAL_ORG_ID,
    explode_file_paths,
    primary_file_path,
    parse_manifest_rows,
    read_manifest_files,
)
from seqferry.sources.tables import read_table
from seqferry.storage import read_chunks


@dataclass(frozen=True)
class Uploads:
    """Manifests, the files in their folders and the reference data, as DataFrames modelled on the input tables.

    Reads are by far the largest dataset, so they are loaded on demand: ``fastq_reads`` and ``bam_records`` take
    a DataFrame of ``library_id`` values and return only those libraries.
    """

    manifests: DataFrame
    files: DataFrame
    countries: DataFrame
    organisations: DataFrame
    fastq_reads: Callable[[DataFrame], DataFrame]
    bam_records: Callable[[DataFrame], DataFrame]

    @property
    def spark(self) -> SparkSession:
        return self.manifests.sparkSession

    @property
    def has_raw_files(self) -> bool:
        """Whether the reads are still in raw, possibly corrupt files rather than already parsed into tables."""
        return "uri" in self.files.columns

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Uploads":
        def load_table(name: str) -> DataFrame:
            return read_table(spark, data_dir, name)

        return cls(
            manifests=load_table("manifests"),
            files=load_table("folder_files"),
            countries=load_table("countries"),
            organisations=load_table("organisations"),
            fastq_reads=lambda ids: filter_by_ids(load_table("fastq_reads"), ids),
            bam_records=lambda ids: filter_by_ids(load_table("bam_records"), ids),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        location: str,
        countries: DataFrame,
        received_at: datetime | None = None,
        uploaded_by: str | None = None,
        organisation: str | None = None,
    ) -> "Uploads":
        """Load uploads with ``read_manifest_files``. File paths are relative to each manifest's folder."""
        return cls.beside(
            read_manifest_files(spark, location, received_at, uploaded_by),
            countries,
            organisation,
        )

    @classmethod
    def beside(
        cls, manifests: DataFrame, countries: DataFrame, organisation: str | None = None
    ) -> "Uploads":
        """Build uploads from manifests, resolving their read files relative to each manifest's ``uri``."""
        files = _get_referenced_files(manifests)

        def make_library_reader(
            is_bam: bool, read_fn: Callable
        ) -> Callable[[DataFrame], DataFrame]:
            def read_libraries(ids: DataFrame) -> DataFrame:
                key = ["library_id"] if is_bam else ["library_id", "mate"]
                library_files = files.filter((col("column") == "bam") == is_bam).join(
                    ids, "library_id", "left_semi"
                )
                return read_fn(
                    materialize(
                        get_available_files(
                            library_files.select(*key, "uri", "size_bytes"), key
                        )
                    ),
                    key,
                )

            return read_libraries

        organisations = manifests.sparkSession.range(1, numPartitions=1).select(
            lit(LOCAL_ORG_ID).cast("bigint").alias("org_id"),
            lit(organisation).cast("string").alias("org_name"),
            lit(None).cast("string").alias("tags_file"),
        )
        return cls(
            manifests=manifests,
            files=files,
            countries=countries,
            organisations=organisations,
            fastq_reads=make_library_reader(False, fastq.fastq_reads),
            bam_records=make_library_reader(True, bam.bam_records),
        )

    def with_faults(self, samples: DataFrame) -> DataFrame:
        """Add ``faults``: the ``path`` and ``state`` of each invalid file in a sample's library, or null if none.

        Only libraries without faults may be loaded.
        """
        if not self.has_raw_files:
            return samples.withColumn(
                "faults", lit(None).cast("array<struct<path: string, state: string>>")
            )
        join_keys = ["upload_id", "library_id"]
        is_bam = col("column") == "bam"
        files = self.files.join(samples, join_keys, "left_semi")
        health = fastq.fastq_health(
            get_available_files(files.filter(~is_bam), ["uri"]), ["uri"]
        ).select("uri", "state")
        health = health.union(
            bam.bam_health(
                get_available_files(files.filter(is_bam), ["uri"]), ["uri"]
            ).select("uri", "state")
        )
        invalid_by_library = files.join(health.filter("state != 'ok'"), "uri").groupBy(
            *join_keys
        )
        faults = invalid_by_library.agg(
            sort_array(collect_set(struct("path", "state"))).alias("faults")
        )
        return samples.join(materialize(faults), join_keys, "left")

    def with_manifests(self, manifests: DataFrame) -> "Uploads":
        return replace(self, manifests=manifests)

    def for_commands(self, *commands: str) -> "Uploads":
        """Filter to uploads submitted with one of the given commands."""
        return self.with_manifests(
            self.manifests.filter(col("command").isin(*commands))
        )

    def with_own_files(self) -> "Uploads":
        """Drop files that belong to other uploads, so joins with the manifests do not shuffle them needlessly."""
        return replace(
            self, files=filter_by_ids(self.files, self.manifests.select("upload_id"))
        )

    def with_tags_file(self, location: str | None) -> "Uploads":
        """Override every organisation's allowed tags with those in the given file, one tag per line."""
        if location is None:
            return self
        tags = b"".join(read_chunks(qualify_path(self.spark, location))).decode()
        manifests = self.manifests.fillna(LOCAL_ORG_ID, ["org_id"])
        uploader_orgs = (
            manifests.select("org_id")
            .distinct()
            .join(self.organisations, "org_id", "left")
        )
        return replace(
            self,
            manifests=manifests,
            organisations=uploader_orgs.withColumn("tags_file", lit(tags)),
        )


def _get_referenced_files(manifests: DataFrame) -> DataFrame:
    """Return the files referenced by each manifest that exist within that manifest's folder."""
    folders = manifests.select("upload_id", parent_folder("uri").alias("folder"))
    file_paths = explode_file_paths(parse_manifest_rows(manifests)).join(
        folders, "upload_id"
    )
    second_file = when(col("layout") == "paired", col("fastq2"))
    referenced = file_paths.filter(~col("path").rlike(r"(?:\A|/)\.\.(?:/|\z)")).select(
        "upload_id",
        "path",
        "column",
        concat("folder", "path").alias("uri"),
        path_id("folder", primary_file_path(), second_file).alias("library_id"),
        expr(
            "CASE column WHEN 'fastq1' THEN 1 WHEN 'fastq2' THEN 2 ELSE 0 END AS mate"
        ),
    )
    with_status = referenced.withColumn("status", file_status(col("uri"))).select(
        *referenced.columns, "status.*"
    )
    return materialize(with_status).filter("size_bytes IS NOT NULL")


def assign_files_to_uploads(manifests: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Assign the files in a ``list_files`` result to uploads, given manifests read from the same folder tree.

    A file is assigned to every manifest that references it. An unreferenced file is assigned only to the first
    manifest in the nearest ancestor folder that has one, so multiple manifests in a folder do not duplicate it.
    """
    referenced = _get_referenced_files(manifests)
    folder_owners = manifests.groupBy(parent_folder("uri").alias("folder")).agg(
        min_by("upload_id", "uri").alias("upload_id")
    )
    unreferenced = file_listing.join(
        referenced.select("uri").union(manifests.select("uri")), "uri", "left_anti"
    )
    ancestor_folders = expr(
        "transform(sequence(1, regexp_count(uri, '/')), n -> substring_index(uri, '/', n) || '/')"
    )
    assigned_by_folder = (
        unreferenced.select(
            "uri", "size_bytes", explode(ancestor_folders).alias("folder")
        )
        .join(folder_owners, "folder")
        .groupBy("uri", "size_bytes")
        .agg(
            F.max(struct(length("folder").alias("length"), "upload_id")).alias("owner")
        )
        .select(
            "owner.upload_id",
            substr("uri", col("owner.length") + 1).alias("path"),
            "size_bytes",
        )
    )
    return referenced.select("upload_id", "path", "size_bytes").unionByName(
        assigned_by_folder
    )
