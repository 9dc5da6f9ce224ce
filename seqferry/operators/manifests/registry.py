"""The persistent sample registry, consolidated across all valid manifests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    max_by,
    struct,
    unix_date,
    weekday,
)

from seqferry.sources.manifests import SINGLE_PLATFORM, split_tags

SAMPLE_KEY_COLUMNS = ("org_id", "batch", "sample_name")
TREND_WEEKS = 4

_DETAIL_COLUMNS = (
    "upload_id",
    "control",
    "country",
    "region",
    "instrument_platform",
    "collection_date",
    "tags",
)


def build_registry_entries(valid_samples: DataFrame) -> DataFrame:
    """Project samples from valid manifests onto the registry columns, dropping those without an organisation."""
    return (
        valid_samples.filter(col("org_id").isNotNull())
        .withColumns(
            {"collection_date": col("collected_at").cast("date"), "tags": split_tags()}
        )
        .select(*SAMPLE_KEY_COLUMNS, *_DETAIL_COLUMNS, "received_at")
    )


def summarise_entries(entries: DataFrame) -> DataFrame:
    """Return one row per sample with its latest upload's details, first and last seen times, and upload count."""
    summary = entries.groupBy(*SAMPLE_KEY_COLUMNS).agg(
        max_by(struct(*_DETAIL_COLUMNS), struct("received_at", "upload_id")).alias(
            "latest"
        ),
        F.min("received_at").alias("first_seen_at"),
        F.max("received_at").alias("last_seen_at"),
        count("*").alias("n_uploads"),
    )
    return summary.select(
        *SAMPLE_KEY_COLUMNS, "latest.*", "first_seen_at", "last_seen_at", "n_uploads"
    )


def compute_weekly_counts(registry: DataFrame) -> DataFrame:
    """Count non-control samples by country and collection week, with mean delay and a rolling four-week total."""
    collection_date = col("collection_date")
    weekly_counts = (
        registry.filter(col("control").isNull())
        .groupBy(
            "country",
            date_sub(collection_date, weekday(collection_date)).alias("week_start"),
        )
        .agg(
            count("*").alias("n_samples"),
            count_if(col("instrument_platform") == SINGLE_PLATFORM).alias("n_nanopore"),
            count_distinct("org_id").alias("n_orgs"),
            avg(datediff(col("first_seen_at").cast("date"), collection_date)).alias(
                "mean_delay_days"
            ),
        )
    )
    rolling_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (TREND_WEEKS - 1), 0)
    )
    return weekly_counts.withColumn(
        "n_four_weeks", F.sum("n_samples").over(rolling_window)
    )


def find_duplicate_content(samples: DataFrame) -> DataFrame:
    """Find checksums submitted under more than one sample name, given samples with their first file's checksum."""
    checksum_stats = (
        samples.filter(col("checksum").isNotNull())
        .groupBy("checksum")
        .agg(
            count("*").alias("n_samples"),
            count_distinct("sample_name").alias("n_names"),
            count_distinct("upload_id").alias("n_manifests"),
            F.min(struct("received_at", "upload_id", "row_no", "sample_name")).alias(
                "first"
            ),
        )
    )
    return checksum_stats.filter("n_names > 1").selectExpr(
        "checksum",
        "n_samples",
        "n_names",
        "n_manifests",
        "n_samples > n_manifests AS within_manifest",
        "first.upload_id AS first_upload_id",
        "first.sample_name AS first_sample_name",
    )
