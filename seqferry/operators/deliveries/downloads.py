"""Plan the output file deliveries for each request from its mapping and the sample statuses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    max_by,
    octet_length,
    size,
    struct,
    when,
)

from seqferry.functions.file_names import output_file_name
from seqferry.functions.http import is_call_successful
from seqferry.operators.deliveries.status import UNKNOWN, is_ready, get_latest_replies
from seqferry.operators.skew import look_up

# Output types the service produces for each sample; the first is the default when ``file_types`` is null.
FILE_TYPES = ("fasta", "json", "bam", "vcf")
CONSENSUS_FILE_TYPE = FILE_TYPES[0]
DOWNLOADED_COLUMNS = tuple(f"{file_type}_downloaded" for file_type in FILE_TYPES)

MAPPING_ROW_KEY = ["mapping_id", "row_no"]


def with_status(mapped_samples: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add each mapped sample's latest ``status``, its poll time and whether its outputs are ``ready``."""
    samples = mapped_samples.withColumn("sample_guid", col("assigned_sample_name"))
    samples = look_up(
        samples, get_latest_replies(statuses).drop("reply_id"), "sample_guid"
    )
    return samples.fillna(UNKNOWN, ["status"]).withColumn("ready", is_ready())


def _requested_types() -> Column:
    return array_distinct(coalesce("file_types", array(lit(CONSENSUS_FILE_TYPE))))


def rejection_reason() -> Column:
    """Return the reason a request with an accepted mapping is rejected, or null if it can be served."""
    has_unknown_type = size(array_except(_requested_types(), lit(list(FILE_TYPES)))) > 0
    missing_local_names = (col("shape") == "narrow") & col("use_local_names")
    return when(has_unknown_type, "unknown_file_type").when(
        missing_local_names, "no_local_names"
    )


def get_served_outputs(output_replies: DataFrame) -> DataFrame:
    """Aggregate successful replies by sample and file type: first served time, and latest ``fetch_id`` and size.

    File contents are excluded; ``with_content`` joins them later for only the deliveries that need them.
    """
    content_size = coalesce(octet_length("content"), lit(0)).cast("bigint")
    fetch_order = struct("fetched_at", "fetch_id")
    return (
        output_replies.filter(is_call_successful())
        .groupBy("sample_guid", "file_type")
        .agg(
            F.min("fetched_at").alias("first_served_at"),
            F.max(fetch_order)["fetch_id"].alias("fetch_id"),
            max_by(content_size, fetch_order).alias("n_bytes"),
        )
    )


def with_content(deliveries: DataFrame, output_replies: DataFrame) -> DataFrame:
    """Join the file ``content`` to each planned delivery on ``fetch_id``.

    Deduplicating replies after the join also redistributes the deliveries of a hot file across partitions.
    """
    contents = output_replies.filter(is_call_successful()).select("fetch_id", "content")
    return deliveries.join(contents, "fetch_id").dropDuplicates(
        [*MAPPING_ROW_KEY, "file_type"]
    )


def plan_deliveries(samples: DataFrame, output_replies: DataFrame) -> DataFrame:
    """Return one row per sample (from ``with_status``) and requested file type, excluding rejected requests.

    Each row has the ``file_name``, the ``action`` to take, and whether the file was ultimately ``downloaded``.
    A request with an empty list of file types yields one row per sample, with a null ``file_type``.
    """
    guid = col("sample_guid")
    base_name = coalesce(when(col("use_local_names"), col("local_sample_name")), guid)
    requested = samples.filter(rejection_reason().isNull()).select(
        "*", explode_outer(_requested_types()).alias("file_type")
    )
    action = expr(
        "CASE WHEN first_served_at < requested_at THEN 'done' WHEN ready THEN 'fetch' ELSE 'wait' END"
    )
    return look_up(
        requested, get_served_outputs(output_replies), ["sample_guid", "file_type"]
    ).withColumns(
        {
            "file_name": when(
                guid.isNotNull(), output_file_name(base_name, col("file_type"))
            ),
            "action": action,
            "downloaded": (action != "wait") & col("fetch_id").isNotNull(),
        }
    )


def flag_name_collisions(plan: DataFrame) -> DataFrame:
    """Add ``name_clash``: true if the mapping assigns the same file name to more than one sample."""
    file_name_window = Window.partitionBy("mapping_id", "file_name")
    is_unique = (
        F.min("sample_guid")
        .over(file_name_window)
        .eqNullSafe(F.max("sample_guid").over(file_name_window))
    )
    return plan.withColumn("name_clash", ~is_unique)


def flag_last_writer(deliveries: DataFrame) -> DataFrame:
    """Add ``wins``: true for the last row per mapping and file name (last write wins)."""
    last_row_no = F.max("row_no").over(Window.partitionBy("mapping_id", "file_name"))
    return deliveries.withColumn("wins", col("row_no") == last_row_no)


def summarise_downloads(plan: DataFrame, *detail_columns: str) -> DataFrame:
    """Aggregate the plan by mapping row: a success flag per file type, the delivered files and their total bytes."""
    file_type = col("file_type")
    downloaded = col("downloaded")
    file_names = [
        F.max(when(downloaded & (file_type == type_name), col("file_name")))
        for type_name in FILE_TYPES
    ]
    return plan.groupBy(*MAPPING_ROW_KEY, "sample_guid", "status", *detail_columns).agg(
        *(
            bool_or(when(file_type == type_name, downloaded)).alias(
                f"{type_name}_downloaded"
            )
            for type_name in FILE_TYPES
        ),
        array_compact(array(*file_names)).alias("files"),
        F.sum(when(downloaded, col("n_bytes")).otherwise(0)).alias("n_bytes"),
    )
