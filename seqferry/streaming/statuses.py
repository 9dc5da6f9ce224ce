"""Streaming views over status poll replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit, struct, when

from seqferry.functions.aggregates import bitmap_bit_mask, bitmap_word_index
from seqferry.functions.http import (
    HTTP_UNAUTHORISED,
    is_call_successful,
    is_service_failure,
)
from seqferry.operators.deliveries.downloads import CONSENSUS_FILE_TYPE
from seqferry.operators.deliveries.status import (
    decode_replies,
    is_ready,
    get_latest_replies,
    may_be_ready,
)
from seqferry.sinks.tables import DELETED_COLUMN, StoredTable, SummaryTable
from seqferry.streaming.runner import StreamingTable

# An hour with fewer replies has too little data to be flagged as an outage.
MIN_OUTAGE_REPLIES = 5


def live_statuses(status_replies: DataFrame, output: str) -> StreamingTable:
    """Maintain the latest reply for each sample. A late-arriving older reply never overwrites a newer one."""
    latest = get_latest_replies(decode_replies(status_replies)).withColumn(
        "ready", is_ready()
    )
    return StreamingTable(
        latest,
        StoredTable(latest.sparkSession, f"{output}/table", ["sample_guid"]),
        output,
    )


def live_service_health(status_replies: DataFrame, output: str) -> StreamingTable:
    """Count replies, auth failures, service failures and late arrivals per polling hour, deduplicated by reply id."""
    metric_conditions = {
        "n_replies": lit(True),
        "n_unauthorised": col("http_status") == HTTP_UNAUTHORISED,
        "n_faults": is_service_failure(),
        "n_late": expr("logged_at > polled_at + INTERVAL 1 HOUR"),
    }
    # Avoid date_trunc, which would convert through the session time zone.
    hour_start = expr(
        "CAST(date(polled_at) AS timestamp_ntz) + make_dt_interval(0, hour(polled_at)) AS hour_start"
    )
    bitmaps = status_replies.groupBy(hour_start, bitmap_word_index("reply_id")).agg(
        *(
            bit_or(when(condition, bitmap_bit_mask("reply_id")).otherwise(0)).alias(
                name
            )
            for name, condition in metric_conditions.items()
        )
    )

    def summarise_hours(bitmap_words: DataFrame) -> DataFrame:
        hourly_counts = bitmap_words.groupBy("hour_start").agg(
            *(F.sum(bit_count(name)).alias(name) for name in metric_conditions)
        )
        return hourly_counts.selectExpr(
            "*",
            f"n_replies >= {MIN_OUTAGE_REPLIES} AND 2 * n_faults >= n_replies AS outage",
        )

    table = SummaryTable(
        bitmaps.sparkSession,
        output,
        ["hour_start"],
        ["hour_start", "word"],
        summarise_hours,
    )
    return StreamingTable(bitmaps, table, output)


def stream_download_queue(
    status_replies: DataFrame, output_replies: DataFrame, output: str
) -> StreamingTable:
    """Maintain the queue of ready samples whose consensus has not been fetched, with their failed attempt counts.

    The two streams are unioned and aggregated rather than joined, so neither side has to be buffered.
    """
    # A reply that cannot be ready dequeues its sample regardless of content, so skip parsing and treat it as unknown.
    replies = status_replies.withColumn("body", when(may_be_ready(), col("body")))
    polls = decode_replies(replies).select(
        "sample_guid", struct("polled_at", "reply_id", "status").alias("reply")
    )
    fetches = output_replies.filter(col("file_type") == CONSENSUS_FILE_TYPE).select(
        "sample_guid",
        bitmap_word_index("fetch_id"),
        bitmap_bit_mask("fetch_id").alias("bits"),
        is_call_successful().alias("fetched"),
        "fetched_at",
    )
    max_exprs = [F.max(name).alias(name) for name in ("reply", "fetched", "fetched_at")]
    events = polls.unionByName(fetches, allowMissingColumns=True)
    partial_aggregates = events.groupBy("sample_guid", "word").agg(
        *max_exprs, bit_or("bits").alias("bits")
    )

    def summarise_samples(partial_aggregates: DataFrame) -> DataFrame:
        samples = partial_aggregates.groupBy("sample_guid").agg(
            *max_exprs, F.sum(bit_count("bits")).alias("n_failed")
        )
        is_queued = is_ready("reply.status").eqNullSafe(True) & ~col(
            "fetched"
        ).eqNullSafe(True)
        return samples.fillna(0, ["n_failed"]).select(
            "sample_guid",
            "reply.status",
            "reply.polled_at",
            "n_failed",
            col("fetched_at").alias("last_failed_at"),
            (~is_queued).alias(DELETED_COLUMN),
        )

    table = SummaryTable(
        partial_aggregates.sparkSession,
        output,
        ["sample_guid"],
        ["sample_guid", "word"],
        summarise_samples,
    )
    return StreamingTable(partial_aggregates, table, output)
