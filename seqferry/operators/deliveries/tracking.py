"""Track samples across the call log, the status polls and the labs' mappings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    make_dt_interval,
    struct,
    when,
)

from seqferry.operators.deliveries.status import is_ready, summarise_statuses
from seqferry.operators.ordering import with_running_aggregate, with_range_blocks
from seqferry.operators.skew import look_up
from seqferry.operators.submissions.calls import (
    summarize_finalization_calls,
    get_granted_samples,
    compute_retry_states,
)

STALLED_AFTER_HOURS = 48


def _completed_batch_samples(calls: DataFrame) -> DataFrame:
    """Return the uploaded samples of completed batches, with the completion time as ``marked_at``."""
    uploaded_samples = compute_retry_states(calls).filter(col("state") == "done")
    completed_batches = summarize_finalization_calls(calls).filter(
        col("marked_at").isNotNull()
    )
    return uploaded_samples.join(completed_batches, "upload_id").select(
        "upload_id", "sample_guid", "marked_at"
    )


def _seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between two NTZ timestamps; ``timestampdiff`` would apply the session time zone."""
    return (end - start).cast("bigint")


def compute_turnaround(calls: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute statistics on the time from batch completion to a sample's first ready poll, by completion day.

    Completions and polls are unioned into one timeline per sample, and each completion is matched to the next
    ready poll. Exact quantiles are computed from a per-second histogram of wait times rather than from sample rows.
    """
    completions = _completed_batch_samples(calls).selectExpr(
        "sample_guid", "marked_at AS at", "false AS is_poll", "upload_id"
    )
    ready_polls = (
        statuses.filter(is_ready())
        .selectExpr("sample_guid", "polled_at AS at", "true AS is_poll")
        .distinct()
    )
    partition_by = ["sample_guid"]
    order_by = ["at", "is_poll", "upload_id"]
    event_time = col("at")
    timeline = with_range_blocks(
        completions.unionByName(ready_polls, allowMissingColumns=True),
        partition_by,
        order_by,
    )
    wait_histogram = (
        with_running_aggregate(
            timeline,
            partition_by,
            order_by,
            "ready_at",
            when(col("is_poll"), event_time),
            F.min,
            backwards=True,
        )
        .filter("NOT is_poll")
        .groupBy(
            event_time.cast("date").alias("mark_day"),
            _seconds_between(event_time, col("ready_at")).alias("wait"),
        )
        .agg(count("*").alias("n"), count("ready_at").alias("n_ready"))
    )
    day_window = Window.partitionBy("mark_day")
    ready_count = F.sum("n_ready")
    ranked = wait_histogram.withColumns(
        {
            "rank": ready_count.over(day_window.orderBy("wait")),
            "total": ready_count.over(day_window),
        }
    )
    return ranked.groupBy("mark_day").agg(
        F.sum("n").alias("n_samples"),
        ready_count.alias("n_ready"),
        expr("min(wait) FILTER (WHERE rank * 2 >= total) AS median_s"),
        expr("min(wait) FILTER (WHERE rank * 10 >= total * 9) AS p90_s"),
        F.max("wait").alias("max_s"),
    )


def find_stalled_samples(
    calls: DataFrame, statuses: DataFrame, threshold_hours: int = STALLED_AFTER_HOURS
) -> DataFrame:
    """Return samples submitted more than ``threshold_hours`` before the latest poll and not known to be ready."""
    latest_poll_at = col("now")
    marked_at = col("marked_at")
    overdue = (
        _completed_batch_samples(calls)
        .withColumn("now", statuses.select(F.max("polled_at")).scalar())
        .filter(
            marked_at + make_dt_interval(hours=lit(threshold_hours)) < latest_poll_at
        )
    )
    reason = (
        when(col("polled_at").isNull(), "never_polled")
        .when(col("known_status").isNull(), "no_answer")
        .when(~is_ready("known_status"), "still_uploaded")
    )
    return (
        look_up(overdue, summarise_statuses(statuses), "sample_guid")
        .filter(reason.isNotNull())
        .select(
            "upload_id",
            "sample_guid",
            "marked_at",
            reason.alias("reason"),
            col("polled_at").alias("last_polled_at"),
            floor(_seconds_between(marked_at, latest_poll_at) / 3600).alias(
                "waiting_hours"
            ),
        )
    )


def reconcile_mappings(mapped_samples: DataFrame, calls: DataFrame) -> DataFrame:
    """Match each mapping row to the upload that was granted its sample name, and report any discrepancy."""
    first_grant = F.min(struct("upload_id", "batch_guid", "state"))
    grants = (
        get_granted_samples(calls)
        .groupBy("sample_guid")
        .agg(first_grant.alias("given"))
    )
    first_row_no = F.min("row_no").over(Window.partitionBy("mapping_id", "sample_guid"))
    mapping_rows = mapped_samples.withColumnRenamed(
        "assigned_sample_name", "sample_guid"
    ).withColumn("first_row", first_row_no)
    return look_up(mapping_rows, grants, "sample_guid").selectExpr(
        "mapping_id",
        "row_no",
        "sample_guid",
        "given.upload_id",
        """CASE WHEN sample_guid IS NULL THEN 'no_name'
            WHEN row_no > first_row THEN 'repeated'
            WHEN given IS NULL THEN 'not_granted'
            WHEN assigned_batch != given.batch_guid THEN 'wrong_batch'
            WHEN given.state IS DISTINCT FROM 'done' THEN 'not_uploaded'
            ELSE 'ok' END AS finding""",
    )
