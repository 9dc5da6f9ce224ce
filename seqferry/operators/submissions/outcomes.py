"""Derive submission outcomes by joining valid samples to the service's ID grants and upload calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from seqferry.operators.deliveries.status import RELEASED, is_ready, summarise_statuses
from seqferry.operators.manifests.validation import FAILURE
from seqferry.operators.skew import look_up
from seqferry.operators.submissions.calls import (
    UPLOAD_SAMPLE_KEY,
    summarize_finalization_calls,
    get_latest_grants,
    pending_step,
    compute_retry_states,
    sample_count_aggregates,
)

SUBMITTED = "submitted"
# Outcomes of uploads that fail before any file is sent, in pipeline order.
INVALID = "invalid"
NOT_DECONTAMINATED = "not_decontaminated"
NO_IDS = "no_ids"
DUPLICATE_CONTENT = "duplicate_content"
EARLY_OUTCOMES = (INVALID, NOT_DECONTAMINATED, NO_IDS, DUPLICATE_CONTENT)


def with_server_ids(samples: DataFrame, calls: DataFrame) -> DataFrame:
    """Add ``batch_guid``, the ``sample_guid`` granted for the first file's checksum, and an ``id_state``.

    The service assigns IDs by content, so samples with identical files in one manifest are marked ``shared``.
    """
    grants = get_latest_grants(calls)
    batch_ids = grants.select("upload_id", "batch_guid").distinct()
    sample_ids = grants.select(
        "upload_id", col("digest").alias("checksum"), "sample_guid"
    )
    id_state = (
        when(col("batch_guid").isNull(), "no_grant")
        .when(col("sample_guid").isNull(), "unmatched")
        .when(count("*").over(Window.partitionBy(*UPLOAD_SAMPLE_KEY)) > 1, "shared")
        .otherwise("assigned")
    )
    joined = samples.join(sample_ids, ["upload_id", "checksum"], "left").join(
        batch_ids, "upload_id", "left"
    )
    return joined.withColumn("id_state", id_state)


def compute_submission_outcomes(
    records: DataFrame, samples: DataFrame, calls: DataFrame
) -> DataFrame:
    """Compute the ``outcome`` of each manifest in ``records``: the first submission step it has not passed.

    ``samples`` holds the valid manifests' samples, with the ``with_server_ids`` columns and their
    decontamination ``status``.
    """
    id_state = col("id_state")
    early_outcome = (
        when(bool_or(col("status") == FAILURE), NOT_DECONTAMINATED)
        .when(bool_or(id_state.isin("no_grant", "unmatched")), NO_IDS)
        .when(bool_or(id_state == "shared"), DUPLICATE_CONTENT)
    )
    can_upload = col("obstacle").isNull()
    valid_uploads = (
        samples.join(compute_retry_states(calls), UPLOAD_SAMPLE_KEY, "left")
        .groupBy("upload_id", "batch_guid")
        .agg(early_outcome.alias("obstacle"), *sample_count_aggregates())
        .join(summarize_finalization_calls(calls), "upload_id", "left")
        .select(
            "upload_id",
            coalesce("obstacle", pending_step(), lit(SUBMITTED)).alias("outcome"),
            when(can_upload, col("batch_guid")).alias("batch_guid"),
            when(can_upload, col("n_done")).alias("n_uploaded"),
        )
    )
    return (
        records.groupBy("upload_id")
        .agg(count("row_no").alias("n_samples"))
        .join(valid_uploads, "upload_id", "left")
        .fillna({"outcome": INVALID, "n_uploaded": 0})
        .select("upload_id", "outcome", "batch_guid", "n_samples", "n_uploaded")
    )


def compute_funnel(
    manifests: DataFrame, outcomes: DataFrame, samples: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Count each organisation's samples that passed each step, from manifest listing to release."""
    status_counts = (
        look_up(
            samples.select(*UPLOAD_SAMPLE_KEY),
            summarise_statuses(statuses),
            "sample_guid",
            "inner",
        )
        .groupBy("upload_id")
        .agg(
            count_if(is_ready("known_status")).alias("n_processed"),
            count_if(col("known_status") == RELEASED).alias("n_released"),
        )
    )
    outcome = col("outcome")
    is_submitted = col("outcome") == SUBMITTED
    steps = {
        "n_listed": (lit(True), "n_samples"),
        "n_valid": (outcome != INVALID, "n_samples"),
        "n_cleaned": (~outcome.isin(INVALID, NOT_DECONTAMINATED), "n_samples"),
        "n_named": (~outcome.isin(*EARLY_OUTCOMES), "n_samples"),
        "n_submitted": (is_submitted, "n_samples"),
        "n_processed": (is_submitted, "n_processed"),
        "n_released": (is_submitted, "n_released"),
    }
    return (
        outcomes.join(manifests.select("upload_id", "org_id"), "upload_id")
        .join(status_counts, "upload_id", "left")
        .groupBy("org_id")
        .agg(
            *(
                F.sum(when(condition, col(count_col))).alias(name)
                for name, (condition, count_col) in steps.items()
            )
        )
        .fillna(0, list(steps))
    )
