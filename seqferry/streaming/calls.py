"""Track upload state from the stream of service calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from seqferry.functions.http import is_call_successful
from seqferry.operators.submissions.calls import (
    UPLOAD_SAMPLE_KEY,
    batch_states,
    compute_retry_states,
    with_batch_guid,
)
from seqferry.sinks.tables import StoredTable, SummaryTable
from seqferry.streaming.runner import StreamingTable


def stream_retry_states(calls: DataFrame, output: str) -> StreamingTable:
    """Track whether each sample's upload is complete, due for a retry or out of retries."""
    return StreamingTable(
        compute_retry_states(calls),
        StoredTable(calls.sparkSession, f"{output}/table", UPLOAD_SAMPLE_KEY),
        output,
    )


def stream_batch_states(calls: DataFrame, output: str) -> StreamingTable:
    """Track the progress of each batch. A newer batch GUID grant supersedes an older one, so a state can regress.

    The stream keeps only the latest call per grouping key, which is all that a batch's state depends on. The
    states of changed batches are then recomputed with the same code as the batch job.
    """
    group_keys = [
        "upload_id",
        "kind",
        "sample_guid",
        "mate",
        "round_no",
        "ok",
        "grants",
    ]
    call = struct(
        "called_at",
        "call_id",
        "http_status",
        when(col("grants"), col("body")).alias("body"),
    )
    flagged_calls = with_batch_guid(calls).withColumns(
        {"ok": is_call_successful(), "grants": col("batch_guid").isNotNull()}
    )
    latest_calls = flagged_calls.groupBy(*group_keys).agg(F.max(call).alias("call"))
    table = SummaryTable(
        calls.sparkSession, output, ["upload_id"], group_keys, batch_states
    )
    return StreamingTable(latest_calls.select(*group_keys, "call.*"), table, output)
