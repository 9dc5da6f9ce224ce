"""Streaming progress summary for each client run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count_if, struct, when

from seqferry.functions.aggregates import bitmap_bit_mask, bitmap_word_index
from seqferry.operators.deliveries.progress import (
    DECONTAMINATION,
    DOWNLOADING,
    OTHER_ENVELOPE,
    STATE,
    SUBJECT_KEY,
    parse_progress,
)
from seqferry.sinks.tables import SummaryTable
from seqferry.streaming.runner import StreamingTable


def _summarise_runs(partial_aggregates: DataFrame) -> DataFrame:
    envelope = col("envelope")

    def count_with_status(envelope_type: str, status: str) -> Column:
        return count_if((envelope == envelope_type) & (col("last.status") == status))

    subjects = partial_aggregates.groupBy("run_id", *SUBJECT_KEY).agg(
        F.sum(bit_count("bits")).alias("n_lines"),
        F.max("last_at").alias("last_at"),
        F.max("last").alias("last"),
    )
    return subjects.groupBy("run_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(when(envelope == OTHER_ENVELOPE, col("n_lines")).otherwise(0)).alias(
            "n_other"
        ),
        F.max("last_at").alias("last_at"),
        count_with_status(DECONTAMINATION, "started").alias("n_cleaning"),
        count_with_status(DECONTAMINATION, "completed").alias("n_cleaned"),
        count_if(envelope == STATE).alias("n_polled"),
        count_with_status(DOWNLOADING, "success").alias("n_fetched"),
        count_with_status(DOWNLOADING, "failure").alias("n_failed"),
    )


def live_run_progress(progress_lines: DataFrame, output: str) -> StreamingTable:
    """Maintain per-run counts of progress lines, and of files and samples by their latest status.

    State is keyed by sample and file rather than by run alone, so a very long run does not cause skew.
    """
    partial_aggregates = (
        parse_progress(progress_lines)
        .groupBy("run_id", *SUBJECT_KEY, bitmap_word_index("line_no"))
        .agg(
            bit_or(bitmap_bit_mask("line_no")).alias("bits"),
            F.max("written_at").alias("last_at"),
            F.max(struct("line_no", "status")).alias("last"),
        )
    )
    table = SummaryTable(
        partial_aggregates.sparkSession,
        output,
        ["run_id"],
        ["run_id", *SUBJECT_KEY, "word"],
        _summarise_runs,
    )
    return StreamingTable(partial_aggregates, table, output)
