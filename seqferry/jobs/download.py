"""The status and download commands. Logged replies replace calls to the service, so there is no network access.

Each request gets a folder ``<mapping_id>``. Requests that cannot be served are listed in the
``rejected`` table with their reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, md5, octet_length, struct, when

from seqferry.functions.file_names import build_relative_path
from seqferry.functions.gzip_bytes import gzip
from seqferry.operators.deliveries import downloads
from seqferry.operators.deliveries.consensus import needs_new_header, with_new_header
from seqferry.operators.deliveries.progress import (
    DOWNLOADING,
    STATE,
    format_progress_line,
)
from seqferry.operators.deliveries.status import decode_replies
from seqferry.session import run_concurrently, materialize, qualify_path
from seqferry.sinks.files import IfExists, is_file_missing, write_files, write_lines
from seqferry.sinks.mappings import write_mappings
from seqferry.sinks.tables import StoredTable
from seqferry.sources.mappings import (
    ACCEPTED_LAYOUTS,
    WIDE_COLUMNS,
    parse_mapping_rows,
    detect_mapping_layouts,
)


def _write_rejected_mappings(
    mapping_files: DataFrame, output: str, *extra_reasons: Column
) -> None:
    reason = coalesce(
        when(~col("shape").isin(*ACCEPTED_LAYOUTS), col("shape")), *extra_reasons
    )
    rejected = (
        detect_mapping_layouts(mapping_files)
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .drop("shape")
    )
    StoredTable(mapping_files.sparkSession, f"{output}/rejected").replace(rejected)


def _write_progress(
    df: DataFrame, file_name: str, position: Column, line: Column, output: str
) -> None:
    path = build_relative_path("mapping_id", file_name)
    write_lines(
        df.select(path.alias("path"), position.alias("position"), line.alias("line")),
        output,
    )


def plan_downloads(
    mapping_files: DataFrame, status_replies: DataFrame, output_replies: DataFrame
) -> DataFrame:
    """Build the delivery plan for all requests; see ``downloads.plan_deliveries``."""
    samples = downloads.with_status(
        parse_mapping_rows(mapping_files), decode_replies(status_replies)
    )
    return downloads.plan_deliveries(samples, output_replies)


def check_status(
    mapping_files: DataFrame, status_replies: DataFrame, output: str
) -> DataFrame:
    """Return the current status of every mapped sample, and write it to ``state.jsonl`` and ``status.csv``."""
    samples = materialize(
        downloads.with_status(
            parse_mapping_rows(mapping_files), decode_replies(status_replies)
        )
    )
    line = format_progress_line(STATE, sample="sample_guid", status="status")
    run_concurrently(
        samples.sparkSession,
        lambda: _write_rejected_mappings(mapping_files, output),
        lambda: _write_progress(samples, "state.jsonl", col("row_no"), line, output),
        lambda: write_mappings(
            samples, build_relative_path("mapping_id", "status.csv"), output, ["status"]
        ),
    )
    return samples


def _write_deliveries(plan: DataFrame, output_replies: DataFrame, output: str) -> int:
    files = downloads.flag_last_writer(plan.filter("downloaded")).filter("wins")
    files = files.withColumn(
        "path", build_relative_path("mapping_id", col("file_name"))
    )
    missing_files = materialize(
        files.filter(
            is_file_missing(col("path"), qualify_path(plan.sparkSession, output))
        )
    )
    rewritten = with_new_header(downloads.with_content(missing_files, output_replies))
    return write_files(
        rewritten.withColumn("content", coalesce(gzip(col("text")), "content")),
        output,
        IfExists.KEEP,
    )


def download(
    mapping_files: DataFrame,
    status_replies: DataFrame,
    output_replies: DataFrame,
    output: str,
    file_types: Sequence[str] | None = None,
    use_local_names: bool | None = None,
) -> DataFrame:
    """Write the outputs of all ready samples and return the downloaded file types for each mapping row.

    ``file_types`` and ``use_local_names``, if given, override the settings of every request. With local names, a
    consensus header is rewritten to include both names; a file that is not valid gzip is written unchanged. Each
    folder also gets ``progress.jsonl`` and ``downloads.csv``. A restart delivers only the missing files.
    """
    if file_types is not None:
        mapping_files = mapping_files.withColumn(
            "file_types", lit(list(file_types)).cast("array<string>")
        )
    if use_local_names is not None:
        mapping_files = mapping_files.withColumn(
            "use_local_names", lit(use_local_names)
        )
    plan = materialize(plan_downloads(mapping_files, status_replies, output_replies))
    summary = downloads.summarise_downloads(plan, "shape", *WIDE_COLUMNS)

    fetches = plan.filter("action = 'fetch' AND file_type IS NOT NULL")
    fetch_status = when(col("downloaded"), "success").otherwise("failure")
    line = format_progress_line(
        DOWNLOADING, sample="sample_guid", file_type="file_type", status=fetch_status
    )
    added_columns = ["status", *downloads.DOWNLOADED_COLUMNS]
    run_concurrently(
        plan.sparkSession,
        lambda: _write_deliveries(plan, output_replies, output),
        lambda: _write_rejected_mappings(
            mapping_files, output, downloads.rejection_reason()
        ),
    )
    # Report success only after the files have been written.
    run_concurrently(
        plan.sparkSession,
        lambda: _write_progress(
            fetches, "progress.jsonl", struct("file_type", "row_no"), line, output
        ),
        lambda: write_mappings(
            summary,
            build_relative_path("mapping_id", "downloads.csv"),
            output,
            added_columns,
        ),
    )
    return summary.drop("shape", *WIDE_COLUMNS)


def rewrite_consensus_files(
    plan: DataFrame, output_replies: DataFrame, output: str
) -> DataFrame:
    """Write each consensus that the plan delivers under a local name with its new header; return per-file stats."""
    consensus_files = downloads.flag_last_writer(
        plan.filter(col("downloaded") & needs_new_header())
    )
    text = col("text")
    rewritten = with_new_header(
        downloads.with_content(materialize(consensus_files), output_replies)
    ).select(
        *downloads.MAPPING_ROW_KEY,
        "fetch_id",
        "file_name",
        "header",
        octet_length(text).cast("bigint").alias("text_bytes"),
        md5(text).alias("text_md5"),
        gzip(when(col("wins"), text)).alias("content"),
    )
    rewritten = materialize(rewritten)
    files = rewritten.dropna(subset="content").withColumn(
        "path", build_relative_path("mapping_id", col("file_name"))
    )
    write_files(files, output)
    return rewritten.drop("content")
