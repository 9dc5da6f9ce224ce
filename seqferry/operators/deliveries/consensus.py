"""Process the consensus genomes returned by the service, one gzipped FASTA file per sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    count,
    decode,
    instr,
    length,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    substr,
    transform,
    try_divide,
    try_validate_utf8,
    when,
)

from seqferry.functions.gzip_bytes import try_gunzip
from seqferry.functions.http import is_call_successful
from seqferry.operators.deliveries.downloads import CONSENSUS_FILE_TYPE
from seqferry.session import limit_arrow_batch_size
from seqferry.sources.fasta import fasta_records


def needs_new_header() -> Column:
    """Check whether a delivery plan row is a consensus file to be delivered under its local sample name."""
    return (
        (col("file_type") == CONSENSUS_FILE_TYPE)
        & col("use_local_names")
        & col("local_sample_name").isNotNull()
    )


def with_new_header(deliveries: DataFrame) -> DataFrame:
    """Add a ``header`` with the local sample name and GUID, and ``text``, the decompressed ``content`` using it.

    Only the first line is replaced; all other bytes are preserved. ``text`` is null if the row needs no new header
    or its content is invalid or truncated gzip.
    """
    limit_arrow_batch_size(deliveries.sparkSession)
    header = concat(lit(">"), "local_sample_name", lit("|"), "sample_guid")
    decompressed = deliveries.withColumns(
        {"header": header, "text": try_gunzip(when(needs_new_header(), col("content")))}
    )
    # Latin-1 has one character per byte, so this is a byte position regardless of the text's encoding.
    line_end = instr(decode("text", "ISO-8859-1"), "\n")
    body = when(line_end == 0, lit(b"")).otherwise(substr("text", line_end + 1))
    return decompressed.withColumn(
        "text", concat(col("header").cast("binary"), lit(b"\n"), body)
    )


def compute_completeness(output_responses: DataFrame) -> DataFrame:
    """Report whether each sample's latest consensus is readable and how much of the genome was called."""
    limit_arrow_batch_size(output_responses.sparkSession)
    latest = max_by(struct("fetch_id", "content"), struct("fetched_at", "fetch_id"))
    successful_fetches = output_responses.filter(
        is_call_successful() & (col("file_type") == CONSENSUS_FILE_TYPE)
    )
    fasta_text = try_validate_utf8(try_gunzip(col("latest.content")).cast("string"))
    fasta_df = (
        successful_fetches.groupBy("sample_guid")
        .agg(latest.alias("latest"))
        .select("sample_guid", "latest.fetch_id", fasta_text.alias("fasta"))
        .withColumn("readable", col("fasta").isNotNull())
    )
    # Uncalled regions are rare, so extract them in one pass and derive the other counts from them.
    uncalled_regions = regexp_extract_all("bases", lit("[^ACGTacgt]+"), 0)
    gap_lengths = transform(
        regexp_extract_all(array_join("uncalled", " "), lit("[Nn]+"), 0), length
    )
    records = (
        fasta_records(fasta_df, keep_empty=True)
        .withColumn("uncalled", uncalled_regions)
        .withColumn("gaps", gap_lengths)
    )

    def metric_if_readable(aggregate: Column) -> Column:
        return when(col("readable"), coalesce(aggregate, lit(0))).cast("bigint")

    n_bases = F.sum(length("bases"))
    n_called = n_bases - F.sum(length(array_join("uncalled", "")))
    return records.groupBy("sample_guid", "fetch_id", "readable").agg(
        metric_if_readable(count("record_no")).cast("int").alias("n_records"),
        metric_if_readable(n_bases).alias("n_bases"),
        metric_if_readable(n_called).alias("n_called"),
        metric_if_readable(
            F.sum(F.aggregate("gaps", lit(0), lambda acc, gap: acc + gap))
        ).alias("n_missing"),
        metric_if_readable(F.max(array_max("gaps"))).alias("longest_missing"),
        try_divide(n_called, n_bases).alias("called_share"),
    )
