"""Ingest raw files into tables. Input that cannot be loaded goes to ``<output>/quarantine`` with its reason."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from seqferry.functions.kmers import decode_kmer
from seqferry.operators.deliveries.progress import OTHER_ENVELOPE, parse_progress
from seqferry.operators.reads.genome import Genome
from seqferry.session import run_concurrently, materialize
from seqferry.sinks.tables import StoredTable
from seqferry.sources import bam, fasta, fastq
from seqferry.sources.csv_files import unreadable_reason
from seqferry.sources.folders import (
    get_available_files,
    filter_valid_files,
    filter_by_suffix,
)
from seqferry.sources.manifests import CELL_COLUMNS, parse_manifest_rows
from seqferry.sources.mappings import (
    ACCEPTED_LAYOUTS,
    WIDE_COLUMNS,
    parse_mapping_rows,
    detect_mapping_layouts,
)


def _write_with_quarantine(
    output: str, table_name: str, valid_rows: DataFrame, quarantined: DataFrame
) -> list[DataFrame]:
    spark = valid_rows.sparkSession
    return run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output}/{table_name}").replace(valid_rows),
        lambda: StoredTable(spark, f"{output}/quarantine").replace(quarantined),
    )


def ingest_manifests(manifests: DataFrame, output: str) -> DataFrame:
    """Write the rows of all readable manifests to the ``samples`` table and return it."""
    rejected = manifests.withColumn("reason", unreadable_reason()).dropna(
        subset="reason"
    )
    rows = parse_manifest_rows(manifests).select("upload_id", "row_no", *CELL_COLUMNS)
    return _write_with_quarantine(output, "samples", rows, rejected)[0]


def ingest_mappings(mapping_files: DataFrame, output: str) -> DataFrame:
    """Write the rows of all wide and narrow mappings to the ``mappings`` table and return it."""
    rejected = detect_mapping_layouts(mapping_files).filter(
        ~col("shape").isin(*ACCEPTED_LAYOUTS)
    )
    rows = parse_mapping_rows(mapping_files).select(
        "mapping_id", "row_no", "shape", *WIDE_COLUMNS
    )
    return _write_with_quarantine(
        output, "mappings", rows, rejected.withColumnRenamed("shape", "reason")
    )[0]


def ingest_fastq(
    files: DataFrame, output: str, key: Sequence[str] = ("path",)
) -> DataFrame:
    """Write the reads of all valid gzip FASTQ files to the ``reads`` table and return it.

    ``files`` is the folder_files table or a listing from ``list_files``.
    """
    available_files = get_available_files(
        filter_by_suffix(files, fastq.FASTQ_SUFFIX), key
    )
    health = materialize(fastq.fastq_health(available_files, key))
    reads = fastq.fastq_reads(filter_valid_files(available_files, health, key), key)
    return _write_with_quarantine(
        output, "reads", reads, health.filter("state != 'ok'").select(*key, "state")
    )[0]


def ingest_bam(
    files: DataFrame, output: str, key: Sequence[str] = ("path",)
) -> DataFrame:
    """Write the alignments of all valid BAM files to the ``records`` table and return it."""
    available_files = get_available_files(filter_by_suffix(files, bam.BAM_SUFFIX), key)
    health = materialize(bam.bam_health(available_files, key))
    records = bam.bam_records(filter_valid_files(available_files, health, key), key)
    return _write_with_quarantine(
        output, "records", records, health.filter("state != 'ok'").select(*key, "state")
    )[0]


def ingest_fasta(records: DataFrame, output: str) -> DataFrame:
    """Write FASTA records, with uppercased bases and base counts, to the ``records`` table and return it."""
    return StoredTable(records.sparkSession, f"{output}/records").replace(
        fasta.with_base_counts(records)
    )


def ingest_progress(lines: DataFrame, output: str) -> DataFrame:
    """Write the progress events parsed from console lines to the ``events`` table; return all lines, classified."""
    parsed = materialize(parse_progress(lines.distinct()))
    is_other = col("envelope") == OTHER_ENVELOPE
    events, other_lines = _write_with_quarantine(
        output, "events", parsed.filter(~is_other).drop("line"), parsed.filter(is_other)
    )
    return events.unionByName(other_lines.drop("line"))


def index_genomes(genomes: Mapping[int, Sequence[Genome]], output: str) -> DataFrame:
    """Write the canonical k-mers and their occurrence counts, per k and genome, to the ``kmers`` table."""
    occurrences = (
        genome.places(k).withColumn("k", lit(k))
        for k, genomes_for_k in genomes.items()
        for genome in genomes_for_k
    )
    counts = (
        reduce(DataFrame.unionByName, occurrences)
        .groupBy("genome_id", "k", "code")
        .agg(count("*").alias("n_places"))
    )
    index = counts.select(
        "genome_id",
        "k",
        "code",
        decode_kmer(col("code"), col("k")).alias("kmer"),
        "n_places",
    )
    return StoredTable(index.sparkSession, f"{output}/kmers").replace(index)
