"""Queries over read files, reads, alignments and genomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seqferry.jobs.filter_reads import export_clean_fastq, filter_fastq_files
from seqferry.jobs.ingest import index_genomes, ingest_bam, ingest_fastq
from seqferry.operators import models
from seqferry.operators.reads import alignments, reports, similarity, sketches
from seqferry.operators.reads.aligned_filter import classify_by_alignment
from seqferry.operators.reads.host import HOST_K, host_leaks, screen_for_host
from seqferry.operators.reads.rescue import rescue_reads
from seqferry.operators.reads.target_filter import (
    DEFAULT_SETTINGS,
    READ_KEY,
    classify_reads,
    kept_reads,
)
from seqferry.operators.submissions import identity
from seqferry.plans.genomes import load_host_genome, load_target_genome
from seqferry.session import new_scratch_dir, repartition_if_small
from seqferry.sources import bam, fasta, fastq
from seqferry.sources.folders import get_available_files, filter_by_suffix
from seqferry.sources.tables import read_table

FILE_KEY = ("upload_id", "path")
SWEEP_KS = (13, 15, 21, 31)
SWEEP_MIN_BASES = (30, 50, 100)
LENGTH_PERCENTILES = (5, 25, 50, 75, 95, 99)
# One in this many libraries is held out of training to evaluate the origin model.
ORIGIN_HOLDOUT_MODULUS = 5


def _load_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fastq_reads")


def _load_classified_reads(
    spark: SparkSession, data_dir: str, *carry: str
) -> DataFrame:
    return classify_reads(
        _load_reads(spark, data_dir), load_target_genome(spark, data_dir), carry
    )


def fastq_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check gzip FASTQ files for truncation and malformed content before filtering."""
    files = filter_by_suffix(
        read_table(spark, data_dir, "folder_files"), fastq.FASTQ_SUFFIX
    )
    return fastq.fastq_health(get_available_files(files, FILE_KEY), FILE_KEY)


def fastq_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the reads of all valid gzip FASTQ files into a table, numbered in file order."""
    return ingest_fastq(
        read_table(spark, data_dir, "folder_files"),
        output or new_scratch_dir(spark, "fastq"),
        FILE_KEY,
    )


def bam_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for truncated or malformed BAM files, which could silently convert to empty or partial FASTQ files."""
    files = filter_by_suffix(read_table(spark, data_dir, "bam_files"), bam.BAM_SUFFIX)
    return bam.bam_health(get_available_files(files, FILE_KEY), FILE_KEY)


def bam_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the alignment records of all valid BAM files into a table, numbered in file order."""
    return ingest_bam(
        read_table(spark, data_dir, "bam_files"),
        output or new_scratch_dir(spark, "bam"),
        FILE_KEY,
    )


def file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MD5, SHA-256 and number of identical copies of every available file."""
    return identity.compute_file_digests(
        read_table(spark, data_dir, "folder_files"), FILE_KEY
    )


def fasta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every genome's FASTA records, with upper-case sequences and base counts."""
    genomes = read_table(spark, data_dir, "genomes").select("genome_id", "fasta")
    return fasta.with_base_counts(fasta.fasta_records(genomes))


def genome_kmer_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the k-mer index: the target at the filter's k values, and both genomes at the host audit's k."""
    target = load_target_genome(spark, data_dir)
    host = load_host_genome(spark, data_dir)
    genomes_by_k = {
        DEFAULT_SETTINGS.long_k: [target],
        DEFAULT_SETTINGS.short_k: [target],
        HOST_K: [target, host],
    }
    return index_genomes(genomes_by_k, output or new_scratch_dir(spark, "index")).drop(
        "code"
    )


def bam_to_paired_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert alignment records to paired reads, in name order and their original orientation."""
    records = read_table(spark, data_dir, "bam_records").filter(
        alignments.mate_number() > 0
    )
    return alignments.records_to_reads(records).drop("paired", "block")


def bam_to_single_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert alignment records to unpaired reads, in file order and their original orientation."""
    records = read_table(spark, data_dir, "bam_records").filter(
        alignments.mate_number() == 0
    )
    return alignments.records_to_reads(records).drop("paired", "block")


def bam_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records that FASTQ conversion keeps and silently discards for each library."""
    return alignments.summarize_conversion_losses(
        read_table(spark, data_dir, "bam_records")
    )


def target_filter_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unpaired long read by whether it matches the target genome and may be uploaded."""
    classified_reads = classify_reads(
        _load_reads(spark, data_dir).filter("mate = 0"),
        load_target_genome(spark, data_dir),
    )
    return classified_reads.select(
        "library_id", "read_no", "n_bases", "covered", "kept"
    )


def target_filter_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify short-read pairs against the target genome; mates are kept or dropped together."""
    classified_reads = classify_reads(
        _load_reads(spark, data_dir).filter("mate > 0"),
        load_target_genome(spark, data_dir),
    )
    return classified_reads.select(*READ_KEY, "n_bases", "covered", "matched", "kept")


def target_filter_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify reads against the target genome by gapped alignment, which tolerates noisier reads."""
    return classify_by_alignment(
        repartition_if_small(_load_reads(spark, data_dir)),
        load_target_genome(spark, data_dir),
    )


def enumerate_kept_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename kept reads with sequential numbers so that instrument and run names are not disclosed."""
    target_reads = kept_reads(
        _load_reads(spark, data_dir), load_target_genome(spark, data_dir)
    )
    return target_reads.select(
        *READ_KEY, "new_no", col("read_name").alias("new_name"), "seq", "qual"
    )


def clean_fastq_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each library's kept reads as ordered gzip FASTQ files, one per mate, and return the file metadata."""
    output_dir = output or new_scratch_dir(spark, "export")
    files = export_clean_fastq(
        _load_reads(spark, data_dir), load_target_genome(spark, data_dir), output_dir
    )
    return files.selectExpr(
        "library_id",
        "mate",
        "file_path AS file_name",
        "n_reads",
        "text_bytes",
        "text_md5",
    )


def decontaminate_fastq_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_fasta: str | None = None,
) -> DataFrame:
    """Write a copy of each available gzip FASTQ file without its non-target reads, keeping mates together."""
    files = read_table(spark, data_dir, "folder_files")
    target = load_target_genome(spark, data_dir, target_fasta)
    cleaned_files = filter_fastq_files(
        files, target, output or new_scratch_dir(spark, "filter"), FILE_KEY
    )
    return cleaned_files.select(
        *FILE_KEY, "mate", "reads_in", "reads_kept", "text_md5", "too_small"
    )


def filter_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads and bases that pass the target filter for each library."""
    return reports.filter_yield(_load_classified_reads(spark, data_dir))


def filter_preset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching reads across a grid of k-mer lengths and thresholds, for tuning the filter."""
    target = load_target_genome(spark, data_dir)
    return reports.sweep_filter_settings(
        _load_reads(spark, data_dir), target, SWEEP_KS, SWEEP_MIN_BASES
    )


def read_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length quantiles of kept and dropped reads to check the filter for length bias."""
    return reports.compute_length_quantiles(
        _load_classified_reads(spark, data_dir), LENGTH_PERCENTILES
    )


def read_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each library's kept and dropped reads by length, composition and quality to diagnose low yield."""
    return reports.compute_quality_profile(
        _load_reads(spark, data_dir), load_target_genome(spark, data_dir)
    )


def pair_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the two mate files of each paired library are in sync, as the paired filter assumes."""
    return reports.check_pair_integrity(_load_reads(spark, data_dir))


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target genome coverage of each library's kept reads, as a check before uploading."""
    return reports.target_coverage(
        _load_reads(spark, data_dir), load_target_genome(spark, data_dir)
    )


def host_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Privacy audit: find kept reads that contain host sequence, such as chimeras and mates of target reads."""
    return host_leaks(
        _load_reads(spark, data_dir),
        load_target_genome(spark, data_dir),
        load_host_genome(spark, data_dir),
    )


def host_read_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each raw read for host sequence, using a method that scales to gigabase host genomes."""
    return screen_for_host(
        _load_reads(spark, data_dir), load_host_genome(spark, data_dir)
    )


def divergent_read_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dropped reads that overlap kept reads, to recover those lost where a strain diverges from the reference."""
    return rescue_reads(
        _load_reads(spark, data_dir),
        load_target_genome(spark, data_dir),
        load_host_genome(spark, data_dir),
    )


def library_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct sequence content of each library to detect over-amplified or nearly empty samples."""
    return sketches.estimate_library_complexity(_load_reads(spark, data_dir))


def frequent_dropped_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find k-mers present in at least 1% of dropped reads, such as adapters or a common contaminant."""
    return sketches.find_frequent_kmers(
        _load_classified_reads(spark, data_dir, "seq").filter("NOT kept")
    )


def similar_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate libraries, which file digests miss after a re-export or a sample mix-up."""
    return similarity.find_similar_libraries(_load_reads(spark, data_dir))


def read_origin_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a host-versus-target classifier that uses only sequence, then score every BAM read."""
    return models.predict_read_origins(
        read_table(spark, data_dir, "bam_records"),
        fasta.fasta_records(read_table(spark, data_dir, "genomes")),
        held_out=col("library_id") % ORIGIN_HOLDOUT_MODULUS == 0,
        model_path=output or new_scratch_dir(spark, "origin-model"),
    )
