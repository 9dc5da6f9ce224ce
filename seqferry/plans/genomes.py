"""Load the reference genomes that the queries match reads against."""

from pyspark.sql import SparkSession

from seqferry.operators.reads.genome import Genome
from seqferry.sources.tables import read_table


def load_target_genome(
    spark: SparkSession, data_dir: str, target_fasta: str | None = None
) -> Genome:
    """Load the target genome, whose reads are kept, from ``target_fasta`` if given or else the genomes table."""
    if target_fasta:
        return Genome.from_fasta(spark, target_fasta)
    return Genome.of_kind(read_table(spark, data_dir, "genomes"), "target")


def load_host_genome(spark: SparkSession, data_dir: str) -> Genome:
    """Load the host genome, whose reads must not be uploaded."""
    return Genome.of_kind(read_table(spark, data_dir, "genomes"), "host")
