"""Count, convert and filter FASTQ reads and alignment records in a single pass.

Matching is strand-independent, so records are matched in their stored orientation. Only the kept records are
then sorted and restored to their original orientation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from seqferry.operators.ordering import with_positions
from seqferry.operators.reads.alignments import (
    original_orientation_columns,
    is_primary_with_sequence,
    mate_number,
)
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.target_filter import number_fragments, score_reads
from seqferry.session import materialize


class FilteredLibraries:
    """The ``fragments`` (read pairs and unpaired reads) of a set of libraries. Only kept fragments retain their bases.

    The ``library`` key columns must distinguish the libraries in ``fastq_reads`` from those in ``bam_records``.
    """

    def __init__(
        self,
        fastq_reads: DataFrame,
        bam_records: DataFrame,
        target: Genome,
        library: Sequence[str],
    ):
        self.library, mate = list(library), col("mate")
        primary_records = bam_records.filter(is_primary_with_sequence()).withColumn(
            "mate", mate_number()
        )
        all_reads = fastq_reads.select(
            *library, "mate", "read_no", "seq", "qual"
        ).unionByName(
            primary_records.select(
                *library, "mate", "qname", "record_no", "flag", "seq", "qual"
            ),
            allowMissingColumns=True,
        )
        # An unmatched unpaired read cannot be kept through a mate, so its bases are dropped before the shuffle.
        bases = when(col("matched") | (mate > 0), struct("mate", "flag", "seq", "qual"))
        read_struct = struct("record_no", "matched", bases.alias("bases"))
        mate_columns = {
            "paired": mate > 0,
            "first": when(mate < 2, read_struct),
            "second": when(mate == 2, read_struct),
        }
        fragment_key = [*library, "paired", "read_no", "qname"]
        # Repartition first: map-side aggregation would sort all the bases a task reads and barely shrink the shuffle.
        fragments = (
            score_reads(all_reads, target)
            .withColumns(mate_columns)
            .select(*fragment_key, "first", "second")
            .repartition(*fragment_key)
            .groupBy(*fragment_key)
            .agg(F.min("first").alias("first"), F.min("second").alias("second"))
            .withColumn("kept", expr("(first.matched OR second.matched) IS TRUE"))
        )

        def null_if_dropped(value: Column, name: str) -> Column:
            return when(col("kept"), value).alias(name)

        self.fragments = materialize(
            fragments.select(
                *library,
                "paired",
                "kept",
                col("first").isNotNull().alias("has_first"),
                col("second").isNotNull().alias("has_second"),
                coalesce("read_no", when(~col("paired"), col("first.record_no"))).alias(
                    "read_no"
                ),
                null_if_dropped(col("qname"), "qname"),
                null_if_dropped(col("first.bases"), "first"),
                null_if_dropped(col("second.bases"), "second"),
            )
        )

    def counts(self) -> DataFrame:
        """Return the number of distinct reads per library and mate as ``reads_in``."""
        mate_by_flag = {"has_first": col("paired").cast("int"), "has_second": lit(2)}
        mate_counts = [
            struct(mate.alias("mate"), count_if(flag_col).alias("reads_in"))
            for flag_col, mate in mate_by_flag.items()
        ]
        library_counts = self.fragments.groupBy(*self.library, "paired").agg(
            array(*mate_counts).alias("counts")
        )
        return library_counts.select(*self.library, inline("counts")).filter(
            "reads_in > 0"
        )

    def kept_reads(self) -> DataFrame:
        """Like ``target_filter.kept_reads``. BAM pairs are ordered by name, all other reads by file position."""
        kept_fragments = self.fragments.filter("kept")
        needs_read_no = col("read_no").isNull()
        numbered_by_name = with_positions(
            kept_fragments.filter(needs_read_no), [*self.library, "qname"], "read_no"
        )
        reads = number_fragments(
            kept_fragments.filter(~needs_read_no).unionByName(numbered_by_name),
            self.library,
            ["flag", "seq", "qual"],
        )
        return reads.withColumns(original_orientation_columns()).drop("flag")
