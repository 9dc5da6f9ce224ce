"""Conversion of alignment records back to their original reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    reverse,
    struct,
    when,
)

from seqferry.functions.sequences import (
    mate_name,
    quality_or_unknown,
    reverse_complement,
)
from seqferry.operators.ordering import (
    with_row_numbers,
    with_position_blocks,
    with_positions,
)

# SAM flag bits.
REVERSED = 16
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
SUPPLEMENTARY = 2048


def _masked_flags(mask: int) -> Column:
    return col("flag").bitwiseAND(mask)


def mate_number() -> Column:
    """Return 1 or 2 if only that mate's flag bit is set, or 0 if neither or both are set."""
    mate_bits = _masked_flags(FIRST_MATE | SECOND_MATE)
    return (
        when(mate_bits == FIRST_MATE, 1).when(mate_bits == SECOND_MATE, 2).otherwise(0)
    )


def is_primary() -> Column:
    return _masked_flags(SECONDARY | SUPPLEMENTARY) == 0


def is_primary_with_sequence() -> Column:
    return is_primary() & col("seq").isNotNull()


def original_orientation_columns() -> dict[str, Column]:
    """Return expressions that restore ``seq`` and ``qual`` to their original sequencing orientation."""
    seq = col("seq")
    is_reversed = _masked_flags(REVERSED) != 0
    qual = quality_or_unknown(seq, col("qual"))
    return {
        "seq": when(is_reversed, reverse_complement(seq)).otherwise(seq),
        "qual": when(is_reversed, reverse(qual)).otherwise(qual),
    }


def records_to_reads(records: DataFrame) -> DataFrame:
    """Convert alignment records to reads in their original orientation, using the fastq_reads table schema.

    Each read is taken from its first primary record. Pairs are numbered in name order, which collates mates,
    and unpaired reads in file order. ``paired`` and ``block`` are retained for the FASTQ writer.
    """
    mate = col("mate")
    record = struct("record_no", "mate", "flag", "seq", "qual")
    fragments = (
        records.filter(is_primary_with_sequence())
        .withColumn("mate", mate_number())
        .groupBy("library_id", (mate > 0).alias("paired"), "qname")
        .agg(
            F.min(when(mate < 2, record)).alias("first"),
            F.min(when(mate == 2, record)).alias("second"),
        )
        .withColumn("file_order", when(~col("paired"), col("first.record_no")))
    )
    group_cols = ["library_id", "paired"]
    ordered = with_position_blocks(
        with_positions(fragments, [*group_cols, "file_order", "qname"], "read_no"),
        "read_no",
    )
    numbered = with_row_numbers(ordered, group_cols, ["read_no"], "read_no")
    reads = numbered.select("*", inline(array("first", "second"))).filter(
        mate.isNotNull()
    )
    named_reads = reads.withColumns(
        {"read_name": mate_name(col("qname"), mate), **original_orientation_columns()}
    )
    return named_reads.select(
        "library_id", "mate", "read_no", "read_name", "seq", "qual", "paired", "block"
    )


def summarize_conversion_losses(records: DataFrame) -> DataFrame:
    """Count each library's records by their outcome in ``records_to_reads``; the outcomes sum to the total."""
    distinct_records = records.select(
        "library_id",
        "qname",
        "record_no",
        is_primary().alias("is_primary"),
        when(is_primary_with_sequence(), mate_number()).alias("mate"),
    ).distinct()
    counts_by_qname = distinct_records.groupBy("library_id", "qname").agg(
        count("*").alias("records"),
        count_if("is_primary").alias("primaries"),
        count("mate").alias("usable"),
        *(
            F.max(col("mate").eqNullSafe(mate).cast("int")).alias(f"has_{mate}")
            for mate in (0, 1, 2)
        ),
    )
    return counts_by_qname.groupBy("library_id").agg(
        expr("sum(records) AS n_records"),
        expr("sum(records - primaries) AS n_not_primary"),
        expr("sum(primaries - usable) AS n_no_seq"),
        expr("sum(usable - has_0 - has_1 - has_2) AS n_repeats"),
        expr("sum(has_0) AS n_single"),
        expr("sum(has_1 + has_2) AS n_paired"),
        expr("count_if(has_1 != has_2) AS n_lone"),
    )
