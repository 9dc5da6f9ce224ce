"""Filter reads against the target genome, since only matching reads may leave the lab.

Reads are matched map-side. The single shuffle that follows is keyed by library and read number, so it distributes
even the largest library evenly. The same shuffle deduplicates rows and groups mates together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, first, inline, length, struct, when

from seqferry.functions.evaluation import once
from seqferry.functions.sequences import mate_name
from seqferry.operators.ordering import with_row_numbers, with_position_blocks
from seqferry.operators.reads.genome import Genome

LIBRARY_KEY = ("library_id",)
READ_KEY = ("library_id", "mate", "read_no")
MATES = (0, 1, 2)


@dataclass(frozen=True)
class FilterSettings:
    """K-mer sizes and match thresholds. Unpaired reads are long and noisy, so they use a smaller k than paired ones."""

    long_k: int = 15
    short_k: int = 21
    min_bases: int = 50
    min_share: float = 0.5

    def accepts(self, covered_bases: Column, n_bases: Column) -> Column:
        return (covered_bases > 0) & (
            (covered_bases >= self.min_bases)
            | (covered_bases >= n_bases * self.min_share)
        )


DEFAULT_SETTINGS = FilterSettings()


def tech() -> Column:
    """Return ``long`` for an unpaired read and ``short`` for a paired one."""
    return when(col("mate") == 0, "long").otherwise("short")


def score_reads(
    reads: DataFrame, target: Genome, settings: FilterSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``n_bases``, the number of bases ``covered`` by target k-mers, and the ``matched`` flag."""
    seq = col("seq")
    is_unpaired = col("mate") == 0
    scored = reads.filter(col("mate").isin(*MATES))
    scored = target.with_coverage(
        scored, "as_long", when(is_unpaired, seq), settings.long_k
    )
    scored = target.with_coverage(
        scored, "as_short", when(~is_unpaired, seq), settings.short_k
    )
    count_columns = {
        "n_bases": length(seq),
        "covered": col("as_long.covered") + col("as_short.covered"),
    }
    scored = scored.withColumns(count_columns).drop("as_long", "as_short")
    return scored.withColumn(
        "matched", settings.accepts(col("covered"), col("n_bases"))
    )


def _group_into_fragments(
    scored: DataFrame, library_key: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Group reads into one row per pair or unpaired read. A fragment is ``kept`` if any of its reads matched."""
    mate = col("mate")
    read_struct = struct("mate", "matched", *carry)
    fragments = scored.groupBy(*library_key, (mate > 0).alias("paired"), "read_no").agg(
        first(when(mate < 2, read_struct), ignorenulls=True).alias("first"),
        first(when(mate == 2, read_struct), ignorenulls=True).alias("second"),
    )
    return fragments.withColumns(
        {
            "kept": expr("(first.matched OR second.matched) IS TRUE"),
            "is_lone": expr("paired AND (first IS NULL OR second IS NULL)"),
        }
    )


def _explode_fragments(fragments: DataFrame) -> DataFrame:
    reads = fragments.select("*", inline(array("first", "second")))
    return reads.filter(col("mate").isNotNull()).drop("first", "second")


def classify_pairs(scored: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Deduplicate scored reads and add the ``kept`` and ``is_lone`` flags, passing through the ``carry`` columns."""
    return _explode_fragments(_group_into_fragments(scored, LIBRARY_KEY, carry))


def classify_reads(
    reads: DataFrame,
    target: Genome,
    carry: Sequence[str] = (),
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify each distinct read as kept or dropped. Other input columns are shuffled only if listed in ``carry``."""
    return classify_pairs(
        score_reads(reads, target, settings), ["n_bases", "covered", *carry]
    )


def kept_reads(
    reads: DataFrame,
    target: Genome,
    library_key: Sequence[str] = LIBRARY_KEY,
    carry: Sequence[str] = ("seq", "qual"),
    settings: FilterSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the kept reads, renumbered from 1 (``new_no``) and renamed to anonymize the instrument and run.

    Mates share a number. ``paired`` and ``block`` are retained for the FASTQ writer.
    """
    # An unmatched unpaired read cannot be kept through a mate, so it is filtered out before the shuffle.
    scored = score_reads(reads, target, settings).withColumn(
        "matched", once(col("matched"))
    )
    fragments = _group_into_fragments(
        scored.filter("matched OR mate > 0"), library_key, carry
    )
    return number_fragments(fragments.filter("kept"), library_key, carry)


def number_fragments(
    fragments: DataFrame, library_key: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Number kept fragments in ``read_no`` order and explode them into reads named after the new number."""
    numbered = with_row_numbers(
        with_position_blocks(fragments, "read_no"),
        [*library_key, "paired"],
        ["read_no"],
        "new_no",
    )
    read_name = mate_name(col("new_no"), col("mate")).alias("read_name")
    return _explode_fragments(numbered).select(
        *library_key, "mate", "read_no", "new_no", read_name, *carry, "paired", "block"
    )
