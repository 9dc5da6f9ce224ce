"""Reports on the reads that the target filter keeps and drops. All use partial aggregation to reduce the reads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    inline,
    lag,
    length,
    lit,
    percentile_approx,
    regexp_replace,
    struct,
    substring_index,
    try_divide,
    when,
)

from seqferry.functions.kmers import kmer_codes
from seqferry.functions.sequences import QUALITY_OFFSET, base_counts
from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.target_filter import (
    MATES,
    READ_KEY,
    FilterSettings,
    classify_reads,
    tech,
)

COVERAGE_K = 21
# Accuracy of percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def filter_yield(classified_reads: DataFrame) -> DataFrame:
    """Count the reads and bases of each library before and after filtering."""
    is_kept = col("kept")
    return classified_reads.groupBy("library_id").agg(
        count("*").alias("reads_in"),
        F.sum("n_bases").alias("bases_in"),
        count_if(is_kept).alias("reads_kept"),
        _sum_if(is_kept, col("n_bases")).alias("bases_kept"),
        count_if(is_kept & ~col("matched")).alias("kept_by_mate"),
        (count_if(is_kept) / count("*")).alias("kept_share"),
    )


def sweep_filter_settings(
    reads: DataFrame, target: Genome, k_values: Sequence[int], min_bases: Sequence[int]
) -> DataFrame:
    """Count the matching long and short reads for each combination of k and threshold in a single pass."""
    scored = reads.filter(col("mate").isin(*MATES)).withColumn("n_bases", length("seq"))
    for k in k_values:
        scored = target.with_coverage(scored, f"k{k}", col("seq"), k)
    deduplicated = scored.select(
        *READ_KEY, "n_bases", *(col(f"k{k}.covered").alias(str(k)) for k in k_values)
    ).distinct()
    coverage_by_k = deduplicated.unpivot(
        ["mate", "n_bases"], [str(k) for k in k_values], "k", "covered"
    )
    threshold_results = [
        struct(
            lit(threshold).alias("min_bases"),
            FilterSettings(min_bases=threshold)
            .accepts(col("covered"), col("n_bases"))
            .alias("matched"),
        )
        for threshold in min_bases
    ]
    return (
        coverage_by_k.select("*", inline(array(*threshold_results)))
        .groupBy(tech().alias("tech"), col("k").cast("int").alias("k"), "min_bases")
        .agg(
            count("*").alias("n_reads"),
            count_if("matched").alias("n_matched"),
            _sum_if(col("matched"), col("n_bases")).alias("bases_matched"),
        )
    )


def compute_length_quantiles(
    classified_reads: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate read length percentiles, grouped by read type (long or short) and ``kept``."""
    lengths = percentile_approx(
        "n_bases", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    grouped = classified_reads.groupBy(tech().alias("tech"), "kept").agg(
        count("*").alias("n_reads"), lengths.alias("lengths")
    )
    quantiles = arrays_zip(
        lit(list(percentiles)).alias("pct"), col("lengths").alias("n_bases")
    )
    return grouped.select("*", inline(quantiles)).select(
        "tech", "kept", "pct", "n_reads", "n_bases"
    )


def _has_valid_quality_length() -> Column:
    return length("qual").eqNullSafe(length("seq"))


def compute_quality_profile(reads: DataFrame, target: Genome) -> DataFrame:
    """Summarize length, base composition and quality for each library, separately for kept and dropped reads."""
    valid_qual = when(_has_valid_quality_length(), col("qual"))
    reads_with_counts = reads.withColumns(
        {"counts": base_counts(col("seq"), valid_qual), "n_rated": length(valid_qual)}
    )
    called_bases = F.sum("counts.n_called")
    total_bases = F.sum("n_bases")
    bases_with_qual = F.sum("n_rated")
    return (
        classify_reads(reads_with_counts, target, carry=["counts", "n_rated"])
        .groupBy("library_id", "kept")
        .agg(
            count("*").alias("n_reads"),
            total_bases.alias("n_bases"),
            F.max("n_bases").alias("max_length"),
            try_divide(F.sum("counts.n_gc"), called_bases).alias("gc_share"),
            try_divide(total_bases - called_bases, total_bases).alias(
                "ambiguous_share"
            ),
            try_divide(
                F.sum("counts.quality_codes") - QUALITY_OFFSET * bases_with_qual,
                bases_with_qual,
            ).alias("mean_quality"),
            try_divide(F.sum("counts.n_good"), bases_with_qual).alias("q30_share"),
        )
    )


def check_pair_integrity(reads: DataFrame) -> DataFrame:
    """Report orphan mates, name mismatches, invalid quality lengths and the first bad read per paired library."""
    name_stem = regexp_replace(substring_index("read_name", " ", 1), r"/[12]\z", "")
    read_struct = struct(
        name_stem.alias("stem"), (~_has_valid_quality_length()).alias("bad_qual")
    )
    pairs = (
        reads.filter(col("mate").isin(1, 2))
        .groupBy("library_id", "read_no")
        .agg(
            *(
                first(when(col("mate") == mate, read_struct), ignorenulls=True).alias(
                    f"m{mate}"
                )
                for mate in (1, 2)
            )
        )
    )
    is_valid_pair = "m1.stem = m2.stem AND NOT m1.bad_qual AND NOT m2.bad_qual"
    return pairs.groupBy("library_id").agg(
        expr("count_if(m1 IS NOT NULL AND m2 IS NOT NULL) AS n_pairs"),
        expr("count_if(m2 IS NULL) AS n_only_1"),
        expr("count_if(m1 IS NULL) AS n_only_2"),
        expr("count_if(m1.stem != m2.stem) AS n_name_clashes"),
        expr("count_if(m1.bad_qual) + count_if(m2.bad_qual) AS n_bad_qual"),
        expr(
            f"min(read_no) FILTER (WHERE ({is_valid_pair}) IS NOT TRUE) AS first_bad_read_no"
        ),
    )


def target_coverage(reads: DataFrame, target: Genome, k: int = COVERAGE_K) -> DataFrame:
    """Compute the bases covered by kept reads and the longest gap for each library and target record.

    K-mers that start in the same bin of ``k`` positions overlap, so each bin is merged into one interval before
    the shuffle. The size of the window sort is therefore bounded by the record length, not the library size.
    """
    record_key = ["library_id", "genome_id", "record_no"]
    filtered_reads = classify_reads(reads, target, carry=["seq"]).filter("kept")
    covered_intervals = (
        filtered_reads.select(
            "library_id", explode(kmer_codes(col("seq"), k)).alias("code")
        )
        .join(target.as_join_side(target.places(k)), "code")
        .groupBy(*record_key, expr(f"position DIV {k}"))
        .agg(F.min("position").alias("start"), (F.max("position") + k).alias("stop"))
        .select(*record_key, "start", "stop")
    )
    # An empty sentinel interval at the end of each record captures the trailing gap and gives every library a row.
    record_length = length("bases").cast("bigint")
    record_ends = collect_list(
        struct(
            "genome_id",
            "record_no",
            record_length.alias("start"),
            record_length.alias("stop"),
        )
    )
    sentinels = (
        reads.select("library_id")
        .distinct()
        .withColumn("ends", target.records.select(record_ends).scalar())
    )
    intervals = covered_intervals.unionByName(
        sentinels.select("library_id", inline("ends"))
    )

    previous_stop = lag("stop", 1, 0).over(
        Window.partitionBy(*record_key).orderBy("start")
    )
    gaps = intervals.withColumn("gap", greatest(col("start") - previous_stop, lit(0)))
    covered_bases = F.max("stop") - F.sum("gap")
    return gaps.groupBy(*record_key).agg(
        covered_bases.alias("covered_bases"),
        try_divide(covered_bases, F.max("stop")).alias("breadth"),
        F.max("gap").alias("longest_gap"),
    )
