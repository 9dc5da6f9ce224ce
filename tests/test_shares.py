"""Test that k-mer processing is partitioned by base count, regardless of the input file layout."""

from collections import Counter

from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from seqferry.operators.reads import sketches
from tests.builders import bases


def test_sketching_limits_kmers_per_partition(spark, monkeypatch):
    library_col = greatest("id", lit(4000)).alias("library_id")
    seq_col = lit(bases(30, "read") + "N" * 970).alias("seq")
    single_partition_df = spark.range(8000, numPartitions=1)
    reads_df = single_partition_df.select(
        library_col, lit(0).alias("mate"), col("id").alias("read_no"), seq_col
    )
    rows_per_partition = Counter()

    def spy_group_by(df, *columns, original=type(reads_df).groupBy):
        if "code" in df.columns:
            rows_per_partition.update(
                dict(original(df, spark_partition_id()).count().collect())
            )
        return original(df, *columns)

    monkeypatch.setattr(type(reads_df), "groupBy", spy_group_by)
    actual = {
        library_id: counts
        for library_id, *counts in sketches.estimate_library_complexity(
            reads_df
        ).collect()
    }
    assert actual == {4000: [40_010, 10]} | {
        library_id: [10, 10] for library_id in range(4001, 8000)
    }
    assert (
        rows_per_partition.total() == 80_000
        and max(rows_per_partition.values()) < 40_000
    )
