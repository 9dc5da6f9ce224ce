"""Tests for splitting work into waves (batches of increasing size)."""

from itertools import accumulate

from pyspark.sql.functions import col

from seqferry.jobs.waves import split_into_waves


def test_waves_double_cumulative_size_and_assign_each_upload_to_one_wave(spark):
    df = spark.range(6400, numPartitions=1).withColumn("upload_id", col("id") % 3200)
    waves = [wave.collect() for wave in split_into_waves(df, ["upload_id"], 200)]
    assert len(waves) == 6
    assert all(
        0.7 < cumulative_rows / (200 * 2**i) < 1.3
        for i, cumulative_rows in enumerate(accumulate(map(len, waves)))
    )
    assert sorted(row.id for wave in waves for row in wave) == list(range(6400))
    assert sum(len({row.upload_id for row in wave}) for wave in waves) == 3200


def test_empty_input_produces_one_empty_wave(spark):
    assert [wave.count() for wave in split_into_waves(spark.range(0), ["id"])] == [0]
