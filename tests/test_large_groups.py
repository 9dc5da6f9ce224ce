"""Test operators for skewed data, where a single group holds a large fraction of the rows."""

import random
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id

from seqferry.operators.components import connected_components
from seqferry.operators.ordering import (
    with_row_numbers,
    with_running_aggregate,
    with_position_blocks,
    with_range_blocks,
)
from seqferry.operators.skew import look_up, filter_by_ids, with_group_aggregates
from tests.checks import to_multiset, get_executed_plan

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_of_large_group_are_consecutive_across_partitions(spark, settings):
    settings(NO_COALESCING)
    df = spark.range(-50_000, 150_000).select(
        lit(1).alias("library"), (col("id") * 3).alias("position")
    )
    numbered_df = with_row_numbers(
        with_position_blocks(df, "position"), ["library"], ["position"], "number"
    )
    is_correct = col("number") == col("position") / 3 + 50_001
    partition_counts_df = (
        numbered_df.select(
            spark_partition_id().alias("task"), is_correct.alias("right")
        )
        .groupBy("task", "right")
        .count()
    )
    counts = partition_counts_df.collect()
    assert all(row.right for row in counts)
    assert sum(row["count"] for row in counts) == 200_000
    assert max(row["count"] for row in counts) < 70_000


def test_running_aggregates_span_range_blocks_in_both_directions(spark, settings):
    settings(NO_COALESCING)
    values = random.Random(3).choices(range(1000), k=400)
    rows = [("hot", f"{i:03d}", value) for i, value in enumerate(values)]
    blocks_df = with_range_blocks(
        spark.createDataFrame(rows, "g string, o string, v int"), ["g"], ["o"]
    )
    assert blocks_df.select("block").distinct().count() > 4
    running_sum_df = with_running_aggregate(
        blocks_df, ["g"], ["o"], "before", col("v"), F.sum
    )
    actual = (
        with_running_aggregate(
            running_sum_df, ["g"], ["o"], "after", col("v"), F.min, backwards=True
        )
        .orderBy("o")
        .collect()
    )
    assert [row.before for row in actual] == [None, *accumulate(values[:-1])]
    assert [row.after for row in actual] == [
        min(values[i + 1 :], default=None) for i in range(400)
    ]


def test_group_aggregates_spread_hot_key_across_partitions(spark, settings):
    settings({**NO_COALESCING, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(30_000).withColumn("key", greatest("id", lit(19_999)))
    aggregated_df = with_group_aggregates(
        df, ["key"], ["id"], size=(F.sum, lit(1)), first=(F.min, col("id"))
    )
    actual = aggregated_df.withColumn("task", spark_partition_id()).collect()
    assert all(
        (row.size, row.first) == ((20_000, 0) if row.id < 20_000 else (1, row.id))
        for row in actual
    )
    assert max(to_multiset([(row.task,) for row in actual]).values()) < 6000


def test_lookup_supports_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(200_000, numPartitions=8).withColumn(
        "key", greatest("id", lit(190_000))
    )
    lookup_df = spark.range(190_000, 200_000).groupBy(col("id").alias("key")).count()
    assert "skew=true" in get_executed_plan(
        look_up(df, lookup_df, "key").agg(F.sum("count"), F.sum("id"))
    )


def test_filter_by_ids_broadcasts_only_small_id_sets(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100)
    ids_df = spark.createDataFrame([(3,), (3,), (None,), (500,)], "id bigint")
    broadcast_df = filter_by_ids(df, ids_df)
    shuffled_df = filter_by_ids(df, ids_df, broadcast_limit=3)
    assert to_multiset(broadcast_df) == to_multiset(shuffled_df) == to_multiset([(3,)])
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(shuffled_df)


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-2, -1)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert to_multiset(stats_df) == to_multiset(
        [(0, 300, 301), (1000, 1399, 400), (-2, -1, 2)]
    )


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(
        spark.createDataFrame([], "a bigint, b bigint")
    ).isEmpty()
