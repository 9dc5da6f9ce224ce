"""Ordered window operations on groups that are too large for a single task.

A window partitioned by library or by sample would send all of that group's rows to one task. Instead, each group
is split by a ``block`` column that increases with the sort order. Windows run within blocks, and only a single
aggregate value is carried from one block to the next.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from seqferry.session import materialize

BLOCK_BITS = 14


def with_position_blocks(df: DataFrame, position: str) -> DataFrame:
    """Add ``block`` from an integer ``position`` column. Positions are unique per group, which bounds block size."""
    return df.withColumn("block", shiftright(position, BLOCK_BITS))


def with_range_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``block`` for any ordering by range partitioning, materialized so all consumers see the same ranges."""
    return materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "block", spark_partition_id()
        )
    )


def with_positions(df: DataFrame, order_cols: Sequence[str], name: str) -> DataFrame:
    """Add unique, non-consecutive IDs that increase with the sort order, using a single shuffle."""
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return materialize(sorted_df.withColumn(name, monotonically_increasing_id()))


def with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    name: str,
    value: Column,
    agg_func: Callable[[str], Column],
    backwards: bool = False,
) -> DataFrame:
    """Add ``agg_func`` (``sum``, ``min`` or ``max``) of ``value`` over the preceding rows in each row's group.

    If ``backwards`` is set, aggregate over the following rows instead. The new column is null where there are no
    such rows. The result is partitioned by group and block.
    """
    direction = desc if backwards else asc
    frame = (Window.unboundedPreceding, -1)
    across_blocks = (
        Window.partitionBy(*group_cols).orderBy(direction("block")).rowsBetween(*frame)
    )
    in_block = (
        Window.partitionBy(*group_cols, "block")
        .orderBy("_real", *map(direction, order_cols))
        .rowsBetween(*frame)
    )

    data_rows = df.withColumns({"_value": value, "_real": lit(True)})
    # Prepend a synthetic row to each block that carries the aggregate of all preceding blocks.
    carry_rows = (
        data_rows.groupBy(*group_cols, "block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {"_value": agg_func("_value").over(across_blocks), "_real": lit(False)}
        )
    )
    return (
        data_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(in_block))
        .filter("_real")
        .drop("_value", "_real")
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    running_counts = with_running_aggregate(
        df, group_cols, order_cols, name, lit(1).cast("bigint"), F.sum
    )
    return running_counts.withColumn(name, coalesce(name, lit(0)) + 1)
