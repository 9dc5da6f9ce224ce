"""Joins and group aggregations that tolerate heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

NUM_SALTS = 1024
# Broadcasting this many keys of up to three numeric columns takes a few hundred megabytes.
MAX_BROADCAST_IDS = 4_000_000


def with_group_aggregates(
    df: DataFrame,
    group_key: Sequence[str],
    row_key: Sequence[str],
    **aggregates: tuple[Callable[..., Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, each specified as ``name=(sum, min or max, value)``.

    Rows are salted by ``row_key``, then aggregated and joined on group key and salt. Only a group's partial
    aggregates, at most ``NUM_SALTS`` of them, have to be combined in a single task.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*row_key), lit(NUM_SALTS)))
    group_window = Window.partitionBy(*group_key)
    aggregates_by_salt = (
        salted.groupBy(*group_key, "_salt")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted.join(aggregates_by_salt, [*group_key, "_salt"]).drop("_salt")


def look_up(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to an aggregate with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly from a shuffle.
    An aggregate on the join key would propagate its own partitioning and prevent the split, so it is rebalanced.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def filter_by_ids(
    df: DataFrame, ids: DataFrame, broadcast_limit: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Semi-join ``df`` to ``ids``, a DataFrame with a few numeric key columns.

    By default Spark would shuffle all of ``df`` before discovering that ``ids`` is small, so the ids are counted
    first and broadcast if there are at most ``broadcast_limit``.
    """
    if ids.count() <= broadcast_limit:
        return df.join(broadcast(ids), ids.columns, "left_semi")
    return look_up(df, ids.distinct(), ids.columns, "left_semi")
