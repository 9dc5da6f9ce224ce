"""Row keys, prefix sums and skew-resistant joins shared by the corpus operators. None of them use Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from seqferry.operators.ordering import with_range_blocks

MAX_BROADCAST_BYTES = 32 << 20
# Target number of rows per salt bucket when a hot key is split in a salted join.
ROWS_PER_SHARE = 1000
MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 10_000


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def _quoted_columns(df: DataFrame, but: str | None = None) -> list[Column]:
    """Return all columns except ``but``, backtick-quoted so that their names may contain special characters."""
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.columns if name != but
    ]


def row_key(docs: DataFrame) -> Column:
    """Return a compact, non-null surrogate key for a document row, equal only for duplicate rows."""
    content_hash = xxhash64(to_json(struct(*_quoted_columns(docs, but="text"))), "text")
    return struct("doc_id", content_hash.alias("content"))


def pack_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``extra_cols`` at the top level."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(struct(*_quoted_columns(docs)).alias("row"), *aliased_cols)


def unpack_rows(packed_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct and append the other top-level columns, which replace fields of the same name."""
    extra_cols = [name for name in packed_df.columns if name != "row"]
    row_fields = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in row_fields), *extra_cols
    )


def join_source_rows(plan_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each document's full ``row`` struct back onto a plan that was computed from ``row_key`` alone."""
    return plan_df.join(
        pack_rows(docs, row_key=row_key(docs)).dropDuplicates(["row_key"]), "row_key"
    )


def with_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], **value_cols: Column
) -> DataFrame:
    """Add an exclusive prefix sum (the sum over all preceding rows) of each of ``value_cols``, under its given name.

    Sums are computed within range partitions. Only the partition totals, one row per shuffle partition, are
    processed in a single task and then broadcast.
    """
    blocks_df = with_range_blocks(df.withColumns(value_cols), [], order_cols)

    def exclusive_sum(name: str, window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - col(name)

    totals_df = blocks_df.groupBy("block").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    block_offsets = struct(
        *(
            exclusive_sum(name, Window.orderBy("block")).alias(name)
            for name in value_cols
        )
    )
    block_window = Window.partitionBy("block").orderBy(*order_cols)
    return (
        blocks_df.join(
            broadcast(totals_df.select("block", block_offsets.alias("base"))), "block"
        )
        .withColumns(
            {
                name: col("base")[name] + exclusive_sum(name, block_window)
                for name in value_cols
            }
        )
        .drop("block", "base")
    )


def broadcast_if_small(df: DataFrame, estimated_bytes: int) -> DataFrame:
    return broadcast(df) if estimated_bytes <= MAX_BROADCAST_BYTES else df


def broadcast_or_salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    estimated_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Broadcast-join ``lookup_df`` if ``estimated_bytes``, an upper bound on its size, is small; else use ``salted_join``."""
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return skewed_df.join(broadcast(lookup_df), key, how)
    return salted_join(skewed_df, lookup_df, key, salt_cols, how)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with arbitrary key skew to a lookup table that has one or a few rows per key.

    Hot keys are salted by a hash of ``salt_cols``, with a bucket count proportional to their row count. Any key
    beyond the ``MAX_HOT_KEYS`` most frequent accounts for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    frequent_keys_df = (
        skewed_df.groupBy(key).count().filter(col("count") > ROWS_PER_SHARE)
    )
    hot_key_buckets = least(ceil(col("count") / ROWS_PER_SHARE), lit(MAX_SALT_BUCKETS))
    hot_keys_df = broadcast(
        frequent_keys_df.orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, hot_key_buckets.alias("shares"))
    )
    n_buckets = coalesce("shares", lit(1))
    salted_df = skewed_df.join(hot_keys_df, key, "left").withColumn(
        "share", pmod(xxhash64(*salt_cols), n_buckets)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "share", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        salted_df.drop("shares")
        .join(replicated_df.drop("shares"), [key, "share"], how)
        .drop("share")
    )
