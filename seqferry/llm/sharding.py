"""Build size-balanced shards that co-locate identical texts, using minimax contiguous partitioning.

Groups of identical texts are sorted by digest and assigned consecutive byte ranges. Binary search finds the smallest
capacity at which greedy packing needs at most the requested number of shards, and that packing defines the shard
boundaries. Rows are processed with built-in DataFrame functions only.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    crc32,
    desc,
    exists,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    when,
)

from seqferry.llm.frames import (
    row_key,
    unpack_rows,
    text_or_empty,
    with_prefix_sums,
    join_source_rows,
)
from seqferry.session import materialize

# Each stored record has a length and a checksum in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# Groups are fetched in pages of byte offsets. No group is smaller than the record overhead, so a page holds at most 32,768.
PAGE_BYTES = 1 << 18


class _ShardBoundarySearch:
    """Search for shard boundaries, collecting only the groups near candidate boundaries to the driver.

    In ranges not yet fetched, any byte offset is assumed to be a valid boundary. The smallest feasible capacity is
    therefore a lower bound on the true one, and is exact once all its boundaries fall on known group start offsets.
    """

    def __init__(self, groups: DataFrame, n_bytes: int, n_rows: int):
        self.groups, self.n_bytes = groups, n_bytes
        self.starts = [n_bytes]
        self.end_of = {n_bytes: n_bytes}
        self.rank_at = {n_bytes: n_rows}

    def _last_cut_within(self, limit: int) -> int:
        limit = min(limit, self.n_bytes)
        idx = bisect_right(self.starts, limit) - 1
        return (
            self.starts[idx]
            if idx >= 0 and limit < self.end_of[self.starts[idx]]
            else limit
        )

    def _fill(self, start: int, capacity: int, n_shards: int) -> list[int]:
        boundaries = [start]
        for _ in range(n_shards):
            boundaries.append(self._last_cut_within(boundaries[-1] + capacity))
        return boundaries

    def look_up(self, offsets: list[int]) -> None:
        """Fetch and cache the groups that overlap the pages containing these offsets."""
        pages = sorted({offset // PAGE_BYTES for offset in offsets})
        first_page = expr(f"start div {PAGE_BYTES}")
        last_page = expr(f"end div {PAGE_BYTES}")
        spans_requested_page = (last_page - first_page > 1) & exists(
            _long_array_literal(pages), lambda page: page.between(first_page, last_page)
        )
        for group in self.groups.filter(
            first_page.isin(pages) | last_page.isin(pages) | spans_requested_page
        ).collect():
            self.end_of[group.start], self.rank_at[group.start] = group.end, group.rank
        self.starts = sorted(self.end_of)

    def minimax_cuts(self, fixed_starts: list[int], n_shards: int) -> list[int]:
        """Return the start offset of each shard, with the leading shards pinned to ``fixed_starts``."""
        start = fixed_starts[-1]
        n_remaining_shards = n_shards - len(fixed_starts) + 1

        def is_feasible(capacity: int) -> bool:
            return self._fill(start, capacity, n_remaining_shards)[-1] == self.n_bytes

        while True:
            capacity = bisect_left(range(self.n_bytes + 1), True, key=is_feasible)
            boundaries = (
                fixed_starts[:-1] + self._fill(start, capacity, n_remaining_shards)[:-1]
            )
            unconfirmed = [
                boundary for boundary in boundaries if boundary not in self.rank_at
            ]
            if not unconfirmed:
                return boundaries
            self.look_up(unconfirmed)


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")


def _binary_search_floor(sorted_values: list[int], value: Column) -> Column:
    """Return the index of the last entry less than or equal to ``value``, using binary search."""
    entries = _long_array_literal(sorted_values)
    steps = [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda idx, step: when(get(entries, idx + step) <= value, idx + step).otherwise(
            idx
        ),
    )


def _find_oversized_groups(
    records: DataFrame, n_bytes: int, n_shards: int
) -> dict[str, int]:
    """Return the size, by digest, of each group that exceeds the average shard size once larger groups are excluded."""
    sizes = records.groupBy("digest").agg(F.sum("size").alias("size"))
    oversized = {}
    for group in sizes.orderBy(desc("size"), "digest").take(n_shards - 1):
        if group.size * (n_shards - len(oversized)) <= n_bytes:
            break
        oversized[group.digest] = group.size
        n_bytes -= group.size
    return oversized


def assign_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, stored ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Shards, and the slots within each shard, are numbered consecutively from 0. Identical texts get adjacent slots in
    one shard. A group larger than the average shard size is placed first in a dedicated shard, so that it does not
    inflate the capacity of the others. Its rows are still sorted and numbered in parallel.

    Null texts are treated as empty. Duplicate rows and rows with null ids each get a slot; ties are broken by
    ``doc_id``. With few groups or very long texts, trailing shards may be empty. Empty input returns no rows, and
    other columns only affect ``row_key``.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    content = text_or_empty().cast("binary")
    records = materialize(
        docs.select(
            row_key(docs).alias("row_key"),
            sha2(content, 256).alias("digest"),
            (octet_length(content).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
                "size"
            ),
            crc32(content).alias("text_crc32"),
        )
    )
    n_rows, n_bytes = records.agg(count("*"), coalesce(F.sum("size"), lit(0))).first()
    oversized = _find_oversized_groups(records, n_bytes, n_shards)
    fixed_starts = [0]
    for digest in sorted(oversized):
        fixed_starts.append(fixed_starts[-1] + oversized[digest])

    records = records.withColumn("is_regular", ~col("digest").isin(list(oversized)))
    with_offsets = with_prefix_sums(
        records, ["is_regular", "digest", "row_key"], start=col("size"), rank=lit(1)
    )
    with_offsets = materialize(with_offsets)
    groups = with_offsets.groupBy("digest").agg(
        F.min("start").alias("start"),
        F.max(col("start") + col("size")).alias("end"),
        F.min("rank").alias("rank"),
    )
    search = _ShardBoundarySearch(materialize(groups.drop("digest")), n_bytes, n_rows)
    boundaries = search.minimax_cuts(fixed_starts, n_shards)

    slot = (
        col("rank")
        - _long_array_literal([search.rank_at[boundary] for boundary in boundaries])[
            col("shard")
        ]
    )
    sharded = with_offsets.withColumn(
        "shard", _binary_search_floor(boundaries, col("start"))
    )
    return sharded.select(
        "row_key", "row_key.doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, n_shards: int, location: str) -> None:
    """Write the documents to a new Parquet table partitioned by ``shard``, with each shard's files in ``slot`` order."""
    sharded = unpack_rows(
        join_source_rows(assign_shards(docs, n_shards), docs).select(
            "row", "shard", "slot"
        )
    )
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(location)
