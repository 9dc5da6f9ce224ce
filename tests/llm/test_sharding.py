import hashlib
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from seqferry.llm import sharding
from seqferry.llm.queries import balanced_shards
from seqferry.llm.sharding import assign_shards, write_shards
from tests.checks import to_multiset, get_executed_plan
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    has_python_udf,
    with_colliding_columns,
)


def optimal_shard_capacity(sizes: list[int], n_shards: int) -> int:
    @cache
    def min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), min_capacity(split, remaining_shards - 1))
            for split in range(start, len(sizes) + 1)
        )

    return min_capacity(0, n_shards)


def get_shard_sizes(rows) -> Counter:
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_query_assigns_all_edge_cases_and_colocates_duplicates(
    spark, corpus_dir, corpus
):
    result_df = balanced_shards(spark, corpus_dir)
    rows = result_df.collect()
    encoded_docs = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in corpus]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_docs
    ]
    assert to_multiset([row[:4] for row in rows]) == to_multiset(expected)
    assert set(get_shard_sizes(rows)) == set(range(24))
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {text for _, text in encoded_docs}
    )
    assert not has_python_udf(get_executed_plan(result_df))


@pytest.mark.parametrize(("n_shards", "page_bytes"), [(1, 64), (5, 16), (9, 300)])
def test_max_shard_size_matches_optimal_contiguous_partitioning(
    spark, settings, monkeypatch, n_shards, page_bytes
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(sharding, "PAGE_BYTES", page_bytes)
    texts = [
        "x" * length for length in random.Random(n_shards).choices(range(90), k=120)
    ]
    groups = sorted(
        Counter(texts).items(),
        key=lambda group: hashlib.sha256(group[0].encode()).hexdigest(),
    )
    shard_sizes = get_shard_sizes(
        assign_shards(documents(spark, enumerate(texts)), n_shards).collect()
    )
    assert max(shard_sizes) < n_shards
    assert max(shard_sizes.values()) == optimal_shard_capacity(
        [(len(text) + 8) * count for text, count in groups], n_shards
    )


def test_skewed_group_does_not_unbalance_other_shards(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"{doc_id:03d}") for doc_id in range(900)
    ]
    shard_sizes = get_shard_sizes(assign_shards(documents(spark, rows), 11).collect())
    assert shard_sizes == {0: 3300, **dict.fromkeys(range(1, 11), 660)}


def test_write_shards_preserves_rows_with_fewer_groups_than_shards(spark, tmp_path):
    rows = [(2, "b"), (1, "b"), (1, "b"), (None, None), (3, "")]
    write_shards(
        with_colliding_columns(documents(spark, rows), "shard", "size"),
        4,
        str(tmp_path / "shards"),
    )
    stored_rows = (
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot").collect()
    )
    assert_colliding_columns_preserved(stored_rows)
    assert [(row.doc_id, row.text, row.shard, row.slot) for row in stored_rows] == [
        (1, "b", 0, 0),
        (1, "b", 0, 1),
        (2, "b", 0, 2),
        (None, None, 1, 0),
        (3, "", 1, 1),
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert balanced_shards(spark, empty_dir).collect() == []
