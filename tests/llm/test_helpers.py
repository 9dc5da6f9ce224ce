from itertools import accumulate, chain

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from seqferry.llm.frames import broadcast_or_salted_join, with_prefix_sums
from seqferry.llm.words import TokenizedTexts, pieces
from tests.checks import to_multiset
from tests.llm.corpora import words_of

TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text(" \n\t\r\x0b\x1c\0aab é😀", max_size=40)
    | st.text("ab", max_size=30)
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenized_words_and_hashes_match_reference_split(texts):
    tokenized = TokenizedTexts(
        pa.array(["not part of the slice", *texts], pa.string())[1:]
    )
    expected = list(chain.from_iterable(map(words_of, texts)))
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    assert tokenized.strings().to_pylist() == expected
    assert (
        len(set(zip(expected, tokenized.hashes())))
        == len(set(expected))
        == len(set(tokenized.hashes()))
    )


@given(TEXTS_STRATEGY, st.integers(1, 50))
@settings(deadline=None)
def test_chunks_cover_every_text_exactly_once(texts, chunk_bytes):
    assert [
        text
        for chunk in pieces(pa.array(texts, pa.string()), chunk_bytes)
        for text in texts[chunk]
    ] == texts


def test_prefix_sums_accumulate_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = with_prefix_sums(
        spark.range(500).repartition(5), ["id"], total=col("id") % 7, rank=lit(1)
    )
    expected_totals = accumulate((i % 7 for i in range(500)), initial=0)
    assert to_multiset(result_df) == to_multiset(
        [(i, total, i) for i, total in zip(range(500), expected_totals)]
    )


def test_salted_join_spreads_skewed_key_across_partitions(
    spark, settings, without_broadcasts
):
    settings({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(3000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_rows = (
        broadcast_or_salted_join(skewed_df, lookup_df, "key", ["id"], 1, "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in joined_rows) == list(range(3000))
    assert all(row.value == (None if row.key % 2 else -row.key) for row in joined_rows)
    assert len({row.task for row in joined_rows if row.key == 0}) == 8
