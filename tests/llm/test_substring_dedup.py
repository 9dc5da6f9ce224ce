import random
from collections import Counter

import pytest

from seqferry.llm import substring_dedup
from seqferry.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from seqferry.llm.substring_dedup import remove_repeated_passages
from tests.checks import to_multiset, get_executed_plan
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    generate_text,
    with_colliding_columns,
    words_of,
)


def reference_substring_dedup(rows, window_size: int) -> list[tuple]:
    def get_windows(words):
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    tokenized_docs = [(doc_id, words_of(text)) for doc_id, text in rows]
    window_counts = Counter(
        window for _, words in tokenized_docs for window in get_windows(words)
    )
    results = []
    for doc_id, words in tokenized_docs:
        removed_positions = {
            start + offset
            for start, window in enumerate(get_windows(words))
            if window_counts[window] > 1
            for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_positions
                ),
            )
        )
    return results


def test_query_matches_reference_sql_on_edge_cases_and_scans_input_once(
    spark, corpus_dir
):
    result_df = repeated_passages(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, REPEATED_PASSAGES_SQL)
    assert get_executed_plan(result_df).count("FileScan") == 1


def test_finds_repeats_at_any_block_offset_unless_shorter_than_window(spark):
    rows, expected_spans = [], {}
    for offset in range(40):
        for length in (34, 35, 61):
            for prefix_length in (offset, 3 * offset % 19):
                doc_id = len(rows)
                passage = generate_text(length, (offset, length))
                rows.append(
                    (
                        doc_id,
                        f"{generate_text(prefix_length, doc_id)}\n{passage}\t{generate_text(offset % 3, -doc_id - 1)}",
                    )
                )
                expected_spans[doc_id] = (
                    [(prefix_length, prefix_length + length)] if length >= 35 else []
                )
    result_df = remove_repeated_passages(
        with_colliding_columns(documents(spark, rows), "copies"), bundle_bytes=3000
    )
    assert {
        row.doc_id: list(map(tuple, row.removed_spans)) for row in result_df.collect()
    } == expected_spans


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 3000), (4, 9), (13, 2)])
def test_overlapping_and_partial_repeats_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(str(rng.randrange(vocabulary)) for _ in range(doc_id)))
        for doc_id in range(90)
    ]
    rows += [(100, "same " * 40), (101, "A a " * 3), (None, None), rows[50]]
    result_df = remove_repeated_passages(
        documents(spark, rows), window, bundle_bytes=500
    ).drop("removed_spans")
    assert to_multiset(result_df) == to_multiset(
        reference_substring_dedup(rows, window)
    )


@pytest.mark.parametrize("fan_out", [8, 4])
def test_fan_out_limit_bounds_rows_per_bucket_without_changing_results(
    spark, monkeypatch, fan_out
):
    original_lookup = substring_dedup._answer

    def lookup_with_size_check(requests):
        assert len(requests) <= fan_out
        return original_lookup(requests)

    monkeypatch.setattr(substring_dedup, "_answer", lookup_with_size_check)
    monkeypatch.setattr(substring_dedup, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 5000)
    shared_passage = generate_text(40, "common")
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 23, doc_id)} {shared_passage} x{doc_id} {generate_text(30 + doc_id % 9, -1 - doc_id // 2)}",
        )
        for doc_id in range(200)
    ]
    rows += [(None, None), rows[7]]
    bundle_bytes = sum(len(text or "") for _, text in rows) // 60
    result_df = remove_repeated_passages(
        documents(spark, rows), bundle_bytes=bundle_bytes
    ).drop("removed_spans")
    assert to_multiset(result_df) == to_multiset(reference_substring_dedup(rows, 35))


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert repeated_passages(spark, empty_dir).collect() == []
