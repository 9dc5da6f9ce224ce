import zlib

import numpy as np
import pyarrow as pa
import pytest

from seqferry.llm import quality_classifier
from seqferry.llm.quality_classifier import TrainingConfig, train_quality_model
from seqferry.llm.queries import quality_scores
from tests.checks import to_multiset, read_parquet_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    write_table,
)

LABELS_SCHEMA = "doc_id bigint, label bigint"


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_recall_is_high_for_both_classes(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    held_out_rows = [
        row
        for row in quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in label_by_id
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in held_out_rows
                    if label_by_id[row.doc_id] == quality
                ]
            )
            >= 0.95
        )


def test_scores_all_edge_cases_without_leaking_held_out_labels(
    spark, corpus_dir, corpus, tmp_path
):
    scored_rows = quality_scores(spark, corpus_dir).collect()
    assert to_multiset([row[:2] for row in scored_rows]) == to_multiset(
        [(doc["doc_id"], is_held_out(doc["doc_id"])) for doc in corpus]
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert (
        len({row.score for row in scored_rows if row.doc_id in (9001, 9002, 9003)}) == 1
    )

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    labels = [
        (row["doc_id"], row["quality"])
        for row in read_parquet_rows(corpus_dir, "labels")
    ]
    modified_labels = [
        (doc_id, 0 if is_held_out(doc_id) else quality) for doc_id, quality in labels
    ]
    write_table(
        tmp_path, "labels", modified_labels, doc_id=pa.int64(), quality=pa.int32()
    )
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scored_rows)


def test_learns_word_order_across_folds_independently_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "ROWS_PER_FOLD", 70)
    rows = [
        (
            doc_id,
            f"{generate_text(4, doc_id)} {'dog bites man' if doc_id % 2 else 'man bites dog'} here",
        )
        for doc_id in range(240)
    ]
    labels_df = documents(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    model = train_quality_model(
        with_colliding_columns(documents(spark, rows), "label", "lot"), labels_df
    )
    retrained_model = train_quality_model(
        documents(spark, rows[::-1] * 2, partitions=7), labels_df
    )
    assert np.array_equal(model.weights, retrained_model.weights)

    scored_rows = model.score(
        with_colliding_columns(documents(spark, rows[200:]), "score")
    ).collect()
    assert_colliding_columns_preserved(scored_rows)
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scored_rows)


def test_single_update_matches_ftrl_formula_and_respects_max_rows(spark):
    config = TrainingConfig(max_rows=1, epochs=1, alpha=0.5, beta=1.0, l1=0.1, l2=0.2)
    docs_df = documents(spark, [(1, ""), (2, None)])
    labels_df = documents(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    weights = train_quality_model(docs_df, labels_df, config).weights
    assert weights[weights != 0] == pytest.approx(
        [(0.5 - 0.1) / ((1.0 + 0.5) / 0.5 + 0.2)]
    )


def test_score_is_one_half_with_missing_or_conflicting_labels(spark, empty_dir):
    assert quality_scores(spark, empty_dir).collect() == []
    docs_df = documents(spark, [(1, "some words")])
    for labels in ([], [(1, 0), (1, 1)]):
        model = train_quality_model(
            docs_df, documents(spark, labels, LABELS_SCHEMA), TrainingConfig(epochs=1)
        )
        assert model.score(docs_df).first().score == 0.5
