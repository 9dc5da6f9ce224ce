from collections import Counter

import pytest

import corpus_pipeline
from seqferry.llm.token_files import read_token_files
from tests.checks import to_multiset, read_parquet_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_pipeline_chains_stages_and_resumes_after_interruption(
    spark, corpus_dir, tmp_path, capsys
):
    clean_texts = {doc_id: generate_text(100, doc_id) for doc_id in range(10)}
    texts = {
        **clean_texts,
        0: f"Home | News | Sport\n{clean_texts[0]}",
        10: "Too short.",
        11: " | ".join(generate_text(80, 11).split()),
        12: clean_texts[0],
        13: replace_words(clean_texts[1], [50], 13),
        14: f"{generate_text(60, 14)} {read_parquet_rows(corpus_dir, 'benchmark')[0]['text']}",
    }
    rows = [
        (doc_id, text, "en", "rare" if doc_id < 2 else "common", len(text))
        for doc_id, text in texts.items()
    ]
    documents(spark, rows, DOCS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (tmp_path / "benchmark.parquet").symlink_to(f"{corpus_dir}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    cleaned, deduplicated, decontaminated, mixed = (
        spark.read.parquet(str(tmp_path / "out" / name)).collect()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert sorted(row.doc_id for row in cleaned) == [*clean_texts, 12, 13, 14]
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 14]
    assert to_multiset(decontaminated) == to_multiset(
        [
            (doc_id, text, "en", rows[doc_id][3], len(text))
            for doc_id, text in clean_texts.items()
        ]
    )
    assert set(mixed) <= set(decontaminated) and Counter(
        row.source for row in mixed
    ) == {"rare": 6, "common": 4}
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    stored_df = read_token_files(spark, str(tmp_path / "out" / "tokens")).drop("ids")
    assert to_multiset(stored_df) == to_multiset(
        [(row.doc_id, row.start, row.n_tokens) for row in encoded]
    )

    # Simulate a run interrupted after writing the token files but before committing the final table.
    (tmp_path / "out" / "token_ids" / "_SUCCESS").unlink()
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "out").rglob("*")
    }
    corpus_pipeline.main([str(tmp_path), "--output", str(tmp_path / "out")])
    assert [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()] == [
        13,
        11,
        10,
        10,
        10,
    ]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert set((tmp_path / "out").iterdir()) - set(original_mtimes) == {
        tmp_path / "out" / "token_ids-2"
    }
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "out" / "token_ids-2"))
    ) == to_multiset(encoded)


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 7),
        ("near_dedup", 13),
        ("decontamination", 14),
        ("mixing", 10),
        ("token_ids", 14),
    ],
)
def test_each_stage_handles_edge_cases_and_colliding_columns(
    spark, corpus_dir, name, n_rows
):
    docs_df = with_colliding_columns(
        documents(spark, EDGE_CASE_ROWS, DOCS_SCHEMA),
        "kept",
        "contaminated",
        "shard",
        "n_words",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    rows = result_df.collect()
    assert len(rows) == n_rows
    if name != "token_ids":
        assert result_df.dtypes == docs_df.dtypes
        assert {(row.kept, row.contaminated, row.shard) for row in rows} == {
            ("own",) * 3
        }
        assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
