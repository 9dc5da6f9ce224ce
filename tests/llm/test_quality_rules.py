from collections import Counter

from seqferry.llm.quality_rules import QualityRules, apply_quality_rules
from seqferry.llm.queries import quality_verdicts
from tests.checks import to_multiset, get_executed_plan, read_parquet_rows
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    words_of,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_match_reference_on_edge_cases_without_shuffle(
    spark, corpus_dir, corpus
):
    result_df = quality_verdicts(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    rows = result_df.collect()
    assert to_multiset([row[:7] for row in rows]) == to_multiset(
        [(doc["doc_id"], *reference_quality_metrics(doc["text"])) for doc in corpus]
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_drops_low_quality_and_keeps_clean_documents(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(data_dir, "labels")
    }
    rows = quality_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    confusion_matrix = Counter(
        (label_by_id[row.doc_id], row.kept) for row in rows if row.doc_id in label_by_id
    )
    assert confusion_matrix[0, False] >= 20 and confusion_matrix[1, True] >= 300
    assert confusion_matrix[0, True] == confusion_matrix[1, False] == 0


def test_each_rule_removes_matching_lines(spark):
    body = generate_text(80, 1)
    unterminated_line = generate_text(30, 2) + " and so"
    valid_lines = [
        body,
        "",
        "Really?",
        "He said “stop.”\r",
        unterminated_line,
        "これは文です。",
    ]
    punctuation = ["A heading", "BUY!! NOW!! CHEAP!!", "one### two$$$ three."]
    navigation = ["News | Sport | Weather.", "Read more..."]
    boilerplate = [
        "This site uses cookies.",
        "© 2020 Someone. All Rights Reserved.",
        "Really?",
    ]
    text = "\n".join(
        [*navigation, *valid_lines[:3], *punctuation, *valid_lines[3:], *boilerplate]
    )
    row = apply_quality_rules(documents(spark, [(1, text)])).first()
    assert row.clean_text == "\n".join(valid_lines) and row.kept
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (3, 2, 3)
    assert row.removed_chars == len(
        "".join(words_of(" ".join(punctuation + navigation + boilerplate)))
    )


def test_keeps_document_when_at_most_half_of_characters_are_removed(spark):
    rows = [(1, "abc def.\nheading"), (2, "abc def.\nheadings"), (3, None), (4, "")]
    result_df = apply_quality_rules(documents(spark, rows), QualityRules(min_words=1))
    assert to_multiset(result_df.select("doc_id", "kept", "clean_text")) == to_multiset(
        [(1, True, "abc def."), (2, False, "abc def."), (3, False, ""), (4, False, "")]
    )


def test_preserves_input_columns_unless_overwritten_by_output(spark):
    docs_df = with_colliding_columns(
        documents(spark, [(1, generate_text(50, 1))]), "kept", "N_WORDS"
    )
    rows = apply_quality_rules(docs_df).collect()
    assert_colliding_columns_preserved(rows)
    assert (rows[0].kept, rows[0].n_words) == (True, 50)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert quality_verdicts(spark, empty_dir).collect() == []
