import textwrap
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from seqferry.llm.license_scan import scan_licenses
from seqferry.llm.license_texts import DEFAULT_TEMPLATES, LicenseTemplate
from seqferry.llm.patience import align, longest_increasing_subsequence
from seqferry.llm.queries import license_findings
from tests.checks import to_multiset, get_executed_plan
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-Reserved",
    "Released under the MIT License.": "MIT",
}
MIT_TEXT = next(
    template.text for template in DEFAULT_TEMPLATES if template.license == "MIT"
)


def rises(values) -> bool:
    return all(a < b for a, b in pairwise(values))


def run_license_scan(spark, texts, **options) -> list:
    return (
        scan_licenses(documents(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


@given(st.lists(st.integers(0, 9), max_size=9))
@settings(deadline=None)
def test_longest_increasing_subsequence_is_optimal(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert rises([index for index, _ in subsequence]) and rises(
        [value for _, value in subsequence]
    )
    assert not any(map(rises, combinations(values, len(subsequence) + 1)))


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
@settings(deadline=None)
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert rises([i for i, _ in pairs]) and rises([j for _, j in pairs])
    assert len(align(text, text)) == len(text)


def test_align_matches_locally_unique_words_between_anchors():
    assert align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]
    assert align("1a2a3", "4a5a6") == []
    assert align("CAB", "ABC") == [(1, 0), (2, 1)]


def test_query_finds_expected_licenses_on_edge_cases_without_shuffle(
    spark, corpus_dir, corpus
):
    def get_expected_licenses(text):
        return [
            license_id
            for notice, license_id in NOTICES.items()
            if notice.lower() in (text or "").lower()
        ]

    result_df = license_findings(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    assert to_multiset(result_df.select("doc_id", "licenses")) == to_multiset(
        [(doc["doc_id"], get_expected_licenses(doc["text"])) for doc in corpus]
    )


def test_distinguishes_similar_templates_in_code_comments(spark):
    comments = [
        textwrap.indent(textwrap.fill(template.text.upper(), 50), " * ")
        for template in DEFAULT_TEMPLATES
    ]
    rows = run_license_scan(
        spark,
        [
            f"{generate_text(30, 1)}\n{comment}\n{generate_text(30, 2)}"
            for comment in comments
        ],
    )
    assert [
        [(match.license, match.coverage) for match in row.license_matches]
        for row in rows
    ] == [[(template.license, 1.0)] for template in DEFAULT_TEMPLATES]


def test_edits_reduce_coverage_and_keyword_mentions_do_not_match(spark):
    mentions = [
        " ".join(reversed(MIT_TEXT.split())),
        "Released under the BSD License.",
        "Er kam mit einer License.",
        "All seats are reserved, and rights vary.",
    ]
    edited_row, *mention_rows = run_license_scan(
        spark,
        [
            replace_words(MIT_TEXT, range(7, 80, 12), 1).replace("including", "and"),
            *mentions,
        ],
    )
    assert (
        edited_row.licenses == ["MIT"]
        and 0.85 < edited_row.license_matches[0].coverage < 0.95
    )
    assert [(row.licenses, row.license_category) for row in mention_rows] == [
        ([], None)
    ] * 4


def test_reports_offsets_of_repeated_notices_in_long_text(spark):
    text = (
        f"😀 İ {generate_text(50_000, 1)} "
        + "Released under the MIT licence. " * 2
        + "ALL RIGHTS RESERVED"
    )
    (row,) = run_license_scan(spark, [text])
    assert [text[match.start : match.end] for match in row.license_matches] == [
        "Released under the MIT licence",
        "Released under the MIT licence",
        "ALL RIGHTS RESERVED",
    ]
    assert (row.licenses, row.license_category) == (
        ["LicenseRef-Reserved", "MIT"],
        "restricted",
    )


def test_breaks_ties_by_template_order_and_preserves_other_columns(spark):
    templates = [
        LicenseTemplate(name, "permissive", "freely", "use it freely")
        for name in ("First", "Second")
    ]
    docs_df = with_colliding_columns(
        documents(spark, [(1, "Use it freely!")]), "licenses"
    )
    rows = scan_licenses(docs_df, templates).collect()
    assert_colliding_columns_preserved(rows)
    assert rows[0].licenses == ["First"]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert license_findings(spark, empty_dir).collect() == []
