"""Tests for secret scanning. All keys and passwords in this module are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqferry.llm.queries import secret_spans
from seqferry.llm.secret_scan import BASE_RULES, DEFAULT_RULES, SecretRule, scan_secrets
from seqferry.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_trigram_index,
    build_trigram_query,
)
from tests.checks import to_multiset, get_executed_plan
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    has_python_udf,
    with_colliding_columns,
)

ACCESS_KEY = "AKIA" + "MADEUP0" * 3
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
EDGE_CASE_TEXTS = [
    '😀 İ PassWord\' :  "hunter22" and ApiKey=abcdef, api_key=abcde',
    "token=token: swallowed",
    "toKen = notascii",
    f"secret={'0a' * 12} {'b' * 23} {ACCESS_KEY}{'c' * 24} {ACCESS_KEY[:19]} {ACCESS_KEY.lower()}",
    "a" * 24 + "pikey=longenough",
    "passwd\n= nextline",
    "token=made-up " * 3000,
    "ab",
]


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def holds(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        holds(subquery, text) for subquery in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in DEFAULT_RULES),
        "ab(c|de)+f",
        "(abc)?d{2,}e",
        "x[^a]yz|abc*d",
        "(?:a|bb){3}é[a-c]de",
    ],
)
@given(data=st.data())
@settings(deadline=None, max_examples=25)
def test_trigram_query_has_no_false_negatives(pattern, data):
    matching_texts = st.from_regex(
        re.compile(pattern, re.ASCII), alphabet=st.characters(max_codepoint=255)
    )
    assert holds(build_trigram_query(pattern), data.draw(matching_texts))


def test_trigram_query_requires_mandatory_trigrams_or_falls_back_to_full_scan():
    assert build_trigram_query("Ab[cd]e.*fgh").trigrams() == {
        "abc",
        "bce",
        "abd",
        "bde",
        "fgh",
    }
    assert not holds(build_trigram_query("Ab[cd]e.*fgh"), "abc bde fgh")
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert {
        build_trigram_query(pattern)
        for pattern in ("abc|d", "(abc)*", r"\p{L}abc", "ab[c[d]]")
    } == {MATCH_ALL}


def test_query_matches_reference_on_edge_cases_without_python_udfs(
    spark, corpus_dir, corpus
):
    def build_expected_row(doc):
        spans = reference_secret_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result_df = secret_spans(spark, corpus_dir)
    assert to_multiset(result_df) == to_multiset(list(map(build_expected_row, corpus)))
    assert not has_python_udf(get_executed_plan(result_df))


def test_handles_edge_case_matches_with_duplicate_and_null_ids(
    spark, without_broadcasts
):
    rows = [
        (doc_id, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for doc_id in (63 - 9 * i, 63, None)
    ]
    scanned_rows = scan_secrets(
        with_colliding_columns(documents(spark, rows), "secrets"), BASE_RULES
    ).collect()
    assert_colliding_columns_preserved(scanned_rows)
    assert to_multiset(
        [(row.doc_id, row.secrets) for row in scanned_rows]
    ) == to_multiset([(doc_id, reference_secret_spans(text)) for doc_id, text in rows])


def test_detects_known_secret_formats(spark):
    samples = {
        "private_key": "-----BEGIN MADE UP PRIVATE KEY-----",
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "made-up-" * 2,
        "google": "AIza" + "Z" * 35,
        "stripe": "sk_live_" + "Z" * 16,
        "jwt": "eyJmadeupxx.eyJmadeupxx.madeupxx",
        "bearer": "Bearer " + "Z" * 20,
        "url_password": "://nobody:madeup@",
    }
    result_df = scan_secrets(
        documents(
            spark,
            [
                (doc_id, f"see {text} here")
                for doc_id, text in enumerate(samples.values())
            ],
        )
    )
    assert to_multiset(result_df.select("secrets")) == to_multiset(
        [([(kind, 4, 4 + len(text))],) for kind, text in samples.items()]
    )


def test_verifies_only_trigram_index_candidates(spark):
    docs_df = documents(spark, [(1, "pin 12"), (2, "pin 34")])
    postings_df = build_trigram_index(docs_df.filter("doc_id = 2"))
    assert to_multiset(postings_df) == to_multiset(
        [(trigram, 0, 4) for trigram in ("pin", "in ", "n 3", " 34")]
    )
    result_df = scan_secrets(
        docs_df,
        [SecretRule("pin", r"pin \d+"), SecretRule("digits", r"\d+")],
        postings_df,
    )
    assert to_multiset(result_df.select("doc_id", "secrets.kind")) == to_multiset(
        [(1, ["digits"]), (2, ["pin", "digits"])]
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert secret_spans(spark, empty_dir).collect() == []
