"""Build a trigram index of documents and translate regular expressions into Boolean queries on it.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase ASCII, so one index
serves case-sensitive and case-insensitive patterns. Queries may return false positives, but never false negatives.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    sequence,
    substring,
    when,
)

# A subpattern that matches more strings than this is not expanded into an exact set.
MAX_EXACT_STRINGS = 12
# Patterns are analysed in Python but run in Java, which interprets this syntax differently: nested character
# classes, class intersections, vertical whitespace, and the flags for comments and Unicode case.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class Query:
    """An AND of its parts if ``needs_all`` is set, otherwise an OR. Each part is a trigram or a subquery."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                part.trigrams() if isinstance(part, Query) else {part}
                for part in self.parts
            )
        )

    def bitmap(self) -> Column:
        """Return an expression that aggregates a block's postings into a bitmap of matching documents."""
        bitmaps = (
            part.bitmap() if isinstance(part, Query) else _posting_bitmap(part)
            for part in self.parts
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = Query(True, ())
# The analysis result for a subpattern: the exact set of strings it matches, or a query that all of them satisfy.
_RegexInfo = frozenset[str] | Query
_EMPTY_STRING_SET = frozenset([""])


def _posting_bitmap(trigram: str) -> Column:
    return bit_or(when(col("trigram") == trigram, col("bitmap")).otherwise(0))


def _and_query(parts: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _or_query(parts: Iterable[Query]) -> Query:
    distinct_parts = tuple(dict.fromkeys(parts))
    return MATCH_ALL if MATCH_ALL in distinct_parts else Query(False, distinct_parts)


def _to_query(known: _RegexInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _or_query(
        _and_query(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(known)
    )


def _analyse_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        exact_strings = frozenset().union(*branches)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return _or_query(map(_to_query, branches))


def _analyse_concatenation(parts: Iterable[_RegexInfo]) -> _RegexInfo:
    conjuncts, exact_strings = [], _EMPTY_STRING_SET
    for part in parts:
        if isinstance(part, Query):
            conjuncts, exact_strings = [
                *conjuncts,
                exact_strings,
                part,
            ], _EMPTY_STRING_SET
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], part
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in part
            )
    return (
        _and_query(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyse_regex_node(node: tuple) -> _RegexInfo:
    match node:
        case (syntax.LITERAL, code) if code < 128:
            return frozenset([chr(code).lower()])
        case (syntax.IN, members):
            return _analyse_alternation(
                [_analyse_regex_node(member) for member in members]
            )
        case (syntax.RANGE, (low, high)) if high - low < MAX_EXACT_STRINGS:
            return _analyse_alternation(
                [
                    _analyse_regex_node((syntax.LITERAL, code))
                    for code in range(low, high + 1)
                ]
            )
        case (syntax.BRANCH, (_, branches)):
            return _analyse_alternation(
                [
                    _analyse_concatenation(map(_analyse_regex_node, branch))
                    for branch in branches
                ]
            )
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _analyse_concatenation(map(_analyse_regex_node, body))
        case (
            syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT,
            (min_count, max_count, body),
        ):
            body_info = _analyse_concatenation(map(_analyse_regex_node, body))
            if (min_count, max_count) == (0, 1):
                return _analyse_alternation([_EMPTY_STRING_SET, body_info])
            required_info = _analyse_concatenation([body_info] * min(min_count, 3))
            return (
                required_info
                if min_count == max_count <= 3
                else _to_query(required_info)
            )
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _):
            return _EMPTY_STRING_SET
    return MATCH_ALL


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or ``MATCH_ALL`` if the pattern has no required trigrams."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(
            _analyse_concatenation(map(_analyse_regex_node, syntax.parse(pattern)))
        )
    except re.error:
        return MATCH_ALL


def posting_block_and_bit() -> tuple[Column, Column]:
    """Return a document's 64-id block and its bit mask in that block. Rows that share both are candidates together."""
    doc_id = "coalesce(cast(doc_id AS bigint), 0)"
    return expr(f"shiftright({doc_id}, 6)"), expr(
        f"shiftleft(1L, cast({doc_id} & 63 AS int))"
    )


def build_trigram_index(
    docs: DataFrame, include_trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index: for each ``trigram`` and ``block``, a ``bitmap`` of the documents containing it.

    Bitmaps are merged before the shuffle, and even the most frequent trigram's posting list is spread across blocks.
    If the queries are known in advance, pass ``include_trigrams`` to index only their trigrams.
    """
    block, bit = posting_block_and_bit()
    # Cast to binary so that substring can seek to an offset without scanning the text from the start.
    lowercased = docs.select(
        block.alias("block"),
        bit.alias("bit"),
        lower("text").cast("binary").alias("bytes"),
    )
    positions = lowercased.withColumn(
        "at", explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    )
    occurrences = positions.withColumn(
        "trigram", substring("bytes", col("at"), 3).cast("string")
    )
    if include_trigrams is not None:
        occurrences = occurrences.filter(col("trigram").isin(sorted(include_trigrams)))
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("bitmap"))
