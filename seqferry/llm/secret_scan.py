"""Scan texts for credentials, using a trigram index to prefilter the candidate documents for each rule.

Rows are processed with built-in DataFrame functions only.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from seqferry.llm.frames import broadcast_or_salted_join, pack_rows, unpack_rows
from seqferry.llm.trigrams import (
    MATCH_ALL,
    Query,
    posting_block_and_bit,
    build_trigram_index,
    build_trigram_query,
)
from seqferry.session import materialize


@dataclass(frozen=True)
class SecretRule:
    """A rule reporting leftmost, non-overlapping regex matches whose ``group`` has at least ``min_length`` characters.

    The pattern uses Java regex syntax and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Rules for publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan; appending each sum would be quadratic in the number of matches."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda value, idx: value + coalesce(get(acc, idx - stride), lit(0))
        )

    return _evaluate_once(
        values,
        lambda v: aggregate(sequence(lit(0), log2(size(v)).cast("int")), v, scan_step),
    )


def _find_verified_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the rule's match spans. Gaps and matches alternate, so their cumulative lengths give the end offsets."""
    zipped_segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, lit(rule.pattern), 0).alias("match"),
        regexp_extract_all(text, lit(rule.pattern), rule.group).alias("value"),
    )

    def build_span(segment: Column, end: Column) -> Column:
        start = (end - length(segment["match"])).alias("start")
        secret = struct(lit(rule.kind).alias("kind"), start, end.alias("end")).alias(
            "secret"
        )
        return when(
            length(segment["value"]) >= rule.min_length,
            struct(start, lit(rank).alias("rank"), secret),
        )

    def build_spans(segments: Column) -> Column:
        end_offsets = _prefix_sums(
            transform(
                segments,
                lambda segment: length(segment["gap"]) + length(segment["match"]),
            )
        )
        return array_compact(zip_with(segments, end_offsets, build_span))

    return _evaluate_once(zipped_segments, build_spans)


def _with_candidate_bitmaps(
    df: DataFrame, postings: DataFrame, queries: list[Query]
) -> DataFrame:
    """Add ``candidates``, an array holding one bitmap per query for the row's block."""
    blocks = postings.groupBy("block").agg(
        array(*(query.bitmap() for query in queries)).alias("candidates")
    )
    blocks = materialize(
        blocks.filter(exists("candidates", lambda bitmap: bitmap != 0))
    )
    return broadcast_or_salted_join(
        df,
        blocks,
        "block",
        ["row.text"],
        blocks.count() * (64 + 8 * len(queries)),
        "left",
    )


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive).

    Rules without required trigrams, such as the hex rule, run on all texts. To skip building the index, pass
    ``postings`` precomputed by ``build_trigram_index`` for the same documents.

    Spans are sorted by start, then by rule order; spans from different rules may overlap. Null and empty texts have
    no spans, and texts of any length are scanned in full. Duplicate rows and rows with null ids each get their own
    result, and empty input returns no rows. An existing ``secrets`` column is replaced.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    block, bit = posting_block_and_bit()
    packed = pack_rows(docs, block=block, bit=bit)
    if queries:
        query_trigrams = sorted(
            set().union(*(query.trigrams() for query in queries.values()))
        )
        postings = (
            build_trigram_index(docs, query_trigrams)
            if postings is None
            else postings.filter(col("trigram").isin(query_trigrams))
        )
        packed = _with_candidate_bitmaps(packed, postings, list(queries.values()))

    text, spans_per_rule = col("row.text"), []
    is_candidate = {
        rule: col("candidates")[idx].bitwiseAND(col("bit")) != 0
        for idx, rule in enumerate(queries)
    }
    for rank, rule in enumerate(rules):
        has_match = when(is_candidate.get(rule, lit(True)), text.rlike(rule.pattern))
        spans_per_rule.append(
            when(has_match, _find_verified_spans(text, rule, rank)).otherwise(array())
        )
    return unpack_rows(
        packed.select(
            "row", sort_array(concat(*spans_per_rule))["secret"].alias("secrets")
        )
    )
