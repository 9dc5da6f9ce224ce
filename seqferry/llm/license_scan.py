"""Detect licenses by matching texts against templates with patience alignment, which tolerates edits and rewrapping."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_intersect, get, lit, sort_array

from seqferry.llm.license_texts import CATEGORIES, DEFAULT_TEMPLATES, LicenseTemplate
from seqferry.llm.patience import Pair, align
from seqferry.llm.words import map_text_batches

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}
# Search window on each side of the anchor word: _REACH text words per template word, plus _EXTRA_REACH words.
_REACH, _EXTRA_REACH = 2, 4
# Minimum fraction of aligned words in the span from the first aligned word to the last.
MIN_DENSITY = 0.6

_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_MATCHES_SCHEMA = "array<struct<license: string, category: string, start: bigint, end: bigint, coverage: double>>"


def _tokenize(text: str) -> list[str]:
    return [
        _SPELLING_VARIANTS.get(word, word)
        for word in map(str.lower, _WORD_PATTERN.findall(text))
    ]


class _TemplateMatcher:
    def __init__(self, template: LicenseTemplate):
        self.template = template
        self.words = _tokenize(template.text)
        self.required = _tokenize(template.required)
        if not (
            self.required
            and set(self.required) <= set(self.words)
            and template.category in CATEGORIES
        ):
            raise ValueError(
                f"{template.license} needs a known category, and required words that its text has"
            )
        self.key = self.required[0]

    def _align_around(self, words: list[str], anchor_idx: int) -> list[Pair]:
        """Align outwards from one occurrence of the anchor word ``key``, since a long text may have no unique words."""
        template_anchor_idx = self.words.index(self.key)
        words_before = self.words[:template_anchor_idx][::-1]
        words_after = self.words[template_anchor_idx + 1 :]
        left_pairs = align(
            words[
                max(
                    anchor_idx - _REACH * len(words_before) - _EXTRA_REACH, 0
                ) : anchor_idx
            ][::-1],
            words_before,
        )
        right_pairs = align(
            words[
                anchor_idx
                + 1 : anchor_idx
                + 1
                + _REACH * len(words_after)
                + _EXTRA_REACH
            ],
            words_after,
        )
        offsets = [
            *((-1 - i, -1 - j) for i, j in reversed(left_pairs)),
            (0, 0),
            *((1 + i, 1 + j) for i, j in right_pairs),
        ]
        return [(anchor_idx + i, template_anchor_idx + j) for i, j in offsets]

    def alignments(self, words: list[str], min_coverage: float) -> Iterator[list[Pair]]:
        for anchor_idx in (idx for idx, word in enumerate(words) if word == self.key):
            pairs = self._align_around(words, anchor_idx)
            is_dense = len(pairs) >= MIN_DENSITY * (pairs[-1][0] - pairs[0][0] + 1)
            has_required = {self.words[j] for _, j in pairs}.issuperset(self.required)
            if (
                len(pairs) / len(self.words) >= min_coverage
                and is_dense
                and has_required
            ):
                yield pairs


def _find_license_matches(
    text: str, wordings: list[_TemplateMatcher], min_coverage: float
) -> list[tuple]:
    words = _tokenize(text)
    vocabulary = set(words)
    eligible_matchers = (
        matcher for matcher in wordings if vocabulary.issuperset(matcher.required)
    )
    candidates = [
        (matcher, pairs)
        for matcher in eligible_matchers
        for pairs in matcher.alignments(words, min_coverage)
    ]
    if not candidates:
        return []

    # Resolve overlapping matches by the highest score: aligned template words minus missing ones.
    candidates.sort(key=lambda match: len(match[0].words) - 2 * len(match[1]))
    word_spans = list(_WORD_PATTERN.finditer(text))
    is_matched = np.zeros(len(words), bool)
    matches = []
    for matcher, pairs in candidates:
        first_idx = pairs[0][0]
        last_idx = pairs[-1][0]
        template = matcher.template
        if not is_matched[first_idx : last_idx + 1].any():
            is_matched[first_idx : last_idx + 1] = True
            coverage = len(pairs) / len(matcher.words)
            matches.append(
                (
                    template.license,
                    template.category,
                    word_spans[first_idx].start(),
                    word_spans[last_idx].end(),
                    coverage,
                )
            )
    return sorted(matches, key=lambda match: match[2])


def _scan(
    texts: pa.Array, wordings: list[_TemplateMatcher], min_coverage: float
) -> pa.Array:
    anchor_words = {matcher.key for matcher in wordings}
    anchor_words |= {
        variant for variant, word in _SPELLING_VARIANTS.items() if word in anchor_words
    }
    has_anchor = pc.match_substring_regex(
        texts, rf"(?i)(?:^|[\W_])(?:{'|'.join(sorted(anchor_words))})(?:[\W_]|$)"
    )
    matches = [[]] * len(texts)
    for idx in pc.indices_nonzero(has_anchor).to_pylist():
        matches[idx] = _find_license_matches(texts[idx].as_py(), wordings, min_coverage)
    return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``license_matches``, their sorted distinct ``licenses`` and the most restrictive ``license_category``.

    Each match has a ``license``, its ``category``, ``start`` and ``end`` offsets in code points, and ``coverage``: the
    fraction of template words that were aligned, ignoring case and punctuation. A text is aligned against a template
    only if it contains the template's required words. No shuffle is needed.

    Texts without a match, including null and empty ones, get empty arrays and a null category. Texts are searched in
    full regardless of length. Ties between templates go to the one listed first. Rows are scanned independently, so
    duplicate rows and null ids are preserved. Added columns overwrite existing columns of the same name.
    """
    scan_batch = partial(
        _scan,
        wordings=[_TemplateMatcher(template) for template in templates],
        min_coverage=min_coverage,
    )
    ranked_categories = array_intersect(
        lit(list(reversed(CATEGORIES))), "license_matches.category"
    )
    return docs.withColumn(
        "license_matches", map_text_batches(scan_batch, _MATCHES_SCHEMA)
    ).withColumns(
        {
            "licenses": sort_array(array_distinct("license_matches.license")),
            "license_category": get(ranked_categories, 0),
        }
    )
