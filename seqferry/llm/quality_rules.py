"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much content."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seqferry.llm.frames import pack_rows, unpack_rows
from seqferry.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    covered,
    map_text_batches,
    splitmix64,
    segment_sums,
    rolling_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Sentence terminators in Latin, Arabic, Indic and East Asian scripts, followed by any closing quotes and brackets.
SENTENCE_END_PATTERN = r"""[.!?…؟।。！？]["'”’»)\]]*"""
MENU_SEPARATOR_PATTERN = r"\s(?:[|>»›•·/]|::|>>)(?:\s|$)"
MENU_ENTRY_PATTERN = (
    r"(?i)^\s*(?:home|menu|search|next|previous|back to top|read more|share|skip to (?:main )?content"
    r"|(?:log|sign) ?(?:in|out|up)|about us|contact us|page \d+ of \d+)[\s.!]*$"
)
# Common phrases in website banners, footers and other boilerplate notices.
BOILERPLATE_PATTERN = (
    r"(?i)all rights reserved|privacy policy|terms of (?:use|service)|cookie policy|uses? (?:of )?cookies"
    r"|enable javascript|javascript is (?:disabled|required)|subscribe to our|follow us on|click here|lorem ipsum"
)

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "removed_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    short_line_words: int = 12
    max_marks_per_word: float = 0.5
    max_separators_per_word: float = 0.2
    max_notice_words: int = 30
    min_words: int = 50
    max_repeated_percent: int = 50
    max_removed_percent: int = 50


def _matches_regex(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_characters(words: TokenizedTexts, characters: bytes) -> np.ndarray:
    return words.count_bytes(
        np.logical_or.reduce([words.data == code for code in characters])
    )


def _evaluate_line_rules(
    lines: pa.Array, words: TokenizedTexts, rules: QualityRules
) -> dict[str, np.ndarray]:
    """Return a mask of the failing lines for each rule. Blank lines pass every rule."""
    n_words = words.counts
    has_end_punctuation = _matches_regex(lines, rf"(?:{SENTENCE_END_PATTERN}|[:;])\s*$")
    is_paragraph = (n_words > rules.short_line_words) & _matches_regex(
        lines, rf"{SENTENCE_END_PATTERN}\s"
    )
    is_noisy = (
        _count_characters(words, SYMBOLS + b"!?")
        > 1 + rules.max_marks_per_word * n_words
    )
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR_PATTERN).to_numpy()
    is_menu = (n_separators > 1) & (
        n_separators > rules.max_separators_per_word * n_words
    )
    return {
        "punctuation": (n_words > 0)
        & (is_noisy | ~(has_end_punctuation | is_paragraph)),
        "navigation": is_menu | _matches_regex(lines, MENU_ENTRY_PATTERN),
        "boilerplate": (n_words <= rules.max_notice_words)
        & _matches_regex(lines, BOILERPLATE_PATTERN),
    }


def _flag_duplicate_lines(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    codes = pc.dictionary_encode(lines).indices.to_numpy()
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(text_indices * len(lines) + codes, return_index=True)[1]] = (
        False
    )
    return is_duplicate


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count, for each text, the words covered by an n-gram that occurs more than once in that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    keys = rolling_hashes(words.hashes(), REPEAT_WINDOW)[starts] + splitmix64(
        words.owners()[starts]
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return segment_sums(
        covered(repeated_starts, REPEAT_WINDOW, len(words)), words.bounds
    )


def _clean_and_measure(texts: pa.Array, rules: QualityRules) -> pa.Array:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    offsets = lines_by_text.offsets.to_numpy()
    words = TokenizedTexts(lines)
    n_chars = segment_sums(words.lengths, words.bounds) - words.count_bytes(
        words.data & 0xC0 == 0x80
    )

    is_duplicate = (words.counts > 0) & _flag_duplicate_lines(
        lines, pc.list_parent_indices(lines_by_text).to_numpy()
    )
    failures = _evaluate_line_rules(lines, words, rules)
    failures["boilerplate"] |= is_duplicate
    is_removed = np.logical_or.reduce(list(failures.values()))
    clean_lines = pa.LargeListArray.from_arrays(
        sizes_to_offsets(~is_removed)[offsets], lines.filter(~is_removed)
    )

    line_metrics = {
        "n_words": words.counts,
        "word_chars": n_chars,
        "n_symbols": _count_characters(words, SYMBOLS),
        "n_dup_lines": is_duplicate,
        "removed_chars": n_chars * is_removed,
        **{f"n_{rule}_lines": failed for rule, failed in failures.items()},
    }
    metrics = {
        name: segment_sums(values, offsets) for name, values in line_metrics.items()
    }
    metrics["n_repeat_words"] = _count_repeated_words(TokenizedTexts(texts))
    clean_text = pc.binary_join(clean_lines, pa.scalar("\n", lines.type))
    return pa.StructArray.from_arrays(
        [*map(metrics.get, _METRIC_COLUMNS), clean_text],
        [*_METRIC_COLUMNS, "clean_text"],
    )


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's ``clean_text``, quality metrics and ``kept`` flag, in one pass without a shuffle.

    Texts are split on line feeds, and a line is removed if it fails any of three rules:

    - punctuation: it is neither a complete sentence nor a paragraph containing one, or has too many symbols;
    - navigation: it is a list of delimited links, or a single menu entry;
    - boilerplate: it is a short site notice, or duplicates an earlier line.

    ``n_<rule>_lines`` counts the failing lines, and ``removed_chars`` their non-whitespace characters. The other metrics
    describe the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    (the words covered by repeated word trigrams). ``base_failed`` flags a text that is too short or too repetitive.
    A document is kept unless that flag is set or cleaning removed too much of it.

    A null or empty text has zero counts and an empty ``clean_text``, and is rejected. Rows of any length are evaluated
    independently, so duplicate rows and null ids are preserved. Added columns replace existing ones of the same name.
    """
    schema = (
        "struct<"
        + "".join(f"{name}: bigint, " for name in _METRIC_COLUMNS)
        + "clean_text: string>"
    )
    with_metrics = pack_rows(
        docs,
        measures=map_text_batches(partial(_clean_and_measure, rules=rules), schema),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_percent * col(
        "n_words"
    )
    too_much_removed = 100 * col("removed_chars") > rules.max_removed_percent * col(
        "word_chars"
    )
    return (
        unpack_rows(with_metrics.select("row", "measures.*"))
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & ~too_much_removed)
    )
