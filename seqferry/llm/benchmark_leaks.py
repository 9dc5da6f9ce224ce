"""Detect benchmark contamination in documents, including copies with changed numbers, names and units.

Documents and benchmark items are normalized to *templates*: tokens without case or punctuation, with each number,
name and unit replaced by a typed placeholder, or *slot*. Sliding windows over the templates are hash-joined. Matches
between a document and an item at the same offset form an *alignment*, which counts if its slot mapping is one-to-one:
equal values in the item are equal in the document, and distinct values stay distinct. Rows are processed with
built-in DataFrame functions only.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    initcap,
    least,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    upper,
    when,
    xxhash64,
    zip_with,
)

from seqferry.llm.frames import (
    broadcast_or_salted_join,
    broadcast_if_small,
    pack_rows,
    row_key,
    unpack_rows,
    text_or_empty,
)
from seqferry.session import materialize

TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{N}+(?:[.,]\p{N}+){0,6}|[%°\p{Sc}]"
# English number words.
ONES = "one two three four five six seven eight nine"
TEENS = (
    "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
)
TENS = "twenty thirty forty fifty sixty seventy eighty ninety"
SCALES = "hundred thousand million billion"
NUMBER_WORDS = f"zero {ONES} {TEENS} {TENS} {SCALES}"
# Units of length, mass, volume, time, speed, currency and ratio. Matched only after a number, with an optional plural s.
UNITS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot feet
    yard mile mg g kg gram kilogram ton ounce oz pound lb ml l liter litre gallon cup second minute min hour h day
    week month year mph kph cent dollar euro percent degree % °"""
# English words that are capitalised at the start of a sentence and must not be treated as names.
SENTENCE_STARTERS = """A An The This That These Those There It Its He She They We You His Her Their Our My Your If When While
    After Before Then Now Since Because Although So But And Or As At By For From In Of On To With What Which Who Whose
    Why Where How Is Are Was Were Do Does Did Can Will Each Every All Some No Not Both Find Give Given Let Suppose
    Assume Calculate Compute Determine Solve Write"""

# Conservative size estimate for one indexed window in a hash table.
_WINDOW_BYTES = 320
# The Bloom filter has at most 2**BLOOM_FILTER_BITS words: about 1% false positives at five million indexed windows.
BLOOM_FILTER_BITS = 20
# Grouping key of a document-item pair. The ``wording`` hash distinguishes items with duplicate or null ids.
_MATCH_COLUMNS = ("row_key", "item_id", "wording", "n_tokens")


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for leak detection.

    An item has leaked if consistent alignments cover at least ``min_covered`` tokens or ``min_share`` of its tokens.
    Items shorter than ``window`` are matched in full, and those under ``min_item_tokens`` are skipped as too generic.
    ``min_consistency`` allows for slot values that are equal by chance.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_covered: int = 13
    min_share: float = 0.8
    min_consistency: float = 0.75


def _regex_alternation(words: str) -> str:
    return "|".join(words.split())


def _tokenize_with_spaces() -> Column:
    """Tokenize ``text`` into a single string in which each token is preceded by one space."""
    return concat(
        lit(" "),
        array_join(regexp_extract_all(text_or_empty(), lit(TOKEN_PATTERN), 0), " "),
    )


def _hyphenate_numbers(tokenized_text: Column) -> Column:
    """Hyphenate multi-word numbers such as "twenty five" and "3 million" so that they fill a single slot, like "7"."""
    adjacent_pairs = [
        (TENS, ONES),
        (SCALES, NUMBER_WORDS),
        (rf"\d[\d.,]{{0,8}} {NUMBER_WORDS}", SCALES),
    ]
    lookarounds = (
        rf"(?=(?:{_regex_alternation(second)})(?![^ ]))(?<= (?:{_regex_alternation(first)}) )"
        for first, second in adjacent_pairs
    )
    return regexp_replace(tokenized_text, f" (?i:{'|'.join(lookarounds)})", "-")


def _with_template(tokenized_df: DataFrame) -> DataFrame:
    """Replace the ``spaced`` column with the token arrays ``values`` and ``template``, which differ at the slots."""
    tokenized_df = tokenized_df.withColumn("spaced", _hyphenate_numbers(col("spaced")))
    masked_text = regexp_replace(
        "spaced",
        rf" (?:\p{{N}}|(?i:{_regex_alternation(NUMBER_WORDS)})(?![^ -]))[^ ]*",
        " <number>",
    )
    masked_text = regexp_replace(
        masked_text,
        rf" (?:\p{{Sc}}|(?<=> )(?i:(?:{_regex_alternation(UNITS)})s?)(?![^ ]))",
        " <unit>",
    )
    name_pattern = rf" (?=\p{{Lu}}\p{{Ll}})(?!(?:{_regex_alternation(SENTENCE_STARTERS)})(?![^ ]))[^ ]+"
    masked_text = regexp_replace(masked_text, name_pattern, " <name>")

    def split_tokens(text: Column) -> Column:
        return split(upper(ltrim(text)), " ")

    return tokenized_df.withColumns(
        {"values": split_tokens(col("spaced")), "template": split_tokens(masked_text)}
    ).drop("spaced")


def _build_token_windows(templates_df: DataFrame, width: int) -> DataFrame:
    """Return one row per sliding window, with its position ``at``, join ``key`` and ``values``.

    The template of a window that is mostly slots is not selective enough, so such windows are keyed on their values.
    """
    n_windows = size("template") - width + 1
    windows_df = templates_df.withColumn(
        "at", explode(when(n_windows > 0, sequence(lit(0), n_windows - 1)))
    )
    template, values = (
        [col(name)[col("at") + offset] for offset in range(width)]
        for name in ("template", "values")
    )
    n_slots = sum(token.startswith("<").cast("int") for token in template)
    join_key = when(2 * n_slots > width, xxhash64(*values)).otherwise(
        xxhash64(*template)
    )
    sliced_cols = {
        name: F.slice(name, col("at") + 1, width) for name in ("template", "values")
    }
    return windows_df.withColumns({"key": join_key, **sliced_cols})


def _build_item_windows(
    items: DataFrame, rules: LeakDetectionConfig
) -> tuple[DataFrame, list[int]]:
    """Return the window index of all benchmark items and the distinct window widths."""
    # Name detection depends on case: it finds no names in upper- or lowercase copies, and treats almost every word
    # as a name in title case. Index a case variant for each situation.
    tokenized_text = col("spaced")
    case = col("case")
    cases = explode(lit(["given", "lower", "title"])).alias("case")
    recased_text = (
        when(case == "lower", lower(tokenized_text))
        .when(case == "title", initcap(tokenized_text))
        .otherwise(tokenized_text)
    )
    variants_df = items.select(
        "item_id", _tokenize_with_spaces().alias("spaced"), cases
    ).distinct()
    variants_df = variants_df.withColumns(
        {
            "wording": xxhash64(tokenized_text),
            "spaced": recased_text,
            "only_verbatim": case == "title",
        }
    )
    variants_df = _with_template(variants_df).withColumn("n_tokens", size("template"))
    variants_df = materialize(
        variants_df.filter(col("n_tokens") >= rules.min_item_tokens)
    )

    width_col = least("n_tokens", lit(rules.window))
    widths = sorted(
        {
            rules.window,
            *(row[0] for row in variants_df.select(width_col).distinct().collect()),
        }
    )
    windows_df = reduce(
        DataFrame.union,
        (
            _build_token_windows(variants_df.filter(width_col == width), width)
            for width in widths
        ),
    )
    slots = zip_with(
        "template", "values", lambda token, value: when(token.startswith("<"), value)
    )
    index_df = windows_df.select(
        "key",
        *_MATCH_COLUMNS[1:],
        col("at").alias("item_at"),
        slots.alias("slots"),
        "only_verbatim",
    )
    return materialize(index_df.distinct()), widths


def _apply_bloom_filter(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Keep probe rows whose key may be in the index, so that few windows are shuffled even for a large benchmark.

    Each indexed key sets four bits in one word of a blocked Bloom filter, whose bounded size allows broadcasting it.
    """
    word_index = shiftrightunsigned("key", 64 - BLOOM_FILTER_BITS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {6 * n}) & 63))" for n in range(4)
        )
    )
    bloom_filter_df = index_df.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("set_bits")
    )
    joined_df = probe_df.join(broadcast(bloom_filter_df), word_index == col("word"))
    return materialize(
        joined_df.filter(col("set_bits").bitwiseAND(bitmask) == bitmask).select(
            *probe_df.columns
        )
    )


def _collect_union(arrays: Column) -> Column:
    """Aggregate arrays into their union. They hold one item's positions or slots, so its length bounds the result."""
    return array_distinct(flatten(collect_set(arrays)))


def _compute_alignments(matches_df: DataFrame, min_consistency: float) -> DataFrame:
    """Return the item token positions ``covered`` by each alignment. Inconsistent ones count only verbatim windows."""
    slot_value_pairs = zip_with(
        "slots",
        "values",
        lambda slot, value: struct(slot.alias("slot"), value.alias("value")),
    )
    bindings = F.filter(slot_value_pairs, lambda binding: binding["slot"].isNotNull())
    is_changed = exists(bindings, lambda binding: binding["slot"] != binding["value"])
    positions = sequence("item_at", col("item_at") + size("slots") - 1)
    matches_df = matches_df.filter(~(col("only_verbatim") & is_changed))
    alignments_df = matches_df.groupBy(*_MATCH_COLUMNS, col("at") - col("item_at")).agg(
        _collect_union(positions).alias("as_template"),
        _collect_union(when(~is_changed, positions)).alias("verbatim"),
        _collect_union(bindings).alias("bindings"),
        bool_or(is_changed).alias("is_changed"),
    )
    n_one_to_one = least(
        *(size(array_distinct(f"bindings.{field}")) for field in ("slot", "value"))
    )
    is_consistent = n_one_to_one >= min_consistency * size("bindings")
    return alignments_df.select(
        *_MATCH_COLUMNS,
        when(is_consistent, col("as_template"))
        .otherwise(col("verbatim"))
        .alias("covered"),
        (is_consistent & col("is_changed")).alias("reparameterised"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return a row for each document (``row_key``) and benchmark item (``item_id``) that has leaked into it.

    ``coverage`` is the fraction of the item's tokens that matched, and ``reparameterised`` indicates whether any slot
    value changed. If the benchmark is too large to broadcast, the join salts its frequent window keys.
    """
    index_df, widths = _build_item_windows(items, rules)
    tokenized_df = docs.select(
        row_key(docs).alias("row_key"), _tokenize_with_spaces().alias("spaced")
    )
    probe_df = reduce(
        DataFrame.union,
        (_build_token_windows(_with_template(tokenized_df), width) for width in widths),
    )
    candidates_df = _apply_bloom_filter(probe_df.drop("template"), index_df)
    matches_df = broadcast_or_salted_join(
        candidates_df,
        index_df,
        "key",
        ["row_key", "at"],
        index_df.count() * _WINDOW_BYTES,
    )

    coverage_df = (
        _compute_alignments(matches_df, rules.min_consistency)
        .groupBy(*_MATCH_COLUMNS)
        .agg(
            size(_collect_union(col("covered"))).alias("n_covered"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    coverage = col("n_covered") / col("n_tokens")
    leaks_df = coverage_df.filter(
        (col("n_covered") >= rules.min_covered) | (coverage >= rules.min_share)
    )
    return leaks_df.select(
        "row_key", "item_id", coverage.alias("coverage"), "reparameterised"
    )


def flag_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, their maximum ``coverage`` and ``reparameterised``.

    ``items`` must have ``item_id`` and ``text`` columns. Null and empty texts never match on either side, and an empty
    benchmark flags no documents. Texts are searched in full regardless of length. Duplicate documents and those with
    a null id each get their own result. Duplicate items count once; an item with a null id marks a document as
    contaminated but is not listed in ``item_ids``. Added columns overwrite existing columns of the same name.
    """
    leaks_by_doc = find_leaks(docs, items, rules).groupBy("row_key")
    flagged_df = materialize(
        leaks_by_doc.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    estimated_bytes = flagged_df.agg(F.sum(128 + 8 * size("item_ids"))).first()[0] or 0
    joined_df = pack_rows(docs, row_key=row_key(docs)).join(
        broadcast_if_small(flagged_df, estimated_bytes), "row_key", "left"
    )
    return unpack_rows(
        joined_df.select(
            "row",
            col("item_ids").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )
