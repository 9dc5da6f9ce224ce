"""The service's manifest validation rules. Labs' tools match on the messages, so their wording must not change."""

from seqferry.functions.sql_text import literal, to_sql_literals
from seqferry.operators.manifests.rules import (
    FILES,
    GATE,
    ColumnRule,
    FileRule,
    HeaderRule,
    ManifestRule,
    RowRule,
)
from seqferry.sources.manifests import (
    BASE_COLUMNS,
    FILE_COLUMNS,
    PAIRED_PLATFORM,
    UNREADABLE_MESSAGES,
    SINGLE_PLATFORM,
    has_column,
)

# Service constraints: required values, character sets, keywords, file suffixes and limits.
REQUIRED_VALUE_COLUMNS = (
    "batch",
    "collection_date",
    "country",
    "tags",
    "host",
    "specimen_organism",
    "primer_scheme",
    "instrument_platform",
)
ALLOWED_CHARACTERS = {
    "sample_name": "A-Za-z0-9._-",
    "batch": "A-Za-z0-9._-",
    "run_number": "A-Za-z0-9._-",
    "district": r"\sA-Za-z0-9:_-",
    "tags": "A-Za-z0-9:_-",
}
PATH_CHARACTERS = "A-Za-z0-9/._-"
REQUIRED_KEYWORDS = {
    "host": "human",
    "specimen_organism": "SARS-CoV-2",
    "primer_scheme": "auto",
}
CONTROL_TYPES = ("positive", "negative")
FILE_SUFFIXES = {
    "fastq1": "_1.fastq.gz",
    "fastq2": "_2.fastq.gz",
    "fastq": ".fastq.gz",
    "bam": ".bam",
}
MIN_FILE_BYTES = 100
EARLY_DATE_CUTOFF = "2019-01-01"
# A header containing all of these columns identifies the legacy manifest format, which is no longer supported.
LEGACY_FORMAT_COLUMNS = (
    "name",
    "specimenOrganism",
    "collectionDate",
    "submissionDescription",
    "instrument_model",
)


def _has_invalid_chars_sql(column: str, allowed_characters: str) -> str:
    char_class = allowed_characters.replace(r"\s", r"\p{IsWhite_Space}")
    return f"{column} NOT RLIKE " + literal(rf"\A[{char_class}]*+\z")


# Only the first failing precheck is reported for each manifest.
PRECHECK_RULES = (
    HeaderRule(
        "missing_file",
        "",
        "unreadable = 'missing'",
        UNREADABLE_MESSAGES["missing"],
        GATE,
    ),
    HeaderRule(
        "not_utf8", "", "unreadable = 'not_utf8'", UNREADABLE_MESSAGES["not_utf8"], GATE
    ),
    HeaderRule("no_samples", "", "NOT has_samples", "no samples in upload CSV", GATE),
    HeaderRule(
        "old_format",
        "",
        f"size(array_except(array({to_sql_literals(LEGACY_FORMAT_COLUMNS)}), header)) = 0",
        "upload CSV in old format; please provide in new format",
        GATE,
    ),
    HeaderRule(
        "no_name_column",
        "",
        "NOT array_contains(header, 'sample_name')",
        "no sample_name column in upload CSV",
        GATE,
    ),
    RowRule(
        "empty_name", "", "sample_name IS NULL", "sample_name cannot be empty", GATE
    ),
    ManifestRule(
        "repeated_name",
        "",
        "count(DISTINCT sample_name) < count(sample_name)",
        "sample_name must be unique",
        GATE,
    ),
)

_IS_FILE_COLUMN = " OR ".join(
    f"layout = '{layout}' AND column IN ({to_sql_literals(columns)})"
    for layout, columns in FILE_COLUMNS.items()
)
HEADER_RULES = (
    ColumnRule(
        "missing_column",
        "{column}",
        "NOT present",
        "column {column} missing from upload CSV",
    ),
    RowRule("surplus_cells", "", "is_long", "row has more cells than the header"),
    ColumnRule(
        "unexpected_column",
        "{column}",
        f"NOT (column IN ({to_sql_literals(BASE_COLUMNS)}) OR {_IS_FILE_COLUMN})",
        "unexpected column {column} found in upload CSV",
        FILES,
    ),
    HeaderRule(
        "no_file_column", "", "layout = 'none'", "no file columns in upload CSV", FILES
    ),
)

EMPTY_CELL_RULES = tuple(
    RowRule(
        "empty",
        column,
        f"{column} IS NULL AND {has_column(column)}",
        f"{column} cannot be empty",
    )
    for column in REQUIRED_VALUE_COLUMNS
)

CHARACTER_RULES = tuple(
    RowRule(
        "characters",
        column,
        _has_invalid_chars_sql(column, allowed),
        f"{column} can only contain characters ({allowed})",
    )
    for column, allowed in ALLOWED_CHARACTERS.items()
)

KEYWORD_RULES = (
    *(
        RowRule(
            "keyword",
            column,
            f"{column} != {literal(keyword)}",
            f"{column} can only contain the keyword {keyword}",
        )
        for column, keyword in REQUIRED_KEYWORDS.items()
    ),
    RowRule(
        "keyword",
        "instrument_platform",
        f"instrument_platform NOT IN ('{PAIRED_PLATFORM}', '{SINGLE_PLATFORM}')",
        f"instrument_platform can only contain one of the keywords {PAIRED_PLATFORM} or {SINGLE_PLATFORM}",
    ),
    RowRule(
        "keyword",
        "control",
        f"control NOT IN ({to_sql_literals(CONTROL_TYPES)})",
        "{control} in the control field is not valid: "
        "field must be either empty or contain the one of the keywords positive or negative",
    ),
)

_DATE_FORMAT_MESSAGE = (
    "collection_date must be in form YYYY-MM-DD and cannot include the time"
)
DATE_RULES = (
    RowRule(
        "early",
        "collection_date",
        f"collected_at <= TIMESTAMP_NTZ '{EARLY_DATE_CUTOFF}'",
        f"collection_date cannot be before {EARLY_DATE_CUTOFF}",
    ),
    RowRule(
        "future",
        "collection_date",
        "collected_at > CAST(date(received_at) AS timestamp_ntz)",
        "collection_date cannot be in the future",
    ),
    RowRule(
        "malformed",
        "collection_date",
        "collection_date IS NOT NULL AND collected_at IS NULL",
        _DATE_FORMAT_MESSAGE,
    ),
    ManifestRule(
        "not_date_only",
        "collection_date",
        f"{has_column('collection_date')} AND "
        "bool_or(collected_at IS NULL OR collected_at != CAST(date(collected_at) AS timestamp_ntz))",
        _DATE_FORMAT_MESSAGE,
    ),
)

# These rules require the columns added by ``lookups.with_location_lookup``.
LOCATION_RULES = (
    RowRule(
        "unknown",
        "country",
        "country IS NOT NULL AND alpha_2 IS NULL",
        "{country} is not a valid ISO-3166-1 country",
    ),
    RowRule(
        "unknown",
        "region",
        "region IS NOT NULL AND NOT region_known",
        "{region} is not a valid ISO-3166-2 region",
    ),
    ManifestRule(
        "region_country",
        "region",
        "NOT bool_and(pair_valid)",
        "specified regions are not valid ISO-3166-2 regions for the specified country",
        FILES,
    ),
)

# These rules require the column added by ``lookups.with_allowed_tags``.
_TAG_ARRAY_SQL = "split(tags, ':')"
TAG_RULES = (
    RowRule(
        "tags_repeated",
        "tags",
        f"size(array_distinct({_TAG_ARRAY_SQL})) < size({_TAG_ARRAY_SQL})",
        "tags are duplicated",
    ),
    RowRule(
        "tags_unknown",
        "tags",
        f"allowed_tags IS NOT NULL AND {has_column('tags')} AND "
        f"(tags IS NULL OR exists({_TAG_ARRAY_SQL}, tag -> NOT array_contains(allowed_tags, tag)))",
        "tags do not validate",
    ),
)

PLATFORM_RULES = (
    ManifestRule(
        "mixed",
        "instrument_platform",
        # Compare hashes so that null counts as a distinct value.
        "min(xxhash64(instrument_platform)) != max(xxhash64(instrument_platform))",
        "instrument_platform must be unique",
    ),
    ManifestRule(
        "layout",
        "instrument_platform",
        f"{has_column('instrument_platform')} AND NOT CASE layout "
        f"WHEN 'single' THEN bool_and(instrument_platform <=> '{SINGLE_PLATFORM}') "
        f"WHEN 'paired' THEN bool_and(instrument_platform <=> '{PAIRED_PLATFORM}') END",
        "FASTQ file columns and instrument_platform are inconsistent",
        FILES,
    ),
)

FILE_NAME_RULES = (
    FileRule("empty", "{column}", "path IS NULL", "{column} cannot be empty", FILES),
    FileRule(
        "characters",
        "{column}",
        _has_invalid_chars_sql("path", PATH_CHARACTERS),
        f"{{column}} can only contain characters ({PATH_CHARACTERS})",
        FILES,
    ),
    *(
        FileRule(
            "suffix",
            column,
            f"column = '{column}' AND NOT endswith(path, '{suffix}')",
            f"{column} must end with {suffix}",
            FILES,
        )
        for column, suffix in FILE_SUFFIXES.items()
    ),
    FileRule(
        "repeated",
        "{column}",
        "n_uses > 1",
        "{column} must be unique in the upload CSV",
        FILES,
    ),
)

TOO_SMALL_MESSAGE = f"is too small (< {MIN_FILE_BYTES} bytes)"
FILE_PRESENCE_RULES = (
    FileRule("presence", "{column}", "path IS NULL", "{column} not specified", FILES),
    FileRule(
        "presence",
        "{column}",
        "path IS NOT NULL AND size_bytes IS NULL",
        "{path} does not exist",
        FILES,
    ),
    FileRule(
        "presence",
        "{column}",
        f"size_bytes < {MIN_FILE_BYTES}",
        f"{{path}} {TOO_SMALL_MESSAGE}",
        FILES,
    ),
)

BUILT_IN_RULES = (
    *PRECHECK_RULES,
    *HEADER_RULES,
    *EMPTY_CELL_RULES,
    *CHARACTER_RULES,
    *KEYWORD_RULES,
    *DATE_RULES,
    *LOCATION_RULES,
    *TAG_RULES,
    *PLATFORM_RULES,
    *FILE_NAME_RULES,
    *FILE_PRESENCE_RULES,
)
