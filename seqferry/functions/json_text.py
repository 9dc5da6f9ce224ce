"""Strict JSON parsing and compact JSON serialization.

A *document* is JSON text in which every string, key or value, is prefixed with a marker. When parsing to a string
type, Spark returns the content of a JSON string but the raw JSON of any other value; the marker distinguishes the
two. Documents are parsed one level at a time. The last duplicate key wins, and values have no length limit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    replace,
    split,
    struct,
    to_json,
    transform,
    when,
)

from seqferry.functions.evaluation import once

# Supported parse schemas: a single document, an object of documents, or an array of documents.
ANY_SCHEMA = "string"
OBJECT_SCHEMA = "map<string, string>"
ARRAY_SCHEMA = "array<string>"

# For each schema, a JSON sentinel containing "end" and a function that extracts that value.
_END_SENTINELS = {
    ANY_SCHEMA: ('"end"', lambda sentinel: sentinel),
    OBJECT_SCHEMA: ('{"word":"end"}', lambda sentinel: sentinel["word"]),
    ARRAY_SCHEMA: ('["end"]', lambda sentinel: get(sentinel, 0)),
}
_STRING_MARKER = " "
_STRING_AFTER_QUOTE = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with the marker.

    A marker after a closing quote is just whitespace, so the regex is only needed for text with escaped quotes.
    """
    regex_marked = regexp_replace(text, _STRING_AFTER_QUOTE, f'"{_STRING_MARKER}$1')
    return when(text.contains('\\"'), regex_marked).otherwise(
        replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))
    )


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, shape: str = ANY_SCHEMA
) -> DataFrame:
    """Add a column with the document parsed from ``text``, or null unless it is exactly one JSON value.

    With a non-default ``shape``, the value must match that schema and its top level is returned already parsed,
    which saves a parse.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore parsed as the
    first element of a two-element array. The second is a sentinel, which the input cannot forge because it has no
    marker, and which ends up in that position only if the text was a single complete value.
    """
    sentinel, get_sentinel_value = _END_SENTINELS[shape]
    wrapped_json = concat(lit("["), _mark_strings(text), lit(f",{sentinel}]"))
    parsed_df = df.withColumn(
        output_col, once(get_json_array(wrapped_json, shape=shape))
    )
    return parsed_df.withColumn(
        output_col,
        when(get_sentinel_value(get(output_col, 1)) == "end", get(output_col, 0)),
    )


def _parse_json(document: Column, schema: str) -> Column:
    """Parse a document. Strings are invalidated first, or Spark would skip the marker and parse their content."""
    return from_json(
        regexp_replace(document, rf"\A{_STRING_MARKER}", "!"),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _get_child(document: Column, step: str | int) -> Column:
    if isinstance(step, int):
        return get(get_json_array(document), step)
    return _parse_json(document, f"`{_STRING_MARKER}{step}` string")[
        _STRING_MARKER + step
    ]


def get_json_value(document: Column, *path: str | int) -> Column:
    """Return the document at a path of keys and array indices, or null if the path does not exist."""
    return reduce(_get_child, path, document)


def get_json_fields(document: Column, *keys: str) -> Column:
    """Extract several keys of an object in a single parse, returning a struct of documents."""
    marked_fields, plain_fields = (
        ", ".join(f"`{prefix}{key}`: string" for key in keys)
        for prefix in (_STRING_MARKER, "")
    )
    return _parse_json(document, f"struct<{marked_fields}>").cast(
        f"struct<{plain_fields}>"
    )


def get_json_string(document: Column, *path: str | int) -> Column:
    """Return the string at a path, or null if the value is not a string."""
    return get(split(get_json_value(document, *path), rf"\A{_STRING_MARKER}", 2), 1)


def get_json_array(
    document: Column, *path: str | int, shape: str = ANY_SCHEMA
) -> Column:
    """Return the array at a path with each element parsed as ``shape``, or null if the value is not an array."""
    return _parse_json(get_json_value(document, *path), f"array<{shape}>")


def get_json_keys(parsed_object: Column) -> Column:
    """Return the distinct keys of an object parsed with ``OBJECT_SCHEMA``."""
    return transform(
        array_distinct(map_keys(parsed_object)), lambda key: get_json_string(key)
    )


def json_object(**fields: Column | str) -> Column:
    """Build a struct from the fields in the given order. String values are treated as column names."""
    return struct(
        *((col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items())
    )


def to_json_document(**fields: Column | str) -> Column:
    """Serialize the fields as a compact JSON object, including null fields."""
    return to_json(json_object(**fields), {"ignoreNullFields": "false"})
