"""Column expressions for parsing and writing CSV files whose headers vary.

Spark's CSV source maps all files in a folder onto one schema by position and does not preserve row order. Uploads
have different headers and are reported on by row number, so their text is parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    to_csv,
    transform,
    when,
)

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping the byte order mark and empty lines."""
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    lines = array_remove(split(replace(text, lit("\r"), lit("\n")), "\n"), "")
    return when(
        text.contains('"'), regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    ).otherwise(lines)


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""

    def unquote(cell: Column) -> Column:
        unquoted = replace(
            regexp_replace(cell, r'(?s)\A"(.*)"', "$1"), lit('""'), lit('"')
        )
        return when(cell.startswith('"'), unquoted).otherwise(cell)

    cells = regexp_extract_all(concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(record, ",")
    )


def null_if_token(cell: Column) -> Column:
    """Return the cell, or null if it is empty or exactly matches a null token."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def to_csv_line(*columns: Column | str) -> Column:
    """Serialize columns as a CSV record that round-trips through ``split_cells``. Nulls become empty cells."""
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return to_csv(struct(*columns), options)
