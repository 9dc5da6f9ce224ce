"""Parse CSV files, stored one per row in a ``content`` column, into rows of string columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    get,
    is_valid_utf8,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from seqferry.functions.csv_text import null_if_token, split_cells, split_records
from seqferry.functions.evaluation import once
from seqferry.functions.sql_text import to_sql_literals
from seqferry.session import task_count

RECORDS_PER_BLOCK = 4096


def unreadable_reason() -> Column:
    """Return why ``content`` cannot be decoded (``missing`` or ``not_utf8``), or null if it is valid UTF-8."""
    text = col("content").cast("string")
    return when(text.isNull(), "missing").when(~is_valid_utf8(text), "not_utf8")


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the file's ``header``, its data ``records`` and an ``unreadable`` reason, if any."""
    records = col("records")
    text = col("content").cast("string")
    header = coalesce(split_cells(get(records, 0)), array().cast("array<string>"))
    parts = struct(
        when(records.isNotNull(), header).alias("header"),
        F.slice(records, 2, array_size(records)).alias("records"),
    )
    return (
        files.withColumn("unreadable", unreadable_reason())
        .withColumn("records", when(col("unreadable").isNull(), split_records(text)))
        .withColumn("parts", once(parts))
        .select(
            *(name for name in files.columns if name != "content"),
            "unreadable",
            "parts.*",
        )
    )


def explode_csv_rows(
    parsed: DataFrame, key: str, columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return one row per data record, with its ``row_no``, an ``is_long`` flag and the requested columns.

    A value is null if it is missing from the header or the record, or if it is a null token. The ``header``
    can be arbitrarily long, so it is kept only on the row flagged ``is_first``. With ``keep_empty``, a file
    without data records produces one row with a null ``row_no``.

    Records are repartitioned in blocks before being split into cells, so a large file is spread over many tasks.
    """
    positions = f"transform(array({to_sql_literals(columns)}), name -> int(array_position(header, name)) - 1) AS places"
    explode = posexplode_outer if keep_empty else posexplode
    is_first = expr("coalesce(index, 0) = 0")
    return (
        parsed.selectExpr("*", positions, "array_size(header) AS width")
        .select("*", explode("records").alias("index", "record"))
        .withColumns({"is_first": is_first, "header": when(is_first, col("header"))})
        .repartition(
            task_count(parsed.sparkSession), key, expr(f"index DIV {RECORDS_PER_BLOCK}")
        )
        .withColumn("cells", transform(split_cells(col("record")), null_if_token))
        .selectExpr(
            *(name for name in parsed.columns if name != "records"),
            "index + 1 AS row_no",
            "is_first",
            "array_size(cells) > width AS is_long",
            *(f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(columns)),
        )
    )
