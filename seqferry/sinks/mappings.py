"""Write mapping CSV files. They are never overwritten, because a lab cannot identify its samples without them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from seqferry.functions.csv_text import to_csv_line
from seqferry.sinks.files import IfExists, write_lines
from seqferry.sources.mappings import NARROW_COLUMNS, WIDE_COLUMNS

MAPPING_FILE = "sample_names.csv"


def write_mappings(
    df: DataFrame, path: Column, location: str, extra_columns: Sequence[str] = ()
) -> int:
    """Write one mapping file per ``path``, ordered by ``row_no``, in wide format unless ``shape`` is narrow."""
    wide_columns = [*WIDE_COLUMNS, *extra_columns]
    narrow_columns = [*NARROW_COLUMNS, *extra_columns]
    is_narrow = col("shape") == "narrow" if "shape" in df.columns else lit(False)
    lines = df.select(
        path.alias("path"),
        col("row_no").alias("position"),
        when(is_narrow, ",".join(narrow_columns))
        .otherwise(",".join(wide_columns))
        .alias("header"),
        when(is_narrow, to_csv_line(*narrow_columns))
        .otherwise(to_csv_line(*wide_columns))
        .alias("line"),
    )
    return write_lines(lines, location, IfExists.ADD_NUMBERED)
