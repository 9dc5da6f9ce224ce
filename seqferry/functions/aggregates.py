"""Helpers for ordered aggregations and bitmap-based distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    shiftright,
    sort_array,
    struct,
)


def collect_ordered_list(value: Column, order_col: str) -> Column:
    """Collect a group's values sorted by ``order_col``. Use only for bounded groups, such as one CSV file's rows."""
    return sort_array(collect_list(struct(col(order_col), value.alias("value"))))[
        "value"
    ]


def bitmap_word_index(id_col: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains the id, aliased as ``word``.

    Grouping by word and aggregating ``bitmap_bit_mask`` with ``bit_or`` gives an exact set of ids that is
    unaffected by duplicates, while keeping groups small.
    """
    return shiftright(col(id_col).cast("bigint"), 6).alias("word")


def bitmap_bit_mask(id_col: str) -> Column:
    """Return the id's bit mask within the word given by ``bitmap_word_index``."""
    return expr(f"shiftleft(1L, int({id_col} & 63))")
