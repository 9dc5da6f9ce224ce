"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(expr: Column) -> Column:
    """Wrap a ``withColumn`` expression so it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark never pushes a
    filter below a generator whose output it references, so ``explode`` acts as an optimization barrier.
    """
    return explode(array(expr))
