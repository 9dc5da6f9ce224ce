"""Predicates that classify logged HTTP calls by status code."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HTTP_UNAUTHORISED = 401


def is_call_successful() -> Column:
    """Return whether the call succeeded. A call with no response counts as failed."""
    return col("http_status").isNotNull() & (col("http_status") < 400)


def is_service_failure() -> Column:
    """Return whether the call failed on the service side, with a server error or no response."""
    return col("http_status").isNull() | (col("http_status") >= 500)
