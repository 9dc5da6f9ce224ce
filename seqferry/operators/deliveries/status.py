"""Derive sample statuses from the service's replies to status polls."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    get,
    lit,
    replace,
    struct,
    when,
)

from seqferry.functions.http import HTTP_UNAUTHORISED, is_call_successful
from seqferry.functions.json_text import ARRAY_SCHEMA, get_json_string, with_parsed_json
from seqferry.operators.ordering import with_running_aggregate, with_range_blocks

# The service's processing states; outputs can be fetched in all but the first.
UPLOADED = "Uploaded"
UNRELEASED = "Unreleased"
RELEASED = "Released"
ERROR = "Error"
READY_STATES = (UNRELEASED, RELEASED, ERROR)
PROCESSING_STATES = (UPLOADED, *READY_STATES)
# Fallback statuses for polls that return no usable reply.
UNKNOWN = "Unknown"
NOT_AUTHORISED = "Authorization required"


def is_ready(status_column: str = "status") -> Column:
    return col(status_column).isin(*READY_STATES)


def decode_replies(replies: DataFrame) -> DataFrame:
    """Parse a non-null ``status`` from each reply. Rows are not deduplicated."""
    http_status = col("http_status")
    body = col("body")
    first_element = get("answer", 0)
    # Wrap error bodies in an array so that success and error replies can be parsed with the same schema.
    json_text = when(is_call_successful(), body).when(
        http_status != HTTP_UNAUTHORISED, concat(lit("["), body, lit("]"))
    )
    status = (
        when(is_call_successful(), get_json_string(first_element, "status"))
        .when(http_status == HTTP_UNAUTHORISED, NOT_AUTHORISED)
        .when(
            array_size("answer") == 1,
            replace(get_json_string(first_element, "message"), lit(".")),
        )
    )
    return with_parsed_json(replies, "answer", json_text, ARRAY_SCHEMA).select(
        "reply_id",
        "sample_guid",
        "polled_at",
        coalesce(status, lit(UNKNOWN)).alias("status"),
    )


def may_be_ready() -> Column:
    """Return a pre-filter that matches, without parsing, every reply that ``decode_replies`` maps to a ready state.

    The body must contain the state literally, unless it has an escape sequence or is an error whose message
    contains a full stop, which decoding strips.
    """
    body = col("body")
    needs_parsing = body.contains("\\") | (~is_call_successful() & body.contains("."))
    return reduce(or_, map(body.contains, READY_STATES), needs_parsing)


def get_latest_replies(statuses: DataFrame) -> DataFrame:
    """Return each sample's latest reply, including failed ones. Supports streaming, with one state row per sample."""
    latest_reply = F.max(struct("polled_at", "reply_id", "status"))
    latest_by_sample = statuses.groupBy("sample_guid").agg(latest_reply.alias("last"))
    return latest_by_sample.select(
        "sample_guid", "last.reply_id", "last.polled_at", "last.status"
    )


def summarise_statuses(statuses: DataFrame) -> DataFrame:
    """Return each sample's latest reply, last known processing state and distinct reply count."""
    reply = struct("polled_at", "reply_id", "status")
    summary = statuses.groupBy("sample_guid").agg(
        F.max(reply).alias("last"),
        F.max(when(col("status").isin(*PROCESSING_STATES), reply)).alias("known"),
        count_distinct("reply_id").alias("n_replies"),
    )
    return summary.selectExpr(
        "sample_guid",
        "last.status",
        "last.polled_at",
        "known.status AS known_status",
        "known.polled_at AS known_at",
        "n_replies",
    )


def compute_status_periods(statuses: DataFrame) -> DataFrame:
    """Collapse each sample's consecutive replies with the same processing state into periods, numbered by time.

    Failed polls do not end a period. A stuck sample can have an unbounded number of polls, so its replies are
    split into range blocks rather than sorted in a single task.
    """
    partition_by = ["sample_guid"]
    order_by = ["polled_at", "reply_id"]
    replies = with_range_blocks(
        statuses.distinct().filter(col("status").isin(*PROCESSING_STATES)),
        partition_by,
        order_by,
    )
    replies = with_running_aggregate(
        replies,
        partition_by,
        order_by,
        "next",
        struct(*order_by, "status"),
        F.min,
        backwards=True,
    )
    is_period_end = col("next.status") != col("status")
    replies = with_running_aggregate(
        replies, partition_by, order_by, "ended", is_period_end.cast("bigint"), F.sum
    )
    period_no = (coalesce("ended", lit(0)) + 1).cast("int")
    return replies.groupBy("sample_guid", period_no.alias("period_no"), "status").agg(
        F.min("polled_at").alias("valid_from"),
        F.max("polled_at").alias("last_seen_at"),
        F.max(when(is_period_end, col("next.polled_at"))).alias("valid_to"),
        count("*").alias("n_replies"),
    )
