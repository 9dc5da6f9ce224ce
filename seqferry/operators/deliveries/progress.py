"""Format and parse the JSON progress lines that clients print for each sample and file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    map_values,
    size,
    struct,
    try_element_at,
    when,
)

from seqferry.functions.evaluation import once
from seqferry.functions.json_text import (
    OBJECT_SCHEMA,
    to_json_document,
    json_object,
    get_json_keys,
    get_json_string,
    get_json_fields,
    with_parsed_json,
)

DECONTAMINATION = "decontamination"
STATE = "state"
DOWNLOADING = "downloading"
OTHER_ENVELOPE = "other"
# Grouping key for related events. ``item`` is a file for decontamination events and a file type for downloads.
SUBJECT_KEY = ("envelope", "sample_guid", "item")


def format_progress_line(envelope: str, **fields: Column | str) -> Column:
    """Build a JSON progress line in the format that ``parse_progress`` expects."""
    return to_json_document(**{envelope: json_object(**fields)})


def parse_progress(lines: DataFrame) -> DataFrame:
    """Parse each line into its ``envelope`` and fields; non-event lines get envelope ``other`` and null fields."""
    line, members, envelope, payload = map(
        col, ("line", "members", "envelope", "payload")
    )
    known_envelopes = (DECONTAMINATION, STATE, DOWNLOADING)
    # The single top-level key may be duplicated, in which case its last value is used.
    payload_json = when(
        envelope.isin(*known_envelopes), try_element_at(map_values(members), lit(-1))
    )
    parsed = (
        with_parsed_json(
            lines, "members", when(line.contains("{"), line), OBJECT_SCHEMA
        )
        .withColumn("keys", get_json_keys(members))
        .withColumn("envelope", when(size("keys") == 1, get("keys", 0)))
        .withColumn(
            "payload",
            once(
                get_json_fields(
                    payload_json, "sample", "status", "file", "file_type", "cleaned"
                )
            ),
        )
        .drop("members", "keys")
    )
    item = when(envelope == DECONTAMINATION, get_json_string(payload["file"]))
    item = item.when(envelope == DOWNLOADING, get_json_string(payload["file_type"]))
    fields = {
        "sample_guid": get_json_string(payload["sample"]),
        "status": get_json_string(payload["status"]),
        "item": coalesce(item, lit("")),
        "cleaned": get_json_string(payload["cleaned"]),
    }
    is_event = envelope.isin(*known_envelopes)
    is_event &= col("sample_guid").isNotNull() & col("status").isNotNull()
    validated_fields = {name: when(is_event, col(name)) for name in fields}
    validated_fields["envelope"] = when(is_event, envelope).otherwise(OTHER_ENVELOPE)
    return parsed.withColumns(fields).withColumns(validated_fields).drop("payload")


def get_latest_progress(events: DataFrame) -> DataFrame:
    """Return the latest state of each sample and file across all client runs, given deduplicated events."""
    summary = (
        events.filter(col("envelope") != OTHER_ENVELOPE)
        .groupBy(*SUBJECT_KEY)
        .agg(
            F.max(struct("written_at", "run_id", "line_no", "status", "cleaned")).alias(
                "last"
            ),
            F.min("written_at").alias("first_at"),
            count("*").alias("n_events"),
            count_if(col("status") == "failure").alias("n_failures"),
        )
    )
    return summary.selectExpr(
        *SUBJECT_KEY,
        "last.status",
        "last.cleaned",
        "last.run_id",
        "first_at",
        "last.written_at AS updated_at",
        "n_events",
        "n_failures",
    )
