"""Persistent tables maintained by incremental upserts. Loads may arrive out of order and may overlap."""

from pyspark.sql import DataFrame

from seqferry.operators.deliveries.status import decode_replies, summarise_statuses
from seqferry.operators.manifests.registry import (
    SAMPLE_KEY_COLUMNS,
    build_registry_entries,
    summarise_entries,
)
from seqferry.sinks.tables import SummaryTable


def upsert_samples(valid_samples: DataFrame, location: str) -> DataFrame:
    """Upsert the samples of valid manifests into the registry at ``location`` and return the registry."""
    fact_key = [*SAMPLE_KEY_COLUMNS, "upload_id"]
    registry = SummaryTable(
        valid_samples.sparkSession,
        location,
        SAMPLE_KEY_COLUMNS,
        fact_key,
        summarise_entries,
    )
    registry.upsert(build_registry_entries(valid_samples))
    return registry.read()


def upsert_status_replies(status_replies: DataFrame, location: str) -> DataFrame:
    """Upsert status replies into the table at ``location`` and return the latest status of each sample."""
    table = SummaryTable(
        status_replies.sparkSession,
        location,
        ["sample_guid"],
        ["reply_id"],
        summarise_statuses,
    )
    table.upsert(decode_replies(status_replies).distinct())
    return table.read()
