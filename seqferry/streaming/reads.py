"""Streaming target filter for reads as the sequencer produces them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from seqferry.operators.reads.genome import Genome
from seqferry.operators.reads.target_filter import LIBRARY_KEY, READ_KEY, classify_reads
from seqferry.session import materialize
from seqferry.sinks.tables import DELETED_COLUMN, StoredTable
from seqferry.streaming.runner import StreamingTable

_READ = list(READ_KEY)
_PAIR = ["library_id", "read_no"]


def stream_target_reads(
    reads: DataFrame, target: Genome, output: str
) -> StreamingTable:
    """Append each read, without its name, to the ``kept`` table as soon as it or its mate matches the target.

    Mates may arrive arbitrarily far apart, and handling that in Spark's state store would mean storing every read.
    Instead, a pair that arrives in one micro-batch needs no state. Only an unmatched read that arrives without its
    mate is buffered, in the ``waiting`` table, until the mate matches. It may be a host read, so that table must not
    leave the lab. Both tables are bucketed by library, and a micro-batch scans only the buckets of its own libraries.
    """
    kept_table = StoredTable(
        reads.sparkSession, f"{output}/kept", bucket_by=LIBRARY_KEY
    )
    waiting_table = StoredTable(
        reads.sparkSession, f"{output}/waiting", _READ, bucket_by=LIBRARY_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified = materialize(
            classify_reads(batch_df, target, carry=["seq", "qual"]).filter(
                "kept OR is_lone"
            )
        )
        columns = [
            *_READ,
            "n_bases",
            "covered",
            (~col("matched")).alias("by_mate"),
            "seq",
            "qual",
        ]
        to_append = classified.filter("kept").select(*columns)
        unmatched = classified.filter("NOT kept").select(*columns)
        waiting_updates = unmatched.withColumn(DELETED_COLUMN, lit(False))
        if waiting_table.exists():
            buffered_mates = waiting_table.read(
                only=classified.filter("kept AND paired").select(*_PAIR)
            )
            to_append = to_append.unionByName(
                buffered_mates.join(to_append, _READ, "left_anti")
            )
            existing_keys = materialize(
                kept_table.read(only=classified.select(*_PAIR)).select(*_READ)
            )
            matched_pairs = existing_keys.filter("mate > 0").select(*_PAIR)
            to_append = to_append.unionByName(
                unmatched.join(matched_pairs, _PAIR, "left_semi")
            )
            to_append = to_append.join(existing_keys, _READ, "left_anti")
            tombstones = buffered_mates.select(*_READ, lit(True).alias(DELETED_COLUMN))
            waiting_updates = waiting_updates.join(
                matched_pairs, _PAIR, "left_anti"
            ).unionByName(tombstones, allowMissingColumns=True)
        # Order matters: delete a read from ``waiting`` only after it has been appended to ``kept``.
        kept_table.append(to_append, batch_id)
        waiting_table.upsert(waiting_updates)

    return StreamingTable(reads, kept_table, output, process_batch)
