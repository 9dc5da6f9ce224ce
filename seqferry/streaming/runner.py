"""Run a streaming query that writes to a stored table.

These streams use no watermark, because late rows must always be counted. State is kept small instead: it holds
maxima, flags and id bitmaps, none of which are affected by duplicate rows. A micro-batch that is replayed after
a restart writes the same keys again, so no data is lost or duplicated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seqferry.sinks.tables import StoredTable, SummaryTable

# Keys are never evicted, so store state on disk rather than on the heap. Existing session settings take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingTable:
    """A stream, its sink table, and the output directory for both the table and the stream's checkpoint.

    Each micro-batch is passed to ``handle`` if one is given, and is otherwise upserted into the table.
    """

    stream: DataFrame
    table: StoredTable | SummaryTable
    output: str
    handle: Callable[[DataFrame, int], None] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        conf = self.stream.sparkSession.conf
        for key, value in STATE_STORE_CONFIG.items():
            conf.set(key, conf.get(key, value))
        writer = self.stream.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        writer = writer.foreachBatch(self.handle or self._upsert)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)
