"""Split libraries into shards of roughly equal size, for work that scales with bases rather than rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, octet_length

from seqferry.session import materialize

# Target number of bases per shard. A single task can sort the k-mers of a few shards in memory.
SHARE_BASES = 1 << 20


def with_shard_counts(reads: DataFrame) -> tuple[DataFrame, int]:
    """Add each library's shard count as ``n_shares``, and also return the number of shards needed for all bases.

    Only multi-shard libraries are broadcast, so the broadcast has at most one row per ``SHARE_BASES`` bases.
    """
    library_sizes = materialize(
        reads.groupBy("library_id").agg(
            (F.sum(octet_length("seq")) / SHARE_BASES).alias("size")
        )
    )
    large_libraries = library_sizes.filter("size > 1").select(
        "library_id", ceil("size").alias("n_shares")
    )
    reads_with_shard_counts = reads.join(
        broadcast(large_libraries), "library_id", "left"
    ).fillna(1, ["n_shares"])
    return reads_with_shard_counts, math.ceil(
        library_sizes.agg(F.sum("size")).first()[0] or 1
    )
