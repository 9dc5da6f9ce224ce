"""Sample sources to target weights and distribute the result across shards as a global shuffle would.

Each source is treated as a word stream: its documents in a seeded random order, repeated for each epoch. The stream is
split into blocks, and the source's target sets its exact block quota. A binary tree over the shards splits these
quotas at each node with a multivariate hypergeometric draw. Each shard then takes its own range of each source's
permuted blocks and shuffles its rows locally.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from seqferry.llm.frames import row_key, unpack_rows, with_prefix_sums, join_source_rows
from seqferry.llm.words import sizes_to_offsets, concat_ranges, word_count
from seqferry.session import materialize, task_count

# The source table is broadcast to every task, so inputs with more sources are rejected.
MAX_SOURCES = 200_000
# NumPy's hypergeometric sampler needs a population under one billion, so larger mixes use larger blocks.
MAX_BLOCKS = 500_000_000

SourceWeightFn = Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix with ``total_share`` of the corpus's words and at most ``max_epochs`` passes over any source.

    With ``cut_last``, the last document sampled from each source is truncated to meet the word target exactly.
    Otherwise no document is truncated, and the target is met to within half a document.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    cut_last: bool = False
    block_words: int = 1024
    shard_words: int = 1 << 20
    seed: int = 0


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("each source needs a weight of zero or more")
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    targets = [0.0] * len(sizes)
    remaining_total = Fraction(total)
    remaining_weight = sum(nonzero_weights.values())
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        target = min(
            remaining_total * nonzero_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_total = remaining_total - target
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's start offset and block count for each source.

    Each tree node has its own seed, so every shard can traverse to its leaf independently with consistent results.
    """
    n_blocks = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        mid = (low + high) // 2
        n_left_blocks = n_blocks * mid // n_shards - n_blocks * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, n_left_blocks)
        if shard < mid:
            quotas, high = left_quotas, mid
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = mid
    return offsets, quotas


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, n_shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` assignment of each (``source_no``, ``block``) pair."""
    # Permute the blocks with an affine map whose stride is coprime to the number of blocks.
    initial_strides, shifts = np.random.default_rng(seed).integers(
        np.maximum(quotas, 1), size=(2, len(quotas))
    )
    strides = np.array(
        [
            next(n for n in count(start) if math.gcd(n, quota) == 1)
            for start, quota in zip(initial_strides, quotas)
        ],
        np.int64,
    )

    def generate_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_quotas(quotas, n_shards, shard, seed)
                source_ids = np.repeat(np.arange(len(quotas)), counts)
                block_ids = (
                    concat_ranges(offsets, counts) * strides[source_ids]
                    + shifts[source_ids]
                ) % quotas[source_ids]
                yield pa.record_batch(
                    {
                        "source_no": source_ids,
                        "block": block_ids,
                        "shard": np.full(len(block_ids), shard),
                    }
                )

    shards_df = spark.range(n_shards, numPartitions=min(n_shards, task_count(spark)))
    # Hint a sort-merge join: Spark would otherwise estimate the output size from the small input and broadcast it.
    return shards_df.mapInArrow(
        generate_assignments, "source_no bigint, block bigint, shard bigint"
    ).hint("merge")


def _build_source_table(
    doc_sizes_df: DataFrame, weight_fn: SourceWeightFn, settings: MixSettings
) -> pa.Table:
    source_totals = (
        doc_sizes_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; merge the small ones before mixing"
        )
    size_by_source = dict(source_totals)
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = [size_by_source[name] for name in names]
    targets = compute_capped_targets(
        sizes, weight_fn(names), settings.total_share * sum(sizes), settings.max_epochs
    )
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_start": sizes_to_offsets(sizes)[:-1],
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
        }
    )


class CorpusMix:
    """A weighted sample of documents by ``source``. ``weight_fn`` maps the sorted source names (null last) to weights.

    ``draws`` has one row each time a document is sampled, with its ``epoch``, the ``n_words`` used and its ``shard``.
    It is computed from document sizes alone, using prefix sums that spread a large source across many tasks, and is
    deterministic for the same rows and seed.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled. Duplicate rows and
    rows with a null id count as separate documents. A document spanning several blocks goes to the shard of its first
    block. Empty input produces an empty mix. Other columns pass through, except that ``shard`` is overwritten.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: SourceWeightFn,
        settings: MixSettings = MixSettings(),
    ):
        self.docs, self.settings = docs, settings
        source_col = col("source").cast("string")
        doc_sizes_df = materialize(
            docs.select(
                row_key(docs).alias("row_key"), source_col, word_count().alias("size")
            )
        )
        source_table = _build_source_table(doc_sizes_df, weight_fn, settings)
        joined_df = doc_sizes_df.join(
            broadcast(docs.sparkSession.createDataFrame(source_table)),
            source_col.eqNullSafe(col("name")),
        )
        self._streams = with_prefix_sums(
            joined_df.drop("name").withColumn(
                "lot", xxhash64(lit(settings.seed), "row_key")
            ),
            ["source_no", "lot", "row_key"],
            start=col("size"),
            row_no=lit(1),
        )
        self.draws = self._draw(source_table["quota"].to_numpy())

    def _draw(self, word_quotas: np.ndarray) -> DataFrame:
        settings = self.settings
        n_words = int(word_quotas.sum())
        block_words = max(settings.block_words, math.ceil(n_words / MAX_BLOCKS))
        n_shards = max(1, math.ceil(n_words / settings.shard_words))
        blocks_df = _assign_blocks_to_shards(
            self.docs.sparkSession,
            -(-word_quotas // block_words),
            n_shards,
            settings.seed,
        )

        size = col("size")
        remaining_quota = col("quota") - col("position")
        sampled_df = (
            self._streams.withColumn(
                "epoch", explode(lit(list(range(settings.max_epochs))))
            )
            .withColumn("position", expr("epoch * source_size + start - source_start"))
            .withColumn(
                "n_words",
                (
                    least(size, remaining_quota)
                    if settings.cut_last
                    else when(2 * remaining_quota >= size, size)
                ),
            )
            .filter("n_words > 0")
            .withColumn("block", expr(f"position div {block_words}"))
        )
        sharded_df = sampled_df.join(blocks_df, ["source_no", "block"])
        return sharded_df.select(
            "row_no", "row_key", "source", "size", "epoch", "n_words", "shard"
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size`` in words, its source's size and ``target``, and its words sampled (``taken``)."""
        draw_stats_df = self.draws.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"),
            F.count("*").alias("n_draws"),
            F.min("shard").alias("first_shard"),
        )
        usage_df = self._streams.join(draw_stats_df, "row_no", "left").fillna(
            0, ["taken", "n_draws"]
        )
        metric_cols = ["size", "source_size", "target", "taken"]
        return usage_df.select(
            "row_key.doc_id", *metric_cols, "source", "n_draws", "first_shard"
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents, one row per draw, partitioned by ``shard`` and in random order within each."""
        truncated_text = expr(
            r"regexp_extract(row.text, concat('^(?:\\s*+\\S++){', n_words, '}+'), 0)"
        )
        text = when(col("n_words") < col("size"), truncated_text).otherwise(
            col("row.text")
        )
        sort_key = xxhash64(lit(self.settings.seed), "row_no", "epoch")
        shuffled_df = (
            join_source_rows(self.draws, self.docs)
            .repartition("shard")
            .sortWithinPartitions("shard", sort_key)
        )
        return unpack_rows(
            shuffled_df.select(col("row").withField("text", text).alias("row"), "shard")
        )
