"""Helpers for resumable jobs: input version hashes, and splitting work into waves (batches) that are checkpointed."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, sha2, struct, substring, to_json, xxhash64

SAMPLES_PER_WAVE = 10_000


def compute_version_hash(*inputs: Column | str) -> Column:
    """Return a short hash of all inputs a result depends on, also used as that result's output directory name."""
    return substring(sha2(to_json(struct(*inputs)), 256), 1, 16)


def split_into_waves(
    pending_df: DataFrame,
    group_cols: Sequence[str],
    samples_per_wave: int = SAMPLES_PER_WAVE,
) -> Iterator[DataFrame]:
    """Split the pending rows into one or more waves, keeping rows with equal ``group_cols`` in the same wave.

    Each wave rescans the input and has a fixed overhead, so wave sizes grow exponentially: the first has about
    ``samples_per_wave`` rows, and each later one about as many as all previous waves combined. Doubling the row count
    adds one wave, and an interruption loses at most half of the work.
    """
    n_buckets = max(1, math.ceil(pending_df.count() / samples_per_wave))
    wave_ends = [
        math.ceil(n_buckets / 2**exponent)
        for exponent in range((n_buckets - 1).bit_length(), -1, -1)
    ]
    bucket = pmod(xxhash64(*group_cols), lit(n_buckets))
    return (
        pending_df.filter(bucket.between(start, end - 1))
        for start, end in pairwise([0, *wave_ends])
    )
