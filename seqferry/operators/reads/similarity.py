"""Find near-duplicate libraries with MinHash LSH and verify the candidates by exact Jaccard similarity.

Candidate pairs never come from a self-join on sequence, however many libraries share one. Identical libraries are
deduplicated first, libraries made up mostly of sequences unique to them are pruned, and the rest are compared
only if they match on a full band of MinHash values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    upper,
    xxhash64,
)

from seqferry.operators.skew import NUM_SALTS, filter_by_ids, with_group_aggregates
from seqferry.session import materialize

MIN_READ_BASES = 50
MIN_SET_SIZE = 10
MIN_SIMILARITY = 0.5
# LSH misses 1 in 900 pairs with similarity 0.6, and selects 1 in 1200 pairs with similarity 0.1 as candidates.
BANDS, HASHES_PER_BAND = 84, 5
# Pairs are compared in shards of about this many sequences, so no single task processes an entire large library.
MEMBERS_PER_SHARE = 1_000_000

_FINGERPRINT_COLUMNS = ["high", "low"]


def _fingerprint_sequences(reads: DataFrame) -> DataFrame:
    """Return each library's distinct sequences as 128-bit fingerprints."""
    seq = upper("seq")
    fingerprint = xxhash64(seq).alias("high"), xxhash64(lit(1), seq).alias("low")
    return (
        reads.filter(length("seq") >= MIN_READ_BASES)
        .select("library_id", *fingerprint)
        .distinct()
    )


def _group_identical_sets(fingerprints: DataFrame) -> DataFrame:
    """Return the libraries that could have a match, with their ``size`` and ``set_id``.

    The ``set_id`` is the lowest ``library_id`` among libraries with an identical set of sequences.
    """
    unshared_counts = (
        fingerprints.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min("library_id").alias("library_id"), count("*").alias("n_libraries"))
        .filter("n_libraries = 1")
        .groupBy("library_id")
        .agg(count("*").alias("n_private"))
    )
    library_sets = (
        fingerprints.groupBy("library_id")
        .agg(
            struct(*map(bit_xor, _FINGERPRINT_COLUMNS)).alias("content"),
            count("*").alias("size"),
        )
        .join(unshared_counts, "library_id", "left")
        .filter(
            f"size >= {MIN_SET_SIZE} AND size - coalesce(n_private, 0) >= {MIN_SIMILARITY} * size"
        )
    )
    sets_with_ids = with_group_aggregates(
        library_sets,
        ["content", "size"],
        ["library_id"],
        set_id=(F.min, col("library_id")),
    )
    return sets_with_ids.select("set_id", "library_id", "size")


def _find_candidate_pairs(fingerprints: DataFrame) -> DataFrame:
    """Return pairs ``a`` < ``b`` that share an LSH bucket and are close enough in size, with their summed ``sizes``."""
    min_hashes = [
        F.min(xxhash64("band", lit(hash_index), "high"))
        for hash_index in range(HASHES_PER_BAND)
    ]
    buckets = (
        fingerprints.select("*", explode(sequence(lit(1), lit(BANDS))).alias("band"))
        .groupBy("library_id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"), count("*").alias("size"))
    )
    # Materialize so that both join sides read directly from a shuffle, which lets AQE split a skewed bucket.
    buckets = materialize(buckets.select("bucket", "library_id", "size"))
    return (
        buckets.toDF("bucket", "a", "size_a")
        .join(buckets.toDF("bucket", "b", "size_b").hint("merge"), "bucket")
        .filter(
            f"a < b AND least(size_a, size_b) >= {MIN_SIMILARITY} * greatest(size_a, size_b)"
        )
        .selectExpr("a", "b", "size_a + size_b AS sizes")
        .distinct()
    )


def _join_left_fingerprints(
    pairs: DataFrame, fingerprints: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Join each pair to the fingerprints of its library ``a``, giving one row per pair and sequence.

    The largest libraries are sharded by fingerprint to avoid skew. Any other library is either small or holds
    less than ``1 / NUM_SALTS`` of all sequences.
    """
    largest_sets = (
        distinct_sets.filter(col("size") > MEMBERS_PER_SHARE)
        .orderBy(desc("size"), "library_id")
        .limit(NUM_SALTS)
    )
    shard_counts = broadcast(
        largest_sets.selectExpr(
            "library_id AS a", f"ceil(size / {MEMBERS_PER_SHARE}) AS n_shares"
        )
    )
    n_shards = coalesce("n_shares", lit(1))
    replicated_pairs = pairs.join(shard_counts, "a", "left").withColumn(
        "share", explode(sequence(lit(0), n_shards - 1))
    )
    sharded_fingerprints = (
        fingerprints.toDF("a", *_FINGERPRINT_COLUMNS)
        .join(shard_counts, "a", "left")
        .withColumn("share", pmod("low", n_shards))
    )
    return (
        replicated_pairs.drop("n_shares")
        .join(sharded_fingerprints.drop("n_shares"), ["a", "share"])
        .drop("share")
    )


def find_similar_libraries(reads: DataFrame) -> DataFrame:
    """Find pairs of libraries whose sequence sets have a Jaccard ``similarity`` of at least ``MIN_SIMILARITY``."""
    fingerprints = materialize(_fingerprint_sequences(reads))
    library_sets = materialize(_group_identical_sets(fingerprints))
    distinct_sets = library_sets.filter("set_id = library_id")
    fingerprints = filter_by_ids(fingerprints, distinct_sets.select("library_id"))
    verified_pairs = (
        _join_left_fingerprints(
            _find_candidate_pairs(fingerprints), fingerprints, distinct_sets
        )
        .join(
            fingerprints.toDF("b", *_FINGERPRINT_COLUMNS),
            ["b", *_FINGERPRINT_COLUMNS],
            "left_semi",
        )
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("n_shared"))
        .selectExpr("a", "b", "n_shared", "n_shared / (sizes - n_shared) AS similarity")
        .filter(col("similarity") >= MIN_SIMILARITY)
    )
    identical_pairs = distinct_sets.selectExpr(
        "set_id AS a", "set_id AS b", "size AS n_shared", "1D AS similarity"
    )
    return (
        verified_pairs.unionByName(identical_pairs)
        .join(library_sets.selectExpr("set_id AS a", "library_id AS one"), "a")
        .join(library_sets.selectExpr("set_id AS b", "library_id AS other"), "b")
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS library_a",
            "greatest(one, other) AS library_b",
            "n_shared",
            "similarity",
        )
    )
