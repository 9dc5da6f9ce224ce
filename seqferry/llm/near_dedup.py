"""Cluster near-duplicate documents using MinHash LSH (banding).

1. Documents with identical shingle sets are deduplicated into one *node*, so exact copies add no further cost.
2. Nodes that match on a band share a *bucket*. Each member is compared only with the bucket's most central member:
   first by signature and then, if enough hashes match, by full shingle set.
3. The verified edges form connected components. Nearly all buckets now lie in one component and need no more work.
4. For members of the remaining buckets, cross-component edges are found exactly using prefix filtering.

No bucket is capped or expanded into all its pairs, yet the clusters match those of an all-pairs comparison per bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    zip_with,
)

from seqferry.llm.frames import (
    broadcast_or_salted_join,
    broadcast_if_small,
    row_key,
    salted_join,
    unpack_rows,
    join_source_rows,
)
from seqferry.llm.minhash import MinHash
from seqferry.llm.stars import BYTES_PER_EDGE, find_star_components
from seqferry.session import materialize


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold_percent: int
) -> Column:
    """Return whether two sets with ``overlap`` shingles in common meet the Jaccard similarity threshold."""
    return (100 + threshold_percent) * overlap.cast("bigint") >= threshold_percent * (
        size_a.cast("bigint") + size_b
    )


def _confirmed(
    pairs: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) that pass the signature filter and then the exact Jaccard check."""
    with_signatures = pairs = materialize(pairs.distinct())
    endpoints = materialize(
        pairs.select(explode(array("a", "b")).alias("node")).distinct()
    )
    n_endpoints = endpoints.count()
    shingle_sets = shingle_sets.join(
        broadcast_if_small(endpoints, n_endpoints * BYTES_PER_EDGE), "node", "left_semi"
    )

    def select_for_side(side: str, column: str) -> DataFrame:
        return shingle_sets.select("node", column).toDF(side, f"of_{side}")

    for side in "ab":
        with_signatures = broadcast_or_salted_join(
            with_signatures,
            select_for_side(side, "signature"),
            side,
            ["a", "b"],
            n_endpoints * (BYTES_PER_EDGE + minhash.n_hashes),
        )
    n_matching_hashes = size(
        array_remove(zip_with("of_a", "of_b", lambda a, b: a == b), False)
    )
    candidates = materialize(
        with_signatures.filter(n_matching_hashes >= minhash.min_agreement).select(
            "a", "b"
        )
    )

    for side in "ab":
        candidates = salted_join(
            candidates, select_for_side(side, "shingles"), side, ["a", "b"]
        )
    is_similar = _meets_jaccard_threshold(
        size(array_intersect("of_a", "of_b")),
        size("of_a"),
        size("of_b"),
        minhash.percent,
    )
    return materialize(candidates.filter(is_similar).select("a", "b"))


def _with_duplicate_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Keep the node rows whose key occurs more than once, and add the key's ``count``."""
    # Filtering nulls up front lets the counts and hot key detection share one shuffle.
    df = df.filter(col(key).isNotNull())
    return salted_join(df, df.groupBy(key).count().filter("count > 1"), key, ["node"])


def _join_key_aggregates(df: DataFrame, aggregates: DataFrame, key: str) -> DataFrame:
    """Inner join node rows to per-key aggregates, which may cover only some of the keys."""
    aggregates = materialize(aggregates)
    return broadcast_or_salted_join(
        df, aggregates, key, ["node"], aggregates.count() * BYTES_PER_EDGE
    )


def _with_root(df: DataFrame, roots: DataFrame, n_nodes: int) -> DataFrame:
    joined = df.join(
        broadcast_if_small(roots, n_nodes * BYTES_PER_EDGE), "node", "left"
    )
    return joined.withColumn("root", coalesce("root", "node"))


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, n_nodes: int, minhash: MinHash
) -> DataFrame:
    """Return the ``size``, ``signature`` and ``shingles`` of the given nodes. This re-reads their texts."""
    node_lookup = nodes.select("row_key", "node", "size", "signature")
    node_lookup = broadcast_if_small(
        node_lookup, n_nodes * (2 * BYTES_PER_EDGE + minhash.n_hashes)
    )
    texts = (
        docs.select(row_key(docs).alias("row_key"), "text")
        .join(node_lookup, "row_key")
        .dropDuplicates(["node"])
    )
    return materialize(
        texts.select("node", "size", "signature", minhash.shingles().alias("shingles"))
    )


def _pair_with_bucket_centres(members: DataFrame, centrality: DataFrame) -> DataFrame:
    """Pair each member with its bucket's node with the most collisions, typically the original of many edited copies."""
    centre = max_by("node", struct("centrality", "node")).alias("centre")
    centres = members.join(centrality, "node").groupBy("bucket").agg(centre)
    paired = _join_key_aggregates(members, centres, "bucket").filter("node != centre")
    return paired.select(col("node").alias("a"), col("centre").alias("b"))


def _build_prefix_index(shingle_sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the prefix (rarest shingles) of each set. Two similar sets must share a prefix shingle.

    ``rest`` counts a shingle and the more frequent ones in its set. It is an upper bound on the overlap of a pair
    whose rarest shared shingle is this one.
    """
    shared_shingles = _with_duplicate_key_counts(
        shingle_sets.select(
            "node", "root", "size", explode("shingles").alias("shingle")
        ),
        "shingle",
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    ranked = shared_shingles.withColumn("rest", suffix_length.cast("bigint")).drop(
        "count"
    )
    return materialize(
        ranked.filter(100 * col("rest") >= threshold_percent * col("size"))
    )


def _find_cross_component_pairs(
    shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return all candidate pairs of sets that have different roots and may meet the similarity threshold."""
    prefixes = _build_prefix_index(shingle_sets, threshold_percent)
    per_root = prefixes.groupBy("shingle", "root").agg(
        count("*").alias("count"), F.min("size").alias("smallest")
    )
    shingle_stats = per_root.groupBy("shingle").agg(
        max_by("root", "count").alias("main_root"),
        F.min("smallest").alias("smallest"),
        count("*").alias("n_roots"),
    )
    # Prune entries that cannot match even the smallest set with the shingle, e.g. texts that only share a common passage.
    candidates = _join_key_aggregates(
        prefixes, shingle_stats.filter("n_roots > 1"), "shingle"
    )
    candidates = materialize(
        candidates.filter(
            _meets_jaccard_threshold(
                col("rest"), col("size"), col("smallest"), threshold_percent
            )
        )
    )

    # Of two distinct roots at least one is not the main root, so the main component never needs a self-join.
    other = struct("node", "root", "size", "rest").alias("other")
    others = candidates.filter("root != main_root").select("shingle", other)
    joined = broadcast_or_salted_join(
        candidates, others, "shingle", ["node"], others.count() * 2 * BYTES_PER_EDGE
    )
    may_be_similar = _meets_jaccard_threshold(
        least("rest", "other.rest"), col("size"), col("other.size"), threshold_percent
    )
    pairs = joined.filter((col("root") != col("other.root")) & may_be_similar)
    return pairs.select(
        least("node", "other.node").alias("a"),
        greatest("node", "other.node").alias("b"),
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash
) -> tuple[DataFrame, int]:
    """Return the ``root`` of each connected ``node``, and an upper bound on the number of such nodes."""
    members = materialize(
        _with_duplicate_key_counts(
            nodes.select("node", explode("bands").alias("bucket")), "bucket"
        )
    )
    centrality = materialize(
        members.groupBy("node").agg(F.sum(col("count") - 1).alias("centrality"))
    )
    n_nodes = centrality.count()
    centrality = broadcast_if_small(centrality, n_nodes * BYTES_PER_EDGE)
    shingle_sets = _load_shingle_sets(
        docs, nodes.join(centrality, "node", "left_semi"), n_nodes, minhash
    )
    roots = find_star_components(
        _confirmed(
            _pair_with_bucket_centres(members, centrality), shingle_sets, minhash
        )
    )

    large_bucket_members = _with_root(members.filter("count > 2"), roots, n_nodes)
    split_buckets = (
        large_bucket_members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("is_divided"))
        .filter("is_divided")
    )
    unresolved_nodes = materialize(
        _join_key_aggregates(large_bucket_members, split_buckets, "bucket")
        .select("node", "root")
        .distinct()
    )
    unresolved_sets = shingle_sets.join(
        broadcast_if_small(unresolved_nodes, n_nodes * BYTES_PER_EDGE), "node"
    )
    extra_edges = _confirmed(
        _find_cross_component_pairs(unresolved_sets, minhash.percent),
        shingle_sets,
        minhash,
    )
    return (
        roots
        if extra_edges.isEmpty()
        else find_star_components(extra_edges.union(roots))
    ), n_nodes


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Words are compared after ASCII lowercasing. Each component's smallest ``doc_id`` is its id and the document kept.

    Null and empty texts have no shingles and match nothing, not even each other; a text shorter than the shingle width
    has a single shingle. Long texts are compared in full, and the threshold is inclusive. Duplicate rows get the same
    result, and a duplicate id alone does not link rows. A row with a null id is kept only if all ids in its component
    are null. Empty input returns no rows, and other columns only affect ``row_key``.
    """
    keyed = docs.select(
        row_key(docs).alias("row_key"), minhash.sketch().alias("sketch")
    )
    sketches = materialize(keyed.select("row_key", "row_key.doc_id", "sketch.*"))
    first_values = (
        first(name).alias(name) for name in ("row_key", "size", "signature", "bands")
    )
    nodes = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), *first_values)
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    with_roots = _with_root(
        nodes.select("digest", "node", "first_id"),
        *_find_component_roots(docs, nodes, minhash),
    )
    with_min_ids = _join_key_aggregates(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("least_id")),
        "root",
    )
    component_lookup = with_min_ids.select("digest", "least_id")
    n_bytes = nodes.count() * 2 * BYTES_PER_EDGE
    clustered = broadcast_or_salted_join(
        sketches.select("row_key", "doc_id", "size", "digest"),
        component_lookup,
        "digest",
        ["row_key"],
        n_bytes,
        "left",
    )
    component_id = coalesce("least_id", "doc_id")
    return clustered.select(
        "row_key",
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by ``cluster_near_duplicates``, with their original columns and no duplicate rows."""
    kept_keys = (
        cluster_near_duplicates(docs, minhash)
        .filter("kept")
        .select("row_key")
        .distinct()
    )
    return unpack_rows(join_source_rows(kept_keys, docs).select("row"))
