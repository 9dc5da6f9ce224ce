import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array, lit

from seqferry.llm import near_dedup
from seqferry.llm.minhash import MinHash
from seqferry.llm.near_dedup import cluster_near_duplicates
from seqferry.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from seqferry.llm.stars import find_star_components
from tests.checks import to_multiset
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    replace_words,
    generate_text,
    with_colliding_columns,
    words_of,
)


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_near_duplicates(texts: list[str]) -> list[tuple]:
    def get_shingles(text):
        words = words_of(text.encode().lower().decode())
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = dict(enumerate(map(get_shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b]) > 0
    ]
    return [
        (doc_id, len(shingles[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in reference_connected_components(
            shingles, edges
        ).items()
    ]


def make_edge_case_texts() -> list[str]:
    words = generate_text(600, "chain").split()
    passage = generate_text(100, "passage")
    original = generate_text(150, "original")
    transitive_chain = [
        " ".join(words[start : start + 104]) for start in range(0, 490, 14)
    ]
    near_threshold = [
        " ".join(generate_text(104, n).split()[:length])
        for n in (78, 79)
        for length in (n, 104)
    ]
    shared_prefix = [
        f"{passage} {generate_text(n % 45, n)}" for n in range(12, 100) if n % 45 >= 12
    ]
    edited_copies = [
        replace_words(original, random.Random(n).sample(range(150), 1 + n % 6), n)
        for n in range(80)
    ]
    short_texts = ["One two", "one  TWO\n", "two one", "É", "é", "", " "]
    texts = [
        *transitive_chain,
        *near_threshold,
        *shared_prefix,
        *edited_copies,
        *short_texts,
        *[generate_text(40, "copy")] * 50,
    ]
    return random.Random(0).sample(texts, len(texts))


def run_near_dedup(spark, texts, **options):
    docs_df = with_colliding_columns(
        documents(spark, enumerate(texts)), "size", "sketch"
    )
    return cluster_near_duplicates(docs_df, **options).drop("row_key")


def test_query_matches_reference_sql_on_edge_cases(spark, corpus_dir):
    assert_matches_sql(
        near_duplicates(spark, corpus_dir), corpus_dir, NEAR_DUPLICATES_SQL
    )


def test_chains_ties_and_large_buckets_match_brute_force_without_broadcasts(
    spark, without_broadcasts
):
    assert to_multiset(run_near_dedup(spark, make_edge_case_texts())) == to_multiset(
        reference_near_duplicates(make_edge_case_texts())
    )


def test_finds_edges_missed_by_bucket_center_comparison(spark):
    class SingleBucketMinHash(MinHash):
        def sketch(self):
            return MinHash().sketch().withField("bands", array(lit(0)))

    assert to_multiset(
        run_near_dedup(spark, make_edge_case_texts(), minhash=SingleBucketMinHash())
    ) == to_multiset(reference_near_duplicates(make_edge_case_texts()))


def test_large_groups_avoid_quadratic_comparisons(spark, monkeypatch):
    original = generate_text(150, "original")
    passage = generate_text(80, "passage")
    pair_counts = []
    edited_copies = [
        replace_words(original, random.Random(n).sample(range(150), 3), n)
        for n in range(400)
    ]
    texts = [
        *edited_copies,
        original,
        *(f"{passage} {generate_text(20, n)}" for n in range(400)),
        *[generate_text(60, "copy")] * 400,
    ]

    def count_and_verify_pairs(pairs_df, *args, verify_pairs=near_dedup._confirmed):
        pair_counts.append(pairs_df.distinct().count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_verify_pairs)
    assert {
        row.doc_id for row in run_near_dedup(spark, texts).filter("kept").collect()
    } == {0, *range(401, 802)}
    assert sum(pair_counts) < 10 * len(texts)


@pytest.mark.parametrize("shape", ["path", "sparse"])
def test_star_components_map_nodes_to_component_minimum(spark, shape):
    rng = random.Random(shape)
    nodes = rng.sample(range(-100, 100), 200)
    edges = (
        list(zip(nodes, nodes[1:]))
        if shape == "path"
        else [tuple(rng.choices(nodes, k=2)) for _ in range(130)]
    )
    components_df = find_star_components(
        documents(spark, [*edges, edges[0], (5, 5)], "a bigint, b bigint")
    )
    assert to_multiset(components_df) == to_multiset(
        [
            pair
            for pair in reference_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ]
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert near_duplicates(spark, empty_dir).collect() == []
