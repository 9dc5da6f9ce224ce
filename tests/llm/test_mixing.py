from collections import Counter, defaultdict

import numpy as np
import pytest

from seqferry.llm.mixing import (
    CorpusMix,
    MixSettings,
    compute_capped_targets,
    compute_shard_quotas,
)
from seqferry.llm.queries import cycling_weights, source_mix
from tests.checks import to_multiset
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    words_of,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    (
        doc_id,
        generate_text(5 + doc_id % 40, doc_id),
        "web" if doc_id % 10 else ("é", "Z", None)[doc_id % 3],
    )
    for doc_id in range(300)
]
ROWS += [
    (300, None, "blank"),
    (None, generate_text(9, "no id"), "web"),
    ROWS[10],
    ROWS[11],
]


def test_capped_targets_redistribute_excess_until_within_caps():
    assert compute_capped_targets([100, 100], [1, 3], 200, 3) == [50, 150]
    assert compute_capped_targets([1, 11, 88, 0], [3, 2, 1, 1], 100, 3) == [
        3,
        33,
        64,
        0,
    ]
    assert compute_capped_targets([1, 50], [1, 0], 51, 3) == [3, 0]
    with pytest.raises(ValueError):
        compute_capped_targets([1], [-1], 1, 3)


@pytest.mark.parametrize("n_shards", [1, 2, 7, 40])
def test_shard_ranges_are_disjoint_and_sum_to_quotas(n_shards):
    quotas = np.array([0, 1, 12, 20])
    allocated = np.zeros(4, int)
    for shard in range(n_shards):
        offsets, counts = compute_shard_quotas(quotas, n_shards, shard, seed=3)
        assert (offsets == allocated).all() and abs(counts.sum() - 33 / n_shards) < 1
        allocated += counts
    assert (allocated == quotas).all()


def test_shard_quotas_match_hypergeometric_mean_and_variance():
    counts = [
        compute_shard_quotas(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(60, abs=0.6)
    assert np.var(counts) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.12)


def test_query_meets_source_word_targets_on_edge_cases(spark, corpus_dir, corpus):
    source_sizes = Counter()
    for doc in corpus:
        source_sizes[doc["source"]] += len(words_of(doc["text"]))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: 1 + rank % 3 for rank, source in enumerate(sources)
    }, {}
    while True:
        words_per_weight = (source_sizes.total() - sum(capped_targets.values())) / sum(
            weights[source] for source in sources if source not in capped_targets
        )
        targets = {
            source: capped_targets.get(source, words_per_weight * weights[source])
            for source in sources
        }
        if not (
            newly_capped := {
                source: 3 * source_sizes[source]
                for source in sources
                if targets[source] > 3 * source_sizes[source]
            }
        ):
            break
        capped_targets |= newly_capped

    rows = source_mix(spark, corpus_dir).collect()
    sampled_words = Counter()
    assert capped_targets and to_multiset([row[:2] for row in rows]) == to_multiset(
        [(doc["doc_id"], len(words_of(doc["text"]))) for doc in corpus]
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_samples_whole_documents_evenly_and_independently_of_partitioning(spark):
    mix_settings = MixSettings(block_words=20, shard_words=1500)
    mix = CorpusMix(
        with_colliding_columns(documents(spark, ROWS, DOCS_SCHEMA), "size"),
        cycling_weights,
        mix_settings,
    )
    sampled_rows = mix.documents().collect()
    usage_by_source = defaultdict(list)
    assert_colliding_columns_preserved(sampled_rows)
    assert {row[:3] for row in sampled_rows} <= set(ROWS)
    for row in mix.usage().filter("size > 0").collect():
        usage_by_source[row.source].append(row)
    for source, usage_rows in usage_by_source.items():
        n_words = sum(
            len(words_of(row.text)) for row in sampled_rows if row.source == source
        )
        assert (
            n_words
            == sum(row.taken for row in usage_rows)
            == pytest.approx(usage_rows[0].target, abs=23)
        )
        assert (
            max(row.n_draws for row in usage_rows)
            - min(row.n_draws for row in usage_rows)
            <= 1
        )
        assert {row.shard for row in sampled_rows if row.source == source} == set(
            range(5)
        )

    repartitioned_mix = CorpusMix(
        with_colliding_columns(documents(spark, ROWS[::-1], DOCS_SCHEMA, 7), "size"),
        cycling_weights,
        mix_settings,
    )
    assert repartitioned_mix.documents().collect() == sampled_rows


def test_truncates_last_document_to_meet_target(spark):
    docs_df = documents(
        spark, [(1, " one\ttwo too \n three four five", "a")], DOCS_SCHEMA
    )
    sampled_rows = (
        CorpusMix(docs_df, cycling_weights, MixSettings(total_share=1.6, cut_last=True))
        .documents()
        .collect()
    )
    assert sorted(row.text for row in sampled_rows) == [
        " one\ttwo too \n three",
        " one\ttwo too \n three four five",
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert source_mix(spark, empty_dir).collect() == []
