"""Queries that run each corpus operator on the ``documents``, ``labels`` and ``benchmark`` tables of a data directory.

Each query returns one row per document, with digests in place of full texts.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from seqferry.llm.benchmark_leaks import flag_leaks
from seqferry.llm.license_scan import scan_licenses
from seqferry.llm.mixing import CorpusMix, MixSettings
from seqferry.llm.near_dedup import cluster_near_duplicates
from seqferry.llm.quality_classifier import train_quality_model
from seqferry.llm.quality_rules import apply_quality_rules
from seqferry.llm.secret_scan import BASE_RULES, scan_secrets
from seqferry.llm.sharding import assign_shards
from seqferry.llm.substring_dedup import remove_repeated_passages
from seqferry.llm.token_files import read_token_files, write_token_files
from seqferry.session import new_scratch_dir, repartition_if_small

MIN_GOOD_SCORE = 0.3
N_SHARDS = 24
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_columns
    )


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + idx % 3 for idx in range(len(sources))]


def token_places(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``start``, ``n_tokens`` and token id checksum of each document in a token directory."""
    return read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def encode_and_verify(
    docs: DataFrame, tokenizer_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Write token files and read them back with ``token_places``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output = output or new_scratch_dir(docs.sparkSession, "tokens")
    write_token_files(docs, output, tokenizer_file, EOS_TOKEN_ID, by_word=True)
    return token_places(docs.sparkSession, output)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, from a model trained without the labels of the 20% ``held_out`` split."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_GOOD_SCORE).cast("int")
    scored = train_quality_model(docs, labels).score(repartition_if_small(docs))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicated 35-word passages, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_no, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), passages AS (
    SELECT *, CASE WHEN place + 35 <= n_words THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM passages
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
), totals AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return CorpusMix(
        _read_documents(spark, data_dir, "source"),
        cycling_weights,
        MixSettings(cut_last=True),
    ).usage()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and digest for the base rules, and its ``spans`` for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(repartition_if_small(_read_documents(spark, data_dir))).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).drop("row_key")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT row_no, len(words) AS n_words, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER ahead AS shingle
    FROM places WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT row_no, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_no) GROUP BY row_no
), in_common AS (
    SELECT a.row_no AS a, b.row_no AS b, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM in_common JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared >= 75 * (x.size + y.size - shared)
), reached(row_no, other_id) AS (
    SELECT row_no, doc_id FROM texts UNION SELECT b, other_id FROM reached JOIN links ON a = row_no
)
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id, doc_id IS NOT DISTINCT FROM min(other_id) AS kept
FROM texts JOIN sizes USING (row_no) JOIN reached USING (row_no) GROUP BY row_no, doc_id, size
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards. Byte balancing gives no guarantee for adding a 25th, so ``grown_shard`` is null."""
    assignments = assign_shards(_read_documents(spark, data_dir), N_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it is kept after line-level cleaning."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_columns = [
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "removed_chars",
    ]
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    return flag_leaks(
        repartition_if_small(_read_documents(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).drop("text")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus and return each document's position, as read back from the token files."""
    return encode_and_verify(_read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their match positions."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id", "licenses", "license_category", "license_matches"
    )
