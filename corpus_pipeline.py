"""Convert raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Each stage consumes the previous stage's output, and every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from seqferry.llm.benchmark_leaks import flag_leaks
from seqferry.llm.frames import pack_rows
from seqferry.llm.mixing import CorpusMix
from seqferry.llm.near_dedup import drop_near_duplicates
from seqferry.llm.quality_rules import apply_quality_rules
from seqferry.llm.queries import (
    read_corpus_table,
    cycling_weights,
    encode_and_verify,
    token_places,
)
from seqferry.llm.stage_store import StageStore
from seqferry.llm.token_files import MANIFEST_FILE
from seqferry.session import build_session, new_scratch_dir, repartition_if_small


def _stash_extra_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns and nest the rest in an ``aside`` struct so operators cannot overwrite them."""
    extra_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name not in required_cols
    ]
    return pack_rows(docs).select(
        *(f"row.{name}" for name in required_cols), struct(*extra_cols).alias("aside")
    )


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    stashed_cols = result.schema["aside"].dataType.names
    return result.select(
        *(
            col("aside")[name].alias(name) if name in stashed_cols else name
            for name in docs.columns
        )
    )


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and remove their failing lines. Null and empty texts are dropped."""
    valid_df = (
        apply_quality_rules(_stash_extra_columns(docs, "text"))
        .filter("kept")
        .withColumn("text", col("clean_text"))
    )
    cleaned_df = _restore_columns(valid_df, docs)
    if "n_chars" in docs.columns:
        return cleaned_df.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest id per near-duplicate cluster. Texts with no words are retained."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Nulls and duplicates are otherwise retained."""
    flagged_df = flag_leaks(
        _stash_extra_columns(docs, "doc_id", "text"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return _restore_columns(flagged_df.filter(~col("contaminated")), docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each full document once per time it is sampled. Null counts as a source; wordless texts are dropped."""
    return _restore_columns(
        CorpusMix(
            _stash_extra_columns(docs, "doc_id", "text", "source"), cycling_weights
        ).documents(),
        docs,
    )


def encode(
    spark: SparkSession, docs: DataFrame, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files and return each row's location in them. A document sampled twice is written twice."""
    return encode_and_verify(docs, output=output)


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", encode),
]


def run_stages(
    spark: SparkSession, data_dir: str, output: str
) -> Iterator[tuple[str, DataFrame]]:
    """Run the stages in order on the ``documents`` table, yielding each stage's name and result as it completes.

    Each result is written to ``<output>/<name>`` and read back for the next stage; token files are written to
    ``<output>/tokens``. A rerun with the same output folder and input skips completed stages.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    store = StageStore(
        output, [documents, read_corpus_table(spark, data_dir, "benchmark")]
    )
    docs = repartition_if_small(documents)
    tokens_dir = f"{output}/tokens"
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, data_dir)
        if stage is encode:
            is_encoded = store.folder.holds(f"tokens/{MANIFEST_FILE}")
            compute = (
                partial(token_places, spark, tokens_dir)
                if is_encoded
                else partial(compute, output=tokens_dir)
            )
        docs = store.result(name, compute)
        yield name, docs


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages and return the location of each sampled document in the token files."""
    *_, (_, locations_df) = run_stages(
        spark, data_dir, output or new_scratch_dir(spark, "corpus")
    )
    return locations_df


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a run to go on with"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, result in run_stages(spark, args.tables, args.output):
        print(f"{name}: {result.count()} rows", flush=True)


if __name__ == "__main__":
    main()
