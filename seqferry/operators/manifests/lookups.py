"""Enrich manifest rows by joining them to the vocabularies and to their upload's file listing.

Vocabulary size is independent of upload volume, but the joins deliberately have no broadcast hint: Spark
broadcasts the vocabularies while their measured size allows it and falls back to a shuffle join otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    col,
    count,
    explode,
    expr,
    levenshtein,
    lit,
    struct,
    transform,
)

from seqferry.sources.manifests import primary_file_path
from seqferry.sources.vocabularies import split_tag_lines

MAX_SUGGESTION_DISTANCE = 3


def with_location_lookup(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the country's codes, ``region_known`` (exists in any country) and ``pair_valid`` (exists in this one)."""
    country_lookup = countries.withColumnRenamed("alpha_3", "country")
    regions = countries.select(
        explode("subdivisions.name").alias("region"), lit(True).alias("region_known")
    )
    joined = rows.join(country_lookup, "country", "left").join(
        regions.distinct(), "region", "left"
    )
    return joined.withColumns(
        {
            "region_known": col("region_known").isNotNull(),
            "region_code": expr(
                "array_min(filter(subdivisions, part -> part.name = region).code)"
            ),
            "pair_valid": expr(
                "alpha_2 IS NOT NULL AND (region IS NULL OR array_contains(subdivisions.name, region) IS TRUE)"
            ),
        }
    ).drop("subdivisions")


def with_allowed_tags(rows: DataFrame, organisations: DataFrame) -> DataFrame:
    """Add ``allowed_tags``; null where the organisation is unknown or has no tag file."""
    return rows.join(
        organisations.select("org_id", split_tag_lines().alias("allowed_tags")),
        "org_id",
        "left",
    )


def with_first_file(samples: DataFrame, files: DataFrame, *columns: str) -> DataFrame:
    """Add the given ``columns``, such as ``checksum`` and ``library_id``, from each sample's first file."""
    unique_files = files.select("upload_id", "path", *columns).dropDuplicates(
        ["upload_id", "path"]
    )
    return (
        samples.withColumn("path", primary_file_path())
        .join(unique_files, ["upload_id", "path"], "left")
        .drop("path")
    )


def suggest_regions(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """For each invalid region of a known country, suggest that country's closest region name by edit distance.

    Distances are computed once per distinct spelling rather than once per row.
    """
    spellings = (
        rows.dropna(subset="region")
        .groupBy("country", "region")
        .agg(count("*").alias("n_rows"))
    )
    region_names = countries.select(
        col("alpha_3").alias("country"),
        array_compact("subdivisions.name").alias("names"),
    )
    candidates = transform(
        "names",
        lambda name: struct(
            levenshtein("region", name, MAX_SUGGESTION_DISTANCE).alias("distance"),
            name.alias("suggestion"),
        ),
    )
    return (
        spellings.join(region_names, "country")
        .filter("array_contains(names, region) IS NOT TRUE")
        .withColumn(
            "best",
            array_min(F.filter(candidates, lambda candidate: candidate.distance >= 0)),
        )
        .select("country", "region", "n_rows", "best.suggestion", "best.distance")
    )
