"""Reference data for manifest validation: countries, their regions and allowed tags."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
)


def split_tag_lines() -> Column:
    """Split an organisation's ``tags_file`` into lines with trailing whitespace removed; null if it has no file."""
    lines = regexp_extract_all("tags_file", lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)
    return transform(
        lines, lambda line: regexp_replace(line, r"\p{IsWhite_Space}+\z", "")
    )


def get_allowed_tags(organisations: DataFrame) -> DataFrame:
    """Return one row per organisation and allowed tag, with the number of lines that list the tag."""
    tags = organisations.select("org_id", explode(split_tag_lines()).alias("tag"))
    return tags.groupBy("org_id", "tag").agg(count("*").alias("n_lines"))


def read_iso_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The countries table from ``iso_3166-1.json`` and ``iso_3166-2.json`` of the iso-codes package."""

    def read_entries(standard: str, fields: str) -> DataFrame:
        reader = spark.read.schema(f"`{standard}` array<struct<{fields}>>").option(
            "multiLine", True
        )
        return reader.json(f"{folder}/iso_{standard}.json").select(
            inline(f"`{standard}`")
        )

    subdivisions = (
        read_entries("3166-2", "code: string, name: string")
        .groupBy(substring_index("code", "-", 1).alias("alpha_2"))
        .agg(collect_list(struct("code", "name")).alias("subdivisions"))
    )
    return (
        read_entries("3166-1", "alpha_3: string, alpha_2: string, name: string")
        .join(subdivisions, "alpha_2", "left")
        .select("alpha_3", "alpha_2", col("name").alias("country_name"), "subdivisions")
    )
