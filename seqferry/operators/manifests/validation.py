"""Staged validation of manifests in bulk.

All windows and collected lists are scoped to one manifest. Each manifest arrives as a single cell, so none of
them exceeds the size of one input row, even when the data is skewed towards one organisation or batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    lit,
    nullif,
    rank,
    size,
    transform,
    when,
)

from seqferry.functions.aggregates import collect_ordered_list
from seqferry.functions.file_names import converted_fastq_name
from seqferry.functions.json_text import to_json_document, json_object
from seqferry.functions.sql_text import to_sql_literals
from seqferry.operators.manifests.lookups import with_allowed_tags, with_location_lookup
from seqferry.operators.manifests.rules import Rule, apply_rules
from seqferry.operators.manifests.service_rules import (
    BUILT_IN_RULES,
    PRECHECK_RULES,
    HEADER_RULES,
)
from seqferry.session import materialize
from seqferry.sources.manifests import (
    parse_manifest_records,
    fastq_mate_numbers,
    filter_sample_records,
)
from seqferry.sources.uploads import Uploads

COMPLETED, FAILURE = "completed", "failure"

# Sort order of columns in the error report; unlisted columns follow alphabetically.
REPORT_COLUMNS = (
    "batch",
    "run_number",
    "control",
    "collection_date",
    "country",
    "region",
    "district",
    "tags",
    "host",
    "specimen_organism",
    "primer_scheme",
    "instrument_platform",
)
_LAYOUT_RULE_NAMES = (*(rule.name for rule in HEADER_RULES), "region_country", "layout")
_REPORT_ORDER = (
    f"""CASE WHEN rule = 'presence' THEN 1
        WHEN rule = 'characters' AND column_name = 'sample_name' THEN 2
        WHEN rule IN ({to_sql_literals(_LAYOUT_RULE_NAMES)}) THEN 3
        WHEN rule = 'tags_repeated' THEN 5
        WHEN rule = 'tags_unknown' THEN 6
        ELSE 4 END""",
    f"nullif(array_position(array({to_sql_literals(REPORT_COLUMNS)}), column_name), 0) NULLS LAST",
    "column_name",
    "rule != 'empty'",
    "rule",
    "row_no",
)


def get_first_stage_findings(findings: DataFrame) -> DataFrame:
    """Return the findings from each manifest's first failing stage, numbered by ``position``.

    In the precheck stage only the first failing rule is reported, since later failures cascade from it.
    """
    precheck_index = f"array_position(array({to_sql_literals(rule.name for rule in PRECHECK_RULES)}), rule)"
    is_first_failure = (
        rank().over(
            Window.partitionBy("upload_id").orderBy("stage", expr(precheck_index))
        )
        == 1
    )
    position = f"row_number() OVER (PARTITION BY upload_id ORDER BY {', '.join(_REPORT_ORDER)}) AS position"
    reported = findings.withColumn("counts", is_first_failure).filter("counts")
    return reported.selectExpr(
        "upload_id",
        position,
        "stage",
        "row_no",
        "sample_name",
        "column_name",
        "rule",
        "message",
    )


def fastq_name(mate: Column) -> Column:
    """Return the FASTQ file name for a valid sample's mate, taken from the manifest or derived from the BAM name."""
    return (
        when(col("layout") == "bam", converted_fastq_name(col("bam"), mate))
        .when(mate == 1, col("fastq1"))
        .when(mate == 2, col("fastq2"))
        .otherwise(col("fastq"))
    )


class ManifestValidation:
    """Validates a set of uploads against the built-in rules and any extra rules.

    The constructor parses and validates all manifests once; every result reuses ``records`` and ``findings``.
    """

    def __init__(self, uploads: Uploads, extra_rules: Sequence[Rule] = ()):
        self.uploads = uploads
        self.records = materialize(
            with_location_lookup(
                parse_manifest_records(uploads.manifests), uploads.countries
            )
        )
        records_with_tags = with_allowed_tags(self.records, uploads.organisations)
        self.findings = materialize(
            apply_rules(
                records_with_tags, (*BUILT_IN_RULES, *extra_rules), uploads.files
            )
        )

    def violations(self) -> DataFrame:
        """Return the ordered error report for every invalid manifest."""
        return get_first_stage_findings(self.findings)

    def valid_samples(self) -> DataFrame:
        """Return the sample rows of all manifests that have no violations."""
        return filter_sample_records(self.records).join(
            self.findings.select("upload_id"), "upload_id", "left_anti"
        )

    def verdicts(self) -> DataFrame:
        """Return each manifest's ``status``, ``failed_stage``, counts, ``messages`` and JSON ``document``."""
        sample_json = json_object(
            sample="sample_name", files=transform(fastq_mate_numbers(), fastq_name)
        )
        manifests = self.records.groupBy("upload_id", "problem").agg(
            count("row_no").alias("n_samples"),
            collect_ordered_list(sample_json, "row_no").alias("samples"),
        )
        error_reports = (
            self.violations()
            .groupBy("upload_id", col("stage").alias("failed_stage"))
            .agg(
                collect_ordered_list(
                    json_object(sample="sample_name", error="message"), "position"
                ).alias("errors")
            )
        )
        is_valid = col("failed_stage").isNull()
        status = when(is_valid, COMPLETED).otherwise(FAILURE)
        document = (
            when(
                is_valid,
                to_json_document(
                    validation=json_object(status=status, samples="samples")
                ),
            )
            .when(
                col("problem").isNull(),
                to_json_document(
                    validation=json_object(status=status, samples="errors")
                ),
            )
            .otherwise(
                to_json_document(
                    instantiation=json_object(status=status, message="problem")
                )
            )
        )
        messages = coalesce("errors.error", array().cast("array<string>"))
        return manifests.join(error_reports, "upload_id", "left").select(
            "upload_id",
            status.alias("status"),
            "failed_stage",
            "n_samples",
            size(messages).cast("bigint").alias("n_errors"),
            messages.alias("messages"),
            document.alias("document"),
        )


def roll_up_violations(violations: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count violations by rule, column and organisation (``level`` 3), with subtotals up to the grand total (0).

    Distinct counts use a two-stage aggregation, so the large grand-total group only sums partial counts.
    """
    dimensions = ["rule", "column_name", "org_id"]
    grouping_sets = [
        ["upload_id", *dimensions[:level]] for level in range(len(dimensions) + 1)
    ]
    level = len(dimensions) - bit_count(grouping_id())
    per_manifest = (
        violations.join(manifests.select("upload_id", "org_id"), "upload_id")
        .groupingSets(grouping_sets, "upload_id", *dimensions)
        .agg(
            level.alias("level"),
            count("*").alias("n_errors"),
            count_distinct(nullif("row_no", lit(0))).alias("n_samples"),
        )
    )
    return per_manifest.groupBy("level", *dimensions).agg(
        F.sum("n_errors").alias("n_errors"),
        count("*").alias("n_manifests"),
        F.sum("n_samples").alias("n_samples"),
    )
