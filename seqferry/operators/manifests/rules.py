"""Validation rule classes and their evaluation.

A rule is a Spark SQL condition with a message. Its class determines its scope. All rules of a class are
evaluated together, so the number of passes over the data does not grow with the number of rules.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr

from seqferry.functions.sql_text import literal, to_sql_literals, template
from seqferry.sources.manifests import (
    BASE_COLUMNS,
    explode_file_paths,
    filter_sample_records,
)

# Validation stages, in order: prechecks, cell values, and consistency between the manifest and its files.
GATE, CONTENT, FILES = 0, 1, 2

FINDING_COLUMNS = ("upload_id", "row_no", "column_name", "rule", "stage", "message")

_NO_SAMPLE_EXPRS = ("0 AS row_no", "string(NULL) AS sample_name")


@dataclass(frozen=True)
class Rule(ABC):
    """A validation rule that reports a finding where ``fails`` is true; null counts as a pass.

    In ``column`` and ``message``, ``{name}`` is a placeholder for the value of that column. A manifest's findings
    in one ``stage`` suppress those of all later stages.
    """

    name: str
    column: str
    fails: str
    message: str
    stage: int = CONTENT

    def finding(self) -> str:
        fields = (
            f"{template(self.column)} AS column_name, {literal(self.name)} AS rule, "
            f"{self.stage} AS stage, {template(self.message)} AS message"
        )
        return f"if({self.fails}, struct({fields}), NULL)"

    @staticmethod
    @abstractmethod
    def apply(
        rules: Sequence["Rule"], records: DataFrame, files: DataFrame | None
    ) -> DataFrame:
        """Evaluate rules of this class together and return their findings."""


def _findings_array_sql(rules: Sequence[Rule]) -> str:
    return f"array_compact(array({', '.join(rule.finding() for rule in rules)}))"


def _evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the findings for ``df``. A cheap pre-filter ensures messages are built only for the few failing rows."""
    failing_rows = df.filter(" OR ".join(f"({rule.fails})" for rule in rules))
    return failing_rows.selectExpr(
        "upload_id", "row_no", "sample_name", f"inline({_findings_array_sql(rules)})"
    )


class RowRule(Rule):
    """Validates one sample row using its cells, its manifest's ``layout`` and ``has_column``, and any lookups."""

    @staticmethod
    def apply(rules, records, files):
        return _evaluate_rules(filter_sample_records(records), rules)


class ManifestRule(Rule):
    """Validates a manifest using aggregates over its samples, its ``layout`` and ``has_column``."""

    @staticmethod
    def apply(rules, records, files):
        by_manifest = filter_sample_records(records).groupBy(
            "upload_id", "layout", "column_bits"
        )
        findings = by_manifest.agg(expr(_findings_array_sql(rules)).alias("findings"))
        return findings.selectExpr("upload_id", *_NO_SAMPLE_EXPRS, "inline(findings)")


class HeaderRule(Rule):
    """Validates a manifest file, readable or not, using ``unreadable``, ``header``, ``layout`` and ``has_samples``."""

    @staticmethod
    def apply(rules, records, files):
        uploads = records.filter("is_first").selectExpr(
            "upload_id",
            "unreadable",
            "header",
            "layout",
            "row_no IS NOT NULL AS has_samples",
            *_NO_SAMPLE_EXPRS,
        )
        return _evaluate_rules(uploads, rules)


class ColumnRule(Rule):
    """Validates each actual or required header ``column`` using its ``present`` flag and the ``layout``."""

    @staticmethod
    def apply(rules, records, files):
        missing_columns_sql = (
            f"array_except(array({to_sql_literals(BASE_COLUMNS)}), header)"
        )
        columns_sql = (
            "concat(transform(array_distinct(header), name -> struct(name AS column, true AS present)), "
            f"transform({missing_columns_sql}, name -> struct(name AS column, false AS present)))"
        )
        headers = records.filter("is_first")
        return _evaluate_rules(
            headers.selectExpr(
                "upload_id", "layout", *_NO_SAMPLE_EXPRS, f"inline({columns_sql})"
            ),
            rules,
        )


class FileRule(Rule):
    """Validates each file cell using its ``column``, its ``path`` and that path's ``n_uses`` in the column.

    If file listings are provided, ``size_bytes`` is also available; it is null for a missing file.
    """

    @staticmethod
    def apply(rules, records, files):
        cells = explode_file_paths(filter_sample_records(records)).select(
            "upload_id", "row_no", "sample_name", "column", "path"
        )
        use_count = count("path").over(
            Window.partitionBy("upload_id", "path", "column")
        )
        cells = cells.repartition("upload_id", "path").withColumn("n_uses", use_count)
        if files is None:
            return _evaluate_rules(cells, rules)
        # A file may be listed twice; deduplicating the findings is far cheaper than deduplicating the listing.
        cells_with_size = cells.join(
            files.select("upload_id", "path", "size_bytes"),
            ["upload_id", "path"],
            "left",
        )
        return _evaluate_rules(cells_with_size, rules).distinct()


def apply_rules(
    records: DataFrame, rules: Iterable[Rule], files: DataFrame | None = None
) -> DataFrame:
    """Apply the rules to the output of ``parse_manifest_records`` and return the findings of all stages.

    The result has ``FINDING_COLUMNS`` and ``sample_name``. Manifest-level findings have row number 0.
    """
    rules_by_class: dict[type[Rule], list[Rule]] = {}
    for rule in rules:
        rules_by_class.setdefault(type(rule), []).append(rule)
    if not rules_by_class:
        raise ValueError("no rules to apply")
    return reduce(
        DataFrame.unionByName,
        (
            rule_class.apply(class_rules, records, files)
            for rule_class, class_rules in rules_by_class.items()
        ),
    )
