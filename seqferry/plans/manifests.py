"""Queries that read, validate and report on manifests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seqferry.jobs.ingest import ingest_manifests
from seqferry.jobs.registries import upsert_samples
from seqferry.jobs.validate import write_violations, validate
from seqferry.operators.manifests import lookups, registry, reports, service_rules
from seqferry.operators.manifests.rules import (
    FINDING_COLUMNS,
    ManifestRule,
    RowRule,
    Rule,
    apply_rules,
)
from seqferry.operators.manifests.validation import (
    ManifestValidation,
    roll_up_violations,
    get_first_stage_findings,
)
from seqferry.session import new_scratch_dir, materialize
from seqferry.sources import manifests, vocabularies
from seqferry.sources.tables import split_by_arrival_time, read_table
from seqferry.sources.uploads import Uploads

# Examples of custom validation rules that a lab can add.
LAB_RULES = (
    RowRule(
        "district_without_region",
        "region",
        "district IS NOT NULL AND region IS NULL",
        "region is needed with a district",
    ),
    RowRule(
        "mate_stems",
        "fastq2",
        "endswith(fastq1, '_1.fastq.gz') AND endswith(fastq2, '_2.fastq.gz') "
        "AND left(fastq1, length(fastq1) - length('_1.fastq.gz')) || '_2.fastq.gz' != fastq2",
        "fastq1 and fastq2 must share a stem",
    ),
    ManifestRule(
        "no_negative_control",
        "control",
        "count(*) >= 8 AND count_if(control = 'negative') = 0",
        "a negative control is needed",
    ),
)


def _load_manifest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.parse_manifest_records(read_table(spark, data_dir, "manifests"))


def _load_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifests.filter_sample_records(_load_manifest_records(spark, data_dir))


def _build_validation(spark: SparkSession, data_dir: str) -> ManifestValidation:
    return ManifestValidation(Uploads.from_tables(spark, data_dir))


def _get_findings(
    records: DataFrame, rules: Sequence[Rule], files: DataFrame | None = None
) -> DataFrame:
    return apply_rules(records, rules, files).select(*FINDING_COLUMNS)


def validate_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tags_file: str | None = None,
) -> DataFrame:
    """Run the validate command and return each upload's status and validation document."""
    results = validate(
        Uploads.from_tables(spark, data_dir),
        output or new_scratch_dir(spark, "validate"),
        tags_file,
    )
    return results.select("upload_id", "status", "n_samples", "n_errors", "document")


def manifest_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all manifests, regardless of their headers, into one table with cell values as strings."""
    return ingest_manifests(
        read_table(spark, data_dir, "manifests"),
        output or new_scratch_dir(spark, "manifests"),
    )


def manifest_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manifest can be parsed, along with its header, layout and ragged rows."""
    return manifests.get_manifest_summaries(read_table(spark, data_dir, "manifests"))


def allowed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allowed tags for each organisation."""
    return vocabularies.get_allowed_tags(read_table(spark, data_dir, "organisations"))


def gate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first precheck failure for each manifest that cannot be validated."""
    return get_first_stage_findings(
        apply_rules(
            _load_manifest_records(spark, data_dir), service_rules.PRECHECK_RULES
        )
    ).select(*FINDING_COLUMNS)


def header_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unexpected columns, and rows with more fields than the header."""
    return _get_findings(
        _load_manifest_records(spark, data_dir), service_rules.HEADER_RULES
    )


def empty_cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find required cells that are empty."""
    return _get_findings(
        _load_manifest_records(spark, data_dir), service_rules.EMPTY_CELL_RULES
    )


def character_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, tags and districts that contain forbidden characters."""
    return _get_findings(
        _load_manifest_records(spark, data_dir), service_rules.CHARACTER_RULES
    )


def keyword_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are not among their column's allowed keywords."""
    return _get_findings(
        _load_manifest_records(spark, data_dir), service_rules.KEYWORD_RULES
    )


def date_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collection dates that are malformed, too early, after the upload date, or include a time."""
    return _get_findings(
        _load_manifest_records(spark, data_dir), service_rules.DATE_RULES
    )


def place_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown countries and regions, and regions that belong to a different country."""
    enriched = lookups.with_location_lookup(
        _load_manifest_records(spark, data_dir),
        read_table(spark, data_dir, "countries"),
    )
    return _get_findings(enriched, service_rules.LOCATION_RULES)


def tag_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples with duplicate tags or tags that their organisation does not allow."""
    enriched = lookups.with_allowed_tags(
        _load_manifest_records(spark, data_dir),
        read_table(spark, data_dir, "organisations"),
    )
    return _get_findings(enriched, service_rules.TAG_RULES)


def platform_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifests that mix platforms or whose file columns do not match their platform."""
    return _get_findings(
        _load_manifest_records(spark, data_dir), service_rules.PLATFORM_RULES
    )


def file_name_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find read file names that are empty, duplicated, have the wrong suffix or contain forbidden characters."""
    return _get_findings(
        _load_manifest_records(spark, data_dir), service_rules.FILE_NAME_RULES
    )


def file_presence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find read files listed in a manifest that are missing or too small."""
    files = read_table(spark, data_dir, "folder_files")
    return _get_findings(
        _load_manifest_records(spark, data_dir),
        service_rules.FILE_PRESENCE_RULES,
        files,
    )


def staged_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each manifest's ordered error report; a stage is reported only if all earlier stages passed."""
    return write_violations(
        _build_validation(spark, data_dir),
        output or new_scratch_dir(spark, "violations"),
    )


def violation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by rule, column and organisation, with subtotals, to show where labs need help."""
    validation = _build_validation(spark, data_dir)
    return roll_up_violations(validation.violations(), validation.uploads.manifests)


def custom_rule_violations(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = LAB_RULES
) -> DataFrame:
    """Return violations of a lab's custom rules in manifests that pass the prechecks."""
    records = materialize(_load_manifest_records(spark, data_dir))
    precheck_failures = apply_rules(records, service_rules.PRECHECK_RULES).select(
        "upload_id"
    )
    findings = apply_rules(records, rules).join(
        precheck_failures, "upload_id", "left_anti"
    )
    return findings.select("upload_id", "row_no", "rule", "column_name", "message")


def place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sample's standard country and region codes, and check that the pair is valid."""
    enriched = lookups.with_location_lookup(
        _load_sample_rows(spark, data_dir), read_table(spark, data_dir, "countries")
    )
    return enriched.select(
        "upload_id",
        "row_no",
        "country",
        "region",
        "alpha_2",
        "country_name",
        "region_code",
        "pair_valid",
    )


def region_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match for each misspelt or unaccented region name."""
    return lookups.suggest_regions(
        _load_sample_rows(spark, data_dir), read_table(spark, data_dir, "countries")
    )


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tags each organisation uses with those it allows."""
    return reports.summarize_tag_usage(
        _load_sample_rows(spark, data_dir), read_table(spark, data_dir, "organisations")
    )


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in each upload's folder, including read files not referenced by its manifest."""
    return reports.build_folder_inventory(
        _load_manifest_records(spark, data_dir),
        read_table(spark, data_dir, "folder_files"),
    )


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that changed between successive submissions of the same sample."""
    return reports.diff_resubmissions(_load_sample_rows(spark, data_dir))


def resubmission_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster uploads by shared files, so a correction or withdrawal can be applied to all related uploads."""
    uploads = Uploads.from_tables(spark, data_dir)
    return reports.cluster_resubmissions(uploads.manifests, uploads.files)


def sample_registry_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the valid manifests' samples in two chronological batches and return the sample registry."""
    output_dir = output or new_scratch_dir(spark, "registry")
    earlier, later = split_by_arrival_time(
        _build_validation(spark, data_dir).valid_samples(), "received_at"
    )
    upsert_samples(earlier, output_dir)
    return upsert_samples(later, output_dir)


def weekly_sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct valid samples by country and collection week, with the delay until first submission."""
    entries = registry.build_registry_entries(
        _build_validation(spark, data_dir).valid_samples()
    )
    return registry.compute_weekly_counts(registry.summarise_entries(entries))


def duplicate_sample_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find read files sent under different sample names, which the service would double-count or give one ID."""
    validation = _build_validation(spark, data_dir)
    samples = lookups.with_first_file(
        validation.valid_samples(), validation.uploads.files, "checksum"
    )
    return registry.find_duplicate_content(samples)
