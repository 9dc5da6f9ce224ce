"""The validate command."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, inline

from seqferry.operators.manifests.rules import Rule
from seqferry.operators.manifests.validation import ManifestValidation
from seqferry.session import run_concurrently
from seqferry.sinks.files import write_files
from seqferry.sinks.tables import StoredTable
from seqferry.sources.uploads import Uploads


def write_documents(documents: DataFrame, location: str) -> int:
    """Write each upload's ``document`` as ``<upload_id>.json``."""
    path = format_string("%d.json", "upload_id")
    return write_files(
        documents.select(path.alias("path"), col("document").alias("content")), location
    )


def write_violations(validation: ManifestValidation, output: str) -> DataFrame:
    """Overwrite the ``violations`` table and return it."""
    return StoredTable(validation.uploads.spark, f"{output}/violations").replace(
        validation.violations()
    )


def quarantine_faulty_files(samples: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``quarantine`` table with the files listed in the samples' ``faults`` and return it."""
    faulty_files = samples.select("upload_id", inline("faults"))
    return StoredTable(samples.sparkSession, f"{output}/quarantine").replace(
        faulty_files
    )


def validate(
    uploads: Uploads,
    output: str,
    tags_file: str | None = None,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Validate every manifest and return the verdicts. A bad file is reported in a verdict and never fails the job.

    Writes the ``violations`` and ``verdicts`` tables and ``documents/<upload_id>.json``; a rerun overwrites them.
    """
    spark = uploads.spark
    validation = ManifestValidation(uploads.with_tags_file(tags_file), extra_rules)
    verdicts, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{output}/verdicts").replace(validation.verdicts()),
        lambda: write_violations(validation, output),
    )
    write_documents(verdicts, f"{output}/documents")
    return verdicts
