"""Command-line interface: ``python -m seqferry COMMAND``. Writes results to the output folder and prints a summary.

The exit status is 1 if a command had uploads or samples to process and all of them failed, otherwise 0.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, desc, expr

from seqferry.functions.sql_text import to_sql_literals
from seqferry.jobs.convert import convert_bams
from seqferry.jobs.decontaminate import decontaminate
from seqferry.jobs.download import check_status, download
from seqferry.jobs.filter_reads import filter_fastq_files
from seqferry.jobs.incoming import CLEANED, clean_incoming_folders
from seqferry.jobs.ingest import (
    ingest_bam,
    ingest_fasta,
    ingest_fastq,
    ingest_manifests,
    ingest_mappings,
)
from seqferry.jobs.stocktake import digest_folder, build_inventory
from seqferry.jobs.submit import submit
from seqferry.jobs.validate import validate
from seqferry.jobs.waves import SAMPLES_PER_WAVE
from seqferry.operators.deliveries.downloads import CONSENSUS_FILE_TYPE, FILE_TYPES
from seqferry.operators.manifests.validation import FAILURE
from seqferry.operators.reads.genome import Genome
from seqferry.operators.submissions.outcomes import EARLY_OUTCOMES
from seqferry.plans import deliveries, manifests, reads, streams, submissions
from seqferry.plans.genomes import load_target_genome
from seqferry.session import build_session
from seqferry.sinks.mappings import MAPPING_FILE
from seqferry.sinks.tables import StoredTable
from seqferry.sources.fasta import read_fasta
from seqferry.sources.folders import list_files
from seqferry.sources.manifests import read_manifest_files
from seqferry.sources.mappings import read_mapping_files
from seqferry.sources.tables import read_table
from seqferry.sources.uploads import Uploads
from seqferry.sources.vocabularies import read_iso_codes
from seqferry.streaming.manifests import (
    stream_validation_results,
    read_manifest_stream,
    with_empty_manifests,
)

ISO_CODES_FOLDER = "/usr/share/iso-codes/json"
PREVIEW_ROWS = 20

# The (reader, ingest function) pair for each file type.
_LOADERS = {
    "manifests": (read_manifest_files, ingest_manifests),
    "mappings": (read_mapping_files, ingest_mappings),
    "fastq": (list_files, ingest_fastq),
    "bam": (list_files, ingest_bam),
    "fasta": (read_fasta, ingest_fasta),
}
_OPTIONS = {
    "--countries": {
        "default": ISO_CODES_FOLDER,
        "help": "a countries .parquet table or a folder of iso-codes JSON",
    },
    "--tags": {"help": "a file of allowed tags, one per line"},
    "--target": {
        "help": "FASTA file of the genome whose reads are kept; by default the target in the genomes table"
    },
    "--tables": {"default": ".", "help": "the folder that holds the genomes table"},
    "--platform": {
        "required": True,
        "choices": ["Illumina", "Nanopore"],
        "help": "what the BAM files were read on",
    },
    "--mapping-name": {
        "default": MAPPING_FILE,
        "help": "the name of the CSV file that links local to assigned names",
    },
    "--bucket-name": {
        "help": "the service's bucket, to be named in the submitted document"
    },
    "--wave-samples": {
        "type": int,
        "default": SAMPLES_PER_WAVE,
        "help": "samples in the first wave of recorded work",
    },
    "--logs": {
        "required": True,
        "help": "folder of the tables of calls to the service and of its replies",
    },
    "--user": {"help": "who is submitting"},
    "--organisation": {"help": "for whom"},
    "--file-types": {
        "nargs": "+",
        "choices": FILE_TYPES,
        "default": [CONSENSUS_FILE_TYPE],
    },
    "--rename": {
        "action": "store_true",
        "help": "name files and consensus headers by local sample names",
    },
    "--once": {
        "action": "store_true",
        "help": "stop after the manifests that are there now",
    },
    "--kind": {"required": True, "choices": list(_LOADERS)},
    "--name": {"required": True, "help": "the query's name"},
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``seqferry.plans``, keyed by name."""
    return {
        name: query
        for module in (manifests, reads, submissions, deliveries, streams)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_countries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    is_parquet = args.countries.rstrip("/").endswith(".parquet")
    return (
        spark.read.parquet(args.countries)
        if is_parquet
        else read_iso_codes(spark, args.countries)
    )


def _register_uploads(uploads: Uploads, args: argparse.Namespace) -> Uploads:
    """Upsert each upload's manifest URI into the ``uploads`` table, since outputs are keyed by upload id."""
    uploads_table = StoredTable(uploads.spark, f"{args.output}/uploads", ["upload_id"])
    uploads_table.upsert(uploads.manifests.select("upload_id", "uri"))
    return uploads.with_tags_file(args.tags)


def _load_uploads(
    spark: SparkSession, args: argparse.Namespace, **submitter: str | None
) -> Uploads:
    return _register_uploads(
        Uploads.from_folder(
            spark, args.input, _load_countries(spark, args), **submitter
        ),
        args,
    )


def _load_target_genome(spark: SparkSession, args: argparse.Namespace) -> Genome:
    return load_target_genome(spark, args.tables, args.target)


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate manifests and the files they reference."""
    uploads = _load_uploads(spark, args)
    results_df = validate(uploads, args.output).join(
        uploads.manifests.select("upload_id", "path"), "upload_id"
    )
    return results_df.select(
        "path", "upload_id", "status", "n_samples", "messages"
    ).orderBy(desc("status"), "path")


def _convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert the BAM files of valid manifests to FASTQ."""
    return (
        convert_bams(_load_uploads(spark, args), args.output)
        .select("file_path", "n_reads")
        .orderBy("file_path")
    )


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep only the target reads of valid manifests, under de-identified names."""
    uploads = _load_uploads(spark, args)
    target = _load_target_genome(spark, args)
    samples_df = decontaminate(
        uploads, target, args.output, args.mapping_name, args.wave_samples
    )
    return samples_df.orderBy("upload_id", "row_no").select(
        "folder", "sample_name", "status", "reads_in", "reads_kept"
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep only the target reads of BAM and FASTQ files without a manifest, and write each folder's id request."""
    target = _load_target_genome(spark, args)
    options = (args.user, args.organisation, args.wave_samples)
    samples_df = clean_incoming_folders(
        spark, [args.input], args.platform, target, args.output, *options
    )
    return samples_df.select(
        "upload_id", "path", "outcome", "reason", "reads_in", "reads_kept"
    ).orderBy("path")


def _submit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Decontaminate and stage batches under the ids assigned by the service."""
    uploads = _load_uploads(
        spark, args, uploaded_by=args.user, organisation=args.organisation
    )
    calls_df = read_table(spark, args.logs, "submit_calls")
    target = _load_target_genome(spark, args)
    return submit(
        uploads,
        target,
        calls_df,
        args.output,
        args.mapping_name,
        args.bucket_name,
        args.wave_samples,
    )


def _filter(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep only the target reads of gzip FASTQ files, without a manifest."""
    listing_df = list_files(spark, args.input)
    target = _load_target_genome(spark, args)
    files_df = filter_fastq_files(
        listing_df, target, args.output, wave_samples=args.wave_samples
    )
    return files_df.select("path", "mate", "reads_in", "reads_kept").orderBy("path")


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the status of the samples in mapping files."""
    responses_df = read_table(spark, args.logs, "status_replies")
    return (
        check_status(read_mapping_files(spark, args.input), responses_df, args.output)
        .groupBy("status")
        .count()
    )


def _download(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download the outputs of the samples in mapping files."""
    requests_df = read_mapping_files(spark, args.input, args.file_types, args.rename)
    response_dfs = (
        read_table(spark, args.logs, name)
        for name in ("status_replies", "output_replies")
    )
    return download(requests_df, *response_dfs, args.output).select(
        "mapping_id", "sample_guid", "status", "files"
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate manifests as they arrive in a folder."""
    countries_df = _load_countries(spark, args)

    def build_uploads(batch_df: DataFrame) -> Uploads:
        return _register_uploads(
            Uploads.beside(
                with_empty_manifests(batch_df, args.input, args.output), countries_df
            ),
            args,
        )

    stream = stream_validation_results(
        read_manifest_stream(spark, args.input), build_uploads, args.output
    )
    if not args.once:
        stream.start().awaitTermination()
    return stream.catch_up()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load files of one type into a table and quarantine unreadable ones."""
    read_fn, ingest_fn = _LOADERS[args.kind]
    return ingest_fn(read_fn(spark, args.input), args.output).agg(
        count("*").alias("rows_stored")
    )


def _inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count each manifest's files and the read files it does not reference."""
    return build_inventory(spark, args.input, args.output).orderBy(desc("n_unnamed"))


def _digest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a checksum for every file and count duplicates."""
    return (
        digest_folder(spark, args.input, args.output)
        .orderBy(desc("n_copies"))
        .drop("sha256")
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query over a folder of tables and store its result."""
    return StoredTable(spark, args.output).replace(
        get_named_queries()[args.name](spark, args.input)
    )


_FILTER_OPTIONS = ("--target", "--tables", "--wave-samples")
_NAMING_OPTIONS = ("--countries", "--tags", "--mapping-name")
_COMMANDS = {
    "validate": (_validate, "--countries", "--tags"),
    "convert": (_convert, "--countries", "--tags"),
    "decontaminate": (_decontaminate, *_NAMING_OPTIONS, *_FILTER_OPTIONS),
    "submit": (
        _submit,
        *_NAMING_OPTIONS,
        *_FILTER_OPTIONS,
        "--logs",
        "--user",
        "--organisation",
        "--bucket-name",
    ),
    "clean": (_clean, *_FILTER_OPTIONS, "--platform", "--user", "--organisation"),
    "filter": (_filter, *_FILTER_OPTIONS),
    "status": (_status, "--logs"),
    "download": (_download, "--logs", "--file-types", "--rename"),
    "watch": (_watch, "--countries", "--tags", "--once"),
    "ingest": (_ingest, "--kind"),
    "inventory": (_inventory,),
    "digest": (_digest,),
    "query": (_query, "--name"),
}
# SQL predicates that identify failed rows in each command's summary.
_FAILURE_CONDITIONS = {
    **dict.fromkeys([_validate, _watch, _decontaminate], f"status = '{FAILURE}'"),
    _submit: f"outcome IN ({to_sql_literals(EARLY_OUTCOMES)})",
    _clean: f"outcome != '{CLEANED}'",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seqferry")
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "input", help="a file, or a folder to search for such files"
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        for option in options:
            extra_kwargs = (
                {"choices": sorted(get_named_queries()), "metavar": "NAME"}
                if option == "--name"
                else {}
            )
            subparser.add_argument(option, **_OPTIONS[option], **extra_kwargs)
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    summary_df = args.run(SparkSession.getActiveSession() or build_session(), args)
    n_rows, n_failed = summary_df.agg(
        count("*"), count_if(expr(_FAILURE_CONDITIONS.get(args.run, "false")))
    ).first()
    summary_df.show(PREVIEW_ROWS, truncate=False)
    failure_suffix = (
        f", {n_failed} of them failed" if args.run in _FAILURE_CONDITIONS else ""
    )
    print(f"{n_rows} rows in all{failure_suffix}. The whole result is in {args.output}")
    return int(0 < n_rows == n_failed)
