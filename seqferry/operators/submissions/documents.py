"""Build the JSON documents that describe a batch to the service, which defines their keys and key order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from seqferry.functions.aggregates import collect_ordered_list
from seqferry.functions.file_names import cleaned_fastq_name
from seqferry.functions.identifiers import format_local_time
from seqferry.functions.json_text import to_json_document, json_object
from seqferry.operators.manifests.service_rules import TOO_SMALL_MESSAGE
from seqferry.operators.manifests.validation import COMPLETED, FAILURE
from seqferry.sources.manifests import is_paired, split_tags


def _build_sample_entry(sample_name: Column, md5s: Column) -> Column:
    def null_to_empty(col_name: str) -> Column:
        return coalesce(col_name, lit(""))

    def build_uri(mate: int) -> Column:
        return cleaned_fastq_name(sample_name, lit(mate))

    first_md5 = get(md5s, 0)
    second_md5 = get(md5s, 1)
    return json_object(
        name=sample_name,
        run_number="assigned_run_number",
        tags=split_tags(),
        control=null_to_empty("control"),
        collection_date="collection_date",
        country="country",
        region=null_to_empty("region"),
        district=null_to_empty("district"),
        specimen="specimen_organism",
        host="host",
        instrument=json_object(platform="instrument_platform"),
        primer_scheme="primer_scheme",
        pe_reads=when(
            is_paired(),
            json_object(
                r1_uri=build_uri(1),
                r1_md5=first_md5,
                r2_uri=build_uri(2),
                r2_md5=second_md5,
            ),
        ),
        se_reads=when(~is_paired(), json_object(uri=build_uri(0), md5=first_md5)),
    )


def describe_batches(
    samples: DataFrame, batch_col: str, name_col: str, md5s_col: str
) -> DataFrame:
    """Return ``n_samples`` and the de-identified batch ``description`` for each upload.

    ``batch_col``, ``name_col`` and ``md5s_col`` name the columns holding the batch name, the sample name and the
    sample's file digests ordered by mate.
    """
    # The service expects a run number as a JSON number, or an empty string if it is missing.
    empty_run_number = lit("").cast("variant")
    run_numbers = sort_array(collect_set("assigned_run_number"))
    entries = transform(
        collect_ordered_list(
            _build_sample_entry(col(name_col), col(md5s_col)), "row_no"
        ),
        lambda entry: entry.withField(
            "run_number", coalesce(entry.run_number.cast("variant"), empty_run_number)
        ),
    )
    description = json_object(
        file_name=batch_col,
        uploaded_on="uploaded_on",
        run_numbers=when(
            size(run_numbers) > 0, run_numbers.cast("array<variant>")
        ).otherwise(array(empty_run_number)),
        samples=entries,
    )
    batches = samples.groupBy("upload_id", batch_col, "uploaded_on")
    return batches.agg(
        count("*").alias("n_samples"), description.alias("description")
    ).drop("uploaded_on")


def build_submission_document(description: Column) -> Column:
    """Serialize a batch description to JSON, omitting nulls so each sample has only paired or single reads."""
    submission = json_object(
        submission=json_object(status=lit(COMPLETED), batch=description)
    )
    return to_json(submission, {"ignoreNullFields": "true"})


def get_senders(manifests: DataFrame, organisations: DataFrame) -> DataFrame:
    """Return each upload's sender (``uploaded_by``), ``organisation`` and local upload time (``uploaded_on``)."""
    org_names = organisations.select("org_id", col("org_name").alias("organisation"))
    uploaded_on = format_local_time(col("received_at"), col("utc_offset_min")).alias(
        "uploaded_on"
    )
    return manifests.join(org_names, "org_id", "left").select(
        "upload_id", "uploaded_by", "organisation", uploaded_on
    )


def with_sender(uploads: DataFrame, senders: DataFrame) -> DataFrame:
    """Add the columns from ``get_senders``, filling nulls with empty strings."""
    return uploads.join(senders, "upload_id", "left").fillna(
        "", ["uploaded_by", "organisation", "uploaded_on"]
    )


def build_id_requests(
    samples: DataFrame, senders: DataFrame, order_col: str = "row_no"
) -> DataFrame:
    """Build each upload's ID request ``document``, containing the sender and one ``checksum`` per sample.

    If any sample lacks a checksum, the upload gets a ``reason`` instead of a document.
    """
    digests = samples.groupBy("upload_id").agg(
        count("*").alias("n_samples"),
        count_if(col("checksum").isNull()).alias("n_lacking"),
        collect_ordered_list(col("checksum"), order_col).alias("digests"),
    )
    batch = json_object(
        organisation="organisation",
        uploadedOn="uploaded_on",
        uploadedBy="uploaded_by",
        samples="digests",
    )
    is_complete = col("n_lacking") == 0
    return with_sender(digests, senders).select(
        "upload_id",
        "n_samples",
        when(is_complete, to_json_document(batch=batch)).alias("document"),
        when(
            ~is_complete,
            format_string("no digest for %d of %d samples", "n_lacking", "n_samples"),
        ).alias("reason"),
    )


def file_error_message(file_name: Column, state: Column) -> Column:
    """Build a file's error message: unreadable if ``state`` is set, otherwise too small after filtering."""
    return concat_ws(
        " ",
        file_name,
        coalesce(
            concat(lit("cannot be read ("), state, lit(")")), lit(TOO_SMALL_MESSAGE)
        ),
    )


def build_error_documents(errors: DataFrame, sort_key: Column) -> DataFrame:
    """Build one ``document`` per upload listing each ``error`` and its ``sample_name``, ordered by ``sort_key``."""
    error_entries = collect_ordered_list(
        json_object(sample="sample_name", error="error"), "position"
    )
    document = to_json_document(
        submission=json_object(status=lit(FAILURE), samples=error_entries)
    )
    by_upload = errors.withColumn("position", sort_key).groupBy("upload_id")
    return by_upload.agg(count("*").alias("n_errors"), document.alias("document"))


def build_failure_documents(files: DataFrame) -> DataFrame:
    """Build a ``document`` listing the unreadable and undersized files of each upload that failed decontamination."""
    too_small_error = file_error_message(
        cleaned_fastq_name(col("sample_name"), col("mate")), lit(None)
    )
    unreadable_errors = transform(
        "faults", lambda fault: file_error_message(fault.path, fault.state)
    )
    errors = when(col("too_small"), array(too_small_error)).when(
        col("mate") < 2, unreadable_errors
    )
    return build_error_documents(
        files.withColumn("error", explode(errors)), struct("mate", "row_no")
    )
