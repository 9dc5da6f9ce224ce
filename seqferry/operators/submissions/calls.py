"""Derive submission state from the log of service calls.

Results depend only on which calls were made, and are unaffected by row order or duplicate rows in the log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from seqferry.functions.http import is_call_successful
from seqferry.functions.json_text import (
    get_json_array,
    get_json_string,
    with_parsed_json,
)

# Maximum number of upload passes a client makes over its files.
MAX_UPLOAD_ROUNDS = 3
# Marker file that signals to the service that a batch is complete.
COMPLETION_MARKER = "upload_done.txt"

UPLOAD_SAMPLE_KEY = ["upload_id", "sample_guid"]


def _is_successful_call(kind: str) -> Column:
    return (col("kind") == kind) & is_call_successful()


def _is_file_attempt() -> Column:
    """Check whether a call is an attempt to upload a sample's file within the allowed rounds."""
    return (
        (col("kind") == "file")
        & col("sample_guid").isNotNull()
        & col("round_no").between(1, MAX_UPLOAD_ROUNDS)
    )


def with_batch_guid(calls: DataFrame) -> DataFrame:
    """Parse the response to each successful id request into ``answer``, and add its ``batch_guid`` if it is a grant."""
    parsed_calls = with_parsed_json(
        calls, "answer", when(_is_successful_call("ids"), col("body"))
    )
    return parsed_calls.withColumn(
        "batch_guid", get_json_string(col("answer"), "batch", "guid")
    )


def compute_retry_states(calls: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the state (``done``, ``retry`` or ``exhausted``) and any extra aggregates per upload and sample.

    Both files of a pair must be uploaded in the same round. Also supports streaming DataFrames.
    """

    def mate_uploaded_sql(round_no: int, mate: int) -> str:
        return f"bool_or(ok AND round_no = {round_no} AND mate <=> {mate})"

    when_clauses = " ".join(
        f"WHEN {mate_uploaded_sql(n, 0)} OR {mate_uploaded_sql(n, 1)} AND {mate_uploaded_sql(n, 2)} THEN {n}"
        for n in range(1, MAX_UPLOAD_ROUNDS + 1)
    )
    done_round = expr(f"CASE {when_clauses} END")
    last_round = F.max("round_no")
    state = (
        when(done_round.isNotNull(), "done")
        .when(last_round == MAX_UPLOAD_ROUNDS, "exhausted")
        .otherwise("retry")
    )
    attempts = calls.filter(_is_file_attempt()).withColumn("ok", is_call_successful())
    return attempts.groupBy(*UPLOAD_SAMPLE_KEY).agg(
        state.alias("state"),
        done_round.alias("done_round"),
        last_round.alias("last_round"),
        *extra_aggregates,
    )


def compute_retry_states_with_counts(calls: DataFrame) -> DataFrame:
    """Like ``compute_retry_states``, but also count the distinct calls and how many of them failed."""
    return compute_retry_states(
        calls.drop("body").distinct(),
        count("*").alias("n_calls"),
        count_if(~is_call_successful()).alias("n_failed"),
    )


def get_latest_grants(calls: DataFrame) -> DataFrame:
    """Return each upload's latest grant as one row per file ``digest``, with its ``batch_guid`` and ``sample_guid``.

    Entries are deduplicated by digest, keeping the last. An empty grant yields one row with null entry columns.
    """
    entries = transform(
        get_json_array(col("answer"), "batch", "samples"),
        lambda item: struct(
            get_json_string(item, "hash").alias("digest"),
            get_json_string(item, "guid").alias("guid"),
        ),
    )
    valid_entries = F.filter(
        entries, lambda entry: entry.digest.isNotNull() & entry.guid.isNotNull()
    )
    sort_key = struct("called_at", "call_id")
    return (
        with_batch_guid(calls.filter(_is_successful_call("ids")))
        .dropna(subset="batch_guid")
        .groupBy("upload_id")
        # Use two columns, because a single struct would be copied in full onto every exploded row.
        .agg(
            max_by("batch_guid", sort_key).alias("batch_guid"),
            max_by(valid_entries, sort_key).alias("entries"),
        )
        .select(
            "upload_id",
            "batch_guid",
            posexplode_outer("entries").alias("position", "entry"),
        )
        .groupBy("upload_id", "batch_guid", "entry.digest")
        .agg(max_by("entry.guid", "position").alias("sample_guid"))
    )


def get_granted_samples(calls: DataFrame) -> DataFrame:
    """Return the distinct sample ids in each upload's grant with their retry state, or null if never attempted."""
    granted_ids = (
        get_latest_grants(calls)
        .select("upload_id", "batch_guid", "sample_guid")
        .distinct()
    )
    return granted_ids.join(compute_retry_states(calls), UPLOAD_SAMPLE_KEY, "left")


def summarize_finalization_calls(calls: DataFrame) -> DataFrame:
    """Return, for each upload in the log, whether its metadata was accepted and when it was first marked complete."""
    return calls.groupBy("upload_id").agg(
        bool_or(_is_successful_call("metadata")).alias("metadata_sent"),
        F.min(when(_is_successful_call("mark"), col("called_at"))).alias("marked_at"),
    )


def sample_count_aggregates() -> list[Column]:
    """Return the aggregates over an upload's samples and their retry states that ``pending_step`` requires."""
    return [
        count("sample_guid").alias("n_samples"),
        count_if(col("state") == "done").alias("n_done"),
        count_if(col("state") == "exhausted").alias("n_exhausted"),
    ]


def pending_step() -> Column:
    """Return the step blocking a batch that has been granted ids, or null if there is none.

    Requires the columns from ``sample_count_aggregates`` and ``summarize_finalization_calls``. Missing files take
    precedence over a completion marker.
    """
    return expr("""CASE WHEN n_exhausted > 0 THEN 'files_exhausted'
            WHEN n_done < n_samples THEN 'files_pending'
            WHEN metadata_sent IS NOT TRUE THEN 'metadata_pending'
            WHEN marked_at IS NULL THEN 'mark_pending' END""")


def _compute_batch_states(calls: DataFrame, *extra_aggregates: Column) -> DataFrame:
    sample_counts = (
        get_granted_samples(calls)
        .groupBy("upload_id", "batch_guid")
        .agg(*sample_count_aggregates(), *extra_aggregates)
    )
    batches = (
        summarize_finalization_calls(calls)
        .join(sample_counts, "upload_id", "left")
        .fillna(0, ["n_samples", "n_done", "n_exhausted"])
    )
    state = when(col("n_samples") == 0, "no_ids").otherwise(
        coalesce(pending_step(), lit("complete"))
    )
    return batches.withColumn("state", state)


def batch_states(calls: DataFrame) -> DataFrame:
    """Return each upload's batch state and whether the batch was incorrectly marked complete."""
    is_incorrectly_marked = col("marked_at").isNotNull() & (col("state") != "complete")
    return _compute_batch_states(calls).select(
        "upload_id",
        "batch_guid",
        "n_samples",
        "n_done",
        "n_exhausted",
        "state",
        is_incorrectly_marked.alias("false_mark"),
    )


def build_resume_plan(calls: DataFrame) -> DataFrame:
    """List the calls needed to complete each interrupted batch, in execution order.

    The steps collected per batch are bounded by the size of its grant, which already fits in one cell of the log.
    """

    def build_step(
        kind: str, target: Column, next_round: Column | None = None
    ) -> Column:
        next_round = lit(None).cast("int") if next_round is None else next_round
        return struct(
            lit(kind).alias("kind"),
            target.alias("target"),
            next_round.alias("next_round"),
        )

    file_step = build_step(
        "file",
        concat_ws("/", "batch_guid", "sample_guid"),
        coalesce("last_round", lit(0)) + 1,
    )
    pending_file_steps = sort_array(
        collect_list(when(~col("state").eqNullSafe("done"), file_step))
    )
    finalization_steps = array(
        when(~col("metadata_sent"), build_step("metadata", col("batch_guid"))),
        build_step("mark", concat_ws("/", "batch_guid", lit(COMPLETION_MARKER))),
    )
    return (
        _compute_batch_states(calls, pending_file_steps.alias("files"))
        .filter(col("state").isin("files_pending", "metadata_pending", "mark_pending"))
        .select(
            "upload_id",
            posexplode(concat("files", array_compact(finalization_steps))).alias(
                "position", "step"
            ),
        )
        .select("upload_id", (col("position") + 1).alias("step_no"), "step.*")
    )
