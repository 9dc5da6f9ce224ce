"""MLlib classifiers that predict read origin (host or target) and sample failure risk."""

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    col,
    length,
    lit,
    log1p,
    min_by,
    sqrt,
    struct,
    tanh,
    when,
)

from seqferry.functions.kmers import NO_KMER, kmer_codes
from seqferry.operators.deliveries.status import ERROR, is_ready
from seqferry.operators.reads.alignments import is_primary
from seqferry.operators.skew import look_up
from seqferry.session import materialize

MIN_READ_BASES = 50
# Large enough to memorise much of a small target genome, small enough to learn the host's k-mer composition.
ORIGIN_K = 9
REGULARISATION = 0.05


def _fit_and_predict(
    examples: DataFrame,
    stages: list[Estimator | Transformer],
    dummy_features: dict[str, Column],
    model_path: str,
) -> DataFrame:
    """Fit a pipeline on examples that have an ``outcome`` and are not ``held_out``, then score with the saved model.

    One row of ``dummy_features`` is added per class, so fitting succeeds even if the data lacks one or both classes.
    """
    labelled = examples.filter(col("outcome").isNotNull() & ~col("held_out"))
    dummy_rows = examples.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("outcome")
    )
    training = labelled.select("outcome", *dummy_features).unionByName(
        dummy_rows.withColumns(dummy_features)
    )
    Pipeline(stages=stages).fit(
        training.withColumn("label", col("outcome").cast("double"))
    ).save(str(model_path))
    return PipelineModel.load(str(model_path)).transform(examples)


def predict_read_origins(
    records: DataFrame, genome_records: DataFrame, held_out: Column, model_path: str
) -> DataFrame:
    """Predict ``p_host`` for each primary record, training in one pass on labels from the labs' alignments.

    The naive Bayes model uses only a read's k-mers as features. The genomes are only used to label reference
    names as host or target.
    """
    kind = col("kind")
    origin = when(bool_or(kind == "host"), "host").when(
        bool_or(kind == "target"), "target"
    )
    origins = genome_records.groupBy(col("record_name").alias("ref_name")).agg(
        origin.alias("origin")
    )
    reads = records.filter(is_primary() & (length("seq") >= MIN_READ_BASES))
    distinct_reads = reads.select(
        "library_id", "record_no", "ref_name", "seq"
    ).distinct()
    examples = materialize(look_up(distinct_reads, origins, "ref_name")).withColumns(
        {
            "held_out": held_out,
            "outcome": col("origin") == "host",
            "kmers": array_remove(kmer_codes(col("seq"), ORIGIN_K), NO_KMER),
        }
    )
    stages = [
        HashingTF(numFeatures=4**ORIGIN_K, inputCol="kmers", outputCol="features"),
        NaiveBayes(),
    ]
    scored = _fit_and_predict(
        examples, stages, {"kmers": array().cast("array<bigint>")}, model_path
    )
    # Naive Bayes treats k-mers as independent, but each base appears in k of them, so divide the log-odds by k.
    log_odds = (col("scores")[1] - col("scores")[0]) / ORIGIN_K
    p_host = ((1 + tanh(log_odds / 2)) / 2).alias("p_host")
    return scored.withColumn("scores", vector_to_array("rawPrediction")).select(
        "library_id", "record_no", col("origin").alias("label"), "held_out", p_host
    )


def predict_failure_risks(
    samples: DataFrame,
    yields: DataFrame,
    statuses: DataFrame,
    held_out: Column,
    model_path: str,
) -> DataFrame:
    """Predict ``p_failed`` for each sample with reads, training on the service's first result for other samples.

    The logistic regression uses only the target filter yield of the sample's library as features.
    """
    first_result = min_by("status", struct("polled_at", "reply_id"))
    outcomes = (
        statuses.filter(is_ready())
        .groupBy("sample_guid")
        .agg((first_result == ERROR).alias("outcome"))
    )
    features = {
        "share": col("kept_share"),
        "root_share": sqrt("kept_share"),
        "log_kept": log1p("reads_kept"),
    }
    examples = look_up(
        look_up(samples, yields, "library_id", "inner"), outcomes, "sample_guid"
    )
    examples = materialize(examples.withColumns({**features, "held_out": held_out}))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(regParam=REGULARISATION, tol=1e-4),
    ]
    scored = _fit_and_predict(
        examples, stages, dict.fromkeys(features, lit(0.0)), model_path
    )
    p_failed = vector_to_array("probability")[1].alias("p_failed")
    return scored.select(
        "upload_id",
        "row_no",
        "library_id",
        col("outcome").alias("failed"),
        "held_out",
        p_failed,
    )
