"""SparkSession setup and the shared directory for intermediate job results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each base in a batch can expand to an 8-byte k-mer, so batches of long reads must stay small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A job has more stages than the default codegen cache holds, so streams would recompile on every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, each stream would recompile the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("seqferry").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, task_count(spark))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session sets its own limit.

    Call this before sending rows that contain whole files to Python. With Spark's default, every Python worker
    would grow by several copies of a 64 MB batch and retain that memory when idle.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_KEY, DEFAULT_SPARK_CONF[_ARROW_BATCH_BYTES_KEY]
        )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="seqferry-")
    if not (
        checkpoint_dir and checkpoint_dir.startswith(qualify_path(spark, shared_dir))
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory, for jobs run without an output directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/seqferry/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Resolve a path to a fully qualified URI so that Python tasks use the same file system as Spark."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(str(location))
    return (
        path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()
    )


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for work whose cost is not reflected in its input size."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame backed by a few small files so that expensive per-row work uses all cores.

    Any other DataFrame is returned unchanged, so this shuffles at most one row group per two cores.
    """
    n_files = len(df.inputFiles())
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < 2 * n_files <= cores:
        return df
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(cores) if n_bytes <= n_files * ROW_GROUP_BYTES else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, since running small ones sequentially underutilises the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
