"""Persisted pipeline stage results, used as checkpoints to resume an interrupted run."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain, count

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from seqferry.session import qualify_path
from seqferry.storage import AtomicOutputFolder

_INPUT_MARKER = "_input"
# Spark writes this file last.
_SUCCESS_MARKER = "_SUCCESS"


def _fingerprint_tables(tables: Sequence[DataFrame]) -> bytes:
    """Hash the paths, sizes and modification times of the files that hold these tables' rows."""

    def select_file_metadata(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            metadata["file_path"],
            metadata["file_size"],
            metadata["file_modification_time"],
        )

    files_df = reduce(DataFrame.union, map(select_file_metadata, tables)).distinct()
    return str(files_df.agg(bit_xor(xxhash64("*"))).first()[0]).encode()


class StageStore:
    """An output folder tied to the fingerprint of ``inputs``; opening it with different inputs raises an error.

    Nothing is overwritten. Partial output from an interrupted stage stays in ``<name>`` and is ignored, and the retry
    writes to ``<name>-2``. Changes to the stage logic are not detected and require a new folder.
    """

    def __init__(self, location: str, inputs: Sequence[DataFrame]):
        self.spark = inputs[0].sparkSession
        self.uri = qualify_path(self.spark, location)
        self.folder = AtomicOutputFolder(self.uri)
        fingerprint = _fingerprint_tables(inputs)
        if not self.folder.holds(_INPUT_MARKER):
            entries = self.folder.filesystem.get_file_info(
                FileSelector(self.folder.root, allow_not_found=True)
            )
            if any(not entry.base_name.startswith(("_", ".")) for entry in entries):
                raise FileExistsError(
                    f"{location} holds files that are not from this pipeline"
                )
            with self.folder.create(_INPUT_MARKER) as marker_file:
                marker_file.write(fingerprint)
        elif self.folder.read(_INPUT_MARKER) != fingerprint:
            raise FileExistsError(f"{location} holds results for other input")

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's Parquet table, computing and writing it unless an earlier run completed it."""
        for attempt_dir in chain([name], (f"{name}-{attempt}" for attempt in count(2))):
            if self.folder.holds(f"{attempt_dir}/{_SUCCESS_MARKER}"):
                break
            if not self.folder.holds(attempt_dir):
                compute().write.parquet(f"{self.uri}/{attempt_dir}")
                break
        return self.spark.read.parquet(f"{self.uri}/{attempt_dir}")
