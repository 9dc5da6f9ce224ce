"""Write explicitly named files from executor tasks. Spark's built-in writers only produce numbered part files."""

import posixpath
from collections.abc import Callable, Iterator
from enum import Enum
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, first, lit

from seqferry.functions.aggregates import collect_ordered_list
from seqferry.session import qualify_path, task_count
from seqferry.storage import AtomicOutputFolder, compute_digests, read_chunks


class IfExists(Enum):
    """Behaviour when the target file already exists."""

    REPLACE = "replace"
    KEEP = "keep"
    # Keep the existing file and, if the new content differs, write it as name.001.ext, name.002.ext and so on.
    ADD_NUMBERED = "add_numbered"


def _write_each_row(df: DataFrame, location: str, write_fn: Callable[..., bool]) -> int:
    """Call ``write_fn(folder, **row)`` for each row on the executors and return the number of files written."""
    uri = qualify_path(df.sparkSession, location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = AtomicOutputFolder(uri)
        n_written = sum(
            write_fn(folder, **row) for batch in batches for row in batch.to_pylist()
        )
        yield pa.record_batch({"written": [n_written]})

    return sum(
        result.written
        for result in df.mapInArrow(write_partition, "written bigint").collect()
    )


def _resolve_output_path(
    folder: AtomicOutputFolder, path: str, content: bytes, if_exists: IfExists
) -> str | None:
    """Return the path to write to, or None to skip the write, e.g. when identical content already exists."""
    stem, extension = posixpath.splitext(path)
    for candidate in chain(
        [path], (f"{stem}.{number:03d}{extension}" for number in count(1))
    ):
        if not folder.holds(candidate):
            return candidate
        if if_exists is IfExists.KEEP or folder.read(candidate) == content:
            return None
        if if_exists is IfExists.REPLACE:
            return candidate


def write_files(
    files: DataFrame, location: str, if_exists: IfExists = IfExists.REPLACE
) -> int:
    """Write each row's ``content`` to its relative ``path`` and return the number of files written.

    Paths must be unique. Null content produces an empty file.
    """

    def write_file(
        folder: AtomicOutputFolder, path: str, content: bytes | None
    ) -> bool:
        output_path = _resolve_output_path(folder, path, content or b"", if_exists)
        if output_path is None:
            return False
        with folder.create(output_path) as stream:
            stream.write(content or b"")
        return True

    return _write_each_row(
        files.select("path", col("content").cast("binary")), location, write_file
    )


def write_lines(
    lines: DataFrame, location: str, if_exists: IfExists = IfExists.REPLACE
) -> int:
    """Write one file per ``path``: an optional ``header``, then the ``line`` values ordered by ``position``.

    Intended for reports on a single manifest or mapping, which are about the same size as that input file.
    """
    header = col("header") if "header" in lines.columns else lit(None).cast("string")
    text = concat_ws(
        "\n", first(header), collect_ordered_list(col("line"), "position"), lit("")
    )
    return write_files(
        lines.groupBy("path").agg(text.alias("content")), location, if_exists
    )


def copy_files(files: DataFrame, location: str) -> int:
    """Stream each row's ``uri`` to its relative ``path`` unless its ``md5`` already matches; return the copy count."""
    folder_uri = qualify_path(files.sparkSession, location)

    def copy_file(folder: AtomicOutputFolder, path: str, uri: str, md5: str) -> bool:
        if (
            folder.holds(path)
            and compute_digests(read_chunks(f"{folder_uri}/{path}"), "md5")["md5"]
            == md5
        ):
            return False
        with folder.create(path) as stream:
            for chunk in read_chunks(uri):
                stream.write(chunk)
        return True

    repartitioned = files.select("path", "uri", "md5").repartition(
        task_count(files.sparkSession), "path"
    )
    return _write_each_row(repartitioned, location, copy_file)


def is_file_missing(path: Column, folder_uri: str) -> Column:
    """Return whether the file is missing from the folder, so a restarted job can skip completed files up front."""

    def check_missing(paths: pa.Array) -> pa.Array:
        folder = AtomicOutputFolder(folder_uri)
        return pa.array(
            [not folder.holds(path) for path in paths.to_pylist()], pa.bool_()
        )

    return arrow_udf(check_missing, "boolean").asNondeterministic()(path)
