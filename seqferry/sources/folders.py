"""List and read the files in a folder tree as DataFrames.

Spark's built-in file sources skip empty files, which validation needs to report, and cannot load a file
larger than 2 GB. Folders are therefore listed, and their files opened, inside tasks.
"""

import errno
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    length,
    md5,
    regexp_replace,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructType

from seqferry.functions.batches import iter_rows
from seqferry.session import limit_arrow_batch_size, qualify_path, task_count
from seqferry.storage import CHUNK_BYTES, iter_source_chunks, read_chunks, resolve_uri

_ENTRY_SCHEMA = "uri string, path string, size_bytes bigint, modified_at timestamp_ntz, is_folder boolean"
# Number of folder levels that are repartitioned across tasks; below them, each task lists recursively.
FAN_OUT_LEVELS = 2
LARGE_FILE_BYTES = 8 << 20
# Approximate memory overhead of a row as Python objects, excluding its string and binary values.
_ROW_BYTES = 512
# Errors specific to one file. Any other error, such as a network failure, fails the task so Spark retries it.
FILE_ACCESS_ERRORS = (FileNotFoundError, PermissionError, NotADirectoryError)

# A mapInArrow function and its output schema.
BatchStep = tuple[
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], StructType
]


def _make_entry(uri: str, path: str, info: FileInfo) -> dict:
    is_folder = info.type == FileType.Directory
    return {
        "uri": uri,
        "path": path,
        "size_bytes": info.size,
        "modified_at": info.mtime,
        "is_folder": is_folder,
    }


def _expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
    """Replace each folder entry with the entries it contains."""

    def list_children(entry: dict) -> Iterator[dict]:
        filesystem, root = resolve_uri(entry["uri"])
        for info in filesystem.get_file_info(FileSelector(root, recursive=recursive)):
            name = info.path[len(root) :].lstrip("/")
            yield _make_entry(
                f"{entry['uri']}/{name}", f"{entry['path']}/{name}".lstrip("/"), info
            )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"]))
            for entry in batch.filter(batch["is_folder"]).to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(list_children(entry)), batch.schema
                )

    return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``uri``, relative ``path``, ``size_bytes`` and ``modified_at`` of every file at or under a location.

    A location that does not exist produces one row with a null size.
    """
    uri = qualify_path(spark, location)
    filesystem, root = resolve_uri(uri)
    info = filesystem.get_file_info(root)
    is_folder = info.type == FileType.Directory
    root_entry = _make_entry(uri, "" if is_folder else info.base_name, info)
    entries = spark.createDataFrame(
        pa.Table.from_pylist(
            [root_entry], to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
        )
    )
    if is_folder:
        for level in range(FAN_OUT_LEVELS + 1):
            entries = _expand_folders(entries, level == FAN_OUT_LEVELS).repartition(
                task_count(spark), "uri"
            )
    return entries.where(~col("is_folder")).drop("is_folder")


def find_files(spark: SparkSession, location: str, *suffixes: str) -> DataFrame:
    """List the files under a folder that match any of the suffixes, or the single file at the location."""
    is_match = col("uri") == qualify_path(spark, location)
    for suffix in suffixes:
        is_match |= col("path").endswith(suffix)
    return list_files(spark, location).where(is_match)


def _apply_file_udf(
    uri: Column, func: Callable[[str], object], result_type: DataType
) -> Column:
    """Apply ``func`` to each file URI, returning null for missing or inaccessible files."""
    arrow_type = to_arrow_type(result_type)

    def try_apply(uri: str) -> object:
        try:
            return func(uri)
        except FILE_ACCESS_ERRORS:
            return None

    def apply_batch(uris: pa.Array) -> pa.Array:
        return pa.array(map(try_apply, uris.to_pylist()), arrow_type)

    return arrow_udf(apply_batch, result_type)(uri)


def file_content(uri: Column) -> Column:
    """Read each file as binary. The file must fit in a single column value."""
    return _apply_file_udf(uri, lambda uri: b"".join(read_chunks(uri)), BinaryType())


def file_status(uri: Column) -> Column:
    """Return a struct of each file's ``size_bytes`` and ``modified_at``. Invalid paths count as missing files."""

    def get_status(uri: str) -> dict | None:
        try:
            filesystem, path = resolve_uri(uri)
            info = filesystem.get_file_info(path)
            return {"size_bytes": info.size, "modified_at": info.mtime}
        except pa.ArrowInvalid:
            return None
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            return None

    return _apply_file_udf(
        uri,
        get_status,
        StructType.fromDDL("size_bytes bigint, modified_at timestamp_ntz"),
    )


def parent_folder(uri: str) -> Column:
    return regexp_replace(uri, r"[^/]*\z", "")


def file_fingerprint(files: DataFrame) -> Column:
    """Return a change-detection value: the MD5 of ``content`` if that column exists, else the size and mtime."""
    return (
        md5("content")
        if "content" in files.columns
        else concat_ws(" ", "size_bytes", "modified_at")
    )


def scan_files(
    files: DataFrame,
    keep_columns: Sequence[str],
    scan_fn: Callable[[Iterator[bytes]], Iterable[dict]],
    row_schema: str,
    then: BatchStep | None = None,
) -> DataFrame:
    """Stream each file through ``scan_fn`` and return the rows it yields, along with ``keep_columns``.

    Bytes come from the ``content`` column if it exists; otherwise they are read from ``uri``. ``row_schema``
    is the DDL schema of the yielded rows. A task buffers a few chunks at a time, never a whole file.
    ``then`` is applied to the rows in the same Python worker; a separate step would need a second worker.
    """
    limit_arrow_batch_size(files.sparkSession)
    source_column = "content" if "content" in files.columns else "uri"
    schema = StructType(
        [
            *(files.schema[name] for name in keep_columns),
            *StructType.fromDDL(row_schema),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in iter_rows(batches):
            for row in scan_fn(iter_source_chunks(file.pop("_source"))):
                rows.append(file | row)
                buffered_bytes += _ROW_BYTES + sum(
                    len(value)
                    for value in row.values()
                    if isinstance(value, str | bytes)
                )
                if buffered_bytes >= 4 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    postprocess, result_schema = then or (iter, schema)
    sources = files.select(*keep_columns, col(source_column).alias("_source"))
    return sources.mapInArrow(
        lambda batches: postprocess(scan_batches(batches)), result_schema
    )


def split_files_into_blocks(
    files: DataFrame,
    key: Sequence[str],
    split_fn: Callable[[Iterator[bytes]], Iterable[dict]],
    block_schema: str,
    then: BatchStep | None = None,
) -> DataFrame:
    """Run ``scan_files`` with a function that splits a file into blocks, each with a record offset in ``before``.

    Blocks of large files are repartitioned across the cluster, so the tasks reading those files only split them.
    """
    is_large = col("size_bytes") > LARGE_FILE_BYTES
    n_partitions = task_count(files.sparkSession)
    large_file_blocks = scan_files(
        files.where(is_large), key, split_fn, block_schema
    ).repartition(n_partitions, *key, "before")
    small_file_blocks = scan_files(
        files.where(~is_large), key, split_fn, block_schema, then
    )
    return small_file_blocks.unionByName(
        large_file_blocks.mapInArrow(*then) if then else large_file_blocks
    )


def _repartition_files(files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Spread URI-only rows across tasks. Spark sizes partitions by row bytes and would put them all in one."""
    if "content" in files.columns:
        return files
    # Hash the key: with the raw key, Spark would reuse the existing partitioning and then coalesce the partitions.
    return files.repartition(task_count(files.sparkSession), xxhash64(*key))


def _filter_available(files: DataFrame) -> DataFrame:
    with_size = (
        files.withColumn("size_bytes", length("content").cast("bigint"))
        if "content" in files.columns
        else files
    )
    return with_size.where(
        col("content" if "content" in files.columns else "size_bytes").isNotNull()
    )


def filter_by_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Return the files with the given suffix whose content is available."""
    return _filter_available(files.where(col("path").endswith(suffix)))


def get_available_files(files: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the files whose content is available, deduplicated by ``key``."""
    return _repartition_files(_filter_available(files).dropDuplicates(list(key)), key)


def filter_valid_files(
    files: DataFrame, health: DataFrame, key: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return the files whose ``state`` in ``health`` is ``ok``, joined with any ``extra_columns`` from ``health``."""
    return _repartition_files(
        files.join(
            health.where(col("state") == "ok").select(*key, *extra_columns), list(key)
        ),
        key,
    )
