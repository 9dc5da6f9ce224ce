"""Write ordered gzip FASTQ files from DataFrames of reads.

A gzip file can consist of multiple members, so sorting, formatting and compression are distributed across the
cluster in chunks of a few megabytes, regardless of library size. Only concatenating and hashing the compressed
chunks cannot be parallelised; that step runs as a single streaming task per file.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import nullcontext
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    floor,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqferry.functions.batches import iter_rows
from seqferry.functions.gzip_bytes import deflate, decompress_chunks
from seqferry.functions.sequences import fastq_record
from seqferry.session import (
    limit_arrow_batch_size,
    materialize,
    qualify_path,
    task_count,
)
from seqferry.sinks.files import copy_files
from seqferry.storage import AtomicOutputFolder

PIECE_BYTES = 4 << 20
FILES_PER_BATCH = 1000

_CHUNK_SCHEMA = "first_read bigint, n_reads bigint, text_bytes int, member binary"
_FILE_STATS_SCHEMA = "n_reads bigint, text_bytes bigint, text_md5 string, size_bytes bigint, md5 string, sha256 string"
_EMPTY_CHUNK = {"n_reads": 0, "member": deflate(b"")}


def _concat_records_by_key(batch: pa.RecordBatch, key: Sequence[str]) -> pa.RecordBatch:
    """Collapse consecutive rows with the same ``key`` into one row, concatenating their records into ``text``."""
    is_group_start = np.arange(len(batch)) == 0
    for name in key:
        is_group_start[1:] |= (
            np.diff(batch[name].dictionary_encode("encode").indices.to_numpy()) != 0
        )
    starts = np.flatnonzero(is_group_start)
    offsets = np.append(starts, len(batch)).astype(np.int32)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, batch["record"].cast(pa.binary())), b""
    )
    first_values = {name: batch[name].take(starts) for name in (*key, "first_read")}
    return pa.record_batch(first_values | {"n_reads": np.diff(offsets), "text": texts})


def build_fastq_chunks(reads: DataFrame, library: Sequence[str]) -> DataFrame:
    """Compress numbered reads into gzip members, each with its ``first_read``, ``n_reads`` and ``text_bytes``.

    ``reads`` includes the ``paired`` and ``block`` columns used to number it, so it already has the
    required partitioning.
    """
    limit_arrow_batch_size(reads.sparkSession)
    block_key = [*library, "paired", "block"]
    cumulative_window = (
        Window.partitionBy(*block_key)
        .orderBy("read_no")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    record = fastq_record(col("read_name"), col("seq"), col("qual"))
    chunk_key = [*block_key, "piece", "mate"]
    schema = StructType(
        [*reads.select(*library, "mate").schema, *StructType.fromDDL(_CHUNK_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows, buffered_bytes = [], 0
        # A chunk can span multiple Arrow batches.
        for _, group in groupby(
            iter_rows(_concat_records_by_key(batch, chunk_key) for batch in batches),
            itemgetter(*chunk_key),
        ):
            parts = list(group)
            text = b"".join(part.pop("text") for part in parts)
            n_reads = sum(part["n_reads"] for part in parts)
            output_rows.append(
                parts[0]
                | {"n_reads": n_reads, "text_bytes": len(text), "member": deflate(text)}
            )
            buffered_bytes += len(text)
            if buffered_bytes >= PIECE_BYTES or len(output_rows) == FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
                output_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        reads.select(
            *block_key,
            "mate",
            "read_no",
            coalesce(record, lit("")).cast("binary").alias("record"),
        )
        .withColumn(
            "piece",
            floor(F.sum(octet_length("record")).over(cumulative_window) / PIECE_BYTES),
        )
        .sortWithinPartitions(*chunk_key, "read_no")
        .select(*chunk_key, col("read_no").alias("first_read"), "record")
        .mapInArrow(compress, schema)
    )


def _join_pieces(chunks: Iterable[dict], stream: pa.NativeFile | None) -> dict:
    """Write a file's gzip members to ``stream``, if given, and return the file's stats and checksums."""
    digests = {
        "text_md5": hashlib.md5(),
        "md5": hashlib.md5(),
        "sha256": hashlib.sha256(),
    }
    stats = {"n_reads": 0, "text_bytes": 0, "size_bytes": 0}
    for chunk in chunks:
        member = chunk["member"]
        if stream is not None:
            stream.write(member)
        digests["md5"].update(member)
        digests["sha256"].update(member)
        for text in decompress_chunks([member]):
            digests["text_md5"].update(text)
            stats["text_bytes"] += len(text)
        stats["n_reads"] += chunk["n_reads"]
        stats["size_bytes"] += len(member)
    return stats | {name: digest.hexdigest() for name, digest in digests.items()}


def _assemble_files(
    originals: DataFrame,
    chunks: DataFrame,
    source_key: Sequence[str],
    folder_uri: str | None,
) -> DataFrame:
    """Add file stats to the single row per ``source_key``, and write the file to its ``original`` path, if set.

    That row is unioned with its chunks and sorted ahead of them, because a join would sort the chunks a second time.
    """
    schema = StructType([*originals.schema, *StructType.fromDDL(_FILE_STATS_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = AtomicOutputFolder(folder_uri) if folder_uri else None
        output_rows = []
        for _, group in groupby(iter_rows(batches), itemgetter(*source_key)):
            file_row = next(group)
            if not file_row["wanted"]:
                continue
            with (
                folder.create(file_row["original"])
                if file_row["original"]
                else nullcontext()
            ) as stream:
                output_rows.append(
                    file_row
                    | _join_pieces(chain([next(group, _EMPTY_CHUNK)], group), stream)
                )
            if len(output_rows) == FILES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)
                output_rows = []
        yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        originals.withColumn("wanted", lit(True))
        .unionByName(
            chunks.dropna(subset=source_key).drop("text_bytes"),
            allowMissingColumns=True,
        )
        .repartition(task_count(chunks.sparkSession), *source_key)
        .sortWithinPartitions(*source_key, asc_nulls_last("wanted"), "first_read")
        .mapInArrow(assemble_partition, schema)
    )


def digest_fastq(
    files: DataFrame,
    chunks: DataFrame,
    library: Sequence[str],
    folder_uri: str | None = None,
) -> DataFrame:
    """Return the distinct rows of ``files``, each with the stats of the FASTQ file for its library and mate.

    ``text_bytes`` and ``text_md5`` describe the uncompressed text; ``size_bytes``, ``md5`` and ``sha256`` describe
    the gzip file. Each file is assembled once, however many rows reference it. If ``folder_uri`` is given, it is
    written to the first of those rows' paths in sort order, which is returned as ``original``.
    """
    source_key = [*library, "mate"]
    path = col("file_path") if folder_uri else lit(None).cast("string")
    files = materialize(files.distinct())
    file_stats = _assemble_files(
        files.groupBy(*source_key).agg(F.min(path).alias("original")),
        chunks,
        source_key,
        folder_uri,
    )
    # Struct equality treats null fields as equal, so rows without a library get the stats of an empty file.
    join_key = struct(*source_key)
    files_with_stats = files.withColumn("_source", join_key).join(
        file_stats.withColumn("_source", join_key).drop(*source_key), "_source"
    )
    return (
        files_with_stats.drop("_source")
        if folder_uri
        else files_with_stats.drop("_source", "original")
    )


def write_fastq(
    files: DataFrame, chunks: DataFrame, library: Sequence[str], location: str
) -> DataFrame:
    """Like ``digest_fastq``, but also eagerly write every file that has a relative ``file_path``.

    Additional files for the same library and mate are copied from the first, with the copies partitioned by path.
    """
    uri = qualify_path(files.sparkSession, location)
    written = materialize(digest_fastq(files, chunks, library, uri))
    copies = written.where("file_path != original").select(
        col("file_path").alias("path"),
        concat(lit(f"{uri}/"), "original").alias("uri"),
        "md5",
    )
    copy_files(copies, location)
    return written.drop("original")
