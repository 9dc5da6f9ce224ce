"""Read and write token ids as flat binary files that a training loop can memory-map.

A token folder contains ``manifest.json`` and, for each part, three files of little-endian integers:

- ``<part>.tokens``: the concatenated token ids of its documents, as uint16 if the vocabulary fits, else uint32;
- ``<part>.offsets``: uint64, the start offset of each document in that file, plus the final end offset;
- ``<part>.docs``: int64, the non-null document ids.

The manifest lists the parts in order, each with its ``base``, the total token count of all preceding parts.
"""

import json
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from seqferry.llm.frames import text_or_empty
from seqferry.llm.words import TokenizedTexts, sizes_to_offsets, pieces, segment_sums
from seqferry.session import qualify_path
from seqferry.storage import AtomicOutputFolder, resolve_uri

MANIFEST_FILE = "manifest.json"
ENCODE_BYTES = 4 << 20
READ_TOKENS = 1 << 20
MAX_REMEMBERED_BYTES = 96 << 20
_WORDS_PER_CALL = 512
_PROBE_TEXT = "It's  a Test,\tof 12 words:\r\nΟΔΟΣ naïve \u0301x 'll (end).\n"


class TextEncoder:
    """Encodes whole texts by passing them to the tokenizer unchanged."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids_of(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = [np.array(self.ids_of(text), np.uint32) for text in texts.to_pylist()]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])


class WordEncoder(TextEncoder):
    """Encodes each distinct word once and caches its ids. Suits tokenizers that drop whitespace between words."""

    def __init__(self, definition: str):
        super().__init__(definition)
        # Words never contain a newline, so a newline special token can delimit the words in one tokenizer call.
        self.tokenizer.add_special_tokens(["\n"])
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _encode_words(self, words: list[str]) -> pa.Array:
        chunks = (
            "\n".join(words[i : i + _WORDS_PER_CALL]) + "\n"
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(self.ids_of, chunks)), np.uint32)
        is_delimiter = ids == self.tokenizer.token_to_id("\n")
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1),
            ids[~is_delimiter],
        )

    def _ids_of_distinct(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self.words, distinct_words)
        cached_indices = match_indices.drop_null().to_numpy()
        new_indices = np.delete(np.arange(len(distinct_words)), cached_indices)
        new_words = distinct_words.take(new_indices)
        cached_ids = self.ids.filter(match_indices.is_valid())
        new_ids = self._encode_words(new_words.to_pylist())
        if self.words.nbytes + self.ids.nbytes < MAX_REMEMBERED_BYTES:
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([cached_indices, new_indices]))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts)
        dict_encoded = pc.dictionary_encode(words.strings())
        ids = self._ids_of_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), segment_sums(
            ids.value_lengths().to_numpy(), words.bounds
        )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    folder: AtomicOutputFolder,
    name: str,
    encoder: TextEncoder,
    end_id: int,
    dtype: str,
) -> dict:
    n_docs = n_tokens = 0
    with (
        folder.create(f"{name}.tokens") as tokens_file,
        folder.create(f"{name}.offsets") as offsets_file,
        folder.create(f"{name}.docs") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in pieces(batch["text"], ENCODE_BYTES)
        ):
            ids, counts = encoder.encode(docs["text"])
            tokens_file.write(np.insert(ids.astype(dtype), np.cumsum(counts), end_id))
            offsets_file.write((n_tokens + np.cumsum(counts + 1)).astype("<u8"))
            doc_ids_file.write(docs["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(counts), n_tokens + len(ids) + len(counts)
    return {"name": name, "n_docs": n_docs, "n_tokens": n_tokens}


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> dict:
    """Tokenize each text, append ``end_id``, write a new token folder sorted by ``doc_id``, and return its manifest.

    Each task streams one range partition to its own part. Files are written atomically and the manifest last, so
    losing an executor only affects its parts. ``by_word`` is several times faster and gives the same ids, but is
    rejected if the tokenizer encodes whitespace. The tokenizer file is read on the driver and broadcast.

    Null and empty texts produce only ``end_id``, and no text is truncated. Rows with duplicate ids are all written in
    a deterministic order, and null ids sort last. Empty input gives a manifest with no parts. Other columns are ignored.
    """
    uri = qualify_path(docs.sparkSession, location)
    if AtomicOutputFolder(uri).holds(MANIFEST_FILE):
        raise FileExistsError(f"{location} already holds token files")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    text_encoder = TextEncoder(definition)
    encoder_cls = WordEncoder if by_word else TextEncoder
    if by_word and WordEncoder(definition).encode(pa.array([_PROBE_TEXT]))[
        0
    ].tolist() != text_encoder.ids_of(_PROBE_TEXT):
        raise ValueError("this tokenizer cannot encode word by word")
    dtype = (
        "<u2"
        if max(end_id, *text_encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        name = f"part-{TaskContext.get().partitionId():08d}"
        part = _write_part(
            chain([first_batch], batches),
            AtomicOutputFolder(uri),
            name,
            broadcast_state.value["encoder"],
            end_id,
            dtype,
        )
        yield pa.RecordBatch.from_pylist([part])

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    parts = sorted(
        sorted_texts.mapInArrow(
            write_partition, "name string, n_docs bigint, n_tokens bigint"
        ).collect()
    )
    broadcast_state.destroy()

    bases = accumulate((part.n_tokens for part in parts), initial=0)
    part_entries = [{**part.asDict(), "base": base} for part, base in zip(parts, bases)]
    manifest = {"dtype": dtype, "end_id": end_id, "parts": part_entries}
    with AtomicOutputFolder(uri).create(MANIFEST_FILE) as stream:
        stream.write(json.dumps(manifest, indent=1).encode())
    return manifest


class TokenPart:
    """A reader for one part of a token folder. Uses memory mapping on local file systems and range reads on others."""

    def __init__(self, uri: str, name: str, dtype: str):
        filesystem, path = resolve_uri(f"{uri}/{name}")
        open_file = (
            pa.memory_map
            if isinstance(filesystem, LocalFileSystem)
            else filesystem.open_input_file
        )
        self._tokens = open_file(f"{path}.tokens")
        self.dtype = np.dtype(dtype)
        self.offsets, self.doc_ids = (
            np.frombuffer(open_file(f"{path}.{suffix}").read_buffer(), "<i8")
            for suffix in ("offsets", "docs")
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        return self.tokens(self.offsets[doc_index], self.offsets[doc_index + 1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        self._tokens.seek(start * self.dtype.itemsize)
        return np.frombuffer(
            self._tokens.read_buffer((end - start) * self.dtype.itemsize), self.dtype
        )

    def batches(self, base: int) -> Iterator[pa.RecordBatch]:
        doc_ids = pa.concat_arrays(
            [
                pa.array(self.doc_ids),
                pa.nulls(len(self) - len(self.doc_ids), pa.int64()),
            ]
        )
        split_points = np.flatnonzero(np.diff(self.offsets[:-1] // READ_TOKENS)) + 1
        for start, end in pairwise([0, *split_points.tolist(), len(self)]):
            offsets = self.offsets[start : end + 1]
            tokens_uint32 = self.tokens(offsets[0], offsets[-1]).astype("<u4")
            buffers = [
                None,
                pa.py_buffer(4 * (offsets - offsets[0])),
                pa.py_buffer(tokens_uint32),
            ]
            ids = pa.Array.from_buffers(pa.large_binary(), end - start, buffers).cast(
                pa.binary()
            )
            columns = [doc_ids[start:end], base + offsets[:-1], np.diff(offsets), ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a token folder, one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids`` (little-endian uint32)."""
    uri = qualify_path(spark, location)
    manifest = json.loads(AtomicOutputFolder(uri).read(MANIFEST_FILE))
    parts = manifest["parts"]
    dtype = manifest["dtype"]

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            parts[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            yield from TokenPart(uri, part["name"], dtype).batches(part["base"])

    part_indices = spark.range(len(parts), numPartitions=max(len(parts), 1))
    return part_indices.mapInArrow(
        read_parts, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
