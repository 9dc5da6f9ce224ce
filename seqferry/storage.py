"""File access from Python tasks, on any file system that Arrow supports."""

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem

CHUNK_BYTES = 1 << 20


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI, which is not percent-encoded, to an Arrow file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def read_chunks(uri: str) -> Iterator[bytes]:
    """Stream the raw bytes of a file of any size in chunks, without decompressing them."""
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def iter_source_chunks(source: bytes | str) -> Iterator[bytes]:
    """Iterate over a file's bytes in chunks, given either its content or its URI."""
    if isinstance(source, str):
        return read_chunks(source)
    return (
        source[start : start + CHUNK_BYTES]
        for start in range(0, len(source), CHUNK_BYTES)
    )


def compute_digests(chunks: Iterable[bytes], *algorithms: str) -> dict[str, str]:
    """Return the hex digest of a stream of chunks for each of the given hash algorithms."""
    digests = {name: hashlib.new(name) for name in algorithms}
    for chunk in chunks:
        for digest in digests.values():
            digest.update(chunk)
    return {name: digest.hexdigest() for name, digest in digests.items()}


class AtomicOutputFolder:
    """An output folder whose files are written atomically."""

    def __init__(self, uri: str):
        self.filesystem, self.root = resolve_uri(uri)
        # Tasks that create files in the same folder block each other, so shard temp files across 256 subfolders.
        self._drafts = f"_incomplete/{uuid.uuid4().hex[:2]}"

    def holds(self, path: str) -> bool:
        return (
            self.filesystem.get_file_info(f"{self.root}/{path}").type
            != FileType.NotFound
        )

    def read(self, path: str) -> bytes:
        with self.filesystem.open_input_stream(
            f"{self.root}/{path}", compression=None
        ) as stream:
            return stream.read()

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file unique to this attempt, then move it to ``path`` once it is complete.

        Retried and speculative tasks therefore never conflict, and partial files left by a lost executor
        stay in ``_incomplete``, separate from the results.
        """
        temp_path = f"{self.root}/{self._drafts}/{uuid.uuid4().hex}"
        final_path = f"{self.root}/{path}"
        self._make_parent(temp_path)
        try:
            with self.filesystem.open_output_stream(
                temp_path, compression=None
            ) as stream:
                yield stream
            self._make_parent(final_path)
            self.filesystem.move(temp_path, final_path)
        except BaseException:
            with suppress(OSError):
                self.filesystem.delete_file(temp_path)
            raise

    def _make_parent(self, file_path: str) -> None:
        """Create the parent folder only if missing: creating a folder locks the one above, even if it exists."""
        parent = posixpath.dirname(file_path)
        if self.filesystem.get_file_info(parent).type != FileType.Directory:
            self.filesystem.create_dir(parent)
