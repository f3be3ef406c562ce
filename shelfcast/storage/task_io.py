"""File I/O within Spark tasks, using PyArrow file systems."""

import hashlib
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs


class StagedFile(NamedTuple):
    """A fully written file that has not yet been committed to its final path."""

    path: str
    bytes: int
    sha256: str


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a task's input rows as dicts, each describing a file or shop to process."""
    for batch in batches:
        yield from batch.to_pylist()


def open_filesystem(uri: str) -> fs.FileSystem:
    """Return a file system rooted at the given Spark-qualified directory URI."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.SubTreeFileSystem("/" + rest.lstrip("/"), fs.LocalFileSystem())
    file_system, path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )
    return fs.SubTreeFileSystem(path, file_system)


def stage_file(
    file_system: fs.FileSystem, staging_dir: str, write: Callable[[BinaryIO], object]
) -> StagedFile:
    """Write a file to a unique staging path, so task attempts never collide."""
    path = f"{staging_dir}/{uuid.uuid4().hex}"
    with file_system.open_output_stream(path, compression=None) as stream:
        counting_stream = _ByteCountingStream(stream)
        write(counting_stream)
    return StagedFile(path, counting_stream.tell(), counting_stream.digest.hexdigest())


def commit_staged_file(file_system: fs.FileSystem, staged_path: str, path: str) -> None:
    """Atomically publish a staged file at its final path, replacing any existing file."""
    file_system.create_dir(posixpath.dirname(path))
    file_system.move(staged_path, path)


class _ByteCountingStream(io.RawIOBase):
    def __init__(self, target: BinaryIO):
        self.digest = hashlib.sha256()
        self._target = target
        self._size = 0

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self._target.write(data)
        self.digest.update(data)
        self._size += len(data)
        return len(data)

    def tell(self) -> int:
        return self._size
