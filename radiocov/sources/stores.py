"""Files as tasks reach them: through Arrow's file systems, and by ranges of bytes."""

import io
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import NativeFile, fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URI_PREFIX_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
"""The scheme and host of a URI."""

_BUFFER_BYTES = 1 << 20

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class StorageError(Exception):
    """A store did not answer. Unlike damage to a file, this fails the task, which is retried."""


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path within it."""
    store = re.match(URI_PREFIX_PATTERN, uri)[0]
    if store not in _filesystem_cache:
        _filesystem_cache[store] = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", store) + "/"
        )
    system, root = _filesystem_cache[store]
    return system, root.rstrip("/") + uri.removeprefix(store)


@contextmanager
def _wrap_storage_errors(uri: str) -> Iterator[None]:
    try:
        yield
    except (FileNotFoundError, PermissionError):
        raise
    except (OSError, ValueError, NotImplementedError) as error:
        raise StorageError(uri) from error


class _RangeReader(io.RawIOBase):
    """A stored file, of which only the bytes asked for are fetched."""

    def __init__(self, uri: str, file: NativeFile):
        self._uri = uri
        self._file = file
        self._size = file.size()
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        target = offset + (0, self._at, self._size)[whence]
        if target < 0:
            raise OSError("position before the start of the file")
        self._at = target
        return target

    def readinto(self, buffer: memoryview) -> int:
        wanted = min(len(buffer), self._size - self._at)
        with _wrap_storage_errors(self._uri):
            data = self._file.read_at(wanted, self._at) if wanted > 0 else b""
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def open_seekable(uri: str, expected_bytes: int = _BUFFER_BYTES) -> BinaryIO:
    """Open a file of any size for reading at any position, about ``expected_bytes`` at a time."""
    with _wrap_storage_errors(uri):
        system, path = resolve_uri(uri)
        ranges = _RangeReader(uri, system.open_input_file(path))
    return io.BufferedReader(ranges, min(expected_bytes, _BUFFER_BYTES))
