"""Distinguish corrupt files from storage failures.

Decoders report both the same way: Arrow raises OSError for a corrupt page and for a dropped connection. A corrupt
file should be skipped, but skipping a valid one would lose data. The underlying reads are therefore tracked, and an
error is attributed to the file only if every read succeeded.
"""

import io
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa

from farewatch.sources.folders import format_error


class StorageError(OSError):
    """A read failed at the storage layer, so the file itself may be valid. Spark retries the task."""


class UnreadableFile(ValueError):
    """The file is missing, or it was read successfully but is invalid for its format."""


class _ReadErrorTracker(io.RawIOBase):
    """A stream wrapper that records failed or short reads, regardless of how the decoder handles the error."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._size = stream.size()
        self._place = 0
        self.failure = None

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._place, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise ValueError("an offset points before the start of the file")
        self._place = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(0, self._size - self._place)
        read_size = remaining if size < 0 else min(size, remaining)
        try:
            content = self._stream.read_at(read_size, self._place) if read_size else b""
            if len(content) < read_size:
                raise EOFError(f"{len(content)} of {read_size} bytes arrived")
        except Exception as error:
            self.failure = error
            raise
        self._place += read_size
        return content

    def readinto(self, buffer: memoryview) -> int:
        content = self.read(len(buffer))
        buffer[: len(content)] = content
        return len(content)


@contextmanager
def judged(
    path: str, open_file: Callable[[str], pa.NativeFile]
) -> Iterator[io.RawIOBase]:
    """Open a file for decoding and re-raise errors from the block as `StorageError` or `UnreadableFile`.

    A `MemoryError` does not indicate a bad file either, and keeps its type.
    """
    tracker = None
    try:
        with open_file(path) as stream:
            yield (tracker := _ReadErrorTracker(stream))
    except MemoryError as error:
        raise MemoryError(f"{path}: {error}") from error
    except Exception as error:
        io_error = error if tracker is None else tracker.failure
        if io_error is None or tracker is None and isinstance(error, FileNotFoundError):
            raise UnreadableFile(format_error(error)) from error
        raise StorageError(
            f"Cannot read {path}: {format_error(io_error)}"
        ) from io_error


@contextmanager
def surfacing_storage_errors() -> Iterator[None]:
    """Re-raise a `StorageError` that failed a job's tasks on the driver. Spark propagates only the error text."""
    try:
        yield
    except Exception as error:
        if match := re.search(rf"\b{StorageError.__name__}: (.*)", str(error)):
            raise StorageError(match[1]) from error
        raise
